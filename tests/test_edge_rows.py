"""Hand-computed cases for the KPI rules, calendar columns, rounding and scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from ticketlens.operators import enrich, quality, reports, targets
from ticketlens.schema import TARGET_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA


def tickets(spark, rows, **defaults):
    base = {"produto": "p", "categoria": "c", "item_de_configuracao": "ci", "grupo_designado": "g",
            "descricao_resumida": "t", "aberto_por": "Manual"}
    base.update(defaults)
    full = [tuple({**base, **r}.get(c) for c in TICKET_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TICKET_SCHEMA)


# Tickets made up for the test, some with deliberately malformed values.
EDGE = [
    # id, priority, status, parent, duration, opened, dow, hour, weekend, eligible, breached
    ("INC0000001", "1 - Crítica", "Encerrado", None, 14400, "06/01/2024 23:59:59", 7, 23, 1, True, False),
    ("INC0000002", "1 - Crítica", "Encerrado", None, 14401, "07/01/2024 00:00:00", 1, 0, 1, True, True),
    ("INC0000003", "2 - Alta", "Encerrado Automaticamente", None, 14400, "08/01/2024 09:00:00", 2, 9, 0, True, False),
    ("INC0000004", "2 - Alta", "Aguardando Problema", None, 14401, "08/01/2024 09:30:00", 2, 9, 0, True, True),
    ("INC0000005", "3 - Média", "Encerrado", None, 43200, "01/02/2024 12:00:00", 5, 12, 0, True, False),
    ("INC0000006", "3 - Média", "Encerrado", None, 43201, "29/02/2024 12:00:00", 5, 12, 0, True, True),
    ("INC0000007", "4 - Baixa", "Encerrado", None, 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000008", "2 - Alta", "Sem Intervenção", None, 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000009", "2 - Alta", "Encerrado", "INC0000001", 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000010", "2 - Alta", "Encerrado", "", 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000011", "2 - Alta", None, None, 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000012", "3 - Media", "Encerrado", None, 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000013", None, "Encerrado", None, 999999, "08/01/2024 10:00:00", 2, 10, 0, False, False),
    ("INC0000014", "2 - Alta", "Encerrado", None, None, "08/01/2024 10:00:00", 2, 10, 0, True, False),
    ("INC0000015", "2 - Alta", "Encerrado", None, 60, "31/02/2024 10:00:00", None, None, 0, True, False),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [dict(zip(["numero", "prioridade", "status", "incidente_pai", "duracao", "aberto"], r[:6])) for r in EDGE]
    return tickets(spark, rows)


def test_enrichment_edge_rows(spark, edge):
    got = {r.numero: r for r in enrich.enrich_incidents(edge).collect()}
    for (n, *_, dow, hour, weekend, elig, br) in EDGE:
        r = got[n]
        assert (r.dia_semana, r.hora_dia, r.is_fim_semana, r.valido_kpi, r.ola_violado) == (dow, hour, weekend, elig, br), n
    assert got["INC0000015"].aberto_ts is None
    assert got["INC0000006"].data_abertura == dt.date(2024, 2, 29)


def _series(spark, with_undated=False):
    rows = []
    for day in range(1, 11):
        if day == 4:
            continue
        for k in range(day):
            rows.append({"numero": f"INC{day:03d}{k:04d}", "prioridade": "2 - Alta", "status": "Encerrado",
                         "duracao": 100, "aberto": f"{day:02d}/01/2024 10:00:00"})
    if with_undated:
        rows.append({"numero": "INC9999999", "prioridade": "2 - Alta", "status": "Encerrado", "duracao": 100,
                     "aberto": "bad"})
    return enrich.enrich_incidents(tickets(spark, rows))


def test_wall_clock_ignores_session_zone(spark):
    df = tickets(spark, [{"numero": "INC0000001", "aberto": "04/11/2018 00:30:00"}])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        r = enrich.enrich_incidents(df).select("hora_dia", "data_abertura", F.unix_seconds("aberto_ts").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.hora_dia == 0 and r.data_abertura == dt.date(2018, 11, 4) and r.s == 1541291400


def test_support_threshold(spark):
    rows = ([{"numero": f"A{i}", "prioridade": "2 - Alta", "status": "Encerrado", "produto": "p30"} for i in range(30)]
            + [{"numero": f"B{i}", "prioridade": "2 - Alta", "status": "Encerrado", "produto": "p31"} for i in range(31)]
            + [{"numero": f"C{i}", "prioridade": "1 - Crítica", "status": "Encerrado", "produto": "p1"} for i in range(40)])
    got = rows_of(reports.critical_groups(enrich.enrich_incidents(tickets(spark, rows, aberto="01/01/2024 10:00:00"))))
    assert [r[0] for r in got] == ["p31"]


def test_rounding_divides_first(spark):
    rows = [{"numero": f"A{i}", "prioridade": "2 - Alta", "status": "Encerrado", "duracao": 14401 if i < 23 else 100}
            for i in range(160)]
    got = reports.critical_groups(enrich.enrich_incidents(tickets(spark, rows, aberto="01/01/2024 10:00:00"))).first()
    assert got.taxa_falha_ola_perc == 14.37
    rows = [{"numero": "A", "prioridade": "2 - Alta", "status": "Encerrado", "duracao": 3618, "aberto": "01/01/2024 10:00:00"}]
    assert reports.seasonality(enrich.enrich_incidents(tickets(spark, rows))).first().tempo_medio_resolucao_horas == 1.01


def test_null_profile(spark):
    df = tickets(spark, [{"numero": "A", "produto": None}, {"numero": "B", "produto": ""}, {"numero": "C", "produto": "x"}])
    assert quality.null_profile(df).first().produto == 33.33
    empty = quality.null_profile(df.limit(0)).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_top_k_breaks_ties_by_key(spark):
    rows = [{"numero": f"INC{i:07d}", "item_de_configuracao": f"ci-{i:02d}", "prioridade": "4 - Baixa",
             "status": "Encerrado", "aberto": "01/01/2024 10:00:00"} for i in range(21)]
    got = rows_of(reports.recurring_assets(enrich.enrich_incidents(tickets(spark, rows))))
    assert [r[0] for r in got] == [f"ci-{i:02d}" for i in range(20)]


# Annual target bands of the data dictionary (breaches and handled volume, P2 and P3):
# lower bound, upper bound (None = unbounded) and score.
BANDS = {
    ("incidentes_ola_violado", "2 - Alta"): [(0, 30, 150), (31, 35, 125), (36, 39, 100), (40, 45, 75), (46, 53, 50), (54, None, 0)],
    ("incidentes_ola_violado", "3 - Média"): [(0, 200, 150), (201, 230, 125), (231, 263, 100), (264, 290, 75), (291, 320, 50), (321, None, 0)],
    ("volume_tratado", "2 - Alta"): [(0, 4584, 150), (4585, 5388, 125), (5389, 6168, 100), (6169, 6252, 75), (6253, 6336, 50), (6337, None, 0)],
    ("volume_tratado", "3 - Média"): [(0, 19488, 150), (19489, 22116, 125), (22117, 22524, 100), (22525, 23892, 75), (23893, 24276, 50), (24277, None, 0)],
}


@pytest.fixture(scope="module")
def bands(spark):
    rows, i = [], 0
    for (measure, prio), levels in BANDS.items():
        for lo, hi, pct in levels:
            i += 1
            rows.append((i, measure, prio, lo, hi, pct))
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def test_every_band_edge_matches_once(spark, bands):
    for (measure, prio), levels in BANDS.items():
        probes = []
        for lo, hi, pct in levels:
            probes += [(lo, pct)] + ([(hi, pct)] if hi is not None else [(lo + 10**6, pct)])
        counts = spark.createDataFrame([(2024, prio, v) for v, _ in probes], "year int, prioridade string, v bigint")
        got = rows_of(targets.score(counts, "v", targets.bands_of(bands, measure)).orderBy("v"))
        assert [(r[2], r[3]) for r in got] == sorted(probes)


def test_breach_scores(spark, bands):
    def year_of(n):
        return [{"numero": f"INC{i:07d}", "prioridade": "2 - Alta", "status": "Encerrado", "duracao": 14401,
                 "aberto": f"01/01/{2000 + n}"[:10] + " 10:00:00"} for i in range(n)]
    rows = year_of(30) + year_of(31) + year_of(53) + year_of(54)
    got = rows_of(targets.breach_attainment(enrich.enrich_incidents(tickets(spark, rows)), bands).orderBy("year"))
    assert [(r[2], r[3]) for r in got] == [(30, 150), (31, 125), (53, 50), (54, 0)]


def test_low_priority_limits(spark):
    rows = [{"numero": "a", "prioridade": "4 - Baixa", "duracao": 86400}, {"numero": "b", "prioridade": "4 - Baixa", "duracao": 86401},
            {"numero": "c", "prioridade": "5 - Muito Baixa", "duracao": 345600}, {"numero": "d", "prioridade": "5 - Muito Baixa", "duracao": 345601}]
    df = tickets(spark, rows, status="Encerrado", aberto="01/01/2024 10:00:00")
    assert [r.over_limit for r in enrich.resolution_limits(df).orderBy("numero").collect()] == [False, True, False, True]
    assert not any(r.ola_violado for r in enrich.enrich_incidents(df).collect())


# A made-up valid ticket; each entry of BREAKS corrupts one field on purpose.
VALID = {"numero": "INC0000001", "prioridade": "2 - Alta", "grupo_designado": "g", "aberto": "01/01/2024 10:00:00",
         "resolvido": "01/01/2024 11:00:00", "encerrado": "01/01/2024 12:00:00", "duracao": 3600,
         "descricao_resumida": "t", "aberto_por": "Manual", "status": "Encerrado", "entrou_para_kpi": "SIM",
         "kpi_violado": "NAO", "solucao": "Contorno", "categoria": "c", "subcategoria": "s"}

BREAKS = [("required", c, {c: None}) for c in quality.REQUIRED_COLUMNS if c != "numero"] + [
    ("format", "numero", {"numero": "INC123"}),
    ("format", "incidente_pai", {"incidente_pai": ""}),
    ("values", "prioridade", {"prioridade": "P2"}),
    ("values", "status", {"status": "ENCERRADO"}),
    ("values", "aberto_por", {"aberto_por": "monitoramento"}),
    ("values", "solucao", {"solucao": "definitiva"}),
    ("values", "entrou_para_kpi", {"entrou_para_kpi": "Sim"}),
    ("values", "kpi_violado", {"kpi_violado": "NÃO"}),
    ("datetime", "aberto", {"aberto": "1/01/2024 10:00:00"}),
    ("datetime", "resolvido", {"resolvido": "31/02/2024 10:00:00"}),
    ("datetime", "encerrado", {"encerrado": " 01/01/2024 12:00:00"}),
    ("range", "duracao", {"duracao": -5}),
    ("dependency", "subcategoria", {"categoria": None}),
]


def test_dictionary_rules_count_one_violation_each(spark):
    rows = [{**VALID, "numero": f"INC{i + 2:07d}", **change} for i, (_, _, change) in enumerate(BREAKS)]
    rows.append(dict(VALID))
    rows.append({**VALID, "numero": None})
    rows.append(dict(VALID))
    df = spark.createDataFrame([tuple(r.get(c) for c in TICKET_COLUMNS) for r in rows], TICKET_SCHEMA)
    got = {(r.rule, r.column_name): r.violations for r in quality.contract_violations(df).collect()}
    assert len(got) == 25
    assert all(v == 1 for v in got.values()), got
    tagged = {r.numero: r.reasons for r in quality.tag_violations(df).collect() if r.numero}
    assert tagged["INC0000001"] == [] and tagged["INC123"] == ["format:numero"]


def test_conflicting_versions_are_quarantined(spark):
    rows = [dict(VALID), dict(VALID), {**VALID, "numero": "INC0000002"}, {**VALID, "numero": "INC0000002", "status": "Encerrado Automaticamente"}]
    df = spark.createDataFrame([tuple(r.get(c) for c in TICKET_COLUMNS) for r in rows], TICKET_SCHEMA)
    tagged = sorted((r.numero, tuple(r.reasons)) for r in quality.tag_violations(df).collect())
    assert tagged == [("INC0000001", ()), ("INC0000001", ()), ("INC0000002", ("conflict:numero",)), ("INC0000002", ("conflict:numero",))]
    dup = {r.numero: (r.rows, r.distinct_rows) for r in quality.duplicate_ids(df).collect()}
    assert dup == {"INC0000001": (2, 1), "INC0000002": (2, 2)}
    assert quality.dedupe(df).count() == 3


def test_export_names_survive_rename(spark, edge):
    assert enrich.enrich_incidents(edge).count() == len(EDGE)


def test_strict_parsing_fails_on_malformed_times(spark):
    from pyspark.errors import PySparkException

    df = tickets(spark, [{"numero": "A", "aberto": "01/02/2024 10:00:00"}, {"numero": "B", "aberto": None}])
    assert enrich.parse_opened(df, strict=True).where("aberto_ts IS NULL").count() == 1
    bad = tickets(spark, [{"numero": "C", "aberto": "31/02/2024 10:00:00"}])
    assert enrich.parse_opened(bad).first().aberto_ts is None
    with pytest.raises(PySparkException):
        enrich.parse_opened(bad, strict=True).collect()


def test_other_layouts_parse_with_a_pattern(spark):
    df = tickets(spark, [{"numero": "A", "aberto": "2024-03-01 10:00:00"}, {"numero": "B", "aberto": "01/03/2024 10:00:00"}])
    got = {r.numero: r.aberto_ts for r in enrich.parse_opened(df, format="yyyy-MM-dd HH:mm:ss").collect()}
    assert got["A"] == dt.datetime(2024, 3, 1, 10, 0) and got["B"] is None


def test_weekend_days_are_configurable(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (None,)], "dia_semana int")
    assert [r.is_fim_semana for r in enrich.weekend_flag(df, days=(6, 7)).collect()] == [0, 1, 1, 0]


def test_backlog_keeps_unclosed_tickets_open(spark):
    rows = [
        {"numero": "A", "aberto": "01/01/2024 10:00:00", "encerrado": "02/01/2024 10:00:00"},
        {"numero": "B", "aberto": "01/01/2024 11:00:00", "encerrado": None},
        {"numero": "C", "aberto": "03/01/2024 09:00:00", "encerrado": "01/01/2024 09:00:00"},
        {"numero": "C", "aberto": "03/01/2024 09:00:00", "encerrado": "bad"},
    ]
    got = [tuple(r) for r in reports.daily_backlog(tickets(spark, rows)).orderBy("day").collect()]
    assert got == [
        (dt.date(2024, 1, 1), 2, 1, 2),
        (dt.date(2024, 1, 2), 0, 1, 1),
        (dt.date(2024, 1, 3), 1, 0, 1),
    ]
