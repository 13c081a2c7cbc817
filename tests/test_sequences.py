"""Per-asset sequence jobs and parent-link graph jobs against plain-Python versions."""

import datetime as dt

import pytest

from tests import brute
from tests.compare import rows_of, same_rows
from ticketlens.operators import assets, links
from ticketlens.schema import TICKET_COLUMNS, TICKET_SCHEMA
from ticketlens.sources import read_incidents


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _tickets(spark, rows):
    full = [tuple(r.get(c) for c in TICKET_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TICKET_SCHEMA)


def _stamp(base, seconds):
    return (base + dt.timedelta(seconds=seconds)).strftime("%d/%m/%Y %H:%M:%S")


@pytest.fixture(scope="module")
def hot_asset(spark):
    """Made-up tickets: one asset with most rows, openings at and one second over each
    look-back, across bucket boundaries, repeated rows, equal openings and
    deliberately unparsable times."""
    base = dt.datetime(2024, 3, 9, 22, 59, 0)
    offsets = [0, 0, 1800, 3600, 7201, 7201, 10801, 12601, 12602, 99000, 185400, 185401, 271802, 300000]
    rows = []
    for i, off in enumerate(offsets):
        origin = "Monitoramento" if i % 2 == 0 else "Manual"
        rows.append({"numero": f"INC{i:07d}", "item_de_configuracao": "lb-hot", "aberto": _stamp(base, off),
                     "aberto_por": origin, "descricao_resumida": "t"})
    rows.append(dict(rows[0]))
    rows.append({"numero": "INC0000099", "item_de_configuracao": "lb-hot", "aberto": _stamp(base, 7201),
                 "aberto_por": "Manual", "descricao_resumida": "t"})
    rows.append({"numero": None, "item_de_configuracao": "lb-hot", "aberto": _stamp(base, 3600),
                 "aberto_por": "Manual", "descricao_resumida": "t"})
    rows.append({"numero": "INC0000200", "item_de_configuracao": "lb-hot", "aberto": "31/02/2024 10:00:00",
                 "aberto_por": "Manual", "descricao_resumida": "t"})
    rows.append({"numero": "INC0000201", "item_de_configuracao": "db-1", "aberto": _stamp(base, 5),
                 "aberto_por": "Manual", "descricao_resumida": "t"})
    rows.append({"numero": "INC0000202", "item_de_configuracao": "db-1", "aberto": _stamp(base, 5),
                 "aberto_por": "Monitoramento", "descricao_resumida": "t"})
    rows.append({"numero": "INC0000203", "item_de_configuracao": None, "aberto": _stamp(base, 5),
                 "aberto_por": "Manual", "descricao_resumida": "t"})
    return _tickets(spark, rows)


@pytest.mark.parametrize("job", ["repeat_incidents", "asset_episodes", "manual_after_alert"])
def test_sequences_on_hot_asset(spark, hot_asset, job):
    got = rows_of(getattr(assets, job)(hot_asset))
    assert same_rows(got, [tuple(r) for r in getattr(brute, job)(_dicts(hot_asset))])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["repeat_incidents", "asset_episodes", "manual_after_alert"])
def test_sequences_on_tables(spark, data_root, scale, job):
    raw = read_incidents(spark, f"{data_root}/{scale}/incidentes.parquet")
    got = rows_of(getattr(assets, job)(raw))
    assert same_rows(got, [tuple(r) for r in getattr(brute, job)(_dicts(raw))])


def test_manual_after_alert_picks_latest_then_greatest_id(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [
        {"numero": "INC0000001", "item_de_configuracao": "a", "aberto": _stamp(base, 0), "aberto_por": "Monitoramento"},
        {"numero": "INC0000003", "item_de_configuracao": "a", "aberto": _stamp(base, 600), "aberto_por": "Monitoramento"},
        {"numero": "INC0000002", "item_de_configuracao": "a", "aberto": _stamp(base, 600), "aberto_por": "Monitoramento"},
        {"numero": "INC0000004", "item_de_configuracao": "a", "aberto": _stamp(base, 600), "aberto_por": "Manual"},
        {"numero": "INC0000005", "item_de_configuracao": "a", "aberto": _stamp(base, 2401), "aberto_por": "Manual"},
    ]
    got = rows_of(assets.manual_after_alert(_tickets(spark, rows)))
    assert got == [("INC0000004", "a", base + dt.timedelta(seconds=600), "INC0000003", 0)]


def _links_df(spark, pairs):
    """Made-up tickets holding only the given (ticket, parent) links."""
    return _tickets(spark, [{"numero": n, "incidente_pai": p, "descricao_resumida": "t"} for n, p in pairs])


def test_parent_roots_cases(spark):
    pairs = [
        ("C1", "B1"), ("B1", "A1"),          # chain to a root with no link of its own
        ("S1", "S1"),                          # self-link
        ("L1", "L2"), ("L2", "L1"), ("X1", "L1"),  # loop, and a chain into it
        ("M1", "P1"), ("M1", "P2"), ("N1", "M1"),  # ambiguous ticket, and a chain through it
        ("E1", ""), ("E2", None),             # not links
        ("D1", "GONE"),                        # parent absent from the table
    ]
    got = {r[0]: r[1:] for r in rows_of(links.parent_roots(_links_df(spark, pairs)))}
    assert got["C1"] == ("B1", "A1", 2, False)
    assert got["B1"] == ("A1", "A1", 1, False)
    assert got["S1"] == ("S1", None, None, True)
    assert got["L1"][1:] == (None, None, True) and got["X1"] == ("L1", None, None, True)
    assert got["M1"] == (None, None, None, False)
    assert got["N1"] == (None, None, None, False)
    assert got["D1"] == ("GONE", "GONE", 1, False)
    assert "E1" not in got and "E2" not in got


def test_long_chain_resolves(spark):
    pairs = [(f"T{i:04d}", f"T{i + 1:04d}") for i in range(300)]
    got = {r[0]: r[1:] for r in rows_of(links.parent_roots(_links_df(spark, pairs)))}
    assert got["T0000"] == ("T0001", "T0300", 300, False)
    assert len(got) == 300


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_jobs_on_tables(spark, data_root, scale):
    raw = read_incidents(spark, f"{data_root}/{scale}/incidentes.parquet")
    rows = _dicts(raw)
    assert same_rows(rows_of(links.parent_roots(raw)), [tuple(r) for r in brute.parent_roots(rows)])
    assert same_rows(rows_of(links.incident_families(raw)), [tuple(r) for r in brute.incident_families(rows)])


def test_families_merge_components(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "c"), ("y", "z"), ("q", "q")]
    got = sorted(rows_of(links.incident_families(_links_df(spark, pairs))))
    assert got == [("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("x", "a", 4), ("y", "y", 2), ("z", "y", 2)]


def test_daily_open_tickets_replays_history(spark, data_root):
    import pyarrow.parquet as pq

    from ticketlens.operators import history
    from ticketlens.sources import read_exports

    path = f"{data_root}/sf0.001/exportacoes.parquet"
    rows = pq.read_table(path).to_pylist()
    got = rows_of(history.daily_open_tickets(read_exports(spark, path)))
    assert same_rows(got, brute.daily_open_tickets(rows))
