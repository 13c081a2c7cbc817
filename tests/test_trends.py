"""Survival curves, lasting shifts, stored daily sketches and the breach-risk model."""

import os
import tempfile
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ticketlens.operators import shifts, survival
from ticketlens.plans import jobs, stored
from ticketlens.session import job_dir
from ticketlens.sources.snapshots import current_snapshot


def test_open_tickets_count_while_they_are_known(spark):
    """Four tickets finish after 1, 2, 2 and 5 hours, and one is still open after 3."""
    rows = [("p", 3600 * h, "Encerrado", None) for h in (1, 2, 2, 5)] + [("p", None, "Novo", "01/01/2025 09:00:00"), ("p", None, "Encerrado", None), ("p", -1, "Encerrado", None)]
    tickets = spark.createDataFrame(rows, "prioridade string, duracao long, status string, aberto string")
    runs = spark.sql("select timestamp'2025-01-01 12:00:00 UTC' as exportado_em")
    got = {r.hours: (r.at_risk, round(r.unfinished_share, 6)) for r in survival.resolution_curves(tickets, runs, hours=6).collect()}
    assert got == {1: (4, 0.8), 2: (2, 0.4), 3: (1, 0.4), 4: (1, 0.4), 5: (0, 0.0), 6: (0, 0.0)}


def cut_by_hand(weekly, least, cost):
    """Every way to cut the series, the best by sum, then number of cuts, then earliest cuts."""
    n, found = len(weekly), []
    price = cost * np.log(n) * np.mean(np.diff(weekly) ** 2) / 2
    for cuts in range(n // least):
        for at in combinations(range(least, n - least + 1), cuts):
            starts = [0, *at]
            parts = [weekly[i:j] for i, j in zip(starts, [*at, n])]
            if min(map(len, parts)) >= least:
                found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * cuts, 6), cuts, starts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(8))
def test_shifts_match_every_way_to_cut(seed):
    rng = np.random.default_rng(seed)
    weekly = np.repeat(rng.integers(0, 12, 4), 5)[: rng.integers(12, 20)] + rng.integers(0, 3, 20)[:1]
    weekly = weekly + rng.integers(0, 4, len(weekly))
    assert shifts.stretches(weekly, least=3) == cut_by_hand(weekly.astype(float), 3, shifts.CUT_COST)


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    start = np.datetime64("2024-01-01")  # a Monday
    rows = []
    for week in range(40):
        for product, n in (("steady", 5), ("grows", 3 if week < 24 else 12)):
            day = (start + 7 * week).item().strftime("%d/%m/%Y")
            rows += [(product, f"{day} 10:00:00", "Encerrado", None, "2 - Alta")] * (n + week % 2)
    rows.append((None, (start + 279).item().strftime("%d/%m/%Y 10:00:00"), "Encerrado", None, "2 - Alta"))
    tickets = spark.createDataFrame(rows, "produto string, aberto string, status string, incidente_pai string, prioridade string")
    got = {}
    for r in shifts.volume_shifts(tickets).collect():
        got.setdefault((r.scope, r.produto), []).append(str(r.first_day))
    changed = ["2024-01-01", "2024-06-17"]
    assert {k: sorted(v) for k, v in got.items()} == {
        ("all", None): changed, ("product", "grows"): changed, ("product", "steady"): changed[:1], ("product", None): changed[:1],
    }
    assert shifts.volume_shifts(tickets.limit(0)).count() == 0


def test_ranges_are_answered_from_stored_days(spark, data_root):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{source}/exportacoes.parquet")
    table = pq.read_table(f"{data_root}/odd/exportacoes.parquet")
    late = pc.greater(pc.utf8_length(pc.coalesce(table["descricao_resumida"], "")), 30)
    for i, part in enumerate((table.filter(late), table.filter(pc.invert(late)))):
        pq.write_table(part, f"{source}/exportacoes.parquet/part-{i}.parquet")
        got = stored.active_tickets_by_range(spark, source).collect()
    exact = duckdb.connect()
    exact.execute("SET TimeZone = 'UTC'")
    for r in got:
        n = exact.execute(
            f"SELECT count(DISTINCT numero) FROM read_parquet('{source}/exportacoes.parquet/*') WHERE CAST(CAST(exportado_em AS TIMESTAMP) AS DATE) BETWEEN ? AND ?",
            [r.from_day, r.to_day],
        ).fetchone()[0]
        assert abs(r.approx_tickets - n) <= (1 if n < 50 else 0.02 * n)
    assert len(got) == 26
    days = current_snapshot(spark, job_dir(spark, "active_tickets", source)).read("sketches")
    assert days.count() == days.select("day").distinct().count() > 300
    none = spark.sql("select date'1999-01-01' as from_day, date'1999-12-31' as to_day")
    assert [tuple(r)[2] for r in stored.active_tickets_by_range(spark, source, none).collect()] == [0]


def test_risk_is_better_than_the_average(spark, data_root):
    got = jobs.breach_risk_model(spark, f"{data_root}/sf0.1").collect()
    every = {r.numero: r for r in jobs.enriched_incidents(spark, f"{data_root}/sf0.1").where("valido_kpi and aberto_ts is not null").collect()}
    tested = {r.numero for r in got}
    assert len(tested) == len(got) >= 300 and all(0 <= r.breach_risk <= 1 for r in got)
    learnt = [r.ola_violado for i, r in every.items() if i not in tested]
    share = sum(learnt) / len(learnt)
    error = np.mean([(r.breach_risk - r.ola_violado) ** 2 for r in got])
    assert error < np.mean([(share - r.ola_violado) ** 2 for r in got])


def test_no_risk_without_earlier_tickets(spark, data_root):
    one = jobs.raw_incidents(spark, f"{data_root}/sf0.001").limit(0)
    from ticketlens.operators.risk import breach_risk

    assert breach_risk(one).count() == 0
