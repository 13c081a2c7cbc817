"""Exact medians and product ranks against plain Python, and the eligibility filter in the scan."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from ticketlens.operators import enrich, reports
from ticketlens.sources import read_incidents

# All tickets in this module are made up for the tests.
TICKETS = (
    "numero string, grupo_designado string, prioridade string, produto string, duracao long, "
    "valido_kpi boolean, ola_violado boolean"
)


def tickets(count: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            f"INC{i:07d}",
            rng.choice(["Redes", "Banco", None]),
            rng.choice(["2 - Alta", "3 - Média"]),
            rng.choice([None, *(f"produto {n:03d}" for n in range(int(rng.paretovariate(0.4)) % 200 + 1))]),
            rng.choice([None, *range(9)]),
            rng.random() < 0.9,
            rng.random() < 0.3,
        )
        for i in range(count)
    ]


def test_team_medians_match_plain_python(spark):
    rows = [*tickets(500), ("INC9999999", "Sem duração", "2 - Alta", None, None, True, False)]
    groups: dict[tuple, list[tuple]] = {}
    for row in rows:
        if row[5]:
            groups.setdefault((row[1], row[2]), []).append(row)
    found = {(r.grupo_designado, r.prioridade): r for r in reports.group_mttr(spark.createDataFrame(rows, TICKETS)).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        known = [row[4] for row in members if row[4] is not None]
        assert found[key].incidents == len(members)
        assert found[key].breaches == sum(row[6] for row in members)
        assert found[key].median_duration_s == (statistics.median(known) if known else None)
        assert found[key].mean_duration_s == (pytest.approx(statistics.mean(known)) if known else None)


def test_product_ranks_continue_across_ranges(spark):
    rows = tickets(3000)
    counts = Counter(row[3] for row in rows if row[5])
    order = sorted(counts, key=lambda p: (-counts[p], p is not None, p or ""))
    found = sorted(reports.pareto_products(spark.createDataFrame(rows, TICKETS)).collect(), key=lambda r: r.rank)
    assert [(r.produto, r.incidents, r.rank) for r in found] == [(p, counts[p], i + 1) for i, p in enumerate(order)]
    total = 0
    for row in found:
        total += row.incidents
        assert row.cumulative_share == pytest.approx(total / sum(counts.values()))


def test_no_products_give_no_ranks(spark):
    assert reports.pareto_products(spark.createDataFrame([], TICKETS)).collect() == []


def test_eligibility_filter_reaches_the_raw_scan(spark, data_root):
    raw = read_incidents(spark, f"{data_root}/sf0.01/incidentes.parquet")
    report = reports.seasonality(enrich.enrich_incidents(raw))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "coalesce" not in plan[plan.index("Filter") :].splitlines()[0]
    pushed = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status)" in pushed
