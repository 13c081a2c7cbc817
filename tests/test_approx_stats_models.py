"""Error bounds of the approximate jobs, the chi-square test, and the models."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ticketlens.functions import instant_date
from ticketlens.functions.stats import chi2_upper_tail
from ticketlens.operators import approx, enrich, stats
from ticketlens.sources import read_exports, read_incidents


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_duration_quantiles_rank_bound(spark, source):
    e = enrich.enrich_incidents(read_incidents(spark, f"{source}/incidentes.parquet"))
    values = defaultdict(list)
    for r in e.where("valido_kpi AND duracao IS NOT NULL").select("prioridade", "duracao").collect():
        values[r.prioridade].append(r.duracao)
    for r in approx.duration_quantiles(e).collect():
        xs = sorted(values[r.prioridade])
        n = len(xs)
        assert r.incidents == n
        assert r.p50_s <= r.p90_s <= r.p99_s
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_active_tickets_within_bound(spark, source):
    ex = read_exports(spark, f"{source}/exportacoes.parquet")
    exact = {r.day: r.n for r in ex.groupBy(instant_date("exportado_em").alias("day")).agg(F.count_distinct("numero").alias("n")).collect()}
    got = {r.day: r.approx_tickets for r in approx.approx_active_tickets_daily(ex).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 50 else 0.02 * n), day


def test_heavy_hitters(spark, source):
    ex = read_exports(spark, f"{source}/exportacoes.parquet")
    counts = Counter(r.item_de_configuracao for r in ex.select("item_de_configuracao").collect() if r.item_de_configuracao)
    total = sum(counts.values())
    got = {r.item_de_configuracao: r.approx_rows for r in approx.top_assets(ex).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(c - counts[a]) <= 0.001 * total for a, c in got.items())


def test_stratified_sample_bounds_and_seed(spark, data_root):
    raw = read_incidents(spark, f"{data_root}/sf0.1/incidentes.parquet")
    a = sorted(map(tuple, approx.stratified_sample(raw, seed=11).collect()), key=str)
    b = sorted(map(tuple, approx.stratified_sample(raw, seed=11).collect()), key=str)
    assert a == b
    sizes = Counter(r[1] for r in a)
    strata = Counter(r.prioridade for r in raw.select("prioridade").collect())
    population = Counter(map(tuple, raw.collect()))
    assert all(population[r] >= c for r, c in Counter(a).items())
    for p, n in strata.items():
        assert abs(sizes.get(p, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


@pytest.mark.parametrize("x", [0.1, 1.0, 2.5, 7.0, 20.0, 80.0])
def test_chi2_tail_closed_forms(x):
    assert chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)
    assert chi2_upper_tail(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-9)
    assert chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-7)
    assert chi2_upper_tail(0.0, 3) == 1.0


def test_association_matches_direct_computation(spark, source):
    raw = read_incidents(spark, f"{source}/incidentes.parquet")
    pairs = [(r.status, r.aberto_por) for r in raw.select("status", "aberto_por").collect()
             if r.status is not None and r.aberto_por is not None]
    n = len(pairs)
    cells = Counter(pairs)
    rows = Counter(s for s, _ in pairs)
    cols = Counter(o for _, o in pairs)
    stat = sum((cells.get((s, o), 0) - rows[s] * cols[o] / n) ** 2 / (rows[s] * cols[o] / n) for s in rows for o in cols)
    dof = (len(rows) - 1) * (len(cols) - 1)
    r = stats.status_origin_association(raw).first()
    assert (r.rows, r.degrees_of_freedom) == (n, dof)
    assert r.statistic == pytest.approx(stat, rel=1e-9)
    assert r.p_value == pytest.approx(chi2_upper_tail(stat, dof), rel=1e-9, abs=1e-300)


def test_association_degenerate(spark, source):
    raw = read_incidents(spark, f"{source}/incidentes.parquet").where(F.col("aberto_por") == "Manual")
    r = stats.status_origin_association(raw).first()
    assert (r.statistic, r.p_value) == (0.0, 1.0)
