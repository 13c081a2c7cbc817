"""Physical plan checks: no Python in the hot path, pushdown, pruning, top-k, broadcast."""

import pytest

from ticketlens.operators import enrich, quality, reports, targets
from ticketlens.plans import jobs
from ticketlens.sources import read_incidents, read_table, read_targets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_incidents(spark, f"{data_root}/sf0.01/incidentes.parquet")


def test_enrichment_is_one_pass_without_python(raw):
    p = plan(enrich.enrich_incidents(raw))
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)
    assert "WholeStageCodegen" in p or "*(" in p


@pytest.mark.parametrize(
    "job",
    ["seasonality", "critical_groups", "recurring_assets", "build_segment_features", "contract_violations",
     "column_profile", "breach_rollup", "as_of_state", "ticket_history", "repeat_incidents", "asset_episodes"],
)
def test_jobs_stay_in_the_jvm(spark, data_root, job):
    df = getattr(jobs, job)(spark, f"{data_root}/sf0.01")
    assert not any(n in plan(df) for n in PYTHON_NODES)


def test_top_k_is_planned(raw):
    assert "TakeOrderedAndProject" in plan(reports.recurring_assets(enrich.enrich_incidents(raw)))


@pytest.mark.parametrize("scoring", ["breach_attainment", "volume_attainment", "monthly_attainment"])
def test_band_table_is_broadcast(spark, data_root, raw, scoring):
    bands = read_targets(spark, f"{data_root}/sf0.01/metas_kpi.parquet")
    p = plan(getattr(targets, scoring)(enrich.enrich_incidents(raw), bands))
    assert "BroadcastExchange" in p and "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(raw):
    p = plan(quality.null_profile(raw))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<produto:string,categoria:string,item_de_configuracao:string,incidente_pai:string>" in scan


@pytest.mark.parametrize("job", ["repeat_incidents", "asset_episodes", "manual_after_alert"])
def test_asset_windows_partition_by_time_bucket(spark, data_root, job):
    p = plan(getattr(jobs, job)(spark, f"{data_root}/sf0.01"))
    windows = [line for line in p.splitlines() if "Window [" in line and "_bucket" in line]
    assert windows, p
    for line in p.splitlines():
        if "Exchange hashpartitioning(item_de_configuracao" in line and "_bucket" not in line:
            # Only the one-row-per-bucket carry of asset_episodes may shuffle by asset alone.
            assert job == "asset_episodes", line


@pytest.mark.parametrize(
    "job",
    ["as_of_state", "ticket_history", "team_handoffs", "export_file_audit", "repeat_incidents",
     "duplicate_ids", "column_profile", "critical_groups"],
)
def test_ticket_level_work_never_funnels_into_one_task(spark, data_root, job):
    p = plan(getattr(jobs, job)(spark, f"{data_root}/sf0.01"))
    assert "Exchange SinglePartition" not in p


def test_global_counts_merge_partial_rows(raw):
    # A global aggregate moves one partial row per partition into the final task.
    p = plan(quality.contract_violations(raw))
    assert "partial_count" in p and "Exchange SinglePartition" in p


def test_top_assets_are_not_gathered_in_one_task(spark, data_root):
    p = plan(jobs.approx_top_assets(spark, f"{data_root}/sf0.01"))
    assert "Window" not in p
    assert "BroadcastNestedLoopJoin" in p
