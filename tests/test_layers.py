"""Layer tables: namespaces, whole-table replacement and identical reruns."""

from tests.compare import rows_of, same_rows
from ticketlens.plans import jobs, layers
from ticketlens.sources import read_incidents, read_table


def _snapshot(spark):
    return {t: rows_of(read_table(spark, t)) for t in
            (layers.RAW_TABLE, layers.ENRICHED_TABLE, layers.FORECAST_TABLE, layers.SEGMENT_TABLE)}


def test_refresh_twice_gives_identical_tables(spark, data_root):
    source = f"{data_root}/odd"
    first_counts = dict((r.table_name, r.row_count) for r in jobs.refresh_all_layers(spark, source).collect())
    first = _snapshot(spark)
    # A run stopped after the raw layer, then a full rerun.
    jobs.ingest_bronze(spark, source)
    second_counts = dict((r.table_name, r.row_count) for r in jobs.refresh_all_layers(spark, source).collect())
    second = _snapshot(spark)
    assert first_counts == second_counts
    for t in first:
        assert same_rows(first[t], second[t]), t
    raw_rows = read_incidents(spark, f"{source}/incidentes.parquet").count()
    assert first_counts[layers.RAW_TABLE] == raw_rows == first_counts[layers.ENRICHED_TABLE]
    assert {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()} >= {"bronze", "silver", "gold"}


def test_bronze_is_the_export_unchanged(spark, data_root):
    source = f"{data_root}/odd"
    landed = jobs.ingest_bronze(spark, source)
    assert same_rows(rows_of(landed), rows_of(read_incidents(spark, f"{source}/incidentes.parquet")))


def test_quarantine_split_keeps_every_row(spark, data_root):
    source = f"{data_root}/odd"
    bad = jobs.quarantine_invalid_rows(spark, source)
    good = read_table(spark, jobs.VALID_TABLE)
    total = read_incidents(spark, f"{source}/incidentes.parquet").count()
    assert bad.count() + good.count() == total
    assert bad.where("size(reasons) = 0").count() == 0


def test_upsert_is_idempotent(spark, data_root):
    from ticketlens.operators import history
    from ticketlens.sources import read_exports

    source = f"{data_root}/sf0.001"
    feed = read_exports(spark, f"{source}/exportacoes.parquet")
    merged, _ = history.upsert(read_incidents(spark, f"{source}/incidentes.parquet"), feed)
    again, _ = history.upsert(merged, feed)
    assert same_rows(rows_of(merged), rows_of(again))


def test_refresh_in_a_second_session_replaces_the_tables(data_root):
    """A new session has an empty catalog but finds the old table folders."""
    import subprocess
    import sys
    import tempfile
    from pathlib import Path

    root = Path(__file__).resolve().parents[1]
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    script = (
        "import sys; sys.path.insert(0, sys.argv[1])\n"
        "from pyspark.sql import SparkSession\n"
        "from ticketlens.plans import jobs\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.warehouse.dir', sys.argv[2]).getOrCreate()\n"
        "print(sorted((r.table_name, r.row_count) for r in jobs.refresh_all_layers(s, sys.argv[3]).collect()))\n"
    )
    outputs = []
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", script, str(root), warehouse, f"{data_root}/odd"],
            capture_output=True, text=True, timeout=600,
        )
        assert done.returncode == 0, done.stderr[-2000:]
        outputs.append(done.stdout.strip().splitlines()[-1])
    assert outputs[0] == outputs[1]
