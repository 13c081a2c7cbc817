"""Streaming jobs: resumed runs over files arriving out of order equal one batch run."""

import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, rows_of, same_rows
from ticketlens.functions import wallclock
from ticketlens.operators import history
from ticketlens.plans import streams
from ticketlens.plans.sql import statements
from ticketlens.schema import EXPORT_COLUMNS
from ticketlens.sources import read_exports
from ticketlens.streaming import exports as S

N_FILES = 6


@pytest.fixture(scope="module")
def extract_files(data_root):
    """The sf0.001 extracts split into files by extract name, newest files first."""
    table = pq.read_table(f"{data_root}/sf0.001/exportacoes.parquet")
    names = sorted(set(table.column("arquivo").to_pylist()), reverse=True)
    chunk = -(-len(names) // N_FILES)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for i in range(N_FILES):
        part = names[i * chunk:(i + 1) * chunk]
        mask = pc.is_in(table.column("arquivo"), value_set=pa.array(part))
        path = f"{folder}/extract_{i:02d}.parquet"
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def _landing(paths):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths:
        shutil.copy(p, folder)
    return folder


def _add(folder, paths):
    for p in paths:
        shutil.copy(p, folder)


def _state_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_resumes_without_loss_or_duplication(spark, extract_files, data_root):
    landing = _landing(extract_files[:2])
    state = _state_dir()
    first = S.ingest(S.extract_stream(spark, landing, max_files_per_trigger=1), f"{state}/t", f"{state}/c")
    assert first.count() > 0
    _add(landing, extract_files[2:])
    S.ingest(S.extract_stream(spark, landing, max_files_per_trigger=2), f"{state}/t", f"{state}/c")
    again = S.ingest(S.extract_stream(spark, landing), f"{state}/t", f"{state}/c")
    expected = rows_of(read_exports(spark, f"{data_root}/sf0.001/exportacoes.parquet"))
    assert same_rows(rows_of(again.select(*EXPORT_COLUMNS)), expected)


def _two_phase(spark, extract_files, run):
    landing = _landing(extract_files[: N_FILES // 2])
    state = _state_dir()
    run(S.extract_stream(spark, landing, max_files_per_trigger=1), state)
    _add(landing, extract_files[N_FILES // 2:])
    run(S.extract_stream(spark, landing, max_files_per_trigger=2), state)
    return state


def test_current_state_and_derived_tables(spark, extract_files, data_root):
    def run(stream, state):
        S.run_current_state(stream, f"{state}/log", f"{state}/c", compact_every=2)

    state = _two_phase(spark, extract_files, run)
    batch = read_exports(spark, f"{data_root}/sf0.001/exportacoes.parquet")
    expected, expected_conflicts = history.latest_state_with_runs(batch)
    current, conflicts = S.current_state(spark, f"{state}/log")
    assert spark.read.parquet(f"{state}/log").select("batch").distinct().count() > 1
    assert S._snapshot_ids(spark, f"{state}/log")
    assert same_rows(rows_of(current), rows_of(expected))
    assert same_rows(rows_of(conflicts), rows_of(expected_conflicts))
    assert same_rows(rows_of(S.daily_closed(current)), rows_of(S.daily_closed(expected)))
    assert same_rows(rows_of(S.monthly_breaches(current)), rows_of(S.monthly_breaches(expected)))
    # The latest state equals the state as of the last extract run.
    as_of = history.as_of_state(batch, "2100-01-01 00:00:00")
    assert same_rows(rows_of(as_of), rows_of(current.drop("exportado_em")))


def test_quarantine_routes_every_row_once(spark, extract_files, data_root):
    def run(stream, state):
        S.run_quarantine(stream, f"{state}/r", f"{state}/c")

    state = _two_phase(spark, extract_files, run)
    batch = read_exports(spark, f"{data_root}/sf0.001/exportacoes.parquet").withColumn("reasons", S.quarantine_reasons())
    bad = S.quarantined(spark, f"{state}/r")
    good = S.passed(spark, f"{state}/r")
    assert same_rows(rows_of(bad), rows_of(batch.where(F.size("reasons") > 0).select("numero", "arquivo", "atualizado_em", "reasons")))
    assert same_rows(rows_of(good), rows_of(batch.where(F.size("reasons") == 0).select(*EXPORT_COLUMNS)))


def test_asset_hourly_counts_distinct_tickets(spark, extract_files, data_root):
    def run(stream, state):
        S.run_asset_hourly(stream, f"{state}/log", f"{state}/c", compact_every=3)

    state = _two_phase(spark, extract_files, run)
    batch = read_exports(spark, f"{data_root}/sf0.001/exportacoes.parquet")
    ts = wallclock("aberto").ts
    expected = (
        batch.where(F.col("item_de_configuracao").isNotNull() & F.col("numero").isNotNull() & ts.isNotNull())
        .groupBy("item_de_configuracao", F.date_trunc("hour", ts).alias("window_start"))
        .agg(F.count_distinct("numero").alias("new_tickets"))
    )
    assert same_rows(rows_of(S.asset_hourly(spark, f"{state}/log")), rows_of(expected))


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_jobs_match_batch_on_odd_rows(spark, data_root, scale):
    from ticketlens.plans import streams

    source = f"{data_root}/{scale}"
    batch = read_exports(spark, f"{source}/exportacoes.parquet")
    current, _ = history.latest_state_with_runs(batch)
    assert same_rows(rows_of(streams.stream_current_state(spark, source)), rows_of(current))
    assert same_rows(rows_of(streams.stream_daily_closed(spark, source)), rows_of(S.daily_closed(current)))
    assert same_rows(rows_of(streams.stream_monthly_breaches(spark, source)), rows_of(S.monthly_breaches(current)))
    assert same_rows(rows_of(streams.stream_ingest_exports(spark, source)), rows_of(batch))
    hourly = streams.stream_asset_hourly(spark, source)
    assert hourly.count() > 0
    tagged = batch.withColumn("reasons", S.quarantine_reasons()).where(F.size("reasons") > 0)
    assert same_rows(
        rows_of(streams.stream_quarantine(spark, source)),
        rows_of(tagged.select("numero", "arquivo", "atualizado_em", "reasons")),
    )


def test_alerts_do_not_depend_on_arrival(spark, extract_files, data_root):
    """The newest extracts arrive first, so earlier runs correct the alerts of later ones."""

    def run(stream, state):
        S.run_breach_alerts(stream, f"{state}/log", f"{state}/c", compact_every=2)

    state = _two_phase(spark, extract_files, run)
    got = rows_of(S.breach_alerts(spark, f"{state}/log"))
    cols, expected = duck_rows(f"{data_root}/sf0.001", statements()["stream_breach_alerts"])
    assert S.breach_alerts(spark, f"{state}/log").columns == cols
    assert expected and same_rows(got, expected)
    assert S.breach_alerts(spark, f"{state}/none").count() == 0


def test_results_stay_readable_when_another_job_runs(spark, data_root):
    source = f"{data_root}/sf0.001"
    first = streams.stream_current_state(spark, source)
    before = rows_of(first)
    streams.stream_daily_closed(spark, source).collect()
    assert same_rows(rows_of(first), before)


@pytest.fixture
def small_tasks(data_root, monkeypatch):
    """A folder with one extract file of many row groups, and tasks that read a few of them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pq.read_table(f"{data_root}/sf0.001/exportacoes.parquet"), f"{folder}/extract.parquet", row_group_size=500)
    monkeypatch.setattr(S, "TASK_BYTES", 20_000)
    return folder


def test_a_large_file_is_spread_over_tasks(spark, small_tasks):
    state = _state_dir()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    tasks = S.extract_stream(spark, small_tasks).select(F.spark_partition_id().alias("task")).groupBy("task").count()
    S.run_change_log(tasks, f"{state}/log", f"{state}/c", ["task"])
    assert spark.read.parquet(f"{state}/log").count() > 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_current_state_does_not_depend_on_how_files_are_split(spark, small_tasks):
    state = _state_dir()
    S.run_current_state(S.extract_stream(spark, small_tasks), f"{state}/log", f"{state}/c")
    expected, expected_conflicts = history.latest_state_with_runs(read_exports(spark, small_tasks))
    current, conflicts = S.current_state(spark, f"{state}/log")
    assert same_rows(rows_of(current), rows_of(expected))
    assert same_rows(rows_of(conflicts), rows_of(expected_conflicts))
