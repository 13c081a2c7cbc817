"""Streaming jobs as functions of (spark, source_dir).

The extracts are the table that the batch jobs read: the file ``exportacoes.parquet``
in ``source_dir``, or all files in the folder of that name. Checkpoints and output tables live under the session's
shared state folder, in a sub-folder per job and input, so rerunning a job on
the same input resumes its checkpoint and returns the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.session import is_folder, job_dir, path_exists
from ticketlens.sources import source_path
from ticketlens.sources.snapshots import current_snapshot
from ticketlens.streaming import exports as S

EXPORTS = "exportacoes"
# Files per micro-batch: a backlog of extracts is drained in bounded batches.
FILES_PER_BATCH = 500


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    path = source_path(source_dir, EXPORTS)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no extracts at {path}")
    if is_folder(spark, path):
        return S.extract_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)
    return S.extract_stream(spark, source_dir, path.rsplit("/", 1)[1], FILES_PER_BATCH)


def stream_ingest_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every extract row exactly once in the landing table."""
    base = job_dir(spark, "stream_ingest_exports", source_path(source_dir, EXPORTS))
    return S.ingest(_stream(spark, source_dir), f"{base}/landing", f"{base}/checkpoint")


def _current_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = job_dir(spark, "stream_current_state", source_path(source_dir, EXPORTS))
    S.run_current_state(_stream(spark, source_dir), f"{base}/log", f"{base}/checkpoint")
    current, conflicts = S.current_state(spark, f"{base}/log")
    # New folders each time, so that results returned earlier stay readable.
    tables = current_snapshot(spark, f"{base}/tables").write("current", current).write("conflicts", conflicts)
    return tables.commit().read("current")


def stream_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket's latest extract row. Tickets whose latest rows conflict are left out and
    written to the table ``conflicts`` of the same snapshot."""
    return _current_state_job(spark, source_dir)


def stream_daily_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets closed per day by their current state."""
    return S.daily_closed(_current_state_job(spark, source_dir))


def stream_monthly_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible tickets and breaches per opening month and priority, by current state."""
    return S.monthly_breaches(_current_state_job(spark, source_dir))


def stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows breaking a basic rule, with the sorted rules they break."""
    base = job_dir(spark, "stream_quarantine", source_path(source_dir, EXPORTS))
    S.run_quarantine(_stream(spark, source_dir), f"{base}/routed", f"{base}/checkpoint")
    return S.quarantined(spark, f"{base}/routed")


def stream_asset_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct new tickets per asset and clock hour of opening."""
    base = job_dir(spark, "stream_asset_hourly", source_path(source_dir, EXPORTS))
    S.run_asset_hourly(_stream(spark, source_dir), f"{base}/log", f"{base}/checkpoint")
    return S.asset_hourly(spark, f"{base}/log").select(
        "item_de_configuracao", "window_start", F.col("new_tickets").cast("bigint").alias("new_tickets")
    )


def stream_breach_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per ticket that an extract shows unresolved past its time limit."""
    base = job_dir(spark, "stream_breach_alerts", source_path(source_dir, EXPORTS))
    S.run_breach_alerts(_stream(spark, source_dir), f"{base}/log", f"{base}/checkpoint")
    return S.breach_alerts(spark, f"{base}/log")
