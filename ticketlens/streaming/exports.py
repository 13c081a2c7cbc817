"""Streaming jobs over extract files landing in a folder.

Every job reads the folder as a file stream with the declared 22-column schema,
keeps a checkpoint, and runs with an available-now trigger: it processes every
file not yet committed in its checkpoint, then stops. Rerunning it, after a
stop at any point, resumes from the checkpoint.

- Appends use the file sink, whose commit log makes each micro-batch land
  exactly once.
- Current-state jobs keep, per ticket, two order-independent aggregates in the
  state store (see ``history.run_aggregates``), so late and out-of-order rows can
  never replace a newer change. They run in update mode: each micro-batch appends
  only the tickets it touched, with their new aggregates, to a change log under its
  batch id, so its cost follows the batch, not the number of tickets ever seen. A
  replayed batch rewrites its own folder. The current table is each ticket's newest
  log entry; because the aggregates only grow, that entry is the full state.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ticketlens.functions import breached, eligible, kpi_limit, wallclock, well_formed_id
from ticketlens.operators import history
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.schema import EXPORT_SCHEMA
from ticketlens.session import child_names, path_exists, setting


def extract_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of extract rows from the files in ``landing_dir`` matching ``pattern``."""
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append every extract row, unchanged, to the landing table exactly once."""
    _run(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    return stream.sparkSession.read.schema(EXPORT_SCHEMA).parquet(table_dir)


def state_aggregates(stream: DataFrame) -> DataFrame:
    """Per-ticket streaming state: see ``history.run_aggregates``."""
    return history.run_aggregates(stream)


def split_state(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, conflicting tickets) from the state aggregates."""
    return history.split_runs(state)


COMPACT_EVERY = 50


def _snapshot_ids(spark: SparkSession, log_dir: str) -> list[int]:
    """Batch ids of the complete snapshots of a change log."""
    ids = []
    for name in child_names(spark, f"{log_dir}_snapshots"):
        if name.startswith("upto=") and path_exists(spark, f"{log_dir}_snapshots/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _log_view(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """The newest complete snapshot plus every batch after it."""
    if not path_exists(spark, log_dir):
        return None
    log = spark.read.parquet(log_dir)
    snapshots = _snapshot_ids(spark, log_dir)
    if not snapshots:
        return log
    upto = snapshots[-1]
    snap = spark.read.parquet(f"{log_dir}_snapshots/upto={upto}")
    return snap.unionByName(log.where(F.col("batch") > upto))


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    newest = log.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("batch").alias("_b"))
    on = [log[k].eqNullSafe(newest[f"_{k}"]) for k in keys] + [log.batch == newest._b]
    return log.join(newest, on, "left_semi")


# Most bytes of extract files that a task reads. Extracts repeat themselves, so files are many times smaller than
# their rows in memory, which a task sorts by ticket.
TASK_BYTES = 8 << 20


def run_change_log(
    aggregated: DataFrame, log_dir: str, checkpoint_dir: str, keys: list[str], compact_every: int = COMPACT_EVERY
) -> None:
    """Run a streaming aggregation in update mode, appending each micro-batch's
    changed groups, with their new values, to ``log_dir`` under the batch id.

    Every ``compact_every`` batches the newest entry of every group is written as a
    snapshot (``<log_dir>_snapshots/upto=<batch>``), so readers scan the snapshot and
    the batches after it instead of the whole log. A replayed batch rewrites its own
    folder and snapshot, which hold the same rows.

    Tasks read ``TASK_BYTES`` at most, or one row group, so that their memory does not
    grow with the batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
        if batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            view = _log_view(spark, log_dir).where(F.col("batch") <= batch_id)
            _newest(view, keys).write.mode("overwrite").parquet(f"{log_dir}_snapshots/upto={batch_id}")

    with setting(aggregated.sparkSession, "spark.sql.files.maxPartitionBytes", str(TASK_BYTES)):
        _run(
            aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )


def latest_entries(spark: SparkSession, log_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Each group's entry from the latest batch that changed it (``schema`` when the
    log is still empty)."""
    view = _log_view(spark, log_dir)
    if view is None:
        return spark.createDataFrame([], schema)
    return _newest(view, keys).drop("batch")


def run_current_state(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Maintain the per-ticket state change log in ``log_dir``; read it with ``current_state``."""
    run_change_log(state_aggregates(stream), log_dir, checkpoint_dir, ["numero"], compact_every)


def current_state(spark: SparkSession, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current rows, conflicting tickets) from the state change log."""
    if _log_view(spark, log_dir) is None:
        empty = spark.createDataFrame([], EXPORT_SCHEMA).drop("arquivo")
        return empty, spark.createDataFrame([], "numero string, atualizado_em timestamp")
    return split_state(latest_entries(spark, log_dir, ["numero"], ""))


def daily_closed(current: DataFrame) -> DataFrame:
    """Tickets closed per day by their current row."""
    return (
        current.select(wallclock("encerrado").date.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("*").alias("closed_tickets"))
    )


def monthly_breaches(current: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible current tickets and breaches per opening year, month and priority."""
    wc = wallclock("aberto")
    elig = eligible(policy)
    return (
        current.where(elig & wc.ts.isNotNull())
        .groupBy(wc.year.alias("year"), wc.month.alias("month"), "prioridade")
        .agg(F.count("*").alias("incidents"), F.count_if(breached(policy, elig)).alias("breaches"))
    )


def quarantine_reasons(policy: Policy = DEFAULT_POLICY) -> Column:
    """Sorted rules an extract row breaks: id format, opening time, priority, status."""
    statuses = policy.open_status_labels + policy.status_labels
    tags = [
        F.when(F.col("numero").isNull() | ~well_formed_id("numero"), F.lit("format:numero")),
        F.when(wallclock("aberto").ts.isNull(), F.lit("datetime:aberto")),
        F.when(F.col("prioridade").isNull() | ~F.col("prioridade").isin(*policy.priority_labels), F.lit("values:prioridade")),
        F.when(F.col("status").isNull() | ~F.col("status").isin(*statuses), F.lit("values:status")),
    ]
    return F.array_sort(F.filter(F.array(*tags), lambda x: x.isNotNull()))


def run_quarantine(stream: DataFrame, routed_dir: str, checkpoint_dir: str) -> None:
    """Route rows that break a rule to quarantine and the others on as valid.

    Each micro-batch is written once, in one pass, under its batch id, with a
    ``route`` column ('quarantine' or 'valid'); a replayed batch replaces its own
    folder instead of adding to it. The route is a column rather than a folder
    partition so the write needs no sort. Read the routes with ``quarantined`` and
    ``passed``.
    """
    routed = stream.withColumn("reasons", quarantine_reasons()).withColumn(
        "route", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("valid"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{routed_dir}/batch={batch_id}")

    _run(
        routed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


ROUTED_SCHEMA = StructType(
    EXPORT_SCHEMA.fields
    + [
        StructField("reasons", ArrayType(StringType())),
        StructField("route", StringType()),
        StructField("batch", LongType()),
    ]
)


def _routed(spark: SparkSession, routed_dir: str, route: str) -> DataFrame:
    if not path_exists(spark, routed_dir):
        return spark.createDataFrame([], ROUTED_SCHEMA)
    return spark.read.schema(ROUTED_SCHEMA).parquet(routed_dir).where(F.col("route") == route)


def quarantined(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Quarantined extract rows: id, file, change time and the rules broken."""
    return _routed(spark, routed_dir, "quarantine").select("numero", "arquivo", "atualizado_em", "reasons")


def passed(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Extract rows that passed every rule, unchanged."""
    return _routed(spark, routed_dir, "valid").select(*EXPORT_SCHEMA.names)


def asset_hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct new tickets per asset and clock hour of opening, as a streaming aggregation.

    Each (asset, hour, ticket) is kept once in the deduplication state, then
    counted per (asset, hour); nothing is dropped as late.
    """
    opened = wallclock("aberto").ts
    return (
        stream.select("item_de_configuracao", "numero", opened.alias("aberto_ts"))
        .where(F.col("item_de_configuracao").isNotNull() & F.col("numero").isNotNull() & F.col("aberto_ts").isNotNull())
        .select("item_de_configuracao", F.window("aberto_ts", "1 hour").start.alias("window_start"), "numero")
        .dropDuplicates(["item_de_configuracao", "window_start", "numero"])
        .groupBy("item_de_configuracao", "window_start")
        .agg(F.count("*").alias("new_tickets"))
    )


HOURLY_KEYS = ["item_de_configuracao", "window_start"]
HOURLY_SCHEMA = "item_de_configuracao string, window_start timestamp, new_tickets bigint"


def run_asset_hourly(
    stream: DataFrame, log_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Maintain the hourly asset counts as a change log; read it with ``asset_hourly``."""
    run_change_log(asset_hourly_counts(stream), log_dir, checkpoint_dir, HOURLY_KEYS, compact_every)


def asset_hourly(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current hourly new-ticket counts per asset."""
    return latest_entries(spark, log_dir, HOURLY_KEYS, HOURLY_SCHEMA)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_SCHEMA = "numero string, first struct<at:bigint,changed:bigint,overdue:bigint,prioridade:string,grupo_designado:string>"


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started here keep their state in RocksDB, so it may outgrow the executors' memory."""
    return setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def first_overdue(stream: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per ticket, the first extract run that shows it open past its limit.

    Times and lengths for which the greater wins are kept negated, so the smallest row is the one
    to report. A smallest row does not depend on the order of arrival: a late extract with an
    earlier run replaces the alert, and nothing is dropped as late.
    """
    waiting = [x for x in policy.open_status_labels if x != policy.resolved_status]
    past = F.unix_micros("exportado_em") - F.unix_micros(wallclock("aberto").ts) - kpi_limit(policy) * 1_000_000
    row = F.struct(
        F.unix_micros("exportado_em").alias("at"),
        (-F.unix_micros("atualizado_em")).alias("changed"),
        (-F.floor(F.col("_past") / 1_000_000)).cast("bigint").alias("overdue"),
        "prioridade",
        "grupo_designado",
    )
    return (
        stream.where(F.col("numero").isNotNull() & F.col("status").isin(*waiting) & F.col("incidente_pai").isNull())
        .withColumn("_past", past)
        .where(F.col("_past") > 0)
        .groupBy("numero")
        .agg(F.min(row).alias("first"))
    )


def run_breach_alerts(stream: DataFrame, log_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY) -> None:
    """Maintain each ticket's alert as a change log; read it with ``breach_alerts``."""
    with state_on_disk(stream.sparkSession):
        run_change_log(first_overdue(stream), log_dir, checkpoint_dir, ["numero"], compact_every)


def breach_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """One alert per ticket that was ever seen open past its limit."""
    return latest_entries(spark, log_dir, ["numero"], ALERT_SCHEMA).select(
        "numero",
        "first.prioridade",
        "first.grupo_designado",
        F.timestamp_micros("first.at").alias("alerted_at"),
        (-F.col("first.overdue")).alias("overdue_s"),
    )
