"""Time-ordered questions per asset: repeats, bursts, and manual tickets after alerts.

A window partitioned by asset alone would put every row of a hot asset (a
monitored load balancer can hold a large share of all tickets) into one task.
These operators instead partition by (asset, time bucket), where a bucket is as
long as the look-back the question needs, and copy each row once into the
following bucket as a *halo*. Every row then finds, in its own partition, all
rows within one look-back before it, so the answer is exact while a hot asset
spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import wallclock
from ticketlens.policy import DEFAULT_POLICY, Policy


def _with_halo(df: DataFrame, seconds: Column, span_s: int) -> DataFrame:
    """Each row in its own bucket (``_native`` true) and a copy in the next bucket."""
    bucket = F.floor(seconds / span_s)
    return df.select("*", bucket.alias("_bucket"), F.lit(True).alias("_native")).unionByName(
        df.select("*", (bucket + 1).alias("_bucket"), F.lit(False).alias("_native"))
    )


def _openings(raw: DataFrame) -> DataFrame:
    return raw.select("numero", "item_de_configuracao", "aberto_por", wallclock("aberto").ts.alias("aberto_ts"))


def repeat_incidents(raw: DataFrame, within_s: int = 86400) -> DataFrame:
    """Tickets opened at most ``within_s`` after the previous ticket on the same asset.

    Input is the distinct (ticket, asset, opening) triples, ordered per asset by
    opening time and then ticket id.
    """
    triples = (
        _openings(raw)
        .select("numero", "item_de_configuracao", "aberto_ts")
        .where(F.col("numero").isNotNull() & F.col("item_de_configuracao").isNotNull() & F.col("aberto_ts").isNotNull())
        .distinct()
        .withColumn("_s", F.unix_seconds("aberto_ts"))
    )
    w = Window.partitionBy("item_de_configuracao", "_bucket").orderBy("aberto_ts", "numero")
    prev = F.lag(F.struct(F.col("_s").alias("s"), F.col("numero").alias("n"))).over(w)
    return (
        _with_halo(triples, F.col("_s"), within_s)
        .withColumn("_prev", prev)
        .where(F.col("_native") & F.col("_prev").isNotNull())
        .withColumn("gap_s", F.col("_s") - F.col("_prev.s"))
        .where(F.col("gap_s") <= within_s)
        .select("numero", "item_de_configuracao", "aberto_ts", F.col("_prev.n").alias("previous_numero"), "gap_s")
    )


def asset_episodes(raw: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Bursts of tickets per asset: a new episode starts whenever an opening is more
    than ``gap_s`` after the previous one on the asset.

    1. Starts: the previous opening is found in the (asset, bucket) partition with
       its halo, as in ``repeat_incidents``.
    2. Each row's episode start is the latest start at or before it: within its
       bucket by a running max, otherwise carried from earlier buckets by a window
       over one row per (asset, bucket), which is bounded by the time span covered.
    3. Episodes are aggregated by (asset, start).
    """
    rows = (
        _openings(raw)
        .where(F.col("item_de_configuracao").isNotNull() & F.col("aberto_ts").isNotNull())
        .select("numero", "item_de_configuracao", "aberto_ts", F.unix_seconds("aberto_ts").alias("_s"))
    )
    # Rows opened at the same second are 0 s apart, so their order does not matter.
    by_bucket = Window.partitionBy("item_de_configuracao", "_bucket").orderBy("_s")
    flagged = (
        _with_halo(rows, F.col("_s"), gap_s)
        .withColumn("_prev_s", F.lag("_s").over(by_bucket))
        .where(F.col("_native"))
        .withColumn("_start", F.col("_prev_s").isNull() | (F.col("_s") - F.col("_prev_s") > gap_s))
    )
    running = by_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = flagged.withColumn("_own_start", F.max(F.when(F.col("_start"), F.col("_s"))).over(running))
    per_bucket = flagged.groupBy("item_de_configuracao", "_bucket").agg(
        F.max(F.when(F.col("_start"), F.col("_s"))).alias("_last_start")
    )
    earlier = Window.partitionBy("item_de_configuracao").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        "item_de_configuracao", "_bucket", F.max("_last_start").over(earlier).alias("_carried_start")
    )
    assigned = in_bucket.join(carried, ["item_de_configuracao", "_bucket"]).withColumn(
        "_episode", F.coalesce("_own_start", "_carried_start")
    )
    return (
        assigned.groupBy("item_de_configuracao", "_episode")
        .agg(
            F.min("aberto_ts").alias("episode_start"),
            F.max("aberto_ts").alias("episode_end"),
            F.count("numero").alias("incidents"),
            F.count_distinct("numero").alias("tickets"),
        )
        .select("item_de_configuracao", "episode_start", "episode_end", "incidents", "tickets")
    )


def manual_after_alert(raw: DataFrame, within_s: int = 1800, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Manual tickets opened at most ``within_s`` after a monitoring ticket on the same
    asset (at or before it), matched to the latest such alert, ties by greatest id."""
    cand = (
        _openings(raw)
        .where(
            F.col("numero").isNotNull()
            & F.col("item_de_configuracao").isNotNull()
            & F.col("aberto_ts").isNotNull()
            & F.col("aberto_por").isin(policy.manual_origin, policy.monitoring_origin)
        )
        .distinct()
        .withColumn("_s", F.unix_seconds("aberto_ts"))
        .withColumn("_alert", F.col("aberto_por") == policy.monitoring_origin)
    )
    # Alerts sort before manual tickets opened at the same second, so they count as
    # "at or before"; the running max of (time, id) picks the latest, then greatest id.
    w = (
        Window.partitionBy("item_de_configuracao", "_bucket")
        .orderBy("_s", F.col("_alert").desc(), "numero")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_alert = F.max(F.when(F.col("_alert"), F.struct(F.col("_s").alias("s"), F.col("numero").alias("n")))).over(w)
    return (
        _with_halo(cand, F.col("_s"), within_s)
        .withColumn("_match", latest_alert)
        .where(F.col("_native") & ~F.col("_alert") & F.col("_match").isNotNull())
        .withColumn("gap_s", F.col("_s") - F.col("_match.s"))
        .where(F.col("gap_s") <= within_s)
        .select(
            F.col("numero").alias("manual_numero"),
            "item_de_configuracao",
            F.col("aberto_ts").alias("manual_opened"),
            F.col("_match.n").alias("alert_numero"),
            "gap_s",
        )
    )
