"""Approximate and sampled summaries with stated error bounds.

These run in one aggregation pass with bounded per-group state (quantile
sketches, HyperLogLog++ registers), so their cost does not depend on how many
distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import instant_date
from ticketlens.operators.filters import eligible_only
from ticketlens.schema import TICKET_COLUMNS

# Rank error of the quantile sketch is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def duration_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of eligible durations per priority."""
    q = F.percentile_approx("duracao", [0.5, 0.9, 0.99], accuracy)
    return (
        eligible_only(enriched)
        .where(F.col("duracao").isNotNull())
        .groupBy("prioridade")
        .agg(F.count("*").alias("incidents"), q.alias("q"))
        .select(
            "prioridade",
            "incidents",
            F.col("q")[0].alias("p50_s"),
            F.col("q")[1].alias("p90_s"),
            F.col("q")[2].alias("p99_s"),
        )
    )


def approx_assets_per_segment(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact eligible volume and approximate distinct assets per product and category."""
    return (
        eligible_only(enriched)
        .groupBy("produto", "categoria")
        .agg(
            F.count("numero").alias("incidents"),
            F.approx_count_distinct("item_de_configuracao", rsd).alias("approx_assets"),
        )
    )


def approx_active_tickets_daily(exports: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct tickets in each UTC day's extracts."""
    return exports.groupBy(instant_date("exportado_em").alias("day")).agg(
        F.approx_count_distinct("numero", rsd).alias("approx_tickets")
    )


def top_assets(exports: DataFrame, share: float = 0.01) -> DataFrame:
    """Assets holding at least ``share`` of the rows that name an asset.

    Counts are aggregated map-side per partition and merged per asset, so the
    result is exact (a zero counting error) in one pass over the extracts; only
    one row per asset and partition is shuffled, however hot the asset is.
    """
    per = (
        exports.where(F.col("item_de_configuracao").isNotNull())
        .groupBy("item_de_configuracao")
        .agg(F.count("*").alias("approx_rows"))
    )
    # One row, so every task compares its own assets with it.
    total = per.agg(F.sum("approx_rows").alias("_total"))
    return per.join(F.broadcast(total), F.col("approx_rows") >= F.col("_total") * share).select(
        "item_de_configuracao", "approx_rows"
    )


def stratified_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Rows kept independently with probability ``fraction``, reproducible for a seed.

    Each row is decided by a hash of the seed, its file and its position there, so the
    sample does not depend on how files are split into tasks. One rate for all rows keeps
    each priority stratum at that rate, NULL priority included. ``raw`` must be read from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return raw.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000)).select(*TICKET_COLUMNS)
