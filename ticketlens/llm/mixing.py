"""Mix sources to target weights by Sainte-Lague apportionment.

All words are divided into equal blocks, and the blocks are allotted to the sources
like seats to parties: always to the highest quotient of the source's target and the
next odd number. That gives every source a whole number of blocks, which is then split
over its shards, again in whole blocks.

A shard is a seeded random share of a source's documents, in seeded random order. Its
blocks are taken from the front of that order, after as many full passes as the quota
holds. Only the document at the cut is taken in part. A source of any size is so spread
over many small shards, and the same input and seed always give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import WORD, whole
from ticketlens.session import checkpointed

SEED = 20
MOST_SHARDS = 4096


def _key() -> Column:
    """Seeded place of a row in its source; rows equal in id and text share it."""
    return F.xxhash64(F.lit(SEED), F.col("doc_id"), whole("text"))


def _shard(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.col("_shards"))


def _all(*order: Column) -> Window:
    # One row per source: a catalogue of sources, not data that grows with the documents.
    w = Window.partitionBy(F.lit(0))
    return w.orderBy(*order) if order else w


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``_nth`` (place by code point, NULL last) and ``target`` to rows of ``_source`` and ``source_size``.

    Sources weigh ``weights`` in turn and share all words. No target exceeds ``most`` times
    its source's size; what the capped sources leave is shared by weight among the others.
    """
    cap, weight = F.col("_cap"), F.col("_weight")
    ranked = sources.withColumn("_nth", F.row_number().over(_all(F.asc_nulls_last("_source")))).withColumns(
        {"_cap": most * F.col("source_size"), "_weight": F.get(F.array(*map(F.lit, map(float, weights))), (F.col("_nth") - 1) % len(weights))}
    )
    # Sources reach their cap in the order of cap / weight. _level is what a unit of weight gets
    # once all earlier ones are capped; the first source that stays under its cap sets the level.
    before = _all(cap / weight, F.col("_nth")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(_all()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = ranked.withColumn("_level", left / (F.sum(weight).over(_all()) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))))
    level = F.max(F.when(cap > weight * F.col("_level"), F.col("_level"))).over(_all())
    return levels.withColumn("target", F.coalesce(F.least(cap, weight * level), cap)).drop("_cap", "_weight", "_level")


def apportion(targets: DataFrame, block_words: int) -> DataFrame:
    """Adds ``_blocks``: how many of all blocks each source gets by Sainte-Lague's highest quotients.

    Starts from each target's rounded share, which is within a few blocks of the result, and
    then gives or takes the contested blocks one quotient at a time.
    """
    share = F.col("target") / block_words
    whole_blocks = F.floor(share + 0.5)
    near = targets.withColumn("_near", whole_blocks).withColumn(
        "_gap", F.floor(F.sum("target").over(_all()) / block_words + 0.5) - F.sum("_near").over(_all())
    )
    reach = F.ceil((F.abs("_gap") + F.count("*").over(_all())) * F.col("target") / F.sum("target").over(_all()))
    odd = F.when(F.col("_gap") > 0, 2 * (F.col("_near") + F.col("_i")) + 1).otherwise(2 * (F.col("_near") - F.col("_i")) - 1)
    contested = (
        near.withColumn("_reach", reach)
        .where((F.col("_gap") != 0) & (F.col("target") > 0))
        .select("_nth", "target", "_near", "_gap", F.explode(F.sequence(F.lit(0), F.col("_reach").cast("int"))).alias("_i"))
        .withColumn("_quotient", F.when(odd > 0, F.col("target") / odd) * F.signum("_gap"))
        .where(F.col("_quotient").isNotNull())
        .withColumn("_place", F.row_number().over(_all(F.desc("_quotient"), F.col("_nth"))))
        .where(F.col("_place") <= F.abs("_gap"))
        .groupBy("_nth")
        .agg(F.sum(F.signum("_gap")).cast("long").alias("_more"))
    )
    return near.join(contested, "_nth", "left").select(
        "_source", "source_size", "target", "_nth", (F.col("_near") + F.coalesce("_more", F.lit(0))).alias("_blocks")
    )


@dataclass(frozen=True)
class Mix:
    """``sources``: a row per source with its target. ``cuts``: a row per shard with its full passes
    and the place of its cut. ``rows``: id, source, size and place of every document."""

    sources: DataFrame
    cuts: DataFrame
    rows: DataFrame


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, block_words: int = 16, shard_words: int = 1 << 16
) -> Mix:
    """Decide what the mix takes, from sizes alone; texts are read once and not moved."""
    size = F.regexp_count(whole("text"), F.lit(WORD)).cast("long")
    rows = checkpointed(documents.select("doc_id", F.col("source").alias("_source"), size.alias("_size"), _key().alias("_key")))
    sources = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    sources = apportion(source_targets(sources, weights, most), block_words)
    shards = F.least(F.ceil(F.col("source_size") / shard_words), F.lit(MOST_SHARDS)).cast("int")
    sources = checkpointed(sources.withColumn("_shards", F.greatest(shards, F.lit(1))))

    placed = _with_source(rows, sources)
    shard = Window.partitionBy("_nth", "_shard")
    places = (
        placed.groupBy("_nth", "_shard", "_key", "source_size", "_blocks")
        .agg(F.sum("_size").alias("_words"))
        .withColumns({"_end": F.sum("_words").over(shard.orderBy("_key")), "_total": F.sum("_words").over(shard)})
    )
    # The source's blocks are split over its shards (MOST_SHARDS at most) by running totals.
    totals = placed.groupBy("_nth", "_shard", "source_size", "_blocks").agg(F.sum("_size").alias("_total")).where("_total > 0")
    upto = F.sum("_total").over(Window.partitionBy("_nth").orderBy("_shard"))

    def blocks(words: Column) -> Column:
        return F.floor(F.col("_blocks") * (words / F.col("source_size")) + 0.5)

    quota = F.least(blocks(upto) * block_words - blocks(upto - F.col("_total")) * block_words, most * F.col("_total"))
    quotas = totals.withColumn("_quota", quota).select(
        F.col("_nth").alias("_n"), F.col("_shard").alias("_s"),
        F.floor(F.col("_quota") / F.col("_total")).alias("_passes"), (F.col("_quota") % F.col("_total")).alias("_rest"),
    )
    start = F.col("_end") - F.col("_words")
    at_cut = places.select("_nth", "_shard", "_key", "_words", "_end").join(
        quotas, (F.col("_nth") == F.col("_n")) & (F.col("_shard") == F.col("_s"))
    )
    # The row at the cut is where the rest begins to run out; it may lie at the very start.
    cuts = at_cut.where((F.col("_words") > 0) & (start <= F.col("_rest")) & (F.col("_rest") < F.col("_end"))).select(
        F.col("_n"), F.col("_s"), "_passes", F.col("_key").alias("_cut"), ((F.col("_rest") - start) / F.col("_words")).alias("_part")
    )
    return Mix(sources, checkpointed(cuts), rows)


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    own = sources.select(F.col("_source").alias("_named"), "source_size", "target", "_nth", "_blocks", "_shards")
    return rows.join(own, F.col("_source").eqNullSafe(F.col("_named"))).withColumn("_shard", _shard(F.col("_key")))


def _shares(rows: DataFrame, mix: Mix) -> DataFrame:
    """Adds ``_times`` (full passes over the row) and ``_extra`` (the share of one more pass)."""
    extra = F.when(F.col("_key") < F.col("_cut"), 1.0).when(F.col("_key") == F.col("_cut"), F.col("_part")).otherwise(0.0)
    joined = _with_source(rows, mix.sources).join(mix.cuts, (F.col("_nth") == F.col("_n")) & (F.col("_shard") == F.col("_s")), "left")
    return joined.withColumns({"_times": F.coalesce("_passes", F.lit(0)), "_extra": extra})


def taken_words(mix: Mix) -> DataFrame:
    """Every row's ``size`` and how many of its words the mix takes, repeats counted (``taken``),
    with its source's size and target."""
    taken = F.col("_times") * F.col("_size") + F.floor(F.col("_extra") * F.col("_size") + 1e-6)
    return _shares(mix.rows, mix).select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the one at a cut
    taken whole or not at all, whichever is nearer. Documents without words are in no block."""
    rows = documents.select(F.struct("*").alias("_row"), F.col("source").alias("_source"), _key().alias("_key"))
    times = (F.col("_times") + F.floor(F.col("_extra") + 0.5)).cast("int")
    return _shares(rows, mix).where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select("_row.*")
