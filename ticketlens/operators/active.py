"""Distinct tickets active in any range of dates, from one stored sketch per date.

A sketch (HyperLogLog) has a fixed greatest size and can be merged: the tickets of a year are
those of its days put together, where a ticket that is active on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import instant_date

# 2^16 one-byte registers a day: a standard error of 0.4%.
PRECISION = 16


def daily_sketches(exports: DataFrame) -> DataFrame:
    """``day`` and the ``sketch`` of the tickets with extract rows on it. Rows without an id count for none."""
    return exports.groupBy(instant_date("exportado_em").alias("day")).agg(F.hll_sketch_agg("numero", F.lit(PRECISION)).alias("sketch"))


def with_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored sketches with those of new extracts merged in; other dates stay as they are."""
    touched = new.select(F.col("day").alias("_day"))
    same = stored.join(touched, F.col("day") == F.col("_day"), "left_anti")
    old = stored.join(touched, F.col("day") == F.col("_day"), "left_semi")
    merged = old.unionByName(new).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return same.unionByName(merged)


def calendar_ranges(sketches: DataFrame) -> DataFrame:
    """All calendar months and years, each in full, from the first to the last stored date."""
    span = sketches.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    made = [
        span.select(F.explode(F.sequence(F.trunc("a", unit), F.trunc("b", unit), F.expr(f"interval {months} months"))).alias("from_day")).select(
            "from_day", F.date_sub(F.add_months("from_day", months), 1).alias("to_day")
        )
        for unit, months in (("month", 1), ("year", 12))
    ]
    return made[0].unionByName(made[1])


def active_by_range(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """The estimated number of distinct tickets active from ``from_day`` to ``to_day``, both included."""
    inside = F.col("day").between(F.col("from_day"), F.col("to_day"))
    return (
        ranges.join(sketches, inside, "left").groupBy("from_day", "to_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("_n"))
        .select("from_day", "to_day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("approx_tickets"))
    )
