"""Lasting shifts in weekly ticket volume, as opposed to single odd days.

Spark counts the tickets per week and series. A series has one number per week, however many
tickets there are, so each is cut into stretches of steady volume by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import eligible, wallclock
from ticketlens.policy import DEFAULT_POLICY, Policy

# Fewest weeks in a stretch, and what a cut costs in units of ln(weeks) times the noise.
LEAST_WEEKS, CUT_COST = 8, 3.0


def stretches(weekly: np.ndarray, least: int = LEAST_WEEKS, cut_cost: float = CUT_COST) -> list[int]:
    """The first week of each stretch of a series.

    The cuts make the sum of squared deviations from each stretch's mean smallest, where every cut
    adds ``cut_cost`` x ln(weeks) x half the mean squared step between neighbouring weeks. Among equal
    sums, the fewest cuts win, then the earliest.
    """
    n = len(weekly)
    if n < 2 * least:
        return [0] if n else []
    total, squares = (np.append(0, np.cumsum(x)) for x in (weekly.astype(float), weekly.astype(float) ** 2))
    price = cut_cost * np.log(n) * np.mean(np.diff(weekly.astype(float)) ** 2) / 2
    slack = 1e-9 * (1 + squares[-1])
    # For each end: the smallest sum up to there and the starts of its stretches.
    best, starts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    for end in range(least, n + 1):
        first = np.arange(0, end - least + 1)
        spread = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first)
        sums = np.where(first > 0, best[first] + price, 0.0) + spread
        best[end] = sums.min()
        ways = ([*starts[i], int(i)] for i in first[sums <= best[end] + slack])
        starts[end] = min(ways, key=lambda way: (len(way), way))
    return starts[n]


def volume_shifts(tickets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per stretch of steady weekly volume: of all eligible tickets (``scope`` is 'all'), and of
    each product's.

    Weeks run from Monday to Sunday and lie wholly between the first and the last opening date.
    Tickets whose opening time does not parse are left out.
    """
    opened = tickets.where(eligible(policy)).select("produto", F.unix_date(wallclock("aberto").date).alias("_day")).where("_day is not null")
    first, last = opened.agg(F.min("_day"), F.max("_day")).first()
    # Day 0 is a Thursday, so Mondays are 4, 11, ...
    monday = 0 if first is None else first + (4 - first) % 7
    weeks = 0 if first is None else max(0, (last + 1 - monday) // 7)
    weekly = opened.withColumn("_week", F.floor((F.col("_day") - monday) / 7).cast("int")).where(F.col("_week").between(0, weeks - 1))
    products = opened.select(F.lit("product").alias("scope"), "produto").distinct()
    series = products.unionByName(opened.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("produto")).distinct())
    counts = weekly.groupBy("produto", "_week").agg(F.count("*").alias("_n"))
    both = counts.select(F.lit("product").alias("_scope"), F.col("produto").alias("_produto"), "_week", "_n").unionByName(
        counts.groupBy("_week").agg(F.sum("_n").alias("_n")).select(F.lit("all").alias("_scope"), F.lit(None).cast("string").alias("_produto"), "_week", "_n")
    )
    # A product without tickets in these weeks is a series of zeros.
    rows = series.join(both, (F.col("scope") == F.col("_scope")) & F.col("produto").eqNullSafe(F.col("_produto")), "left")

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        known, values = own.dropna(subset=["_week"]), np.zeros(weeks, np.int64)
        values[known["_week"].astype(int)] = known["_n"]
        starts = stretches(values)
        ends = [*starts[1:], weeks]
        return pd.DataFrame({
            "scope": own["scope"].iloc[0],
            "produto": own["produto"].iloc[0],
            "_first": [monday + 7 * i for i in starts],
            "_last": [monday + 7 * i - 1 for i in ends[: len(starts)]],
            "mean_daily": [values[i:j].sum() / (7 * (j - i)) for i, j in zip(starts, ends)],
        })

    found = rows.select("scope", "produto", "_week", "_n").groupBy("scope", "produto").applyInPandas(cut, "scope string, produto string, _first int, _last int, mean_daily double")
    return found.select(
        "scope", "produto", F.date_from_unix_date("_first").alias("first_day"), F.date_from_unix_date("_last").alias("last_day"), "mean_daily"
    )
