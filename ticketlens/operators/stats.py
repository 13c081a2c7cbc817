"""Test of association between ticket status and opening origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.stats import chi2_sf


def status_origin_association(raw: DataFrame, a: str = "status", b: str = "aberto_por") -> DataFrame:
    """Pearson's chi-square test of independence between two label columns.

    Uses sum((O - E)^2 / E) = n * sum(O^2 / (row * col)) - n, so only observed
    cells are needed: the contingency counts and both margins are aggregated in
    Spark (margins are one row per label), and one global aggregate yields the
    statistic. With fewer than two labels on either side, the statistic is 0 and
    the p-value 1.
    """
    both = raw.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = both.groupBy(a, b).agg(F.count("*").alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("r"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("c"))
    joined = cells.join(rows, a).join(cols, b)
    summary = joined.agg(
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("r").cast("double") * F.col("c"))).alias("s"),
        F.sum("o").alias("n"),
        F.count_distinct(a).alias("ka"),
        F.count_distinct(b).alias("kb"),
    )
    dof = ((F.col("ka") - 1) * (F.col("kb") - 1)).cast("int")
    degenerate = (F.col("ka") < 2) | (F.col("kb") < 2) | F.col("n").isNull()
    stat = F.when(degenerate, F.lit(0.0)).otherwise(F.greatest(F.col("n") * F.col("s") - F.col("n"), F.lit(0.0)))
    return summary.select(
        stat.alias("statistic"),
        F.when(F.col("n").isNull(), F.lit(0)).otherwise(dof).alias("degrees_of_freedom"),
        F.when(degenerate, F.lit(1.0)).otherwise(chi2_sf(stat, dof.cast("double"))).alias("p_value"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"),
    )
