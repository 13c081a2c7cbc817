"""Annual KPI targets: yearly and monthly counts scored against target bands.

A band is (measure, priority, minimo, maximo, score) with inclusive bounds and
a NULL maximo meaning no upper bound. Counts are aggregated first, then joined
to the bands on priority with a range condition; the planner picks the join by
the size of the band table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.filters import focus_with_year
from ticketlens.policy import DEFAULT_POLICY, Policy


def bands_of(targets: DataFrame, measure: str) -> DataFrame:
    return targets.where(F.col("medida") == measure).select(
        F.col("prioridade").alias("_band_prio"), "minimo", "maximo", "atingimento_pct"
    )


def score(counts: DataFrame, value: str, bands: DataFrame, out: str = "attainment_pct") -> DataFrame:
    """Adds the score of the band holding ``value`` for the row's priority (NULL if none)."""
    cond = (
        (counts.prioridade == bands._band_prio)
        & (F.col(value) >= bands.minimo)
        & (bands.maximo.isNull() | (F.col(value) <= bands.maximo))
    )
    return counts.join(bands, cond, "left").drop("_band_prio", "minimo", "maximo").withColumnRenamed(
        "atingimento_pct", out
    )


def _yearly(enriched: DataFrame, policy: Policy) -> DataFrame:
    return (
        focus_with_year(enriched, policy)
        .groupBy(F.year("data_abertura").alias("year"), "prioridade")
        .agg(
            F.count_if(F.col("ola_violado")).alias("breaches"),
            F.count("numero").alias("incidents"),
        )
    )


def breach_attainment(enriched: DataFrame, targets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Yearly focus-priority breaches scored against the annual breach bands."""
    counts = _yearly(enriched, policy).select("year", "prioridade", "breaches")
    return score(counts, "breaches", bands_of(targets, policy.breach_measure)).select(
        "year", "prioridade", "breaches", "attainment_pct"
    )


def volume_attainment(enriched: DataFrame, targets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Yearly focus-priority handled (eligible) volume scored against the annual volume bands."""
    counts = _yearly(enriched, policy).select("year", "prioridade", "incidents")
    return score(counts, "incidents", bands_of(targets, policy.volume_measure)).select(
        "year", "prioridade", "incidents", "attainment_pct"
    )


def monthly_attainment(enriched: DataFrame, targets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly and year-to-date volume and breaches, each scored against the
    full-year bands without pro-rating."""
    monthly = (
        focus_with_year(enriched, policy)
        .groupBy(F.year("data_abertura").alias("year"), F.col("mes").alias("month"), "prioridade")
        .agg(F.count("numero").alias("incidents"), F.count_if(F.col("ola_violado")).alias("breaches"))
    )
    ytd = Window.partitionBy("year", "prioridade").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_ytd = monthly.withColumns(
        {"ytd_incidents": F.sum("incidents").over(ytd), "ytd_breaches": F.sum("breaches").over(ytd)}
    )
    scored = score(with_ytd, "ytd_incidents", bands_of(targets, policy.volume_measure), "volume_attainment_pct")
    scored = score(scored, "ytd_breaches", bands_of(targets, policy.breach_measure), "breach_attainment_pct")
    return scored.select(
        "year",
        "month",
        "prioridade",
        "incidents",
        "breaches",
        F.col("ytd_incidents").cast("bigint").alias("ytd_incidents"),
        F.col("ytd_breaches").cast("bigint").alias("ytd_breaches"),
        "volume_attainment_pct",
        "breach_attainment_pct",
    )
