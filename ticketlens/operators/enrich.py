"""Row-level enrichment: parsed times, calendar columns and recomputed KPI flags.

All of it is projection: no shuffle, one pass, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import (
    DATETIME_FORMAT,
    any_limit,
    breached,
    decode_flag,
    eligible,
    seconds_between,
    wallclock,
)
from ticketlens.policy import DEFAULT_POLICY, Policy


def parse_opened(
    df: DataFrame,
    format: str = DATETIME_FORMAT,
    strict: bool = False,
    text: str = "aberto",
    out: str = "aberto_ts",
) -> DataFrame:
    """Adds the parsed opening time and keeps the text column.

    Malformed text (other layouts, stray spaces, impossible dates) gives NULL; with
    ``strict`` the job fails on the first malformed non-NULL value instead. The
    export's own layout is parsed from its integer fields as UTC wall-clock time;
    any other ``format`` uses Spark's pattern parser in the session time zone.
    """
    if format == DATETIME_FORMAT:
        ts = wallclock(text).ts
    else:
        ts = F.try_to_timestamp(F.col(text), F.lit(format))
    if strict:
        bad = F.col(text).isNotNull() & ts.isNull()
        ts = F.when(bad, F.raise_error(F.concat(F.lit("malformed date-time: "), F.col(text)))).otherwise(ts)
    return df.withColumn(out, ts)


def weekend_flag(df: DataFrame, day_of_week: str = "dia_semana", days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Adds ``is_fim_semana``: 1 when the weekday (Sunday = 1) is in ``days``, else 0,
    also when the weekday is NULL."""
    return df.withColumn("is_fim_semana", F.when(F.col(day_of_week).isin(*days), 1).otherwise(0))


def calendar_features(df: DataFrame, text: str = "aberto", strict: bool = False) -> DataFrame:
    """Adds ``aberto_ts`` and its date, month, weekday (Sunday = 1), hour and weekend flag.

    All calendar fields are NULL when the text does not parse; the weekend flag is then 0.
    """
    wc = wallclock(text)
    return (
        df.transform(parse_opened, strict=strict, text=text)
        .withColumns(
            {
                "data_abertura": wc.date,
                "mes": wc.month,
                "dia_semana": wc.day_of_week,
                "hora_dia": wc.hour,
            }
        )
        .transform(weekend_flag)
    )


def kpi_eligibility(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``valido_kpi``: counts towards the KPI; never NULL."""
    return df.withColumn("valido_kpi", eligible(policy))


def ola_breach(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``ola_violado``: eligible and strictly over the limit; never NULL."""
    return df.withColumn("ola_violado", breached(policy, F.col("valido_kpi")))


def kpi_flags(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``valido_kpi`` and ``ola_violado``. The source's own flags are ignored,
    so they can disagree with these."""
    return df.transform(kpi_eligibility, policy).transform(ola_breach, policy)


def enrich_incidents(df: DataFrame, policy: Policy = DEFAULT_POLICY, strict: bool = False) -> DataFrame:
    """The enriched ticket table: every input row kept, eight columns added."""
    return df.transform(calendar_features, "aberto", strict).transform(kpi_flags, policy)


def decode_fields(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds parsed resolution and closure times and the two source flags as booleans."""
    return df.withColumns(
        {
            "resolvido_ts": wallclock("resolvido").ts,
            "encerrado_ts": wallclock("encerrado").ts,
            "entrou_para_kpi_flag": decode_flag("entrou_para_kpi", policy),
            "kpi_violado_flag": decode_flag("kpi_violado", policy),
        }
    )


def derived_duration() -> F.Column:
    """Whole seconds from opening to resolution, or to closure when there is no resolution."""
    opened = wallclock("aberto").ts
    end = F.coalesce(wallclock("resolvido").ts, wallclock("encerrado").ts)
    return seconds_between(opened, end)


def derive_duration(df: DataFrame) -> DataFrame:
    """``numero``, ``duracao`` and the duration recomputed from the timestamps."""
    return df.select("numero", "duracao", derived_duration().alias("derived_duration_s"))


def duration_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose recorded duration disagrees with the one their timestamps imply."""
    return (
        derive_duration(df)
        .where(F.col("duracao").isNotNull() & F.col("derived_duration_s").isNotNull())
        .where(F.col("duracao") != F.col("derived_duration_s"))
        .withColumn("difference_s", F.col("duracao") - F.col("derived_duration_s"))
    )


def resolution_limits(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The limit of all five priorities and whether the duration is strictly over it,
    regardless of KPI eligibility."""
    limit = any_limit(policy)
    return df.select(
        "numero",
        "prioridade",
        "duracao",
        limit.alias("limit_s"),
        F.coalesce(F.col("duracao") > limit, F.lit(False)).alias("over_limit"),
    )
