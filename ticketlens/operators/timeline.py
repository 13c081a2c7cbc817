"""Questions about a ticket at a point in time, answered from its versions in the extracts.

The point differs per ticket or there are many of them, so none of these run once per point:
each takes one pass over the versions, which stay partitioned by ticket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import breached, eligible, instant_date, kpi_limit, wallclock
from ticketlens.operators.history import versions
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.schema import TICKET_COLUMNS

DAY_S = 86400
# Age in seconds from which each bucket holds; the first one also takes tickets opened in the future.
AGE_BUCKETS = (("under 4 h", None), ("under 1 day", 4 * 3600), ("under 1 week", DAY_S), ("older", 7 * DAY_S))


def breach_owner_at_limit(exports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each ticket whose last version is a breach: the team that held it when its limit ran out,
    and the team that holds it in the last version.

    The version in effect at the limit is the last one that changed by then. Without one, or if it
    names no team, ``owner_at_limit`` is NULL. Breaches whose opening time does not parse are left out.
    """
    names = ["prioridade", "status", "incidente_pai", "duracao", "aberto", "grupo_designado"]
    last = F.max(F.struct("atualizado_em", *names)).over(Window.partitionBy("numero"))
    rows = versions(exports).select("numero", F.struct("atualizado_em", "grupo_designado").alias("_version"), last.alias("_last"))
    limit_at = F.timestamp_seconds(F.unix_seconds(wallclock("aberto").ts) + kpi_limit(policy))
    held = (
        rows.select("numero", "_version", *(F.col(f"_last.{c}").alias(c) for c in names))
        .where(breached(policy))
        .withColumn("limit_at", limit_at)
        .where(F.col("limit_at").isNotNull())
    )
    in_effect = F.max(F.when(F.col("_version.atualizado_em") <= F.col("limit_at"), F.col("_version")))
    return held.groupBy("numero", "prioridade", "limit_at", F.col("grupo_designado").alias("final_owner")).agg(
        in_effect.alias("_held")
    ).select("numero", "prioridade", "limit_at", F.col("_held.grupo_designado").alias("owner_at_limit"), "final_owner")


def _run_span(exports: DataFrame) -> tuple[dt.datetime | None, ...]:
    """Microseconds since 1970 of the first and last extract run (None without rows)."""
    return tuple(exports.agg(F.unix_micros(F.min("exportado_em")), F.unix_micros(F.max("exportado_em"))).first())


def _first_day(seconds: Column) -> Column:
    """The first day, counted from 1970, at whose end at least so many seconds have passed since then."""
    return F.ceil(seconds / DAY_S).cast("int") - 1


def backlog_age_buckets(exports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open tickets at the end of each UTC day by age and priority.

    A version is in effect on the days from its change up to the next one. In that time a ticket
    crosses an age limit at most three times, so it is split there into spans of days, and every
    span adds a ticket on its first day and takes it away after its last. Tickets are never
    expanded into days. Days run from the first to the last extract run; an opening time that
    does not parse gives a NULL age.
    """
    first, last = (None if x is None else x // (DAY_S * 1_000_000) for x in _run_span(exports))
    if first is None:
        first, last = 0, -1
    following = F.lead("atualizado_em").over(Window.partitionBy("numero").orderBy("atualizado_em"))
    spans = versions(exports).select(
        "prioridade",
        F.col("status").isin(*policy.open_status_labels).alias("_open"),
        F.greatest(F.unix_date(instant_date("atualizado_em")), F.lit(first)).alias("_from"),
        F.coalesce(F.unix_date(instant_date(following)) - 1, F.lit(last)).alias("_to"),
        F.unix_seconds(wallclock("aberto").ts).alias("_opened"),
    ).where("_open")
    starts = [F.lit(-(2**31) + 1) if age is None else _first_day(F.col("_opened") + age) for _, age in AGE_BUCKETS]
    known = F.array(*(
        F.struct(
            F.lit(name).alias("age_bucket"),
            F.greatest("_from", start).alias("a"),
            F.least(F.col("_to"), F.lit(last), *([end - 1] if end is not None else [])).alias("b"),
        )
        for (name, _), start, end in zip(AGE_BUCKETS, starts, [*starts[1:], None])
    ))
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("age_bucket"), F.col("_from").alias("a"), F.least(F.col("_to"), F.lit(last)).alias("b")))
    pieces = spans.select("prioridade", F.explode(F.when(F.col("_opened").isNull(), unknown).otherwise(known)).alias("p")).select("prioridade", "p.*")
    steps = F.explode(F.array(F.struct(F.col("a").alias("d"), F.lit(1).alias("n")), F.struct((F.col("b") + 1).alias("d"), F.lit(-1).alias("n"))))
    changes = (
        pieces.where("a <= b").select("age_bucket", "prioridade", steps.alias("s"))
        .groupBy("age_bucket", "prioridade", F.col("s.d").alias("d")).agg(F.sum("s.n").alias("n"))
    )
    series = Window.partitionBy("age_bucket", "prioridade").orderBy("d")
    levels = changes.select("age_bucket", "prioridade", "d", F.sum("n").over(series).alias("tickets"), F.lead("d").over(series).alias("_next"))
    return levels.where("tickets > 0").select(
        F.explode(F.sequence(F.date_from_unix_date("d"), F.date_from_unix_date(F.col("_next") - 1))).alias("day"), "age_bucket", "prioridade", "tickets"
    )


def monthly_kpi_restatement(exports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible tickets and breaches per opening month and priority, as the extracts showed them by the
    start of the next month and as they show them now.

    A ticket's state at a time is its newest row seen by then, and a ticket with differing newest
    rows has none. A month only concerns tickets that some row places in it, so each ticket is judged
    for the one or two months its rows name and once for now, instead of once per month.
    """
    first = _run_span(exports)[0]
    start = F.trunc(F.date_from_unix_date(F.lit((first or 0) // (DAY_S * 1_000_000)).cast("int")), "month")
    wc = wallclock("aberto")
    seen = exports.where(F.col("numero").isNotNull()).groupBy(*TICKET_COLUMNS, "atualizado_em").agg(F.min("exportado_em").alias("_seen"))
    elig = eligible(policy)
    rows = seen.select(
        "numero", "atualizado_em", "_seen", "prioridade", F.trunc(wc.date, "month").alias("_month"),
        elig.alias("_eligible"), breached(policy, elig).alias("_breached"),
    )
    # NULL stands for now.
    months = F.array_append(F.collect_set("_month").over(Window.partitionBy("numero")), F.lit(None).cast("date"))
    judged = rows.withColumn("_months", months).withColumn("_judged", F.explode("_months")).drop("_months")
    cutoff = F.unix_date(F.add_months("_judged", 1)).cast("bigint") * DAY_S * 1_000_000
    judged = judged.where(F.col("_judged").isNull() | (F.unix_micros("_seen") <= cutoff))
    state = Window.partitionBy("numero", "_judged")
    newest = judged.withColumn("_newest", F.max("atualizado_em").over(state)).where(F.col("atualizado_em") == F.col("_newest"))
    current = newest.withColumn("_rows", F.count("*").over(state)).where((F.col("_rows") == 1) & F.col("_eligible") & (F.col("_month") >= start))
    then, now = F.col("_judged") == F.col("_month"), F.col("_judged").isNull()
    return (
        current.where(then | now)
        .groupBy(F.year("_month").alias("year"), F.month("_month").alias("month"), "prioridade")
        .agg(
            F.count_if(then).alias("first_incidents"), F.count_if(then & F.col("_breached")).alias("first_breaches"),
            F.count_if(now).alias("final_incidents"), F.count_if(now & F.col("_breached")).alias("final_breaches"),
        )
    )
