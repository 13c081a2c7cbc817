"""Business reports over the enriched ticket table.

Every report is one aggregation (partial aggregation on the map side, then a
hash shuffle on the group keys) followed, where a ranking is asked for, by a
sort of the already-aggregated groups. Ties are broken by the group keys,
ascending with NULLs first, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import kpi_limit, normalized_title, seconds_between, wallclock
from ticketlens.operators.filters import eligible_only, known_assets_only, min_support, priority_focus
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.session import state_root


def _keys_asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def pct(num: Column, den: Column) -> Column:
    """num / den × 100, divided first and rounded half up to two decimals; NULL for den 0."""
    return F.round(F.try_divide(num, den) * 100, 2)


def hours(mean_seconds: Column) -> Column:
    return F.round(mean_seconds / 3600, 2)


def _from_both_ends(counted: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """Adds how many rows of the group lie up to each value and from it on, given one row per group
    and value with its count ``_n``. A group passes through a task in order and is never held in one buffer."""
    group = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumns(
        {
            "_up_to": F.sum("_n").over(group.orderBy(F.col(value).asc())),
            "_from": F.sum("_n").over(group.orderBy(F.col(value).desc())),
        }
    )


def _median(value: str) -> Column:
    """Exact median of a group, as an aggregate over the rows of ``_from_both_ends``."""
    after = F.col("_from") - F.col("_n")
    low = F.min(F.when(F.col("_up_to") >= after, F.col(value)))
    high = F.min(F.when(F.col("_up_to") > after, F.col(value)))
    return low * 0.5 + high * 0.5


def _mean(value: str) -> Column:
    return F.try_divide(F.sum(F.col(value).cast("double") * F.col("_n")), F.sum("_n"))


def seasonality(enriched: DataFrame, by: tuple[str, str] = ("dia_semana", "hora_dia")) -> DataFrame:
    """Eligible volume and mean resolution hours per weekday and hour, busiest first."""
    return (
        eligible_only(enriched)
        .groupBy(*by)
        .agg(
            F.count("numero").alias("volume_incidentes"),
            hours(F.avg("duracao")).alias("tempo_medio_resolucao_horas"),
        )
        .orderBy(F.col("volume_incidentes").desc(), *_keys_asc(*by))
    )


def critical_groups(
    enriched: DataFrame,
    priorities: tuple[str, ...] | None = None,
    more_than: int = 30,
) -> DataFrame:
    """Product, category and priority groups of focus-priority eligible tickets with
    more than ``more_than`` tickets, by breach percentage, highest first."""
    keys = ("produto", "categoria", "prioridade")
    return (
        priority_focus(enriched, priorities)
        .groupBy(*keys)
        .agg(
            F.count("numero").alias("total_incidentes"),
            F.count_if(F.col("ola_violado")).alias("violacoes_ola"),
        )
        .withColumn("taxa_falha_ola_perc", pct(F.col("violacoes_ola"), F.col("total_incidentes")))
        .transform(min_support, "total_incidentes", more_than)
        .orderBy(F.col("taxa_falha_ola_perc").desc_nulls_last(), *_keys_asc(*keys))
    )


def recurring_assets(enriched: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` asset, category and priority groups with most tickets, eligible or
    not, with exact distinct failure days and teams. Top-k keeps the sort next to the
    limit so Spark merges per-partition top-k lists instead of sorting everything."""
    keys = ("item_de_configuracao", "categoria", "prioridade")
    return (
        known_assets_only(enriched)
        .groupBy(*keys)
        .agg(
            F.count("numero").alias("qtd_falhas_no_ativo"),
            F.count_distinct("data_abertura").alias("dias_distintos_com_falha"),
            F.count_distinct("grupo_designado").alias("qtd_equipes_acionadas"),
        )
        .orderBy(F.col("qtd_falhas_no_ativo").desc(), *_keys_asc(*keys))
        .limit(top)
    )


def _year(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("year", F.year("data_abertura"))


def monthly_kpi(enriched: DataFrame) -> DataFrame:
    """Per opening year, month and priority: eligible volume, breaches, breach
    percentage and mean resolution hours."""
    return (
        eligible_only(_year(enriched))
        .where(F.col("data_abertura").isNotNull())
        .groupBy("year", F.col("mes").alias("month"), "prioridade")
        .agg(
            F.count("numero").alias("incidents"),
            F.count_if(F.col("ola_violado")).alias("breaches"),
            hours(F.avg("duracao")).alias("mttr_hours"),
        )
        .select("year", "month", "prioridade", "incidents", "breaches",
                pct(F.col("breaches"), F.col("incidents")).alias("breach_pct"), "mttr_hours")
    )


def group_mttr(enriched: DataFrame) -> DataFrame:
    """Per team and priority: eligible volume, breaches, mean and exact median duration."""
    keys = ("grupo_designado", "prioridade")
    counted = (
        eligible_only(enriched)
        .groupBy(*keys, "duracao")
        .agg(
            F.count("numero").alias("incidents"),
            F.count_if(F.col("ola_violado")).alias("breaches"),
            F.count("duracao").alias("_n"),
        )
    )
    return (
        _from_both_ends(counted, keys, "duracao")
        .groupBy(*keys)
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("breaches").alias("breaches"),
            _mean("duracao").alias("mean_duration_s"),
            _median("duracao").alias("median_duration_s"),
        )
    )


def near_misses(enriched: DataFrame, policy: Policy = DEFAULT_POLICY, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Eligible tickets resolved within the last tenth of their limit (limit included),
    against breaches, per priority and product. Compared in integers, exactly."""
    num, den = share
    limit = kpi_limit(policy)
    has_id = F.col("numero").isNotNull()
    d = F.col("duracao")
    # Only durations within the limit are multiplied, so an absurdly long one cannot overflow.
    close = F.when(d <= limit, d * den >= limit * num)
    return (
        eligible_only(enriched)
        .groupBy("prioridade", "produto")
        .agg(
            F.count("numero").alias("eligible"),
            F.count_if(has_id & close).alias("near_misses"),
            F.count_if(has_id & (d > limit)).alias("breaches"),
        )
    )


def _monthly_counts(enriched: DataFrame) -> DataFrame:
    return (
        eligible_only(_year(enriched))
        .where(F.col("data_abertura").isNotNull())
        .groupBy("year", F.col("mes").alias("month"), "prioridade")
        .agg(F.count("numero").alias("incidents"))
    )


def yoy_monthly_volume(enriched: DataFrame) -> DataFrame:
    """Monthly eligible volume per priority against the same month one year earlier."""
    cur = _monthly_counts(enriched)
    prev = cur.select(
        (F.col("year") + 1).alias("year"), "month", "prioridade", F.col("incidents").alias("prev_year_incidents")
    )
    joined = cur.join(prev, ["year", "month", "prioridade"], "left").withColumn(
        "prev_year_incidents", F.coalesce("prev_year_incidents", F.lit(0)).cast("bigint")
    )
    change = F.round(
        F.try_divide(F.col("incidents") - F.col("prev_year_incidents"), F.col("prev_year_incidents")) * 100, 2
    )
    return joined.select("year", "month", "prioridade", "incidents", "prev_year_incidents", change.alias("change_pct"))


def pareto_products(enriched: DataFrame) -> DataFrame:
    """Products by eligible volume with their cumulative share of the total.

    The products are sorted in ranges, one per task, and each range starts from the sums of
    those before it. The ranges are checkpointed, as they could be drawn differently a second time.
    """
    state_root(enriched.sparkSession)
    per = eligible_only(enriched).groupBy("produto").agg(F.count("numero").alias("incidents"))
    order = [F.col("incidents").desc(), F.col("produto").asc_nulls_first()]
    ranged = per.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = (
        ranged.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum("incidents").alias("_sum"))
        .select(
            "_range",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy()).alias("_total"),
        )
    )
    within = Window.partitionBy("_range").orderBy(*order)
    running = F.sum("incidents").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.join(F.broadcast(ranges), "_range").select(
        "produto",
        "incidents",
        (F.row_number().over(within) + F.col("_rows_before")).cast("int").alias("rank"),
        F.try_divide((running + F.col("_sum_before")).cast("double"), F.col("_total")).alias("cumulative_share"),
    )


def breach_rollup(enriched: DataFrame) -> DataFrame:
    """Eligible volume and breaches by product, category and priority, with subtotals
    by product and category, by product, and a grand total (levels 0 to 3).

    The finest level is aggregated once; coarser levels re-aggregate those groups,
    so the tickets are shuffled once, not once per level. The grand total row is
    present even with no input.
    """
    keys = ["produto", "categoria", "prioridade"]
    base = (
        eligible_only(enriched)
        .groupBy(*keys)
        .agg(F.count("numero").alias("incidents"), F.count_if(F.col("ola_violado")).alias("breaches"))
    )
    levels = []
    for level in range(4):
        kept = keys[: 3 - level]
        agg = base.groupBy(*kept).agg(
            F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
            F.coalesce(F.sum("breaches"), F.lit(0)).cast("bigint").alias("breaches"),
        )
        levels.append(
            agg.select(
                F.lit(level).alias("level"),
                *[(F.col(k) if k in kept else F.lit(None).cast("string")).alias(k) for k in keys],
                "incidents",
                "breaches",
            )
        )
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out.withColumn("breach_pct", pct(F.col("breaches"), F.col("incidents")))


WEEKDAY_COLUMNS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def seasonality_pivot(enriched: DataFrame) -> DataFrame:
    """Hour-by-weekday grid of eligible dated tickets, for a heat map."""
    has_id = F.col("numero").isNotNull()
    return (
        eligible_only(enriched)
        .where(F.col("data_abertura").isNotNull())
        .groupBy("hora_dia")
        .agg(*[F.count_if(has_id & (F.col("dia_semana") == i + 1)).alias(n) for i, n in enumerate(WEEKDAY_COLUMNS)])
    )


def close_lag(raw: DataFrame) -> DataFrame:
    """Seconds from resolution to closure per status: count, mean, exact median, max."""
    lag = seconds_between(wallclock("resolvido").ts, wallclock("encerrado").ts)
    counted = (
        raw.select("status", lag.alias("lag"))
        .where(F.col("lag").isNotNull())
        .groupBy("status", "lag")
        .agg(F.count("*").alias("_n"))
    )
    return (
        _from_both_ends(counted, ("status",), "lag")
        .groupBy("status")
        .agg(
            F.sum("_n").alias("tickets"),
            _mean("lag").alias("mean_lag_s"),
            _median("lag").alias("median_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def solution_mix(raw: DataFrame) -> DataFrame:
    """Workaround, permanent, blank, missing and other solution labels per category."""
    s = F.col("solucao")
    return raw.groupBy("categoria").agg(
        F.count("*").alias("rows"),
        F.count_if(s == "Contorno").alias("workaround"),
        F.count_if(s == "Definitiva").alias("permanent"),
        F.count_if(s == "").alias("blank"),
        F.count_if(s.isNull()).alias("missing"),
        F.count_if(~s.isin("Contorno", "Definitiva", "")).alias("other"),
    )


def daily_backlog(raw: DataFrame) -> DataFrame:
    """Tickets opened, closed and still open at the end of each day.

    Each ticket id is reduced to its earliest opening and latest closing date
    (one shuffle on the id); daily counts are then cumulated over the calendar.
    A ticket is open at the end of day d when it opened on or before d and did
    not close by d, so open = tickets opened so far minus tickets whose later of
    opening and closing date is on or before d. That later date is never before
    the first opening, so the running sums start with the calendar.
    """
    per_ticket = (
        raw.where(F.col("numero").isNotNull())
        .select("numero", wallclock("aberto").date.alias("o"), wallclock("encerrado").date.alias("c"))
        .groupBy("numero")
        .agg(F.min("o").alias("o"), F.max("c").alias("c"))
        .where(F.col("o").isNotNull())
    )
    one, zero = F.lit(1), F.lit(0)
    events = (
        per_ticket.select(
            F.explode(
                F.array(
                    F.struct(F.col("o").alias("day"), one.alias("op"), zero.alias("cl"), zero.alias("done")),
                    F.struct(F.col("c").alias("day"), zero.alias("op"), one.alias("cl"), zero.alias("done")),
                    # greatest() skips NULLs, so a ticket never closed must not complete.
                    F.struct(
                        F.when(F.col("c").isNotNull(), F.greatest("o", "c")).alias("day"),
                        zero.alias("op"),
                        zero.alias("cl"),
                        one.alias("done"),
                    ),
                )
            ).alias("e")
        )
        .select("e.*")
        .where(F.col("day").isNotNull())
    )
    daily = events.groupBy("day").agg(
        F.sum("op").alias("opened"), F.sum("cl").alias("closed"), F.sum("done").alias("done")
    )
    days = per_ticket.agg(F.min("o").alias("lo"), F.max("o").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(daily, "day", "left").select(
        "day",
        F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
        F.coalesce("done", F.lit(0)).cast("bigint").alias("done"),
    )
    return filled.select(
        "day",
        "opened",
        "closed",
        (F.sum("opened").over(w) - F.sum("done").over(w)).cast("bigint").alias("open_at_end"),
    )


def top_assets_per_category(raw: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` assets with most tickets in each category (ties by asset name)."""
    per = (
        known_assets_only(raw)
        .groupBy("categoria", "item_de_configuracao")
        .agg(F.count("numero").alias("incidents"))
    )
    w = Window.partitionBy("categoria").orderBy(F.col("incidents").desc(), F.col("item_de_configuracao").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("categoria", "rank", "item_de_configuracao", "incidents")
    )


def monitoring_noise(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per asset, the share of monitoring tickets closed with no intervention."""
    return (
        raw.where((F.col("aberto_por") == policy.monitoring_origin) & F.col("item_de_configuracao").isNotNull())
        .groupBy("item_de_configuracao")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("status") == policy.excluded_status).alias("no_intervention"),
        )
        .withColumn("noise_pct", pct(F.col("no_intervention"), F.col("alerts")))
    )


def recurring_summaries(raw: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` most frequent normalised ticket titles, with distinct assets."""
    keyed = raw.select(normalized_title("descricao_resumida").alias("summary_key"), "item_de_configuracao").where(
        F.col("summary_key").isNotNull() & (F.col("summary_key") != "")
    )
    per = keyed.groupBy("summary_key").agg(
        F.count("*").alias("incidents"), F.count_distinct("item_de_configuracao").alias("assets")
    )
    ranked = per.orderBy(F.col("incidents").desc(), F.col("summary_key").asc()).limit(top)
    w = Window.orderBy(F.col("incidents").desc(), F.col("summary_key").asc())
    return ranked.withColumn("rank", F.row_number().over(w))
