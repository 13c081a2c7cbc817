"""Data-quality checks of the raw export against the data dictionary.

Checks that count violations run as one global aggregation (each executor
pre-aggregates its rows, a single task merges one partial row per partition).
Checks that need a ticket's other rows (repeats, conflicts, parents) shuffle
on the ticket id only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import (
    breached,
    decode_flag,
    eligible,
    is_valid_datetime,
    only_whitespace,
    well_formed_id,
)
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.schema import TICKET_COLUMNS

REQUIRED_COLUMNS = (
    "numero",
    "prioridade",
    "grupo_designado",
    "aberto",
    "encerrado",
    "duracao",
    "descricao_resumida",
    "aberto_por",
    "status",
    "entrou_para_kpi",
    "kpi_violado",
)
DATETIME_COLUMNS = ("aberto", "resolvido", "encerrado")
ID_COLUMNS = ("numero", "incidente_pai")


def value_lists(policy: Policy = DEFAULT_POLICY) -> dict[str, tuple[str, ...]]:
    """Allowed exact-text values of each coded column."""
    return {
        "prioridade": policy.priority_labels,
        "status": policy.status_labels,
        "aberto_por": policy.origin_labels,
        "solucao": policy.solution_labels,
        "entrou_para_kpi": policy.flag_labels,
        "kpi_violado": policy.flag_labels,
    }


def null_profile(
    raw: DataFrame, columns: tuple[str, ...] = ("produto", "categoria", "item_de_configuracao", "incidente_pai")
) -> DataFrame:
    """One row: the percentage of NULL rows of each column, to two decimals.

    Empty strings are not NULL. With no rows, every percentage is NULL.
    """
    total = F.count("*")
    return raw.agg(*[F.round(F.try_divide(F.count_if(F.col(c).isNull()), total) * 100, 2).alias(c) for c in columns])


def status_by_origin(raw: DataFrame, by: tuple[str, str] = ("status", "aberto_por")) -> DataFrame:
    """Row count per observed (status, origin) pair, largest first."""
    return raw.groupBy(*by).count().orderBy(
        F.col("count").desc(), *[F.col(c).asc_nulls_first() for c in by]
    )


def _rule_checks(policy: Policy) -> list[tuple[str, str, Column]]:
    """(rule, column, predicate-of-a-violating-row) for every row-level rule."""
    checks: list[tuple[str, str, Column]] = []
    for c in REQUIRED_COLUMNS:
        checks.append(("required", c, F.col(c).isNull()))
    for c in ID_COLUMNS:
        checks.append(("format", c, F.col(c).isNotNull() & ~well_formed_id(c)))
    for c, allowed in value_lists(policy).items():
        checks.append(("values", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    for c in DATETIME_COLUMNS:
        checks.append(("datetime", c, F.col(c).isNotNull() & ~is_valid_datetime(c)))
    checks.append(("range", "duracao", F.col("duracao") < 0))
    checks.append(("dependency", "subcategoria", F.col("subcategoria").isNotNull() & F.col("categoria").isNull()))
    return checks


def contract_violations(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Violations per (rule, column): one row for each of the 25 rules, even at 0.

    The row-level rules are one pass of conditional counts. Repeated ids are counted
    apart, as rows minus one per id, on the id column alone: mixing a distinct
    count into the same aggregate would make Spark emit every row twice.
    """
    checks = _rule_checks(policy)
    counted = raw.agg(*[F.count_if(pred).alias(f"{rule}:{col}") for rule, col, pred in checks])
    stacked = counted.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                             F.col(f"`{rule}:{col}`").cast("bigint").alias("violations"))
                    for rule, col, _ in checks
                ]
            )
        ).alias("r")
    ).select("r.*")
    repeats = (
        raw.where(F.col("numero").isNotNull())
        .groupBy("numero")
        .agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("unique").alias("rule"), F.lit("numero").alias("column_name"), "violations")
    )
    return stacked.unionByName(repeats)


def unknown_label_values(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every coded-column value outside its allowed list, with its row count.

    One scan: each row emits only its unknown (column, value) pairs, which are
    then counted with map-side partial aggregation.
    """
    cells = [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, allowed in value_lists(policy).items()
    ]
    return (
        raw.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("u"))
        .groupBy("u.column_name", "u.value")
        .agg(F.count("*").alias("rows"))
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ticket ids on more than one row, with the number of distinct full rows among them.

    Identical rows are collapsed first (partial aggregation absorbs heavy repeats),
    then the distinct rows are counted per id.
    """
    return (
        raw.where(F.col("numero").isNotNull())
        .groupBy(*TICKET_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy("numero")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def conflicting_ids(raw: DataFrame) -> DataFrame:
    """Non-NULL ids held by two or more differing rows."""
    return (
        raw.where(F.col("numero").isNotNull())
        .select(*TICKET_COLUMNS)
        .distinct()
        .groupBy("numero")
        .count()
        .where(F.col("count") > 1)
        .select("numero", F.lit(True).alias("_conflict"))
    )


def tag_violations(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``reasons``: the sorted distinct 'rule:column' names each row breaks,
    including 'conflict:numero' for ids held by differing rows."""
    # Rows without an id cannot conflict; keeping them out of the join stops them
    # from all hashing to one shuffle partition.
    keyed = raw.where(F.col("numero").isNotNull()).join(conflicting_ids(raw), "numero", "left")
    unkeyed = raw.where(F.col("numero").isNull()).withColumn("_conflict", F.lit(None).cast("boolean"))
    flagged = keyed.unionByName(unkeyed)
    tags = [F.when(pred, F.lit(f"{rule}:{col}")) for rule, col, pred in _rule_checks(policy)]
    tags.append(F.when(F.col("_conflict"), F.lit("conflict:numero")))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    return flagged.withColumn("reasons", reasons).select(*TICKET_COLUMNS, "reasons")


def dedupe(raw: DataFrame) -> DataFrame:
    """Each distinct row once, comparing all 19 columns exactly (NULL equals NULL)."""
    return raw.select(*TICKET_COLUMNS).distinct()


def reported_vs_computed_flags(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows per combination of the source's decoded flags and the recomputed ones."""
    elig = eligible(policy)
    return raw.groupBy(
        decode_flag("entrou_para_kpi", policy).alias("reported_in_kpi"),
        elig.alias("valido_kpi"),
        decode_flag("kpi_violado", policy).alias("reported_breach"),
        breached(policy, elig).alias("ola_violado"),
    ).agg(F.count("*").alias("rows"))


def _linked(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("incidente_pai").isNotNull() & (F.col("incidente_pai") != ""))


def _known_ids(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("numero").isNotNull()).select(F.col("numero").alias("_id")).distinct()


def orphan_parents(raw: DataFrame) -> DataFrame:
    """Distinct (ticket, parent) pairs whose parent is the ticket itself ('self') or
    no ticket of the export ('missing')."""
    pairs = _linked(raw).select("numero", "incidente_pai").distinct()
    known = _known_ids(raw)
    tagged = pairs.join(known, pairs.incidente_pai == known._id, "left")
    problem = F.when(F.col("incidente_pai") == F.col("numero"), F.lit("self")).when(
        F.col("_id").isNull(), F.lit("missing")
    )
    return tagged.select("numero", "incidente_pai", problem.alias("problem")).where(F.col("problem").isNotNull())


def child_incidents_per_parent(raw: DataFrame) -> DataFrame:
    """Per referenced parent: rows and distinct tickets naming it, and whether it exists."""
    per = (
        _linked(raw)
        .groupBy(F.col("incidente_pai").alias("parent_id"))
        .agg(F.count("*").alias("child_rows"), F.count_distinct("numero").alias("children"))
    )
    known = _known_ids(raw)
    return per.join(known, per.parent_id == known._id, "left").select(
        "parent_id", "child_rows", "children", F.col("_id").isNotNull().alias("parent_found")
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank strings and exact distinct values.

    The table is unpivoted to (column, value) cells and counted per distinct cell
    first, so all 19 distinct counts cost one shuffle of distinct cells instead of
    19 separate distinct aggregations.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in TICKET_COLUMNS])
    )
    per_value = raw.select(cells.alias("c")).groupBy("c.column_name", "c.value").agg(F.count("*").alias("n"))
    blank = F.col("value").isNotNull() & (F.col("column_name") != "duracao") & only_whitespace("value")
    profiled = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets its row, also when the table is empty.
    names = raw.sparkSession.createDataFrame([(c,) for c in TICKET_COLUMNS], "column_name string")
    return names.join(profiled, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
    )


def kpi_flag_drift(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per opening year and month: how often the source's own KPI flags disagree
    with the recomputed eligibility and breach flags.

    A flag that does not decode (anything but the exact true and false labels) is
    counted as undecodable, not as a disagreement. Undated rows form a NULL month.
    """
    in_kpi = decode_flag("entrou_para_kpi", policy)
    breach = decode_flag("kpi_violado", policy)
    return (
        enriched.groupBy(F.year("data_abertura").alias("year"), F.col("mes").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(in_kpi != F.col("valido_kpi")).alias("kpi_flag_mismatches"),
            F.count_if(breach != F.col("ola_violado")).alias("breach_flag_mismatches"),
            F.count_if(in_kpi.isNull() | breach.isNull()).alias("undecodable_rows"),
        )
        .withColumn(
            "mismatch_pct",
            F.round(F.try_divide(F.col("kpi_flag_mismatches") + F.col("breach_flag_mismatches"), F.col("rows") * 2) * 100, 2),
        )
    )
