"""Ticket history from the change extracts: latest state, versions and changes.

A *version* is one ticket state at one change time (``atualizado_em``); rows
repeated across extracts or delivered twice collapse into it. Two differing
states at the same (ticket, change time) are a *conflict*.

Batch latest-state selection first collapses identical rows (map-side, so a
ticket repeated in millions of extract rows costs one row per partition), then
keeps each ticket's rows at its greatest change time and drops tickets with more
than one distinct row there.

The streaming twin (``latest_state_with_runs``) keeps two order-independent
aggregates per ticket instead, ``max(struct(change_time, row, run_time))`` and
``min(struct(-change_time, row))``: both pick rows at the greatest change time,
the largest and the smallest, so they agree exactly when there is no conflict.
Aggregates can live in a streaming state store; joins over all history cannot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import instant_date
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.schema import EXPORT_COLUMNS, TICKET_COLUMNS

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

TRACKED_COLUMNS = (
    "prioridade",
    "status",
    "grupo_designado",
    "categoria",
    "incidente_pai",
    "entrou_para_kpi",
    "kpi_violado",
)


def _ticket_row() -> Column:
    return F.struct(*TICKET_COLUMNS)


def newest_candidates(rows: DataFrame) -> DataFrame:
    """Each ticket's distinct rows at its greatest change time, with ``_versions``, the
    number of such rows (1 means no conflict).

    ``rows`` has the ticket columns and ``atualizado_em``; a NULL change time ranks
    below any real one (used for rows landed without one).
    """
    key = F.coalesce(F.unix_micros("atualizado_em"), F.lit(LONG_MIN))
    distinct = (
        rows.where(F.col("numero").isNotNull())
        .select(*TICKET_COLUMNS, "atualizado_em")
        .distinct()
        .withColumn("_k", key)
    )
    newest = distinct.groupBy(F.col("numero").alias("_n")).agg(F.max("_k").alias("_max_k"))
    # A ticket's rows left now share one change time. Counted by both, they stay where the join put them.
    return distinct.join(
        newest, (distinct.numero == newest._n) & (distinct._k == newest._max_k), "left_semi"
    ).withColumn("_versions", F.count("*").over(Window.partitionBy("numero", "_k")))


def split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, conflicting tickets with their change time) from ``newest_candidates``."""
    current = candidates.where(F.col("_versions") == 1).select(*TICKET_COLUMNS, "atualizado_em")
    conflicts = candidates.where(F.col("_versions") > 1).select("numero", "atualizado_em").distinct()
    return current, conflicts


def latest_state(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ticket's row at its greatest change time, and the tickets in conflict there.

    Rows equal in all columns count once. Returns (current, conflicts); conflicts hold
    ``numero`` and ``atualizado_em``.
    """
    return split_candidates(newest_candidates(rows))


def run_aggregates(rows: DataFrame) -> DataFrame:
    """Per ticket: ``hi``, the greatest (change time, row, change time, run time), and
    ``lo``, the smallest row at the greatest change time. Both are plain aggregates,
    so they can be kept incrementally in a streaming state store."""
    micros = F.unix_micros("atualizado_em")
    return (
        rows.where(F.col("numero").isNotNull())
        .groupBy("numero")
        .agg(
            F.max(
                F.struct(
                    F.coalesce(micros, F.lit(LONG_MIN)).alias("k"),
                    _ticket_row().alias("row"),
                    F.col("atualizado_em"),
                    F.col("exportado_em"),
                )
            ).alias("hi"),
            F.min(F.struct(F.coalesce(-micros, F.lit(LONG_MAX)).alias("k"), _ticket_row().alias("row"))).alias("lo"),
        )
    )


def split_runs(aggregates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows with ``exportado_em``, conflicting tickets) from ``run_aggregates``."""
    agree = F.col("hi.row").eqNullSafe(F.col("lo.row"))
    current = aggregates.where(agree).select("hi.row.*", "hi.atualizado_em", "hi.exportado_em")
    conflicts = aggregates.where(~agree).select("numero", F.col("hi.atualizado_em").alias("atualizado_em"))
    return current, conflicts


def latest_state_with_runs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``latest_state``, also keeping the greatest ``exportado_em`` among the
    winning rows, computed with the aggregates the streaming job keeps in state."""
    return split_runs(run_aggregates(rows))


def as_of_state(exports: DataFrame, at: dt.datetime | str = "2025-07-01 00:00:00") -> DataFrame:
    """Each ticket's state as the extracts run at or before ``at`` showed it
    (a naive ``at`` is read as UTC)."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    seen = exports.where(F.col("exportado_em") <= F.lit(at))
    current, _ = latest_state(seen)
    return current


def merge_rows(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The ticket table and the extract rows as one set of candidate rows."""
    if "atualizado_em" not in base.columns:
        base = base.withColumn("atualizado_em", F.lit(None).cast("timestamp"))
    return base.select(*TICKET_COLUMNS, "atualizado_em").unionByName(feed.select(*TICKET_COLUMNS, "atualizado_em"))


def held_back(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows a merge holds back, with a reason: every row with a NULL id, and the
    differing candidate rows of tickets in conflict."""
    null_ids = rows.where(F.col("numero").isNull()).withColumn("reason", F.lit("null_id"))
    conflicting = (
        candidates.where(F.col("_versions") > 1)
        .select(*TICKET_COLUMNS, "atualizado_em")
        .withColumn("reason", F.lit("conflict"))
    )
    return null_ids.unionByName(conflicting).select(*TICKET_COLUMNS, "atualizado_em", "reason").distinct()


def merge_into(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The ticket state after more rows came in, with a ``reason`` for every row that it holds:
    ``current``, ``conflict`` or ``null_id``.

    ``state`` is an earlier result, or None, and ``rows`` hold the ticket columns and
    ``atualizado_em``. The state keeps all differing rows of a ticket in conflict, so merging the same
    rows in one step or many, in any order or again, gives the same state. Tickets that ``rows``
    do not name are passed on without being compared.
    """
    names = [*TICKET_COLUMNS, "atualizado_em"]
    unnamed, rest = rows.select(*names).where(F.col("numero").isNull()), None
    if state is not None:
        touched = rows.select(F.col("numero").alias("_n")).where(F.col("_n").isNotNull()).distinct()
        known = state.where(F.col("numero").isNotNull())
        rest = known.join(touched, known.numero == touched._n, "left_anti").select(*names, "reason")
        unnamed = unnamed.unionByName(state.where(F.col("numero").isNull()).select(*names))
        rows = rows.select(*names).unionByName(known.join(touched, known.numero == touched._n, "left_semi").select(*names))
    compared = newest_candidates(rows).select(*names, F.when(F.col("_versions") == 1, "current").otherwise("conflict").alias("reason"))
    merged = compared.unionByName(unnamed.distinct().withColumn("reason", F.lit("null_id")))
    return merged if rest is None else merged.unionByName(rest)


def upsert(base: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge extract rows into a ticket table by id, latest change wins.

    ``base`` holds the ticket columns and, optionally, ``atualizado_em`` (NULL when
    unknown, so any extract row supersedes it); ``feed`` holds extract rows.
    Returns (merged, held_back). Held back are rows with a NULL id and the rows of
    tickets whose candidates at the winning change time differ, each with a reason.
    Merging the same feed into the result again gives the same result.
    """
    rows = merge_rows(base, feed)
    candidates = newest_candidates(rows)
    merged, _ = split_candidates(candidates)
    return merged, held_back(rows, candidates)


def versions(exports: DataFrame) -> DataFrame:
    """One row per non-conflicting (ticket, change time): the ticket columns and
    ``atualizado_em``. Conflicting change times are left out entirely.

    Identical rows collapse map-side first; the conflict check then counts the
    distinct states of each (ticket, change time), a window over a handful of rows.
    """
    distinct = exports.where(F.col("numero").isNotNull()).select(*TICKET_COLUMNS, "atualizado_em").distinct()
    states = F.count("*").over(Window.partitionBy("numero", "atualizado_em"))
    return distinct.withColumn("_states", states).where(F.col("_states") == 1).drop("_states")


def _by_ticket() -> Window:
    return Window.partitionBy("numero").orderBy("atualizado_em")


def ticket_history(exports: DataFrame) -> DataFrame:
    """Slowly changing history: every version with its validity interval."""
    w = _by_ticket()
    return (
        versions(exports)
        .withColumn("valid_from", F.col("atualizado_em"))
        .withColumn("valid_to", F.lead("atualizado_em").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*TICKET_COLUMNS, "valid_from", "valid_to", "is_current")
    )


def field_changes(exports: DataFrame, columns: tuple[str, ...] = TRACKED_COLUMNS) -> DataFrame:
    """Field-level change log between consecutive versions of each ticket."""
    w = _by_ticket()
    v = versions(exports).select(
        "numero",
        "atualizado_em",
        *columns,
        F.lag(F.struct(*columns)).over(w).alias("prev"),
        F.lag("atualizado_em").over(w).alias("_prev_t"),
    )
    cells = [
        F.when(
            ~F.col(f"prev.{c}").eqNullSafe(F.col(c)),
            F.struct(F.lit(c).alias("column_name"), F.col(f"prev.{c}").alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in columns
    ]
    return (
        v.where(F.col("_prev_t").isNotNull())
        .select("numero", F.col("atualizado_em").alias("changed_at"), F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("ch"))
        .select("numero", "changed_at", "ch.column_name", "ch.old_value", "ch.new_value")
    )


def priority_reclassifications(exports: DataFrame) -> DataFrame:
    """Counts of priority moves between consecutive versions, per (from, to)."""
    return (
        field_changes(exports, ("prioridade",))
        .groupBy(F.col("old_value").alias("from_priority"), F.col("new_value").alias("to_priority"))
        .agg(F.count("*").alias("changes"), F.count_distinct("numero").alias("tickets"))
    )


def reopened_tickets(exports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open versions that directly follow a closed version of the same ticket."""
    w = _by_ticket()
    v = versions(exports).select(
        "numero",
        "atualizado_em",
        "status",
        F.lag("status").over(w).alias("prev_status"),
        F.lag("atualizado_em").over(w).alias("prev_t"),
    )
    return v.where(
        F.col("prev_status").isin(*policy.status_labels) & F.col("status").isin(*policy.open_status_labels)
    ).select(
        "numero",
        F.col("prev_t").alias("closed_at"),
        F.col("atualizado_em").alias("reopened_at"),
        F.col("status").alias("reopen_status"),
    )


def _handoff_steps(exports: DataFrame) -> DataFrame:
    """Versions with the previous non-NULL team of the same ticket."""
    w = _by_ticket().rowsBetween(Window.unboundedPreceding, -1)
    return versions(exports).select(
        "numero",
        "grupo_designado",
        F.last("grupo_designado", ignorenulls=True).over(w).alias("prev_group"),
    )


def _is_handoff() -> Column:
    g, p = F.col("grupo_designado"), F.col("prev_group")
    return g.isNotNull() & p.isNotNull() & (g != p)


def team_handoffs(exports: DataFrame) -> DataFrame:
    """Per ticket: distinct teams and hand-overs between teams, in version order."""
    return (
        _handoff_steps(exports)
        .groupBy("numero")
        .agg(F.count_distinct("grupo_designado").alias("teams"), F.count_if(_is_handoff()).alias("handoffs"))
    )


def handoff_matrix(exports: DataFrame) -> DataFrame:
    """Hand-over counts from each team to each other team."""
    return (
        _handoff_steps(exports)
        .where(_is_handoff())
        .groupBy(F.col("prev_group").alias("from_group"), F.col("grupo_designado").alias("to_group"))
        .agg(F.count("*").alias("handoffs"), F.count_distinct("numero").alias("tickets"))
    )


def export_file_audit(exports: DataFrame) -> DataFrame:
    """Per extract file: rows, distinct tickets, repeated rows and time spans.

    Rows move once, dealt by file and ticket, so a large file is spread over many
    tasks. They carry their times and two 64-bit hashes of all other columns, which
    tell the rows of one ticket in one file apart. In their order, equal rows share a
    rank, so only the first of them has its own number as rank.
    """
    times = ["atualizado_em", "exportado_em"]
    # Hashes pass over NULLs, so each value comes with whether it is one.
    cells = [x for c in EXPORT_COLUMNS if c not in ("arquivo", "numero", *times) for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(*cells).alias("_row"), F.xxhash64(F.lit(1), *cells).alias("_check")]
    # What a file's rows share comes first and last, so that it is compressed in one piece from row to row.
    rows = exports.select("exportado_em", "numero", "arquivo", "atualizado_em", *hashes)
    in_order = Window.partitionBy("arquivo", "numero").orderBy(*times, "_row", "_check")
    numbered = rows.withColumns({"_number": F.row_number().over(in_order), "_rank": F.rank().over(in_order)})
    return numbered.groupBy("arquivo").agg(
        F.count("*").alias("rows"),
        F.count_if((F.col("_number") == 1) & F.col("numero").isNotNull()).alias("tickets"),
        F.count_if(F.col("_number") != F.col("_rank")).alias("repeated_rows"),
        F.min("atualizado_em").alias("first_change"),
        F.max("atualizado_em").alias("last_change"),
        F.min("exportado_em").alias("first_run"),
        F.max("exportado_em").alias("last_run"),
    )


def daily_open_tickets(exports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tickets open at the end of each UTC day, by the version in effect then.

    A version is in effect from its change time until the next version's; it is
    open when its status is an open label. An open version therefore counts on
    every day from the date it starts up to, not including, the date the next
    version starts. Instead of expanding versions into days, each open version
    emits +1 on its first date and -1 on its end date, and the running sum over
    the calendar gives the daily count.
    """
    w = _by_ticket()
    spans = versions(exports).select(
        F.col("status").isin(*policy.open_status_labels).alias("_open"),
        instant_date("atualizado_em").alias("_from"),
        instant_date(F.lead("atualizado_em").over(w)).alias("_to"),
    )
    deltas = (
        spans.where(F.col("_open") & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
        .select(F.explode(F.array(
            F.struct(F.col("_from").alias("day"), F.lit(1).alias("d")),
            F.struct(F.col("_to").alias("day"), F.lit(-1).alias("d")),
        )).alias("e"))
        .select("e.*")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("d").alias("delta"))
    )
    days = spans.agg(F.min("_from").alias("lo"), F.max("_from").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(deltas, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("open_tickets")
    )
