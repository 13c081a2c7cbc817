"""Parent links between tickets: chains to the root incident, and families.

Both are iterative graph computations expressed as DataFrame joins and
aggregations, one round per step:

- ``parent_roots`` uses pointer jumping: every unresolved ticket replaces its
  pointer by its pointer's pointer, so a chain of length d resolves in about
  log2(d) rounds.
- ``incident_families`` are the connected components of the links.

Each round's result is checkpointed to the shared checkpoint folder, which cuts
the growing lineage and lets a lost executor be recovered from the last round
rather than from the start. The loop runs on the driver but only counts rows;
no ticket data passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.components import connected_components
from ticketlens.session import state_root


def _links(raw: DataFrame) -> DataFrame:
    return (
        raw.select("numero", "incidente_pai")
        .where(F.col("numero").isNotNull() & F.col("incidente_pai").isNotNull() & (F.col("incidente_pai") != ""))
        .distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_roots(raw: DataFrame) -> DataFrame:
    """Per linked ticket: its parent, the root its chain reaches, the chain depth,
    and whether the chain revisits a ticket.

    A ticket with two or more distinct parents is ambiguous; it and every chain
    through it get NULL parent, root and depth. A root is the first ticket on the
    chain that has no link of its own.
    """
    pairs = _links(raw)
    per_child = pairs.groupBy("numero").agg(
        F.count("*").alias("_parents"), F.min("incidente_pai").alias("_parent")
    )
    linked = per_child.select("numero", (F.col("_parents") > 1).alias("_amb"), "_parent")
    # State per linked ticket: status 'open' (ptr = ancestor dist links up),
    # 'root' (ptr = root, dist = depth) or 'amb' (reaches an ambiguous ticket).
    target = linked.select(F.col("numero").alias("_t"), F.col("_amb").alias("_t_amb"))
    init = linked.join(target, linked._parent == target._t, "left").select(
        "numero",
        F.when(F.col("_amb") | F.col("_t_amb"), F.lit("amb"))
        .when(F.col("_t").isNull(), F.lit("root"))
        .otherwise(F.lit("open"))
        .alias("status"),
        F.when(~F.col("_amb"), F.col("_parent")).alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
    )
    state = _cut(init)
    open_count = state.where(F.col("status") == "open").count()
    # Each round resolves some open ticket or none; with none, the rest point into
    # cycles and never resolve, so the loop always ends.
    while open_count > 0:
        nxt = state.select(
            F.col("numero").alias("_n"), F.col("status").alias("_st"), F.col("ptr").alias("_p"), F.col("dist").alias("_d")
        )
        opened = state.where(F.col("status") == "open").join(nxt, F.col("ptr") == F.col("_n"), "left")
        stepped = opened.select(
            "numero",
            F.col("_st").alias("status"),
            F.col("_p").alias("ptr"),
            (F.col("dist") + F.col("_d")).alias("dist"),
        )
        state = _cut(state.where(F.col("status") != "open").unionByName(stepped))
        still_open = state.where(F.col("status") == "open").count()
        if still_open == open_count:
            break
        open_count = still_open
    parents = per_child.select("numero", F.when(F.col("_parents") == 1, F.col("_parent")).alias("_only"))
    return state.join(parents, "numero").select(
        "numero",
        F.when(F.col("status") != "amb", F.col("_only")).alias("parent_id"),
        F.when(F.col("status") == "root", F.col("ptr")).alias("root_id"),
        F.when(F.col("status") == "root", F.col("dist")).cast("int").alias("depth"),
        (F.col("status") == "open").alias("in_cycle"),
    )


def incident_families(raw: DataFrame) -> DataFrame:
    """Connected components of the undirected parent-link graph (self-links left out);
    each family is named by its smallest id and sized by its number of tickets."""
    links = _links(raw).where(F.col("numero") != F.col("incidente_pai"))
    labels = connected_components(links.select(F.col("numero").alias("a"), F.col("incidente_pai").alias("b")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("family_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("numero"), F.col("component").alias("family_id"), "family_size"
    )
