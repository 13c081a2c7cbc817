"""Connected components of a graph given as a table of edges.

Every round draws each node's neighbours to the smallest node it knows: first those
larger than the node, then those smaller. Both steps keep the components as they are, and
long chains shrink by a constant factor per round, so even a chain of a million links
needs few rounds. Edges end as stars around each component's smallest node.

A round is two aggregations and joins; its result is checkpointed to the shared folder,
and only a count and a hash of the edges come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import checkpointed


def _drawn(pairs: DataFrame) -> DataFrame:
    """From pairs (u, v), each u's smallest node beside every v."""
    least = pairs.groupBy(F.col("u").alias("_u")).agg(F.min(F.least("u", "v")).alias("m"))
    return pairs.join(least, F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of edges ``a``, ``b``.

    Edges may repeat and point either way. A self-link makes its node a component, and
    edges with a NULL end are left out.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = checkpointed(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone = pairs.where(F.col("u") == F.col("v")).select("u")
    links, seen = pairs.where(F.col("u") != F.col("v")), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _drawn(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _drawn(larger)
        links = checkpointed(
            smaller.select("u", F.col("m").alias("v"))
            .unionByName(smaller.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            break
        seen = now
    # A node with only a link to itself, and each centre, belongs to itself.
    selves = alone.unionByName(links.select(F.col("v").alias("u"))).select(F.col("u").alias("node"), F.col("u").alias("component"))
    return (
        links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .unionByName(selves)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
