"""The prefix trie of conversations: which of them begin with the same turns, and what sharing them saves.

A node stands for the first turns of one or more conversations. Its row says how many
conversations pass through it, how many ways it goes on and how many bytes of turns need
not be processed again when the common beginning is processed once.

1. Each conversation becomes a row of turn ids (128-bit hashes of role and text), so texts are
   read once and never gathered.
2. Rows are dealt by range, so every shard holds neighbours. In blocks of bounded size, a
   ternary search tree over the block's own numbering of turns finds the nodes. It is balanced
   by inserting the middle row first, and it is walked without recursion.
3. Only nodes on a block's first or last row can go on in another block. These few rows, with
   what was added up so far, are merged in the same way until one block is left.

Equal conversations lie side by side and may fill many shards, so no group of copies ends in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import checkpointed

# Turns in one search tree, about, and the least number of rows in one.
BLOCK, ROWS = 100_000, 8
_ID = 16
_NONE = 2**63 - 1
_SUMS = ["n", "least", "children", "leaves", "saved"]
_PATH = "path binary, sizes array<long>, " + ", ".join(f"{c} array<long>" for c in _SUMS)
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# One row is a node, a path that goes on in other blocks, or ids that end at a node of such a path.
_SCHEMA = f"kind string, key binary, parent binary, {_NODE}, {_PATH}, ids string"
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]

Path = tuple[bytes, list[int], list[list[int]], list[int]]


def _digest(text: str = "") -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class SearchTree:
    """A ternary search tree over numbered turns. Place 0 is the trie's root; a place's ``middle``
    leads to the turns that may follow, among which ``low`` and ``high`` branch."""

    def __init__(self) -> None:
        self.turn, self.low, self.middle, self.high, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def insert(self, turns: list[int]) -> list[int]:
        """The places of a path's nodes, from the root on; missing ones are added."""
        places, at = [0], 0
        for turn in turns:
            side, up = self.middle, at
            while (now := side[up]) and self.turn[now] != turn:
                side, up = (self.low if turn < self.turn[now] else self.high), now
            if not now:
                now = side[up] = len(self.turn)
                for column, value in zip((self.turn, self.low, self.middle, self.high, self.parent, self.depth), (turn, 0, 0, 0, at, self.depth[at] + 1)):
                    column.append(value)
            places.append(at := now)
        return places


def _middle_first(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every range before its halves."""
    left = [(0, n)]
    while left:
        start, end = left.pop()
        if start < end:
            yield (middle := (start + end) // 2)
            left += [(middle + 1, end), (start, middle)]


def _block(paths: list[Path], first: bool, last: bool) -> Iterator[tuple]:
    """Rows for the nodes of neighbouring paths. Unless this is the ``last`` block, those on the first
    and last path stay open and are passed on as paths. In the ``first`` round, all ids that end at
    a closed node are at hand."""
    numbers = {t: i for i, t in enumerate(sorted({p[i : i + _ID] for p, *_ in paths for i in range(0, len(p), _ID)}))}
    tree, places = SearchTree(), [[]] * len(paths)
    for i in _middle_first(len(paths)):
        path = paths[i][0]
        places[i] = tree.insert([numbers[path[j : j + _ID]] for j in range(0, len(path), _ID)])
    count, labels = len(tree.turn), list(numbers)
    n, least, children, leaves, saved, size = [0] * count, [_NONE] * count, [0] * count, [0] * count, [0] * count, [0] * count
    ends: dict[int, list[int]] = {}
    for (_, sizes, sums, ids), own in zip(paths, places):
        for d, at in enumerate(own):
            n[at] += sums[0][d]
            least[at] = min(least[at], sums[1][d])
            children[at] += sums[2][d]
            leaves[at] += sums[3][d]
            saved[at] += sums[4][d]
            size[at] = sizes[d - 1] if d else 0
        ends.setdefault(own[-1], []).extend(ids)
    keys = [b""] * count
    for at in range(1, count):
        keys[at] = hashlib.blake2b(keys[tree.parent[at]] + labels[tree.turn[at]], digest_size=_ID).digest()
    is_open = set() if last else {*places[0], *places[-1]}
    # A node's place comes after its parent's, so this meets children first.
    for at in range(count - 1, -1, -1):
        ids = ",".join(map(str, ends.get(at, ())))
        if at in is_open:
            if ids:
                yield ("ends", keys[at], None, ends[at][0], *[None] * 14, ids)
            continue
        up = tree.parent[at]
        leaves[at] = leaves[at] or 1
        saved[at] += (n[at] - 1) * size[at]
        if at:
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
        above = least[up] if at and up not in is_open else None
        digest = _digest(ids) if first else None
        yield ("node", keys[at], keys[up], least[at], tree.depth[at], above, n[at], children[at], leaves[at], saved[at], digest, *[None] * 8)
    passed: set[int] = set()
    for i in sorted({0, len(paths) - 1}) if is_open else ():
        sums = [[(0 if c is not least else _NONE) if at in passed else c[at] for at in places[i]] for c in (n, least, children, leaves, saved)]
        passed.update(places[i])
        yield ("path", *[None] * 10, paths[i][0], paths[i][1], *sums, None)


def _in_blocks(batches: Iterator[pd.DataFrame], block: int) -> Iterator[list[Path]]:
    """Neighbouring paths, about ``block`` turns together."""
    held, turns = [], 0
    for b in batches:
        for conv, path, sizes, *sums in b[["conv_id", "path", "sizes", *_SUMS]].itertuples(index=False):
            depth = len(sizes) + 1
            if sums[0] is None:
                # One conversation, with nothing added up yet.
                held.append((path, sizes, [[1] * depth, [conv] * depth, *[[0] * depth] * 3], [conv]))
            else:
                held.append((path, sizes, sums, []))
            turns += depth
            if turns >= block and len(held) >= ROWS:
                yield held
                held, turns = [], 0
    if held:
        yield held


def _merged(paths: DataFrame, block: int, first: bool = False, last: bool = False) -> DataFrame:
    """The rows of ``_block`` for paths that are dealt by range and sorted."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _in_blocks(batches, _NONE if last else block):
            yield pd.DataFrame(list(_block(held, first, last)), columns=_NAMES, dtype=object)

    return paths.select("conv_id", "path", "sizes", *_SUMS).mapInPandas(run, _SCHEMA)


def _ends(rows: DataFrame) -> DataFrame:
    """The digest of all ids that end at a node, from their parts in order. Only one part is held at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for b in batches:
            done = []
            for key, ids in zip(b["_key"], b["ids"], strict=True):
                if digest is None or key != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["_key", "_digest"])
        if digest is not None:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["_key", "_digest"])

    parts = rows.select(F.col("key").alias("_key"), "conv_id", "ids")
    return parts.repartition("_key").sortWithinPartitions("_key", "conv_id").select("_key", "ids").mapInPandas(run, "_key binary, _digest string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (their order, NULL first), ``role`` and ``text``. ``conversations``
    may name all ``conv_id``, so that those without turns count as well. The columns are ``conv_id``, the
    smallest that begins so; ``depth``, the number of turns; ``parent_conv_id``, the same for one turn less;
    ``n_convs``; ``n_children``; ``n_leaves``, the nodes below (or this one) where no conversation goes on;
    ``saved_tokens``, the bytes of texts that are shared here and below; and ``ends_sha256``, a digest of the
    comma-joined ids of the conversations that end here.

    NULL roles and texts are empty. Turns with the same number go by a hash of role and text, and repeated
    rows are turns of their own. Rows without a ``conv_id`` belong to no conversation and are left out.
    Without any conversation there are no rows. A conversation's turn ids, 24 bytes each, must fit a row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = known.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id", "size"))).alias("_turns"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = ids.join(rows, "conv_id", "full")
    rows = rows.withColumn("_turns", F.coalesce("_turns", F.array().cast(rows.schema["_turns"].dataType)))
    paths = rows.select(
        "conv_id", F.unhex(F.array_join("_turns.id", "")).alias("path"), F.col("_turns.size").alias("sizes"), *(F.lit(None).cast("array<long>").alias(c) for c in _SUMS)
    )
    made = checkpointed(_merged(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"), block, first=True))
    inner, ends, outer = made.where("kind = 'node'"), _ends(made.where("kind = 'ends'")), []
    while True:
        paths = made.where("kind = 'path'")
        count, weight = paths.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
        shards = min(count // ROWS, (weight or 0) // block)
        order = ["path", F.element_at("least", -1)]
        if shards < 2:
            outer.append(_merged(paths.repartition(1).sortWithinPartitions(*order), block, last=True))
            break
        made = checkpointed(_merged(paths.repartitionByRange(shards, *order).sortWithinPartitions(*order), block))
        outer.append(made.where("kind = 'node'"))
    edge = checkpointed(reduce(DataFrame.unionByName, outer).select(*inner.columns))
    above = edge.select(F.col("key").alias("_up"), F.col("conv_id").alias("_above"))
    closed = edge.join(ends, F.col("key") == F.col("_key"), "left").withColumn("ends_sha256", F.coalesce("_digest", F.lit(_digest())))
    nodes = inner.unionByName(closed.select(*inner.columns))
    is_open = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    names = [c.split()[0] for c in _NODE.split(", ")]
    found = nodes.where(is_open).join(above, F.col("parent") == F.col("_up")).withColumn("parent_conv_id", F.col("_above"))
    return nodes.where(~is_open).select(*names).unionByName(found.select(*names))
