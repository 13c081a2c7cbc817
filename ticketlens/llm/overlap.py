"""Similarity joins without all pairs: rows that meet under a key are joined into clusters, and
the full sets of a cluster are compared in blocks.

No step holds an unbounded group or writes one row per pair. A key with very many rows is read
in parts and joins them unseen, for the comparison to separate. A large cluster is dealt into
blocks of bounded size, and every two blocks meet in a task, so no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups of up to so many rows are compared together with others.
SMALL = 200
# Most places of common elements that are gathered at once.
GATHERED = 2_000_000

Near = Callable[[int, np.ndarray], np.ndarray]
Columns = tuple[np.ndarray, ...]


def spread(count: int, near: Near) -> np.ndarray:
    """For each of ``count`` members the first member it is connected with. ``near(i, others)`` says
    which of the others are linked with i; members found are not compared again with each other."""
    root, left = np.arange(count), np.arange(count)
    while len(left):
        start, waiting = left[0], [left[0]]
        left = left[1:]
        while waiting and len(left):
            hit = near(waiting.pop(), left)
            root[left[hit]] = start
            waiting += left[hit].tolist()
            left = left[~hit]
    return root


def comparer(sets: list[np.ndarray], percent: float) -> tuple[np.ndarray, Near]:
    """The members that can overlap another by ``percent`` of their union at all, and the test for
    it on places in that list. The sets hold sorted distinct hashes."""
    size = np.array([len(s) for s in sets])
    owner, every = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    _, at, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[at] > 1
    # A set with too many elements of its own overlaps enough with none.
    able = 100 * np.bincount(owner[shared], minlength=len(sets)) >= percent * size
    members = np.flatnonzero(able)
    keep = shared & able[owner]
    owner, at, size = (np.cumsum(able) - 1)[owner[keep]], at[keep], size[members]
    bounds, mark = np.searchsorted(owner, np.arange(len(members) + 1)), np.zeros(len(times), bool)
    # The members that hold each element, one element after the other.
    holders = owner.astype(np.int32)[np.argsort(at, kind="stable")]
    first = np.append(0, np.cumsum(np.bincount(at, minlength=len(times))))

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = at[bounds[i] : bounds[i + 1]]
        held = first[own + 1] - first[own]
        if held.sum() < GATHERED:
            met = holders[np.arange(held.sum()) + np.repeat(first[own] - np.cumsum(held) + held, held)]
        else:
            # One pass over all elements takes less memory than so many places.
            mark[own] = True
            met = owner[mark[at]]
            mark[own] = False
        both = np.bincount(met, minlength=len(members))[rest]
        return 100 * both >= percent * (size[i] + size[rest] - both)

    return members, near


def _by_key(parts: Iterator[Columns], most: int) -> Iterator[tuple[Columns, np.ndarray | None]]:
    """Sorted columns, the first being the key, cut between keys.

    A key with over ``most`` rows is passed on in parts, and given as the last value with those after
    the first. Each part starts with the last row of the part before, so that joining each part joins all.
    """
    held, hot = None, None
    for now in parts:
        if held is not None:
            now = tuple(np.concatenate(x) for x in zip(held, now))
        if not len(now[0]):
            continue
        last = int(np.searchsorted(now[0], now[0][-1]))
        if len(now[0]) - last > most:
            # These columns can start with the rest of the crowded key before.
            yield now, hot
            hot = now[0][-1]
            last = len(now[0]) - 1
        elif last:
            yield tuple(x[:last] for x in now), hot
        held = tuple(x[last:] for x in now)
    if held is not None:
        yield held, hot


def gathered(parts: Iterator[Columns], rows: int = 100_000) -> Iterator[Columns]:
    """The same columns in fewer parts, of ``rows`` rows or more each."""
    held: list[Columns] = []
    for part in parts:
        held.append(part)
        if sum(len(x[0]) for x in held) >= rows:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _links(end: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows which are ``near``, where each row is compared with those behind it up to
    its ``end``. All rows are compared with the next one at once, then with the one after it, and so on;
    rows that are connected by then are not compared again. Each row is linked once, with the first of its group."""
    root, row, step = np.arange(len(end)), np.arange(len(end)), 1
    while len(row := row[row + step < end[row]]):
        i = row[root[row] != root[row + step]]
        i = i[near(i, i + step)]
        while len(i):
            a, b = root[i], root[i + step]
            root[np.maximum(a, b)] = np.minimum(a, b)
            while (root[root] != root).any():
                root = root[root]
            i = i[root[i] != root[i + step]]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return root[linked], linked


def meetings(
    parts: Iterator[Columns],
    most: int,
    may_match: Callable[..., np.ndarray],
    reach: Callable[[Columns], np.ndarray] | None = None,
) -> Iterator[pd.DataFrame]:
    """Links ``a``, ``b`` that connect all rows under a common key which may match.

    ``parts`` are columns sorted by the first, the key; the second is the row's id. For
    ``may_match(columns, i, j)`` i and j are places, one or many. ``reach(columns)`` can say, for
    each row, before which place all rows behind it lie that it may match.
    """
    for columns, hot in _by_key(gathered(parts), most):
        key, ids = columns[:2]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(start, len(key)))
        crowded = (size > most) | (key[start] == hot if hot is not None else False)
        # Small groups, by far the most, are compared all at once. With a reach, larger ones are too, as it leaves few pairs.
        large = crowded if reach else crowded | (size > SMALL)
        end = np.repeat(np.where(large, 0, start + size), size)
        if reach:
            end = np.minimum(end, reach(columns))
        low, high = _links(end, lambda i, j: may_match(columns, i, j))
        links = [np.stack([ids[low], ids[high]], axis=1)]
        for at, n, joined in zip(*(x[large] for x in (start, size, crowded)), strict=True):
            own = ids[at : at + n]
            root = np.zeros(n, int) if joined else spread(n, lambda i, rest, at=at: may_match(columns, at + i, at + rest))
            links.append(np.stack([own[root], own], axis=1)[root != np.arange(n)])
        links = np.unique(np.concatenate(links), axis=0)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def in_blocks(clusters: DataFrame, block: int) -> DataFrame:
    """``node`` and ``component`` as ``_set`` and ``_cluster``, with the number of blocks its cluster needs."""
    blocks = F.ceil(F.count("*").over(Window.partitionBy("component")) / block).cast("int")
    return clusters.select(F.col("node").alias("_set"), F.col("component").alias("_cluster"), blocks.alias("_blocks"))


TASK = ["_cluster", "_one", "_other"]


def dealt(members: DataFrame, *order: str) -> DataFrame:
    """The members once for each task that compares their block with another, sorted by ``order``
    within the task. ``TASK`` names the columns that tell tasks apart."""
    mine = F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int")
    every = members.withColumn("_mine", mine).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    every = every.withColumns({"_one": F.least("_mine", "_with"), "_other": F.greatest("_mine", "_with")})
    return every.drop("_mine", "_with", "_blocks").repartition(*TASK).sortWithinPartitions(*TASK, *order)
