"""Pack tokenised documents into as few fixed-length sequences as possible.

How pieces fit together depends only on their lengths, of which there are at most
``sequence`` different ones. So only a histogram of lengths comes to the driver, however
many documents there are, and ``plan`` packs it by linear grouping:

1. Large lengths are sorted, cut into groups of equal cardinality and rounded up to the
   longest of their group, which leaves few sizes.
2. Configurations of these sizes that fill a sequence are chosen, each for as many
   sequences as the supply allows.
3. The actual lengths replace the rounded ones, which frees some room.
4. Small pieces go where they fit best, and what is left opens new sequences.

The plan is a list of runs: so many pieces of one length, from this rank on, go to these
sequences at this offset. Pieces are ranked within their length, part by part of the
stored table, so a very common length is spread over all tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import id_text, whole
from ticketlens.llm.tokens import parsed_ranks, plain_encoder
from ticketlens.session import checkpointed

END_OF_TEXT = "<|endoftext|>"
DOCUMENT_END = 2

Run = tuple[int, int, int, int, int]


@lru_cache(maxsize=1)
def _encoder(ranks: str) -> tuple[Callable[[str], list[int]], int]:
    known = parsed_ranks(ranks)
    return plain_encoder(known), len(known)


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The text's ids, with the end-of-text string as its special id, and the closing id."""
    encode, end = _encoder(ranks)
    first, *others = map(encode, text.split(END_OF_TEXT))
    for ids in others:
        first += [end, *ids]
    return np.array([*first, DOCUMENT_END], "<u4")


def cut(ids: np.ndarray, sequence: int) -> list[tuple[int, int]]:
    """Start and end of each piece; all but the first have full length."""
    first = len(ids) % sequence or sequence
    ends = range(first, len(ids) + 1, sequence)
    return [(max(0, end - sequence), end) if i else (0, end) for i, end in enumerate(ends)]


def pieces(documents: DataFrame, ranks: str, sequence: int, with_ids: bool = False) -> DataFrame:
    """Every document's pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, text in zip(b["doc_id"], b["_text"]):
                ids = token_ids(text, shared.value)
                for i, (start, end) in enumerate(cut(ids, sequence)):
                    part = ids[start:end]
                    out.append((doc, i, start, end - start, zlib.crc32(part.tobytes()), *([part.astype(int)] if with_ids else [])))
            yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = documents.select(id_text("doc_id"), whole("text").alias("_text")).mapInPandas(run, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def _groups(large: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Runs of [length, count], longest first, dealt into groups of equal cardinality, or by length for 0 groups."""
    if not groups:
        return [[[length, n]] for length, n in large]
    share = max(1, -(-sum(n for _, n in large) // groups))
    out, room = [], 0
    for length, n in large:
        while n:
            if not room:
                out.append([])
                room = share
            used = min(n, room)
            out[-1].append([length, used])
            n, room = n - used, room - used
    return out


def _configuration(size: int, supply: np.ndarray, sequence: int) -> list[int]:
    """Sizes that share a sequence with ``size``: one or two that fill it best, then whatever still fits."""
    chosen, room = [size], sequence - size
    left = supply.copy()
    left[size] -= 1
    while room > 0:
        fits = np.flatnonzero(left[: room + 1])
        if not len(fits):
            break
        best = fits[-1]
        if best < room and len(fits) > 1:
            partner = room - fits  # the size that would fill the sequence beside each candidate
            exact = fits[(left[partner] > 0) & ((partner != fits) | (left[fits] > 1))]
            best = exact[-1] if len(exact) else best
        chosen.append(int(best))
        left[best] -= 1
        room -= int(best)
    return chosen


def _plan(histogram: dict[int, int], sequence: int, groups: int, small: int) -> list[Run]:
    """One packing, with large lengths in ``groups`` groups and lengths up to ``small`` placed last."""
    by_size: dict[int, list[list[int]]] = defaultdict(list)
    large = sorted(((k, n) for k, n in histogram.items() if k > small), reverse=True)
    for group in _groups(large, groups):
        by_size[group[0][0]] += group
    supply = np.zeros(sequence + 1, np.int64)
    for size, runs in by_size.items():
        supply[size] = sum(n for _, n in runs)

    filled: list[tuple[int, list[int]]] = []  # sequences of the same actual lengths
    for size in range(sequence, small, -1):
        while supply[size]:
            sizes = _configuration(size, supply, sequence)
            times = min(int(supply[s]) // sizes.count(s) for s in set(sizes))
            for s in sizes:
                supply[s] -= times
            while times:
                # The next actual lengths of each size, for as many sequences as they last.
                taken, slots = [], defaultdict(int)
                for s in sizes:
                    slots[s] += 1
                ahead = {s: _front(by_size[s], k, times) for s, k in slots.items()}
                n = min(n for n, _ in ahead.values())
                for s, (_, lengths) in ahead.items():
                    for length in lengths:
                        _take(by_size[s], length, n)
                    taken += lengths
                filled.append((n, taken))
                times -= n

    roomy: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, lengths in filled:
        roomy[sequence - sum(lengths)].append((n, lengths))
    for length in sorted((k for k in histogram if k <= small), reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r, runs in roomy.items() if r >= length and runs), default=None)
            if room is None:  # a new sequence takes as many of them as it can hold
                each = min(sequence // length, left)
                n, lengths, more = left // each, [], each
            else:
                (n, lengths), more = roomy[room].pop(), 1
                if n > left:
                    roomy[room].append((n - left, lengths))
                    n = left
            now = lengths + [length] * more
            roomy[sequence - sum(now)].append((n, now))
            left -= n * more

    rank: dict[int, int] = defaultdict(int)
    out, first = [], 0
    for runs in roomy.values():
        for n, lengths in runs:
            offset = 0
            for length in lengths:
                out.append((length, rank[length], n, first, offset))
                rank[length] += n
                offset += length
            first += n
    return out


def plan(histogram: dict[int, int], sequence: int, groups: tuple[int, ...] = (128, 1024, 0), small: int = 64) -> list[Run]:
    """Runs (length, first rank, pieces, first sequence, offset) that place every piece.

    Packs with each number of groups (0: one for every large length) and returns the packing
    with the fewest sequences.
    """
    tried = (_plan(histogram, sequence, n, small) for n in groups)
    return min(tried, key=lambda runs: max((first + n for _, _, n, first, _ in runs), default=0))


def _front(runs: list[list[int]], slots: int, times: int) -> tuple[int, list[int]]:
    """Lengths for ``slots`` places of one size, and for how many sequences in a row they serve."""
    first = runs[0]
    if first[1] >= slots:
        return min(times, first[1] // slots), [first[0]] * slots
    lengths = []
    for length, n in runs:
        lengths += [length] * min(n, slots - len(lengths))
        if len(lengths) == slots:
            break
    return 1, lengths


def _take(runs: list[list[int]], length: int, n: int) -> None:
    run = next(r for r in runs if r[0] == length and r[1])
    used = min(run[1], n)
    run[1] -= used
    if not run[1]:
        runs.remove(run)
    if used < n:
        _take(runs, length, n - used)


def pack(documents: DataFrame, ranks: str, sequence: int = 1024, with_ids: bool = False) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; together the pieces of a sequence leave no gap.

    ``ranks`` is the text of a vocabulary file with one token and rank per line. NULL text
    counts as empty and is packed as its closing id; repeated rows are packed each.
    """
    rows = checkpointed(pieces(documents, ranks, sequence, with_ids)).withColumn("_part", F.spark_partition_id())
    counts = rows.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    histogram = {int(r["length"]): int(r["n"]) for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = documents.sparkSession.createDataFrame(
        plan(histogram, sequence) or [(0, 0, 0, 0, 0)], "_length long, _rank long, _count long, _first long, offset long"
    )
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    starts = counts.select(F.col("length").alias("_l"), F.col("_part").alias("_p"), before.alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("ids_crc32", "doc_id", "piece")
    ranked = rows.withColumn("_in_part", F.row_number().over(within) - 1).join(
        starts, (F.col("length") == F.col("_l")) & (F.col("_part") == F.col("_p"))
    )
    rank = F.col("_in_part") + F.col("_before")
    # The runs are bounded by the number of lengths, not of documents.
    here = (F.col("length") == F.col("_length")) & (rank >= F.col("_rank")) & (rank < F.col("_rank") + F.col("_count"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return ranked.join(F.broadcast(runs), here).select(*kept, (F.col("_first") + rank - F.col("_rank")).alias("sequence_id"), "offset")
