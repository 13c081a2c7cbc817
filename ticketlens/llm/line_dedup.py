"""Remove lines that repeat, or nearly repeat, an earlier line anywhere in the corpus.

An exact set-similarity join over the lines' word sets:

1. Words are counted over all lines, in hashed buckets, and each line's words are ordered by
   rarity. Two sets that overlap enough must share one of their first, rarest words.
2. Lines that share such a word are compared by length, by the word's place in both, and by a
   map in which every word flips one bit. Each filter only rules out pairs that cannot overlap enough.
3. Lines that may match are gathered in clusters and compared on their full word sets. A bitmap
   of fixed size tells which lines these are, so that whole texts are never moved.

A line is removed when an earlier line, by document id and line number, has the same words or
overlaps it by ``percent`` of the union. Equal lines collapse to one before the join, however
common they are, and large clusters are dealt into blocks of which every two meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.overlap import TASK, comparer, dealt, in_blocks, meetings
from ticketlens.llm.text import id_text, mixed, runs, whole
from ticketlens.operators.components import connected_components
from ticketlens.session import checkpointed

RARITY_BITS, SLICES = 22, 16
# Size of the bitmap that marks the lines to compare.
MARK_BITS = 26
# Characters whose words are hashed at once.
CHARS = 2_000_000
# Lines have a map of 64 bits, which says little about long lines. They have 128 and 256 bits from so many words on.
WIDE, WIDER = 48, 160
MAPS = ["_map0", "_map1", "_map2", "_map3"]
# Two hashes of 64 bits tell word sets apart; the index of words carries the first only.
SET = ["_set", "_check"]
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Most lines under one word that are compared there, and lines in a block of a cluster.
COMPARED, BLOCK = 4000, 1000


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the line it stands in. Works on the bytes of all words at once."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, size = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.empty(0, np.uint64), np.empty(0, int)
    at = np.cumsum(size) - size
    powers = np.cumprod(np.full(size.max(), _BASE))
    letters = raw[~space].astype(np.uint64) + np.uint64(1)
    letters *= powers[np.arange(len(letters)) - np.repeat(at, size)]
    return mixed(np.add.reduceat(letters, at)), np.searchsorted(np.flatnonzero(raw == 10), start)


def _parts(texts: pd.Series) -> Iterator[slice]:
    """Slices of the texts that hold about ``CHARS`` characters each, or one longer text."""
    part = np.cumsum(texts.str.len().to_numpy(int)) // CHARS
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    return (slice(a, b) for a, b in zip(bounds, bounds[1:]) if b > a)


def _lines(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines with a word: text, line number and number of words; and all their words' hashes."""
    h, line = _words("\n".join(texts).lower())
    lines = texts.str.count("\n").to_numpy(int) + 1
    owner = np.repeat(np.arange(len(texts)), lines)
    number = np.arange(len(owner)) - (np.cumsum(lines) - lines)[owner]
    size = np.bincount(line, minlength=len(owner))
    some = size > 0
    return owner[some], number[some], size[some], h


def _order(h: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The places of all words by line, and by hash within each line."""
    bits = np.uint64(int(line[-1]).bit_length())
    order = np.argsort((line.astype(np.uint64) << (np.uint64(63) - bits)) | (h >> (bits + np.uint64(1))))
    now, there = h[order], line[order]
    # Hashes that differ only in the bits left out can stand in the wrong order.
    wrong = (now[1:] < now[:-1]) & (there[1:] == there[:-1])
    return np.lexsort((h, line)) if wrong.any() else order


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def word_ranks(documents: DataFrame) -> np.ndarray:
    """How common the words of each hashed bucket are, as one byte per bucket for a corpus of any size:
    0 and 1 for so many occurrences in all lines, then a number that grows with their logarithm."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for texts in (b["_text"].iloc[part] for b in batches for part in _parts(b["_text"])):
            np.add.at(total, _bucket(_lines(texts)[3]), 1)
        for k, own in enumerate(np.split(total, SLICES)):
            found = np.flatnonzero(own)
            yield pd.DataFrame({"slice": [k], "buckets": [found.astype(np.int32).tobytes()], "counts": [own[found].tobytes()]})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for k, found, x in zip(b["slice"], b["buckets"], b["counts"]):
                own = total.setdefault(k, np.zeros((1 << RARITY_BITS) // SLICES, np.int64))
                own[np.frombuffer(found, np.int32)] += np.frombuffer(x, np.int64)
        # Four steps per doubling: 63 doublings stay below 256.
        ranks = [np.where(x < 2, x, 1 + 4 * np.log2(np.maximum(x, 1))).astype(np.uint8).tobytes() for x in total.values()]
        yield pd.DataFrame({"slice": list(total), "ranks": ranks}, columns=["slice", "ranks"])

    rows = documents.select(whole("text").alias("_text")).mapInPandas(count, "slice int, buckets binary, counts binary")
    found = rows.repartition(SLICES, "slice").mapInPandas(rank, "slice int, ranks binary").toPandas().sort_values("slice")
    return np.concatenate([np.frombuffer(x, np.uint8) for x in found["ranks"]] or [np.zeros(1 << RARITY_BITS, np.uint8)])


def _needed(size: np.ndarray, percent: float) -> np.ndarray:
    """The least overlap a set of this size needs with any other."""
    return np.ceil(size * percent / 100 - 1e-9).astype(np.int64)


def _maps(h: np.ndarray, start: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
    """The map of every line in four parts. A short line has all its words in the first part, a longer one in the first two."""
    bit = np.uint64(1) << (h & np.uint64(63))
    parts = np.where(size < WIDE, 0, np.where(size < WIDER, 1, 3)).astype(np.uint64)
    part = (h >> np.uint64(6)) & np.repeat(parts, size)
    return {m: np.bitwise_xor.reduceat(bit * (part == i), start).view(np.int64) for i, m in enumerate(MAPS)}


def _described(documents: DataFrame, ranks: np.ndarray, percent: float) -> DataFrame:
    """A row per line: ``doc_id``, ``_text_key``, ``line``, its word set's identity in two hashes, ``SET``,
    ``_size`` and ``MAPS``, how many of its words occur nowhere else, ``_alone``, and its rarest other words, ``_first``,
    under which it meets lines with other words."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b["_text"].to_pandas()
            for part in _parts(texts):
                owner, number, size, h = _lines(texts.iloc[part])
                if not len(owner):
                    continue
                line = np.repeat(np.arange(len(owner)), size)
                # The rank in front of the hash puts rare words first.
                h = (shared.value[_bucket(h)].astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8))
                order = _order(h, line)
                h, line = h[order], line[order]
                new = np.append(True, (h[1:] != h[:-1]) | (line[1:] != line[:-1]))
                h, line = h[new], line[new]
                start = np.searchsorted(line, np.arange(len(owner)))
                size = np.diff(np.append(start, len(h)))
                place = np.arange(len(h)) - start[line]
                alone = h < np.uint64(2 << 56)
                # Sets too small to overlap a larger one enough repeat only as equal sets, which are one row by then.
                joined = 100 * size >= percent * (size + 1)
                first = (place <= (size - _needed(size, percent))[line]) & ~alone & joined[line]
                ends = np.append(0, np.cumsum(np.bincount(line[first], minlength=len(owner)))).astype(np.int32)
                columns = {
                    "doc_id": b["doc_id"].take(pa.array(owner + part.start)),
                    "_text_key": b["_text_key"].take(pa.array(owner + part.start)),
                    "line": pa.array(number.astype(np.int32)),
                    "_set": pa.array(np.add.reduceat(mixed(h), start).view(np.int64)),
                    "_check": pa.array(np.add.reduceat(mixed(h ^ _BASE), start).view(np.int64)),
                    "_size": pa.array(size.astype(np.int32)),
                    **{name: pa.array(x) for name, x in _maps(h, start, size).items()},
                    "_alone": pa.array(np.bincount(line[alone], minlength=len(owner)).astype(np.int32)),
                    "_first": pa.ListArray.from_arrays(pa.array(ends), pa.array(h[first].astype(np.uint32).view(np.int32))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(id_text("doc_id"), F.xxhash64(whole("text")).alias("_text_key"), whole("text").alias("_text"))
    maps = ", ".join(f"{m} long" for m in MAPS)
    schema = f"doc_id string, _text_key long, line int, _set long, _check long, _size int, {maps}, _alone int, _first array<int>"
    return rows.mapInArrow(run, schema).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def _may_match(percent: float):
    """Whether lines under a common word can overlap enough, from sizes, the word's places and the maps.

    The places bound the overlap if the word is the first that both lines share. If it is not,
    the pair also meets under the first one.
    """

    def test(columns: tuple[np.ndarray, ...], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        _, _, size, place, *maps = columns
        i, j = np.broadcast_arrays(i, j)
        a, b = size[i], size[j]
        need = np.ceil((a + b) * percent / (100 + percent) - 1e-9)
        able = (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (np.minimum(a - place[i], b - place[j]) >= need)
        left = np.flatnonzero(able)
        i, j, a, b = i[left], j[left], a[left], b[left]
        apart = [m[i] ^ m[j] for m in maps]
        # The parts of a longer line's map, laid over each other, are what it would have as a shorter one.
        half = [apart[0] ^ apart[2], apart[1] ^ apart[3]]
        one, two, four = (sum(np.bitwise_count(x).astype(np.int64) for x in parts) for parts in ([half[0] ^ half[1]], half, apart))
        least = np.minimum(a, b)
        able[left] = a + b - np.where(least < WIDE, one, np.where(least < WIDER, two, four)) >= 2 * need[left]
        return able

    return test


def _reach(percent: float):
    """Where the lines end that a line may match as the shorter one, under words whose lines are sorted by size."""

    def run(columns: tuple[np.ndarray, ...]) -> np.ndarray:
        word, _, size, place = columns[:4]
        size = size.astype(np.int64)
        group = np.cumsum(np.append(False, word[1:] != word[:-1])) << 32
        end = np.searchsorted(group + size, group + np.floor(size * 100 / percent + 1e-9).astype(np.int64), side="right")
        return np.where(size - place >= np.ceil(2 * size * percent / (100 + percent) - 1e-9), end, 0)

    return run


def _candidates(percent: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (
            (key >> 32, b["_set"].to_numpy(), key & 0xFFFFFFFF, b["_place"].to_numpy(), *(b[m].to_numpy().view(np.uint64) for m in MAPS))
            for b in batches
            for key in [b["_key"].to_numpy()]
        )
        return meetings(parts, COMPARED, _may_match(percent), _reach(percent))

    return run


def _marks(places: DataFrame) -> np.ndarray:
    """A bitmap of ``2 ** MARK_BITS`` bits that marks lines, given by ``_text_key`` and ``line``."""
    bit = F.pmod(F.pmod("_text_key", F.lit(1 << MARK_BITS)) + F.col("line"), F.lit(1 << MARK_BITS)) + 1
    parts = places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for part, bits in parts.toPandas().itertuples(index=False):
        marks[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _marked_lines(documents: DataFrame, marks: np.ndarray) -> DataFrame:
    """``doc_id`` (as text), ``_text_key``, ``line`` and ``_text`` of all marked lines, and of a few others that share a mark."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lines = b["_text"].str.count("\n").to_numpy(int) + 1
            owner = np.repeat(np.arange(len(b)), lines)
            number = np.arange(len(owner)) - (np.cumsum(lines) - lines)[owner]
            bit = (b["_text_key"].to_numpy()[owner] + number) & ((1 << MARK_BITS) - 1)
            hit = (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
            owner, number = owner[hit], number[hit]
            split = {i: b["_text"].iat[i].split("\n") for i in np.unique(owner)}
            own = b[["doc_id", "_text_key"]].iloc[owner]
            # Without a hit, a plain list would become a column of numbers.
            yield own.assign(line=number, _text=np.array([split[i][n] for i, n in zip(owner, number)], object))

    rows = documents.select(id_text("doc_id"), F.xxhash64(whole("text")).alias("_text_key"), whole("text").alias("_text"))
    return rows.mapInPandas(run, "doc_id string, _text_key long, line int, _text string")


def _confirmed(percent: float):
    """The lines of a task, in corpus order, that overlap an earlier one enough."""

    def hashed(b: pd.DataFrame) -> pd.DataFrame:
        """The rows with the sorted distinct hashes of their line's words."""
        h, line = _words("\n".join(b["_text"]).lower())
        order = _order(h, line)
        h, line = h[order], line[order]
        new = np.append(True, (h[1:] != h[:-1]) | (line[1:] != line[:-1]))
        h, line = h[new], line[new]
        return b.drop(columns="_text").assign(_words=np.split(h, np.searchsorted(line, np.arange(1, len(b)))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.empty((0, 2), np.int64)]
        parts = (hashed(b.iloc[part]) for b in batches for part in _parts(b["_text"]))
        for own in runs(parts, TASK):
            ids = np.stack([own[name].to_numpy() for name in SET], axis=1)
            # A document that occurs in several rows brings its line as often.
            once = np.append(True, (ids[1:] != ids[:-1]).any(axis=1))
            ids = ids[once]
            members, near = comparer(own["_words"].to_numpy()[once].tolist(), percent)
            left = np.arange(len(members))
            later = np.zeros(len(members), bool)
            # A removed line still removes later ones.
            for i in range(len(members)):
                left = left[left > i]
                if not len(left):
                    break
                hit = near(i, left)
                later[left[hit]] = True
                left = left[~hit]
            found.append(ids[members[later]])
        yield pd.DataFrame(np.concatenate(found), columns=SET)

    return run


def repeated_lines(documents: DataFrame, percent: float = 80) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``_text_key`` and ``removed_lines``, the numbers (from 0) of
    the lines to remove, in order.

    Lines without a word stay, and so do texts that are NULL or empty. Rows that repeat both id
    and text are one document, given once.
    """
    lines = checkpointed(_described(documents, word_ranks(documents), percent))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text_key", "line")
    # Equal sets agree in all that describes them.
    same = [F.first(name).alias(name) for name in ("_size", *MAPS, "_alone", "_first")]
    described = checkpointed(lines.groupBy(*SET).agg(F.min(order).alias("_at"), *same))
    sets = described.select(*SET, "_at")
    words = described.select("_set", "_size", *MAPS, "_alone", F.posexplode("_first").alias("_nth", "_word"))
    # Word and size in one number, which sorts fast.
    key = F.shiftleft(F.col("_word").cast("long"), 32).bitwiseOR(F.col("_size").cast("long"))
    words = words.select(key.alias("_key"), "_set", (F.col("_alone") + F.col("_nth")).alias("_place"), *MAPS)
    met = words.repartition(F.shiftright("_key", 32)).sortWithinPartitions("_key").mapInPandas(_candidates(percent), "a long, b long")
    members = checkpointed(in_blocks(connected_components(met), BLOCK).join(sets, "_set"))
    texts = _marked_lines(documents, _marks(members.select("_at._text_key", "_at.line")))
    here = (
        (F.col("_text_key") == F.col("_at._text_key"))
        & (F.col("line") == F.col("_at.line"))
        & F.col("doc_id").eqNullSafe(F.col("_at.doc_id").cast("string"))
    )
    found = dealt(texts.join(members, here).select("_cluster", "_blocks", *SET, "_at", "_text"), "_at").drop("_at")
    later = found.mapInPandas(_confirmed(percent), "_set long, _check long").distinct().withColumn("_later", F.lit(True))

    verdicts = sets.join(later, SET, "left")
    gone = F.col("_later").isNotNull() | (order != F.col("_at"))
    removed = lines.select(*SET, "doc_id", "_text_key", "line").join(verdicts, SET).where(gone)
    removed = removed.groupBy("doc_id", "_text_key").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    rows = documents.select(F.col("doc_id").alias("_doc"), F.xxhash64(whole("text")).alias("_key")).distinct()
    same = (F.col("_key") == F.col("_text_key")) & F.col("_doc").eqNullSafe(F.col("doc_id"))
    none = F.array().cast("array<int>")
    return rows.join(removed, same, "left").select(
        F.col("_doc").alias("doc_id"), F.col("_key").alias("_text_key"), F.coalesce("removed_lines", none).alias("removed_lines")
    )


def drop_repeated_lines(documents: DataFrame, percent: float = 80) -> DataFrame:
    """The documents with those lines taken out of their text; all rows and columns stay."""
    # The whole row is one column meanwhile, so that no name of its columns can clash.
    rows = documents.select("doc_id", "text", F.struct("*").alias("_row"))
    removed = repeated_lines(documents, percent).select(F.col("doc_id").alias("_doc"), F.col("_text_key").alias("_key"), "removed_lines")
    same = (F.xxhash64(whole("text")) == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc"))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("removed_lines", i))
    cleaned = F.when(F.size("removed_lines") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    return rows.join(removed, same).select(F.col("_row").withField("text", cleaned).alias("_row")).select("_row.*")
