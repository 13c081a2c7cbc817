"""Near duplicates: documents whose word shingles overlap, found by a multi-index Hamming join.

Each distinct set of shingles gets a b-bit MinHash signature: ``CHUNKS`` chunks of ``SLOTS``
slots of 8 bits. The more two sets overlap, the fewer slots differ. Two signatures that
differ in fewer than ``2 * CHUNKS`` slots have, by the pigeonhole principle, a chunk with at
most one difference. So every chunk is indexed once for each slot that may be wrong, with
that slot left out, and such a pair is sure to meet under a common key. At an overlap of 0.8,
where most slots agree, one pair in 10,000 meets nowhere; closer pairs are missed far less.

1. Sets that meet and whose signatures are near enough are joined into clusters, first under the
   keys of one chunk, then between these clusters.
2. Inside each cluster the full sets are compared, and the links found are exact.
3. Linked sets form groups (connected components).

Equal sets are handled as one from the start, and both comparisons return one link per
member, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.overlap import TASK, comparer, dealt, in_blocks, meetings, spread
from ticketlens.llm.text import WORD_RE, chained, id_text, keep_once, runs, whole, word_hashes
from ticketlens.operators.components import connected_components
from ticketlens.session import checkpointed

CHUNKS, SLOTS = 13, 8
WIDTH = CHUNKS * SLOTS
# Slots in which signatures of one cluster may differ: four deviations above the mean at an overlap of 0.8.
NEAR = 38
# Most sets under one key that are compared there, and sets in a block of a cluster.
COMPARED, BLOCK = 2000, 1000
_SEEDS = np.random.default_rng(7).integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` neighbouring words, A-Z lower-cased. A shorter
    text is one shingle; a text without words has none."""
    h = word_hashes(WORD_RE.findall(_lowered(text)))
    return np.unique(chained(h, min(size, len(h)))) if len(h) else h


def _lowered(text: str) -> str:
    # bytes.lower() changes A-Z alone and is much faster than a translation table.
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def signature(found: np.ndarray) -> bytes:
    least = np.full(WIDTH, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 4096):
        least = np.minimum(least, (found[i : i + 4096, None] * _SEEDS).min(axis=0))
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _identity(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(documents: DataFrame, size: int) -> DataFrame:
    """Per row: ``n_shingles``, the identity of its set (NULL when empty) and its signature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingles(t, size) for t in b["_text"]]
            out = b[["doc_id", "_text_key"]].copy()
            out["n_shingles"] = [len(s) for s in sets]
            out["_set"] = pd.array([_identity(s) if len(s) else None for s in sets], dtype="Int64")
            out["_signature"] = [signature(s) if len(s) else None for s in sets]
            yield out

    rows = documents.select(id_text("doc_id"), F.xxhash64(whole("text")).alias("_text_key"), whole("text").alias("_text"))
    found = rows.mapInPandas(run, "doc_id string, _text_key long, n_shingles long, _set long, _signature binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def _meeting(sets: DataFrame, *chunks: int) -> DataFrame:
    """Keys that two or more sets share, from the given chunks. Each chunk gives one key for every slot
    left out: the chunk, the slot and the 7 other values in 63 bits."""
    shifts, chosen = np.arange(0, 8 * (SLOTS - 1), 8), np.array(chunks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slots = np.frombuffer(b"".join(b["_signature"]), np.uint8).reshape(-1, CHUNKS, SLOTS)[:, chosen].astype(np.int64)
            keys = [(np.delete(slots, out, axis=2) << shifts).sum(axis=2) | ((chosen * SLOTS + out) << 56) for out in range(SLOTS)]
            keys = np.concatenate(keys, axis=1)
            yield pd.DataFrame({"_key": keys.ravel(), "_set": np.repeat(b["_set"].to_numpy(), keys.shape[1])})

    keys = sets.select("_set", "_signature").mapInPandas(run, "_key long, _set long")
    return keys.withColumn("_n", F.count("*").over(Window.partitionBy("_key"))).where(F.col("_n") > 1).drop("_n")


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the labels of sets under a common key whose signatures are near."""
    parts = (
        (b["_key"].to_numpy(), b["_label"].to_numpy(), np.frombuffer(b"".join(b["_signature"]), np.uint8).reshape(-1, WIDTH))
        for b in batches
    )
    for links in meetings(parts, COMPARED, lambda columns, i, j: (columns[2][i] != columns[2][j]).sum(axis=-1) <= NEAR):
        yield links[links["a"] != links["b"]]


def _linked(met: DataFrame, labelled: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between labels, for keys and the sets (with ``_label`` and ``_signature``) that meet under them."""
    rows = met.join(labelled, "_set").select("_key", "_label", "_signature")
    return rows.repartition("_key").sortWithinPartitions("_key", "_label").mapInPandas(_candidates, "a long, b long")


def _clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets that may be near copies of one another.

    The first chunk alone connects most of a large group. Its clusters label their sets, and the
    other chunks write links between different labels only, instead of one for each set and key.
    """
    first = connected_components(_linked(_meeting(sets, 0), sets.select("_set", "_signature", F.col("_set").alias("_label"))))
    first = checkpointed(first)
    labelled = sets.join(first, F.col("_set") == F.col("node"), "left").select("_set", "_signature", F.coalesce("component", "_set").alias("_label"))
    others = _linked(_meeting(sets, *range(1, CHUNKS)), labelled)
    return connected_components(others.unionByName(first.select(F.col("component").alias("a"), F.col("node").alias("b"))))


def _confirmed(size: int, percent: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in runs(batches, TASK):
            own = own.drop_duplicates("_set")
            sets = [shingles(t, size) for t in own["_text"]]
            # An id can stand for several texts; only the one that was described counts.
            ids = own["_set"].to_numpy()
            good = [i for i, s in enumerate(sets) if _identity(s) == ids[i]]
            if len(good) > 1:
                ids = ids[good]
                members, near = comparer([sets[i] for i in good], percent)
                ids, root = ids[members], spread(len(members), near)
                found = root != np.arange(len(ids))
                yield pd.DataFrame({"a": ids[root[found]], "b": ids[found]})

    return run


def _groups(documents: DataFrame, size: int, percent: float) -> tuple[DataFrame, DataFrame]:
    """Described rows, and ``_set`` with its ``_group`` for every set that is linked with another."""
    rows = checkpointed(_described(documents, size))
    sets = rows.where(F.col("_set").isNotNull()).dropDuplicates(["_set"]).select("_set", "_signature", "doc_id", "_text_key")
    described = sets.select("_set", F.col("doc_id").alias("_doc"), F.col("_text_key").alias("_key"))
    members = in_blocks(_clusters(sets), BLOCK).join(described, "_set")
    texts = documents.select("doc_id", F.xxhash64(whole("text")).alias("_text_key"), whole("text").alias("_text"))
    found = texts.join(members, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    found = dealt(found.select("_cluster", "_blocks", "_set", "_text"), "_set")
    links = found.mapInPandas(_confirmed(size, percent), "a long, b long")
    return rows, connected_components(links).select(F.col("node").alias("_set"), F.col("component").alias("_group"))


def group_near_copies(documents: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """Every row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word shingles share ``percent`` or more of
    their union. ``component_id`` is the smallest id reachable over links, and the document with
    that id is kept; if several texts have it, or no id is known, one of them is. Texts without words
    (and NULL) are linked with nothing. A NULL id is named only by the other ids of its group.
    """
    rows, groups = _groups(documents, size, percent)
    return _named(rows, groups).select("doc_id", "n_shingles", "component_id", _stays().alias("kept"))


def _stays() -> Column:
    """Whether a row of ``_named`` is the document its group keeps. Rows that repeat both id and text are one document."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("_text_key") == F.col("_keep_key"))
    return F.col("_set").isNull() | first


def _named(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with ``component_id`` and ``_keep_key``, the id and text of the document that their group keeps."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text_key")
    ids = rows.where(F.col("_set").isNotNull()).groupBy("_set").agg(F.min(order).alias("_least"))
    ids = ids.join(groups, "_set", "left").withColumn("_group", F.coalesce("_group", "_set"))
    names = ids.groupBy("_group").agg(F.min("_least").alias("_keep"))
    named = ids.join(names, "_group").select("_set", F.col("_keep.doc_id").alias("_name"), F.col("_keep._text_key").alias("_keep_key"))
    return rows.join(named, "_set", "left").withColumn(
        "component_id", F.when(F.col("_set").isNull(), F.col("doc_id")).otherwise(F.col("_name"))
    )


def drop_near_copies(documents: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """One document of each group, and every document without a group, with all columns."""
    rows, groups = _groups(documents, size, percent)
    kept = _named(rows, groups).where(_stays())
    kept = kept.groupBy(F.col("doc_id").alias("_doc"), F.col("_text_key").alias("_key")).agg(F.count("*").alias("_repeats"))
    # The row in one column, as its own names may clash with these.
    keyed = documents.select(F.struct("*").alias("_row"), "doc_id", F.xxhash64(whole("text")).alias("_text_key"))
    found = keyed.join(kept, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    return keep_once(found, "_repeats", ["doc_id", "_text_key"], ["_row"]).select("_row.*")
