"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenizers split the same bytes, a space and the text. Where a token of each ends at the
same byte, the text is cut into groups, and the two tokens that end there are linked. Links
counted over the whole corpus show which ids stand for each other, which is what moving
embeddings or log-probabilities from one vocabulary to another needs.

A range of bytes gives a ``Fragment``: the tokens up to its first common end may belong to a
group that began before, those after its last common end to one that ends later, and the
groups between are closed. ``joined`` puts neighbouring fragments together and is associative,
so a very long text is encoded in parts by several tasks, whose fragments are joined in a tree.

Link counts come back to the documents block by block: each block of documents asks once for
every pair of ids it holds, so a pair that stands in all documents is not joined per document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import id_text, runs, whole
from ticketlens.llm.tokens import parsed_ranks, plain_encoder
from ticketlens.session import checkpointed

# Characters of a long text that are encoded at once, and bytes that one fragment covers.
PART, SPAN = 1 << 16, 1 << 14
# Fragments joined at once.
FAN = 32
# Links that a block of documents holds, about.
BLOCK = 1_000_000
# Rows handed over at once, as each carries its links.
ROWS = 500
# A single space between two other characters: no token of either kind crosses its front.
_SAFE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
# The second vocabulary's ids are below this, so that a pair of ids fits 32 bits.
SECOND_IDS = 1 << 15


class Fragment(NamedTuple):
    """``head`` and ``tail``: ids of both tokenizers in the open groups at either side. Without a
    common end (``ends`` is 0) everything is in the head. ``closed``: the groups between, as text."""

    head: tuple[list[int], list[int]]
    closed: str
    tail: tuple[list[int], list[int]]
    ends: int


def group(ids: tuple[list[int], list[int]]) -> str:
    return "|".join(",".join(map(str, side)) for side in ids) + ";"


def _both(x: tuple[list[int], list[int]], y: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    return x[0] + y[0], x[1] + y[1]


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if not x.ends:
        return y._replace(head=_both(x.head, y.head))
    if not y.ends:
        return x._replace(tail=_both(x.tail, y.head))
    return Fragment(x.head, x.closed + group(_both(x.tail, y.head)) + y.closed, y.tail, x.ends + y.ends)


def groups_text(whole_text: Fragment) -> str:
    """All groups of a text from the fragment that covers it."""
    return (group(whole_text.head) + whole_text.closed)[:-1] if whole_text.ends else ""


class Writer:
    """Ids as text with the mark that follows them, looked up in bulk."""

    def __init__(self, ids: int) -> None:
        self.more, self.turn, self.last = (np.array([f"{i}{mark}" for i in range(ids)], object) for mark in ",|;")

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Groups that end with the given places of ``a`` and ``b``."""
        before_b, out = np.append(0, last_b[:-1] + 1), np.empty(len(a) + len(b), object)
        at_a = np.arange(len(a)) + np.repeat(before_b, np.diff(last_a, prepend=-1))
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        out[at_a], out[at_b] = self.more[a], self.more[b]
        out[at_a[last_a]], out[at_b[last_b]] = self.turn[a[last_a]], self.last[b[last_b]]
        return "".join(out.tolist())

    def fragment(self, a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray) -> tuple[Fragment, np.ndarray]:
        """The fragment of tokens with their end bytes, and its links as pairs of ids."""
        at = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[np.minimum(at, len(end_b) - 1)] == end_a) if len(end_b) else at[:0]
        if not len(last_a):
            return Fragment((a.tolist(), b.tolist()), "", ([], []), 0), np.empty(0, np.int32)
        last_b = at[last_a]
        i, j = last_a[0] + 1, last_b[0] + 1
        p, q = last_a[-1] + 1, last_b[-1] + 1
        closed = self.groups(a[i:p], b[j:q], last_a[1:] - i, last_b[1:] - j) if len(last_a) > 1 else ""
        made = Fragment((a[:i].tolist(), b[:j].tolist()), closed, (a[p:].tolist(), b[q:].tolist()), len(last_a))
        return made, (a[last_a] * SECOND_IDS + b[last_b]).astype(np.int32)


def aligner(ranks: str, model: bytes, span: int = SPAN) -> Callable[[str], tuple[int, int, Fragment, np.ndarray] | None]:
    """A function from a text to its token counts, fragment and links; None where a tokenizer changes the text."""
    import sentencepiece

    first = parsed_ranks(ranks)
    encode, second = plain_encoder(first), sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_a = [token for token, _ in sorted(first.items(), key=lambda x: x[1])]
    pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    if len(pieces) > SECOND_IDS:
        raise ValueError(f"the second vocabulary has more than {SECOND_IDS} ids")
    size_a, size_b = (np.array([*map(len, x)]) for x in (bytes_a, bytes_b))
    writer = Writer(max(len(bytes_a), len(bytes_b)))

    def align(text: str) -> tuple[int, int, Fragment, np.ndarray] | None:
        found_a, found_b, raw = encode(" " + text), second.encode(text, num_threads=1), b" " + text.encode()
        if b"".join(map(bytes_a.__getitem__, found_a)) != raw or b"".join(map(bytes_b.__getitem__, found_b)) != raw:
            return None
        a, b = np.array(found_a), np.array(found_b)
        end_a, end_b = size_a[a].cumsum(), size_b[b].cumsum()
        limits = np.append(np.arange(span, len(raw), span), len(raw))
        to_a, to_b = np.searchsorted(end_a, limits, "right"), np.searchsorted(end_b, limits, "right")
        made = [
            writer.fragment(a[i:p], end_a[i:p], b[j:q], end_b[j:q])
            for i, p, j, q in zip([0, *to_a], to_a, [0, *to_b], to_b)
        ]
        return len(a), len(b), reduce(joined, [f for f, _ in made]), np.concatenate([links for _, links in made])

    return align


def parts(text: str, size: int) -> list[str]:
    """The text in parts of about ``size`` characters, cut at spaces that belong to the next part,
    where each part's tokens are those of the whole. Without such a space a part is longer."""
    out, start = [], 0
    while found := _SAFE.search(text, start + size):
        out.append(text[start : found.start()])
        start = found.end()
    return [*out, text[start:]]


_KEYS = "doc_id string, _key string, _part int, _copies long"
_FRAGMENT = "head_a array<int>, head_b array<int>, closed string, tail_a array<int>, tail_b array<int>, ends int"
_FRAGMENT_NAMES = ["head_a", "head_b", "closed", "tail_a", "tail_b", "ends"]


def _encoded(documents: DataFrame, ranks: str, model: bytes, part: int) -> DataFrame:
    """Every text, or every part of a text longer than ``part``: its counts and links, and the
    finished groups or a fragment. ``_block`` numbers blocks of rows."""
    texts = documents.select(id_text("doc_id"), whole("text").alias("_text"))
    is_long = F.length("_text") > part
    short = texts.where(~is_long).select("doc_id", F.lit(None).cast("string").alias("_key"), F.lit(0).alias("_part"), F.lit(1).cast("long").alias("_copies"), "_text")
    # Repeated rows are counted, so that id and text tell the parts of different rows apart.
    long = texts.where(is_long).groupBy("doc_id", "_text").agg(F.count("*").alias("_copies"))
    long = long.select("doc_id", F.sha2("_text", 256).alias("_key"), "_copies", "_text")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc, key, copies, text in b.itertuples(index=False):
                found = parts(text, part)
                yield pd.DataFrame({"doc_id": doc, "_key": key, "_part": range(len(found)), "_copies": copies, "_text": found})

    long = long.mapInPandas(cut, f"{_KEYS}, _text string").repartition("doc_id", "_key", "_part")
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align, block, held = aligner(*shared.value), TaskContext.get().partitionId() << 32, 0
        for b in batches:
            out = []
            for doc, key, at, copies, text in b.itertuples(index=False):
                n_a, n_b, made, links = (text and align(text)) or (0, 0, None, np.empty(0, np.int32))
                fragment = (*made.head, made.closed, *made.tail, made.ends) if made and key else (None,) * 6
                digest = hashlib.sha256(groups_text(made).encode()).hexdigest() if made and not key else ""
                out.append((block, doc, key, at, copies, n_a, n_b, len(links), digest, links.tobytes(), *fragment))
                held += len(links)
                if held > BLOCK:
                    block, held = block + 1, 0
                if len(out) == ROWS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

    names = ["_block", "doc_id", "_key", "_part", "_copies", "n_a", "n_b", "n_links", "groups_sha256", "links", *_FRAGMENT_NAMES]
    schema = f"_block long, {_KEYS}, n_a long, n_b long, n_links long, groups_sha256 string, links binary, {_FRAGMENT}"
    return short.unionByName(long).mapInPandas(run, schema)


def _asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every pair of ids in a block, with its links in all copies of the texts."""
    for own in runs(batches, ["_block"]):
        found = []
        for copies, same in own.groupby("_copies")["links"]:
            pair, times = np.unique(np.frombuffer(b"".join(same), np.int32), return_counts=True)
            found.append(pd.DataFrame({"pair": pair, "n": times * copies}))
        yield pd.concat(found).groupby("pair", as_index=False)["n"].sum().assign(_block=own["_block"].iloc[0])


def _answered(own: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The block's rows with how many of their links are the second id's best, and the sum of the links' counts."""
    counts = counts.sort_values("pair")
    pair, total, best = (counts[c].to_numpy() for c in ("pair", "total", "best"))
    at = [np.searchsorted(pair, np.frombuffer(x, np.int32)) for x in own.pop("links")]
    own["n_best"], own["count_sum"] = [int(best[i].sum()) for i in at], [int(total[i].sum()) for i in at]
    return own.drop(columns="_block")


def _tree(fragments: DataFrame) -> DataFrame:
    """One row per long text: the digest of its groups, from its parts' fragments joined in rounds."""

    def join(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_part")
        made = reduce(joined, (Fragment((list(r[0]), list(r[1])), r[2], (list(r[3]), list(r[4])), r[5]) for r in own[_FRAGMENT_NAMES].itertuples(index=False)))
        key = own.iloc[0]
        row = (key["doc_id"], key["_key"], key["_part"] // FAN, *made.head, made.closed, *made.tail, made.ends)
        return pd.DataFrame([row], columns=["doc_id", "_key", "_part", *_FRAGMENT_NAMES])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = (Fragment((list(r[0]), list(r[1])), r[2], ([], []), r[3]) for r in b[["head_a", "head_b", "closed", "ends"]].itertuples(index=False))
            yield b[["doc_id", "_key"]].assign(groups_sha256=[hashlib.sha256(groups_text(m).encode()).hexdigest() for m in made])

    last = fragments.agg(F.max("_part")).first()[0] or 0
    rows = fragments.select("doc_id", "_key", "_part", *_FRAGMENT_NAMES)
    while last:
        rows = rows.groupBy("doc_id", "_key", F.floor(F.col("_part") / FAN)).applyInPandas(join, rows.schema)
        last //= FAN
    return rows.mapInPandas(finish, "doc_id string, _key string, groups_sha256 string")


def align(documents: DataFrame, ranks: str, model: bytes, part: int = PART) -> DataFrame:
    """How the tokens of two vocabularies cover each document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``ranks`` are the lines of a byte-pair rank file, ``model`` is a serialised SentencePiece model that
    adds a space in front. ``n_best`` counts links whose pair of ids is linked as often in the corpus as
    any with the same second id, and ``count_sum`` adds up how often each link's pair is. The digest is
    over groups written as ``a1,a2|b1;a3|b2``.

    NULL and empty texts, and those that a tokenizer changes (with U+2581, for example), have zeros
    and an empty digest, and their links count nowhere. Repeated rows get a row each. The groups of one
    text, about five bytes per token, must fit a row.
    """
    keys = [F.col("doc_id"), F.col("_key")]
    encoded = checkpointed(_encoded(documents, ranks, model, part))
    # A long text with a changed part counts as changed.
    changed = encoded.where(F.col("_key").isNotNull() & (F.col("n_a") == 0)).select(F.col("doc_id").alias("_d"), F.col("_key").alias("_k")).distinct()
    is_changed = keys[0].eqNullSafe(F.col("_d")) & (keys[1] == F.col("_k"))
    long = encoded.where(F.col("_key").isNotNull()).join(changed, is_changed, "left_anti")
    rows = encoded.where(F.col("_key").isNull()).unionByName(long)

    asked = checkpointed(rows.select("_block", "_copies", "links").mapInPandas(_asked, "_block long, pair int, n long"))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("_second", F.col("pair") % SECOND_IDS)
    # At most one row for each id of the second vocabulary.
    most = F.broadcast(totals.groupBy("_second").agg(F.max("total").alias("_most")))
    counts = totals.join(most, "_second").select("pair", "total", (F.col("total") == F.col("_most")).alias("best"))
    answers = asked.select("_block", "pair").join(counts, "pair")
    kept = ["doc_id", "_key", "_copies", "n_a", "n_b", "n_links", "groups_sha256"]
    schema = "doc_id string, _key string, _copies long, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long"
    counted = rows.select("_block", *kept, "links").groupBy("_block").cogroup(answers.groupBy("_block")).applyInPandas(_answered, schema)

    numbers = ["n_a", "n_b", "n_links", "n_best", "count_sum"]
    sums = counted.where(F.col("_key").isNotNull()).groupBy("doc_id", "_key", "_copies").agg(*(F.sum(c).alias(c) for c in numbers))
    digests = _tree(long).select(F.col("doc_id").alias("_d"), F.col("_key").alias("_k"), "groups_sha256")
    texts = sums.join(digests, is_changed).select("doc_id", "_copies", *numbers, "groups_sha256")
    zeros = [F.lit(0).cast("long").alias(c) for c in numbers]
    left = encoded.where(F.col("_key").isNotNull() & (F.col("_part") == 0)).join(changed, is_changed, "left_semi")
    texts = texts.unionByName(left.select("doc_id", "_copies", *zeros, F.lit("").alias("groups_sha256")))
    texts = texts.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    out = ["doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"]
    done = counted.where(F.col("_key").isNull()).select(*out).unionByName(texts.select(*out))
    return done.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
