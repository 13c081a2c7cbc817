"""Licence scan: which known licence statements a text holds, also with words added or left out.

The known notices are indexed by their rarest words, with the places where these stand.
Rarity is measured over all documents. A text looks up only such words: where two or more of
them stand as far apart as in a notice, the text around them is compared with the notice, and
counts as that licence if the notice's required phrases are there.

A text is read as one small number per word, its place in the notices' vocabulary or 0, so
even a very long text takes little memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.licences import NOTICES, PHRASES, Notice
from ticketlens.llm.text import id_text, whole

# Words are runs of digits, letters A-Z in either case and anything beyond ASCII.
_WORD, _GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
_CHUNK = 1 << 20
# Rare words by which a notice is found, words by which their distance may differ, and the share of a notice that must be there.
RARE, SLACK, SHARE = 4, 3, 0.6


def words_of(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def vocabulary(notices: tuple[Notice, ...], phrases: tuple[tuple[str, str], ...]) -> dict[bytes, int]:
    """Each word of the notices and phrases with its number, from 1."""
    texts = [t for n in notices for t in (n.text, *n.required)] + [p for p, _ in phrases]
    return {w: i for i, w in enumerate(sorted({w for t in texts for w in words_of(t)}), 1)}


def numbered(text: str, known: dict[bytes, int]) -> np.ndarray:
    """The number of each word, 0 for words outside the vocabulary."""
    raw, out, start = text.encode().lower(), [np.empty(0, np.int16)], 0
    while start < len(raw):
        gap = _GAP.search(raw, start + _CHUNK)
        end = gap.start() if gap else len(raw)
        found = _WORD.findall(raw, start, end)
        out.append(np.fromiter(map(known.get, found, repeat(0)), np.int16, len(found)))
        start = end
    return np.concatenate(out)


class Index:
    """Notices and phrases by their rarest words. ``weight`` is the rarity of each word number."""

    def __init__(self, notices: tuple[Notice, ...], phrases: tuple[tuple[str, str], ...], known: dict[bytes, int], weight: np.ndarray) -> None:
        coded = lambda text: np.array([known[w] for w in words_of(text)])
        self.labels, self.weight, self.phrases = [n.label for n in notices], weight, [(coded(p), label) for p, label in phrases]
        self.texts, self.required = [coded(n.text) for n in notices], [[coded(r) for r in n.required] for n in notices]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, text in enumerate(self.texts):
            for word in sorted(set(text.tolist()), key=lambda w: (-weight[w], w))[:RARE]:
                self.postings[word] += [(i, int(at)) for at in np.flatnonzero(text == word)]
        self.is_rare = np.zeros(len(weight), bool)
        self.is_rare[list(self.postings)] = True

    def places(self, words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where the phrase's words stand one after the other, found by its rarest word."""
        at = int(self.weight[phrase].argmax())
        start = np.flatnonzero(words == phrase[at]) - at
        start = start[(start >= 0) & (start <= len(words) - len(phrase))]
        for i, word in enumerate(phrase):
            start = start[words[start + i] == word]
        return start

    def _aligned(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each notice and the span of places where it may begin: two of its rare words stand about as far apart as there."""
        met = defaultdict(list)
        hits = np.flatnonzero(self.is_rare[words])
        for at, word in zip(hits.tolist(), words[hits].tolist()):
            for notice, place in self.postings[word]:
                met[notice].append((at - place, word))
        for notice, found in met.items():
            found.sort()
            starts = np.array([s for s, _ in found])
            for run in np.split(np.arange(len(found)), np.flatnonzero(np.diff(starts) > SLACK) + 1):
                if len({found[i][1] for i in run}) > 1:
                    yield notice, int(starts[run[0]]), int(starts[run[-1]])

    def notices(self, words: np.ndarray) -> dict[str, float]:
        """The labels of the notices in a text, with the greatest share of one that is there, by weight."""
        out: dict[str, float] = {}
        for notice, first, last in self._aligned(words):
            text = self.texts[notice]
            near = words[max(0, first - SLACK) : last + len(text) + SLACK]
            own = np.unique(text)
            share = self.weight[own[np.isin(own, near)]].sum() / self.weight[own].sum()
            if share >= SHARE and all(len(self.places(near, r)) for r in self.required[notice]):
                out[self.labels[notice]] = max(share, out.get(self.labels[notice], 0.0))
        return out

    def row(self, words: np.ndarray) -> tuple:
        """What ``scan`` returns about a text."""
        found = [(self.places(words, p), label) for p, label in self.phrases]
        at, base = np.concatenate([p for p, _ in found]), {label for p, label in found if len(p)}
        more = self.notices(words)
        first, last = (int(at.min()), int(at.max())) if len(at) else (None, None)
        score = 1.0 if len(at) else min(1.0, max(more.values(), default=0.0))
        return len(words), len(at), first, last, ",".join(sorted(base)), ",".join(sorted(base | set(more))), score


def word_weights(documents: DataFrame, known: dict[bytes, int]) -> np.ndarray:
    """The rarity of each word of the vocabulary over all documents. One number per word reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros(len(known) + 1, np.int64), 0
        for b in batches:
            rows += len(b)
            for text in b["_text"]:
                held[np.unique(numbered(text, known))] += 1
        held[0] = rows
        yield pd.DataFrame({"word": np.arange(len(held)), "n": held})

    held = documents.select(whole("text").alias("_text")).mapInPandas(run, "word int, n long")
    texts = np.zeros(len(known) + 1)
    for word, n in held.groupBy("word").agg(F.sum("n")).collect():
        texts[word] = n
    # No word weighs nothing, even one that all texts hold.
    return np.log((2 + texts[0]) / (1 + texts))


def scan(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """The licence statements in every document.

    ``n_words``; ``n_base``, the places where one of ``phrases`` stands, with ``first_word`` and
    ``last_word``, the smallest and largest of them (NULL without any); ``base_labels``; ``labels``, which
    adds those of the ``notices`` found; and ``score``, the greatest share of a notice that is there, where a
    phrase counts as a whole one. Labels are sorted and joined by commas. NULL and empty texts
    hold nothing and score 0. Repeated rows get a row each.
    """
    known = vocabulary(notices, phrases)
    weight = word_weights(documents, known)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(notices, phrases, known, weight)
        for b in batches:
            done = [(doc, *index.row(numbered(text, known))) for doc, text in zip(b["doc_id"], b["_text"])]
            yield pd.DataFrame(done, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    found = documents.select(id_text("doc_id"), whole("text").alias("_text")).mapInPandas(run, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
