"""Document quality from gradient-boosted trees over document statistics.

Trees are grown on histograms: each statistic is cut into at most ``BINS`` bins, and
a split is chosen from per-bin sums of gradients. Every tree is complete to its depth
and is stored as two flat arrays (which statistic, which bin) and its leaves, so a
batch of documents walks all trees with a few numpy operations per level.

Training reads the statistics of a bounded sample of labelled rows (``max_rows``);
scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import held_out, id_text, whole
from ticketlens.llm.training import labelled_sample

BINS = 64
_BYTES = np.arange(256)
# Byte classes of UTF-8 text: lower, upper, digits, sentence marks, other marks, white space, non-ASCII.
_CLASSES = np.stack(
    [
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:!?'\"-()")),
        np.isin(_BYTES, list(b"#*$%&|<>{}[]=+/\\^~@_`")),
        np.isin(_BYTES, list(b" \t\n\r\x0b\x0c")),
        _BYTES >= 128,
    ],
    axis=1,
).astype(float)
STATISTICS = 22


def statistics(text: str) -> list[float]:
    """Length, character classes, repetition and line shape of a text; all 0 when it has no word."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    total = raw.sum()
    lines = [x for x in text.split("\n") if x]
    n = len(words)
    pairs = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0
    same = sum(map(str.__eq__, words, words[1:])) / n
    ends = sum(x.endswith((".", "!", "?", '"')) for x in lines) / len(lines)
    return [
        np.log1p(n), np.log1p(total), total / n, *(raw @ _CLASSES / total),
        len(set(words)) / n, pairs, same, len(lines) / n, len(set(lines)) / len(lines), ends,
        raw[124] / n, raw[33] / n, (raw[35] + raw[42] + raw[36] + raw[37] + raw[38]) / n,
        max(map(len, words)), sum(map(str.isupper, words)) / n, raw[61] / n,
    ]


@dataclass(frozen=True)
class Trees:
    """``edges``: bin limits per statistic. ``feature`` and ``cut``: a row per tree, a node
    per column in breadth-first order. ``leaf``: a row per tree. ``base``: the first log-odds."""

    edges: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1).astype(np.int16)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(x):
            return np.empty(0)
        b, trees = self.binned(x), np.arange(len(self.leaf))
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        inner = self.feature.shape[1] if len(self.leaf) else 0
        for _ in range((inner + 1).bit_length() - 1):
            right = np.take_along_axis(b, self.feature[trees, node], axis=1) > self.cut[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.leaf[trees, node - inner].sum(axis=1))))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, l2: float = 5.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on rows of statistics and 0/1 labels."""
    wanted = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(x, wanted, axis=0).T if len(x) else np.zeros((STATISTICS, BINS - 1))
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner, d = 2**depth - 1, x.shape[1]
    empty = Trees(edges, np.zeros((0, inner), int), np.zeros((0, inner), int), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    if not len(x) or y.min() == y.max():
        return empty
    bins = empty.binned(x).astype(np.int64) + np.arange(d) * BINS
    logit, grown = np.full(len(y), empty.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-logit))
        g, h = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, int), np.full(inner, BINS), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (d * BINS) + bins).ravel()
            sums = [np.bincount(at, np.repeat(v, d), width * d * BINS).reshape(width, d, BINS).cumsum(2) for v in (g, h)]
            gl, hl = sums
            gr, hr = gl[:, :, -1:] - gl, hl[:, :, -1:] - hl
            gain = np.where((hl > 1) & (hr > 1), gl**2 / (hl + l2) + gr**2 / (hr + l2), -np.inf).reshape(width, -1)
            best = gain.argmax(1)
            splits = np.isfinite(gain[np.arange(width), best])
            feature[first : first + width] = np.where(splits, best // BINS, 0)
            cut[first : first + width] = np.where(splits, best % BINS, BINS)
            mine = bins[np.arange(len(y)), feature[node]] - feature[node] * BINS
            node = 2 * node + 1 + (mine > cut[node])
        leaf = rate * np.bincount(node - inner, g, inner + 1) / (np.bincount(node - inner, h, inner + 1) + l2)
        logit += leaf[node - inner]
        grown.append((feature, cut, leaf))
    return Trees(edges, *(np.array(v) for v in zip(*grown)), empty.base)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> Trees:
    """Trees fitted to the statistics of at most ``max_rows`` labelled documents; only those
    statistics, a few numbers per document, reach the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"o": b["_order"], "y": b["_label"], "x": [statistics(t) for t in b["_text"]]})

    rows = labelled_sample(documents, labels, label, max_rows).mapInPandas(run, "o long, y int, x array<double>").toPandas()
    rows = rows.iloc[np.lexsort([rows["o"]])]
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), STATISTICS)
    return grow(x, rows["y"].to_numpy(float))


def score(documents: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. NULL text counts as empty; repeated
    rows get a row each."""
    # Plain arrays, which workers can read without this package.
    shared = documents.sparkSession.sparkContext.broadcast(astuple(model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = Trees(*shared.value)
        for b in batches:
            x = np.array([statistics(t) for t in b["_text"]], float).reshape(len(b), STATISTICS)
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": trees.predict(x)})

    scored = documents.select(id_text("doc_id"), whole("text").alias("_text")).mapInPandas(run, "doc_id string, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def classify(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on ``labels`` and judge every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    The low threshold keeps documents that are only doubtful."""
    scored = score(documents, fit(documents, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
