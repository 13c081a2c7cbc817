"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression trained with FTRL-proximal: every coordinate has
its own learning rate, and the L1 term leaves most weights at exactly zero, so the
model is a short list of (bucket, weight) pairs that is cheap to broadcast. Features
are present or absent, not counted, and are not scaled by length: one abusive phrase
weighs the same in a short comment and in a long page.

Training reads a bounded sample of labelled rows (``Settings.max_rows``) in one
task. Scoring reads every whole text, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import chained, held_out, id_text, mixed, whole, word_hashes
from ticketlens.llm.training import labelled_sample


@dataclass(frozen=True)
class Settings:
    """``bits``: log2 of the number of feature buckets. ``max_rows``: most labelled rows
    that training reads. ``alpha``, ``beta``, ``l1``, ``l2``: the usual FTRL constants."""

    bits: int = 22
    max_rows: int = 16_000
    epochs: int = 3
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0


def features(text: str, bits: int) -> np.ndarray:
    """Buckets of the text's words, neighbouring pairs and pairs with one word between,
    in text order and with repeats. Case and punctuation around a word do not matter."""
    words = [w.strip(".,;:!?\"'()[]") for w in text.lower().split()]
    h = word_hashes(words)
    if not len(h):
        return np.empty(0, np.int32)
    grams = [mixed(h)]
    if len(h) > 1:
        grams.append(chained(h, 2))
    if len(h) > 2:
        grams.append(mixed(mixed(h[:-2]) * np.uint64(3) + h[2:]))
    return (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int32)


def train(rows: list[np.ndarray], labels: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over the rows in order: non-zero buckets, their weights, the bias."""
    size = 1 << settings.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias
    s = settings

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        l1 = np.where(at == size, 0.0, s.l1)
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2))

    rows = [np.append(np.unique(r), np.int32(size)) for r in rows]
    for _ in range(s.epochs):
        for at, y in zip(rows, labels, strict=True):
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / s.alpha * w
            n[at] = grown
    every = weights(np.arange(size + 1))
    at = np.flatnonzero(every[:size])
    return at, every[at], float(every[size])


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", settings: Settings = Settings()) -> pd.DataFrame:
    """The trained model as rows of ``bucket`` and ``weight``; bucket -1 is the bias.
    Without labelled rows the model is a bias that scores every text 0."""

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["_order", "_text"], kind="stable")
        rows = [features(t, settings.bits) for t in sample["_text"]]
        at, w, bias = train(rows, sample["_label"].to_numpy(float), settings)
        return pd.DataFrame({"bucket": np.append(at, -1), "weight": np.append(w, bias)})

    # The sample is bounded by max_rows, so one task holds it.
    sample = labelled_sample(documents, labels, label, settings.max_rows)
    model = sample.groupBy().applyInPandas(learn, "bucket long, weight double").toPandas()
    return model if len(model) else pd.DataFrame({"bucket": [-1], "weight": [-40.0]})


def score(documents: DataFrame, model: pd.DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. NULL text counts as empty and gets
    the bias alone; repeated rows get a row each."""
    known = model[model.bucket >= 0]
    bias = float(model.loc[model.bucket < 0, "weight"].sum())
    shared = documents.sparkSession.sparkContext.broadcast((known.bucket.to_numpy(), known.weight.to_numpy()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, w = shared.value
        table = np.zeros(1 << settings.bits, np.float32)
        table[at] = w
        for batch in batches:
            sums = []
            for text in batch["_text"]:
                found = features(text, settings.bits)
                found = np.unique(found[table[found] != 0])
                sums.append(table[found].sum(dtype=float) + bias)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -35, 35)))})

    scored = documents.select(id_text("doc_id"), whole("text").alias("_text")).mapInPandas(run, "doc_id string, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def classify(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train on ``labels`` and judge every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    scored = score(documents, fit(documents, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
