"""Bounded, reproducible training samples for the document classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import held_out, whole


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int = 11) -> DataFrame:
    """At most ``max_rows`` labelled documents outside the held-out fifth: ``_order``,
    ``_label`` (0 or 1) and ``_text``.

    The ids are chosen by a seeded hash, so reruns choose the same ones. A document
    labelled more than once counts as positive if any label is. Rows without an id or
    a label are left out. The chosen ids are at most ``max_rows`` small rows and are
    broadcast, so the documents are scanned once and never shuffled.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(label).cast("int").alias("_label"))
        .withColumn("_order", F.xxhash64(F.lit(seed), "_id"))
        .orderBy("_order", "_id")
        .limit(max_rows)
    )
    return (
        documents.select(F.col("doc_id").alias("_doc"), whole("text").alias("_text"))
        .join(F.broadcast(ids), F.col("_doc") == F.col("_id"))
        .select("_order", "_label", "_text")
    )
