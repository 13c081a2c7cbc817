"""Exact duplicates: texts that are equal once white space is removed.

Copies are grouped by a 128-bit hash of the text together with its SHA-256, which separates
texts whose hashes collide; the texts themselves are not compared byte by byte. Equal
texts collapse in each task before the shuffle: a text with millions of copies sends
one row per task. The verdict is then joined back to the rows on hashes, so the copies'
texts are not moved again.

Of equal texts the row whose original text is longest stays, then the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import keep_once, whole, without_spaces

_KEY = ["_h1", "_h2", "text_sha256"]


def _hashes(body: Column) -> dict[str, Column]:
    return {"_h1": F.xxhash64(body), "_h2": F.xxhash64(F.lit(1), body, F.lit(2))}


def _groups(documents: DataFrame) -> DataFrame:
    """Per distinct text: its hashes, the length and id of the row that stays, and the number of rows."""
    rows = documents.select(
        "doc_id", F.char_length(whole("text")).alias("_length"), without_spaces("text").alias("_body")
    ).withColumns(_hashes(F.col("_body")))
    texts = rows.groupBy("_h1", "_h2", "_body", "_length").agg(F.min("doc_id").alias("_id"), F.count("*").alias("_rows"))
    best = F.min(F.struct((-F.col("_length")).alias("l"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id")))
    return (
        texts.select("_h1", "_h2", F.sha2("_body", 256).alias("text_sha256"), "_length", "_id", "_rows")
        .groupBy(*_KEY)
        .agg(best.alias("_best"), F.sum("_rows").alias("group_size"))
        .select(*_KEY, F.col("_best.id").alias("keep_id"), (-F.col("_best.l")).alias("_keep_length"), "group_size")
    )


def _keyed(documents: DataFrame, *columns: str) -> DataFrame:
    rows = documents.select(*columns, F.char_length(whole("text")).alias("_length"), without_spaces("text").alias("_body"))
    return rows.withColumns(_hashes(F.col("_body")) | {"text_sha256": F.sha2("_body", 256)}).drop("_body")


def _stays() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_length") == F.col("_keep_length"))


def find_copies(documents: DataFrame) -> DataFrame:
    """Every row with its group: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    NULL text counts as empty, and all texts without a visible character are equal. A NULL id
    stays only if its group has no other. Of rows that repeat both id and text, one is kept.
    """
    same = Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("_length"))
    return (
        _keyed(documents, "doc_id")
        .join(_groups(documents), _KEY)
        .withColumn("_nth", F.row_number().over(same))
        .select("doc_id", "keep_id", "group_size", (_stays() & (F.col("_nth") == 1)).alias("kept"), "text_sha256")
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("_row"))
    # Rows that repeat id and text are counted on hashes, so that only they need a full comparison.
    rows = _keyed(documents, "doc_id").groupBy("doc_id", "_length", *_KEY).agg(F.count("*").alias("_repeats"))
    staying = rows.join(_groups(documents), _KEY).where(_stays())
    on = ["_h1", "_h2", "text_sha256", "_length"]
    staying = staying.select(*on, F.col("doc_id").alias("_stay_id"), "_repeats")
    kept = _keyed(packed, "doc_id", "_row").join(staying, on).where(F.col("doc_id").eqNullSafe(F.col("_stay_id")))
    return keep_once(kept, "_repeats", ["doc_id", *on], ["_row"]).select("_row.*")
