"""The operators applied to the tables of a folder, each a function of (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import alignment, exact_dedup, licence_scan, line_dedup, mixing, near_dedup, packing, quality_model, quality_rules, toxicity, url_filter
from ticketlens.sources import source_path

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def tokenizer_ranks(folder: str | None = None) -> str:
    """The vocabulary with which documents are packed, from a folder on the driver (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), encoding="ascii") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The second vocabulary of the alignment, from the same folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    return toxicity.classify(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(mixing.plan_mix(table(spark, source_dir, "documents")))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return url_filter.judge(table(spark, source_dir, "pages"), URL_RULES)


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form counts and the quality verdict of every document."""
    return quality_rules.judge(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by two-word shingles."""
    return near_dedup.group_near_copies(table(spark, source_dir, "documents"), size=2)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer_ranks())


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_dedup.find_copies(table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of each document that repeat or nearly repeat an earlier line of the corpus."""
    found = line_dedup.repeated_lines(table(spark, source_dir, "documents"))
    return found.select("doc_id", "removed_lines", F.size("removed_lines").cast("long").alias("n_removed"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by trees trained on the labelled ones."""
    return quality_model.classify(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover the same bytes of each document."""
    return alignment.align(table(spark, source_dir, "documents"), tokenizer_ranks(), piece_model())


def licence_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence statements in every document."""
    return licence_scan.scan(table(spark, source_dir, "documents"))
