"""From raw documents to packed training sequences, in stages that each write their result.

Every stage is a function of (spark, docs, source_dir). ``run`` writes what a stage returns as
Parquet in the shared checkpoint folder and reads it again for the next one, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_rules
from ticketlens.session import state_root


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select("text", F.struct("*").alias("_row"))
    return quality_rules.judge(rows).where("kept").select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, by two-word shingles."""
    return near_dedup.drop_near_copies(docs, size=2)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, mixing.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens."""
    return packing.pack(docs, jobs.tokenizer_ranks())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents. Each run writes to a new folder."""
    docs = jobs.table(spark, source_dir, "documents")
    folder = f"{state_root(spark)}/ticketlens/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
