"""The pipeline from documents to sequences, on made-up rows."""

import random

import corpus_pipeline
from tests.llm.test_documents import SCHEMA, made_up


def test_stages_keep_columns_and_clean_text(spark):
    rng = random.Random(2)
    clean = [(1000 + i, " ".join(f"v{rng.randrange(5000)}" for _ in range(80)), "en", "a") for i in range(30)]
    docs = spark.createDataFrame([(*r, 0, 1, 2.0, None) for r in made_up() + clean], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs, before = stage(spark, docs, ""), docs.columns
        assert docs.columns == before, name
        assert docs.where("doc_id >= 1000").count() == 30, name
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "")
    assert mixed.columns == docs.columns and packed.where("piece = 0").count() == mixed.count()
