"""The risk, known at opening, that a ticket will overrun its time limit.

Categories and title words are hashed into one sparse vector, so new teams, assets or words
need no retraining of a dictionary, and a regularised logistic regression gives probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import normalized_title
from ticketlens.operators.enrich import enrich_incidents
from ticketlens.operators.filters import eligible_only
from ticketlens.schema import TICKET_COLUMNS

CATEGORIES = ("prioridade", "produto", "categoria", "subcategoria", "grupo_designado", "item_de_configuracao", "aberto_por")
WHEN = ("_weekday", "_hour")


def known_tickets(tickets: DataFrame) -> DataFrame:
    """Eligible tickets with a known opening time, one row each; ids with differing rows are left out."""
    rows = tickets.where(F.col("numero").isNotNull()).select(*TICKET_COLUMNS).distinct()
    single = rows.withColumn("_rows", F.count("*").over(Window.partitionBy("numero"))).where("_rows = 1").drop("_rows")
    return eligible_only(enrich_incidents(single)).where(F.col("aberto_ts").isNotNull())


def _features(rows: DataFrame) -> DataFrame:
    """What is known at opening, and whether the limit was overrun."""
    return rows.select(
        "numero", "aberto_ts", "data_abertura", "ola_violado", F.col("ola_violado").cast("double").alias("_label"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in CATEGORIES),
        F.col("dia_semana").cast("string").alias("_weekday"), F.col("hora_dia").cast("string").alias("_hour"),
        F.split(F.coalesce(normalized_title("descricao_resumida"), F.lit("")), r"[^\p{L}]+").alias("_title"),
    )


def fit(rows: DataFrame, buckets: int = 1 << 14, strength: float = 0.05) -> PipelineModel:
    """The model learnt from ``rows``; ``strength`` pulls rare categories and words towards no effect."""
    stages = [
        FeatureHasher(inputCols=[*CATEGORIES, *WHEN], outputCol="_categories", numFeatures=buckets),
        HashingTF(inputCol="_title", outputCol="_words", numFeatures=buckets, binary=True),
        VectorAssembler(inputCols=["_categories", "_words"], outputCol="_all"),
        LogisticRegression(featuresCol="_all", labelCol="_label", regParam=strength, standardization=False, probabilityCol="_probability"),
    ]
    return Pipeline(stages=stages).fit(rows)


def breach_risk(tickets: DataFrame, test_share: float = 0.2, model_dir: str | None = None) -> DataFrame:
    """Learn from earlier tickets and judge those opened on the latest ``test_share`` of the opening dates.

    One row per test ticket: ``numero``, ``aberto_ts``, ``ola_violado`` and ``breach_risk``, the estimated
    probability. The model is saved under ``model_dir``. Without earlier tickets there are no rows.
    """
    rows = _features(known_tickets(tickets))
    # One row per date: the first test date, counted from the latest.
    dates = rows.select("data_abertura").distinct()
    latest = F.greatest(F.floor(dates.count() * F.lit(test_share)), F.lit(1))
    ranked = dates.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("data_abertura").desc())))
    start = ranked.where(F.col("_rank") <= latest).agg(F.min("data_abertura")).first()[0]
    train = rows.where(F.col("data_abertura") < F.lit(start))
    if start is None or train.isEmpty():
        return rows.limit(0).select("numero", "aberto_ts", "ola_violado", F.lit(0.0).alias("breach_risk"))
    model = fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    judged = model.transform(rows.where(F.col("data_abertura") >= F.lit(start)))
    risk = vector_to_array("_probability")
    # With one outcome only in the past, that outcome is certain.
    return judged.select("numero", "aberto_ts", "ola_violado", F.coalesce(F.get(risk, F.lit(1)), F.lit(0.0)).alias("breach_risk"))
