"""The layered ticket tables: raw (bronze), enriched (silver) and features (gold).

Each step reads the previous layer's table and replaces its own table whole,
so any step, or the whole refresh, can be rerun from the start after a stop
and leaves the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.enrich import enrich_incidents
from ticketlens.operators.features import forecast_features, segment_features
from ticketlens.policy import DEFAULT_POLICY, Policy
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.sources import ensure_namespaces, read_incidents, read_table, write_table

RAW_TABLE = "bronze.incidentes"
ENRICHED_TABLE = "silver.incidentes_tratados"
FORECAST_TABLE = "gold.ml_timeseries_features"
SEGMENT_TABLE = "gold.ml_clustering_features"


def ingest_raw(spark: SparkSession, export_path: str, table: str = RAW_TABLE, format: str = "parquet") -> DataFrame:
    """Snapshot the export into the raw table: no cast, filter or de-duplication."""
    ensure_namespaces(spark)
    write_table(read_incidents(spark, export_path).select(*TICKET_COLUMNS), table, format)
    return read_table(spark, table)



def write_enriched(
    raw: DataFrame, table: str = ENRICHED_TABLE, policy: Policy = DEFAULT_POLICY, format: str = "parquet"
) -> DataFrame:
    """Replace the enriched table with the raw rows plus calendar columns and KPI flags."""
    write_table(enrich_incidents(raw, policy), table, format)
    return read_table(raw.sparkSession, table)


def write_forecast_features(enriched: DataFrame, table: str = FORECAST_TABLE, format: str = "parquet") -> DataFrame:
    """Replace the forecasting feature table."""
    write_table(forecast_features(enriched), table, format)
    return read_table(enriched.sparkSession, table)


def write_segment_features(enriched: DataFrame, table: str = SEGMENT_TABLE, format: str = "parquet") -> DataFrame:
    """Replace the clustering feature table."""
    write_table(segment_features(enriched), table, format)
    return read_table(enriched.sparkSession, table)


def refresh(spark: SparkSession, export_path: str, policy: Policy = DEFAULT_POLICY, format: str = "parquet") -> DataFrame:
    """Rebuild raw, enriched and both feature tables in order; one row per table with
    the number of rows it now holds."""
    ensure_namespaces(spark)
    raw = ingest_raw(spark, export_path, format=format)
    enriched = write_enriched(raw, policy=policy, format=format)
    write_forecast_features(enriched, format=format)
    write_segment_features(enriched, format=format)
    counts = [(t, read_table(spark, t).count()) for t in (RAW_TABLE, ENRICHED_TABLE, FORECAST_TABLE, SEGMENT_TABLE)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint").withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )
