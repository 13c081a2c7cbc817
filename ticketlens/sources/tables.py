"""Layer namespaces and whole-table replacement.

Every write replaces the whole table: it goes to a new folder below the table's location, and
the catalog is pointed there once all files are written. A write that is stopped leaves the
old table as it was, and results read from an earlier version stay valid. Earlier folders are
kept; remove them by age with the storage's own rules. The format is a parameter; Parquet is
the default because it needs no extra library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYER_NAMESPACES = {
    "bronze": "Raw ticket exports, landed unchanged.",
    "silver": "Tickets with parsed times, calendar columns and recomputed KPI flags.",
    "gold": "Aggregated feature tables and data marts.",
}


def ensure_namespaces(spark: SparkSession, namespaces: dict[str, str] | None = None) -> None:
    """Create each layer namespace with its comment, only if it is missing."""
    for name, comment in (namespaces or LAYER_NAMESPACES).items():
        escaped = comment.replace("'", "\\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT '{escaped}'")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a layer table: ``<warehouse>/<namespace>/<table>``."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name.replace('.', '/')}"


def write_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    path: str | None = None,
) -> str:
    """Replace table ``name`` (``namespace.table``) with ``df``; returns the folder that holds it now."""
    spark = df.sparkSession
    if "." in name:
        ns = name.split(".", 1)[0]
        ensure_namespaces(spark, {ns: LAYER_NAMESPACES.get(ns, f"Layer {ns}.")})
    folder = f"{path or table_location(spark, name)}/{uuid.uuid4().hex}"
    df.write.format(format).save(folder)
    _point(spark, name, format, folder)
    return folder


def _point(spark: SparkSession, name: str, format: str, folder: str) -> None:
    """Make the catalog read table ``name`` from ``folder``; in one step where its columns stay the same."""
    schema = spark.read.format(format).load(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source=format, schema=schema)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a layer table by (optionally catalog-qualified) name."""
    return spark.table(name)
