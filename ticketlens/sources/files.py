"""Parquet scans with the declared schemas.

Reading with a declared schema (instead of trusting each file's footer) keeps
the column set and types stable across exports and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.schema import EXPORT_SCHEMA, TARGET_SCHEMA, TICKET_SCHEMA


def source_path(source_dir: str, table: str) -> str:
    """Location of one exported table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _listed(path: str | list[str]) -> list[str]:
    return [path] if isinstance(path, str) else path


def read_incidents(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The ticket export: 19 columns, all text except ``duracao`` (64-bit)."""
    return spark.read.schema(TICKET_SCHEMA).parquet(*_listed(path))


def read_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The change extracts: the 19 ticket columns plus change time, run time and file."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(*_listed(path))


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """The annual target bands."""
    return spark.read.schema(TARGET_SCHEMA).parquet(path)
