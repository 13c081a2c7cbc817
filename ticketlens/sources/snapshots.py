"""Sets of tables that switch to a new version in one step.

Every table is written to a folder of its own. A version is one small file that names the
folder of each table, and the newest such file is the current version. So readers see either
all tables of a version or none, a run that is stopped leaves the last version as it was, and
a table that did not change is carried over without copying it.

Folders of earlier versions stay, so results read from them stay valid. Remove them by age
with the storage's own rules once nothing reads them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ticketlens.session import child_names, put_file, setting


@dataclass(frozen=True)
class Snapshot:
    """Version ``number`` of the tables under ``root``, with each table's folder."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    changed: bool = field(default=False, compare=False)

    def __contains__(self, table: str) -> bool:
        return table in self.folders

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.folders[table]}")

    def write(self, table: str, df: DataFrame, *partitions: str) -> Snapshot:
        """This snapshot with ``table`` replaced, not yet visible to others."""
        folder = f"{table}/{uuid.uuid4().hex}"
        # With a file open for each of the first few values, tasks don't sort their rows by value.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            df.write.partitionBy(*partitions).parquet(f"{self.root}/{folder}")
        return Snapshot(self.spark, self.root, self.number, self.folders | {table: folder}, True)

    def without(self, *tables: str) -> Snapshot:
        return Snapshot(self.spark, self.root, self.number, {k: v for k, v in self.folders.items() if k not in tables}, True)

    def commit(self) -> Snapshot:
        """Make these tables the current version, if any has changed. Fails if another run has made one meanwhile."""
        if not self.changed:
            return self
        put_file(self.spark, f"{self.root}/versions/{self.number + 1:012d}.json", json.dumps(self.folders))
        return Snapshot(self.spark, self.root, self.number + 1, self.folders)


def current_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The newest version under ``root``, or one without tables."""
    names = [n for n in child_names(spark, f"{root}/versions") if n.endswith(".json") and not n.startswith("_")]
    if not names:
        return Snapshot(spark, root)
    text = spark.read.text(f"{root}/versions/{max(names)}", wholetext=True).first()[0]
    return Snapshot(spark, root, int(max(names).removesuffix(".json")), json.loads(text))
