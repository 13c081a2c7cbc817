"""Where jobs keep their state: streaming checkpoints, streaming sinks, models.

The location is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``, or the folder set with ``SparkContext.setCheckpointDir``).
When neither is set, a folder under the session's warehouse is registered as the
checkpoint folder, so reliable ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Queries and streams made here run with this setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so later steps neither
    recompute it nor lose it with an executor. What was shuffled for it is then removed
    at once, so that long jobs don't hold the shuffles of all their steps on disk."""
    state_root(df.sparkSession)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        # The setting holds for tables made under it.
        return df.select("*").checkpoint(eager=True)


# Raise this when the stored state of a job changes its meaning; jobs then start anew.
STATE_VERSION = 2


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs: rerunning the same job on the same
    inputs resumes its state, also after an upgrade that keeps ``STATE_VERSION``."""
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{state_root(spark)}/ticketlens/{job}/v{STATE_VERSION}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reads it from."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a missing path is an error."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory()


def put_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole or not at all; one that exists is an error."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    final = jvm.Path(path)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = jvm.Path(f"{final.getParent()}/_{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(final) or not fs.rename(part, final):
        fs.delete(part, False)
        raise FileExistsError(path)
