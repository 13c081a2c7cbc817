"""Faults that once were: each test holds a case that used to go wrong. All rows are made up."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from ticketlens.functions import parse_datetime, well_formed_id
from ticketlens.functions.stats import chi2_upper_tail
from ticketlens.operators.approx import stratified_sample
from ticketlens.operators.components import connected_components
from ticketlens.plans import streams
from ticketlens.sources import read_exports, read_incidents


def test_trailing_line_breaks_are_rejected(spark):
    rows = spark.createDataFrame([("01/02/2025 10:00:00\n", "INC0000001\n"), ("01/02/2025 10:00:00", "INC0000001")], "t string, id string")
    got = rows.select(parse_datetime("t").isNotNull().alias("t"), well_formed_id("id").alias("id")).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True)]


@pytest.mark.parametrize("k", [10**8, 10**8 + 1])
def test_tail_at_very_many_degrees_of_freedom(k):
    assert chi2_upper_tail(float(k), k) == pytest.approx(0.5, abs=1e-4)
    assert chi2_upper_tail(2.0 * k, k) == pytest.approx(0, abs=1e-12)
    assert chi2_upper_tail(0.5 * k, k) == pytest.approx(1)


def test_tail_at_few_degrees_of_freedom():
    assert chi2_upper_tail(9.0, 3) == pytest.approx(math.erfc(math.sqrt(4.5)) + math.sqrt(18 / math.pi) * math.exp(-4.5))


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    path, key, found = f"{data_root}/sf0.1/incidentes.parquet", "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    try:
        for size in ("1g", "64k"):
            spark.conf.set(key, size)
            found.append(sorted(map(str, stratified_sample(read_incidents(spark, path)).collect())))
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1]


def test_streams_read_a_folder_of_part_files_and_ignore_siblings(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_exports(spark, f"{data_root}/sf0.001/exportacoes.parquet")
    rows.repartition(3).write.parquet(f"{folder}/exportacoes.parquet")
    rows.limit(5).write.parquet(f"{folder}/exportacoes_old.parquet")
    assert same_rows(rows_of(streams.stream_ingest_exports(spark, folder)), rows_of(rows))
    streams.stream_current_state(spark, folder)
    with pytest.raises(FileNotFoundError):
        streams.stream_quarantine(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_components_of_a_hub_a_chain_and_a_lone_node(spark):
    edges = [(0, i) for i in range(1, 50)] + [(101 + i, 102 + i) for i in range(60)] + [(161, 100), (300, 300), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(50)} | {i: 100 for i in range(100, 162)} | {300: 300}
