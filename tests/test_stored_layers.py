"""Stored layers: extracts taken in any number of runs, in any order and after a stop."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from ticketlens.operators import quality, reports
from ticketlens.plans import stored
from ticketlens.session import job_dir
from ticketlens.sources import read_table, write_table
from ticketlens.sources.snapshots import current_snapshot

PARTS = 4


@pytest.fixture(scope="module")
def extracts(data_root):
    """The odd extracts in parts, and the source folder for ``deliver``."""
    table = pq.read_table(f"{data_root}/odd/exportacoes.parquet")
    part = pc.bit_wise_and(pc.cast(pc.utf8_length(pc.coalesce(table["descricao_resumida"], "")), "int64"), PARTS - 1)
    return [table.filter(pc.equal(part, i)) for i in range(PARTS)]


@pytest.fixture
def source(data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/exportacoes.parquet")
    pq.write_table(pq.read_table(f"{data_root}/odd/incidentes.parquet"), f"{folder}/incidentes.parquet")
    return folder


def deliver(source, extracts, *parts):
    for i in parts:
        pq.write_table(extracts[i], f"{source}/exportacoes.parquet/part-{i}.parquet")


def layers_of(spark, source):
    now = current_snapshot(spark, job_dir(spark, "layers", source))
    return {"raw": rows_of(stored.raw_tickets(now)), "held": rows_of(stored.held_back(now)), **{t: rows_of(now.read(t)) for t in stored.DERIVED}}


def test_a_second_run_reads_only_new_extracts(spark, source, extracts, monkeypatch):
    read, original = [], stored.read_exports
    monkeypatch.setattr(stored, "read_exports", lambda spark, paths: read.append([os.path.basename(p) for p in paths]) or original(spark, paths))
    deliver(source, extracts, 0, 1)
    stored.upsert_exports(spark, source)
    before = current_snapshot(spark, job_dir(spark, "layers", source))
    stored.upsert_exports(spark, source)
    assert current_snapshot(spark, before.root) == before
    deliver(source, extracts, 2)
    stored.upsert_exports(spark, source)
    assert [sorted(x) for x in read] == [["part-0.parquet", "part-1.parquet"], ["part-2.parquet"]]
    # A merged file with other content means another source.
    pq.write_table(extracts[3], f"{source}/exportacoes.parquet/part-0.parquet")
    stored.upsert_exports(spark, source)
    assert sorted(read[-1]) == ["part-0.parquet", "part-1.parquet", "part-2.parquet"]


def test_a_stopped_run_leaves_the_last_layers(spark, source, extracts, monkeypatch):
    deliver(source, extracts, 0, 1, 2)
    stored.refresh_with_extracts(spark, source)
    before = layers_of(spark, source)
    deliver(source, extracts, 3)
    with monkeypatch.context() as stop:
        stop.setattr(stored.features, "segment_features", lambda df: df.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            stored.refresh_with_extracts(spark, source)
    after = layers_of(spark, source)
    assert all(same_rows(before[t], after[t]) for t in before)
    stored.refresh_with_extracts(spark, source)
    assert len(layers_of(spark, source)["raw"]) > len(before["raw"])


def test_two_runs_cannot_commit_the_same_version(spark, source, extracts):
    deliver(source, extracts, 0)
    one, other = stored.merged_tickets(spark, source), stored.merged_tickets(spark, source)
    one.commit()
    with pytest.raises(FileExistsError):
        other.commit()


def test_reports_come_from_the_stored_layers(spark, source, extracts):
    deliver(source, extracts, *range(PARTS))
    got = {r.report: r for r in stored.publish_reports(spark, source).collect()}
    now = current_snapshot(spark, job_dir(spark, "layers", source))
    assert got["status_by_origin"].incidents == stored.raw_tickets(now).count()
    assert got["seasonality"].incidents == now.read("enriched").where("valido_kpi and numero is not null").count()
    assert got["null_profile"].row_count == 1 and got["null_profile"].incidents is None
    for name, made in (
        ("recurring_assets", reports.recurring_assets(now.read("enriched"))),
        ("null_profile", quality.null_profile(stored.raw_tickets(now))),
    ):
        assert same_rows(rows_of(read_table(spark, stored.REPORTS[name][1])), rows_of(made))


def test_a_stopped_write_leaves_the_old_table(spark):
    write_table(spark.range(5), "gold.kept_whole")
    held = read_table(spark, "gold.kept_whole")
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), "gold.kept_whole")
    assert read_table(spark, "gold.kept_whole").count() == 5
    write_table(spark.range(7), "gold.kept_whole")
    assert read_table(spark, "gold.kept_whole").count() == 7 and held.count() == 5
    write_table(spark.range(3).withColumn("more", F.lit("x")), "gold.kept_whole")
    assert read_table(spark, "gold.kept_whole").columns == ["id", "more"]
