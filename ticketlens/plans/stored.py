"""The stored layers: tickets merged from all extracts, and the tables and reports built from them.

All layers of a source belong to one snapshot, so they always agree with each other. It also
records which files are merged. A run reads only files that are new since then, and leaves
the last snapshot as it was if it is stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import active, features, quality, reports, shifts, survival
from ticketlens.operators.enrich import enrich_incidents
from ticketlens.operators.history import merge_into
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.session import job_dir
from ticketlens.sources import read_exports, read_incidents, source_path, write_table
from ticketlens.sources.snapshots import Snapshot, current_snapshot

TICKETS, EXPORTS = "incidentes", "exportacoes"
DERIVED = ("enriched", "forecast", "segment")
# Each standard report, the column that counts its incidents, and its table.
REPORTS = {
    "null_profile": (None, "gold.relatorio_nulos"),
    "status_by_origin": ("count", "gold.relatorio_status_origem"),
    "seasonality": ("volume_incidentes", "gold.relatorio_sazonalidade"),
    "critical_groups": ("total_incidentes", "gold.relatorio_grupos_criticos"),
    "recurring_assets": ("qtd_falhas_no_ativo", "gold.relatorio_ativos_recorrentes"),
}


def _files(spark: SparkSession, source_dir: str, *exports: str) -> DataFrame:
    """The files of these exports, listed without reading them."""
    found = [
        spark.read.format("binaryFile").load(source_path(source_dir, t)).select(F.lit(t).alias("export"), "path", "length", "modificationTime")
        for t in exports
    ]
    return reduce(DataFrame.unionByName, found)


def _new_files(files: DataFrame, layers: Snapshot) -> DataFrame | None:
    """The files that a snapshot does not hold yet. None if it holds no files, or some that have changed."""
    if "files" not in layers:
        return None
    was = layers.read("files").select(F.col("path").alias("_path"), F.col("length").alias("_length"), F.col("modificationTime").alias("_time"))
    both = files.join(was, F.col("path") == F.col("_path"), "left")
    changed = (F.col("length") != F.col("_length")) | (F.col("modificationTime") != F.col("_time"))
    return both.where(F.col("_path").isNull()).select(*files.columns) if both.where(changed).isEmpty() else None


def _paths(files: DataFrame) -> dict[str, list[str]]:
    """The names of files per export, which the reader needs."""
    found = {TICKETS: [], EXPORTS: []}
    for r in files.select("export", "path").collect():
        found[r.export].append(r.path)
    return found


def raw_tickets(layers: Snapshot) -> DataFrame:
    """The raw layer: each ticket's latest state, with its change time."""
    return layers.read("tickets").where("reason = 'current'").select(*TICKET_COLUMNS, "atualizado_em")


def held_back(layers: Snapshot) -> DataFrame:
    """Rows kept out of the raw layer, with a reason: ``null_id`` or ``conflict``."""
    return layers.read("tickets").where("reason != 'current'").select(*TICKET_COLUMNS, "atualizado_em", "reason")


def merged_tickets(spark: SparkSession, source_dir: str) -> Snapshot:
    """The source's snapshot with all files merged into the raw layer. It is not committed, and
    lacks the layers derived from an older raw layer.

    Files that are gone stay merged, as extracts may be archived. A merged file whose size or
    time has changed means that the source was replaced: then all files are merged anew.
    """
    layers = current_snapshot(spark, job_dir(spark, "layers", source_dir))
    now = _files(spark, source_dir, TICKETS, EXPORTS)
    new = _new_files(now, layers)
    added = _paths(now if new is None else new)
    if new is not None and not any(added.values()):
        return layers
    rows = []
    if added[TICKETS]:
        rows.append(read_incidents(spark, added[TICKETS]).withColumn("atualizado_em", F.lit(None).cast("timestamp")))
    if added[EXPORTS]:
        rows.append(read_exports(spark, added[EXPORTS]).select(*TICKET_COLUMNS, "atualizado_em"))
    before = None if new is None else layers.read("tickets")
    files = now if new is None else layers.read("files").unionByName(new)
    return layers.without(*DERIVED).write("tickets", merge_into(before, reduce(DataFrame.unionByName, rows)), "reason").write("files", files)


def with_all_layers(layers: Snapshot) -> Snapshot:
    """The snapshot with the enriched table built from its raw one, and the feature tables from that."""
    if all(t in layers for t in DERIVED):
        return layers
    layers = layers.write("enriched", enrich_incidents(raw_tickets(layers).select(*TICKET_COLUMNS)))
    enriched = layers.read("enriched")
    return layers.write("forecast", features.forecast_features(enriched)).write("segment", features.segment_features(enriched))


def upsert_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the new extracts into the raw layer by ticket id and return it."""
    return raw_tickets(merged_tickets(spark, source_dir).commit())


def refreshed(spark: SparkSession, source_dir: str) -> Snapshot:
    """The source's snapshot with all new extracts merged and every layer up to date, committed."""
    return with_all_layers(merged_tickets(spark, source_dir)).commit()


def refresh_with_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring all layers up to date with the extracts; one row per layer with what it now stores."""
    layers = refreshed(spark, source_dir)
    none = F.lit(None).cast("bigint")
    flag = lambda c: F.count_if(F.col(c))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    tables = {
        "raw": (raw_tickets(layers), none, none),
        "enriched": (layers.read("enriched"), flag("valido_kpi"), flag("ola_violado")),
        "forecast": (layers.read("forecast"), total("volume_diario"), total("total_ola_violado")),
        "segment": (layers.read("segment"), total("volume_total"), total("violacoes_ola")),
    }
    rows = [
        df.agg(F.count("*").alias("row_count"), incidents.alias("incidents"), breaches.alias("breaches")).select(F.lit(name).alias("layer"), "*")
        for name, (df, incidents, breaches) in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five standard reports as tables, all from one snapshot of the stored layers; one row
    per report with its size. The layers are built first if they are missing."""
    layers = current_snapshot(spark, job_dir(spark, "layers", source_dir))
    if not all(t in layers for t in DERIVED):
        layers = refreshed(spark, source_dir)
    raw, enriched = raw_tickets(layers).select(*TICKET_COLUMNS), layers.read("enriched")
    made = {
        "null_profile": quality.null_profile(raw),
        "status_by_origin": quality.status_by_origin(raw),
        "seasonality": reports.seasonality(enriched),
        "critical_groups": reports.critical_groups(enriched),
        "recurring_assets": reports.recurring_assets(enriched),
    }
    rows = []
    for name, (count, table) in REPORTS.items():
        write_table(made[name], table)
        incidents = F.coalesce(F.sum(count), F.lit(0)).cast("bigint") if count else F.lit(None).cast("bigint")
        rows.append(spark.table(table).agg(F.count("*").alias("row_count"), incidents.alias("incidents")).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, rows)


def active_tickets_by_range(spark: SparkSession, source_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct tickets active in each range of dates (``from_day``, ``to_day``), by default every calendar
    month and year. New extracts update the stored sketches of their own dates; ranges only read sketches."""
    stored = current_snapshot(spark, job_dir(spark, "active_tickets", source_dir))
    now = _files(spark, source_dir, EXPORTS)
    new = _new_files(now, stored)
    paths = _paths(now if new is None else new)[EXPORTS]
    if paths:
        days = active.daily_sketches(read_exports(spark, paths))
        if new is None:
            stored = stored.write("sketches", days).write("files", now)
        else:
            files = stored.read("files").unionByName(new)
            # Kept first, as the new days are both looked up and merged.
            stored = stored.write("new", days)
            stored = stored.write("sketches", active.with_days(stored.read("sketches"), stored.read("new"))).write("files", files).without("new")
        stored = stored.commit()
    sketches = stored.read("sketches")
    return active.active_by_range(sketches, active.calendar_ranges(sketches) if ranges is None else ranges)


def resolution_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per priority, the share of tickets still unfinished after each hour."""
    return survival.resolution_curves(upsert_exports(spark, source_dir), read_exports(spark, source_path(source_dir, EXPORTS)))


def volume_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of steady weekly volume, overall and per product."""
    return shifts.volume_shifts(upsert_exports(spark, source_dir))
