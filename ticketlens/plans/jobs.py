"""One job per report or table, each a function of (spark, source_dir).

``source_dir`` is the folder with the exported tables. The jobs here read the
ticket export (and the target bands where scoring needs them) and return lazy
DataFrames, except the ones that replace a layer table, which write it and
return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import approx as A
from ticketlens.operators import assets as AS
from ticketlens.operators import enrich as E
from ticketlens.operators import features as FE
from ticketlens.operators import history as H
from ticketlens.operators import links as L
from ticketlens.operators import models as M
from ticketlens.operators import quality as Q
from ticketlens.operators import reports as R
from ticketlens.operators import risk as RI
from ticketlens.operators import similar as SI
from ticketlens.operators import stats as ST
from ticketlens.operators import targets as T
from ticketlens.operators import timeline as TL
from ticketlens.plans import layers
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.session import job_dir
from ticketlens.sources import (
    read_exports,
    read_incidents,
    read_table,
    read_targets,
    source_path,
    write_table,
)

INCIDENTS = "incidentes"
EXPORTS = "exportacoes"
TARGETS = "metas_kpi"


def raw_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incidents(spark, source_path(source_dir, INCIDENTS))


def enriched_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.enrich_incidents(raw_incidents(spark, source_dir))


def target_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_targets(spark, source_path(source_dir, TARGETS))


# Layer tables.


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ticket export unchanged as the raw table."""
    return layers.ingest_raw(spark, source_path(source_dir, INCIDENTS))


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich raw tickets with calendar columns and recomputed KPI flags."""
    return layers.write_enriched(raw_incidents(spark, source_dir))


def build_forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily eligible volume with next-row and seventh-row volume targets."""
    return layers.write_forecast_features(enriched_incidents(spark, source_dir))


def build_segment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and category: volume, mean duration, breaches, assets, breach rate."""
    return layers.write_segment_features(enriched_incidents(spark, source_dir))


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the raw, enriched and both feature tables in order."""
    return layers.refresh(spark, source_path(source_dir, INCIDENTS))


# Row-level derivations.


def decode_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.decode_fields(raw_incidents(spark, source_dir))


def derive_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.derive_duration(raw_incidents(spark, source_dir))


def duration_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.duration_mismatches(raw_incidents(spark, source_dir))


def resolution_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.resolution_limits(raw_incidents(spark, source_dir))


# Feature series.


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.daily_volume(enriched_incidents(spark, source_dir))


def forecast_features_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.forecast_features_calendar(enriched_incidents(spark, source_dir))


def rolling_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.rolling_volume(enriched_incidents(spark, source_dir))


def anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.anomaly_days(enriched_incidents(spark, source_dir))


def forecast_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.forecast_baseline(enriched_incidents(spark, source_dir))


# Reports.


def seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.seasonality(enriched_incidents(spark, source_dir))


def critical_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.critical_groups(enriched_incidents(spark, source_dir))


def recurring_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.recurring_assets(enriched_incidents(spark, source_dir))


def monthly_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_kpi(enriched_incidents(spark, source_dir))


def group_mttr(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.group_mttr(enriched_incidents(spark, source_dir))


def near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.near_misses(enriched_incidents(spark, source_dir))


def yoy_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.yoy_monthly_volume(enriched_incidents(spark, source_dir))


def pareto_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.pareto_products(enriched_incidents(spark, source_dir))


def breach_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.breach_rollup(enriched_incidents(spark, source_dir))


def seasonality_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.seasonality_pivot(enriched_incidents(spark, source_dir))


def close_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.close_lag(raw_incidents(spark, source_dir))


def solution_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.solution_mix(raw_incidents(spark, source_dir))


def daily_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_backlog(raw_incidents(spark, source_dir))


def top_assets_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_assets_per_category(raw_incidents(spark, source_dir))


def monitoring_noise(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monitoring_noise(raw_incidents(spark, source_dir))


def recurring_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.recurring_summaries(raw_incidents(spark, source_dir))


# Targets.


def breach_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.breach_attainment(enriched_incidents(spark, source_dir), target_bands(spark, source_dir))


def volume_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.volume_attainment(enriched_incidents(spark, source_dir), target_bands(spark, source_dir))


def monthly_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.monthly_attainment(enriched_incidents(spark, source_dir), target_bands(spark, source_dir))


# Data quality.


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_profile(raw_incidents(spark, source_dir))


def status_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.status_by_origin(raw_incidents(spark, source_dir))


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.contract_violations(raw_incidents(spark, source_dir))


def unknown_label_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unknown_label_values(raw_incidents(spark, source_dir))


def duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_ids(raw_incidents(spark, source_dir))


VALID_TABLE = "bronze.incidentes_validos"
QUARANTINE_TABLE = "bronze.incidentes_quarentena"
DEDUPED_TABLE = "bronze.incidentes_dedup"


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid rows to the valid raw table and bad rows, with reasons, to quarantine."""
    # Both tables come from the same tagged rows; keep them for the two writes.
    tagged = Q.tag_violations(raw_incidents(spark, source_dir)).persist()
    try:
        write_table(tagged.where(F.size("reasons") == 0).select(*TICKET_COLUMNS), VALID_TABLE)
        write_table(tagged.where(F.size("reasons") > 0), QUARANTINE_TABLE)
    finally:
        tagged.unpersist()
    return read_table(spark, QUARANTINE_TABLE)


def dedupe_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw export with exact repeated rows removed."""
    write_table(Q.dedupe(raw_incidents(spark, source_dir)), DEDUPED_TABLE)
    return read_table(spark, DEDUPED_TABLE)


def reported_vs_computed_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.reported_vs_computed_flags(raw_incidents(spark, source_dir))


def orphan_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_parents(raw_incidents(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.column_profile(raw_incidents(spark, source_dir))


def child_incidents_per_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.child_incidents_per_parent(raw_incidents(spark, source_dir))


# Change extracts.

HISTORY_TABLE = "silver.incidentes_historico"


def raw_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_exports(spark, source_path(source_dir, EXPORTS))


def export_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.export_file_audit(raw_exports(spark, source_dir))


def as_of_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.as_of_state(raw_exports(spark, source_dir))


def ticket_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the version history of every ticket and return it."""
    write_table(H.ticket_history(raw_exports(spark, source_dir)), HISTORY_TABLE)
    return read_table(spark, HISTORY_TABLE)


def field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.field_changes(raw_exports(spark, source_dir))


def priority_reclassifications(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.priority_reclassifications(raw_exports(spark, source_dir))


def reopened_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.reopened_tickets(raw_exports(spark, source_dir))


def team_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.team_handoffs(raw_exports(spark, source_dir))


def handoff_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.handoff_matrix(raw_exports(spark, source_dir))


# Approximate summaries and samples.


def duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.duration_quantiles(enriched_incidents(spark, source_dir))


def approx_assets_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_assets_per_segment(enriched_incidents(spark, source_dir))


def approx_top_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_assets(raw_exports(spark, source_dir))


def approx_active_tickets_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_active_tickets_daily(raw_exports(spark, source_dir))


def stratified_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stratified_sample(raw_incidents(spark, source_dir))


# Per-asset sequences, parent links and models.


def repeat_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return AS.repeat_incidents(raw_incidents(spark, source_dir))


def asset_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return AS.asset_episodes(raw_incidents(spark, source_dir))


def manual_after_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return AS.manual_after_alert(raw_incidents(spark, source_dir))


def parent_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.parent_roots(raw_incidents(spark, source_dir))


def incident_families(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.incident_families(raw_incidents(spark, source_dir))


def volume_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train one- and seven-day forecasts on the daily features; store the models."""
    features = FE.forecast_features(enriched_incidents(spark, source_dir))
    _, scored = M.train_forecasts(features, job_dir(spark, "volume_forecast_model", source_dir))
    return scored


def risk_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster product and category segments into risk profiles; store the model."""
    segments = FE.segment_features(enriched_incidents(spark, source_dir))
    return M.risk_clusters(segments, model_dir=job_dir(spark, "risk_clusters", source_dir))


def status_origin_association(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.status_origin_association(raw_incidents(spark, source_dir))


def daily_open_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets open at the end of each day according to the extract history."""
    return H.daily_open_tickets(raw_exports(spark, source_dir))


def kpi_flag_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly disagreement between the source's KPI flags and the recomputed ones."""
    return Q.kpi_flag_drift(enriched_incidents(spark, source_dir))


# States at a point in time, and likely originals.


def breach_owner_at_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who held each breached ticket when its limit ran out, against who closed it."""
    return TL.breach_owner_at_limit(raw_exports(spark, source_dir))


def backlog_age_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets at the end of each day by age and priority."""
    return TL.backlog_age_buckets(raw_exports(spark, source_dir))


def monthly_kpi_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incidents and breaches as first known against what later extracts made of them."""
    return TL.monthly_kpi_restatement(raw_exports(spark, source_dir))


def parent_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely original of each ticket without a parent."""
    return SI.parent_suggestions(raw_incidents(spark, source_dir))


def breach_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on earlier tickets and give the latest ones their risk of breach; store the model."""
    return RI.breach_risk(raw_incidents(spark, source_dir), model_dir=job_dir(spark, "breach_risk_model", source_dir))
