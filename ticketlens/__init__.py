"""Incident-ticket analytics on Spark: raw, enriched and feature layers, KPI rules,
data-quality checks, business reports, change-extract history and streaming jobs,
all as lazy DataFrame operators built from Spark's own functions."""

__version__ = "0.1.0"
