"""Scans of the exports and the layer tables, and the writers that replace them."""

from ticketlens.sources.files import read_exports, read_incidents, read_targets, source_path
from ticketlens.sources.tables import (
    LAYER_NAMESPACES,
    ensure_namespaces,
    read_table,
    table_location,
    write_table,
)

__all__ = [
    "LAYER_NAMESPACES",
    "ensure_namespaces",
    "read_exports",
    "read_incidents",
    "read_table",
    "read_targets",
    "source_path",
    "table_location",
    "write_table",
]
