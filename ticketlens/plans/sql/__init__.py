"""DuckDB statements of what several jobs return, kept beside the jobs as tests.

Each ``NAME.sql`` runs over views named after the exported tables
(``incidentes``, ``exportacoes``, ``metas_kpi``) and states the result of the
job ``NAME`` independently of Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to its DuckDB statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
