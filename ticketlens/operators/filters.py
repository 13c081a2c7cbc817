"""Row filters used by the feature tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.policy import DEFAULT_POLICY, Policy


def eligible_only(df: DataFrame) -> DataFrame:
    """Keeps tickets that count towards the KPI (needs ``valido_kpi``)."""
    return df.where(F.col("valido_kpi"))


def priority_focus(df: DataFrame, priorities: tuple[str, ...] | None = None) -> DataFrame:
    """Keeps eligible tickets of the given priorities (default P2 and P3)."""
    prios = DEFAULT_POLICY.focus_priorities if priorities is None else priorities
    return df.where(F.col("prioridade").isin(*prios) & F.col("valido_kpi"))


def known_assets_only(df: DataFrame) -> DataFrame:
    """Keeps tickets that name an asset, eligible or not."""
    return df.where(F.col("item_de_configuracao").isNotNull())


def min_support(df: DataFrame, column: str, more_than: int = 30) -> DataFrame:
    """HAVING filter: keeps groups whose ``column`` is strictly above ``more_than``."""
    return df.where(F.col(column) > more_than)


def drop_unlabelled(df: DataFrame, target: str = "target_volume_D_mais_7") -> DataFrame:
    """Drops rows whose longest-horizon target is missing."""
    return df.dropna(subset=[target])


def focus_with_year(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible tickets of the focus priorities with a parsed opening time."""
    return priority_focus(df, policy.focus_priorities).where(F.col("aberto_ts").isNotNull())
