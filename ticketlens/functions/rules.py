"""Rule predicates of the KPI policy, as null-safe column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.policy import DEFAULT_POLICY, Policy

ID_PATTERN = r"^INC[0-9]{7}\z"


def _limit_case(prio: Column, limits: dict[str, int]) -> Column:
    expr = None
    for label, seconds in limits.items():
        expr = (F.when if expr is None else expr.when)(prio == F.lit(label), F.lit(seconds).cast("bigint"))
    return expr


def eligible(policy: Policy = DEFAULT_POLICY) -> Column:
    """Counts towards the KPI: status is not excluded, there is no parent and the
    priority is in scope. Labels match exactly; any NULL input fails closed, and an
    empty-string parent is a parent."""
    # Plain tests joined by "and", none of them NULL, are passed on to the file scan when filtered by.
    status, priority = F.col("status"), F.col("prioridade")
    return (
        status.isNotNull()
        & (status != F.lit(policy.excluded_status))
        & F.col("incidente_pai").isNull()
        & priority.isNotNull()
        & priority.isin(*policy.kpi_priorities)
    )


def kpi_limit(policy: Policy = DEFAULT_POLICY, prio: Column | None = None) -> Column:
    """Resolution limit in seconds of the KPI priorities; NULL for other priorities."""
    return _limit_case(F.col("prioridade") if prio is None else prio, policy.kpi_limits_s)


def any_limit(policy: Policy = DEFAULT_POLICY, prio: Column | None = None) -> Column:
    """Resolution limit in seconds of all five priorities; NULL for unknown text."""
    return _limit_case(F.col("prioridade") if prio is None else prio, policy.all_limits_s)


def breached(policy: Policy = DEFAULT_POLICY, is_eligible: Column | None = None) -> Column:
    """A KPI breach: eligible and the duration strictly over the limit. Never NULL."""
    elig = eligible(policy) if is_eligible is None else is_eligible
    return elig & F.coalesce(F.col("duracao") > kpi_limit(policy), F.lit(False))


def decode_flag(c: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Exactly the true label gives true, exactly the false label false, anything else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(policy.flag_true), F.lit(True)).when(c == F.lit(policy.flag_false), F.lit(False))


def well_formed_id(c: Column | str) -> Column:
    """Ticket id layout: ``INC`` and seven digits."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(ID_PATTERN)
