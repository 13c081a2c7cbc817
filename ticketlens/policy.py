"""Business rules of the service desk: labels, KPI scope and resolution-time limits.

The defaults are the values of the published data dictionary. Every operator
that applies a rule takes a ``Policy`` so a deployment with other labels or
limits changes configuration, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

P1 = "1 - Crítica"
P2 = "2 - Alta"
P3 = "3 - Média"
P4 = "4 - Baixa"
P5 = "5 - Muito Baixa"

NO_INTERVENTION = "Sem Intervenção"

# Dictionary value lists, exact text.
PRIORITY_LABELS = (P1, P2, P3, P4, P5)
STATUS_LABELS = ("Aguardando Problema", "Encerrado", "Encerrado Automaticamente", NO_INTERVENTION)
OPEN_STATUS_LABELS = ("Novo", "Em Atendimento", "Resolvido")
ORIGIN_LABELS = ("Manual", "Monitoramento")
SOLUTION_LABELS = ("Contorno", "Definitiva", "")
FLAG_LABELS = ("SIM", "NAO")

# Resolution-time limit (OLA) per priority, in seconds: 4, 4, 12, 24 and 96 hours.
RESOLUTION_LIMITS_S = {P1: 14400, P2: 14400, P3: 43200, P4: 86400, P5: 345600}


@dataclass(frozen=True)
class Policy:
    """KPI scope and limits.

    ``kpi_priorities`` are the priorities that count towards the KPI, and
    ``kpi_limits_s`` the limits whose overrun is a KPI breach.
    """

    kpi_priorities: tuple[str, ...] = (P1, P2, P3)
    excluded_status: str = NO_INTERVENTION
    resolved_status: str = "Resolvido"
    kpi_limits_s: dict[str, int] = field(
        default_factory=lambda: {p: RESOLUTION_LIMITS_S[p] for p in (P1, P2, P3)}
    )
    all_limits_s: dict[str, int] = field(default_factory=lambda: dict(RESOLUTION_LIMITS_S))
    focus_priorities: tuple[str, ...] = (P2, P3)
    priority_labels: tuple[str, ...] = PRIORITY_LABELS
    status_labels: tuple[str, ...] = STATUS_LABELS
    open_status_labels: tuple[str, ...] = OPEN_STATUS_LABELS
    origin_labels: tuple[str, ...] = ORIGIN_LABELS
    solution_labels: tuple[str, ...] = SOLUTION_LABELS
    flag_labels: tuple[str, ...] = FLAG_LABELS
    manual_origin: str = "Manual"
    monitoring_origin: str = "Monitoramento"
    flag_true: str = "SIM"
    flag_false: str = "NAO"
    breach_measure: str = "incidentes_ola_violado"
    volume_measure: str = "volume_tratado"


DEFAULT_POLICY = Policy()
