"""Column expressions shared by the operators: parsing, rule predicates, text keys."""

from ticketlens.functions.rules import (
    any_limit,
    breached,
    decode_flag,
    eligible,
    kpi_limit,
    well_formed_id,
)
from ticketlens.functions.text import normalized_title, only_whitespace
from ticketlens.functions.timestamps import (
    DATETIME_FORMAT,
    WallClock,
    instant_date,
    is_valid_datetime,
    parse_datetime,
    seconds_between,
    wallclock,
)

__all__ = [
    "DATETIME_FORMAT",
    "WallClock",
    "any_limit",
    "breached",
    "decode_flag",
    "eligible",
    "instant_date",
    "is_valid_datetime",
    "kpi_limit",
    "normalized_title",
    "only_whitespace",
    "parse_datetime",
    "seconds_between",
    "wallclock",
    "well_formed_id",
]
