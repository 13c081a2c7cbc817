"""Text keys for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_whitespace(c: Column | str) -> Column:
    """True for a non-NULL text that is empty or holds only Unicode white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"(?U)^\s*$")


def normalized_title(c: Column | str) -> Column:
    """First line of a title, trimmed, inner white space collapsed and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    first_line = F.regexp_extract(c, r"^([^\r\n]*)", 1)
    collapsed = F.regexp_replace(first_line, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(c.isNotNull(), F.lower(trimmed))
