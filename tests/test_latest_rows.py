"""Each ticket's newest rows: which these are, and how often they move."""

import contextlib
import datetime as dt
import io

from ticketlens.operators import history
from ticketlens.schema import EXPORT_SCHEMA, TICKET_COLUMNS
from ticketlens.session import setting

COLUMNS = [*TICKET_COLUMNS, "atualizado_em"]


def _rows(spark, rows):
    known = [dict(zip(("numero", "status", "atualizado_em"), r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in EXPORT_SCHEMA.names) for r in known], EXPORT_SCHEMA).select(*COLUMNS)


def test_the_newest_rows_of_a_ticket_agree_or_conflict(spark):
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    rows = _rows(spark, [
        ("a", "x", early), ("a", "y", early), ("a", "z", late), ("a", "z", late),
        ("b", "x", late), ("b", None, late), ("b", None, late), ("b", "x", early),
        ("c", None, None), ("c", None, None), ("d", "x", None), ("d", "y", None), ("e", "x", None), ("e", "y", early),
        (None, "x", late), (None, "x", late), (None, None, early), ("", "x", late),
    ])
    got = sorted(((r.numero, r.status, r.reason) for r in history.merge_into(None, rows).collect()), key=str)
    assert got == sorted([
        ("a", "z", "current"), ("b", "x", "conflict"), ("b", None, "conflict"), ("c", None, "current"), ("d", "x", "conflict"), ("d", "y", "conflict"),
        ("e", "y", "current"), (None, "x", "null_id"), (None, None, "null_id"), ("", "x", "current"),
    ], key=str)


def test_newest_rows_stay_where_they_are_compared(spark):
    """Whole rows move to find repeated ones and to meet their ticket's newest time, which moves twice itself. They
    don't move again to be counted."""
    text = io.StringIO()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), contextlib.redirect_stdout(text):
        history.newest_candidates(_rows(spark, [])).explain()
    moves = [line for line in text.getvalue().splitlines() if "Exchange" in line]
    assert "Window" in text.getvalue() and len(moves) == 4
