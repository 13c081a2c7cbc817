"""The audit of extract files: what counts as a repeated row, and that rows move once."""

import contextlib
import datetime as dt
import io
import random

from ticketlens.operators import history
from ticketlens.schema import EXPORT_COLUMNS, EXPORT_SCHEMA


def _exports(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows], EXPORT_SCHEMA)


def test_only_rows_equal_in_all_columns_repeat(spark):
    at = dt.datetime(2024, 5, 1, 8)
    same = {"arquivo": "a", "numero": "INC0000001", "atualizado_em": at, "exportado_em": at}
    rows = [
        same, same, same | {"produto": "x"}, same | {"categoria": "x"}, same | {"categoria": "x"}, same | {"produto": ""},
        same | {"numero": None}, same | {"numero": None}, same | {"numero": "INC0000002", "atualizado_em": at - dt.timedelta(1)},
        same | {"arquivo": None}, same | {"arquivo": None, "duracao": 0}, same | {"arquivo": None, "exportado_em": at + dt.timedelta(1)},
    ]
    got = {r.arquivo: tuple(r)[1:] for r in history.export_file_audit(_exports(spark, rows)).collect()}
    assert got == {"a": (9, 2, 3, at - dt.timedelta(1), at, at, at), None: (3, 1, 0, at, at, at, at + dt.timedelta(1))}


def test_files_equal_a_plain_count(spark):
    r, times = random.Random(3), [dt.datetime(2024, 5, d) for d in (1, 2, 3)]
    rows = [
        {"arquivo": r.choice(["a", "b", None]), "numero": r.choice(["INC0000001", "INC0000002", "", None]), "status": r.choice(["x", None]),
         "duracao": r.choice([0, None]), "atualizado_em": r.choice(times), "exportado_em": r.choice(times)}
        for _ in range(400)
    ]
    want = {}
    for file in ("a", "b", None):
        own = [x for x in rows if x["arquivo"] == file]
        changes, runs = [x["atualizado_em"] for x in own], [x["exportado_em"] for x in own]
        want[file] = (len(own), 3, len(own) - len({tuple(x.values()) for x in own}), min(changes), max(changes), min(runs), max(runs))
    assert {x.arquivo: tuple(x)[1:] for x in history.export_file_audit(_exports(spark, rows)).collect()} == want


def test_rows_are_read_and_moved_once(spark):
    """Whole rows are not moved again to compare them."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        history.export_file_audit(_exports(spark, [])).explain()
    plan = text.getvalue()
    assert plan.count("Scan") == 1 and "Join" not in plan and plan.count("Exchange") == 2


def test_rows_are_grouped_by_file_only(spark):
    """A task puts its rows in order, which can go to disk, and does not hold groups for each of them."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        history.export_file_audit(_exports(spark, [])).explain()
    groups = [line for line in text.getvalue().splitlines() if "Aggregate(" in line]
    assert len(groups) == 2 and all("keys=[arquivo#" in line and "numero" not in line.split("functions")[0] for line in groups)
