"""Each job with a DuckDB statement returns the same rows (and order, where ranked)."""

import pytest

from tests.compare import duck_rows, rows_of, same_rows
from ticketlens.plans import jobs, stored, streams
from ticketlens.plans.sql import statements

ORDERED = {"seasonality", "critical_groups", "recurring_assets", "status_by_origin"}
STATEMENTS = statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, name, scale):
    source = f"{data_root}/{scale}"
    job = next(getattr(m, name) for m in (jobs, stored, streams) if hasattr(m, name))
    df = job(spark, source)
    cols, expected = duck_rows(source, STATEMENTS[name])
    got = rows_of(df)
    assert df.columns == cols
    assert len(got) == len(expected)
    assert same_rows(got, expected, ordered=name in ORDERED)
