"""Every job with reference SQL returns exactly the SQL's rows and column names (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tributary.analytics import jobs as analytics_jobs
from tributary.plans import jobs as plan_jobs
from tributary.snapshots import jobs as snapshot_jobs
from tributary.sql import reference_sql
from tributary.streaming import jobs as stream_jobs

MODULES = (plan_jobs, snapshot_jobs, stream_jobs, analytics_jobs)
# Queries whose set-up lives outside the library are checked elsewhere.
ELSEWHERE = {"restore_replace"}
# When several rows of one account share its latest stamp, which status the stream keeps is open.
OPEN_TIES = {"stream_account_latest"}


def without_status(rows):
    """Rows without the status column, the one value left open on stamp ties."""
    return {r[:3] + r[4:] for r in rows}


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


NAMES = sorted(n for n in reference_sql() if n not in ELSEWHERE)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duck(folder)
    cols, expected = rows_of_sql(con, reference_sql()[name])
    df = job(name)(spark, folder)
    assert df.columns == cols
    got = rows_of_spark(df)
    if name in OPEN_TIES:
        assert without_status(got) == without_status(expected), diff(got, expected)
    else:
        assert got == expected, diff(got, expected)
