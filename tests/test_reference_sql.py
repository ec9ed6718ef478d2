"""Every query with reference SQL returns the same rows as that SQL in DuckDB.

Runs on the smallest scale and on the odd-row tables (NULLs, repeated rows,
repeated keys, unknown keys).
"""

import pytest

from orderlens import jobs
from orderlens.plans.reference_sql import QUERY_SQL, standalone_sql

from compare import assert_same_rows, duckdb_over

NAMES = sorted(QUERY_SQL)


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    con = duckdb_over(folder)
    ref = con.execute(standalone_sql(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(rows, ref, df.columns, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    _check(spark, odd_dir, name)
