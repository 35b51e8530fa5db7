"""Every job with expected-result SQL matches DuckDB on the sf0.01 tables and on
the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tributary.plans.oracle import CHECKS
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    sql, job = CHECKS[name]
    df = job(spark, root)
    con = duck(root)
    expected = con.execute(sql)
    duck_cols = [d[0] for d in expected.description]
    assert duck_cols == df.columns, f"columns differ: {df.columns} vs {duck_cols}"
    assert_same(df.collect(), expected.fetchall(), df.columns)
