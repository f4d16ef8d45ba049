"""Every query with a reference SQL file must return the same rows as DuckDB.

The SQL states each result in the plainest single-node form (whole-series
windows, explicit medians); the Spark jobs compute it with distributed plans
(bucketed run detection, fanned-out rule grids). Agreement on the shared test
tables, dirty rows included, is the main correctness check.
"""

from __future__ import annotations

import pytest

from compare import diff_report, duckdb_rows, multiset
from data_folders import data_dir
from gridsentry.catalog import JOBS
from gridsentry.plans.reference_sql import reference_sql

SQL = reference_sql()
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    got = df.collect()
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert multiset(got) == multiset(expected), diff_report(got, expected)


def test_building_run_queries_starts_no_job(spark):
    """The run plan doesn't depend on measured sizes."""
    context = spark.sparkContext
    context.setJobGroup("building", "run queries")
    for name in ("value_runs", "run_flags_on_readings", "top_stuck_series"):
        JOBS[name](spark, data_dir("sf0.01")).schema
    assert not context.statusTracker().getJobIdsForGroup("building")
    context.setLocalProperty("spark.jobGroup.id", None)
