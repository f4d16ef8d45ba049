"""Results do not depend on the session time zone.

Readings carry zone-less wall-clock times; truncation, windows and stream
event times are computed from epoch offsets, never through the session zone.
"""

from __future__ import annotations

import pytest

from compare import multiset
from data_folders import data_dir
from gridsentry.catalog import JOBS

QUERIES = [
    "stuck_value_alerts",
    "feed_completeness_daily",
    "off_grid_readings",
    "silence_intervals",
    "hourly_discrepancy_backfill",
    "report_span",
]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_session_zone(spark, name):
    folder = data_dir("sf0.001")
    reference = JOBS[name](spark, folder).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = JOBS[name](spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert multiset(shifted) == multiset(reference)
