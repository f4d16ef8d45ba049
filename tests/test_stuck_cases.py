"""Worked stuck-value cases: at least 4 repeats within 4 hours, one feed."""

from __future__ import annotations

import math

import pytest

from gridsentry.plans import stuck_jobs as sj
from tables import reading, series, station, write_tables

TAG = "PSS_SCADA_CLT"


def summary(spark, folder, rows, stations=None):
    write_tables(spark, folder, readings=rows, substations=stations if stations is not None else [station("SS00001")])
    as_of = max(r[3] for r in rows)
    out = sj.stuck_value_alerts(spark, folder, as_of=as_of).collect()
    return sorted((r["num_repeats"] for r in out), key=lambda x: (x is None, x))


def runs(spark, folder, rows):
    as_of = max(r[3] for r in rows)
    ev = sj.stuck_value_evidence(spark, folder, as_of=as_of).collect()
    return sorted({(r["repeat_group"], r["num_repeats"]) for r in ev if r["repeat_group"] is not None})


@pytest.mark.parametrize(
    "values, expected_summary, expected_runs",
    [
        ([5, 5, 5, 5, 6], [4, None], [(1, 4)]),  # the unflagged row adds a NULL length
        ([5, 5, 5, 6], [], []),  # too short
        ([5.001, 5.004, 4.996, 5], [4], [(1, 4)]),  # rounded before comparing
        ([5, 5, None, 5, 5], [], []),  # a missing value splits the run
        ([math.nan] * 4, [], []),  # missing values never repeat
        ([7, 7, 7, 7, 0, 0, 0, 0], [4], [(1, 4), (2, 4)]),  # equal lengths collapse
        ([1, 2, 2, 2, 2, 2], [5, None], [(2, 5)]),  # short runs use up run numbers
    ],
)
def test_runs_and_summary(spark, scratch, values, expected_summary, expected_runs):
    rows = series("SS00001", TAG, "2025-01-02 12:00:00", values)
    assert summary(spark, scratch, rows) == expected_summary
    if expected_runs:
        assert runs(spark, scratch, rows) == expected_runs


def test_first_zero_run_hides_the_feed(spark, scratch):
    rows = series("SS00001", TAG, "2025-01-02 12:00:00", [0, 0, 0, 0, 7, 7, 7, 7])
    assert summary(spark, scratch, rows) == []


@pytest.mark.parametrize("start", ["2025-01-02 17:00:00", "2025-01-02 06:30:00"])
def test_solar_night_bounds_are_night(spark, scratch, start):
    rows = series("SS00001", TAG, start, [5, 5, 5, 5])
    assert summary(spark, scratch, rows) == []


@pytest.mark.parametrize("stations", [[station("SS00001", kind="WIND")], [station("SS00002")]])
def test_only_solar_is_masked(spark, scratch, stations):
    rows = series("SS00001", TAG, "2025-01-02 17:00:00", [5, 5, 5, 5])
    assert summary(spark, scratch, rows, stations) == [4]


def test_time_gaps_do_not_split_a_run(spark, scratch):
    times = ["2025-01-02 12:00:00", "2025-01-02 12:15:00", "2025-01-02 14:00:00", "2025-01-02 15:00:00"]
    rows = [reading("SS00001", TAG, t, 5.0) for t in times]
    assert summary(spark, scratch, rows) == [4]


def test_repeated_rows_count_separately(spark, scratch):
    # Three readings delivered twice under the same index: six rows, one run.
    rows = []
    for r in series("SS00001", TAG, "2025-01-02 12:00:00", [5, 5, 5]):
        rows += [r, r]
    assert summary(spark, scratch, rows) == [6]


def test_night_rows_stay_in_evidence(spark, scratch):
    rows = series("SS00001", TAG, "2025-01-02 16:45:00", [5, 5, 5, 5, 5, 5])  # 16:45 .. 18:00
    write_tables(spark, scratch, readings=rows, substations=[station("SS00001")])
    ev = sj.stuck_value_evidence(spark, scratch, as_of="2025-01-02 18:00:00").collect()
    assert len(ev) == 6
    flagged = sorted(r["ts"].strftime("%H:%M") for r in ev if r["num_repeats"] is not None)
    assert flagged == ["16:45", "17:00", "17:15", "17:30"]


def test_run_check_finds_no_violation_and_strict_mode_passes(spark, scratch):
    rows = series("SS00001", TAG, "2025-01-02 12:00:00", [5, 5, 5, 5, 6, 6, 6, 6, 6])
    write_tables(spark, scratch, readings=rows, substations=[station("SS00001")])
    as_of = max(r[3] for r in rows)
    assert sj.run_invariant_violations(spark, scratch, as_of=as_of).count() == 0
    assert sj.run_invariant_violations(spark, scratch, as_of=as_of, strict=True).count() == 0


def test_strict_mode_fails_on_a_broken_run(spark):
    from gridsentry.operators.runs import fail_on_rows, run_invariant_violations

    # A made-up flagged group that claims length 4 but has 3 rows.
    flagged = spark.createDataFrame(
        [("SS00001", TAG, 1, 5.0, 4)] * 3,
        "substation_id string, source_tag string, repeat_group long, attribute_1 double, num_repeats long",
    )
    violations = run_invariant_violations(flagged, 4)
    assert violations.count() == 1
    with pytest.raises(Exception, match="run check failed"):
        fail_on_rows(violations).collect()


def test_digest_title_and_span(spark, scratch):
    rows = series("SS00001", TAG, "2025-01-02 12:00:00", [5, 5, 5, 5, 5, 6])
    write_tables(spark, scratch, readings=rows, substations=[station("SS00001", name=None)])
    d = sj.stuck_value_digest(spark, scratch, as_of="2025-01-02 13:15:00").collect()[0]
    assert d["subject"] == "DATA ALERTS: REPEATED TIMESTAMPS (12:00 to 13:00)"
    assert d["titles"] == ["SS00001_Station SS00001: PSS_SCADA_CLT (5 repeats)"]
    assert d["n_alerts"] == 1
