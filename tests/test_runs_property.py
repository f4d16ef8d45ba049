"""The bucketed run detector equals a brute-force fold over each whole series.

Random feeds include NULLs, long frozen stretches, identical repeated rows and
time gaps; tiny buckets force runs to cross many bucket edges, which is where
the two-level plan stitches pieces together.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridsentry.operators.runs import flag_runs, run_table

T0 = dt.datetime(2025, 1, 1, 0, 0)
SCHEMA = "auto_index long, substation_id string, source_tag string, ts timestamp_ntz, attribute_1 double"

values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0]))
feed = st.lists(
    st.tuples(values, st.integers(min_value=0, max_value=3), st.booleans()), min_size=1, max_size=40
)


def build_rows(feeds):
    """Rows of each feed in order; a gap step of k skips k quarter hours; True repeats the row."""
    rows, idx = [], 0
    for n, items in enumerate(feeds):
        t = T0
        for value, gap, repeat in items:
            t = t + dt.timedelta(minutes=15 * (1 + gap))
            idx += 1
            row = (idx, f"SS{n:05d}", "PSS_SCADA_CLT", t, value)
            rows.append(row)
            if repeat:
                rows.append(row)
    return rows


def brute_force(rows):
    """(key, ts, auto_index, value) -> (run number, run length), by folding each series."""
    out = {}
    by_series = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        by_series.setdefault((r[1], r[2]), []).append(r)
    for key, series in by_series.items():
        labels, run, prev = [], 0, object()
        for r in series:
            v = r[4]
            if v is None or prev is None or v != prev:
                run += 1
            labels.append(run)
            prev = v
        lengths = {}
        for lab in labels:
            lengths[lab] = lengths.get(lab, 0) + 1
        for r, lab in zip(series, labels):
            out.setdefault((r[0], r[3]), []).append((lab, lengths[lab]))
    return out


@settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    feeds=st.lists(feed, min_size=1, max_size=4),
    bucket=st.sampled_from([900, 1800, 3600, 86400]),
    whole=st.booleans(),
)
def test_bucketed_runs_equal_brute_force(spark, feeds, bucket, whole):
    rows = build_rows(feeds)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    if whole:
        bucket = None
    for r in flag_runs(df, bucket_seconds=bucket).collect():
        got.setdefault((r["auto_index"], r["ts"]), []).append((r["repeat_group"], r["num_repeats"]))
    expected = brute_force(rows)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}

    runs = {(r["substation_id"], r["repeat_group"]): r["num_repeats"] for r in run_table(df, bucket_seconds=bucket).collect()}
    expected_runs = {}
    for (idx, _), labs in expected.items():
        station = next(r[1] for r in rows if r[0] == idx)
        for lab, length in labs:
            expected_runs[(station, lab)] = length
    assert runs == expected_runs
