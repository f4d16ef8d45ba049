"""Larger tables are dealt to more tasks, not to larger ones, and only the rows that matter are copied."""

from __future__ import annotations

import datetime as dt

from tables import series, station, write_tables

from gridsentry.operators import latency, profiling, runs
from gridsentry.plans import backfill_jobs
from gridsentry.plans.common import Tables
from gridsentry.sources.tables import DELIVERIES_SCHEMA, READINGS_SCHEMA


def test_runs_in_longer_histories_use_more_tasks(spark, monkeypatch):
    rows = spark.createDataFrame(series("SS00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", [1, 1, 2, 2, 2] * 40), READINGS_SCHEMA)
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 20)
    found = runs.run_table(rows)
    assert ", 11), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.num_repeats for r in found.collect()) == [2] * 40 + [3] * 40


def test_runs_are_returned_where_they_start(spark, monkeypatch):
    rows = spark.createDataFrame(series("SS00001", "PSS_SCADA_CLT", "2025-01-01 12:00:00", [1, 2, *[3] * 200, 4]), READINGS_SCHEMA)
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 20)
    found = runs.run_table(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "repeat_group" in line]
    spans = sorted((r.repeat_group, f"{r.first_ts:%d %H:%M}", f"{r.last_ts:%d %H:%M}", r.value, r.num_repeats) for r in found.collect())
    assert spans == [
        (1, "01 12:00", "01 12:00", 1, 1), (2, "01 12:15", "01 12:15", 2, 1),
        (3, "01 12:30", "03 14:15", 3, 200), (4, "03 14:30", "03 14:30", 4, 1),
    ]


def test_repeated_measurements_of_larger_tables_meet_in_more_tasks(spark, monkeypatch):
    once = series("SS00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", range(100))
    again = [(1000, *once[7][1:])]
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 20, raising=False)
    found = profiling.duplicate_measurements(spark.createDataFrame(once + again, READINGS_SCHEMA))
    assert ", 6), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.n_indexes, r.n_rows, r.min_value) for r in found.collect()] == [(2, 2, 7)]


def test_backfill_copies_only_feeds_that_repeat_a_value(spark, scratch, monkeypatch):
    stuck = series("SS00001", "PSS_SCADA_CLT", "2025-01-01 08:00:00", [5, 5, 5, 5, 6, 7])
    live = series("SS00002", "PSS_SCADA_CLT", "2025-01-01 08:00:00", range(12))
    write_tables(spark, scratch, stuck + live, [station("SS00001"), station("SS00002")])
    copied, materialize = [], backfill_jobs.materialize
    monkeypatch.setattr(backfill_jobs, "materialize", lambda df: copied.append(materialize(df)) or copied[-1])
    found = backfill_jobs.hourly_stuck_backfill(spark, scratch, "2025-01-01 08:00:00", "2025-01-01 12:00:00").collect()
    assert {r.substation_id for r in copied[0].collect()} == {"SS00001"}
    assert {(r.run_at.hour, r.num_repeats) for r in found} == {(h, n) for h in (9, 10, 11, 12) for n in (4, None)}


def shuffles(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_latencies_of_larger_tables_meet_in_more_tasks(spark, monkeypatch):
    rows = series("SS00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", range(100))
    stored = spark.createDataFrame([(r[0], dt.datetime(2025, 1, 3)) for r in rows], DELIVERIES_SCHEMA)
    monkeypatch.setattr(latency, "ROWS_PER_TASK", 10, raising=False)
    found = latency.delivery_latency(spark.createDataFrame(rows, READINGS_SCHEMA), stored)
    assert [", 11), REPARTITION_BY_NUM" in line for line in shuffles(found)] == [True] * 3
    assert [(r.n_measurements, r.max_minutes, r.n_unseen) for r in found.collect()] == [(100, 2880, 100)]


def test_replayed_slots_are_copied_where_their_station_is(spark, scratch):
    feeds = [series("SS00001", tag, "2025-01-01 08:00:00", [value] * 8) for tag, value in (("PSS_SCADA_CLT", 10), ("PSS_METER_RES", 5))]
    write_tables(spark, scratch, feeds[0] + feeds[1], [station("SS00001")])
    found = backfill_jobs.replayed_discrepancies(Tables(spark, scratch), dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 11))
    assert not [line for line in shuffles(found) if "substation_id" in line and "run_at" in line]
    assert {r.run_at.hour for r in found.collect()} == {8, 9, 10, 11}
