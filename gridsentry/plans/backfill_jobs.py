"""Hourly jobs rerun over a past period, all runs in one plan.

Rerunning an hourly job for each of N hours as N separate jobs would rescan
the same rows N times. Instead every row is copied once to each run whose
pull contains it (a 4-hour pull at hourly runs: about 5 runs per row) and the
run time ``run_at`` becomes one more grouping key. The cost grows with rows,
not with hours times rows, and empty hours cost nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.functions.columns import floor_hour
from gridsentry.operators import discrepancy as disc
from gridsentry.operators import prepare, runs, stuck
from gridsentry.operators.prepare import ts_literal
from gridsentry.plans.common import Tables, default_period
from gridsentry.session import materialize

LOOKBACK_HOURS = 4


def runs_containing(ts: Column, start: dt.datetime, end: dt.datetime, lookback_hours: int) -> Column:
    """Whole hours t in [start, end] with ``t - lookback <= ts <= t``, as an array."""
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    floor = floor_hour(ts)
    first = F.greatest(F.when(floor == ts, ts).otherwise(floor + one_hour), ts_literal(start))
    last = F.least(floor_hour(ts + F.make_dt_interval(F.lit(0), F.lit(lookback_hours))), ts_literal(end))
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp_ntz>")
    )


def period_rows(t: Tables, start: dt.datetime, end: dt.datetime, lookback_hours: int) -> DataFrame:
    """Readings any run of the period can see; the bounds reach the Parquet scan."""
    lower = start - dt.timedelta(hours=lookback_hours)
    return t.readings.where((F.col("ts") >= ts_literal(lower)) & (F.col("ts") <= ts_literal(end)))


def fan_out(df: DataFrame, start, end, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    return df.withColumn("run_at", F.explode(runs_containing(F.col("ts"), start, end, lookback_hours)))


def hourly_discrepancy_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    thresholds: Sequence[int] = (15,),
    hours: Sequence[int] = (3,),
    funcs: Sequence[str] = ("median",),
) -> DataFrame:
    """The hourly discrepancy job as it would have run at every hour of a period.

    Pairing depends only on rows sharing a timestamp, so slots are paired once
    and each slot is then copied to the runs that pull it; every run keeps its
    own anchor.
    """
    t = Tables(spark, data_dir)
    return replayed_discrepancies(t, *default_period(t, start, end), thresholds, hours, funcs)


def replayed_discrepancies(t: Tables, start, end, thresholds=(15,), hours=(3,), funcs=("median",)) -> DataFrame:
    rows = period_rows(t, start, end, LOOKBACK_HOURS)
    diffs = disc.slot_differences(disc.paired_slots(rows, t.substations, by_station=True))
    return disc.sweep_discrepancy_rules(fan_out(diffs, start, end), thresholds, hours, funcs, run_keys=["run_at"])


def hourly_stuck_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
) -> DataFrame:
    """The hourly stuck-value job as it would have run at every hour of a period."""
    t = Tables(spark, data_dir)
    start, end = default_period(t, start, end)
    rows = period_rows(t, start, end, LOOKBACK_HOURS)
    pulled = prepare.enrich_readings(prepare.round_readings(rows), t.substations)
    anchors = newest_by_run(rows, start, end)
    # Few feeds repeat a value often enough; only their rows are copied to the runs that may find them.
    hours_of_feed = runs_with_repeats(pulled, start, end, min(min_repeats, default=1))
    seen_by = F.array_intersect(runs_containing(F.col("ts"), start, end, LOOKBACK_HOURS), "_hours")
    fanned = pulled.join(hours_of_feed, runs.SERIES).withColumn("run_at", F.explode(seen_by)).drop("_hours")
    # These rows feed the runs and the evidence: shuffle them once by (run, feed), the partitioning the per-run
    # windows need anyway, and keep that copy.
    fanned = materialize(fanned.repartition("run_at", *runs.SERIES))
    return stuck.evaluate_stuck_rules(fanned, hours, min_repeats, run_keys=["run_at"], anchors=anchors).summary


def newest_by_run(rows: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``run_at`` and ``anchor``, the newest reading that the run pulls."""
    first_run = F.get(runs_containing(F.col("ts"), start, end, LOOKBACK_HOURS), F.lit(0))
    newest = rows.groupBy(first_run.alias("_first_run")).agg(F.max("ts").alias("ts"))
    return fan_out(newest, start, end).groupBy("run_at").agg(F.max("ts").alias("anchor"))


def runs_with_repeats(pulled: DataFrame, start: dt.datetime, end: dt.datetime, n: int) -> DataFrame:
    """Per feed the hours (``_hours``) whose pull may hold ``n`` equal values in a row.

    A pull cuts the feed's history, so it has no longer repetition than the history has there.
    """
    history = prepare.mask_solar_night(pulled).select("auto_index", *runs.SERIES, "ts", "attribute_1")
    repeated = runs.long_runs(runs.run_table(history), n)
    first = F.greatest(floor_hour("first_ts"), ts_literal(start))
    last = F.least(floor_hour(F.col("last_ts") + F.make_dt_interval(F.lit(0), F.lit(LOOKBACK_HOURS))), ts_literal(end))
    hour = F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
    return repeated.select(*runs.SERIES, hour.alias("_hour")).groupBy(*runs.SERIES).agg(F.collect_set("_hour").alias("_hours"))


def discrepancy_episodes(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    threshold: int = 15,
    hours: int = 3,
    func: str = "median",
) -> DataFrame:
    """Consecutive hourly alerts of a station merged into episodes."""
    return episodes(hourly_discrepancy_backfill(spark, data_dir, start, end, (threshold,), (hours,), (func,)))


def episodes(alerts: DataFrame) -> DataFrame:
    """Alerts at consecutive hours as one row each.

    Runs at consecutive hours share ``hours since epoch - row number``, the
    classic islands key; the window holds one station's alert hours only.
    """
    key = ["substation_id", "substation_name"]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour_no = F.timestamp_diff("HOUR", epoch, F.col("run_at"))
    island = hour_no - F.row_number().over(Window.partitionBy(*key).orderBy("run_at"))
    return (
        alerts.withColumn("_island", island)
        .groupBy(*key, "_island")
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            F.count(F.lit(1)).alias("n_runs"),
            F.max("diff_pct").alias("max_diff_pct"),
        )
        .drop("_island")
    )

