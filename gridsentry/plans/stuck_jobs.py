"""Stuck-value jobs: the hourly alert, its evidence and reports, whole-history runs.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.operators import prepare, reports, runs, stuck
from gridsentry.plans.common import Tables, resolve_as_of
from gridsentry.session import materialize

LOOKBACK_HOURS = 4


def pulled_rounded(t: Tables, as_of, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The hourly pull, rounded to 2 decimals and joined to the master.

    The pull is bounded by the lookback and feeds the anchor, the runs and the
    evidence, so it is materialized once instead of being rescanned for each.
    """
    pulled = t.pulled(as_of, lookback_hours)
    return materialize(prepare.enrich_readings(prepare.round_readings(pulled), t.substations))


def evaluate(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
) -> stuck.StuckResult:
    t = Tables(spark, data_dir)
    return evaluate_tables(t, resolve_as_of(t, as_of), hours, min_repeats)


def evaluate_tables(t: Tables, as_of, hours: Sequence[int] = (4,), min_repeats: Sequence[int] = (4,)) -> stuck.StuckResult:
    return stuck.evaluate_stuck_rules(pulled_rounded(t, as_of), hours, min_repeats)


def check_runs(result: stuck.StuckResult, min_repeats: Sequence[int] = (4,)) -> None:
    """Fail if a detected run doesn't have one value, one length and that many rows."""
    # Every rule numbers and flags its runs on its own.
    rule_series = [stuck.RULE_KEY, "min_repeats", *runs.SERIES]
    runs.fail_on_rows(runs.run_invariant_violations(result.flagged, min(min_repeats), rule_series))


def stuck_value_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
) -> DataFrame:
    """Feeds that repeated one value at least 4 times in the last 4 hours,
    ignoring solar night and series whose first stuck run is at zero."""
    return evaluate(spark, data_dir, as_of, hours, min_repeats).summary


def stuck_value_evidence(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
) -> DataFrame:
    """Every pulled reading of each alerted feed, with run number and length where flagged."""
    return evaluate(spark, data_dir, as_of, hours, min_repeats).evidence


def stuck_value_digest(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One summary row per stuck-value report."""
    r = evaluate(spark, data_dir, as_of)
    return reports.stuck_digest(r.evidence, r.flagged)


def stuck_value_chart_series(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Chart data per alerted feed: title and its readings with run lengths, in order."""
    return reports.stuck_chart_series(evaluate(spark, data_dir, as_of).evidence)


def run_invariant_violations(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    min_repeats: int = 4,
    strict: bool = False,
) -> DataFrame:
    """Detected runs that break a run rule; a correct detector returns none.

    With ``strict`` the returned query fails when evaluated if any run breaks
    a rule.
    """
    r = evaluate(spark, data_dir, as_of, (4,), (min_repeats,))
    violations = runs.run_invariant_violations(r.flagged, min_repeats)
    if strict:
        return runs.fail_on_rows(violations)
    return violations


def repeat_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    hours: Sequence[int] = (2, 3, 4, 6),
    min_repeats: Sequence[int] = (3, 4, 6, 8),
) -> DataFrame:
    """Stuck runs for a grid of windows and minimum repeats in one job."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    pulled = pulled_rounded(t, as_of, max(hours))
    return stuck.sweep_repeat_rules(pulled, hours, min_repeats)


def repeat_rule_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    hours: Sequence[int] = (2, 3, 4, 6),
    min_repeats: Sequence[int] = (3, 4, 6, 8),
) -> DataFrame:
    """Number of stuck runs and feeds each rule of a sweep finds."""
    sweep = repeat_rule_sweep(spark, data_dir, as_of, hours, min_repeats)
    return stuck.count_runs_per_rule(sweep, hours, min_repeats)


# Whole-history runs ---------------------------------------------------------


def series_rows(t: Tables) -> DataFrame:
    """All readings, rounded, NaN as NULL, with solar night rows removed."""
    enriched = prepare.enrich_readings(prepare.round_readings(t.readings), t.substations)
    return prepare.mask_solar_night(enriched).select("auto_index", *runs.SERIES, "ts", "attribute_1")


def history_runs(t: Tables) -> DataFrame:
    return runs.run_table(series_rows(t), n_rows=t.about_n_readings())


def value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs of equal consecutive values in every feed over the whole history."""
    return history_runs(Tables(spark, data_dir)).select(
        *runs.SERIES, "repeat_group", "first_ts", "last_ts", "value", "num_repeats"
    )


def long_runs(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Runs at least ``n`` readings long: every stuck-feed episode."""
    return runs.long_runs(value_runs(spark, data_dir), n)


def run_flags_on_readings(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every reading with the run it belongs to when that run has at least ``n`` rows.

    Night rows are not part of any series; they are added back with NULL flags
    by a union rather than a join.
    """
    t = Tables(spark, data_dir)
    enriched = prepare.enrich_readings(prepare.round_readings(t.readings), t.substations)
    from gridsentry.functions.columns import is_solar_night

    cols = ["auto_index", *runs.SERIES, "ts", "attribute_1"]
    night = is_solar_night("ts", "energy_type")
    day_rows = enriched.where(~night).select(*cols)
    flagged = runs.flag_runs(day_rows, n_rows=t.about_n_readings())
    long = F.col("num_repeats") >= n
    day = flagged.select(
        *cols,
        F.when(long, F.col("repeat_group")).alias("repeat_group"),
        F.when(long, F.col("num_repeats")).alias("num_repeats"),
    )
    night_rows = enriched.where(night).select(
        *cols, F.lit(None).cast("bigint").alias("repeat_group"), F.lit(None).cast("bigint").alias("num_repeats")
    )
    return day.unionByName(night_rows)


def flagged_series(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Feeds with at least one stuck run, with how much of them is stuck."""
    return runs.flagged_series(history_runs(Tables(spark, data_dir)), n)


def zero_first_suppression(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Feeds kept or hidden by the zero rule (first stuck run at zero means off)."""
    return runs.first_flagged(history_runs(Tables(spark, data_dir)), n)


def top_stuck_series(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k feeds with the longest run of one non-zero daytime value."""
    return runs.top_series(history_runs(Tables(spark, data_dir)), k)
