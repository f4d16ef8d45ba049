"""Jobs about how good the delivered data is: delays, holes, causes of disagreement, daily scores.

Each public function takes ``(spark, data_dir)`` plus keyword parameters. With
``store`` they work on that clean store; without it the folder's readings are
loaded into a new one first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.columns import METER_TAG, SCADA_TAG
from gridsentry.operators import gaps, latency, power_series, runs, scorecard
from gridsentry.plans import discrepancy_jobs, stuck_jobs
from gridsentry.plans.clean_store import clean_tables, corrected_power
from gridsentry.plans.station_jobs import CLIENT_TAG
from gridsentry.sources.ingest import days_of

# The sources of a station's power, best first.
POWER_TAGS = [SCADA_TAG, METER_TAG, CLIENT_TAG]


def delivery_latency(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How many minutes each feed's measurements take to arrive, and how many come too late for any hourly run."""
    t = clean_tables(spark, data_dir, store)
    return latency.delivery_latency(t.readings, t.deliveries, n_rows=t.about_n_readings())


def station_power_series(spark: SparkSession, data_dir: str, max_fill: int = 4, store: str | None = None) -> DataFrame:
    """One quarter-hour power series per station without missing slots, each value marked with its origin."""
    means = power_series.slot_means(corrected_power(spark, data_dir, POWER_TAGS, store), POWER_TAGS)
    return power_series.gapless_series(means, POWER_TAGS, max_fill)


def discrepancy_causes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whether a station's meter differs from SCADA by a shifted clock, by a factor, or by neither."""
    means = power_series.slot_means(corrected_power(spark, data_dir, [SCADA_TAG, METER_TAG], store), [SCADA_TAG, METER_TAG])
    return power_series.best_shift(means, SCADA_TAG, METER_TAG)


def station_quality_scorecard(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Completeness, stuck values, source discrepancy and silence of each station by day, worst first."""
    t = clean_tables(spark, data_dir, store)
    end = t.readings.agg(F.max("ts")).first()[0] or dt.datetime(2000, 1, 1)
    return scorecard.scorecard(
        scorecard.station_days(t.readings, days_of(t.readings)),
        scorecard.delivered_slots(t.readings),
        scorecard.stuck_shares(runs.flag_runs(stuck_jobs.series_rows(t), n_rows=t.about_n_readings())),
        scorecard.daytime_differences(discrepancy_jobs.history_differences(t)),
        scorecard.silent_minutes(gaps.silence_intervals(t.readings, end), end),
    )
