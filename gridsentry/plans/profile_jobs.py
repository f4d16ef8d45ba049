"""Feed health jobs over the whole history.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.operators import profiling
from gridsentry.plans.common import Tables


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: row counts, missing values, repeated deliveries, time span, value range."""
    return profiling.series_profile(Tables(spark, data_dir).readings)


def feed_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: how many of the 96 quarter-hour slots delivered a value."""
    return profiling.feed_completeness_daily(Tables(spark, data_dir).readings)


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements delivered under several indexes, and whether the copies disagree."""
    return profiling.duplicate_measurements(Tables(spark, data_dir).readings)


def late_arrivals(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Readings stored more than ``minutes`` after later readings of the same feed."""
    return profiling.late_arrivals(Tables(spark, data_dir).readings, minutes)


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds with timestamps off the 15-minute grid."""
    return profiling.off_grid_readings(Tables(spark, data_dir).readings)


def orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations only in readings or only in the master."""
    t = Tables(spark, data_dir)
    return profiling.orphan_stations(t.readings, t.substations)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct rounded power values per feed."""
    return profiling.approx_distinct_values(Tables(spark, data_dir).readings)


def meter_zero_while_scada_live(spark: SparkSession, data_dir: str, min_scada: float = 0.5) -> DataFrame:
    """Stations whose meter reads 0 while SCADA reports power, over the whole history.

    Any energy type: the fault is in the meter, not in the solar-only percent
    metric. Names come from the master when the station is listed.
    """
    from gridsentry.operators import discrepancy as disc
    from pyspark.sql import functions as F

    t = Tables(spark, data_dir)
    rows = t.readings.where(F.col("source_tag").isin(*disc.DEFAULT_TAGS) & F.col("attribute_1").isNotNull())
    scada, meter = (disc.tag_column(x) for x in disc.DEFAULT_TAGS)
    slots = (
        rows.groupBy("substation_id", "ts")
        .agg(*disc.tag_means(disc.DEFAULT_TAGS))
        .where(F.col(scada).isNotNull() & F.col(meter).isNotNull())
    )
    names = t.substations.select("substation_id", "substation_name")
    found = profiling.meter_zero_while_scada_live(slots.join(names, "substation_id", "left"), min_scada)
    return found.select(
        "substation_id", "substation_name", "n_paired", "n_meter_zero", "zero_share", "first_ts", "last_ts"
    )


def feed_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds delivering timestamps from a reset device clock."""
    return profiling.feed_clock_faults(Tables(spark, data_dir).readings)
