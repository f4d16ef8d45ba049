"""Daily quality of every station, put together from what the detectors measure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.columns import NIGHT_END, NIGHT_START, floor_quarter_hour, time_of_day
from gridsentry.operators.prepare import ts_literal

SLOTS_A_DAY = 96
STATION_DAY = ["substation_id", "day"]


def station_days(readings: DataFrame, days: list[dt.date]) -> DataFrame:
    """Every one of ``days`` from a station's first reading on, with its number of source tags in the whole history."""
    tags = readings.groupBy("substation_id", "source_tag").agg(F.min(F.to_date("ts")).alias("first"))
    stations = tags.groupBy("substation_id").agg(F.min("first").alias("first"), F.count("*").alias("n_tags"))
    calendar = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    return stations.select("substation_id", "n_tags", F.explode(F.filter(calendar, lambda day: day >= F.col("first"))).alias("day"))


def delivered_slots(readings: DataFrame) -> DataFrame:
    """``n_slots``: quarter-hours with a value per station and day, counted for each source tag."""
    slots = readings.where(F.col("attribute_1").isNotNull())
    slots = slots.select("substation_id", "source_tag", floor_quarter_hour("ts").alias("slot")).distinct()
    return slots.groupBy("substation_id", F.to_date("slot").alias("day")).agg(F.count("*").alias("n_slots"))


def stuck_shares(flagged: DataFrame, min_repeats: int = 4) -> DataFrame:
    """``stuck_share``: values in long runs other than at 0, of all values, per station and day."""
    stuck = (F.col("num_repeats") >= min_repeats) & (F.col("attribute_1") != 0)
    rows = flagged.where(F.col("attribute_1").isNotNull()).groupBy("substation_id", F.to_date("ts").alias("day"))
    return rows.agg((F.count_if(stuck) / F.count("*")).alias("stuck_share"))


def daytime_differences(differences: DataFrame) -> DataFrame:
    """``median_pct``: median percent difference between the sources by day, outside the night."""
    time = time_of_day("ts")
    by_day = differences.where((time > f"{NIGHT_START}.000000") & (time < f"{NIGHT_END}.000000"))
    return by_day.groupBy("substation_id", F.to_date("ts").alias("day")).agg(F.median("imdas_scada_diff_pct").alias("median_pct"))


def silent_minutes(silences: DataFrame, end: dt.datetime) -> DataFrame:
    """``silent_minutes``: whole minutes of each day inside a station's silences, which are cut at midnight."""
    spans = silences.select("substation_id", "gap_start", F.coalesce("gap_end", ts_literal(end)).alias("gap_end"))
    spans = spans.withColumn("day", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))))
    midnight = lambda days: F.date_add("day", days).cast("timestamp_ntz")
    inside = F.timestamp_diff("MICROSECOND", F.greatest("gap_start", midnight(0)), F.least("gap_end", midnight(1)))
    return spans.groupBy(*STATION_DAY).agg(F.floor(F.sum(inside) / 60_000_000).alias("silent_minutes"))


def scorecard(days: DataFrame, slots: DataFrame, stuck: DataFrame, differences: DataFrame, silences: DataFrame) -> DataFrame:
    """One row per station and day, numbered by number of issues and then by missing data."""
    rows = days
    for part in (slots, stuck, differences, silences):
        rows = rows.join(part, STATION_DAY, "left")
    issues = [F.col("stuck_share") > 0, F.col("median_pct") >= 15, F.col("silent_minutes") > 0]
    rows = rows.select(
        "day",
        "substation_id",
        (F.coalesce("n_slots", F.lit(0)) / (SLOTS_A_DAY * F.col("n_tags"))).alias("completeness"),
        "stuck_share",
        "median_pct",
        F.coalesce("silent_minutes", F.lit(0)).cast("long").alias("silent_minutes"),
    ).withColumn("issues", sum((F.when(issue, 1).otherwise(0) for issue in issues), F.lit(0)))
    worst = Window.partitionBy("day").orderBy(F.desc("issues"), "completeness", "substation_id")
    return rows.withColumn("priority", F.row_number().over(worst))
