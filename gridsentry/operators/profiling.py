"""Feed health profiles: counts, completeness, duplicates, lateness, grid, orphans.

All of these are single aggregations (with map-side combine) on keys that
include the series; none needs the rows of a series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.columns import floor_quarter_hour, minutes_between, round2
from gridsentry.operators.runs import SERIES

SLOTS_PER_DAY = 96
ROWS_PER_TASK = 1_000_000


def series_profile(readings: DataFrame) -> DataFrame:
    """Per (station, tag): rows, distinct indexes and timestamps, missing, span, range, zeros.

    ``readings`` must have NaN already turned into NULL.
    """
    v = F.col("attribute_1")
    return readings.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("auto_index").alias("n_indexes"),
        F.count_distinct("ts").alias("n_slots"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count_if(v == 0).alias("n_zero"),
    )


def feed_completeness_daily(readings: DataFrame) -> DataFrame:
    """Per (station, tag, day): rows and distinct quarter-hour slots with a value, out of 96."""
    slot = F.when(F.col("attribute_1").isNotNull(), floor_quarter_hour("ts"))
    return (
        readings.groupBy(*SERIES, F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(slot).alias("n_slots"))
        .withColumn("completeness", F.col("n_slots") / F.lit(float(SLOTS_PER_DAY)))
    )


def duplicate_measurements(readings: DataFrame) -> DataFrame:
    """(station, tag, ts) delivered under more than one ``auto_index``, and whether values disagree.

    Few measurements come twice. The others are dropped where a measurement's
    rows first meet, so that only the repeated ones are counted by distinct index and value.
    They meet in tasks of about ``ROWS_PER_TASK`` rows, so that these sort in memory however large the table is.
    """
    v = F.col("attribute_1")
    same = Window.partitionBy(*SERIES, "ts")
    repeated = F.min("auto_index").over(same) < F.max("auto_index").over(same)
    rows = readings.select(*SERIES, "ts", "auto_index", "attribute_1")
    tasks = readings.count() // ROWS_PER_TASK + 1
    if tasks > 1:
        rows = rows.repartition(tasks, *SERIES, "ts")
    return (
        rows.withColumn("_repeated", repeated)
        .where("_repeated")
        .groupBy(*SERIES, "ts")
        .agg(
            F.count_distinct("auto_index").alias("n_indexes"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(v).alias("n_values"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .withColumn("conflicting", F.col("n_values") > 1)
    )


def late_arrivals(readings: DataFrame, minutes: int = 60, bucket_size: int = 1 << 20) -> DataFrame:
    """Rows stored more than ``minutes`` after a later reading of the same feed.

    For each row, w is the greatest ``ts`` among rows of the feed with a
    smaller ``auto_index``. Computed in two levels so that no task holds a
    whole feed: a running maximum inside (feed, index block) with a range
    frame that excludes the row's own index (and its identical copies), plus
    the maximum of all earlier blocks from one summary row per block.
    """
    rows = readings.select("auto_index", *SERIES, "ts").withColumn(
        "_block", F.floor(F.col("auto_index") / F.lit(bucket_size)).cast("bigint")
    )
    w = Window.partitionBy(*SERIES, "_block").orderBy("auto_index").rangeBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max("ts").over(w))
    blocks = rows.groupBy(*SERIES, "_block").agg(F.max("ts").alias("_block_max"))
    wb = Window.partitionBy(*SERIES).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("_carry", F.max("_block_max").over(wb)).select(*SERIES, "_block", "_carry")
    seen = local.join(carry, [*SERIES, "_block"]).withColumn(
        "_w", F.greatest("_local_max", "_carry")
    )
    late = seen.where(
        F.col("_w").isNotNull()
        & (F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_w")) > F.lit(minutes * 60_000_000))
    )
    return late.select(
        "auto_index", *SERIES, "ts", minutes_between("ts", "_w").alias("lateness_minutes")
    ).dropDuplicates(["auto_index"])


def off_grid_readings(readings: DataFrame) -> DataFrame:
    """Feeds with timestamps off the 15-minute grid, and their share of rows."""
    off = F.col("ts") != floor_quarter_hour("ts")
    return (
        readings.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(off).alias("n_off_grid"))
        .where(F.col("n_off_grid") > 0)
        .withColumn("off_grid_share", F.col("n_off_grid") / F.col("n_rows"))
    )


def orphan_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Ids found in exactly one of readings and the master (exact comparison)."""
    seen = readings.groupBy("substation_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("last_ts")
    ).withColumn("in_readings", F.lit(True))
    master = stations.select("substation_id").distinct().withColumn("in_master", F.lit(True))
    both = seen.join(master, "substation_id", "full_outer")
    return both.where(F.col("in_readings").isNull() | F.col("in_master").isNull()).select(
        "substation_id",
        F.coalesce("in_readings", F.lit(False)).alias("in_readings"),
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "last_ts",
    )


def approx_distinct_values(readings: DataFrame, log_size: int = 14, slices: int = 8) -> DataFrame:
    """Per feed: exact count of values and an estimate of the distinct rounded ones, from HyperLogLog sketches.

    A sketch has at most ``2 ** log_size`` bytes, so memory does not grow with
    history, and a short feed's is as small as its values, so it does not grow
    with the number of feeds either. A feed's values are dealt into ``slices``,
    so that a large one is sketched by several tasks.
    """
    value = F.xxhash64(round2("attribute_1"))
    rows = readings.where(F.col("attribute_1").isNotNull()).select(*SERIES, value.alias("_value"))
    part = F.pmod("_value", F.lit(slices)).alias("_slice")
    parts = rows.groupBy(*SERIES, part).agg(F.count("*").alias("n"), F.hll_sketch_agg("_value", log_size).alias("sketch"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return parts.groupBy(*SERIES).agg(F.sum("n").alias("n_values"), estimate.alias("approx_distinct"))


def meter_zero_while_scada_live(diffs: DataFrame, min_scada: float = 0.5) -> DataFrame:
    """Per station: paired slots where the meter reads 0 while SCADA reports power.

    ``diffs`` are paired slots (SCADA and meter means per station and ts). A
    slot counts when the meter mean is exactly 0 and SCADA is at least
    ``min_scada`` MW, which leaves night noise out. Stations without such a
    slot are absent.
    """
    zero = (F.col("pss_meter_res") == 0) & (F.col("pss_scada_clt") >= F.lit(min_scada))
    return (
        diffs.groupBy("substation_id", "substation_name")
        .agg(
            F.count(F.lit(1)).alias("n_paired"),
            F.count_if(zero).alias("n_meter_zero"),
            F.min(F.when(zero, F.col("ts"))).alias("first_ts"),
            F.max(F.when(zero, F.col("ts"))).alias("last_ts"),
        )
        .where(F.col("n_meter_zero") > 0)
        .withColumn("zero_share", F.col("n_meter_zero") / F.col("n_paired"))
    )


def feed_clock_faults(readings: DataFrame, earliest: str = "2020-01-01 00:00:00") -> DataFrame:
    """Feeds delivering device-clock resets: timestamps before ``earliest``.

    Per feed with at least one such row: its rows, the faulty rows, how many
    distinct faulty timestamps, and the first and last faulty ``auto_index``
    (when in the delivery order the resets happened).
    """
    bad = F.col("ts") < F.lit(earliest).cast("timestamp_ntz")
    return (
        readings.groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(bad).alias("n_faulty"),
            F.count_distinct(F.when(bad, F.col("ts"))).alias("n_faulty_times"),
            F.min(F.when(bad, F.col("auto_index"))).alias("first_fault_index"),
            F.max(F.when(bad, F.col("auto_index"))).alias("last_fault_index"),
        )
        .where(F.col("n_faulty") > 0)
    )
