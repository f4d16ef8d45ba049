"""Joining two feeds whose clocks don't tick together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import truncate_seconds


def nearest_in_time(left: DataFrame, right: DataFrame, keys: list[str], seconds: int) -> DataFrame:
    """Rows of ``left`` with ``near_ts`` and ``near_value`` of the closest row of ``right``.

    Both have ``keys``, ``ts`` and ``value``, and at most one row per key and
    time. Rows up to ``seconds`` apart match; of two equally near ones the
    earlier does. Without a match both new columns are null.

    Rows meet in time buckets that are ``seconds`` long: each row of ``right``
    also goes to the buckets before and after its own, so that no window or
    join ever covers a whole feed.
    """
    around = F.explode(F.array(*[F.lit(k * seconds) for k in (-1, 0, 1)]))
    placed = right.select(*keys, F.col("ts").alias("near_ts"), F.col("value").alias("near_value"), around.alias("_shift"))
    moved = F.timestamp_add("SECOND", F.col("_shift"), F.col("near_ts"))
    placed = placed.withColumn("_bucket", truncate_seconds(moved, seconds)).drop("_shift")
    pairs = left.withColumn("_bucket", truncate_seconds("ts", seconds)).join(placed, [*keys, "_bucket"], "left")
    distance = F.abs(F.timestamp_diff("MICROSECOND", F.col("near_ts"), F.col("ts")))
    near = F.when(distance <= seconds * 1_000_000, F.struct(distance.alias("distance"), "near_ts", "near_value"))
    closest = pairs.groupBy(*keys, "ts").agg(F.first("value").alias("value"), F.min(near).alias("near"))
    return closest.select(*keys, "ts", "value", "near.near_ts", "near.near_value")
