"""How long measurements take to arrive, and whether an hourly run still sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import floor_hour

FEED = ["substation_id", "source_tag"]
ROWS_PER_TASK = 1_000_000


def delivery_latency(readings: DataFrame, deliveries: DataFrame, lookback_hours: int = 4, n_rows: int | None = None) -> DataFrame:
    """Minutes from measurement to arrival per feed, and how many measurements no hourly run sees.

    A measurement arrives with its first delivery that has a value; re-sent and
    corrected copies add no delay. A run at a whole hour sees what is stored by
    then and is at most ``lookback_hours`` old. ``n_rows`` is about the number of
    readings; they are counted if it is not given.
    """
    tasks = (readings.count() if n_rows is None else n_rows) // ROWS_PER_TASK + 1
    rows = readings.where(F.col("attribute_1").isNotNull()).select("auto_index", *FEED, "ts")
    stored = rows.repartition(tasks, "auto_index").join(deliveries.repartition(tasks, "auto_index").hint("shuffle_hash"), "auto_index")
    # A feed meets in one task, so that its measurements and latencies are found without another shuffle.
    arrived = stored.drop("auto_index").repartition(tasks, *FEED).groupBy(*FEED, "ts").agg(F.min("stored_at").alias("arrival"))
    hour = floor_hour("arrival")
    first_run = F.when(hour == F.col("arrival"), hour).otherwise(F.timestamp_add("HOUR", F.lit(1), hour))
    timed = arrived.select(
        *FEED,
        (F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("arrival")) / F.lit(60_000_000)).alias("minutes"),
        (first_run > F.timestamp_add("HOUR", F.lit(lookback_hours), F.col("ts"))).alias("unseen"),
    )
    return timed.groupBy(*FEED).agg(
        F.count("*").alias("n_measurements"),
        F.median("minutes").alias("median_minutes"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY minutes)").alias("p95_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.count_if("unseen").alias("n_unseen"),
    )
