"""Faults of different kinds joined into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_incidents(faults: DataFrame) -> DataFrame:
    """One row per stretch of faults that overlap or touch, also through others.

    ``faults`` has ``substation_id``, ``kind``, ``started_at``, ``ended_at`` and
    ``ongoing``. In order of their start, a fault opens a new incident if it
    starts after the latest end before it.
    """
    order = Window.partitionBy("substation_id").orderBy("started_at", "ended_at", "kind")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("started_at") > reached), 1).otherwise(0)
    numbered = faults.withColumn("_opens", opens).withColumn("_incident", F.sum("_opens").over(order))
    return (
        numbered.groupBy("substation_id", "_incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
            F.count("*").alias("n_faults"),
            F.bool_or("ongoing").alias("ongoing"),
        )
        .drop("_incident")
    )
