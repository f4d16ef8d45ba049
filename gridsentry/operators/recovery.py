"""Which alerted silences have ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import minutes_between
from gridsentry.operators.prepare import up_to

GAP = ["substation_id", "last_ts"]


def first_value_after(events: DataFrame, readings: DataFrame, after: str) -> DataFrame:
    """``events`` (unique in ``GAP``) with ``resumed_at``: their station's first value time later than ``after``.

    Only the readings of the day of ``after`` are compared one by one; of later
    days their first value time is enough. Events without one are left out.
    """
    valued = readings.where(F.col("attribute_1").isNotNull()).select("substation_id", "ts", F.to_date("ts").alias("_day"))
    events = events.withColumn("_day", F.to_date(after))
    same_day = events.join(valued, ["substation_id", "_day"]).where(F.col("ts") > F.col(after)).drop("_day")
    days = valued.groupBy("substation_id", F.col("_day").alias("_later")).agg(F.min("ts").alias("ts"))
    later = events.join(days, "substation_id").where(F.col("_later") > F.col("_day")).drop("_day", "_later")
    first = same_day.unionByName(later).groupBy(*GAP).agg(F.min("ts").alias("resumed_at"))
    return events.drop("_day").join(first, GAP)


def recovery_notices(log: DataFrame, readings: DataFrame, directory: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One notice per logged silence whose station has delivered a value since its last alert.

    It goes to everyone listed for a level that was alerted.
    """
    sent = up_to(log.withColumnRenamed("sent_at", "ts"), as_of)
    alerted = sent.groupBy(*GAP).agg(F.max("ts").alias("sent_at"), F.max("level").alias("top_level"))
    told = sent.select(*GAP, "level").distinct().join(directory, ["substation_id", "level"])
    told = told.groupBy(*GAP).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("recipients")))).alias("recipients"))
    back = first_value_after(alerted, up_to(readings, as_of), "sent_at")
    return back.join(told, GAP, "left").select(
        *GAP,
        "resumed_at",
        minutes_between("last_ts", "resumed_at").alias("outage_minutes"),
        "top_level",
        F.coalesce("recipients", F.array().cast("array<string>")).alias("recipients"),
    )
