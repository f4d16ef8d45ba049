"""Escalations that the readings called for, against those that were sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.columns import minutes_between
from gridsentry.operators.gaps import silence_intervals
from gridsentry.operators.prepare import ts_literal

ESCALATION = ["substation_id", "last_ts", "level"]


def due_escalations(readings: DataFrame, levels: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """A row per silence and level it reached: ``ESCALATION``, ``due_at`` and ``gap_end`` (null if it lasts)."""
    tiers = levels.agg(F.collect_list(F.struct("level", "min_gap_minutes"))).scalar()
    shortest = levels.agg(F.min("min_gap_minutes")).scalar()
    silences = silence_intervals(readings, as_of, shortest).withColumn("_tiers", tiers)
    reached = F.filter("_tiers", lambda tier: tier["min_gap_minutes"] <= F.col("gap_minutes"))
    due = silences.select("*", F.explode(reached).alias("tier"))
    return due.select(
        "substation_id",
        F.col("gap_start").alias("last_ts"),
        "tier.level",
        F.timestamp_add("MINUTE", F.col("tier.min_gap_minutes"), F.col("gap_start")).alias("due_at"),
        "gap_end",
    )


def audited_escalations(readings: DataFrame, levels: DataFrame, log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Every escalation that was due or logged up to ``as_of``, with its ``status``.

    ``sent`` ones are in both, ``unsent`` ones only due. Of those only logged,
    ``before_history`` ones are about a time before all readings, so that
    nothing can be said about them; ``unfounded`` ones had no such silence.
    """
    due = due_escalations(readings, levels, as_of).withColumn("_due", F.lit(True))
    logged = log.where(F.col("sent_at") <= ts_literal(as_of)).groupBy(*ESCALATION).agg(F.min("sent_at").alias("first_sent_at"))
    first = readings.agg(F.min("ts")).scalar()
    status = (
        F.when(F.col("_due") & F.col("first_sent_at").isNotNull(), "sent")
        .when(F.col("_due"), "unsent")
        .when(F.col("last_ts") < first, "before_history")
        .otherwise("unfounded")
    )
    return due.join(logged, ESCALATION, "full").select(
        *ESCALATION,
        status.alias("status"),
        "due_at",
        "gap_end",
        "first_sent_at",
        minutes_between("due_at", "first_sent_at").alias("delay_minutes"),
    )
