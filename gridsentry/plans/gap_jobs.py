"""Data-gap jobs: last data, escalation, routing, the sent-alert log, replays.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame. Writing the outbox, log and status is done by
``gridsentry.sources.sinks``; these functions only compute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.columns import floor_hour, minutes_between
from gridsentry.operators import gaps
from gridsentry.operators.prepare import ts_literal
from gridsentry.plans.common import Tables, default_period, resolve_as_of

ALERT_COLUMNS = ["substation_id", "last_ts", "gap_minutes", "level", "recipients"]


def due_alerts(
    t: Tables,
    as_of,
    ids: Iterable[str] | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Highest unsent due tier per silent station, with recipients; no cap."""
    last = gaps.last_seen(t.readings, as_of, ids)
    sent = log if log is not None else t.sent_alerts
    escalated = gaps.escalate_gaps(last, t.levels, sent, as_of)
    return gaps.route_contacts(escalated, gaps.contact_directory(t.contacts))


def data_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    ids: Iterable[str] | None = None,
    max_emails: int | None = None,
) -> DataFrame:
    """The hourly data-gap job: one message per silent station at its highest
    due level not yet sent, with its recipients, capped at ``max_emails``."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    return gaps.cap_outbox(due_alerts(t, as_of, ids), max_emails).select(*ALERT_COLUMNS)


def record_sent_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    ids: Iterable[str] | None = None,
    max_emails: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """The sent-alert log after merging what this run sends; unchanged on a dry run."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    log = t.sent_alerts
    if dry_run:
        return log
    sent = gaps.cap_outbox(due_alerts(t, as_of, ids), max_emails)
    return gaps.merge_sent(log, sent, as_of)


def publish_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's current data-gap status: its most recent logged escalation."""
    return gaps.publish_status(Tables(spark, data_dir).sent_alerts)


def last_seen(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    ids: Iterable[str] | None = None,
) -> DataFrame:
    """Latest time each station delivered a power value (no look-back limit)."""
    return gaps.last_seen(Tables(spark, data_dir).readings, as_of, ids)


def gap_escalation(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    ids: Iterable[str] | None = None,
) -> DataFrame:
    """Highest unsent escalation level reached by each silent station."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    return gaps.escalate_gaps(gaps.last_seen(t.readings, as_of, ids), t.levels, t.sent_alerts, as_of)


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean recipient lists per station and level from the contact sheet."""
    return gaps.contact_directory(Tables(spark, data_dir).contacts)


def unrouted_gap_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Escalations due now that have nobody to receive them."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    return due_alerts(t, as_of).where(F.size("recipients") == 0).select(*gaps.GAP_COLUMNS)


def silence_intervals(
    spark: SparkSession,
    data_dir: str,
    min_minutes: int = 60,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Every silence of at least an hour per station over the whole history."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    return gaps.silence_intervals(t.readings, as_of, min_minutes)


# Replay ---------------------------------------------------------------------


def replay_candidates(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every (run, station) escalation due at some hourly run in [start, end],
    before looking at what was sent.

    Between consecutive value timestamps a and b of a station, runs t with
    a <= t < b see last_ts = a (the last one runs until ``end``). Each such
    silence is expanded only to the runs where its gap reaches the lowest
    tier, so the work follows the silent hours, not stations times runs.
    """
    tiers = gaps.level_tiers(t.levels)
    if not tiers:
        return t.readings.sparkSession.createDataFrame(
            [], "run_at timestamp_ntz, substation_id string, last_ts timestamp_ntz, gap_minutes bigint, level int"
        )
    min_gap = min(g for _, g in tiers)
    stamps = (
        t.readings.where(F.col("attribute_1").isNotNull() & (F.col("ts") <= ts_literal(end)))
        .select("substation_id", "ts")
        .distinct()
    )
    spans = gaps.previous_value_ts(stamps, ["substation_id"])
    # Turn (prev_ts, ts) pairs into silences (last_ts, until).
    closed = spans.where(F.col("prev_ts").isNotNull()).select(
        "substation_id", F.col("prev_ts").alias("last_ts"), F.col("ts").alias("until")
    )
    open_ = stamps.groupBy("substation_id").agg(F.max("ts").alias("last_ts")).select(
        "substation_id", "last_ts", F.lit(None).cast("timestamp_ntz").alias("until")
    )
    silences = closed.unionByName(open_)
    first_due = F.col("last_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(min_gap))
    # First whole hour at or after first_due, and not before start.
    first_run = F.greatest(
        F.when(floor_hour(first_due) == first_due, first_due).otherwise(
            floor_hour(first_due) + F.make_dt_interval(F.lit(0), F.lit(1))
        ),
        ts_literal(start),
    )
    # Last whole hour strictly before the next value (or end).
    last_run = F.least(
        F.when(F.col("until").isNull(), ts_literal(end)).otherwise(
            floor_hour(F.col("until") - F.expr("INTERVAL '0.000001' SECOND"))
        ),
        ts_literal(end),
    )
    runs = silences.where(first_run <= last_run).select(
        "substation_id",
        "last_ts",
        F.explode(F.sequence(first_run, last_run, F.expr("INTERVAL 1 HOUR"))).alias("run_at"),
    )
    due = gaps.with_due_level(runs.withColumn("gap_minutes", minutes_between("last_ts", "run_at")), t.levels)
    return due.where(F.col("level").isNotNull()).select("run_at", "substation_id", "last_ts", "gap_minutes", "level")


def gap_alert_replay(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    max_emails: int | None = None,
) -> DataFrame:
    """Replay the hourly data-gap job for every whole hour from start to end.

    Without a cap the whole replay is one set-based plan: a (station, last_ts,
    level) is sent by the first run where it is due and not already logged.
    With a cap, what a run sends depends on what earlier runs sent, so runs
    are evaluated in order; each run reads its slice of the materialized
    candidates and sends at most ``max_emails`` rows, which is what bounds
    the rows carried from run to run.
    """
    t = Tables(spark, data_dir)
    start, end = default_period(t, start, end)
    candidates = replay_candidates(t, start, end)
    keys = ["substation_id", "last_ts", "level"]
    unsent = candidates.join(t.sent_alerts.select(*keys), keys, "left_anti")
    directory = gaps.contact_directory(t.contacts)
    if max_emails is None:
        # The first run at which a (station, last_ts, level) is due sends it;
        # its gap follows from that run time, so a combinable min is enough.
        first = unsent.groupBy(*keys).agg(F.min("run_at").alias("run_at"))
        sent = first.withColumn("gap_minutes", minutes_between("last_ts", "run_at"))
        routed = gaps.route_contacts(sent, directory)
        return routed.select("run_at", *ALERT_COLUMNS)
    return _replay_with_cap(spark, unsent, directory, int(max_emails))


def _replay_with_cap(spark: SparkSession, unsent: DataFrame, directory: DataFrame, max_emails: int) -> DataFrame:
    keys = ["substation_id", "last_ts", "level"]
    staged = unsent.checkpoint(eager=True)
    run_times = [r["run_at"] for r in staged.select("run_at").distinct().orderBy("run_at").collect()]
    sent_rows: list[tuple] = []
    schema = "run_at timestamp_ntz, substation_id string, last_ts timestamp_ntz, gap_minutes bigint, level int"
    for run_at in run_times:
        earlier = spark.createDataFrame(sent_rows, schema).select(*keys)
        chosen = (
            staged.where(F.col("run_at") == ts_literal(run_at))
            .join(F.broadcast(earlier), keys, "left_anti")
            .orderBy(F.desc("level"), F.desc("gap_minutes"), F.asc("substation_id"))
            .limit(max_emails)
            .collect()
        )
        sent_rows.extend(
            (r["run_at"], r["substation_id"], r["last_ts"], r["gap_minutes"], r["level"]) for r in chosen
        )
    sent = spark.createDataFrame(sent_rows, schema)
    return gaps.route_contacts(sent, directory).select("run_at", *ALERT_COLUMNS)
