"""Jobs about one station at a time: agreement of its feeds, incidents, recovery.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.columns import METER_TAG, SCADA_TAG, floor_quarter_hour
from gridsentry.operators import gaps, runs
from gridsentry.operators.audit import audited_escalations
from gridsentry.operators.incidents import merged_incidents
from gridsentry.operators.nearest import nearest_in_time
from gridsentry.operators.prepare import ts_literal
from gridsentry.operators.recovery import GAP, recovery_notices
from gridsentry.plans import stuck_jobs
from gridsentry.plans.backfill_jobs import episodes, replayed_discrepancies
from gridsentry.plans.clean_store import clean_tables, corrected_power
from gridsentry.plans.common import Tables, resolve_as_of, whole_hour
from gridsentry.session import materialize
from gridsentry.sources.ingest import stored_or_empty

CLIENT_TAG = "PSS_CLIENT_GEN"


def client_generation_check(spark: SparkSession, data_dir: str, seconds: int = 450) -> DataFrame:
    """How far each station's client-provided generation is from its SCADA power.

    Client clocks run off the grid, so every client point is compared with the
    SCADA point nearest in time.
    """
    rows = Tables(spark, data_dir).readings.where(
        F.col("attribute_1").isNotNull() & F.col("source_tag").isin(CLIENT_TAG, SCADA_TAG)
    )
    points = rows.groupBy("substation_id", "source_tag", "ts").agg(F.avg("attribute_1").alias("value"))
    client, scada = (points.where(F.col("source_tag") == tag).drop("source_tag") for tag in (CLIENT_TAG, SCADA_TAG))
    matched = nearest_in_time(client, scada, ["substation_id"], seconds)
    apart = F.sum(F.abs(F.col("value") - F.col("near_value")))
    offset = F.timestamp_diff("MICROSECOND", F.col("near_ts"), F.col("ts")) / F.lit(1_000_000)
    return matched.groupBy("substation_id").agg(
        F.count("*").alias("n_points"),
        F.count("near_ts").alias("n_matched"),
        F.try_divide(apart, F.sum(F.abs("near_value"))).alias("disagreement"),
        F.median(offset).alias("median_offset_seconds"),
    )


def station_incidents(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Silences, stuck feeds and source discrepancies of a station that overlap in time, as one incident each."""
    t = clean_tables(spark, data_dir, store)
    first, last = t.readings.agg(F.min("ts"), F.max("ts")).first()
    if last is None:
        first = last = dt.datetime(2000, 1, 1)
    silences = gaps.silence_intervals(t.readings, last).select(
        F.lit("gap").alias("kind"),
        "substation_id",
        F.col("gap_start").alias("started_at"),
        F.coalesce("gap_end", ts_literal(last)).alias("ended_at"),
        F.col("gap_end").isNull().alias("ongoing"),
    )
    closed = lambda rows, kind, start, end: rows.select(
        F.lit(kind).alias("kind"), "substation_id", F.col(start).alias("started_at"), F.col(end).alias("ended_at"), F.lit(False).alias("ongoing")
    )
    stuck = runs.long_runs(stuck_jobs.history_runs(t), 4).where("value != 0")
    # The first whole hour that is not before the first reading.
    start = whole_hour(first + dt.timedelta(hours=1) - dt.timedelta(microseconds=1))
    apart = episodes(replayed_discrepancies(t, start, whole_hour(last)))
    faults = silences.unionByName(closed(stuck, "stuck", "first_ts", "last_ts"))
    return merged_incidents(faults.unionByName(closed(apart, "discrepancy", "first_run", "last_run")))


def escalation_audit(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None, store: str | None = None
) -> DataFrame:
    """Which data-gap escalations were sent, how late, which never were, and which had no silence behind them."""
    t = clean_tables(spark, data_dir, store)
    return audited_escalations(t.readings, t.levels, t.sent_alerts, resolve_as_of(t, as_of))


def daily_energy_reconciliation(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each station's energy per day by SCADA and by meter, in all slots and in those that both have.

    Works on measurements as last delivered. A quarter-hour's energy is its
    mean power times 0.25 hours; missing ones are not estimated.
    """
    rows = corrected_power(spark, data_dir, [SCADA_TAG, METER_TAG], store).where(F.col("attribute_1").isNotNull())
    energy = lambda tag: F.avg(F.when(F.col("source_tag") == tag, F.col("attribute_1"))) * 0.25
    slots = rows.groupBy("substation_id", floor_quarter_hour("ts").alias("slot")).agg(
        energy(SCADA_TAG).alias("scada"), energy(METER_TAG).alias("meter")
    )
    paired = F.col("scada").isNotNull() & F.col("meter").isNotNull()
    return slots.groupBy("substation_id", F.to_date("slot").alias("day")).agg(
        F.sum("scada").alias("scada_mwh"),
        F.sum("meter").alias("meter_mwh"),
        F.count_if(paired).alias("n_paired"),
        F.sum(F.when(paired, F.col("scada"))).alias("paired_scada_mwh"),
        F.sum(F.when(paired, F.col("meter"))).alias("paired_meter_mwh"),
    )


def gap_recovery_notices(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | str | None = None,
    notice_log: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """All-clear messages for alerted silences that have ended.

    With a ``notice_log`` only notices that it lacks are returned, and they are
    added to it unless this is a dry run. Contacts are read anew on every run.
    """
    t = Tables(spark, data_dir)
    directory = gaps.contact_directory(t.contacts)
    notices = recovery_notices(t.sent_alerts, t.readings, directory, resolve_as_of(t, as_of))
    if notice_log is None:
        return notices
    known = stored_or_empty(spark, notice_log, notices.schema).select(*GAP)
    new = materialize(notices.join(known, GAP, "left_anti"))
    if not dry_run:
        new.write.mode("append").parquet(notice_log)
    return new
