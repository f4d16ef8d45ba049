"""The whole hourly run on the clean store: load, detect, report, log.

A run's alert list is stored once, as a part named by its ``as_of``. A run that
finds its list returns it and only completes the log of sent gap alerts, so
repeating a run, also one that stopped half way, adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.operators import gaps
from gridsentry.operators.discrepancy import sweep_discrepancy_rules
from gridsentry.operators.prepare import ts_literal
from gridsentry.plans import discrepancy_jobs, stuck_jobs
from gridsentry.plans.clean_store import CleanStore
from gridsentry.plans.common import Tables
from gridsentry.session import scratch_folder
from gridsentry.sources import ingest, sinks
from gridsentry.sources.parts import current_parts, read_parts, replace_parts
from gridsentry.sources.tables import SENT_ALERTS_SCHEMA, latest_reading_time, table_path

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("detector", T.StringType()),
        T.StructField("substation_id", T.StringType()),
        T.StructField("source_tag", T.StringType()),
        T.StructField("substation_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("run", T.StringType()),
    ]
)
ALERT_COLUMNS = ALERTS_SCHEMA.names[:6]
SENT_KEY = ["substation_id", "last_ts", "level"]


def sent_log(t: Tables, log_path: str) -> DataFrame:
    """The log of sent gap alerts, which starts from the data folder's the first time."""
    if not sinks.log_exists(t.spark, log_path):
        sinks.append_sent_log(t.sent_alerts, log_path)
    return sinks.read_sent_log(t.spark, log_path)


def detected(t: Tables, last_seen: DataFrame, log: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The alerts of all three detectors at ``as_of``, with their default rules.

    Fails if a run of equal values is inconsistent.
    """
    differences = discrepancy_jobs.pulled_differences(t, as_of)
    discrepancies = sweep_discrepancy_rules(differences, **discrepancy_jobs.DEFAULT_RULE)
    stuck = stuck_jobs.evaluate_tables(t, as_of)
    stuck_jobs.check_runs(stuck)
    due = gaps.escalate_gaps(last_seen, t.levels, log, as_of)
    silences = gaps.route_contacts(due, gaps.contact_directory(t.contacts))

    repeats = stuck.summary.groupBy("substation_id", "source_tag").agg(F.max("num_repeats").alias("amount"))
    found = [
        discrepancies.select(F.lit("discrepancy").alias("detector"), "substation_id", F.col("diff_pct").alias("amount")),
        repeats.withColumn("detector", F.lit("stuck")),
        silences.withColumnsRenamed({"gap_minutes": "amount"}).withColumn("detector", F.lit("gap")),
    ]
    alerts = found[0].unionByName(found[1], allowMissingColumns=True).unionByName(found[2], allowMissingColumns=True)
    named = alerts.join(t.substations.select("substation_id", "substation_name"), "substation_id", "left")
    return named.select(*[F.col(f.name).cast(f.dataType) for f in ALERTS_SCHEMA.fields[:-1]])


def hourly_alert_run(
    spark: SparkSession, data_dir: str, store: str | None = None, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Load a data folder's readings into the clean store and return the alerts of the run at ``as_of``.

    Scheduled runs pass the current time, so that a full outage is noticed.
    Without ``as_of`` the run takes place at the newest stored reading.
    """
    clean = CleanStore(spark, store or scratch_folder(spark, "hourly-run"))
    clean.refresh_last_values(clean.load(ingest.read_raw(spark, table_path(data_dir, "readings"))))
    t = Tables(spark, data_dir, readings_root=clean.root)
    as_of = as_of or latest_reading_time(t.readings)
    alerts, log_path = f"{clean.root}/alerts", table_path(clean.root, "sent_alerts")
    if as_of is None:  # no readings at all
        return spark.createDataFrame([], ALERTS_SCHEMA).select(*ALERT_COLUMNS)
    moment = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    run = f"{moment:%Y%m%dT%H%M%S.%f}"
    log = sent_log(t, log_path)
    if run not in current_parts(spark, alerts):
        found = detected(t, clean.last_seen(moment), log, moment)
        replace_parts(found.withColumn("run", F.lit(run)), alerts, [run], "run")
    reported = read_parts(spark, alerts, ALERTS_SCHEMA, "run", [run])
    sent = reported.where("detector = 'gap'").select(*SENT_KEY).join(log, SENT_KEY, "left_anti")
    sinks.append_sent_log(sent.withColumn("sent_at", ts_literal(moment)).select(*SENT_ALERTS_SCHEMA.names), log_path)
    return reported.select(*ALERT_COLUMNS)
