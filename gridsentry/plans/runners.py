"""Complete hourly runs: compute, then write the reports, the log and the status.

The query functions in the other ``plans`` modules only compute. These
runners add the writes an operational run performs, each as one committed
Spark write:

* discrepancy: the summary as one CSV named by the report's first and last
  timestamp, and optionally all evidence rows to a fixed folder;
* stuck values: the summary as one CSV named by the span of the detected runs;
* data gaps: the outbox, the merge into the sent-alert log and the published
  per-station status. Contacts and the log are re-read on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.operators import gaps
from gridsentry.plans import discrepancy_jobs, gap_jobs, stuck_jobs
from gridsentry.plans.common import Tables, resolve_as_of
from gridsentry.session import materialize
from gridsentry.sources import sinks


@dataclass
class ReportRun:
    summary: DataFrame
    summary_csv: str | None
    evidence_folder: str | None = None


def discrepancy_report(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    as_of: dt.datetime | str | None = None,
    thresholds: Sequence[int] = (15,),
    hours: Sequence[int] = (3,),
    funcs: Sequence[str] = ("median",),
    evidence_folder: str | None = None,
) -> ReportRun:
    """The hourly (or, with ``evidence_folder`` and two funcs, ad-hoc) discrepancy run."""
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    alerts, evidence = discrepancy_jobs.alerts_and_evidence(t, as_of, thresholds, hours, funcs)
    evidence = materialize(evidence)
    summary = evidence.select(*discrepancy_jobs.disc.RULE_COLUMNS).distinct()
    bounds = sinks.report_bounds(evidence)
    path = sinks.write_summary_csv(
        summary,
        out_root,
        "discrepancy",
        bounds,
        sort_by=[F.desc("diff_func"), F.desc("diff_pct"), F.desc("substation_id")],
    )
    if evidence_folder is not None:
        sinks.write_evidence_csv(evidence, evidence_folder)
    return ReportRun(summary, path, evidence_folder)


def stuck_report(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    as_of: dt.datetime | str | None = None,
    hours: Sequence[int] = (4,),
    min_repeats: Sequence[int] = (4,),
) -> ReportRun:
    """The hourly stuck-value run; the CSV is named by the span of the detected runs.

    A detected run without one value, one length and that many rows fails the
    report before anything is written.
    """
    result = stuck_jobs.evaluate(spark, data_dir, as_of, hours, min_repeats)
    stuck_jobs.check_runs(result, min_repeats)
    kept = result.summary.limit(1).count() > 0
    bounds = sinks.report_bounds(result.flagged) if kept else None
    path = sinks.write_summary_csv(
        result.summary,
        out_root,
        "repeats",
        bounds,
        sort_by=[F.desc_nulls_last("num_repeats"), F.desc("substation_id"), F.desc("source_tag")],
    )
    return ReportRun(result.summary, path)


@dataclass
class GapRun:
    sent: DataFrame
    log_path: str
    status_path: str | None


def data_gap_run(
    spark: SparkSession,
    data_dir: str,
    log_path: str,
    status_root: str,
    as_of: dt.datetime | str | None = None,
    ids: Iterable[str] | None = None,
    max_emails: int | None = None,
    dry_run: bool = False,
) -> GapRun:
    """One hourly data-gap run against a stored sent-alert log.

    The log at ``log_path`` starts from the data folder's ``sent_alerts`` the
    first time. Only rows not already logged are appended, so rerunning the
    same ``as_of`` adds nothing; a dry run writes nothing.
    """
    t = Tables(spark, data_dir)
    as_of = resolve_as_of(t, as_of)
    if sinks.log_exists(spark, log_path):
        log = sinks.read_sent_log(spark, log_path)
    else:
        log = t.sent_alerts
        if not dry_run:
            sinks.append_sent_log(log, log_path)
            log = sinks.read_sent_log(spark, log_path)
    outbox = gaps.cap_outbox(gap_jobs.due_alerts(t, as_of, ids, log=log), max_emails)
    sent = materialize(outbox.select(*gap_jobs.ALERT_COLUMNS))
    if dry_run:
        return GapRun(sent, log_path, None)
    keys = ["substation_id", "last_ts", "level"]
    new = sent.select(*keys).dropDuplicates().join(log.select(*keys), keys, "left_anti")
    sinks.append_sent_log(new.withColumn("sent_at", F.lit(as_of).cast("timestamp_ntz")), log_path)
    status = gaps.publish_status(sinks.read_sent_log(spark, log_path))
    return GapRun(sent, log_path, sinks.publish_version(status, status_root))
