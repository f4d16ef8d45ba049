"""Complete runs write their reports, log and status, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from data_folders import data_dir
from gridsentry.operators import stuck
from gridsentry.plans import runners
from gridsentry.sources import sinks
from pyspark.sql import functions as F
from tables import LEVELS, reading, series, station, write_tables

AS_OF = dt.datetime(2025, 1, 2, 12, 0)


def test_discrepancy_report_writes_named_summary_and_evidence(spark, scratch):
    rows = series("SS00001", "PSS_SCADA_CLT", "2025-01-02 12:00:00", [10, 10, 10])
    rows += series("SS00001", "PSS_METER_RES", "2025-01-02 12:00:00", [8, 8, 10])
    folder = write_tables(spark, f"{scratch}/data", readings=rows, substations=[station("SS00001")])
    run = runners.discrepancy_report(
        spark, folder, f"{scratch}/reports", "2025-01-02 12:30:00", funcs=("median", "max"),
        evidence_folder=f"{scratch}/evidence",
    )
    assert run.summary_csv.endswith("discrepancy_20250102_1200_1230")
    assert spark.read.option("header", True).csv(run.summary_csv).count() == 2
    assert spark.read.option("header", True).csv(f"{scratch}/evidence").count() == 6


def test_stuck_report_without_alert_writes_nothing(spark, scratch):
    rows = series("SS00001", "PSS_SCADA_CLT", "2025-01-02 12:00:00", [1, 2, 3, 4])
    folder = write_tables(spark, f"{scratch}/data", readings=rows, substations=[station("SS00001")])
    run = runners.stuck_report(spark, folder, f"{scratch}/reports", "2025-01-02 12:45:00")
    assert run.summary_csv is None
    assert not os.path.exists(f"{scratch}/reports")


def test_stuck_report_checks_the_runs_of_every_rule(spark, scratch, monkeypatch):
    rows = series("SS00001", "PSS_SCADA_CLT", "2025-01-02 12:00:00", [5, 5, 5, 5, 5, 7])
    folder = write_tables(spark, f"{scratch}/data", readings=rows, substations=[station("SS00001")])
    rules = {"as_of": "2025-01-02 13:30:00", "hours": (4, 6), "min_repeats": (3, 4)}
    assert runners.stuck_report(spark, folder, f"{scratch}/reports", **rules).summary_csv

    flag_runs = stuck.flag_runs
    one_too_long = lambda *a, **k: flag_runs(*a, **k).withColumn("num_repeats", F.col("num_repeats") + 1)
    monkeypatch.setattr(stuck, "flag_runs", one_too_long)
    with pytest.raises(ValueError, match="SS00001 PSS_SCADA_CLT run"):
        runners.stuck_report(spark, folder, f"{scratch}/broken", **rules)
    assert not os.path.exists(f"{scratch}/broken")


def test_gap_run_logs_once_and_publishes_status(spark, scratch):
    rows = [reading("SS00001", "PSS_SCADA_CLT", AS_OF - dt.timedelta(minutes=300), 1.0)]
    contacts = [("SS00001", 3, "desk@example.com", "Desk")]  # made up for the test
    folder = write_tables(spark, f"{scratch}/data", readings=rows, levels=LEVELS, contacts=contacts)
    log, status = f"{scratch}/log", f"{scratch}/status"
    dry = runners.data_gap_run(spark, folder, log, status, AS_OF, dry_run=True)
    assert dry.sent.count() == 1 and not os.path.exists(log)
    first = runners.data_gap_run(spark, folder, log, status, AS_OF)
    assert [r["recipients"] for r in first.sent.collect()] == [["desk@example.com"]]
    again = runners.data_gap_run(spark, folder, log, status, AS_OF)
    assert again.sent.count() == 0  # already logged for this gap
    assert sinks.read_sent_log(spark, log).count() == 1
    assert [r["level"] for r in sinks.read_published(spark, status).collect()] == [3]


def test_cli_lists_every_query(capsys):
    from gridsentry.catalog import JOBS
    from gridsentry.cli import main

    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(JOBS) and len(names) == 73


def test_cli_runs_a_query(spark, scratch):
    from gridsentry.cli import main

    assert main(["query", "latest_timestamp", "--data", data_dir("sf0.001"), "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 1
