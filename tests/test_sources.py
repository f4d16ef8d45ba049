"""Readers, ingest merges, the master check, year-sharded scans and sinks."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from gridsentry.plans import source_jobs
from gridsentry.sources import ingest, sinks
from gridsentry.sources.tables import READINGS_SCHEMA, read_readings
from tables import reading, station, write_tables


def raw_rows():
    # Made-up raw deliveries: good rows, an exact copy, a re-sent measurement and bad rows.
    good = reading("SS00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", math.nan, auto_index=1)
    return [
        good,
        good,  # exact copy
        reading("SS00001", "pss_meter_res", "2025-01-01 00:00:00", 3.0, auto_index=2),  # tag kept as given
        reading("SS00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", 4.0, auto_index=3),  # re-sent measurement
        reading("ss00001", "PSS_SCADA_CLT", "2025-01-01 00:15:00", 1.0, auto_index=4),  # lower-case id
        reading("SS 0001", "PSS_SCADA_CLT", "2025-01-01 00:15:00", 1.0, auto_index=5),  # space in id
        reading("SS00001", "PSS_SCADA_CLT", "1970-01-01 00:00:00", 1.0, auto_index=6),  # clock reset
        (7, "SS00001", None, dt.datetime(2025, 1, 1), 1.0, None, None, None, None),  # missing tag
    ]


def test_ingest_quarantines_dedupes_and_is_safe_to_rerun(spark, scratch):
    write_tables(spark, scratch, readings=raw_rows())
    target, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    for _ in range(2):  # the second load adds nothing
        ingest.ingest_files(spark, f"{scratch}/readings.parquet", target, quarantine)
    clean = ingest.read_clean(spark, target)
    assert sorted(r["auto_index"] for r in clean.collect()) == [1, 2, 3]
    assert clean.where("auto_index = 1").first()["attribute_1"] is None  # NaN became NULL
    reasons = {r["auto_index"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {
        4: "bad station id",
        5: "bad station id",
        6: "timestamp before earliest",
        7: "missing key",
    }
    parts = sorted(p for p in os.listdir(target) if not p.startswith((".", "_")))
    assert parts == ["year=2025"]
    assert os.listdir(f"{target}/year=2025") == ["date=2025-01-01"]


def test_year_span_scan_crosses_new_year(spark, scratch):
    rows = [
        reading("SS00001", "PSS_SCADA_CLT", "2024-12-31 21:45:00", 1.0),
        reading("SS00001", "PSS_SCADA_CLT", "2024-12-31 22:00:00", 2.0),
        reading("SS00001", "PSS_SCADA_CLT", "2025-01-01 01:45:00", 3.0),
        reading("SS00001", "PSS_SCADA_CLT", "2025-01-01 02:00:00", 4.0),
        reading("SS00001", "PSS_SCADA_CLT", "2025-01-01 02:15:00", 5.0),
    ]
    write_tables(spark, scratch, readings=rows)
    got = source_jobs.year_span_scan(spark, scratch, "2024-12-31 22:00:00", "2025-01-01 02:00:00")
    assert sorted(r["attribute_1"] for r in got.collect()) == [2.0, 3.0, 4.0]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_station_master_check(spark, scratch):
    write_tables(spark, scratch, substations=[station("SS00001"), station("SS00002", kind="Solar")])
    assert source_jobs.load_station_master(spark, scratch).count() == 2
    write_tables(spark, scratch, substations=[station("SS00001"), station("SS00001")])
    with pytest.raises(Exception, match="repeats substation_id SS00001"):
        source_jobs.load_station_master(spark, scratch).collect()


def test_summary_csv_is_one_file_named_by_span(spark, scratch):
    df = spark.createDataFrame([("SS00001", 20.0), ("SS00002", 30.0)], "substation_id string, diff_pct double")
    bounds = (dt.datetime(2025, 1, 2, 10, 30), dt.datetime(2025, 1, 2, 14, 15))
    path = sinks.write_summary_csv(df, scratch, "discrepancy", bounds)
    assert path.endswith("discrepancy_20250102_1030_1415")
    csvs = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(csvs) == 1
    back = spark.read.option("header", True).csv(path)
    assert sorted(r["substation_id"] for r in back.collect()) == ["SS00001", "SS00002"]
    assert sinks.write_summary_csv(df, scratch, "discrepancy", None) is None


def test_evidence_csv_replaces_previous_run(spark, scratch):
    path = f"{scratch}/evidence"
    sinks.write_evidence_csv(spark.range(5).toDF("n"), path)
    sinks.write_evidence_csv(spark.range(2).toDF("n"), path)
    assert spark.read.option("header", True).csv(path).count() == 2


def test_sent_log_append_and_published_status(spark, scratch):
    t = dt.datetime(2025, 1, 2, 10, 0)
    rows = spark.createDataFrame([("SS00001", t, 1, t)], "substation_id string, last_ts timestamp_ntz, level int, sent_at timestamp_ntz")
    sinks.append_sent_log(rows, f"{scratch}/log")
    assert sinks.read_sent_log(spark, f"{scratch}/log").count() == 1
    sinks.publish_version(rows, f"{scratch}/status")
    sinks.publish_version(rows.union(rows), f"{scratch}/status")
    assert sinks.read_published(spark, f"{scratch}/status").count() == 2


def test_readers_use_fixed_schema_and_prune_columns(spark):
    from data_folders import data_dir

    df = read_readings(spark, data_dir("sf0.001"))
    assert df.columns == ["auto_index", "substation_id", "source_tag", "ts", "attribute_1"]
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "attribute_2" not in scan
    assert [f.name for f in READINGS_SCHEMA.fields][:5] == df.columns
