"""The whole hourly run: one alert list from raw readings, and nothing more from a second run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tables import LEVELS, reading, series, station, ts, write_tables

from gridsentry.plans import hourly_run

AS_OF = "2025-01-02 12:45:00"


@pytest.fixture()
def folder(spark, scratch):
    """Made-up readings: a discrepancy, a stuck feed, a silent station, and bad rows that must not matter."""
    rows = series("SS00001", "PSS_SCADA_CLT", "2025-01-02 12:00:00", [10, 11, 12, 13])
    rows += series("SS00001", "PSS_METER_RES", "2025-01-02 12:00:00", [5, 5.5, 6, 6.5])
    rows += series("SS00002", "PSS_INV_1", "2025-01-02 11:45:00", [7, 7, 7, 7, 7])
    rows += [reading("SS00003", "PSS_SCADA_CLT", "2025-01-01 10:00:00", 4.0)]
    rows += [reading("ss00003", "PSS_SCADA_CLT", "2025-01-02 12:30:00", 4.0)]  # would end the silence
    rows += [reading("SS00004", "PSS_SCADA_CLT", "1970-01-01 00:00:00", 4.0)]  # would be the longest silence
    return write_tables(
        spark,
        f"{scratch}/data",
        readings=rows + rows[-2:] + rows[:1],
        substations=[station("SS00001"), station("SS00002", kind="WIND")],
        levels=LEVELS,
        contacts=[("SS00003", 3, "Ops@example.com; b@example.com", "made up")],
        sent=[("SS00009", ts("2024-12-01 00:00:00"), 1, ts("2024-12-01 02:00:00"))],
    )


WANT = [
    ("discrepancy", "SS00001", None, "Station SS00001", 50.0, None),
    ("gap", "SS00003", None, None, 1605.0, ["b@example.com", "ops@example.com"]),
    ("stuck", "SS00002", "PSS_INV_1", "Station SS00002", 5.0, None),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def counts(spark, store):
    return [spark.read.parquet(f"{store}/{name}").count() for name in ("readings.parquet", "quarantine", "sent_alerts.parquet", "alerts/data")]


def test_run_reports_once(spark, scratch, folder):
    store = f"{scratch}/store"
    assert rows_of(hourly_run.hourly_alert_run(spark, folder, store, AS_OF)) == WANT
    before = counts(spark, store)
    assert before == [14, 2, 2, 3]
    assert rows_of(hourly_run.hourly_alert_run(spark, folder, store, AS_OF)) == WANT
    assert counts(spark, store) == before
    # The silence has been reported, so the next run has nothing new to say about it.
    later = rows_of(hourly_run.hourly_alert_run(spark, folder, store, "2025-01-02 13:00:00"))
    assert [r[0] for r in later] == ["discrepancy", "stuck"]


def test_a_run_that_stopped_before_the_log_is_completed(spark, scratch, folder, monkeypatch):
    store, append = f"{scratch}/store", hourly_run.sinks.append_sent_log

    def stop(rows, path):
        if "sent_at" in rows.columns and rows.where(F.col("substation_id") == "SS00003").count():
            raise RuntimeError("stopped")
        append(rows, path)

    monkeypatch.setattr(hourly_run.sinks, "append_sent_log", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        hourly_run.hourly_alert_run(spark, folder, store, AS_OF)
    monkeypatch.undo()
    assert rows_of(hourly_run.hourly_alert_run(spark, folder, store, AS_OF)) == WANT
    assert counts(spark, store) == [14, 2, 2, 3]


def test_an_outage_of_all_stations_is_noticed(spark, scratch, folder):
    found = rows_of(hourly_run.hourly_alert_run(spark, folder, f"{scratch}/store", "2025-01-03 12:45:00"))
    assert [r[:2] for r in found] == [("gap", "SS00001"), ("gap", "SS00002"), ("gap", "SS00003")]


def test_no_readings(spark, scratch):
    empty = write_tables(spark, f"{scratch}/empty", levels=LEVELS)
    assert hourly_run.hourly_alert_run(spark, empty).count() == 0
