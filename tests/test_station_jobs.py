"""Worked cases for feeds matched in time, incidents and recovery notices."""

from __future__ import annotations

from tables import LEVELS, quarter_hours, reading, series, station, ts, write_tables

from gridsentry.operators.incidents import merged_incidents
from gridsentry.plans import station_jobs

CLIENT, SCADA, METER = "PSS_CLIENT_GEN", "PSS_SCADA_CLT", "PSS_METER_RES"


def test_client_points_are_compared_with_the_nearest_scada_point(spark, scratch):
    rows = [
        reading("SS00001", SCADA, "2025-01-01 12:00:00", 10.0),
        reading("SS00001", SCADA, "2025-01-01 12:15:00", 19.0),
        reading("SS00001", SCADA, "2025-01-01 12:15:00", 21.0),  # one point of 20
        reading("SS00001", CLIENT, "2025-01-01 12:07:30", 12.0),  # equally near: the earlier, 450 s before
        reading("SS00001", CLIENT, "2025-01-01 12:07:31", 21.0),  # 12:15, 449 s later
        reading("SS00001", CLIENT, "2025-01-01 11:52:29", 5.0),  # 451 s away
        reading("SS00001", CLIENT, "2025-01-01 12:16:00", None),
        reading("SS00002", CLIENT, "2025-01-01 12:00:00", 5.0),  # no SCADA
        reading("SS00003", CLIENT, "2025-01-01 00:00:10", 5.0),
        reading("SS00003", SCADA, "2025-01-01 00:00:00", 0.0),  # nothing to divide by
        reading("SS00004", SCADA, "2025-01-01 12:00:00", 5.0),  # no client feed
    ]
    folder = write_tables(spark, scratch, readings=rows)
    found = {r.substation_id: tuple(r)[1:] for r in station_jobs.client_generation_check(spark, folder).collect()}
    assert found == {
        "SS00001": (3, 2, 3.0 / 30.0, 0.5),
        "SS00002": (1, 0, None, None),
        "SS00003": (1, 1, None, 10.0),
    }


def test_touching_and_chained_faults_are_one_incident(spark):
    at = lambda hour: ts(f"2025-01-01 {hour:02}:00:00")
    faults = [
        ("A", "gap", at(1), at(10), False),
        ("A", "stuck", at(2), at(3), False),
        ("A", "discrepancy", at(5), at(5), False),  # within the first, after the second
        ("A", "stuck", at(10), at(12), False),  # touches
        ("A", "gap", at(13), at(14), True),  # apart
        ("B", "gap", at(1), at(2), False),
    ]
    schema = "substation_id string, kind string, started_at timestamp_ntz, ended_at timestamp_ntz, ongoing boolean"
    found = merged_incidents(spark.createDataFrame(faults, schema)).orderBy("substation_id", "started_at").collect()
    assert [tuple(r) for r in found] == [
        ("A", at(1), at(12), ["discrepancy", "gap", "stuck"], 4, False),
        ("A", at(13), at(14), ["gap"], 1, True),
        ("B", at(1), at(2), ["gap"], 1, False),
    ]


def test_incidents_of_raw_readings(spark, scratch):
    rows = series("SS00001", SCADA, "2025-01-01 08:00:00", [5, 6, 7, 7, 7, 7])  # stuck from 08:30 to 09:15, then silent
    rows += [reading("SS00001", SCADA, "2025-01-01 11:00:00", 8.0)]
    rows += [reading("SS00002", SCADA, t, 0.0) for t in quarter_hours("2025-01-01 08:00:00", 16)]  # off, not stuck
    rows += series("SS00003", SCADA, "2025-01-01 09:00:00", [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21])
    rows += series("SS00003", METER, "2025-01-01 09:00:00", [5, 6, 6.5, 7])  # disagrees from 09:00 to 09:45
    rows += [reading("ss00001", SCADA, "2025-01-01 10:00:00", 1.0), reading("SS00004", SCADA, "1970-01-01 00:00:00", 1.0)]
    masters = [station("SS00001", kind="WIND"), station("SS00003")]
    folder = write_tables(spark, scratch, readings=rows, substations=masters)
    found = station_jobs.station_incidents(spark, folder).orderBy("substation_id", "started_at").collect()
    at = lambda time: ts(f"2025-01-01 {time}:00")
    assert [tuple(r) for r in found] == [
        ("SS00001", at("08:30"), at("11:00"), ["gap", "stuck"], 2, False),
        ("SS00003", at("09:00"), at("11:00"), ["discrepancy"], 1, False),
    ]


def test_recovery_is_told_once(spark, scratch):
    rows = [
        reading("SS00001", SCADA, "2025-01-01 10:00:00", 1.0),
        reading("SS00001", SCADA, "2025-01-01 11:00:00", 1.0),  # before the last alert
        reading("SS00001", SCADA, "2025-01-01 12:30:00", None),
        reading("SS00001", METER, "2025-01-03 12:45:30", 2.0),
        reading("SS00001", METER, "2025-01-04 00:00:00", 2.0),
        reading("SS00002", SCADA, "2025-01-01 10:00:00", 1.0),  # still silent
    ]
    sent = [("SS00001", ts("2025-01-01 10:00:00"), level, ts(f"2025-01-01 {10 + level}:30:00")) for level in (1, 2, 2)]
    sent += [("SS00002", ts("2025-01-01 10:00:00"), 1, ts("2025-01-01 11:30:00"))]
    contacts = [("SS00001", 1, "b@example.com", "made up"), ("SS00001", 2, "A@example.com;b@example.com", "made up"), ("SS00001", 3, "c@example.com", "made up")]
    folder = write_tables(spark, f"{scratch}/data", readings=rows, levels=LEVELS, contacts=contacts, sent=sent)
    want = [("SS00001", ts("2025-01-01 10:00:00"), ts("2025-01-03 12:45:30"), 3045, 2, ["a@example.com", "b@example.com"])]
    log = f"{scratch}/notices"
    notices = lambda **options: [tuple(r) for r in station_jobs.gap_recovery_notices(spark, folder, notice_log=log, **options).collect()]
    assert notices(as_of="2025-01-02 00:00:00") == []
    assert notices(dry_run=True) == want
    assert notices() == want
    assert notices() == []


def test_escalations_are_audited(spark, scratch):
    rows = [
        reading("SS00001", SCADA, "2025-01-01 10:00:00", 1.0),
        reading("SS00001", SCADA, "2025-01-01 12:10:00", 1.0),
        reading("SS00002", SCADA, "2025-01-01 12:30:00", 1.0),
        reading("ss00001", SCADA, "2025-01-01 10:30:00", 1.0),  # a bad row ends no silence
    ]
    sent = [
        ("SS00001", ts("2025-01-01 10:00:00"), 1, ts("2025-01-01 11:05:30")),
        ("SS00001", ts("2025-01-01 10:00:00"), 1, ts("2025-01-01 11:05:31")),  # recorded twice
        ("SS00001", ts("2024-12-01 00:00:00"), 1, ts("2024-12-01 02:00:00")),
        ("SS00002", ts("2025-01-01 11:00:00"), 3, ts("2025-01-01 12:00:00")),
        ("SS00002", ts("2025-01-01 11:00:00"), 1, ts("2025-01-01 13:00:00")),  # after the audit
    ]
    folder = write_tables(spark, scratch, readings=rows, levels=LEVELS, sent=sent)
    gap, end = ts("2025-01-01 10:00:00"), ts("2025-01-01 12:10:00")
    found = {tuple(r) for r in station_jobs.escalation_audit(spark, folder).collect()}
    assert found == {
        ("SS00001", gap, 1, "sent", ts("2025-01-01 11:00:00"), end, ts("2025-01-01 11:05:30"), 5),
        ("SS00001", gap, 2, "unsent", ts("2025-01-01 12:00:00"), end, None, None),
        ("SS00001", ts("2024-12-01 00:00:00"), 1, "before_history", None, None, ts("2024-12-01 02:00:00"), None),
        ("SS00002", ts("2025-01-01 11:00:00"), 3, "unfounded", None, None, ts("2025-01-01 12:00:00"), None),
    }


def test_energy_counts_corrected_values_once(spark, scratch):
    rows = [
        reading("SS00001", SCADA, "2025-01-01 12:00:00", 99.0, auto_index=901),
        reading("SS00001", SCADA, "2025-01-01 12:00:00", 8.0, auto_index=902),  # corrects the one before
        reading("SS00001", SCADA, "2025-01-01 12:05:00", 4.0),  # same quarter-hour: mean of 6
        reading("SS00001", SCADA, "2025-01-01 12:15:00", -2.0),
        reading("SS00001", METER, "2025-01-01 12:00:00", 5.0),
        reading("SS00001", METER, "2025-01-02 00:00:00", 4.0),
    ]
    folder = write_tables(spark, scratch, readings=rows)
    found = station_jobs.daily_energy_reconciliation(spark, folder).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(1.0, 1.25, 1, 1.5, 1.25), (None, 1.0, 0, None, None)]
