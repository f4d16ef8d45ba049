"""Data-gap escalation cases with tiers at 60, 120 and 240 minutes of silence."""

from __future__ import annotations

import datetime as dt

import pytest
from gridsentry.operators.prepare import select_stations
from gridsentry.plans import gap_jobs as gj
from tables import LEVELS, reading, write_tables

AS_OF = dt.datetime(2025, 1, 2, 12, 0)
# A made-up contact sheet with the usual hand-editing faults.
CONTACTS = [
    ("SS00001", 1, "Ops.One@example.com ; duty@example.com", "Duty desk"),
    ("SS00001", 1, "duty@example.com", "Duty desk"),
    ("SS00001", 2, None, "Nobody"),
    ("SS00001", 3, "  ", "Blank"),
    ("SS00001", 5, "ghost@example.com", "Unknown tier"),
]


def gap_rows(minutes_silent, station="SS00001"):
    last = AS_OF - dt.timedelta(minutes=minutes_silent)
    return [reading(station, "PSS_SCADA_CLT", last - dt.timedelta(minutes=15), 1.0),
            reading(station, "PSS_SCADA_CLT", last, 2.0),
            reading(station, "PSS_SCADA_CLT", last + dt.timedelta(minutes=5), None)]


def alerts(spark, folder, rows, sent=(), max_emails=None):
    write_tables(spark, folder, readings=rows, levels=LEVELS, contacts=CONTACTS, sent=sent)
    return gj.data_gap_alerts(spark, folder, as_of=AS_OF, max_emails=max_emails).collect()


@pytest.mark.parametrize("minutes, expected", [(59, []), (60, [1]), (300, [3])])
def test_level_from_silence(spark, scratch, minutes, expected):
    assert [r["level"] for r in alerts(spark, scratch, gap_rows(minutes))] == expected


def test_sent_level_is_not_repeated(spark, scratch):
    last = AS_OF - dt.timedelta(minutes=90)
    assert alerts(spark, scratch, gap_rows(90), sent=[("SS00001", last, 1, last)]) == []


def test_next_level_after_a_sent_one(spark, scratch):
    last = AS_OF - dt.timedelta(minutes=120)
    out = alerts(spark, scratch, gap_rows(120), sent=[("SS00001", last, 1, last)])
    assert [(r["level"], r["gap_minutes"]) for r in out] == [(2, 120)]


def test_level_sent_for_an_earlier_gap_does_not_count(spark, scratch):
    earlier = AS_OF - dt.timedelta(days=3)
    out = alerts(spark, scratch, gap_rows(60), sent=[("SS00001", earlier, 3, earlier)])
    assert [r["level"] for r in out] == [1]


def test_recipients_are_cleaned(spark, scratch):
    out = alerts(spark, scratch, gap_rows(60))
    assert out[0]["recipients"] == ["duty@example.com", "ops.one@example.com"]
    out = alerts(spark, scratch, gap_rows(130))
    assert out[0]["recipients"] == []  # a NULL email leaves nobody


def test_cap_and_next_run(spark, scratch):
    rows = gap_rows(300, "SS00001") + gap_rows(60, "SS00002")
    first = alerts(spark, scratch, rows, max_emails=1)
    assert [(r["substation_id"], r["level"]) for r in first] == [("SS00001", 3)]
    # The next run sees the log with what the first run sent.
    sent = [(r["substation_id"], r["last_ts"], r["level"], AS_OF) for r in first]
    again = alerts(spark, scratch, rows, sent=sent, max_emails=1)
    assert [(r["substation_id"], r["level"]) for r in again] == [("SS00002", 1)]


def test_record_sent_alerts_is_idempotent(spark, scratch):
    write_tables(spark, scratch, readings=gap_rows(300), levels=LEVELS, contacts=CONTACTS)
    log = gj.record_sent_alerts(spark, scratch, as_of=AS_OF).collect()
    assert [(r["level"], r["sent_at"]) for r in log] == [(3, AS_OF)]
    write_tables(spark, scratch, readings=gap_rows(300), levels=LEVELS, contacts=CONTACTS, sent=[tuple(r) for r in log])
    again = gj.record_sent_alerts(spark, scratch, as_of=AS_OF).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, log))
    dry = gj.record_sent_alerts(spark, scratch, as_of=AS_OF + dt.timedelta(hours=5), dry_run=True).collect()
    assert sorted(map(tuple, dry)) == sorted(map(tuple, log))


def test_publish_status_takes_latest_and_breaks_ties(spark, scratch):
    t = dt.datetime(2025, 1, 2, 10, 0)
    sent = [
        ("SS00001", t, 1, t),
        ("SS00001", t, 2, t + dt.timedelta(hours=1)),
        ("SS00001", t, 2, t + dt.timedelta(hours=1)),  # repeated row
        ("ss00001", t, 3, t),  # a different id: case matters
        ("SS00002", t, 1, t),
        ("SS00002", t, 2, t),  # same sent_at: the higher level wins
    ]
    write_tables(spark, scratch, sent=sent)
    got = sorted(map(tuple, gj.publish_station_status(spark, scratch).collect()))
    assert got == [
        ("SS00001", t, 2, t + dt.timedelta(hours=1)),
        ("SS00002", t, 2, t),
        ("ss00001", t, 3, t),
    ]


def test_replay_escalates_run_by_run(spark, scratch):
    last = dt.datetime(2025, 1, 2, 6, 0)
    rows = [reading("SS00001", "PSS_SCADA_CLT", last, 1.0),
            reading("SS00002", "PSS_SCADA_CLT", dt.datetime(2025, 1, 2, 11, 0), 1.0)]
    write_tables(spark, scratch, readings=rows, levels=LEVELS, contacts=CONTACTS)
    out = gj.gap_alert_replay(spark, scratch, start="2025-01-02 06:00:00", end="2025-01-02 12:00:00").collect()
    got = sorted((r["run_at"].hour, r["substation_id"], r["level"]) for r in out)
    assert got == [(7, "SS00001", 1), (8, "SS00001", 2), (10, "SS00001", 3), (12, "SS00002", 1)]
    capped = gj.gap_alert_replay(
        spark, scratch, start="2025-01-02 06:00:00", end="2025-01-02 12:00:00", max_emails=1
    ).collect()
    got = sorted((r["run_at"].hour, r["substation_id"], r["level"]) for r in capped)
    # One message per run is enough here: SS00001's level 3 already went out at 10:00, so at
    # 12:00 only SS00002 is due.
    assert got == [(7, "SS00001", 1), (8, "SS00001", 2), (10, "SS00001", 3), (12, "SS00002", 1)]


def test_silence_intervals(spark, scratch):
    times = ["2025-01-02 08:00:00", "2025-01-02 08:15:00", "2025-01-02 09:30:00", "2025-01-02 10:00:00"]
    rows = [reading("SS00001", "PSS_SCADA_CLT", t, 1.0) for t in times]
    rows += [reading("SS00001", "PSS_METER_RES", "2025-01-02 09:00:00", None)]  # no value: does not fill
    write_tables(spark, scratch, readings=rows)
    out = gj.silence_intervals(spark, scratch, as_of="2025-01-02 11:30:00").collect()
    got = sorted((r["gap_start"].strftime("%H:%M"), r["gap_end"] and r["gap_end"].strftime("%H:%M"), r["gap_minutes"]) for r in out)
    assert got == [("08:15", "09:30", 75), ("10:00", None, 90)]


def test_many_station_ids(spark):
    rows = spark.range(6000).selectExpr("concat('SS', id) AS substation_id")
    assert select_stations(rows, [f"SS{k}" for k in range(5000)]).count() == 5000
    assert select_stations(rows, []).count() == 0
