"""Worked cases for delivery delays, gapless series, causes of disagreement and daily scores."""

from __future__ import annotations

import math

from tables import quarter_hours, reading, series, station, ts, write_tables

from gridsentry.plans import quality_jobs

CLIENT, SCADA, METER = "PSS_CLIENT_GEN", "PSS_SCADA_CLT", "PSS_METER_RES"


def test_a_measurement_arrives_once_and_may_be_too_late(spark, scratch):
    at = lambda time: ts(f"2025-01-01 {time}")
    rows = [
        reading("SS00001", SCADA, at("10:00:00"), None, auto_index=1),
        reading("SS00001", SCADA, at("10:00:00"), 5.0, auto_index=2),  # first with a value
        reading("SS00001", SCADA, at("10:00:00"), 6.0, auto_index=3),  # corrected later
        reading("SS00001", SCADA, at("10:15:00"), 5.0, auto_index=4),  # in time for the run at 14:00
        reading("SS00001", SCADA, at("10:30:00"), 5.0, auto_index=5),  # a second too late for it
        reading("SS00001", SCADA, at("11:00:00"), 5.0, auto_index=6),  # exactly four hours before the run at 15:00
        reading("SS00001", SCADA, at("11:15:00"), 5.0, auto_index=7),  # no record of its delivery
        reading("ss00001", SCADA, at("11:15:00"), 5.0, auto_index=8),
    ]
    stored = ["10:01:00", "10:02:30", "18:00:00", "14:00:00", "14:00:01", "14:30:00"]
    deliveries = [(k + 1, at(time)) for k, time in enumerate(stored)] + [(8, at("12:00:00"))]
    folder = write_tables(spark, scratch, readings=rows, deliveries=deliveries)
    (found,) = quality_jobs.delivery_latency(spark, folder).collect()
    late = 210 + 1 / 60
    assert tuple(found)[:3] == ("SS00001", SCADA, 4)
    assert [round(x, 6) for x in tuple(found)[3:6]] == [round((210 + late) / 2, 6), 225.0, 225.0]
    assert found.n_unseen == 1


def test_short_holes_are_filled_and_long_ones_marked(spark, scratch):
    at = quarter_hours("2025-01-01 23:00:00", 12)
    rows = [
        reading("SS00001", METER, at[0], 1.0),
        reading("SS00001", SCADA, at[0], 2.0),  # the better source
        reading("SS00001", CLIENT, at[3].replace(second=20), 8.0),
        reading("SS00001", METER, at[7], 0.0),
        reading("SS00001", "PSS_INV_01", at[9], 3.0),  # not a source of the station's power
        reading("SS00002", METER, at[1], 4.0),
    ]
    folder = write_tables(spark, scratch, readings=rows)
    found = quality_jobs.station_power_series(spark, folder, max_fill=2).orderBy("substation_id", "slot_start").collect()
    known = {0: (2.0, SCADA), 1: (4.0, "interpolated"), 2: (6.0, "interpolated"), 3: (8.0, CLIENT), 7: (0.0, METER)}
    want = [("SS00001", at[k], *known.get(k, (None, "missing"))) for k in range(8)]
    assert [tuple(r) for r in found] == [*want, ("SS00002", at[1], 4.0, METER)]


def test_shifted_clock_and_wrong_factor_are_told_apart(spark, scratch):
    power = [5 + 3 * math.sin(k / 7) + math.cos(k * k) for k in range(130)]
    start, later = "2025-01-01 00:00:00", "2025-01-01 00:45:00"
    rows = series("SS00001", SCADA, start, power) + series("SS00001", METER, later, power)  # clock 45 minutes ahead
    rows += series("SS00002", SCADA, start, power) + series("SS00002", METER, start, [2 * p for p in power])
    rows += series("SS00003", SCADA, start, power[:95]) + series("SS00003", METER, start, power[:95])  # too few pairs
    rows += series("SS00004", SCADA, start, [1.0] * 130) + series("SS00004", METER, start, [1.0] * 130)  # every shift fits
    folder = write_tables(spark, scratch, readings=rows)
    found = {r.substation_id: r for r in quality_jobs.discrepancy_causes(spark, folder).collect()}
    told = lambda r: (r.shift_minutes, round(r.factor, 9), r.unexplained, r.n_pairs)
    assert {s: told(r) for s, r in found.items()} == {
        "SS00001": (45, 1.0, 0.0, 130), "SS00002": (0, 2.0, 0.0, 130), "SS00004": (0, 1.0, 0.0, 130)
    }
    assert found["SS00001"].raw_disagreement > 0.01 and round(found["SS00002"].raw_disagreement, 9) == 0.25


def test_every_station_has_a_score_for_every_day(spark, scratch):
    rows = series("SS00001", SCADA, "2025-01-01 12:00:00", [10, 10, 10, 10, 7])  # four stuck values, then silent
    rows += series("SS00001", METER, "2025-01-01 12:00:00", [8, 8.5, 9])  # 20, 15 and 10 percent apart
    rows += [reading("SS00002", SCADA, "2025-01-03 00:30:00", 1.0)]  # begins on the third day
    folder = write_tables(spark, scratch, readings=rows + [reading("SS00003", SCADA, "2025-01-02 23:45:00", None)], substations=[station("SS00001")])
    found = quality_jobs.station_quality_scorecard(spark, folder).orderBy("day", "priority").collect()
    day = lambda n: ts(f"2025-01-0{n}").date()
    assert [(r.day, r.substation_id, r.completeness, r.stuck_share, r.silent_minutes, r.issues) for r in found] == [
        (day(1), "SS00001", 8 / 192, 0.5, 660, 3),
        (day(2), "SS00001", 0.0, None, 1440, 1),
        (day(2), "SS00003", 0.0, None, 0, 0),
        (day(3), "SS00001", 0.0, None, 30, 1),
        (day(3), "SS00003", 0.0, None, 0, 0),
        (day(3), "SS00002", 1 / 96, 0.0, 0, 0),
    ]
    assert round(found[0].median_pct, 9) == 15.0
