"""Small tables built by tests, written with the fixed schemas into a scratch folder."""

from __future__ import annotations

import datetime as dt
import itertools

from gridsentry.sources.tables import TABLE_SCHEMAS

_index = itertools.count(1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def quarter_hours(start: str, n: int) -> list[dt.datetime]:
    t0 = ts(start)
    return [t0 + dt.timedelta(minutes=15 * i) for i in range(n)]


def reading(station, tag, when, value, auto_index=None):
    """One readings row; unused attributes are NULL."""
    idx = next(_index) if auto_index is None else auto_index
    when = ts(when) if isinstance(when, str) else when
    value = None if value is None else float(value)
    return (idx, station, tag, when, value, None, None, None, None)


def series(station, tag, start, values):
    """One reading per quarter hour from ``start``."""
    return [reading(station, tag, t, v) for t, v in zip(quarter_hours(start, len(values)), values)]


def station(sid, kind="SOLAR", name=None, capacity=50.0):
    return (sid, name if name is not None else f"Station {sid}", kind, None if capacity is None else float(capacity))


def write_tables(spark, folder, readings=(), substations=(), levels=(), contacts=(), sent=(), deliveries=()):
    """Write every table (empty ones too) as ``<folder>/<name>.parquet``."""
    content = {
        "readings": list(readings),
        "substations": list(substations),
        "escalation_levels": list(levels),
        "gap_contacts": list(contacts),
        "sent_alerts": list(sent),
        "deliveries": list(deliveries),
    }
    for name, rows in content.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


# Tiers used by the data-gap cases: minutes of silence at which each level applies.
LEVELS = [(1, 60, "notice"), (2, 120, "warning"), (3, 240, "critical")]
