"""Batches into the clean store: any order, split or repeat gives the same tables."""

from __future__ import annotations

import os

import pytest
from tables import reading, ts
from gridsentry.sources import parts
from gridsentry.sources.tables import READINGS_SCHEMA

FEED = ("SS00001", "PSS_SCADA_CLT")
# Made-up deliveries: a corrected value, a correction that lacks the value, a late old delivery and bad rows.
FIRST = reading(*FEED, "2024-12-31 23:45:00", 1.0, auto_index=10)
CORRECTED = reading(*FEED, "2024-12-31 23:45:00", 2.0, auto_index=20)
OLD = reading(*FEED, "2024-12-31 23:45:00", 9.0, auto_index=5)
WITH_VALUE = reading(*FEED, "2025-01-01 00:00:00", 3.0, auto_index=11)
WITHOUT = reading(*FEED, "2025-01-01 00:00:00", None, auto_index=21)
OTHER = reading("SS00002", "PSS_SCADA_CLT", "2025-01-01 00:00:00", float("nan"), auto_index=12)
BAD = [reading("ss00001", "PSS_SCADA_CLT", "2025-01-01 00:00:00", 1.0, auto_index=30), (None, *FEED, ts("2025-01-01"), *[None] * 5)]
ALL = [FIRST, CORRECTED, OLD, WITH_VALUE, WITHOUT, OTHER, *BAD]

WANT = {
    ("SS00001", ts("2024-12-31 23:45:00")): (20, 2.0, 3),
    ("SS00001", ts("2025-01-01 00:00:00")): (21, None, 2),
    ("SS00002", ts("2025-01-01 00:00:00")): (12, None, 1),
}


def load(store, rows):
    days = store.load(store.spark.createDataFrame(rows, READINGS_SCHEMA))
    store.refresh_corrected(days)
    store.refresh_last_values(days)
    return days


def corrected(store):
    return {(r.substation_id, r.ts): (r.auto_index, r.attribute_1, r.n_deliveries) for r in store.corrected().collect()}


def test_a_write_without_a_record_is_not_seen(spark, scratch):
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "value string, part string")
    schema = rows.schema
    parts.replace_parts(rows, scratch, ["x", "y"], "part")
    rows.write.partitionBy("part").parquet(f"{scratch}/data/version=v9-stopped")
    parts.replace_parts(rows.limit(0), scratch, ["y"], "part")
    assert [tuple(r) for r in parts.read_parts(spark, scratch, schema, "part").collect()] == [("a", "x")]
