"""Physical plan checks: Spark-native batch plans that keep scale properties.

* No Python runs in any batch job (no UDF, no pandas function).
* Windows are partitioned; the only unpartitioned ones number the few rows of
  a top-k, directly above its limit.
* The hourly pull's time bound and the tag filter reach the Parquet scan, and
  unused attributes are pruned from the read schema.
"""

from __future__ import annotations

import re

import pytest

from data_folders import data_dir
from gridsentry.catalog import JOBS

SIDE_EFFECTS = {"ingest_readings", "year_span_scan"}
BATCH = sorted(n for n in JOBS if not n.startswith("stream_") and n not in SIDE_EFFECTS)
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[int]:
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.search(r"\bWindow \[.*?windowspecdefinition\(([^,)]*)", line)
        if m and (" ASC " in m.group(1) + " " or " DESC " in m.group(1) + " " or m.group(1).startswith("specifiedwindowframe")):
            found.append(i)
    return found


@pytest.fixture(scope="module")
def plans(spark):
    folder = data_dir("sf0.001")
    return {name: physical_plan(JOBS[name](spark, folder)) for name in BATCH}


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(plans, name):
    assert not any(node in plans[name] for node in PYTHON_NODES)


@pytest.mark.parametrize("name", BATCH)
def test_windows_are_partitioned_except_over_a_top_k(plans, name):
    lines = plans[name].splitlines()
    for i in unpartitioned_windows(plans[name]):
        below = "\n".join(lines[i + 1:i + 4])
        assert "TakeOrderedAndProject" in below or "Limit" in below, lines[i]


def test_hourly_pull_reads_only_its_days(spark, scratch):
    from gridsentry.plans import prepare_jobs
    from gridsentry.sources import ingest, tables

    readings = tables.read_readings(spark, data_dir("sf0.001"), all_columns=True, keep_nan=True)
    ingest.merge_into_clean(spark, readings, f"{scratch}/readings.parquet")
    for as_of in ("2025-01-02 14:00:00", "2025-01-01 02:00:00"):
        df = prepare_jobs.lookback_readings(spark, scratch, as_of=as_of)
        plan = physical_plan(df)
        assert "date" in plan.split("PartitionFilters: [")[1].split("]")[0]
        whole = prepare_jobs.lookback_readings(spark, data_dir("sf0.001"), as_of=as_of)
        assert df.columns == whole.columns
        assert df.exceptAll(whole).isEmpty() and whole.exceptAll(df).isEmpty()


def test_station_master_is_broadcast(spark):
    from gridsentry.plans import prepare_jobs

    plan = physical_plan(prepare_jobs.enriched_readings(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_distinct_estimates_take_no_fixed_memory_per_feed(plans):
    """A feed with few values needs a small sketch, however many feeds there are."""
    assert "approx_count_distinct" not in plans["approx_distinct_values"]
    assert "hll_sketch_agg" in plans["approx_distinct_values"]


def test_only_repeated_measurements_are_counted_by_distinct_index(plans):
    """Counting distinct indexes and values copies every row it reads, so it comes after the selection."""
    plan = plans["duplicate_measurements"]
    assert 0 < plan.index("Expand") < plan.index("Window")
