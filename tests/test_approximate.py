"""Approximate results stay within their stated error bounds."""

from __future__ import annotations

import math

from data_folders import data_dir
from gridsentry.plans import profile_jobs


def test_approx_distinct_is_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r[0], r[1]): r for r in profile_jobs.approx_distinct_values(spark, folder).collect()}
    exact = {}
    from gridsentry.sources.tables import read_readings
    from gridsentry.functions.columns import round2
    from pyspark.sql import functions as F

    rows = read_readings(spark, folder).where(F.col("attribute_1").isNotNull())
    for r in rows.groupBy("substation_id", "source_tag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(round2("attribute_1")).alias("d")
    ).collect():
        exact[(r[0], r[1])] = (r["n"], r["d"])
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key]["n_values"] == n
        est = got[key]["approx_distinct"]
        assert abs(est - d) <= (1 if d < 20 else 0.05 * d), (key, est, d)
