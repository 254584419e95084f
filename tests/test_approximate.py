"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from builders import log_rows
from logbeam.functions import keys as K
from logbeam.operators import reports


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_keys_bounds(spark, tables):
    from conftest import data_root

    logs = spark.read.parquet(f"{data_root()}/{tables}/access_logs.parquet")
    got = {(r.prefix, r.requestdate): r for r in reports.approx_distinct_keys_by_prefix_day(logs).collect()}
    from pyspark.sql import functions as F

    exact = (
        logs.groupBy(K.prefix(F.col("key")).alias("prefix"), "requestdate")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.prefix, r.requestdate)]
        assert g.requests == r.n
        if r.d <= 10:
            assert g.approx_keys == r.d
        assert abs(g.approx_keys - r.d) <= 0.1 * r.d


def test_approx_distinct_keys_large_group(spark):
    rows = [{"ts": "2026-11-02 01:00:00", "key": f"p/k{i % 20000}"} for i in range(30000)]
    r = reports.approx_distinct_keys_by_prefix_day(log_rows(spark, rows)).first()
    assert abs(r.approx_keys - 20000) <= 2000


def test_latency_percentile_ranks(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    got = {(r.prefix, r.operation): r for r in reports.latency_percentiles_by_prefix(logs).collect()}
    pdf = logs.select("key", "operation", "totaltime", "turnaroundtime").toPandas()
    pdf["prefix"] = pdf["key"].str.extract(r"^(.*/)", expand=False).fillna("")
    for (prefix, op), g in pdf.groupby(["prefix", "operation"], dropna=False):
        r = got[(prefix, op)]
        assert r.requests == len(g)
        for col, name in (("totaltime", "total"), ("turnaroundtime", "turnaround")):
            values = np.sort(g[col].dropna().to_numpy())
            for q in (50, 95, 99):
                v = getattr(r, f"{name}_p{q}")
                if len(values) == 0:
                    assert v is None
                    continue
                n = len(values)
                ranks = np.nonzero(values == v)[0] + 1
                target = q / 100 * n
                assert len(ranks) and np.min(np.abs(ranks - target)) <= max(0.01 * n, 1), (prefix, op, col, q)
