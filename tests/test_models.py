"""Models: SOS against a direct computation, the latency model's error, clusters."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logbeam.operators import models


def direct_sos(x, perplexity):
    """Outlier probabilities of SOS over individual points, straight from the definition."""
    n = len(x)
    d2 = (x[:, None] - x[None, :]) ** 2
    h = min(perplexity, n - 1)
    b = np.zeros((n, n))
    for i in range(n):
        mask = np.arange(n) != i
        lo, hi, beta = 0.0, math.inf, 1.0
        for _ in range(100):
            a = np.exp(-d2[i, mask] * beta)
            p = a / a.sum()
            ent = -(p[p > 0] * np.log(p[p > 0])).sum()
            if ent > math.log(h):
                lo = beta
                beta = beta * 2 if math.isinf(hi) else (lo + hi) / 2
            else:
                hi = beta
                beta = (lo + hi) / 2
        a = np.exp(-d2[i, mask] * beta)
        b[i, mask] = a / a.sum()
    return np.prod(1 - b, axis=0)


def test_sos_by_multiplicity_equals_direct():
    rng = np.random.default_rng(5)
    levels = np.concatenate([rng.integers(0, 6, 40), [25, 25, 40]]).astype(float) * 0.05
    values, counts = np.unique(levels, return_counts=True)
    per_value = models._sos_probabilities(values, counts.astype(float), 10.0)
    direct = direct_sos(levels, 10.0)
    lookup = dict(zip(values, per_value))
    np.testing.assert_allclose([lookup[v] for v in levels], direct, rtol=1e-6, atol=1e-9)
    assert lookup[40 * 0.05] == max(per_value)
    assert lookup[40 * 0.05] > 0.5 > max(lookup[v] for v in values[values < 0.5])


def test_outlier_scores_cover_every_timed_request(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    scored = models.outlier_scores(logs)
    assert scored.count() == logs.where("turnaroundtime IS NOT NULL").count()
    probs = [r.outlier_probability for r in scored.select("outlier_probability").collect()]
    assert all(p is None or 0.0 <= p <= 1.0 for p in probs)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_turnaround_model_beats_the_mean(spark, tables, tmp_path):
    from conftest import data_root

    logs = spark.read.parquet(f"{data_root()}/{tables}/access_logs.parquet")
    r = models.turnaround_time_model(logs, "2026-11-02", str(tmp_path / "m"), str(tmp_path / "p")).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.rmse < r.baseline_rmse
    assert spark.read.parquet(str(tmp_path / "p")).count() == r.test_rows


def test_traffic_clusters_assign_every_database(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    out = models.traffic_clusters(logs, k=3).collect()
    expected = (
        logs.where("requesthour IS NOT NULL")
        .selectExpr("get(split(key, '/'), 2) AS d")
        .where("d IS NOT NULL")
        .distinct()
        .count()
    )
    assert len(out) == expected
    for r in out:
        assert 0 <= r.cluster < 3 and r.hourly_share[r.peak_hour] == max(r.hourly_share)
        assert sum(r.hourly_share) == pytest.approx(1.0)
