"""Heavy hitters, sessions and anomalies against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from builders import log_rows
from logbeam.operators import reports, sessions, sketches


def check_heavy_hitters(logs, support=0.01, error=0.005):
    pdf = logs.select("bucket", "key").toPandas()
    n = pdf.groupby("bucket").size().to_dict()
    exact = Counter(zip(pdf.bucket, pdf.key))
    got = {(r.bucket, r.key): r.est_requests for r in sketches.frequent_keys_approx(logs, support, error).collect()}
    for (bucket, key), count in exact.items():
        share = count / n[bucket]
        if share >= support:
            assert (bucket, key) in got
        if share < support - error:
            assert (bucket, key) not in got
    for (bucket, key), est in got.items():
        true = exact[(bucket, key)]
        assert est <= true and true - est <= error * n[bucket]


def test_heavy_hitters_on_a_skewed_bucket(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        bucket = "hot" if i % 3 else "cold"
        r = rng.random()
        key = "hot/key" if r < 0.3 else ("warm/key" if r < 0.32 else f"k{rng.randrange(3000)}")
        rows.append({"bucket": bucket, "key": key})
    logs = log_rows(spark, rows).repartition(7)
    check_heavy_hitters(logs)
    check_heavy_hitters(logs, support=0.05, error=0.02)


def test_heavy_hitters_on_the_log_table(spark, sf001):
    check_heavy_hitters(spark.read.parquet(f"{sf001}/access_logs.parquet"))


def brute_sessions(pdf, gap=dt.timedelta(minutes=30)):
    out = set()
    for ip, g in pdf.dropna(subset=["requesttimestamp"]).groupby("remoteip"):
        g = g.sort_values("requesttimestamp")
        cur = None
        for row in g.itertuples():
            t = row.requesttimestamp
            if cur is None or t - cur["end"] > gap:
                if cur:
                    out.add(freeze(ip, cur))
                cur = {"start": t, "end": t, "n": 0, "keys": set(), "bytes": None}
            cur["end"] = t
            cur["n"] += 1
            cur["keys"].add(row.key)
            if row.bytessent == row.bytessent and row.bytessent is not None:
                cur["bytes"] = (cur["bytes"] or 0) + int(row.bytessent)
        out.add(freeze(ip, cur))
    return out


def freeze(ip, s):
    return (ip, s["start"].to_pydatetime(), s["end"].to_pydatetime(), s["n"], len(s["keys"]), s["bytes"])


def spark_sessions(df):
    return {
        (r.remoteip, r.session_start, r.session_end, r.requests, r.distinct_keys, r.bytes_sent)
        for r in df.collect()
    }


def test_sessions_gap_is_inclusive(spark):
    t0 = dt.datetime(2026, 11, 2, 10, 0, 0)
    rows = [
        {"ts": t0, "remoteip": "a", "key": "x", "bytessent": 1},
        {"ts": t0 + dt.timedelta(minutes=30), "remoteip": "a", "key": "y"},
        {"ts": t0 + dt.timedelta(minutes=60, seconds=1), "remoteip": "a", "key": "y", "bytessent": 4},
        {"ts": t0 + dt.timedelta(seconds=59), "remoteip": "b", "key": "x"},
        {"remoteip": "a"},
    ]
    got = spark_sessions(sessions.client_sessions(log_rows(spark, rows)))
    assert got == {
        ("a", t0, t0 + dt.timedelta(minutes=30), 2, 2, 1),
        ("a", t0 + dt.timedelta(minutes=60, seconds=1), t0 + dt.timedelta(minutes=60, seconds=1), 1, 1, 4),
        ("b", t0 + dt.timedelta(seconds=59), t0 + dt.timedelta(seconds=59), 1, 1, None),
    }


def test_sessions_match_brute_force(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    pdf = logs.select("remoteip", "requesttimestamp", "key", "bytessent").toPandas()
    assert spark_sessions(sessions.client_sessions(logs)) == brute_sessions(pdf)


def test_anomalies_include_quiet_hours(spark):
    start = dt.datetime(2026, 11, 2, 0)
    counts = [100, 102, 98, 101, 99, 100, 103, 97, 100, 0]
    rows = []
    for h, c in enumerate(counts):
        rows += [{"ts": start + dt.timedelta(hours=h, seconds=i % 60), "key": "p/x"} for i in range(c)]
    rows += [{"ts": start + dt.timedelta(hours=2), "key": "q/x"}]
    end = start + dt.timedelta(hours=len(counts) - 1)
    got = {(r.prefix, r.hour_start, r.requests): r for r in reports.traffic_anomalies(log_rows(spark, rows), start, end).collect()}
    arr = np.array(counts, dtype=float)
    med = np.median(arr)
    mad = np.median(np.abs(arr - med))
    want = {
        ("p/", start + dt.timedelta(hours=h), c)
        for h, c in enumerate(counts)
        if abs((c - med) / (1.4826 * mad)) > 5
    }
    assert set(got) == want and len(want) == 1
    r = got[("p/", end, 0)]
    assert r.median == med and r.mad == mad


def test_anomaly_window_defaults_to_the_data(spark):
    start = dt.datetime(2026, 11, 2, 0)
    counts = [100, 102, 98, 101, 99, 100, 103, 97, 100, 0, 100]
    rows = []
    for h, c in enumerate(counts):
        rows += [{"ts": start + dt.timedelta(hours=h, seconds=i % 60), "key": "p/x"} for i in range(c)]
    got = {(r.hour_start, r.requests) for r in reports.traffic_anomalies(log_rows(spark, rows)).collect()}
    assert got == {(start + dt.timedelta(hours=9), 0)}
    assert reports.traffic_anomalies(log_rows(spark, [{}])).count() == 0


def test_sessions_refuse_gaps_under_a_minute(spark):
    with pytest.raises(ValueError, match="at least a minute"):
        sessions.client_sessions(log_rows(spark, [{"remoteip": "10.0.0.1"}]), dt.timedelta(seconds=10))


def test_live_objects_are_those_seen_after_their_last_removal(spark):
    first = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc)

    def row(key, second, operation, size=None, status="200"):
        time = first + dt.timedelta(seconds=second)
        return {"bucket": "b", "key": key, "requesttimestamp": time, "operation": operation, "objectsize": size, "httpstatus": status}

    rows = [
        row("kept", 0, "REST.PUT.OBJECT", 5), row("kept", 9, "REST.GET.OBJECT"), row("kept", 9, "REST.DELETE.OBJECT", status="403"),
        row("gone", 0, "REST.PUT.OBJECT", 5), row("gone", 0, "REST.DELETE.OBJECT", status="204"),
        row("expired", 0, "REST.PUT.OBJECT", 5), row("expired", 1, "S3.EXPIRE.OBJECT", status="-"),
        row("again", 0, "REST.PUT.OBJECT", 5), row("again", 1, "REST.DELETE.OBJECT", status="204"), row("again", 2, "REST.HEAD.OBJECT"),
        row("-", 0, "REST.PUT.OBJECT", 5),
    ]
    found = reports.live_object_inventory(log_rows(spark, rows * 2)).collect()
    assert {r.key: (r.size_bytes, r.last_written is None, r.last_read is None) for r in found} == {
        "kept": (5, False, False),
        "again": (None, True, True),
    }
