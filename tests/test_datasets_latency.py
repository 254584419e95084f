"""Heavy folders, requests in flight, latency summaries, forecasts and refreshed reports."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from builders import log_rows, shuffled

from logbeam.operators import datasets, forecast, latency
from logbeam.plans import sinks, table_jobs
from logbeam.sources.tables import load_table


def heavy(keys: list[str]) -> dict[str, tuple[int, int]]:
    """(requests, all requests) of each heavy node of one bucket, by settling all nodes from the deepest."""
    own, every = Counter(keys), Counter()
    nodes = {""}
    for key in keys:
        parts = {"", key, *(key[: i + 1] for i, c in enumerate(key) if c == "/")}
        every.update(parts)
        nodes |= parts
    found = {}
    for node in sorted(nodes, key=len, reverse=True):
        if own[node] * 100 >= len(keys) or not node:
            found[node] = (own[node], every[node])
        else:
            own[node[: node.rfind("/", 0, len(node) - 1) + 1]] += own[node]
    return found


def test_heavy_folders_match_settling_all_nodes(spark, sf001):
    logs = load_table(spark, sf001, "access_logs")
    made_up = log_rows(spark, [{"bucket": "odd", "key": k} for k in ["a", "/", "//x", "a/", "a/b", "-", "", "é/ü/", "é/ü/", "a/b/"]])
    keys = defaultdict(list)
    for row in logs.unionByName(made_up).select("bucket", "key").collect():
        if row.key not in ("-", ""):
            keys[row.bucket].append(row.key)
    found = datasets.heavy_folders(logs.unionByName(made_up)).collect()
    assert {(r.bucket, r.node): (r.requests, r.all_requests) for r in found} == {
        (bucket, node): counts for bucket, held in keys.items() for node, counts in heavy(held).items()
    }
    for bucket, held in keys.items():
        assert sum(r.requests for r in found if r.bucket == bucket) == len(held)


def test_reads_count_for_one_hour(spark):
    read, write = {"operation": "REST.GET.OBJECT"}, {"operation": "REST.PUT.OBJECT", "key": "b/b/b/b/b/f"}
    times = {"10:59:59": 0, "11:00:00": 1, "11:59:00": 1, "12:00:00": 1, "12:00:01": 0}
    for time, writes in times.items():
        rows = [read | {"ts": "2026-11-02 11:00:00", "key": "a/a/a/a/a/f"}] * 2 + [write | {"ts": f"2026-11-02 {time}"}] * 2
        assert [r.writes for r in datasets.dataset_dependencies(log_rows(spark, rows)).collect()] == [1] * writes


def test_writes_are_counted_where_they_meet_the_reads(spark):
    reads = [{"ts": "2026-11-02 11:00:00", "key": f"a/a/a/a/{n}/f"} for n in range(30)]
    write = {"operation": "REST.PUT.OBJECT", "key": "b/b/b/b/b/f"}
    writes = [write | {"ts": "2026-11-02 11:10:00", "requestid": f"W{n}"} for n in range(200)]
    shared = [write | {"ts": f"2026-11-02 11:{m}:00", "requestid": "W0"} for m in (20, 30)]
    logs, found = log_rows(spark, reads + writes + shared), []
    rows, _ = shuffled(spark, lambda: found.extend(datasets.dataset_dependencies(logs).collect()))
    assert {(r.source_dataset, r.writes, r.share, r.requesters) for r in found} == {(f"a/a/a/a/{n}", 200, 1.0, 1) for n in range(30)}
    assert rows < 30 * 200  # pairs of a read dataset and a write


def test_requests_that_last_past_midnight_count(spark):
    rows = [{"ts": "2026-11-02 23:59:59", "totaltime": 1000}, {"ts": "2026-11-03 00:00:00", "totaltime": 0}]
    found = latency.requests_in_flight(log_rows(spark, [*rows, {"ts": "2026-11-03 00:00:01", "totaltime": 5}])).collect()
    assert {str(r.start_date): (r.requests, r.peak_in_flight, r.peak_at.second) for r in found} == {
        "2026-11-02": (1, 1, 59), "2026-11-03": (2, 2, 0),
    }


def test_summaries_answer_any_dates_within_one_percent(spark, tmp_path):
    rng = random.Random(1)
    days = ["2026-11-01", "2026-11-02", "2026-11-05"]
    rows = [{"ts": f"{days[i % 3]} 10:00:00", "totaltime": int(rng.lognormvariate(4, 2)), "turnaroundtime": None} for i in range(9000)]
    logs, path = log_rows(spark, rows), str(tmp_path / "summaries")
    latency.summarise_latency(logs, path)
    latency.summarise_latency(logs.where("requestdate = '2026-11-02'"), path)  # replaces that date alone
    weeks = {str(r.week_start): r.requests for r in latency.latency_from_summaries(spark, path).collect()}
    assert weeks == {"2026-10-26": 3000, "2026-11-02": 6000}
    for start, end in ((None, None), ("2026-11-02", None), (None, "2026-11-02")):
        held = sorted(r["totaltime"] for r in rows if (start or "") <= r["ts"][:10] < (end or "3"))
        (found,) = latency.latency_from_summaries(spark, path, start, end, period=None).collect()
        assert found.requests == len(held) and found.turnaround_p50 is None
        for label, share in latency.QUANTILES.items():
            value = found[f"total_{label}"]
            assert bisect.bisect_right(held, value) >= (share - 0.01) * len(held)
            assert bisect.bisect_left(held, value) <= (share + 0.01) * len(held)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_and_is_saved(spark, sf001, tmp_path, tables):
    logs, path = load_table(spark, sf001.replace("sf0.01", tables), "access_logs"), str(tmp_path / "model")
    forecast.train_traffic_model(logs, "2026-10-12", "2026-11-02", path)
    found = forecast.forecast_traffic(spark, path, "2026-11-02", "2026-11-09", logs).toPandas()
    assert len(found) == found["database"].nunique() * 168 and (found["forecast"] >= 0).all()
    assert (found["forecast"] - found["actual"]).abs().sum() < (found["baseline"] - found["actual"]).abs().sum()
    again = forecast.forecast_traffic(spark, path, "2026-11-09 05:00:00", "2026-11-09 06:00:00").toPandas()
    same_hour = found[found["hour_start"] == dt.datetime(2026, 11, 2, 5)]
    assert dict(zip(again["database"], again["forecast"], strict=True)) == dict(zip(same_hour["database"], same_hour["forecast"], strict=True))


def test_refresh_replaces_the_chosen_dates_of_both_reports(spark, tmp_path):
    path, names = str(tmp_path / "logs"), {"prefix_second_stats": "refreshed_seconds", "http_status_counts": "refreshed_statuses"}
    sinks.append_partitions(log_rows(spark, [{"ts": f"2026-11-0{d} 10:00:00"} for d in (2, 3, 5)] + [{}]), path)
    table_jobs.save_traffic_reports(spark.read.parquet(path), names)
    sinks.append_partitions(log_rows(spark, [{"ts": f"2026-11-0{d} 10:00:00"} for d in (2, 3, 4, 5)] + [{}]), path)
    grown = spark.read.parquet(path)
    for logs in (grown, grown, grown.where("requestdate != '2026-11-04'")):
        table_jobs.refresh_traffic_reports(logs, names, "2026-11-03", "2026-11-05")
        days = {"2026-11-02": 1, "2026-11-03": 2, "2026-11-04": 1, "2026-11-05": 1}
        if logs is not grown:
            del days["2026-11-04"]
        for name, count in zip(names.values(), ("request_count", "event_count"), strict=True):
            rows = spark.table(name).where("requestdate is not null").collect()
            assert {str(r.requestdate): r[count] for r in rows} == days
