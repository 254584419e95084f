"""Loads that must lose nothing: late lines, NULL metrics, new partitions, other time zones."""

from __future__ import annotations

import random
import datetime as dt

import pytest
from builders import log_rows, shuffled
from pyspark.sql import functions as F

from logbeam.operators import models, reports, sketches, tree
from logbeam.plans import ingest, sinks, table_jobs

#: A complete line made up for these tests; the time and the request id vary.
LINE = (
    "owner bucket-a [{time} +0000] 192.0.2.1 user/1 {request} REST.GET.OBJECT a/b/f.csv "
    '"GET /a/b/f.csv HTTP/1.1" 200 - 10 10 5 4 "-" "sdk/1.0" - host= SigV4 - AuthHeader e.example.com TLSv1.2'
)


@pytest.fixture()
def late_root(tmp_path):
    """Day folders 2 to 5 November; the last one also holds a line of the 2nd."""
    for day in range(2, 6):
        lines = [LINE.format(time=f"0{day}/Nov/2026:10:00:00", request=f"D{day}")]
        if day == 5:
            lines.append(LINE.format(time="02/Nov/2026:10:30:00", request="LATE"))
        folder = tmp_path / "raw" / f"26-11-0{day}"
        folder.mkdir(parents=True)
        (folder / "log").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "raw")


def test_a_line_three_days_late_survives_any_order_of_loads(spark, late_root, tmp_path):
    for n, days in enumerate([(2, 3, 4, 5, 2), (5, 2, 2), (2, 5, 2, 3)]):
        target = str(tmp_path / f"table{n}")
        for day in days:
            ingest.repack_by_request_date(spark, late_root, target, f"2026-11-0{day}", f"2026-11-0{day}")
        found = {r.requestid for r in spark.read.parquet(target).collect()}
        assert found == {"LATE", *(f"D{d}" for d in days)}


def test_merge_tells_missing_metrics_apart(spark, tmp_path):
    one = {"ts": "2026-11-02 10:00:00", "bytessent": 5, "objectsize": None}
    other = {"ts": "2026-11-02 10:00:00", "bytessent": None, "objectsize": 5}
    target = str(tmp_path / "t")
    sinks.append_partitions(log_rows(spark, [one]), target)
    ingest.merge_new_records(log_rows(spark, [one, other, other]), target)
    assert sorted(str(r.bytessent) for r in spark.read.parquet(target).collect()) == ["5", "None"]


def test_rate_view_follows_partitioned_files(spark, tmp_path):
    folder = str(tmp_path / "tables")
    path = f"{folder}/access_logs.parquet"
    sinks.append_partitions(log_rows(spark, [{"ts": "2026-11-02 10:00:00"}, {}]), path)
    assert table_jobs.prefix_request_rate(spark, folder, view="rate_of_parts").count() > 0
    before = table_jobs.prefix_request_rate(spark, folder, view="rate_of_parts").count()
    sinks.append_partitions(log_rows(spark, [{"ts": "2026-11-03 11:00:00"}]), path)
    assert table_jobs.prefix_request_rate(spark, folder, view="rate_of_parts").count() == before + 1


def test_batch_writers_refuse_stream_output(spark, tmp_path):
    path = tmp_path / "streamed"
    (path / "_spark_metadata").mkdir(parents=True)
    (path / "_spark_metadata" / "0").write_text("v1\n")
    rows = log_rows(spark, [{"ts": "2026-11-02 10:00:00"}])
    for write in (sinks.append_partitions, sinks.overwrite_partitions):
        with pytest.raises(ValueError, match="stream"):
            write(rows, str(path))


def test_days_and_default_hours_do_not_depend_on_the_session_zone(spark, tmp_path):
    spike = [{"ts": dt.datetime(2026, 11, 2, h), "key": "p/f"} for h in range(20) for _ in range(1 + h % 2)]
    spike += [{"ts": dt.datetime(2026, 11, 2, 20), "key": "p/f"}] * 60
    logs = log_rows(spark, [{**r, "requestdatetime": f"02/Nov/2026:{r['ts'].hour:02}:00:00 +0000"} for r in spike])
    stored = str(tmp_path / "logs")
    logs.write.parquet(stored)
    found = []
    for zone in ("UTC", "Australia/Brisbane"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            dest = str(tmp_path / zone.replace("/", "-"))
            sinks.compact_logs(spark.read.parquet(stored), dest)
            days = {r[0] for r in spark.read.parquet(dest).select("requestday").distinct().collect()}
            odd = reports.traffic_anomalies(spark.read.parquet(stored)).select(F.unix_timestamp("hour_start"), "requests")
            found.append((days, sorted(map(tuple, odd.collect()))))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
    assert found[0][0] == {2} and len(found[0][1]) == 1


def test_root_distance_fails_rather_than_stopping_early(spark):
    edges = tree.key_path_edges(log_rows(spark, [{"key": "a/b/c/d/e"}, {"key": "d/f"}]))
    assert tree.node_root_distance(edges).count() > 0
    with pytest.raises(RuntimeError):
        tree.node_root_distance(edges, max_rounds=1)


def test_model_takes_any_number_of_categories(spark):
    rows = [
        {"ts": dt.datetime(2026, 11, 1 + i // 300, 5), "useragent": f'"agent{i % 200}/1.0"', "turnaroundtime": 10 + 40 * (i % 2)}
        for i in range(1200)
    ]
    report = models.turnaround_time_model(log_rows(spark, rows), "2026-11-04").first()
    assert report.rmse < report.baseline_rmse


def test_one_day_of_a_saved_report_is_renewed_alone(spark, tmp_path):
    folder = str(tmp_path / "tables")
    path = f"{folder}/access_logs.parquet"
    hours = [{"ts": "2026-11-02 10:00:00"}, {"ts": "2026-11-03 10:00:00"}]
    sinks.append_partitions(log_rows(spark, hours), path)
    jobs = {table_jobs.prefix_second_stats: "request_count", table_jobs.http_status_counts: "event_count"}
    for job in jobs:
        job(spark, folder, table=f"{job.__name__}_by_day")
    sinks.append_partitions(log_rows(spark, hours), path)
    for job, count in jobs.items():
        renewed = job(spark, folder, table=f"{job.__name__}_by_day", date="2026-11-03")
        assert {str(r.requestdate): r[count] for r in renewed.collect()} == {"2026-11-02": 1, "2026-11-03": 2}
        assert job(spark, folder, table=f"{job.__name__}_by_day", date="2026-11-04").count() == 2



def test_verification_reads_what_the_load_wrote(spark, late_root, tmp_path):
    rules = spark.createDataFrame(
        [(1, "gate", "Error", "requesttimestamp", None)],
        "rule_id int, check_name string, check_level string, column_name string, missing_values array<string>",
    )
    target = str(tmp_path / "t")
    sinks.append_partitions(log_rows(spark, [{}]), target)
    result = ingest.load_and_verify(spark, late_root, target, "2026-11-02", "2026-11-04", rules).first()
    assert result.completeness == 1.0  # the untimed row was there before


def test_heavy_hitters_scan_the_logs_once(spark, tmp_path):
    path = str(tmp_path / "logs")
    log_rows(spark, [{"bucket": "b", "key": "k"}] * 3).write.parquet(path)
    found = sketches.frequent_keys_approx(spark.read.parquet(path))
    assert [tuple(r) for r in found.collect()] == [("b", "k", 3)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_merging_sends_only_digests_of_stored_records(spark, tmp_path):
    target, texts = str(tmp_path / "logs"), [random.Random(n).randbytes(1000).hex() for n in range(1000)]
    stored = [{"ts": "2026-11-02 10:00:00", "request": text} for text in texts]
    sinks.append_partitions(log_rows(spark, stored), target)
    source = log_rows(spark, [stored[0], stored[1] | {"requestid": "R2"}])
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for hours that are too many to be sent to all tasks
    try:
        _, size = shuffled(spark, lambda: ingest.merge_new_records(source, target))
    finally:
        spark.conf.set(key, previous)
    assert spark.read.parquet(target).count() == 1001
    assert size < 0.5 * sum(map(len, texts))
