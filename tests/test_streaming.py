"""Streaming ingest and live reports: resume after a stop, replayed batches, totals."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logbeam.operators.parse import parse_access_logs
from logbeam.operators.traffic import with_prefix
from logbeam.streaming import reports


def land(spark, sf001, tmp_path, files=6):
    raw = spark.read.parquet(f"{sf001}/raw_log_lines.parquet")
    staged = str(tmp_path / "staged")
    raw.repartitionByRange(files, "log_file").write.parquet(staged)
    return raw, sorted(p for p in os.listdir(staged) if p.endswith(".parquet")), staged


def deliver(staged, names, landing):
    os.makedirs(landing, exist_ok=True)
    for name in names:
        os.link(os.path.join(staged, name), os.path.join(landing, name))


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_prefix_counts_stream_equals_batch(spark, sf001, tmp_path):
    raw, names, staged = land(spark, sf001, tmp_path)
    landing = str(tmp_path / "landing")
    path, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    deliver(staged, names[:3], landing)
    reports.start_prefix_second_counts(spark, landing, path, ckpt, max_files_per_trigger=2).awaitTermination()
    deliver(staged, names[3:], landing)
    reports.start_prefix_second_counts(spark, landing, path, ckpt, max_files_per_trigger=2).awaitTermination()
    got = reports.prefix_second_counts(spark, path)
    parsed = parse_access_logs(raw, on_malformed="drop").where(F.col("requesttimestamp").isNotNull())
    want = (
        with_prefix(parsed)
        .groupBy(F.col("requesttimestamp").alias("window_start"), "prefix", "operation")
        .agg(F.count(F.lit(1)).alias("request_count"), F.avg("turnaroundtime").alias("avg_turnaroundtime"))
    )
    assert rows(got.select(*want.columns)) == rows(want)


def test_replayed_batch_is_not_counted_twice(spark, sf001, tmp_path):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    path = str(tmp_path / "partials")
    sink = reports._partials_sink(path, reports.status_minute_partial)
    sink(logs, 0)
    sink(logs, 0)
    got = reports.status_minute_counts(spark, path)
    assert got.agg(F.sum("requests")).first()[0] == logs.where(F.col("requesttimestamp").isNotNull()).count()


def test_rollup_snapshots_keep_totals(spark, sf001, tmp_path):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    path = str(tmp_path / "partials")
    sink = reports._partials_sink(path, reports.status_minute_partial)
    halves = logs.randomSplit([0.5, 0.5], seed=3)
    sink(halves[0], 0)
    sink(halves[1], 1)
    before = rows(reports.status_minute_counts(spark, path))
    # the newest batch may still be in writing
    assert reports.rollup(spark, path, reports.STATUS_MINUTE) == 0
    assert reports.rollup(spark, path, reports.STATUS_MINUTE) == 0
    assert rows(reports.status_minute_counts(spark, path)) == before
    sink(logs, 2)
    after = reports.status_minute_counts(spark, path)
    assert after.agg(F.sum("requests")).first()[0] == 2 * logs.where(F.col("requesttimestamp").isNotNull()).count()
    assert reports.rollup(spark, path, reports.STATUS_MINUTE) == 1
    assert rows(reports.status_minute_counts(spark, path)) == rows(after)


def test_prefix_counts_from_delivered_text(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_log_lines.parquet")
    root = tmp_path / "delivered"
    for folder in [r.log_folder for r in raw.select("log_folder").distinct().collect()]:
        raw.where(F.col("log_folder") == folder).select("value").coalesce(1).write.text(str(root / folder))
    path, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    reports.start_prefix_second_counts(spark, str(root), path, ckpt, max_files_per_trigger=3, text=True).awaitTermination()
    got = reports.prefix_second_counts(spark, path)
    parsed = parse_access_logs(raw, on_malformed="drop").where(F.col("requesttimestamp").isNotNull())
    want = (
        with_prefix(parsed)
        .groupBy(F.col("requesttimestamp").alias("window_start"), "prefix", "operation")
        .agg(F.count(F.lit(1)).alias("request_count"), F.avg("turnaroundtime").alias("avg_turnaroundtime"))
    )
    assert rows(got.select(*want.columns)) == rows(want)


def test_rollup_during_a_batch_loses_nothing(spark, sf001, tmp_path):
    """Half of batch 1 is visible when the rollup runs; the other half follows."""
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet")
    path = str(tmp_path / "partials")
    parts = logs.randomSplit([0.4, 0.3, 0.3], seed=4)
    sink = reports._partials_sink(path, reports.status_minute_partial)
    sink(parts[0], 0)
    sink(parts[1], 1)
    reports.rollup(spark, path, reports.STATUS_MINUTE)
    reports.status_minute_partial(parts[2]).write.mode("append").parquet(f"{path}/batch_id=1")
    total = reports.status_minute_counts(spark, path).agg(F.sum("requests")).first()[0]
    assert total == logs.where(F.col("requesttimestamp").isNotNull()).count()
