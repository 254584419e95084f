"""Typed rows rendered back to log lines parse to the same rows; plan checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from logbeam.operators.filters import on_dates
from logbeam.operators.parse import parse_access_logs
from logbeam.operators.traffic import prefix_second_stats
from logbeam.schema import ACCESS_LOG_COLUMNS, METRIC_FIELDS, PARTITION_COLUMNS, RAW_FIELDS


def render(logs):
    """One log line per typed row: fields joined by spaces, time in brackets, NULL metrics as '-'."""
    parts = []
    for name in RAW_FIELDS:
        col = F.col(name)
        if name in METRIC_FIELDS:
            col = F.coalesce(col.cast("string"), F.lit("-"))
        if name == "requestdatetime":
            col = F.concat(F.lit("["), col, F.lit("]"))
        parts.append(col)
    return logs.select(F.concat_ws(" ", *parts).alias("value"), *ACCESS_LOG_COLUMNS)


def as_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_rendered_rows_parse_back(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_logs.parquet").where(F.col("bucketowner") != "")
    rendered = render(logs)
    parsed = parse_access_logs(rendered.select("value"))
    assert parsed.where("malformed").count() == 0
    assert as_rows(parsed.select(*ACCESS_LOG_COLUMNS)) == as_rows(logs.select(*ACCESS_LOG_COLUMNS))


def test_flagship_counts_sum_to_rows(spark, odd):
    logs = spark.read.parquet(f"{odd}/access_logs.parquet")
    total = prefix_second_stats(logs).agg(F.sum("request_count")).first()[0]
    assert total == logs.count()


def test_date_filter_prunes_partition_folders(spark, sf0001, tmp_path):
    path = str(tmp_path / "by_hour")
    logs = spark.read.parquet(f"{sf0001}/access_logs.parquet").select(*ACCESS_LOG_COLUMNS)
    logs.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    df = on_dates(spark.read.parquet(path), ["2026-10-30"]).select("key")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(requestdate" in plan and "2026-10-30" in plan
    assert "ReadSchema: struct<key:string>" in plan
    assert df.count() == logs.where(F.col("requestdate") == "2026-10-30").count()
