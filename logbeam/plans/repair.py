"""Repair of a log table that earlier loads damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.operators.audit import compare_hours
from logbeam.plans.sinks import DEFAULT_MAX_RECORDS, overwrite_partitions, refuse_stream_output
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, PARTITION_COLUMNS
from logbeam.session import new_work_dir, use_utc


def repair_damaged_hours(
    spark: SparkSession, delivered: DataFrame, target: str, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Rebuild the hours of the dataset at ``target`` that lost or doubled records.

    ``delivered`` holds the typed rows of all delivered lines.  Each hour that the
    table holds (rows without a time count as one more) is compared with it, and
    only hours that differ are replaced, by all their delivered rows.  Sound hours
    keep their files, and hours that the table doesn't hold are not added.

    Returns the repaired hours with their counts before the repair, as
    :func:`logbeam.operators.audit.compare_hours` gives them.  The list is written
    before anything is replaced; a repair that was stopped can simply be repeated,
    and repeating a finished one rewrites nothing.
    """
    use_utc(spark)
    refuse_stream_output(spark, target)
    stored = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(target)
    path = new_work_dir(spark, "damaged-hours")
    compare_hours(delivered, stored).where("stored > 0 and (missing > 0 or surplus > 0)").write.parquet(path)
    damaged = spark.read.parquet(path)
    # one row per hour of the table at most, so this list stays small
    hours = damaged.select(*PARTITION_COLUMNS, "delivered").collect()
    if any(hour.delivered for hour in hours):
        rows, lost = delivered.select(*ACCESS_LOG_COLUMNS).alias("rows"), damaged.alias("lost")
        same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"lost.{c}")) for c in PARTITION_COLUMNS]
        overwrite_partitions(rows.join(lost, same[0] & same[1], "left_semi"), target, max_records)
    for hour in hours:
        if not hour.delivered:
            _empty_hour(spark, target, hour)
    return damaged


def _empty_hour(spark: SparkSession, target: str, hour) -> None:
    """Replace an hour's files by one without rows: dynamic overwrite leaves such hours alone."""
    names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if hour[c] is None else hour[c]}" for c in PARTITION_COLUMNS]
    none = spark.createDataFrame([], ACCESS_LOG_SCHEMA).drop(*PARTITION_COLUMNS)
    none.write.mode("overwrite").parquet("/".join([target.rstrip("/"), *names]))
