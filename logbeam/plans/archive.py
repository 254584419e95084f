"""Moving old dates out of the hourly log table into a daily archive.

Archived rows carry the file and the row number that they had in the log table.  A move
that was stopped half way can so be repeated: rows that the archive holds already are
not added again, and the log table gives up a date only once all its rows are archived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.plans.sinks import DEFAULT_MAX_RECORDS
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, PARTITION_COLUMNS
from logbeam.session import use_utc

DAY_COLUMNS = ["requestyear", "requestmonth", "requestday"]
ORIGIN = ["source_file", "source_row"]
ARCHIVE_SCHEMA = T.StructType(
    [
        *ACCESS_LOG_SCHEMA.fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        *[T.StructField(name, T.IntegerType()) for name in DAY_COLUMNS],
    ]
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    except AnalysisException:  # nothing was archived yet
        return spark.createDataFrame([], ARCHIVE_SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived log rows with their year, month and day."""
    return _stored(spark, path).select(*ACCESS_LOG_COLUMNS, *DAY_COLUMNS)


def archive_old_dates(
    spark: SparkSession, table: str, path: str, cutoff: str, max_records: int = DEFAULT_MAX_RECORDS
) -> list[dt.date]:
    """Move all rows dated before ``cutoff`` from a log table in the catalog to the archive at ``path``.

    Records that arrive late for an archived date are moved by the next run.  Rows
    without a date and newer dates stay untouched.  No load may write to the moved
    dates meanwhile.  Returns the dates moved; a run that finds none changes nothing.
    """
    use_utc(spark)
    old = spark.table(table).where(F.col("requestdate") < F.lit(cutoff).cast("date"))
    # one entry per day of the log at most
    dates = sorted(row[0] for row in old.select("requestdate").distinct().collect())
    if not dates:
        return dates
    rows = old.select(
        *ACCESS_LOG_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
        F.year("requestdate").alias("requestyear"),
        F.month("requestdate").alias("requestmonth"),
        F.dayofmonth("requestdate").alias("requestday"),
    )
    same_days = F.make_date(*DAY_COLUMNS).isin(dates)
    files = old.select(F.col("_metadata.file_path").alias("source_file")).distinct()
    held = _stored(spark, path).where(same_days).select(*ORIGIN).join(files, "source_file", "left_semi")
    # only a run that was stopped half way leaves rows in both places
    if not held.isEmpty():
        rows = rows.join(held, ORIGIN, "left_anti")
    (
        rows.select(*ARCHIVE_SCHEMA.names)
        .hint("rebalance", *DAY_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*DAY_COLUMNS)
        .parquet(path)
    )
    _empty_dates(spark, table, dates)
    return dates


def _empty_dates(spark: SparkSession, table: str, dates: list[dt.date]) -> None:
    """Replace all hours of the dates by nothing."""
    data = [c for c in spark.table(table).columns if c not in PARTITION_COLUMNS]
    none = spark.table(table).select(*data, "requesthour").schema
    # only a static overwrite replaces hours that get no rows
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        for day in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (requestdate = DATE'{day}', requesthour) SELECT * FROM {{rows}}",
                rows=spark.createDataFrame([], none),
            )
    finally:
        spark.conf.set(key, previous)
