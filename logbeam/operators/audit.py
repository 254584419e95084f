"""Load audits: gaps, partition volumes, repeated deliveries and late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions import lines
from logbeam.operators.parse import request_time
from logbeam.schema import ACCESS_LOG_COLUMNS, PARTITION_COLUMNS
from logbeam.sources.raw import folder_date


def missing_hours(logs: DataFrame) -> DataFrame:
    """UTC hours between the first and last request with no request at all.

    The hour range is generated from the two bounds (its size depends on
    the time span, not on the data volume) and anti-joined with the hours
    that occur, which are deduplicated before the shuffle.
    """
    hours = logs.where(F.col("requesttimestamp").isNotNull()).select(
        F.date_trunc("hour", "requesttimestamp").alias("hour_start")
    )
    present = hours.distinct()
    span = hours.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    every = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return every.join(present, "hour_start", "left_anti")


def partition_volume(logs: DataFrame) -> DataFrame:
    """Rows, distinct keys and bytes sent per (requestdate, requesthour), NULL pair included."""
    return logs.groupBy("requestdate", "requesthour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("key").alias("distinct_keys"),
        F.sum("bytessent").alias("bytes_sent"),
    )


def row_digest(columns) -> Column:
    """SHA-256 of a row's values, NULL-aware and unambiguous.

    Each value is written as ``<length>:<text>`` and NULL as ``N``, so no
    two different rows encode alike before hashing.
    """
    parts = [
        F.coalesce(
            F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")),
            F.lit("N"),
        )
        for c in columns
    ]
    return F.sha2(F.concat(*parts), 256)


def compare_hours(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Multiset difference of two log tables, summed per (requestdate, requesthour), NULL pair included.

    ``delivered`` and ``stored`` count rows; ``missing`` adds up how many more
    copies of a record were delivered than stored, ``surplus`` the reverse.
    An hour can have both, and always delivered - missing = stored - surplus.

    Records are equal if all 30 columns are, NULL equal to NULL.  They are
    compared through a digest, and copies are counted before the shuffle, so
    a record that makes up much of an hour stays cheap.
    """

    def counted(logs: DataFrame, delivered: int) -> DataFrame:
        here, there = F.lit(delivered).alias("delivered"), F.lit(1 - delivered).alias("stored")
        return logs.select(*PARTITION_COLUMNS, row_digest(ACCESS_LOG_COLUMNS).alias("_row"), here, there)

    copies = (
        counted(delivered, 1)
        .unionByName(counted(stored, 0))
        .groupBy(*PARTITION_COLUMNS, "_row")
        .agg(F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"))
    )
    more = F.col("delivered") - F.col("stored")
    return copies.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("delivered").alias("delivered"),
        F.sum("stored").alias("stored"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus"),
    )


def duplicate_deliveries(logs: DataFrame) -> DataFrame:
    """Per request date: rows, distinct rows, extra copies and records seen more than once.

    Rows are compared over all 30 columns, NULL equal to NULL, through a
    SHA-256 digest of the row, so the shuffle carries a 32-byte key per
    row instead of the whole row.  Copies are counted per distinct row
    first (a partial aggregate per partition), so a record delivered many
    times shuffles once per partition.
    """
    copies = logs.groupBy("requestdate", row_digest(ACCESS_LOG_COLUMNS).alias("_row")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        copies.groupBy("requestdate")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_records"),
        )
        .select(
            "requestdate",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            "repeated_records",
        )
    )


def late_line_audit(raw: DataFrame) -> DataFrame:
    """Per raw day folder, how many valid lines belong to another UTC date.

    ``lines`` counts all lines, ``matched`` the valid ones, ``no_time``
    valid lines without a real time, and ``earlier`` / ``later`` valid
    lines dated before / after the folder's date.  A day-by-day overwrite
    of a date that has ``later`` lines in an earlier folder would lose them.
    """
    tokenized = raw.select(
        "log_folder",
        F.explode(F.array(lines.tokenize(F.col("value")))).alias("_tokens"),
    )
    valid = lines.is_valid_line(F.col("_tokens"))
    when = request_time(lines.unbracket(lines.token(F.col("_tokens"), 3)))
    day = F.to_date(when)
    folder_day = folder_date(F.col("log_folder"))
    staged = tokenized.select(
        "log_folder",
        folder_day.alias("folder_date"),
        valid.alias("valid"),
        day.alias("day"),
        when.isNull().alias("untimed"),
    )
    return staged.groupBy("log_folder", "folder_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("matched"),
        F.count_if(F.col("valid") & F.col("untimed")).alias("no_time"),
        F.count_if(F.col("valid") & (F.col("day") < F.col("folder_date"))).alias("earlier"),
        F.count_if(F.col("valid") & (F.col("day") > F.col("folder_date"))).alias("later"),
    )


def delivery_file_health(raw: DataFrame) -> DataFrame:
    """Per delivered log file: lines, valid lines, request-time span and delivery delay.

    Files are named ``yyyy-MM-dd-HH-mm-ss-<id>`` by their delivery time (UTC).
    ``delay_seconds`` is how long after the file's last request it was
    delivered; a large delay marks late deliveries, and a low valid share
    marks damaged files.
    """
    tokenized = raw.select(
        "log_folder",
        "log_file",
        F.explode(F.array(lines.tokenize(F.col("value")))).alias("_tokens"),
    )
    valid = lines.is_valid_line(F.col("_tokens"))
    when = F.when(valid, request_time(lines.unbracket(lines.token(F.col("_tokens"), 3))))
    delivered = F.try_to_timestamp(F.substring("log_file", 1, 19), F.lit("yyyy-MM-dd-HH-mm-ss"))
    return (
        tokenized.select("log_folder", "log_file", valid.alias("valid"), when.alias("t"))
        .groupBy("log_folder", "log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("valid").alias("valid_lines"),
            F.min("t").alias("first_request"),
            F.max("t").alias("last_request"),
        )
        .withColumn("delivered_at", delivered)
        .withColumn("valid_share", F.col("valid_lines") / F.col("lines"))
        .withColumn(
            "delay_seconds",
            F.unix_timestamp("delivered_at") - F.unix_timestamp("last_request"),
        )
    )
