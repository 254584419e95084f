"""Sessions of client activity: bursts of requests separated by idle gaps.

A session of one client address is a maximal run of its requests in which
each request follows the previous one by at most ``gap``.  Rows are first
folded into one row per (address, minute, key): inside one minute no gap
can reach 30 minutes, so session breaks can be found from per-minute first
and last times alone.  The ordering window then runs over at most one row
per active minute of an address, which keeps a very busy address from
putting its raw rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_FOLD_SCHEMA = (
    "remoteip string, minute timestamp, key string, requests long, "
    "bytes_sent long, bytes_rows long, first_time timestamp, last_time timestamp"
)


def fold_minutes(logs: DataFrame) -> DataFrame:
    """Per (remoteip, minute, key): requests, bytes, and first and last request time."""
    return (
        logs.where(F.col("requesttimestamp").isNotNull())
        .groupBy(
            "remoteip",
            F.date_trunc("minute", "requesttimestamp").alias("minute"),
            "key",
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytessent").alias("bytes_sent"),
            F.count("bytessent").alias("bytes_rows"),
            F.min("requesttimestamp").alias("first_time"),
            F.max("requesttimestamp").alias("last_time"),
        )
    )


def sessions_from_folds(folds: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions from (possibly repeated) minute folds of :func:`fold_minutes`.

    Folds of the same (remoteip, minute, key) are combined first, so
    partial folds written by successive stream batches add up.  Requests
    within a minute can't be told apart any more, so ``gap`` is a minute or more.
    """
    if gap < dt.timedelta(minutes=1):
        raise ValueError(f"the gap between sessions must be at least a minute, not {gap}")
    combined = folds.groupBy("remoteip", "minute", "key").agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_rows").alias("bytes_rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    minutes = combined.groupBy("remoteip", "minute").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    by_ip = Window.partitionBy("remoteip").orderBy("minute")
    seconds = int(gap.total_seconds())
    prev_last = F.lag("last_time").over(by_ip)
    starts = F.when(
        prev_last.isNull()
        | (F.unix_micros("first_time") - F.unix_micros(prev_last) > F.lit(seconds * 1_000_000)),
        1,
    ).otherwise(0)
    numbered = minutes.withColumn("_start", starts).withColumn(
        "session_no", F.sum("_start").over(by_ip.rowsBetween(Window.unboundedPreceding, 0))
    )
    tagged = combined.join(numbered.select("remoteip", "minute", "session_no"), ["remoteip", "minute"])
    return tagged.groupBy("remoteip", "session_no").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.count_distinct("key").alias("distinct_keys"),
        F.when(F.sum("bytes_rows") > 0, F.sum("bytes_sent")).alias("bytes_sent"),
    ).drop("session_no")


def client_sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions per client address over a whole table (batch form)."""
    return sessions_from_folds(fold_minutes(logs), gap)
