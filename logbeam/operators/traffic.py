"""Traffic, latency and status reports over the typed access-log table.

All reports are ordinary grouped aggregates: Spark computes partial
aggregates before the shuffle, so a hot prefix or client is combined on the
map side and no single group has to travel to one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions import keys as K
from logbeam.operators.filters import on_dates


def with_prefix(logs: DataFrame) -> DataFrame:
    """Add ``prefix``: the key up to and including its last '/'."""
    return logs.withColumn("prefix", K.prefix(F.col("key")))


def prefix_second_stats(logs: DataFrame) -> DataFrame:
    """Requests and mean store processing time per prefix, operation, client and second.

    Groups are (requestdate, requesthour, prefix, operation, useragent,
    minute, seconds) of the UTC request time; NULLs form their own groups, so
    blank rows from unmatched lines make one group.  ``request_count``
    counts rows, repeats included, and sums to the input row count.
    """
    ts = F.col("requesttimestamp")
    return (
        logs.select(
            "requestdate",
            "requesthour",
            K.prefix(F.col("key")).alias("prefix"),
            "operation",
            "useragent",
            F.minute(ts).alias("minute"),
            F.second(ts).alias("seconds"),
            "turnaroundtime",
        )
        .groupBy("requestdate", "requesthour", "prefix", "operation", "useragent", "minute", "seconds")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg("turnaroundtime").alias("avg_turnaroundtime"),
        )
    )


def prefix_request_rate(logs: DataFrame, per_day: bool = True) -> DataFrame:
    """Requests per prefix and operation in each clock second, with mean bytes sent.

    With ``per_day`` (the default) the same clock second on two dates gives
    two rows; ``per_day=False`` merges dates and leaves ``requestdate`` out.
    """
    ts = F.col("requesttimestamp")
    keys = ["requesthour", "prefix", "operation", "requestminute", "requestsecond"]
    if per_day:
        keys = ["requestdate", *keys]
    return (
        logs.select(
            "requestdate",
            "requesthour",
            K.prefix(F.col("key")).alias("prefix"),
            "operation",
            F.minute(ts).alias("requestminute"),
            F.second(ts).alias("requestsecond"),
            "bytessent",
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("num_simultaneous_requests"),
            F.avg("bytessent").alias("avg_bytessent"),
        )
    )


# The per-second rate report as Spark SQL over a catalog table, for
# publishing as a view that always reflects the table's current contents.
PREFIX_REQUEST_RATE_VIEW_SQL = """
SELECT requestdate,
       requesthour,
       substr(key, 1, length(key) - length(substring_index(key, '/', -1))) AS prefix,
       operation,
       minute(requesttimestamp) AS requestminute,
       second(requesttimestamp) AS requestsecond,
       count(1) AS num_simultaneous_requests,
       avg(bytessent) AS avg_bytessent
FROM {table}
GROUP BY requestdate, requesthour,
         substr(key, 1, length(key) - length(substring_index(key, '/', -1))),
         operation, minute(requesttimestamp), second(requesttimestamp)
"""

# The same with the dates merged.
MERGED_DAYS_RATE_VIEW_SQL = """
SELECT requesthour,
       substr(key, 1, length(key) - length(substring_index(key, '/', -1))) AS prefix,
       operation,
       minute(requesttimestamp) AS requestminute,
       second(requesttimestamp) AS requestsecond,
       count(1) AS num_simultaneous_requests,
       avg(bytessent) AS avg_bytessent
FROM {table}
GROUP BY ALL
"""


def hot_prefixes(rates: DataFrame, threshold: int = 5500) -> DataFrame:
    """Prefix-seconds whose request count is strictly above ``threshold``.

    ``rates`` is the output of :func:`prefix_request_rate`; 5,500 requests
    per second is the store's per-prefix read limit.
    """
    return rates.where(F.col("num_simultaneous_requests") > F.lit(threshold))


def http_status_counts(logs: DataFrame, grain: str = "second") -> DataFrame:
    """Requests per time slot, client and HTTP status.

    ``grain`` truncates the request time (``second`` by default, or any
    ``date_trunc`` unit such as ``hour``).  ``event_count`` sums to the
    input row count.
    """
    return (
        logs.select(
            "requestdate",
            F.date_trunc(grain, "requesttimestamp").alias("requesttimestamp"),
            "useragent",
            "httpstatus",
        )
        .groupBy("requestdate", "requesttimestamp", "useragent", "httpstatus")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def local_time(logs: DataFrame, tz: str) -> DataFrame:
    """Add ``local_date`` and ``local_hour``: the wall-clock date and hour in ``tz``."""
    local = F.from_utc_timestamp("requesttimestamp", tz)
    return logs.withColumns({"local_date": F.to_date(local), "local_hour": F.hour(local)})


def local_hour_traffic(logs: DataFrame, date, tz: str) -> DataFrame:
    """For one stored UTC date, requests per local date and hour in ``tz``.

    Grouped by local date and hour, status, client and request line; the
    result can span two local dates.
    """
    return (
        on_dates(logs, [date])
        .transform(lambda df: local_time(df, tz))
        .groupBy("local_date", "local_hour", "httpstatus", "useragent", "request")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def agent_hourly_counts(logs: DataFrame, useragent: str, dates: Iterable) -> DataFrame:
    """Hourly request counts of one client over chosen dates, in time order.

    ``useragent`` is compared exactly, quotes included.
    """
    return (
        on_dates(logs, dates)
        .where(F.col("useragent") == F.lit(useragent))
        .groupBy("requestdate", "requesthour")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy("requestdate", "requesthour")
    )


def key_lifetimes(logs: DataFrame, by: str = "requesttimestamp") -> DataFrame:
    """First and last request time of every key.

    Times are compared as timestamps by default; ``by='requestdatetime'``
    compares the raw text instead, as some SQL dialects would.
    """
    return logs.groupBy("key").agg(
        F.min(by).alias("first_seen"), F.max(by).alias("last_seen")
    )


OBJECT_READS_AND_WRITES = ("REST.PUT.OBJECT", "REST.GET.OBJECT")


def zone_operation_stats(
    logs: DataFrame, operations: Iterable[str] = OBJECT_READS_AND_WRITES
) -> DataFrame:
    """Size and latency statistics per storage zone (key segment 2) and operation.

    Ordered by zone, then operation, NULL zone first.  The variance is the
    sample variance, NULL for groups with fewer than two values.
    """
    return (
        logs.where(F.col("operation").isin(list(operations)))
        .select(K.segment(F.col("key"), 2).alias("zone"), "operation", "objectsize", "turnaroundtime")
        .groupBy("zone", "operation")
        .agg(
            F.avg("objectsize").alias("avg_objectsize"),
            F.avg("turnaroundtime").alias("avg_turnaroundtime"),
            F.min("turnaroundtime").alias("min_turnaroundtime"),
            F.max("turnaroundtime").alias("max_turnaroundtime"),
            F.var_samp("turnaroundtime").alias("var_turnaroundtime"),
            F.count(F.lit(1)).alias("request_count"),
        )
        .orderBy(F.col("zone").asc_nulls_first(), F.col("operation").asc_nulls_first())
    )


def key_read_stats(logs: DataFrame) -> DataFrame:
    """Per key, mean size and mean, fastest and slowest processing time of its reads."""
    return (
        logs.where(F.col("operation") == F.lit("REST.GET.OBJECT"))
        .groupBy("key")
        .agg(
            F.avg("objectsize").alias("avg_objectsize"),
            F.avg("turnaroundtime").alias("avg_turnaroundtime"),
            F.min("turnaroundtime").alias("min_turnaroundtime"),
            F.max("turnaroundtime").alias("max_turnaroundtime"),
        )
    )


def time_coverage(logs: DataFrame) -> DataFrame:
    """Earliest and latest request time, and how many rows carry a time."""
    return logs.agg(
        F.min("requesttimestamp").alias("first_request"),
        F.max("requesttimestamp").alias("last_request"),
        F.count("requesttimestamp").alias("timed_rows"),
        (F.count(F.lit(1)) - F.count("requesttimestamp")).alias("untimed_rows"),
    )


def _clock(at) -> tuple[int, int]:
    if isinstance(at, (dt.time, dt.datetime)):
        return at.hour, at.minute
    if isinstance(at, str):
        hour, minute = at.split(":")[:2]
        return int(hour), int(minute)
    hour, minute = at
    return int(hour), int(minute)


def clock_minute_count(logs: DataFrame, at) -> DataFrame:
    """Rows of any date whose UTC request time falls in the clock minute of ``at``.

    ``at`` is a ``datetime.time``, a ``datetime``, ``'HH:MM'`` text or an
    ``(hour, minute)`` pair; the caller passes the time (e.g. the current
    one), so results are reproducible.
    """
    hour, minute = _clock(at)
    ts = F.col("requesttimestamp")
    return logs.where((F.hour(ts) == hour) & (F.minute(ts) == minute)).agg(
        F.count(F.lit(1)).alias("request_count")
    )


def active_hours(logs: DataFrame) -> DataFrame:
    """Distinct UTC hours with any request, NULL included for untimed rows."""
    return logs.select("requesthour").distinct()
