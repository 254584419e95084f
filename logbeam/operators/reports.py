"""Capacity, latency, error and client reports over the access-log table.

These answer the questions a storage team asks of its access logs: which
folders are fragmented into small files, where latency and errors sit,
which clients and keys dominate, and when traffic departs from its norm.
Every report is built from grouped aggregates with partial (map-side)
aggregation; top-k reports use ranking windows that Spark limits per
partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions import keys as K

MIB = 1 << 20


def small_file_fragmentation(logs: DataFrame) -> DataFrame:
    """Per prefix, how many objects are small, from each object's latest logged size.

    Only rows with a size and a time count, and keys other than ``-`` and
    ``''``.  A key's size is that of its latest row (the largest among rows
    tied at that time), found with ``max`` over a (time, size) struct, which
    is a partial aggregate.  Buckets: under 1 MiB, 1 to 128 MiB, 128 MiB up.
    """
    sized = logs.where(
        F.col("objectsize").isNotNull()
        & F.col("requesttimestamp").isNotNull()
        & ~F.col("key").isin("-", "")
    )
    latest = sized.groupBy("key").agg(
        F.max(F.struct("requesttimestamp", "objectsize")).getField("objectsize").alias("size")
    )
    size = F.col("size")
    return (
        latest.groupBy(K.prefix(F.col("key")).alias("prefix"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if(size < MIB).alias("under_1mib"),
            F.count_if((size >= MIB) & (size < 128 * MIB)).alias("mib_1_to_128"),
            F.count_if(size >= 128 * MIB).alias("over_128mib"),
            F.sum(size).alias("total_bytes"),
        )
        .withColumn("small_share", F.col("under_1mib") / F.col("objects"))
    )


def latency_percentiles_by_prefix(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of total and turnaround time per prefix and operation.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), whose
    rank error is at most ``1/accuracy`` of the value count; results are
    values that occur in the column.
    """
    qs = [0.5, 0.95, 0.99]
    total = F.percentile_approx("totaltime", qs, accuracy)
    turn = F.percentile_approx("turnaroundtime", qs, accuracy)
    return (
        logs.groupBy(K.prefix(F.col("key")).alias("prefix"), "operation")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            total.alias("t"),
            turn.alias("u"),
        )
        .select(
            "prefix",
            "operation",
            "requests",
            *[F.get("t", i).alias(f"total_p{p}") for i, p in enumerate((50, 95, 99))],
            *[F.get("u", i).alias(f"turnaround_p{p}") for i, p in enumerate((50, 95, 99))],
        )
    )


def status_mix_hourly(logs: DataFrame) -> DataFrame:
    """Share of each HTTP status among the requests of every UTC hour.

    Untimed rows form one hour of their own (``hour_start`` NULL).  The
    share window runs over the already aggregated (hour, status) rows.
    """
    counts = logs.groupBy(
        F.date_trunc("hour", "requesttimestamp").alias("hour_start"), "httpstatus"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    hour_total = F.sum("event_count").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", F.col("event_count") / hour_total)


def client_referrer_endpoint_traffic(logs: DataFrame) -> DataFrame:
    """Requests and bytes by client family, by referrer and by endpoint.

    One grouping set per dimension, computed in one aggregate; ``dimension``
    names the grouping and ``value`` holds its text.
    """
    staged = logs.select(
        K.client_family(F.col("useragent")).alias("client_family"),
        "referrer",
        "endpoint",
        "bytessent",
    )
    grouped = staged.groupingSets(
        [["client_family"], ["referrer"], ["endpoint"]], "client_family", "referrer", "endpoint"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytessent").alias("bytes_sent"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id has one bit per grouping column, set when it is aggregated away.
    dimension = (
        F.when(F.col("gid") == 3, F.lit("client_family"))
        .when(F.col("gid") == 5, F.lit("referrer"))
        .otherwise(F.lit("endpoint"))
    )
    value = (
        F.when(F.col("gid") == 3, F.col("client_family"))
        .when(F.col("gid") == 5, F.col("referrer"))
        .otherwise(F.col("endpoint"))
    )
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "requests", "bytes_sent")


def objects_per_request(logs: DataFrame) -> DataFrame:
    """Per request ID: records, distinct keys and distinct operations."""
    return logs.groupBy("requestid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_distinct("operation").alias("operations"),
    )


def database_traffic_profile(logs: DataFrame) -> DataFrame:
    """Per database (key segment 3) and UTC hour of day: requests, daily mean and busiest day.

    ``days`` is the number of dates with any timed request, computed once
    as a scalar subquery.
    """
    timed = logs.where(F.col("requesttimestamp").isNotNull())
    days = timed.select(F.count_distinct("requestdate")).scalar()
    per_day = timed.groupBy(
        K.segment(F.col("key"), 3).alias("database"),
        F.col("requesthour").alias("hour_of_day"),
        "requestdate",
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("database", "hour_of_day").agg(
        F.sum("n").alias("requests"),
        (F.sum("n") / days).alias("mean_per_day"),
        F.max("n").alias("peak_day_requests"),
    )


def _pick(position, zeros, nonzero):
    """Element at a 1-based position of ``zeros`` zeros followed by sorted ``nonzero``."""
    return F.when(position <= zeros, F.lit(0.0)).otherwise(
        F.element_at(nonzero, (position - zeros).cast("int")).cast("double")
    )


def _merged_pick(position, low, ties, tie_value, values):
    """Element at a 1-based position of: ``values[:low]``, ``ties`` copies of ``tie_value``, the rest."""
    return (
        F.when(position <= low, F.element_at(values, position.cast("int")))
        .when(position <= low + ties, tie_value)
        .otherwise(F.element_at(values, (position - ties).cast("int")))
    )


def traffic_anomalies(
    logs: DataFrame,
    start=None,
    end=None,
    threshold: float = 5.0,
) -> DataFrame:
    """Prefix-hours whose request count departs sharply from the prefix's norm.

    For each prefix, requests are counted in every UTC hour from ``start``
    to ``end`` inclusive (by default the first and last hour with a timed
    request), zero hours included.  The norm is the median of
    those counts and the spread their median absolute deviation (MAD);
    ``score = (requests - median) / (1.4826 * mad)``.  Hours with
    ``mad > 0`` and ``|score| > threshold`` are reported.

    Per prefix only the non-zero hours are gathered, as (hour, count)
    pairs - at most one per hour of the window, so bounded by the window,
    not the data - and sorted once; the zero hours enter the median and
    MAD by position, never materialised.  Zero hours are listed only for
    prefixes where a zero count itself scores as an anomaly.  The whole
    report is one scan and two aggregations, with no joins.
    """
    if start is None or end is None:
        first, last = logs.agg(
            # as text: a timestamp would shift to the local time zone of this process
            F.date_trunc("hour", F.min("requesttimestamp")).cast("string"),
            F.date_trunc("hour", F.max("requesttimestamp")).cast("string"),
        ).first()
        if first is None:
            return logs.sparkSession.createDataFrame(
                [], "prefix string, hour_start timestamp, requests bigint, median double, mad double, score double"
            )
        start = first if start is None else start
        end = last if end is None else end
    lo = F.to_timestamp(F.lit(str(start)))
    hi = F.to_timestamp(F.lit(str(end)))
    hours = int((_ts(end) - _ts(start)).total_seconds() // 3600) + 1
    hour_start = F.date_trunc("hour", "requesttimestamp")
    counts = (
        logs.where(F.col("requesttimestamp").isNotNull())
        .select(K.prefix(F.col("key")).alias("prefix"), hour_start.alias("hour_start"))
        .where((F.col("hour_start") >= lo) & (F.col("hour_start") <= hi))
        .groupBy("prefix", "hour_start")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    n = F.lit(hours)
    first_pos, second_pos = F.floor((n - 1) / 2) + 1, F.floor(n / 2) + 1
    per_prefix = counts.groupBy("prefix").agg(
        F.collect_list(F.struct("hour_start", "requests")).alias("busy"),
        F.array_sort(F.collect_list("requests")).alias("nz"),
    )
    zeros = n - F.size("nz")
    with_median = per_prefix.select(
        "prefix",
        "busy",
        "nz",
        zeros.alias("zeros"),
        ((_pick(first_pos, zeros, F.col("nz")) + _pick(second_pos, zeros, F.col("nz"))) / 2).alias("median"),
    )
    # Deviations of the zero hours all equal the median; the others are sorted once.
    deviations = with_median.select(
        "prefix",
        "busy",
        "median",
        "zeros",
        F.array_sort(
            F.transform("nz", lambda x: F.abs(x.cast("double") - F.col("median")))
        ).alias("dev"),
    )
    below = F.size(F.filter("dev", lambda d: d < F.col("median")))
    stats = deviations.select(
        "prefix",
        "busy",
        "median",
        (
            (
                _merged_pick(first_pos, below, F.col("zeros"), F.col("median"), F.col("dev"))
                + _merged_pick(second_pos, below, F.col("zeros"), F.col("median"), F.col("dev"))
            )
            / 2
        ).alias("mad"),
    ).where(F.col("mad") > 0)
    scale = F.lit(1.4826) * F.col("mad")
    quiet_scores = F.abs((F.lit(0.0) - F.col("median")) / scale) > threshold
    missing = F.array_except(
        F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR")),
        F.transform("busy", lambda b: b["hour_start"]),
    )
    quiet = F.transform(
        missing,
        lambda h: F.struct(h.alias("hour_start"), F.lit(0).cast("long").alias("requests")),
    )
    slots = F.when(quiet_scores, F.concat(F.col("busy"), quiet)).otherwise(F.col("busy"))
    exploded = stats.select("prefix", "median", "mad", F.explode(slots).alias("slot"))
    score = (F.col("requests") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))
    return (
        exploded.select(
            "prefix",
            F.col("slot.hour_start").alias("hour_start"),
            F.col("slot.requests").alias("requests"),
            "median",
            "mad",
        )
        .withColumn("score", score)
        .where(F.abs(F.col("score")) > threshold)
    )


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def throttled_prefix_seconds(logs: DataFrame) -> DataFrame:
    """Prefix-seconds with at least one throttled request (503 or SlowDown), with their traffic.

    The throttled prefix-seconds are found first, so only their requests are grouped.
    """
    throttled = (F.col("httpstatus") == "503") | (F.col("errorcode") == "SlowDown")
    timed = logs.where(F.col("requesttimestamp").isNotNull()).select(
        K.prefix(F.col("key")).alias("prefix"), "requesttimestamp", "operation", "httpstatus", "errorcode"
    )
    slow = timed.where(throttled).select(F.col("prefix").alias("at"), F.col("requesttimestamp").alias("second")).distinct()
    same = F.col("prefix").eqNullSafe(F.col("at")) & (F.col("requesttimestamp") == F.col("second"))
    return (
        timed.join(slow, same, "left_semi")
        .groupBy("prefix", "requesttimestamp")
        .agg(
            F.count_if(throttled).alias("throttled"),
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("operation").alias("operations"),
        )
    )


WRITES = ("REST.PUT.OBJECT", "REST.COPY.OBJECT", "REST.POST.UPLOAD")
REMOVALS = ("REST.DELETE.OBJECT", "REST.POST.MULTI_OBJECT_DELETE", "BATCH.DELETE.OBJECT")


def live_object_inventory(logs: DataFrame) -> DataFrame:
    """Objects that still exist by the log, with their size and last write and read.

    An object exists if a successful write, read or HEAD request is later than
    its last removal or expiry.  Its size is the latest one logged since then.
    Every figure is a maximum, so one partial aggregate per object suffices.
    """
    ts, operation = F.col("requesttimestamp"), F.col("operation")
    done = F.col("httpstatus").rlike(r"\A2[0-9]{2}\z")
    write, read = done & operation.isin(*WRITES), done & (operation == "REST.GET.OBJECT")
    seen = write | read | (done & (operation == "REST.HEAD.OBJECT"))
    gone = (done & operation.isin(*REMOVALS)) | (operation == "S3.EXPIRE.OBJECT")
    latest = (
        logs.where(ts.isNotNull() & ~F.col("key").isin("-", ""))
        .groupBy("bucket", "key")
        .agg(
            F.max(F.when(gone, ts)).alias("removed"),
            F.max(F.when(seen, ts)).alias("sighted"),
            F.max(F.when(seen & F.col("objectsize").isNotNull(), F.struct(ts.alias("at"), "objectsize"))).alias("sized"),
            F.max(F.when(write, ts)).alias("written"),
            F.max(F.when(read, ts)).alias("fetched"),
        )
    )

    def since_removal(at: str):
        return F.col("removed").isNull() | (F.col(at) > F.col("removed"))

    return latest.where(F.col("sighted").isNotNull() & since_removal("sighted")).select(
        "bucket",
        "key",
        F.when(since_removal("sized.at"), F.col("sized.objectsize")).alias("size_bytes"),
        F.when(since_removal("written"), F.col("written")).alias("last_written"),
        F.when(since_removal("fetched"), F.col("fetched")).alias("last_read"),
    )


def error_rate_by_prefix_hour(logs: DataFrame) -> DataFrame:
    """Client (4xx) and server (5xx) error counts and share per prefix, date and hour."""
    status = F.col("httpstatus")
    return (
        logs.groupBy(K.prefix(F.col("key")).alias("prefix"), "requestdate", "requesthour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(K.is_client_error(status)).alias("client_errors"),
            F.count_if(K.is_server_error(status)).alias("server_errors"),
        )
        .withColumn(
            "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
        )
    )


def top_keys(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested keys of each date; ties at the boundary are kept.

    ``rank`` is 1 plus the number of that day's keys with more requests.
    Spark applies the rank limit per partition before the shuffle
    (window group limit), so each day's ranking sees few rows.
    """
    counts = (
        logs.where(F.col("requestdate").isNotNull())
        .groupBy("requestdate", "key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    rank = F.rank().over(Window.partitionBy("requestdate").orderBy(F.col("requests").desc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def top_requesters_by_bytes(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` principals with the most bytes sent over the whole log; ties kept."""
    totals = logs.groupBy("requester").agg(
        F.coalesce(F.sum("bytessent"), F.lit(0)).cast("long").alias("bytes_sent"),
        F.count(F.lit(1)).alias("requests"),
    )
    rank = F.rank().over(Window.orderBy(F.col("bytes_sent").desc()))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k)


WRITE_OPERATIONS = ("REST.PUT.OBJECT", "REST.COPY.OBJECT", "REST.PUT.PART")


def bytes_by_bucket_day(logs: DataFrame) -> DataFrame:
    """Requests, bytes sent and bytes written per bucket, date and operation."""
    written = F.when(F.col("operation").isin(*WRITE_OPERATIONS), F.col("objectsize"))
    return logs.groupBy("bucket", "requestdate", "operation").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytessent").alias("bytes_sent"),
        F.sum(written).alias("bytes_written"),
    )


def requester_activity(logs: DataFrame) -> DataFrame:
    """Per principal and date: requests, distinct addresses, distinct keys and errors."""
    status = F.col("httpstatus")
    return logs.groupBy("requester", "requestdate").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("remoteip").alias("distinct_ips"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(K.is_client_error(status) | K.is_server_error(status)).alias("errors"),
    )


def approx_distinct_keys_by_prefix_day(logs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Requests and an HLL estimate of distinct keys per prefix and date.

    The HLL sketch keeps exact coupon lists for small groups and switches
    to ``2**lg_config_k`` registers for large ones (about 1.6% relative
    error at 12); sketches merge, so daily results can be rolled up.  Keys
    are fed with a one-character prefix because the sketch skips empty
    strings, and ``''`` is a key of its own.
    """
    return logs.groupBy(K.prefix(F.col("key")).alias("prefix"), "requestdate").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.concat(F.lit("k"), F.col("key")), lg_config_k)
        ).alias("approx_keys"),
    )


def latency_by_hour_of_day(logs: DataFrame) -> DataFrame:
    """Mean and worst total and turnaround time per operation and UTC hour of day."""
    return (
        logs.where(F.col("requesttimestamp").isNotNull())
        .groupBy("operation", "requesthour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("totaltime").alias("mean_totaltime"),
            F.avg("turnaroundtime").alias("mean_turnaroundtime"),
            F.max("totaltime").alias("max_totaltime"),
            F.max("turnaroundtime").alias("max_turnaroundtime"),
        )
    )


# Request-rate limits the store applies per prefix, requests per second.
READ_LIMIT_PER_PREFIX = 5500
WRITE_LIMIT_PER_PREFIX = 3500
READ_OPERATIONS = ("REST.GET.OBJECT", "REST.HEAD.OBJECT")
WRITE_OPERATIONS_LIMITED = (
    "REST.PUT.OBJECT",
    "REST.COPY.OBJECT",
    "REST.POST.UPLOAD",
    "REST.PUT.PART",
    "REST.DELETE.OBJECT",
    "REST.POST.MULTI_OBJECT_DELETE",
)


def prefix_rate_limit_headroom(
    logs: DataFrame,
    read_limit: int = READ_LIMIT_PER_PREFIX,
    write_limit: int = WRITE_LIMIT_PER_PREFIX,
) -> DataFrame:
    """Per prefix, the busiest second's reads and writes as shares of the store's limits.

    Reads are object GETs and HEADs, writes object PUTs, copies, uploads
    and deletes.  A share near or above 1 means the prefix is throttled or
    close to it and should be split.
    """
    op = F.col("operation")
    per_second = (
        logs.where(F.col("requesttimestamp").isNotNull())
        .groupBy(K.prefix(F.col("key")).alias("prefix"), "requesttimestamp")
        .agg(
            F.count_if(op.isin(*READ_OPERATIONS)).alias("reads"),
            F.count_if(op.isin(*WRITE_OPERATIONS_LIMITED)).alias("writes"),
        )
    )
    return (
        per_second.groupBy("prefix")
        .agg(
            F.max("reads").alias("peak_reads_per_second"),
            F.max("writes").alias("peak_writes_per_second"),
        )
        .withColumn("read_limit_share", F.col("peak_reads_per_second") / F.lit(read_limit))
        .withColumn("write_limit_share", F.col("peak_writes_per_second") / F.lit(write_limit))
    )


def security_posture_by_bucket(logs: DataFrame) -> DataFrame:
    """Per bucket, requests that matter for an access review.

    Counts requests signed with the deprecated Signature Version 2, sent
    without TLS (``tlsversion`` ``-``) or over TLS 1.2 rather than 1.3,
    made anonymously (``requester`` ``-``), authorised by a presigned URL
    (``authtype`` ``QueryString``), and refused with status 403.
    """
    return logs.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("sigv") == "SigV2").alias("sigv2_requests"),
        F.count_if(F.col("tlsversion") == "-").alias("no_tls_requests"),
        F.count_if(F.col("tlsversion") == "TLSv1.2").alias("tls12_requests"),
        F.count_if(F.col("requester") == "-").alias("anonymous_requests"),
        F.count_if(F.col("authtype") == "QueryString").alias("presigned_requests"),
        F.count_if(F.col("httpstatus") == "403").alias("denied_requests"),
    )


def error_code_breakdown(logs: DataFrame) -> DataFrame:
    """Failed requests per operation, status and error code.

    A request failed when its status is three digits starting with 4 or
    5.  Per group: requests, distinct keys and principals involved, and
    the first and last time the error was seen.
    """
    status = F.col("httpstatus")
    failed = logs.where(K.is_client_error(status) | K.is_server_error(status))
    return failed.groupBy("operation", "httpstatus", "errorcode").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_distinct("requester").alias("distinct_requesters"),
        F.min("requesttimestamp").alias("first_seen"),
        F.max("requesttimestamp").alias("last_seen"),
    )


# Operations that create or replace an object, and that remove one.
OBJECT_CREATES = ("REST.PUT.OBJECT", "REST.COPY.OBJECT", "REST.POST.UPLOAD")
OBJECT_REMOVALS = (
    "REST.DELETE.OBJECT",
    "REST.POST.MULTI_OBJECT_DELETE",
    "BATCH.DELETE.OBJECT",
    "S3.EXPIRE.OBJECT",
)


def storage_growth_by_prefix_day(logs: DataFrame) -> DataFrame:
    """Per prefix and date, objects created and removed and bytes written.

    Only successful requests (status 2xx) change storage.  Objects are
    counted as distinct keys; bytes written sum the object sizes of puts,
    copies and uploaded parts, as in :func:`bytes_by_bucket_day`.
    """
    op = F.col("operation")
    ok = logs.where(F.col("httpstatus").rlike(r"^2[0-9][0-9]$") & F.col("requestdate").isNotNull())
    return ok.groupBy(K.prefix(F.col("key")).alias("prefix"), "requestdate").agg(
        F.count_distinct(F.when(op.isin(*OBJECT_CREATES), F.col("key"))).alias("objects_created"),
        F.sum(F.when(op.isin(*WRITE_OPERATIONS), F.col("objectsize"))).alias("bytes_written"),
        F.count_distinct(F.when(op.isin(*OBJECT_REMOVALS), F.col("key"))).alias("objects_removed"),
    )
