"""Requests in flight, and latency summaries that answer any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions import keys as K

#: Size of the quantile sketches: the rank error is about 0.3% at this size.
SKETCH_SIZE = 1000
TIMES = {"total": "totaltime", "turnaround": "turnaroundtime"}
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def requests_in_flight(logs: DataFrame) -> DataFrame:
    """Most requests in progress at the same moment, per key prefix and UTC date of their start.

    Starts and ends are summed per moment, and running totals are taken within each hour of a
    prefix and shifted by what earlier hours leave open, so a busy prefix is spread over tasks.
    """
    start, end = F.unix_micros("requesttimestamp"), F.unix_micros("requesttimestamp") + F.col("totaltime") * 1000 + 1
    spans = logs.where(F.col("requesttimestamp").isNotNull() & (F.col("totaltime") >= 0))
    events = F.array(*[F.struct(at.alias("at"), F.lit(n).alias("begun"), F.lit(1 - n).alias("ended")) for at, n in ((start, 1), (end, 0))])
    moments = (
        spans.select(K.prefix(F.col("key")).alias("prefix"), F.explode(events).alias("e"))
        .groupBy("prefix", F.col("e.at").alias("at"))
        .agg(F.sum("e.begun").alias("begun"), F.sum("e.ended").alias("ended"))
        .withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    )
    change = F.col("begun") - F.col("ended")
    earlier = Window.partitionBy("prefix").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("prefix", "hour").agg(F.sum(change).alias("left"))
    hours = hours.select("prefix", "hour", F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("open"))
    upto = Window.partitionBy("prefix", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("within", F.sum(change).over(upto)).join(hours, ["prefix", "hour"]).where("begun > 0")
    peak = F.struct((F.col("within") + F.col("open")).alias("n"), (-F.col("at")).alias("before"))
    return (
        running.groupBy("prefix", F.to_date(F.timestamp_micros("at")).alias("start_date"))
        .agg(F.sum("begun").alias("requests"), F.max(peak).alias("peak"))
        .select("prefix", "start_date", "requests", F.col("peak.n").alias("peak_in_flight"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))
    )


def summarise_latency(logs: DataFrame, path: str) -> None:
    """Save one summary per request date, key prefix and operation, replacing only the dates in ``logs``.

    A summary holds the number of requests and a mergeable quantile sketch of each time.
    """
    summaries = (
        logs.where("requestdate is not null")
        .groupBy("requestdate", K.prefix(F.col("key")).alias("prefix"), "operation")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            *[F.count(column).alias(f"{name}_n") for name, column in TIMES.items()],
            *[F.kll_sketch_agg_bigint(column, SKETCH_SIZE).alias(name) for name, column in TIMES.items()],
        )
    )
    writer = summaries.hint("rebalance", "requestdate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("requestdate").parquet(path)


def latency_from_summaries(spark: SparkSession, path: str, start=None, end=None, period: str | None = "week") -> DataFrame:
    """Latency quantiles per key prefix and operation from saved summaries, without reading the log.

    Request dates in ``[start, end)`` are merged by ``period`` (such as a week, which
    starts on a Monday), or all together if it is None.  The rank of each quantile is
    right to well within 1%; it is NULL where no request had a time.
    """
    saved = spark.read.parquet(path)
    if start is not None:
        saved = saved.where(F.col("requestdate") >= F.lit(start).cast("date"))
    if end is not None:
        saved = saved.where(F.col("requestdate") < F.lit(end).cast("date"))
    groups = [F.to_date(F.date_trunc(period, "requestdate")).alias(f"{period}_start")] if period else []
    merged = saved.groupBy(*groups, "prefix", "operation").agg(
        F.sum("requests").alias("requests"),
        *[F.sum(f"{name}_n").alias(f"{name}_n") for name in TIMES],
        *[F.kll_merge_agg_bigint(F.when(F.col(f"{name}_n") > 0, F.col(name)), SKETCH_SIZE).alias(name) for name in TIMES],
    )
    found = [
        F.when(F.col(f"{name}_n") > 0, F.kll_sketch_get_quantile_bigint(name, F.lit(share))).alias(f"{name}_{label}")
        for name in TIMES
        for label, share in QUANTILES.items()
    ]
    return merged.select(*([f"{period}_start"] if period else []), "prefix", "operation", "requests", *found)
