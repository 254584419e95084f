"""Hourly traffic forecast per database, from the same hours of earlier weeks.

Each database's mean for an hour of the week is drawn towards its overall level, shaped
like the traffic of all databases.  How strongly, and whether to forecast the mean or a
lower typical value, is learned by forecasting the last training week from those before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.functions import keys as K

WEEK = 168
#: Weeks of evidence that the overall level counts for, and what is taken off the mean:
#: the median of small Poisson counts lies a third below it.
SETTINGS = [(pull, less) for pull in (0.3, 1.0, 3.0, 10.0, 1000.0) for less in (0.0, 1 / 3)]


def _time(text) -> dt.datetime:
    return dt.datetime.fromisoformat(str(text)).replace(tzinfo=dt.timezone.utc)


def hourly_requests(logs: DataFrame, start, end) -> DataFrame:
    """Requests per database (third key segment) and UTC hour in ``[start, end)``, as (database, hour, requests).

    ``hour`` counts from ``start``.
    """
    first = int(_time(start).timestamp())
    hours = int(_time(end).timestamp() - first) // 3600
    timed = logs.select(
        K.segment(F.col("key"), 3).alias("database"),
        F.floor((F.unix_seconds("requesttimestamp") - first) / 3600).alias("hour"),
    )
    timed = timed.where(F.col("database").isNotNull() & F.col("hour").between(0, hours - 1))
    return timed.groupBy("database", "hour").agg(F.count(F.lit(1)).alias("requests"))


def _expected(counts: DataFrame, weeks: int) -> DataFrame:
    """(database, slot, baseline, expected) for every hour of the week; `expected` has a value per setting."""
    slot = (F.col("hour") % WEEK).alias("slot")
    seen = counts.groupBy("database", slot).agg(F.sum("requests").alias("seen"))
    levels = seen.groupBy("database").agg((F.sum("seen") / (weeks * WEEK)).alias("baseline"))
    whole = F.sum("seen").over(Window.partitionBy())  # over the hours of one week
    shape = seen.groupBy("slot").agg(F.sum("seen").alias("seen")).select("slot", (F.col("seen") * WEEK / whole).alias("shape"))
    grid = levels.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1)))).withColumn("slot", F.col("slot").cast("long"))
    found = grid.join(seen, ["database", "slot"], "left").join(F.broadcast(shape), "slot", "left")
    own, usual = F.coalesce("seen", F.lit(0)), F.col("baseline") * F.coalesce("shape", F.lit(0.0))

    def estimate(pull: float, less: float) -> Column:
        return F.greatest((own + pull * usual) / (weeks + pull) - less, F.lit(0.0))

    return found.select("database", "slot", "baseline", F.array(*[estimate(*s) for s in SETTINGS]).alias("expected"))


def train_traffic_model(logs: DataFrame, start, end, path: str) -> int:
    """Learn from ``[start, end)``, a whole number of weeks, and save the model at ``path``.

    The model is one row per database and hour of the week.  Returns the number of
    the setting chosen.  Fails if ``path`` exists.
    """
    hours = int((_time(end) - _time(start)).total_seconds()) // 3600
    weeks = hours // WEEK
    if hours % WEEK or not weeks:
        raise ValueError("train on a whole number of weeks")
    counts, best = hourly_requests(logs, start, end).persist(), 0
    if weeks > 1:
        held = F.col("hour") >= hours - WEEK
        actual = counts.where(held).select("database", (F.col("hour") % WEEK).alias("slot"), "requests")
        tried = _expected(counts.where(~held), weeks - 1).join(actual, ["database", "slot"], "left")
        misses = [F.avg(F.abs(F.col("expected")[i] - F.coalesce("requests", F.lit(0)))) for i in range(len(SETTINGS))]
        errors = [miss if miss is not None else 0.0 for miss in tried.agg(*misses).first()]
        best = errors.index(min(errors))
    model = _expected(counts, weeks).select("database", "slot", "baseline", F.col("expected")[best].alias("forecast"))
    model.withColumn("trained_from", F.lit(_time(start))).write.parquet(path)
    counts.unpersist()
    return best


def forecast_traffic(spark: SparkSession, path: str, start, end, logs: DataFrame | None = None) -> DataFrame:
    """Hourly forecast of every database of a saved model for ``[start, end)``, next to the plain mean.

    With ``logs``, `actual` counts what was requested in each hour; else it is left out.
    """
    first = int(_time(start).timestamp())
    hours = int(_time(end).timestamp() - first) // 3600
    model = spark.read.parquet(path)
    ahead = spark.range(hours).withColumnRenamed("id", "hour").withColumn("hour_start", F.timestamp_seconds(F.col("hour") * 3600 + first))
    since = F.unix_seconds("hour_start") - F.lit(first)
    offset = F.pmod(F.floor((F.lit(first) - F.unix_seconds("trained_from")) / 3600), F.lit(WEEK))
    shifted = model.withColumn("turn", F.pmod(F.col("slot") - offset, F.lit(WEEK)))
    found = shifted.join(F.broadcast(ahead.withColumn("turn", F.floor(since / 3600) % WEEK)), "turn")
    if logs is None:
        return found.select("database", "hour_start", "baseline", "forecast")
    actual = hourly_requests(logs, start, end)
    return found.join(actual, ["database", "hour"], "left").select(
        "database", "hour_start", F.coalesce("requests", F.lit(0)).cast("long").alias("actual"), "baseline", "forecast"
    )
