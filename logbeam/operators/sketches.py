"""Bounded-memory summaries: heavy-hitter keys per bucket.

``frequent_keys_approx`` finds the keys that take a large share of each
bucket's requests with the Misra-Gries frequent-items summary.  A summary
of ``k`` counters undercounts any key by at most ``n / (k + 1)`` and never
overcounts, and two summaries merge into one with the same guarantee
(Agarwal et al., "Mergeable Summaries", 2012).  Each Spark partition folds its
Arrow batches into one summary per bucket; summaries are folded the same way
after two shuffles, first within salted parts of a bucket and then per bucket.
A task holds one batch and its summaries, however many arrive.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's code with the Python tasks, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counters have a key and its count; one more row per bucket has the number of rows counted.
SUMMARY_SCHEMA = "bucket string, key string, est long, n long"


def _reduce(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Misra-Gries reduction: keep at most ``k`` counters per bucket.

    Counters are summed per (bucket, key); where a bucket has more than
    ``k``, the (k+1)-th largest count is subtracted from all its counters
    and those left at zero or below are dropped.  Row numbers are summed per bucket.
    """
    totals = counts.groupby("bucket", dropna=False, as_index=False, sort=False)["n"].sum()
    merged = counts.groupby(["bucket", "key"], dropna=False, as_index=False, sort=False)["est"].sum()
    order = merged.groupby("bucket", dropna=False)["est"].rank(method="first", ascending=False)
    cut = merged.loc[order == k + 1, ["bucket", "est"]].rename(columns={"est": "cut"})
    merged = merged.merge(cut, on="bucket", how="left")
    merged["est"] = merged["est"] - merged["cut"].fillna(0).astype("int64")
    kept = merged.loc[merged["est"] > 0, ["bucket", "key", "est"]].assign(n=0)
    return pd.concat([kept, totals.assign(key=None, est=0)[["bucket", "key", "est", "n"]]], ignore_index=True)


def _fold(k: int):
    """Fold the counters of a partition into one summary per bucket."""

    def run(batches):
        summary = None
        for batch in batches:
            if len(batch):
                summary = _reduce(batch if summary is None else pd.concat([summary, batch], ignore_index=True), k)
        if summary is not None:
            yield summary

    return run


def frequent_keys_approx(
    logs: DataFrame, support: float = 0.01, error: float = 0.005, salt: int = 64
) -> DataFrame:
    """Keys taking at least ``support`` of their bucket's requests, in one bounded pass.

    Every key with share >= ``support`` is reported and none with share <
    ``support - error``; ``est_requests`` undercounts by at most
    ``error * n`` (``n`` the bucket's rows) and never overcounts.  Memory
    per task is bounded by the number of counters, ``ceil(1 / error)`` per
    bucket, whatever the data volume.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    k = math.ceil(1 / error)
    one = F.lit(1).cast("long")
    partial = logs.select("bucket", "key", one.alias("est"), one.alias("n")).mapInPandas(_fold(k), SUMMARY_SCHEMA)
    salted = partial.repartition("bucket", F.spark_partition_id() % salt)
    merged = salted.mapInPandas(_fold(k), SUMMARY_SCHEMA).repartition("bucket").mapInPandas(_fold(k), SUMMARY_SCHEMA)
    # at most k + 1 rows per bucket are left
    rows = F.max("n").over(Window.partitionBy("bucket"))
    return (
        merged.withColumn("n", rows)
        .where(F.col("est") >= F.lit(support - error) * F.col("n"))
        .select("bucket", "key", F.col("est").alias("est_requests"))
    )
