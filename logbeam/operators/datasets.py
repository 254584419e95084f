"""Datasets that object keys imply: tables with partitions, dependencies, and heavy folders."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the Python tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITES = ["REST.PUT.OBJECT", "REST.COPY.OBJECT", "REST.POST.UPLOAD"]
SUCCESS = "^2[0-9][0-9]$"


def discover_tables(logs: DataFrame) -> DataFrame:
    """Tables implied by the keys of successful requests, one row per bucket, path and partition columns.

    A folder ``name=value`` (the sign may be percent-encoded once or twice) is a partition.
    The table's path is what precedes the first one; its partition columns are the names
    in the unbroken run that starts there.  Several rows for one path show mixed layouts.

    Requests are reduced to one row per key first, so a busy object stays cheap.
    """
    parts = F.split("key", "/", -1)
    folders = F.slice(parts, 1, F.size(parts) - 1)
    written = F.when(F.col("operation").isin(WRITES), F.col("requesttimestamp"))
    keys = (
        logs.where(F.col("httpstatus").rlike(SUCCESS) & F.col("key").contains("/"))
        .where(~F.col("key").endswith("/") & ~F.col("key").rlike("(^|/)[_.]"))
        .groupBy("bucket", "key")
        .agg(F.max(written).alias("written"))
    )
    plain = F.transform(folders, lambda folder: F.regexp_replace(folder, "(?i)%(25)?3D", "="))
    keys = keys.select("bucket", "written", folders.alias("folders"), plain.alias("plain"))
    keys = keys.withColumn("is_part", F.transform("plain", lambda folder: F.instr(folder, "=") > 1))
    first = F.array_position("is_part", True)
    keys = keys.withColumn("before", F.when(first > 0, first - 1).otherwise(F.size("folders")).cast("int"))
    after = F.slice("is_part", F.col("before") + 1, F.size("folders"))
    stop = F.array_position(after, False)
    length = F.when(stop > 0, stop - 1).otherwise(F.size(after)).cast("int")
    run = F.slice("plain", F.col("before") + 1, length)
    return (
        keys.select(
            "bucket",
            F.array_join(F.slice("folders", 1, F.col("before")), "/").alias("table_path"),
            F.array_join(F.transform(run, lambda part: F.substring_index(part, "=", 1)), "/").alias("partition_columns"),
            F.when(F.size(run) > 0, F.array_join(run, "/")).alias("run"),
            "written",
        )
        .groupBy("bucket", "table_path", "partition_columns")
        .agg(
            F.count_distinct("run").alias("partitions"),
            F.count(F.lit(1)).alias("files"),
            F.max("written").alias("last_written"),
        )
    )


def dataset_dependencies(logs: DataFrame, levels: int = 5, within_hours: int = 1) -> DataFrame:
    """Pairs of datasets where a principal wrote to one soon after reading the other.

    A dataset is the first ``levels`` segments of a key that has more.  Reads are reduced
    to the first and last of each principal, dataset and block of ``within_hours``: a write
    follows a read if the block's first read is not later, or the last one of the
    block before is near enough.  So a write meets each dataset that its principal read once at
    most, however often it was read.

    A request ID that names a single write of its dataset is counted where the write meets
    the reads.  Only IDs of several writes are kept until all their pairs are together.
    """
    block = within_hours * 3_600_000_000
    at = F.unix_micros("requesttimestamp")
    used = (
        logs.where(F.col("httpstatus").rlike(SUCCESS) & F.col("requesttimestamp").isNotNull())
        .where(~F.col("requester").isin("-", "") & (F.size(F.split("key", "/", -1)) > levels))
        .select("requester", "requestid", "operation", "requesttimestamp", F.substring_index("key", "/", levels).alias("dataset"), at.alias("at"))
        .withColumn("block", F.floor(F.col("at") / block))
    )
    reads = (
        used.where("operation = 'REST.GET.OBJECT'")
        .groupBy("requester", F.col("dataset").alias("source_dataset"), "block")
        .agg(F.min("at").alias("first_read"), F.max("at").alias("last_read"))
    )
    none = F.lit(None).cast("long")
    same = reads.select("requester", "block", "source_dataset", F.col("first_read").alias("since"), none.alias("until"))
    before = reads.select("requester", F.col("block") + 1, "source_dataset", none, F.col("last_read") + block)
    recent = same.union(before).groupBy("requester", "block", "source_dataset").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    writes = used.where(F.col("operation").isin(WRITES)).withColumnRenamed("dataset", "target_dataset").drop("operation").distinct()
    ids = writes.groupBy("target_dataset", "requestid").agg(F.count(F.lit(1)).alias("n"))
    shared = ids.where("n > 1").select("target_dataset", "requestid", F.col("requestid").alias("shared_id"))
    following = (
        writes.join(shared, ["target_dataset", "requestid"], "left")
        .join(recent, ["requester", "block"])
        .where("source_dataset != target_dataset and (at >= since or at <= until)")
        .groupBy("source_dataset", "target_dataset", "requester", "shared_id")
        .agg(
            F.count(F.when(F.col("shared_id").isNull(), F.col("requestid"))).alias("single"),
            F.min("requesttimestamp").alias("first_seen"),
            F.max("requesttimestamp").alias("last_seen"),
        )
        .groupBy("source_dataset", "target_dataset")
        .agg(
            (F.sum("single") + F.count_distinct("shared_id")).alias("writes"),
            F.count_distinct("requester").alias("requesters"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    every = ids.groupBy("target_dataset").agg(F.count("requestid").alias("all_writes"))
    return following.join(every, "target_dataset").select(
        "source_dataset", "target_dataset", "writes", (F.col("writes") / F.col("all_writes")).alias("share"),
        "requesters", "first_seen", "last_seen",
    )


def _parts_of(key: Column) -> Column:
    """The root, every leading part of a key that ends in '/', and the key itself."""
    parts = F.split(key, "/", -1)
    depth = F.size(parts) - 1
    folders = F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.when(depth > 0, folders).otherwise(F.array()), F.array(key)))


def heavy_folders(logs: DataFrame, least_percent: int = 1) -> DataFrame:
    """Objects and folders that draw at least ``least_percent`` of their bucket's requests beyond their own heavy parts.

    A node that draws less passes its requests up to its parent folder; what reaches the
    root is reported there.  Only nodes with that share of requests at or below them can be
    heavy, and each depth of a bucket has few of those: they alone are settled in one
    task per bucket, after requests were counted per key and per node.
    """
    keys = logs.where(~F.col("key").isin("-", "")).groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("n"))
    nodes = keys.select("bucket", "n", F.explode(_parts_of(F.col("key"))).alias("node"))
    nodes = nodes.groupBy("bucket", "node").agg(F.sum("n").alias("all_requests"))
    totals = keys.groupBy("bucket").agg(F.sum("n").alias("total"))
    large = nodes.join(totals, "bucket").where((F.col("node") == "") | (F.col("all_requests") * 100 >= F.col("total") * least_percent))

    def settle(found: pd.DataFrame) -> pd.DataFrame:
        found = found.assign(length=found["node"].str.len()).sort_values("length", ascending=False)
        taken, out = dict.fromkeys(found["node"], 0), []
        for row in found.itertuples():
            own = row.all_requests - taken[row.node]
            heavy = own * 100 >= row.total * least_percent
            if heavy or not row.node:
                out.append((row.bucket, row.node, own, row.all_requests, own / row.total))
            if row.node:
                parent = row.node[: row.node.rfind("/", 0, len(row.node) - 1) + 1]
                taken[parent] += taken[row.node] + (own if heavy else 0)
        return pd.DataFrame(out, columns=["bucket", "node", "requests", "all_requests", "share"])

    return large.groupBy("bucket").applyInPandas(settle, "bucket string, node string, requests long, all_requests long, share double")
