"""Documents dealt into shards by jump consistent hashing.

The shard of a document follows from its id and the number of shards alone.
There is no table of ring positions, and appending a shard moves only the
documents that go into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.session import ensure_checkpoint_dir


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number of each 64-bit key, for 1 or more shards."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(keys), np.int64)
    jumping = np.arange(len(keys))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1.0
        landing = np.floor((shard[jumping] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = landing < shards
        jumping = jumping[inside]
        shard[jumping] = landing[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a non-null 64-bit key."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(key)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document.

    Returns the id, `size` (UTF-8 bytes of the text plus 8), `text_crc32`,
    `shard`, `grown_shard` (the shard if there were one more) and `slot`, which
    numbers the documents of a shard from 0 without gaps.

    A null text has size 8 and the checksum of an empty text.  A null id is
    placed by the text instead.  Repeated rows share a shard and get slots of
    their own.  An empty table gives an empty result.  Other columns are ignored.

    Slots are numbered within (shard, input partition) and shifted by what
    earlier partitions hold, so no task sees a whole shard.  The narrow rows are
    checkpointed first, which fixes the partitions if an executor is lost.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    stable = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_col)))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        stable.alias("stable_key"),
    )
    placed = (
        rows.withColumn("shard", shard_of(F.col("stable_key"), shards))
        .withColumn("grown_shard", shard_of(F.col("stable_key"), shards + 1))
        .drop("stable_key")
        .checkpoint()
        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("held"))
        .select("shard", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "part"])
        .select(id_col, "size", "text_crc32", "shard", "grown_shard", (F.col("before") + F.col("within") - 1).alias("slot"))
    )
