"""Mixing document sources to target weights by hash thresholds.

Every document has a fixed pseudo-random hash.  Taking a source's documents
whose hash lies below a threshold takes a random share of it, and a larger
budget only adds documents.  The threshold for a budget of words is found from
histograms of words by leading hash bits: each round opens only the bucket in
which the running total passes the budget.  Documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.llm.words import word_count
from logbeam.session import ensure_checkpoint_dir

#: A round of refinement reads this many further hash bits.
BITS = 12
ROUNDS = 4
#: Up to so many sources, their budgets are sent to every task instead of shuffling documents to them.
BROADCAST_SOURCES = 10_000


def document_hash(id_col: str, text_col: str) -> Column:
    """A pseudo-random number of BITS * ROUNDS bits that depends on id and text only."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - BITS * ROUNDS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words wanted from each source, for rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  All
    targets together are as large as all sources.  No target exceeds `most`
    times its source; what a full source can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        # words given out if every source gets `room` words for each unit of weight, or its cap
        .withColumn("given", F.coalesce(F.sum("cap").over(before), F.lit(0.0)) + F.col("room") * F.sum("weight").over(onward))
        .withColumn("full", F.col("given") <= F.col("total"))
    )
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    share = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return weighed.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", share * F.col("weight"))).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How to take each source: one row of (source, source_size, target, repeats, threshold).

    A document is taken `repeats` times, and once more if its hash is below
    `threshold`.  The words taken differ from the target by at most half of the
    document (or set of repeated rows) at the threshold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (
        docs.select(
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            document_hash(id_col, text_col).alias("hash"),
        )
        .where("size > 0")
        .checkpoint()
    )
    everyone = docs.select(F.col(source_col).alias("source")).distinct()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = everyone.join(sizes, everyone["source"].eqNullSafe(sizes["source"]), "left").select(
        everyone["source"], F.coalesce("source_size", F.lit(0)).alias("source_size")
    )
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (
        source_targets(known, weights, most)
        .withColumn("repeats", repeats.cast("int"))
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long"))
        .checkpoint()
    )
    send = sender(budgets)
    found = budgets.select("source", "prefix", "rest")
    for done in range(ROUNDS):
        found = _refined(rows, found, done, send).checkpoint()
    budgets = budgets.drop("prefix", "rest")
    return budgets.join(found, budgets["source"].eqNullSafe(found["source"]), "left").select(
        budgets["source"], "source_size", "target", "repeats", F.coalesce("prefix", F.lit(0)).alias("threshold")
    )


def sender(sources: DataFrame):
    """Broadcast for tables with a row per source, if there are few sources."""
    return F.broadcast if sources.count() <= BROADCAST_SOURCES else lambda table: table


def _refined(rows: DataFrame, found: DataFrame, done: int, send) -> DataFrame:
    """Open the bucket at each source's budget: its prefix grows by BITS bits.

    `rest` is what the budget has left when the documents below the prefix are
    taken.  After the last round the prefix moves past its own bucket if that
    comes nearer to the budget.
    """
    below = BITS * (ROUNDS - done)
    near = send(found.withColumnRenamed("source", "wanted"))
    inside = rows.join(
        near, F.col("source").eqNullSafe(F.col("wanted")) & (F.shiftright("hash", below) == F.col("prefix"))
    )
    bucket = F.shiftright("hash", below - BITS)
    histogram = inside.groupBy("source", bucket.alias("bucket"), "rest").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    last = Window.partitionBy("source")
    passed = (
        histogram.withColumn("upto", F.sum("words").over(running))
        .withColumn("end", F.max("bucket").over(last))
        .where((F.col("upto") > F.col("rest")) | (F.col("bucket") == F.col("end")))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "words", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"))).alias("at"))
        .select("source", F.col("at.bucket").alias("prefix"), F.col("at.rest").alias("rest"), F.col("at.words").alias("words"))
    )
    if done == ROUNDS - 1:
        passed = passed.withColumn("prefix", F.col("prefix") + F.when(F.col("rest") * 2 > F.col("words"), 1).otherwise(0))
    return passed.select("source", "prefix", "rest")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Adds `size` (words), `source_size`, `target` (words wanted from the source)
    and `copies` to the input's columns, replacing columns of those names.

    A null text has no words.  Null sources form one source, the last.  Rows
    that repeat an id and text share a hash and are taken together.  An empty
    table gives an empty result.  Reruns give the same result.
    """
    plan = plan_mix(docs, weights, most, id_col, text_col, source_col)
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added or c == source_col]
    plan = sender(plan)(plan.select(*[F.col(c).alias(f"mix_{c}") for c in plan.columns]))
    extra = F.when(document_hash(id_col, text_col) < F.col("mix_threshold"), 1).otherwise(0)
    return docs.join(plan, F.col(source_col).eqNullSafe(F.col("mix_source"))).select(
        *kept,
        word_count(F.col(text_col)).alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_repeats") + extra).alias("copies"),
    )
