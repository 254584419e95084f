"""Gapless row numbers over data of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.session import ensure_checkpoint_dir


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `position`, which counts the rows of each group from 0 in the given order, and `width`, their number.

    `group` names a column without nulls.  Rows are sorted by range, and each range
    is shifted by what earlier ranges hold, so no task sees a whole group.  The
    sorted rows are checkpointed, which fixes the ranges if an executor is lost.
    Equal rows follow each other in no particular order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(group, *order, F.monotonically_increasing_id()).sortWithinPartitions(group, *order)
    placed = ranged.checkpoint().withColumns({"range__": F.spark_partition_id(), "row__": F.monotonically_increasing_id()})
    earlier = Window.partitionBy(group).orderBy("range__").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy(group, "range__")
        .agg(F.min("row__").alias("first__"), F.count(F.lit(1)).alias("held__"))
        .select(
            group, "range__", F.sum("held__").over(Window.partitionBy(group)).alias("width"),
            (F.coalesce(F.sum("held__").over(earlier), F.lit(0)) - F.col("first__")).alias("shift__"),
        )
    )
    position = (F.col("row__") + F.col("shift__")).alias("position")
    return placed.join(shifts, [group, "range__"]).select(*rows.columns, position, "width")
