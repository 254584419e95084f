"""Taking over log tables in the layout that earlier load jobs wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.plans.sinks import DEFAULT_MAX_RECORDS, overwrite_partitions
from logbeam.schema import ACCESS_LOG_SCHEMA, METRIC_FIELDS, PARTITION_COLUMNS
from logbeam.session import use_utc

#: The earlier layout: 32-bit numbers, and partitions named by the local date and hour as text.
LEGACY_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name in METRIC_FIELDS else T.StringType() if f.name in PARTITION_COLUMNS else f.dataType)
        for f in ACCESS_LOG_SCHEMA.fields
    ]
)


def current_layout(old: DataFrame) -> DataFrame:
    """Rows of the earlier layout with 64-bit numbers and the UTC date and hour of their request time."""
    changed = {name: F.col(name).cast("long") for name in METRIC_FIELDS}
    changed |= {"requestdate": F.to_date("requesttimestamp"), "requesthour": F.hour("requesttimestamp")}
    return old.withColumns(changed)


def adopt_legacy_table(spark: SparkSession, source: str, target: str, max_records: int = DEFAULT_MAX_RECORDS) -> None:
    """Write the earlier-layout dataset at ``source`` as a log dataset at ``target``.

    Every row arrives, repeated and empty ones included; rows without a time go to the
    NULL partition.  Numbers that the old table lost stay null.  The old table is only
    read.  Repeating the job replaces the same hours by the same rows, so it must not be
    repeated once new records were loaded into these hours.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the new table needs a place of its own")
    use_utc(spark)
    overwrite_partitions(current_layout(spark.read.schema(LEGACY_SCHEMA).parquet(source)), target, max_records)
