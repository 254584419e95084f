"""Live reports as additive per-batch partial aggregates.

Each micro-batch aggregates only its own rows and writes the partial
result under ``batch_id=<n>`` of the report folder, replacing that one
folder (so a batch replayed after a restart overwrites its own output and
is never counted twice).  A report is read by summing all partials.
Because counts and sums are additive, a line that arrives days late
simply adds to the right slot.

A long-running stream accumulates many small partial folders.
:func:`rollup` folds every partial up to the newest batch into one
snapshot under ``<report>_rollup/upto=<batch id>``; readers then combine
the newest snapshot with only the partials written after it, so reading
cost stays bounded by the data, not by the number of batches.  Nothing is
deleted: older partials stay as the audit trail.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbeam.functions import keys as K
from logbeam.operators.sessions import fold_minutes, sessions_from_folds
from logbeam.schema import ACCESS_LOG_SCHEMA
from logbeam.session import use_utc
from logbeam.streaming.ingest import parsed_stream, read_line_stream, read_text_stream


def _partials_sink(path: str, partial: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_partials(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partial: Callable[[DataFrame], DataFrame],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch under ``path``."""
    trigger = trigger or {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(_partials_sink(path, partial))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class Combine:
    """How partial rows of one report add up: keys, summed, min and max columns."""

    keys: Sequence[str]
    sums: Sequence[str] = ()
    mins: Sequence[str] = ()
    maxs: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        aggs = (
            [F.sum(c).alias(c) for c in self.sums]
            + [F.min(c).alias(c) for c in self.mins]
            + [F.max(c).alias(c) for c in self.maxs]
        )
        return rows.groupBy(*self.keys).agg(*aggs)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.sums, *self.mins, *self.maxs]


def _rollup_dir(path: str) -> str:
    return f"{path.rstrip('/')}_rollup"


def _newest_rollup(spark: SparkSession, path: str):
    try:
        snapshots = spark.read.parquet(_rollup_dir(path))
    except AnalysisException:
        return None
    return snapshots.agg(F.max("upto")).first()[0]


def _partial_rows(spark: SparkSession, path: str, combine: Combine, upto: int | None = None) -> DataFrame:
    """Partial rows through batch ``upto`` (all batches when None).

    The newest snapshot stands in for the batches it covers.
    """
    partials = spark.read.parquet(path)
    if upto is not None:
        partials = partials.where(F.col("batch_id") <= upto)
    covered = _newest_rollup(spark, path)
    if covered is None:
        return partials.select(*combine.columns)
    snapshot = spark.read.parquet(_rollup_dir(path)).where(F.col("upto") == covered)
    newer = partials.where(F.col("batch_id") > covered)
    return snapshot.select(*combine.columns).unionByName(newer.select(*combine.columns))


def current_partials(spark: SparkSession, path: str, combine: Combine) -> DataFrame:
    """All partial rows of a report so far: newest snapshot plus later batches."""
    return _partial_rows(spark, path, combine)


def rollup(spark: SparkSession, path: str, combine: Combine) -> int | None:
    """Fold the partials of all finished batches into one snapshot; return its batch id.

    A batch starts only after the one before is committed, so all batches but
    the newest are whole.  The newest may still be in writing and waits for the
    next call.  Running it again
    with no new batches writes nothing; a snapshot is written once under a
    new ``upto=<batch id>`` folder and never replaced.
    """
    newest = spark.read.parquet(path).agg(F.max("batch_id") - 1).first()[0]
    if newest is None or newest < 0:
        return None
    if newest == _newest_rollup(spark, path):
        return newest
    rows = _partial_rows(spark, path, combine, upto=newest)
    combine.apply(rows).write.mode("errorifexists").parquet(f"{_rollup_dir(path)}/upto={newest}")
    return newest


def read_access_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of typed access-log rows from Parquet files under ``landing``."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# Per-second prefix counts from raw lines ----------------------------


def prefix_second_partial(batch: DataFrame) -> DataFrame:
    """One batch's counts per (second, prefix, operation), with turnaround sums."""
    rows = batch.where(~F.col("malformed") & F.col("requesttimestamp").isNotNull())
    return rows.groupBy(
        F.col("requesttimestamp").alias("window_start"),
        K.prefix(F.col("key")).alias("prefix"),
        "operation",
    ).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("turnaroundtime").alias("turnaround_sum"),
        F.count("turnaroundtime").alias("turnaround_rows"),
    )


def start_prefix_second_counts(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    max_files_per_trigger=None,
    trigger=None,
    text: bool = False,
) -> StreamingQuery:
    """Live per-second request counts by prefix and operation from delivered raw lines.

    ``landing`` holds line-record Parquet files, or with ``text`` the raw
    text files in day folders as the log service delivers them.
    """
    use_utc(spark)
    source = read_text_stream if text else read_line_stream
    stream = parsed_stream(source(spark, landing, max_files_per_trigger))
    return start_partials(stream, path, checkpoint, prefix_second_partial, trigger)


PREFIX_SECOND = Combine(
    keys=("window_start", "prefix", "operation"),
    sums=("request_count", "turnaround_sum", "turnaround_rows"),
)


def prefix_second_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current totals of the live per-second prefix counts."""
    totals = PREFIX_SECOND.apply(current_partials(spark, path, PREFIX_SECOND))
    return totals.select(
        "window_start",
        "prefix",
        "operation",
        "request_count",
        (F.col("turnaround_sum") / F.col("turnaround_rows")).alias("avg_turnaroundtime"),
    )


# Per-minute status counts per bucket --------------------------------


def status_minute_partial(batch: DataFrame) -> DataFrame:
    """One batch's requests and 4xx/5xx counts per (bucket, minute)."""
    status = F.col("httpstatus")
    return (
        batch.where(F.col("requesttimestamp").isNotNull())
        .groupBy("bucket", F.date_trunc("minute", "requesttimestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(K.is_client_error(status)).alias("client_errors"),
            F.count_if(K.is_server_error(status)).alias("server_errors"),
        )
    )


def start_status_minute_counts(
    spark: SparkSession, landing: str, path: str, checkpoint: str, max_files_per_trigger=None, trigger=None
) -> StreamingQuery:
    """Live per-minute request and error counts per bucket."""
    use_utc(spark)
    stream = read_access_log_stream(spark, landing, max_files_per_trigger)
    return start_partials(stream, path, checkpoint, status_minute_partial, trigger)


STATUS_MINUTE = Combine(
    keys=("bucket", "window_start"), sums=("requests", "client_errors", "server_errors")
)


def status_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current totals of the live per-minute status counts."""
    return STATUS_MINUTE.apply(current_partials(spark, path, STATUS_MINUTE))


# Client sessions ----------------------------------------------------


def start_client_sessions(
    spark: SparkSession, landing: str, path: str, checkpoint: str, max_files_per_trigger=None, trigger=None
) -> StreamingQuery:
    """Fold each batch of log rows into per-minute client activity."""
    use_utc(spark)
    stream = read_access_log_stream(spark, landing, max_files_per_trigger)
    return start_partials(stream, path, checkpoint, fold_minutes, trigger)


MINUTE_FOLDS = Combine(
    keys=("remoteip", "minute", "key"),
    sums=("requests", "bytes_sent", "bytes_rows"),
    mins=("first_time",),
    maxs=("last_time",),
)


def client_sessions(spark: SparkSession, path: str, gap=None) -> DataFrame:
    """Current sessions per client address from the folded minutes."""
    folds = current_partials(spark, path, MINUTE_FOLDS)
    return sessions_from_folds(folds) if gap is None else sessions_from_folds(folds, gap)
