"""Writing, compacting and registering access-log tables.

Writers select the table's columns in schema order and cluster rows by
the output partition with a ``rebalance`` hint: adaptive execution then
splits a busy hour over several tasks and files instead of one, and
merges small hours, so file sizes stay even at any volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.operators.parse import with_calendar_parts
from logbeam.schema import ACCESS_LOG_COLUMNS, ACCESS_LOG_DDL, PARTITION_COLUMNS

DEFAULT_MAX_RECORDS = 3_000_000


def _ordered(logs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    data = [c for c in ACCESS_LOG_COLUMNS if c not in PARTITION_COLUMNS]
    return logs.select(*data, *extra, *PARTITION_COLUMNS)


def refuse_stream_output(spark: SparkSession, path: str) -> None:
    """Fail if a stream writes the dataset at ``path``.

    Readers of such a dataset follow the stream's own list of files: they would
    miss files that a batch job adds, and fail on files that it replaces.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_spark_metadata")
    except AnalysisException:
        return
    raise ValueError(f"{path} is written by a stream; batch jobs can't write to it")


def overwrite_partitions(
    logs: DataFrame,
    path: str,
    max_records: int = DEFAULT_MAX_RECORDS,
    extra: Sequence[str] = (),
) -> None:
    """Write partitioned by date and hour, replacing only the partitions in ``logs``.

    Dynamic partition overwrite is set on this write only, so other
    partitions of the dataset stay as they are.  Rows without a time go to
    the NULL partition.  Files hold at most ``max_records`` rows.
    """
    refuse_stream_output(logs.sparkSession, path)
    (
        _ordered(logs, extra)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def append_partitions(
    logs: DataFrame,
    path: str,
    max_records: int = DEFAULT_MAX_RECORDS,
    extra: Sequence[str] = (),
) -> None:
    """Add rows to a date- and hour-partitioned dataset at ``path``."""
    refuse_stream_output(logs.sparkSession, path)
    (
        _ordered(logs, extra)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def append_to_table(logs: DataFrame, table: str) -> None:
    """Append to an existing catalog table by column position.

    The rows are first selected by name in the target's column order, so
    positional insertion cannot shift values between columns.  Fails if
    the table does not exist.  Rerunning an append duplicates rows.
    """
    spark = logs.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    target_columns = spark.table(table).columns
    parts = [c for c in PARTITION_COLUMNS if c in target_columns]
    frame = logs.select(*target_columns)
    if parts:
        frame = frame.hint("rebalance", *parts)
    frame.write.insertInto(table)


def compact_logs(
    logs: DataFrame,
    dest: str,
    max_records: int = DEFAULT_MAX_RECORDS,
    partitions: int | None = None,
) -> None:
    """Rewrite a log table into year, month and day partitions, files in time order.

    Rows are range-partitioned on (year, month, day, time, row position):
    each task takes one contiguous stretch of time, so a busy day - or a
    burst of rows sharing one time - is spread over several tasks rather
    than one, and each file is sorted by request time.  ``partitions``
    sets the number of time ranges (default: the session's shuffle
    partitions); :func:`compact_dataset` derives it from the input size.
    The write fails, before any file is written, if ``dest`` exists.
    """
    parts = ["requestyear", "requestmonth", "requestday"]
    order = [*parts, "requesttimestamp"]
    ranged = with_calendar_parts(logs)
    tiebreak = F.monotonically_increasing_id()
    if partitions:
        ranged = ranged.repartitionByRange(int(partitions), *order, tiebreak)
    else:
        ranged = ranged.repartitionByRange(*order, tiebreak)
    (
        ranged
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*parts)
        .parquet(dest)
    )


# A task sorts its whole time range, and log rows take about ten times as much memory as file space.
TARGET_FILE_BYTES = 64 * 1024 * 1024


def compact_dataset(
    spark: SparkSession,
    root: str,
    dest: str,
    max_files: int | None = None,
    max_records: int = DEFAULT_MAX_RECORDS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the log dataset stored under ``root`` into ``dest``.

    With ``max_files`` only the first that many files in path order are
    compacted (no cap by default).  The number of time ranges, and so of
    output files, follows the input size: total bytes over
    ``target_file_bytes``.  The byte total is summed by a Spark job over
    the file listing (sizes only, no file contents are read).
    """
    from logbeam.sources.tables import file_bytes, read_file_subset

    source = read_file_subset(spark, root, max_files)
    total = file_bytes(spark, root, max_files)
    partitions = max(1, -(-total // int(target_file_bytes)))
    compact_logs(source.select(*ACCESS_LOG_COLUMNS), dest, max_records, partitions)


def write_subset(logs: DataFrame, dest: str, n: int = 100_000) -> None:
    """Write at most ``n`` rows, unpartitioned, replacing an earlier copy at ``dest``.

    Which rows are taken is not specified (an unordered limit).
    """
    logs.limit(n).write.mode("overwrite").parquet(dest)


def register_log_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a partitioned log dataset as an external catalog table.

    The table gets the fixed access-log schema and is only created if no
    table of that name exists; then every partition folder on storage,
    the NULL partition included, is registered.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ACCESS_LOG_DDL}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'"
    )
    recover_partitions(spark, name)
    return spark.table(name)


def register_from_parquet(
    spark: SparkSession, name: str, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """Register a Parquet dataset whose schema is read from its file footers."""
    schema = spark.read.parquet(path).schema
    parts = list(partition_by)
    data = [f for f in schema.fields if f.name not in parts]
    by_name = {f.name: f for f in schema.fields}
    cols = [*data, *[by_name[p] for p in parts]]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in cols)
    partition_clause = f"PARTITIONED BY ({', '.join(parts)}) " if parts else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
        f"{partition_clause}LOCATION '{path}'"
    )
    if parts:
        recover_partitions(spark, name)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders found on storage with the catalog."""
    spark.catalog.recoverPartitions(name)


def materialize(
    df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a result as a catalog table (external when ``path`` is given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize_date(df: DataFrame, name: str, path: str, date) -> DataFrame:
    """Save one request date of a result in a catalog table partitioned by ``requestdate``.

    ``df`` holds that date's rows.  They replace the date in the table, also
    if there are none; other dates stay as they are.  A missing table is created at ``path``.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return materialize(df, name, path, ["requestdate"])
    day = dt.date.fromisoformat(str(date))
    columns = [c for c in spark.table(name).columns if c != "requestdate"]
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (requestdate = DATE'{day}') SELECT * FROM {{rows}}",
        rows=df.select(*columns),
    )
    return spark.table(name)


def replace_dates(df: DataFrame, name: str, start, end) -> None:
    """Make ``df`` the content of ``[start, end)`` in a catalog table partitioned by ``requestdate``.

    ``df`` holds rows of these dates only.  All other partitions keep their files; a
    date that the table holds but ``df`` doesn't is emptied.
    """
    spark, saved = df.sparkSession, df.sparkSession.table(name)
    in_range = (F.col("requestdate") >= F.lit(str(start)).cast("date")) & (F.col("requestdate") < F.lit(str(end)).cast("date"))
    # dates are read off the partitions, at most one per day of the range
    before = {r[0] for r in saved.where(in_range).select("requestdate").distinct().collect()}
    rows = df.select(*saved.columns).hint("rebalance", "requestdate")
    # inserts into catalog tables follow the session's setting, not the writer's option
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    for day in before - {r[0] for r in df.select("requestdate").distinct().collect()}:
        materialize_date(df.limit(0), name, "", day)


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Store a report query as a reusable catalog view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def table_statistics(spark: SparkSession, name: str, ndv_error: float = 0.02) -> DataFrame:
    """Compute and read back table and column statistics of a catalog table.

    ``ANALYZE TABLE ... FOR ALL COLUMNS`` scans the table once and stores
    row count, NULL counts, distinct-value estimates and maximum lengths in
    the catalog, where the cost-based optimizer and users can read them.
    Distinct counts come from HyperLogLog++ sketches, run here at
    ``ndv_error`` relative standard deviation (so a 10% miss is a
    five-sigma event at the default).  The result has one row per column.
    """
    key = "spark.sql.statistics.ndv.maxError"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(ndv_error))
    try:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    stats = info.get("Statistics", "")
    rows = None
    for part in stats.split(","):
        part = part.strip()
        if part.endswith("rows"):
            rows = int(part.split()[0])
    records = []
    for field in spark.table(name).schema.fields:
        desc = {
            r.info_name: r.info_value
            for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name} `{field.name}`").collect()
        }
        is_text = field.dataType.simpleString() == "string"
        records.append(
            (
                field.name,
                rows,
                _as_int(desc.get("num_nulls")),
                _as_int(desc.get("distinct_count")),
                _as_int(desc.get("max_col_len")) if is_text else None,
            )
        )
    return spark.createDataFrame(
        records,
        "column_name string, row_count bigint, null_count bigint, distinct_count bigint, max_len bigint",
    )


def _as_int(text):
    if text is None or text == "NULL":
        return None
    try:
        return int(text)
    except ValueError:
        return None
