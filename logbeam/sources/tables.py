"""Parquet datasets and catalog tables of typed access-log rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_logs(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Read a partitioned Parquet log dataset, or one file or folder of it.

    ``base_path`` names the dataset root when ``path`` points inside it, so
    the partition columns (``requestdate``, ``requesthour``) are kept.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_file_subset(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Read the Parquet files found under ``root``, keeping partition columns.

    With ``max_files`` only the first that many files in path order are
    read.  The file listing itself is a distributed Spark job over the
    file index (``binaryFile`` metadata, no contents), so only the chosen
    paths - at most ``max_files`` strings - reach the driver; ``root`` is
    passed as the base path, so ``name=value`` folders still become columns.
    """
    if max_files is None:
        return spark.read.parquet(root)
    listing = _parquet_listing(spark, root).select("path").orderBy("path").limit(int(max_files))
    paths = [row.path for row in listing.collect()]
    if not paths:
        raise FileNotFoundError(f"no Parquet files under {root}")
    return spark.read.option("basePath", root).parquet(*paths)


def _parquet_listing(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
    )


def file_bytes(spark: SparkSession, root: str, max_files: int | None = None) -> int:
    """Total size of the Parquet files under ``root`` (the first ``max_files`` in path order).

    Only file metadata is listed; contents are not read.
    """
    listing = _parquet_listing(spark, root).select("path", "length")
    if max_files is not None:
        listing = listing.orderBy("path").limit(int(max_files))
    total = listing.agg(F.sum("length")).first()[0]
    return int(total or 0)


def read_log_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of a catalog table (all by default)."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def query_logs(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ad hoc SQL, CTEs included, over DataFrames bound to view names.

    ``query_logs(spark, "SELECT count(*) FROM logs", logs=df)``.  The views
    are session-scoped temporary views.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the path of the file each row was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
