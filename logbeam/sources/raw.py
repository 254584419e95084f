"""Raw access-log text, delivered as files in one folder per day.

The log service writes files under ``<root>/<yy-MM-dd>/``, named by
delivery time.  A line can arrive in a later day's folder than the day of
its request, so folder membership and request date differ for late lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDER_FORMAT = "%y-%m-%d"


def as_date(value) -> dt.date:
    """A date from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_folders(start, end) -> list[str]:
    """Folder names ``yy-MM-dd`` of the days in ``[start, end)``.

    Equal dates mean that one day; a reversed range means no day.
    """
    first, last = as_date(start), as_date(end)
    if first == last:
        return [first.strftime(FOLDER_FORMAT)]
    days = (last - first).days
    return [(first + dt.timedelta(days=i)).strftime(FOLDER_FORMAT) for i in range(max(days, 0))]


def folder_date(folder):
    """A ``yy-MM-dd`` folder name as a date in the 2000s, NULL if it does not read."""
    return F.try_to_date(F.concat(F.lit("20"), folder), "yyyy-MM-dd")


def read_raw_logs(spark: SparkSession, paths: str | Sequence[str], with_source: bool = False) -> DataFrame:
    """One row per text line of the files under ``paths`` (folders or globs).

    With ``with_source`` the result also has ``log_folder`` (the file's
    parent folder name) and ``log_file`` (its name), taken from Spark's
    file metadata column.  A path that does not exist fails the read.
    """
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField("value", T.StringType())]))
    lines = spark.read.text(list(paths))
    if not with_source:
        return lines
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/", -1)
    return lines.select(
        F.element_at(parts, -2).alias("log_folder"),
        F.element_at(parts, -1).alias("log_file"),
        "value",
    )


def read_raw_range(spark: SparkSession, root: str, start, end, with_source: bool = False) -> DataFrame:
    """Lines of the day folders for ``[start, end)`` under ``root``, in one scan.

    Equal dates read one day and a reversed range reads nothing.  Every
    folder of the range must exist: a missing one fails the read before
    any job runs, so callers never write a partial range.
    """
    root = root.rstrip("/")
    folders = [f"{root}/{name}" for name in day_folders(start, end)]
    if not folders:
        schema = "value string"
        if with_source:
            schema = "log_folder string, log_file string, value string"
        return spark.createDataFrame([], schema)
    return read_raw_logs(spark, folders, with_source=with_source)
