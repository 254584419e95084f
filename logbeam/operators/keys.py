"""Object-key paths: levels, prefix and leaf, depth, and distinct key areas.

Keys name a lake layout, ``<storage area>/<zone>/<database>/<area>/<table>/...``;
these operators name those levels and list which combinations occur.
Distinct listings deduplicate map-side first, so a hot key costs one row
per partition in the shuffle, not one per request.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions import keys as K
from logbeam.operators.filters import on_dates

LEVEL_NAMES = ("level_1", "level_2", "level_3", "level_4", "level_5")


def key_levels(df: DataFrame, names: Sequence[str] = LEVEL_NAMES, missing: str | None = None) -> DataFrame:
    """Add one column per leading key segment, named by ``names``.

    A key with fewer segments gets NULL there, or ``missing`` if given.
    """
    key = F.col("key")
    return df.withColumns(
        {name: K.segment(key, i, missing) for i, name in enumerate(names, start=1)}
    )


def key_prefix(df: DataFrame) -> DataFrame:
    """Add ``prefix`` (through the last '/') and ``stop_pos`` (its length)."""
    p = K.prefix(F.col("key"))
    return df.withColumns({"prefix": p, "stop_pos": F.length(p)})


def key_leaf(df: DataFrame) -> DataFrame:
    """Add ``file`` (last segment), ``file_length`` and ``slash_file``.

    ``slash_file`` is '/' plus the file, or '' when the key has no '/' or
    ends in one.
    """
    key = F.col("key")
    leaf = K.leaf(key)
    slash_file = F.when(
        key.contains("/") & (F.length(leaf) > 0), F.concat(F.lit("/"), leaf)
    ).otherwise(F.when(key.isNotNull(), F.lit("")))
    return df.withColumns({"file": leaf, "file_length": F.length(leaf), "slash_file": slash_file})


def key_depth(df: DataFrame) -> DataFrame:
    """Add ``key_split`` (all segments) and ``depth`` (their number)."""
    key = F.col("key")
    return df.withColumns({"key_split": K.segments(key), "depth": K.depth(key).cast("int")})


def distinct_keys(logs: DataFrame) -> DataFrame:
    """Each distinct key once."""
    return logs.select("key").distinct()


def key_parts(logs: DataFrame) -> DataFrame:
    """Per distinct key: prefix, stop_pos, file, file_length, slash_file, depth.

    ``prefix || file == key`` for every key.
    """
    return (
        distinct_keys(logs)
        .transform(key_prefix)
        .transform(key_leaf)
        .withColumn("depth", K.depth(F.col("key")).cast("int"))
        .select("key", "prefix", "stop_pos", "file", "file_length", "slash_file", "depth")
    )


def key_levels_table(logs: DataFrame) -> DataFrame:
    """Per distinct key, its segments 1 to 5 as ``level_1`` .. ``level_5``."""
    return key_levels(distinct_keys(logs))


def top_level_systems(logs: DataFrame) -> DataFrame:
    """Distinct first key segments, as ``db_system``."""
    return logs.select(K.segment(F.col("key"), 1).alias("db_system")).distinct()


TABLE_PATH_NAMES = ("db_system", "db_zone", "db_source_system", "db_folder", "db_table")


def table_paths(logs: DataFrame, dates: Iterable, max_length: int = 50) -> DataFrame:
    """Distinct system/zone/source/folder/table paths seen on ``dates``.

    Absent levels are ``''``, so shallow keys stay, with ``length`` 0;
    paths whose table name is ``max_length`` characters or longer are left out.
    """
    key = F.col("key")
    levels = [K.segment(key, i, "").alias(n) for i, n in enumerate(TABLE_PATH_NAMES, start=1)]
    return (
        on_dates(logs, dates)
        .select(*levels)
        .withColumn("length", F.length("db_table"))
        .where(F.col("length") < F.lit(max_length))
        .distinct()
    )


AREA_NAMES = ("storage_area", "zone", "database", "database_area")


def storage_areas(logs: DataFrame, exclude_zones: Iterable[str] = ()) -> DataFrame:
    """Distinct storage area, zone, database and area outside ``exclude_zones``.

    Keys without a zone level are dropped too.
    """
    key = F.col("key")
    levels = [K.segment(key, i).alias(n) for i, n in enumerate(AREA_NAMES, start=1)]
    zones = list(exclude_zones)
    keep = F.col("zone").isNotNull()
    if zones:
        keep = keep & ~F.col("zone").isin(zones)
    return logs.select(*levels).where(keep).distinct()


def _in_zone(logs: DataFrame, zone: str) -> DataFrame:
    return logs.where(K.segment(F.col("key"), 2) == F.lit(zone))


def zone_databases(logs: DataFrame, zone: str) -> DataFrame:
    """Distinct (database, database_area) of one zone, compared exactly."""
    key = F.col("key")
    return (
        _in_zone(logs, zone)
        .select(K.segment(key, 3).alias("database"), K.segment(key, 4).alias("database_area"))
        .distinct()
    )


def zone_keys(logs: DataFrame, zone: str) -> DataFrame:
    """Distinct keys of one zone."""
    return _in_zone(logs, zone).select("key").distinct()
