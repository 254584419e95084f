"""Decisions about whole folders: which ones nobody uses, and which ones to grant access to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.operators.reports import live_object_inventory
from logbeam.session import ensure_checkpoint_dir

#: What each operation does to an object, for access grants.
ACCESS = {
    "read": ["REST.GET.OBJECT", "REST.HEAD.OBJECT"],
    "write": ["REST.PUT.OBJECT", "REST.PUT.PART", "REST.COPY.OBJECT", "REST.POST.UPLOAD"],
    "delete": ["REST.DELETE.OBJECT", "REST.POST.MULTI_OBJECT_DELETE", "BATCH.DELETE.OBJECT"],
}
#: An equals sign in a key, also percent-encoded once or twice.
EQUALS = "(?i:=|%(?:25)?3D)"
#: The leading folders of a key up to the first one that reads name=value.
HOME = rf"\A(?:(?!(?!{EQUALS})[^/]+?{EQUALS})[^/]*+/)*+"


def folders_of(path: Column) -> Column:
    """'' and every leading part of a path that ends in '/', each once."""
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")),
    )


def table_home(key: Column) -> Column:
    """Folders of a key before its first partition, each followed by '/'; '' if there are none."""
    return F.regexp_extract(key, HOME, 0)


def _highest(nodes: DataFrame, within: list[str]) -> DataFrame:
    """Rows whose parent folder is not among the rows; `within` names the columns that tell trees apart."""
    own, above = nodes.alias("own"), nodes.select(*within, "folder").alias("above")
    same = F.col("above.folder") == F.regexp_extract("own.folder", r"(?s)\A(.*/)?[^/]*/\z", 1)
    for column in within:
        same &= F.col(f"own.{column}").eqNullSafe(F.col(f"above.{column}"))
    return own.join(above, same & (F.col("own.folder") != ""), "left_anti")


def cold_folders(logs: DataFrame, since: str) -> DataFrame:
    """Folders in which no object was read or written at or after ``since``, each as high as possible.

    Objects are those that still exist by the log.  A folder is '' for the whole bucket
    or any leading part of a key that ends in '/'.  Figures are summed up per folder
    before folders are compared, so a busy bucket root costs one row per task.  Cold
    folders are checkpointed: each is compared with its parent, and the log is read once.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    used = F.greatest("last_written", "last_read")
    objects = live_object_inventory(logs).select("bucket", "size_bytes", used.alias("used"), F.explode(folders_of(F.col("key"))).alias("folder"))
    folders = objects.groupBy("bucket", "folder").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("total_bytes"), F.max("used").alias("last_used")
    )
    cold = folders.where(F.col("last_used").isNull() | (F.col("last_used") < F.lit(since).cast("timestamp")))
    return _highest(cold.checkpoint(), ["bucket"])


def folder_grants(logs: DataFrame) -> DataFrame:
    """The fewest folders that cover what each principal read, wrote or deleted, and no table it never used.

    A table's home is the folders before its first partition.  A folder is open to a principal
    if it so used every home below; the highest open folders are granted with their
    subfolders, named by the longest folder that their homes share.  Other used homes
    are granted alone.

    Requests are first reduced to the homes that each principal used, which are
    checkpointed: what follows grows with tables and principals, not with requests.
    Sessions of an assumed role count as the role.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    access = F.lit(None)
    for name, operations in ACCESS.items():
        access = F.when(F.col("operation").isin(operations), name).otherwise(access)
    role = F.regexp_extract("requester", r"(?s)\A(.*)/", 1)
    used = (
        logs.where(~F.col("key").isin("-", "") & ~F.col("requester").isin("-", ""))
        .where(F.col("httpstatus").rlike(r"\A2[0-9]{2}\z"))
        .select(
            F.when(F.contains("requester", F.lit(":assumed-role/")), role).otherwise(F.col("requester")).alias("principal"),
            "bucket", access.alias("access"), table_home(F.col("key")).alias("home"),
        )
        .where("access is not null")
        .distinct()
        .checkpoint()
    )
    below = F.explode(folders_of(F.col("home"))).alias("folder")
    existing = used.select("bucket", "home").distinct().select("bucket", below).groupBy("bucket", "folder").agg(F.count(F.lit(1)).alias("all_homes"))
    covered = used.select("principal", "bucket", "access", "home", below).groupBy("principal", "bucket", "access", "folder").agg(
        F.count(F.lit(1)).alias("homes"), F.min("home").alias("first"), F.max("home").alias("last"), F.max(F.expr("home = folder")).alias("is_home")
    )
    folders = covered.join(existing, ["bucket", "folder"])
    whole = _highest(folders.where("homes = all_homes"), ["principal", "bucket", "access"])
    # what the first and the last home in text order share, all homes between them share
    ends = F.array_intersect(folders_of(F.col("first")), folders_of(F.col("last")))
    columns = ["principal", "bucket", "access"]
    granted = whole.select(*columns, F.element_at(ends, -1).alias("folder"), F.lit(True).alias("subfolders"), "homes")
    alone = folders.where("is_home and homes < all_homes")
    return granted.union(alone.select(*columns, "folder", F.lit(False), F.lit(1).cast("long")))
