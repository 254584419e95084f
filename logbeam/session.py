"""Session settings every job relies on, and the shared work folder.

All time arithmetic is in UTC: request dates and hours are UTC dates and
hours, whatever offset a log line carries.  Jobs that write intermediate
tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and hours are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a cluster the session must name one: intermediate results must land
    on storage every executor can reach.  A local-mode session without one
    (a single machine, e.g. a notebook) gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before "
                "running jobs that write intermediate tables"
            )
        path = tempfile.mkdtemp(prefix="logbeam-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Nothing is created here; writers create the folder on first write.
    """
    return f"{shared_dir(spark)}/logbeam-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
