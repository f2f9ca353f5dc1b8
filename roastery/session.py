"""Session settings the warehouse relies on, and the shared work folder.

All times in the warehouse are UTC: day boundaries, calendar months and
hours are computed in the session time zone, so every job pins it to UTC.
Times are stored as Parquet's own timestamps. Unlike Spark's older default
(INT96), they have minima and maxima, by which scans skip row groups, and are
quicker to write and read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
STORED_TIMES = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and how times are stored (idempotent); return the session."""
    for name, value in (("spark.sql.session.timeZone", UTC), STORED_TIMES):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach
    (HDFS, an object store, a shared mount). Only a local-mode session
    with no setting gets a fresh folder of its own, which is then
    registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder shared by "
            "all executors before running jobs that write intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="roastery-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/roastery/{name}-{uuid.uuid4().hex[:12]}"
