"""Parquet table sinks and readers for the staging, warehouse and mart layers.

Warehouse tables are partitioned by ``event_date``, the UTC day of their time
column. Three write modes cover every load:

* ``replace``      – static overwrite: the table holds exactly the batch.
* ``append``       – adds the batch to what is there; nothing merges copies.
* ``replace_days`` – dynamic overwrite of the days the load covers; every
  other day is untouched, and a covered day left without rows is emptied.
  Rewriting the same days twice leaves the same table.

Before writing, rows are rebalanced on ``event_date`` (an adaptive-execution
hint that splits hot days and merges small ones), so each day gets a few
well-sized files instead of one file per task and day. Two other layouts save
time where they fit: ``spread`` for lists of few rows on many days, which would
else all be written by one task, and ``as_read`` for rows that are read day by
day already.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roastery.schemas import EVENT_DATE, TableSpec

MODES = ("replace", "append", "replace_days")
LAYOUTS = ("balanced", "spread", "as_read")


def partitioned_schema(spec: TableSpec) -> StructType:
    """The spec's schema plus the ``event_date`` partition column."""
    return StructType(list(spec.schema.fields) + [StructField(EVENT_DATE, DateType(), True)])


def new_observation() -> Observation:
    return Observation(f"rows_{uuid.uuid4().hex}")


def observed_metrics(obs: Observation) -> dict | None:
    """Metrics of an observation, or None if none arrived.

    That is so for a plan without partitions, which runs no task, but may also
    happen to a write that stored rows.
    """
    try:
        return dict(obs.get)
    except Exception:
        return None


class LostMetricsError(RuntimeError):
    """The write's row counts are lost, so it is not known which days are empty."""


def observed_rows(obs: Observation, again: Callable[[], int]) -> int:
    """Rows counted by an observation (``rows`` metric), or by ``again`` if its metrics are lost."""
    seen = observed_metrics(obs)
    return again() if seen is None else int(seen.get("rows", 0) or 0)


def _laid_out(df: DataFrame, layout: str = "balanced") -> DataFrame:
    if layout == "spread":
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, EVENT_DATE)
    return df if layout == "as_read" else df.hint("rebalance", EVENT_DATE)


def write_partitioned(
    df: DataFrame,
    path: str,
    time_col: str,
    mode: str = "replace",
    days: list[dt.date] | None = None,
    layout: str = "balanced",
) -> int:
    """Write ``df`` partitioned by the UTC day of ``time_col``; return rows written.

    The row count is observed on the write itself, so no second pass runs.
    ``replace_days`` requires ``days``, the whole UTC days the batch covers;
    rows outside them are left out, so no other day can be touched.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    out = df.withColumn(EVENT_DATE, F.to_date(F.col(time_col)))
    obs = new_observation()
    if mode == "replace_days":
        if not days:
            raise ValueError("replace_days needs the list of days the batch covers")
        out = out.where(F.col(EVENT_DATE).isin(list(days)))
    metrics = [F.count(F.lit(1)).alias("rows")]
    if mode == "replace_days":
        # One conditional count per covered day, gathered by the write itself.
        metrics += [F.count_if(F.col(EVENT_DATE) == F.lit(d)).alias(f"day_{i}")
                    for i, d in enumerate(days)]
    writer = _laid_out(out.observe(obs, *metrics), layout).write.partitionBy(EVENT_DATE)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    seen = observed_metrics(obs)
    if seen is None:
        if mode == "replace_days" and not out.isEmpty():
            raise LostMetricsError(f"{path}: the days are written, but emptied ones may keep old rows; run it again")
        seen = {"rows": out.count()}
    rows = int(seen.get("rows", 0) or 0)
    if mode == "replace_days":
        empty = df.sparkSession.createDataFrame([], df.schema)
        for i, day in enumerate(days):
            if not seen.get(f"day_{i}"):
                # A covered day left without rows: overwrite its partition with no rows.
                empty.write.mode("overwrite").parquet(f"{path}/{EVENT_DATE}={day.isoformat()}")
    return rows


def replace_present_days(df: DataFrame, path: str, time_col: str) -> None:
    """Replace the day partitions that ``df`` has rows for, that of rows without a time included."""
    out = df.withColumn(EVENT_DATE, F.to_date(F.col(time_col)))
    (_laid_out(out).write.partitionBy(EVENT_DATE).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_partitioned(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a day-partitioned table with its declared schema (works when empty)."""
    return spark.read.schema(partitioned_schema(spec)).option("basePath", path).parquet(path)


def read_days(
    spark: SparkSession, path: str, spec: TableSpec, first: dt.date, last: dt.date
) -> DataFrame:
    """Read only the partitions of days ``first``..``last``: partition pruning."""
    df = read_partitioned(spark, path, spec)
    return df.where(F.col(EVENT_DATE).between(F.lit(first), F.lit(last)))


def write_replace(df: DataFrame, path: str) -> int:
    """Create or replace an unpartitioned table (a mart); return rows written."""
    obs = new_observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return observed_rows(obs, lambda: df.sparkSession.read.schema(df.schema).parquet(path).count())


def write_unless_empty(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write the batch only when it has rows, so an empty batch keeps the old table.

    Emptiness is decided by ``isEmpty``, which stops at the first row found.
    """
    if df.isEmpty():
        return 0
    obs = new_observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return observed_rows(obs, df.count)
