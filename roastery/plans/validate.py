"""Validate raw sales lines: valid rows to staging (stg_receipts), failing rows to quarantine.

Each row gets the first reason it fails (see ``SALES_REASONS``); the split is
one pass over the sales with a join against the menu's distinct product ids.
The validated rows are written once and both outputs are split from that
stored table, so the sales are scanned and checked a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators.quality import validate_sales
from roastery.plans.concurrent import run_all
from roastery.plans.ingest import typed_operational
from roastery.plans.layout import Warehouse
from roastery.plans.stage import stage_frame
from roastery.schemas import RECEIPTS
from roastery.sources.tables import write_replace


def quarantine_sales(spark: SparkSession, wh: Warehouse, receipts: DataFrame,
                     menu: DataFrame) -> DataFrame:
    """Write valid lines and the quarantine table; return the stored count per reason."""
    checked_path = wh.table("receipts_checked")
    validate_sales(receipts, menu).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    valid = checked.where(F.col("reason").isNull()).select(*RECEIPTS.names)
    bad = checked.where(F.col("reason").isNotNull())
    run_all({
        "staging": lambda: stage_frame(typed_operational(valid, RECEIPTS), wh, "receipts"),
        "quarantine": lambda: bad.write.mode("overwrite").parquet(wh.table("receipts_quarantine")),
    })
    counts = read_quarantine(spark, wh).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_replace(counts, wh.table("receipts_quarantine_counts"))
    return spark.read.parquet(wh.table("receipts_quarantine_counts"))


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.parquet(wh.table("receipts_quarantine"))
