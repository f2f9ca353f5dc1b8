"""Merge jobs for the versioned store table and the current menu.

A merge reads the stored table, unions the new records, re-derives the
result and replaces the table. The merged result is checkpointed into the
session's shared checkpoint folder first, which cuts its lineage to the
stored table, so the overwrite never deletes files the plan still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators.history import merge_menu, merge_store_history
from roastery.session import checkpoint_root
from roastery.sources.tables import read_if_exists


def _replace(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    checkpoint_root(spark)
    stable = merged.checkpoint(eager=True)
    stable.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_store_history_table(spark: SparkSession, path: str, outlets: DataFrame) -> DataFrame:
    """Upsert outlets records into the versioned store table at ``path``."""
    merged = merge_store_history(read_if_exists(spark, path), outlets)
    return _replace(spark, merged, path)


def merge_menu_table(spark: SparkSession, path: str, menu: DataFrame) -> DataFrame:
    """Upsert menu records into the current product table at ``path`` by product id."""
    merged = merge_menu(read_if_exists(spark, path), menu)
    return _replace(spark, merged, path)
