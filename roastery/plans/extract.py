"""Extract operational tables to headered CSV snapshots.

A full extract writes ``<table>.csv``; a daily extract writes the day
before the run date to ``<table>-<day>.csv``, header only when the day is
empty. The files are compressed (gzip), which Spark and most tools read as they
are. The day filter is evaluated where the rows live: pushed into the
Parquet scan or into the database's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.functions.scope import Scope
from roastery.plans.concurrent import run_all
from roastery.plans.layout import OperationalStore
from roastery.schemas import RAW_TABLES
from roastery.sources.csv import write_csv

SUMMARY = "table_name string, rows_written bigint"


def extract(spark: SparkSession, store: OperationalStore, tables: list[str],
            scope: Scope = Scope.full()) -> DataFrame:
    """Export each table's rows in scope; one summary row per table."""
    if not scope.is_full and len(scope.days) != 1:
        raise ValueError("a daily extract covers exactly one day")
    day = None if scope.is_full else scope.days[0]
    jobs = {
        name: (lambda name=name: write_csv(store.read(spark, RAW_TABLES[name], scope),
                                           store.warehouse.extract(name, day), "gzip"))
        for name in tables
    }
    return spark.createDataFrame(run_all(jobs), SUMMARY)
