"""Finding the rows in which two stored copies of a table differ.

Each copy is first reduced to a fingerprint per day: the number of its rows and
two sums of row hashes, which neither the order of rows nor their files change.
Only days whose fingerprints differ are then read again and compared row by
row, so a check of equal copies never shuffles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.plans.compaction import on_days
from roastery.schemas import EVENT_DATE, TableSpec
from roastery.sources.tables import read_partitioned


def fingerprints(table: DataFrame, columns: list[str]) -> DataFrame:
    def total(seed: int) -> F.Column:
        return F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))

    return table.groupBy(EVENT_DATE).agg(F.struct(F.count("*"), total(0), total(1)).alias("print"))


def differing_days(one: DataFrame, other: DataFrame, columns: list[str]) -> list:
    """Days on which two tables hold different rows, None for rows without a time; at most one per calendar day."""
    a, b = fingerprints(one, columns), fingerprints(other, columns)
    both = a.unionByName(b).groupBy(EVENT_DATE).agg(F.count("*").alias("n"), F.count_distinct("print").alias("prints"))
    return [r[0] for r in both.where("n = 1 or prints = 2").select(EVENT_DATE).collect()]


def differing_rows(spark: SparkSession, one: str, other: str, spec: TableSpec) -> DataFrame:
    """Each distinct row that two day-partitioned tables don't hold equally often, with copies_a and copies_b."""
    tables = [read_partitioned(spark, path, spec) for path in (one, other)]
    days = differing_days(*tables, spec.names)
    a, b = (t.where(on_days(days)).select(*spec.names, *(F.lit(int(i == j)).alias(c) for j, c in enumerate("ab")))
            for i, t in enumerate(tables))
    counted = a.unionByName(b).groupBy(*spec.names).agg(F.sum("a").alias("copies_a"), F.sum("b").alias("copies_b"))
    return counted.where("copies_a <> copies_b")
