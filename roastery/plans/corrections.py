"""Setting stored data right: faulty file drops replaced, and people's reviews removed on request.

Both jobs find the days that they touch in each layer, rewrite only those, and
rebuild the reports that depend on them. Repeating a job changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import marts, models
from roastery.plans import star
from roastery.plans.compaction import on_days
from roastery.plans.ingest import typed_operational
from roastery.plans.layout import Warehouse
from roastery.plans.rewrite import days_of, finish_rewrites, rewrite_days
from roastery.plans.stage import read_staging, staged_spec
from roastery.plans.totals import refresh_totals
from roastery.schemas import EVENT_DATE, RAW_TABLES, STAR_TABLES, TableSpec
from roastery.session import run_folder, use_utc
from roastery.sources.csv import read_csv, write_csv
from roastery.sources.tables import read_partitioned

LAYER_COUNTS = "layer string, rows_before bigint, rows_removed bigint, rows_left bigint"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that it outlives what it was read from."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_drops(hours: list[dt.datetime]) -> Column:
    """Whether a row landed in one of the hourly file drops; the bounds let scans skip other files."""
    landed = F.col("landed_at")
    return ((landed >= F.lit(min(hours))) & (landed < F.lit(max(hours) + dt.timedelta(hours=1)))
            & F.date_trunc("hour", landed).isin(hours))


def replace_drops(spark: SparkSession, wh: Warehouse, corrected: DataFrame, hours: list[dt.datetime]) -> DataFrame:
    """Put the correct rows of the sales file drops of ``hours`` in place of those taken earlier.

    ``corrected`` holds raw sales lines, of which those of these drops count.
    Returns, for each sale day on which the fact had or has rows from them,
    lines_before, lines_after, revenue_before and revenue_after of the whole
    day. CSV extracts are snapshots of their time and stay as they are.
    """
    use_utc(spark)
    spec = staged_spec("receipts")
    for path in (wh.operational("receipts"), wh.staging("receipts"), wh.star("fact_sales")):
        finish_rewrites(spark, path)
    staged = read_partitioned(spark, wh.staging("receipts"), spec)
    menu = read_staging(spark, wh, "menu")
    old = staged.where(in_drops(hours)).drop(EVENT_DATE)
    new = typed_operational(corrected.where(in_drops(hours)), RAW_TABLES["receipts"])
    both = _stored(old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True))), "drops")
    days = days_of(both, spec.time_col)
    sold = [d for d in days if d is not None]
    reached = models.fact_sales(both, menu).select(F.to_date("transaction_date").alias("sale_date")).distinct()

    def summary(suffix: str) -> DataFrame:
        return star.daily_fact_summary(spark, wh).where(F.col("sale_date").isin(sold)).select(
            "sale_date", F.col("lines").alias(f"lines_{suffix}"), F.col("revenue").alias(f"revenue_{suffix}"))

    before = _stored(summary("before"), "fact-days")
    if days:
        kept = staged.where(on_days(days)).where(~in_drops(hours)).drop(EVENT_DATE)
        rows = rewrite_days(spark, wh.operational("receipts"), kept.unionByName(both.where("is_new").drop("is_new")),
                            spec.time_col, days, wh.staging("receipts"))
        rewrite_days(spark, wh.star("fact_sales"), models.fact_sales(rows, menu), "transaction_date", sold)
        star.build_marts(spark, wh, sales=refresh_totals(spark, wh))
    return (reached.join(before, "sale_date", "left").join(summary("after"), "sale_date", "left")
            .select("sale_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_before", "lines_after")),
                    "revenue_before", "revenue_after"))


def erase_reviewers(spark: SparkSession, wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Remove every review of the people named in ``requests`` (store_id, first_name) from all that is stored.

    A name matches whatever its letter case and the spaces around it. Rows
    without a store or name stay. Returns rows_before, rows_removed and
    rows_left of each layer that holds single reviews. Only days with such
    reviews are rewritten, in files that no longer hold them.
    """
    use_utc(spark)

    def person(name: str) -> Column:
        return F.lower(F.trim(name))

    people = _stored(requests.select(F.col("store_id"), person("first_name").alias("person"))
                     .where("store_id is not null and person is not null").distinct(), "requests")

    def split(rows: DataFrame, how: str) -> DataFrame:
        keyed = rows.withColumn("person", person("first_name"))
        return keyed.join(people, ["store_id", "person"], how).select(*rows.columns)

    def counted(layer: str, before: int, removed: int) -> tuple[str, int, int, int]:
        return layer, before, removed, before - removed

    counts = []
    for layer, path, spec in (("operational", wh.operational("reviews"), staged_spec("reviews")),
                              ("staging", wh.staging("reviews"), staged_spec("reviews")),
                              ("dimension", wh.star("dim_rating"), STAR_TABLES["dim_rating"])):
        finish_rewrites(spark, path)
        rows = read_partitioned(spark, path, spec)
        gone = split(rows, "left_semi").groupBy(EVENT_DATE).count().collect()  # one row for each day at most
        counts.append(counted(layer, rows.count(), sum(r["count"] for r in gone)))
        if days := [r[EVENT_DATE] for r in gone]:
            rewrite_days(spark, path, split(rows.where(on_days(days)), "left_anti").drop(EVENT_DATE), spec.time_col, days)
    counts.append(counted("extract", *_erase_from_extract(spark, wh.extract("reviews"), staged_spec("reviews"), split)))
    star.build_marts(spark, wh, [name for name in marts.MART_TABLES if name.startswith("rating")])
    return spark.createDataFrame(counts, LAYER_COUNTS)


def _erase_from_extract(spark: SparkSession, path: str, spec: TableSpec, split) -> tuple[int, int]:
    """Rewrite a CSV snapshot without the rows to remove; return its rows before and those removed."""
    rows = read_csv(spark, path, spec, multiline=True)
    before = rows.count()
    left = _stored(split(rows, "left_anti"), "extract-left")
    removed = before - left.count()
    if removed:
        write_csv(left, path, "gzip")
    return before, removed
