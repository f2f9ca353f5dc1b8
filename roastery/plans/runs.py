"""Runnable jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and ``root``, the folder holding the
raw ``outlets``, ``menu``, ``receipts`` and ``reviews`` tables, runs a job
into a fresh warehouse folder under the session's shared checkpoint folder,
and returns what the job reports or what it stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.scope import Scope
from roastery.functions.times import as_date, parse_time
from roastery.operators import models
from roastery.plans import audit, extract, history_jobs, ingest, stage, star, totals, validate
from roastery.plans.concurrent import run_all
from roastery.plans.layout import OperationalStore, Warehouse
from roastery.reports import DEFAULT_AS_OF
from roastery.reports import revenue_by_store as revenue_by_store_report
from roastery.schemas import RAW_TABLES, RECEIPTS, STAR_TABLES
from roastery.session import run_folder, use_utc
from roastery.sources.csv import read_csv, write_csv
from roastery.sources.raw import RawTables
from roastery.sources.tables import read_partitioned, write_partitioned, write_replace

TABLES = ["outlets", "menu", "receipts", "reviews"]


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(run_folder(spark, name))


def raw_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, root)
    return {name: raw[name] for name in TABLES}


def stage_raw(spark: SparkSession, root: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Stage the raw tables directly (typed, tokens removed), skipping the file hops."""
    run_all({
        name: (lambda name=name, df=df: stage.stage_frame(
            ingest.typed_operational(df, RAW_TABLES[name]), wh, name))
        for name, df in raw_sources(spark, root).items()
    })
    return star.staged_sources(spark, wh)


def ingest_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full ingest of the four raw tables into operational tables."""
    wh = new_warehouse(spark, "ingest")
    out = ingest.ingest(spark, raw_sources(spark, root), OperationalStore(wh), Scope.full())
    return out.select("table_name", "rows_read", "rows_written")


def ingest_interval(spark: SparkSession, root: str, start: str = "2024-03-05 08:00:00",
                    end: str = "2024-03-05 09:00:00") -> DataFrame:
    """Hourly ingest: append the rows of [start, end) to the operational tables."""
    wh = new_warehouse(spark, "ingest-interval")
    out = ingest.ingest(spark, raw_sources(spark, root), OperationalStore(wh),
                        Scope.interval(start, end))
    return out.select("table_name", "rows_in_scope")


def _ingested(spark: SparkSession, root: str, name: str) -> OperationalStore:
    wh = new_warehouse(spark, name)
    store = OperationalStore(wh)
    ingest.ingest(spark, raw_sources(spark, root), store, Scope.full())
    return store


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full extract: every operational table to a CSV snapshot."""
    store = _ingested(spark, root, "extract")
    return extract.extract(spark, store, TABLES, Scope.full())


def extract_previous_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily extract of the day before ``as_of`` to dated CSV files."""
    store = _ingested(spark, root, "extract-day")
    return extract.extract(spark, store, TABLES, Scope.previous_day(as_of))


def stage_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full staging of the CSV snapshots into stg_<table>."""
    store = _ingested(spark, root, "stage")
    extract.extract(spark, store, TABLES, Scope.full())
    return stage.stage(spark, store.warehouse, TABLES)


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the four warehouse tables from staging, full load."""
    wh = new_warehouse(spark, "star")
    sources = stage_raw(spark, root, wh)
    return star.build_star(spark, wh, sources, Scope.full())


def build_star_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild only the day before ``as_of`` in the four warehouse tables."""
    wh = new_warehouse(spark, "star-day")
    sources = stage_raw(spark, root, wh)
    star.build_star(spark, wh, sources, Scope.full())
    scope = Scope.previous_day(as_of)
    return star.build_star(spark, wh, star.staged_sources(spark, wh, scope), scope)


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the six mart tables from the stored star."""
    wh = new_warehouse(spark, "marts")
    star.build_star(spark, wh, stage_raw(spark, root, wh), Scope.full())
    return star.build_marts(spark, wh)


def distinct_receipts_any_range(spark: SparkSession, root: str,
                                lengths: tuple[int, ...] = (7, 28, 91, 364)) -> DataFrame:
    """Estimated receipts of each store in the last 7, 28, 91 and 364 days of sales, from stored daily sketches."""
    wh = new_warehouse(spark, "receipts")
    star.build_star(spark, wh, stage_raw(spark, root, wh), Scope.full())
    sketches = totals.refresh_receipt_sketches(spark, wh)
    last = sketches.agg(F.to_date(F.max("transaction_date")).alias("last_day"))
    ranges = last.select(F.explode(F.array(*map(F.lit, lengths))).alias("n"), "last_day")
    return totals.distinct_receipts(sketches, ranges.withColumn("first_day", F.expr("date_sub(last_day, n - 1)")))


def refresh(spark: SparkSession, sources: dict[str, DataFrame], wh: Warehouse,
            store: OperationalStore | None = None, full_load: bool = True,
            as_of: str | None = None, mode: str | None = None) -> DataFrame:
    """Raw tables to marts in one call: ingest, extract, stage, model, report.

    The run date is resolved once, in UTC, before any step runs, and every
    step uses it: a full load takes all rows; otherwise each step takes the
    day before the run date and replaces that day, so a repeated run
    changes nothing. Any failure raises and stops the run. Rows that land
    after their day was taken are picked up by ``catch_up``.
    """
    run_date = as_date(as_of)
    scope = Scope.full() if full_load else Scope.previous_day(run_date)
    day = None if scope.is_full else scope.days[0]
    store = store or OperationalStore(wh)
    tables = list(sources)
    ingest.ingest(spark, sources, store, scope, None if scope.is_full else "replace_days")
    extract.extract(spark, store, tables, scope)
    stage.stage(spark, wh, tables, day, None if scope.is_full else "replace_days")
    star.build_star(spark, wh, star.staged_sources(spark, wh, scope), scope, mode)
    star.build_marts(spark, wh)
    return spark.read.parquet(wh.mart("revenue_perbulan"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end refresh; returns the stored monthly revenue mart."""
    wh = new_warehouse(spark, "refresh")
    return refresh(spark, raw_sources(spark, root), wh)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-table load audit of a full load, stored as a table and read back."""
    wh = new_warehouse(spark, "audit")
    path = wh.table("load_audit")
    audit.store_audit(audit.load_audit(raw_sources(spark, root), Scope.full()), path)
    return spark.read.parquet(path).select(*audit.TABLE_COLUMNS)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined sales lines with the first reason each fails."""
    wh = new_warehouse(spark, "quarantine")
    raw = RawTables(spark, root)
    validate.quarantine_sales(spark, wh, raw.receipts, raw.menu)
    return validate.read_quarantine(spark, wh)


def store_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned store table; the second merge of the same records changes nothing."""
    wh = new_warehouse(spark, "store-history")
    path = wh.table("store_history")
    outlets = RawTables(spark, root).outlets
    history_jobs.merge_store_history_table(spark, path, outlets)
    return history_jobs.merge_store_history_table(spark, path, outlets)


def menu_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current product table after merging the menu (twice: the rerun is a no-op)."""
    wh = new_warehouse(spark, "menu-latest")
    path = wh.table("menu_current")
    menu = RawTables(spark, root).menu
    history_jobs.merge_menu_table(spark, path, menu)
    return history_jobs.merge_menu_table(spark, path, menu)


def csv_export_full(spark: SparkSession, root: str) -> DataFrame:
    """Export the menu as a CSV snapshot and read it back by header."""
    wh = new_warehouse(spark, "csv-export")
    path = wh.extract("menu")
    write_csv(RawTables(spark, root).menu, path)
    return read_csv(spark, path, RAW_TABLES["menu"])


def csv_export_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Export the sales lines of the day before ``as_of`` as a dated CSV; read back."""
    wh = new_warehouse(spark, "csv-export-day")
    scope = Scope.previous_day(as_of)
    receipts = RawTables(spark, root).receipts
    path = wh.extract("receipts", scope.days[0])
    write_csv(receipts.where(scope.predicate(parse_time("transaction_date"))), path)
    return read_csv(spark, path, RECEIPTS)


def table_sink_replace(spark: SparkSession, root: str) -> DataFrame:
    """Write the revenue report to a table twice (create, then replace); read back."""
    wh = new_warehouse(spark, "table-sink")
    path = wh.mart("total_revenue")
    report = revenue_by_store_report(spark, root)
    write_replace(report, path)
    write_replace(report, path)
    return spark.read.parquet(path)


def partitioned_sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the sales fact twice to an empty day-partitioned table; read back."""
    wh = new_warehouse(spark, "append")
    path = wh.star("fact_sales")
    raw = RawTables(spark, root)
    spec = STAR_TABLES["fact_sales"]
    fact = models.fact_sales(raw.receipts, raw.menu)
    write_partitioned(fact, path, spec.time_col, "append")
    write_partitioned(fact, path, spec.time_col, "append")
    return read_partitioned(spark, path, spec)
