"""Data-quality checks over the raw tables: profiles, validation, duplicates, lateness.

All checks are single-pass aggregates or joins against small id lists, so
they run over the whole raw tables with one shuffle at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.nulls import is_missing_text
from roastery.functions.scope import Scope
from roastery.functions.times import is_unparseable, parse_time
from roastery.operators.models import evaluated_once
from roastery.schemas import RAW_TABLES, RECEIPTS

LATE_AFTER_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000

# Validation reasons for raw sales lines, in the order they are checked.
SALES_REASONS = (
    "missing_transaction_id",
    "missing_time",
    "bad_time",
    "missing_store",
    "missing_product",
    "missing_qty",
    "unknown_product",
    "bad_qty",
)


def filter_interval(receipts: DataFrame, start, end) -> DataFrame:
    """Raw sales lines whose parsed time lies in [start, end), unchanged."""
    scope = Scope.interval(start, end)
    return receipts.where(scope.predicate(parse_time("transaction_date")))


def filter_previous_day(receipts: DataFrame, as_of) -> DataFrame:
    """Raw sales lines dated the UTC day before ``as_of``, unchanged."""
    scope = Scope.previous_day(as_of)
    return receipts.where(scope.predicate(parse_time("transaction_date")))


def require_not_null(receipts: DataFrame) -> DataFrame:
    """Raw sales lines with ids, quantity and non-token time text all present."""
    cond = (
        F.col("transaction_id").isNotNull()
        & F.col("store_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("transaction_qty").isNotNull()
        & ~is_missing_text("transaction_date")
    )
    return receipts.where(cond)


def parsed_times(receipts: DataFrame) -> DataFrame:
    """Each distinct non-NULL sale time text with its parsed UTC timestamp."""
    texts = receipts.select("transaction_date").where(F.col("transaction_date").isNotNull())
    return texts.distinct().select("transaction_date", parse_time("transaction_date").alias("parsed"))


def dedupe_receipts(receipts: DataFrame) -> DataFrame:
    """One row per identical sale line (NULL equals NULL), the earliest landed copy.

    Few lines have copies, so the rows are shuffled before they are grouped.
    Grouping them first would hold nearly every row of a file split in memory,
    which are many millions where files compress well.
    """
    keys = ["transaction_id", "transaction_date", "store_id", "product_id", "transaction_qty"]
    return receipts.repartition(*keys).groupBy(*keys).agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies")
    )


def known_products(menu: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids of the menu, flagged as known."""
    ids = menu.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.withColumn("_known", F.lit(True))


def validate_sales(receipts: DataFrame, menu: DataFrame) -> DataFrame:
    """Raw sales lines with ``reason``: the first failed check, or NULL when valid."""
    joined = receipts.join(known_products(menu), "product_id", "left")
    t = F.col("transaction_date")
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing_transaction_id")
        .when(is_missing_text(t), "missing_time")
        .when(parse_time(t).isNull(), "bad_time")
        .when(F.col("store_id").isNull(), "missing_store")
        .when(F.col("product_id").isNull(), "missing_product")
        .when(F.col("transaction_qty").isNull(), "missing_qty")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("transaction_qty") <= 0, "bad_qty")
    )
    return joined.select(*RECEIPTS.names, reason.alias("reason"))


def quarantine(receipts: DataFrame, menu: DataFrame) -> DataFrame:
    """Raw sales lines that fail a check, each with the first reason it fails."""
    return validate_sales(receipts, menu).where(F.col("reason").isNotNull())


def _column_profile(df: DataFrame, table: str) -> DataFrame:
    spec = RAW_TABLES[table]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, dtype in spec.columns:
        c = F.col(name)
        if name == spec.time_col:
            missing = is_missing_text(c) | parse_time(c).isNull()
            bad = is_unparseable(c)
        elif dtype.simpleString() == "string":
            missing, bad = is_missing_text(c), F.lit(False)
        elif dtype.simpleString() == "double":
            missing, bad = c.isNull() | F.isnan(c), F.lit(False)
        else:
            missing, bad = c.isNull(), F.lit(False)
        aggs.append(F.count_if(missing).alias(f"m_{name}"))
        aggs.append(F.count_if(bad).alias(f"u_{name}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', m_{n}, u_{n}" for n in spec.names)
    stacked = wide.selectExpr(
        "rows", f"stack({len(spec.names)}, {pairs}) AS (column_name, missing, unparseable)"
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("rows").cast("long"),
        F.col("missing").cast("long"),
        F.col("unparseable").cast("long"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and unparseable values per column of every raw table, one pass each."""
    parts = [_column_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(receipts: DataFrame, reviews: DataFrame, outlets: DataFrame,
                      menu: DataFrame) -> DataFrame:
    """Rows and distinct ids of sales and reviews pointing at unknown stores or products.

    Each referencing table is scanned once and its rows are counted by the ids
    that they name. Only these counts are joined (left) to the lists of known
    store and product ids, which gives every check's orphan rows and ids together.
    """
    stores = outlets.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    stores = stores.withColumn("_store_known", F.lit(True))
    products = menu.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    products = products.withColumn("_product_known", F.lit(True))

    def orphan(col: str, flag: str) -> F.Column:
        return F.col(col).isNotNull() & F.col(flag).isNull()

    sales = receipts.groupBy("store_id", "product_id").agg(F.count("*").alias("n")).join(stores, "store_id", "left")
    sales = sales.join(products, "product_id", "left")
    s = orphan("store_id", "_store_known")
    p = orphan("product_id", "_product_known")
    sales_counts = sales.agg(
        F.sum(F.when(s, F.col("n")).otherwise(0)).alias("store_rows"),
        F.countDistinct(F.when(s, F.col("store_id"))).alias("store_ids"),
        F.sum(F.when(p, F.col("n")).otherwise(0)).alias("product_rows"),
        F.countDistinct(F.when(p, F.col("product_id"))).alias("product_ids"),
    ).selectExpr(
        "stack(2, 'receipts.store_id', store_rows, store_ids, "
        "'receipts.product_id', product_rows, product_ids) AS (check_name, orphan_rows, orphan_ids)"
    )
    rated = reviews.groupBy("store_id").agg(F.count("*").alias("n")).join(stores, "store_id", "left")
    r = orphan("store_id", "_store_known")
    review_counts = rated.agg(
        F.sum(F.when(r, F.col("n")).otherwise(0)).alias("orphan_rows"),
        F.countDistinct(F.when(r, F.col("store_id"))).alias("orphan_ids"),
    ).select(F.lit("reviews.store_id").alias("check_name"), "orphan_rows", "orphan_ids")
    return sales_counts.unionByName(review_counts).select(
        "check_name", F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"), F.col("orphan_ids").cast("long")
    )


def _delay_micros(landed: F.Column, event: F.Column) -> F.Column:
    return F.unix_micros(landed) - F.unix_micros(event)


def late_rows_report(receipts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Late rows (landed over 24 hours after their event) per table and event day."""
    limit = LATE_AFTER_HOURS * MICROS_PER_HOUR

    def late(name: str, df: DataFrame, time_col: str) -> DataFrame:
        times = evaluated_once(df, parse_time(time_col).alias("t"), F.col("landed_at"))
        rows = times.select("t", _delay_micros(F.col("landed_at"), F.col("t")).alias("delay"))
        rows = rows.where(F.col("t").isNotNull() & (F.col("delay") > limit))
        out = rows.groupBy(F.to_date("t").alias("event_date")).agg(
            F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay")
        )
        # Whole hours, rounded down, in exact integer arithmetic.
        whole = F.col("max_delay") - F.pmod("max_delay", F.lit(MICROS_PER_HOUR))
        hours = (whole.cast("decimal(38,0)") / F.lit(MICROS_PER_HOUR)).cast("long")
        return out.select(
            F.lit(name).alias("table_name"),
            "event_date",
            "late_rows",
            hours.alias("max_delay_hours"),
        )

    return late("receipts", receipts, "transaction_date").unionByName(
        late("reviews", reviews, "created_at")
    )


def landing_volume(receipts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows and late rows per hourly file drop (landing hour) and table."""
    limit = LATE_AFTER_HOURS * MICROS_PER_HOUR

    def volume(name: str, df: DataFrame, time_col: str) -> DataFrame:
        t = parse_time(time_col)
        is_late = t.isNotNull() & (_delay_micros(F.col("landed_at"), t) > limit)
        return df.groupBy(F.date_trunc("hour", "landed_at").alias("landing_hour")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_late).alias("late_rows")
        ).select(F.lit(name).alias("table_name"), "landing_hour", "rows", "late_rows")

    return volume("receipts", receipts, "transaction_date").unionByName(
        volume("reviews", reviews, "created_at")
    )


def store_drop_gaps(store_hours: DataFrame, receipts: DataFrame, first: str, last: str) -> DataFrame:
    """Per store and day, the opening hours whose sales never landed in the next hour's file drop.

    Any landed line counts, whatever its sale time. Lines are reduced to
    distinct store-hours before they meet the opening hours.
    """
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)),
                     lambda h: (h >= F.col("opens_hour")) & (h < F.col("closes_hour")))
    days = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    due = (store_hours.select("store_id", "closed_from", hours.alias("hours"), days.alias("day"))
           .where(F.col("closed_from").isNull() | (F.col("day") < F.col("closed_from"))))
    sold = F.col("landed_at") - F.expr("interval 1 hour")
    landed = (receipts.where(F.col("store_id").isNotNull())
              .select("store_id", F.to_date(sold).alias("day"), F.hour(sold).alias("hour")).distinct()
              .groupBy("store_id", "day").agg(F.collect_list("hour").alias("landed")))
    missing = F.array_except("hours", F.coalesce("landed", F.array().cast("array<int>")))
    return (due.join(landed, ["store_id", "day"], "left")
            .select("store_id", "day", F.size("hours").alias("open_hours"), missing.alias("missing_hours"))
            .where(F.size("missing_hours") > 0))
