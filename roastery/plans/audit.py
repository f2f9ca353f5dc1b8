"""Load audit: rows read, in scope, rejected and kept per source table.

One aggregate pass per table counts everything with conditional counts; the
sales check for a known product is a join against the menu's distinct ids
(a list bounded by the product range), so each sale is counted once however
many menu rows its product has. The audit is stored as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.scope import Scope
from roastery.operators import models
from roastery.operators.quality import known_products
from roastery.sources.tables import write_replace

TABLE_COLUMNS = ["table_name", "rows_read", "rows_in_scope", "rows_rejected", "rows_kept"]


def _audit(name: str, df: DataFrame, in_scope: Column, kept: Column) -> DataFrame:
    out = df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_scope).alias("rows_in_scope"),
        F.count_if(in_scope & kept).alias("rows_kept"),
    )
    return out.select(
        F.lit(name).alias("table_name"),
        "rows_read",
        "rows_in_scope",
        (F.col("rows_in_scope") - F.col("rows_kept")).alias("rows_rejected"),
        "rows_kept",
    )


def load_audit(sources: dict[str, DataFrame], scope: Scope = Scope.full()) -> DataFrame:
    """One row per source table: read, in scope, rejected and kept by its model."""
    parts = []
    for name, rows, model in (
        ("outlets", models.store_rows, "dim_store"),
        ("menu", models.product_rows, "dim_product"),
        ("reviews", models.rating_rows, "dim_rating"),
    ):
        typed = rows(sources[name])
        ok = models.all_present(*models.REQUIRED[model])
        parts.append(_audit(name, typed, scope.predicate("created_at"), ok))
    sales = models.sales_rows(sources["receipts"]).join(
        known_products(sources["menu"]), "product_id", "left"
    )
    ok = models.all_present(*models.REQUIRED["fact_sales"]) & F.col("_known").isNotNull()
    parts.append(_audit("receipts", sales, scope.predicate("transaction_date"), ok))
    return reduce(DataFrame.unionByName, parts)


def store_audit(audit: DataFrame, path: str) -> int:
    """Store the audit as a table, replacing the previous one."""
    return write_replace(audit, path)
