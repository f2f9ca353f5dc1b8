"""DuckDB SQL for the warehouse models, used to cross-check the Spark jobs.

The raw tables are registered as views named ``outlets``, ``menu``,
``receipts`` and ``reviews``. ``STAR_CTES`` is a ``WITH`` clause defining the
parsed raw tables and the four full-load models over them; report queries
append their own ``SELECT``. Money is exact decimal; rounded means use
integer arithmetic so ties round away from zero exactly as in Spark.
"""

from __future__ import annotations

from roastery.functions.nulls import NULL_TOKENS
from roastery.functions.times import DAY_FIRST_DASH, DAY_FIRST_SLASH, ISO_UTC_OR_OFFSET

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _full(regex: str) -> str:
    return regex.lstrip("^").rstrip("$")


def parse_time_sql(col: str) -> str:
    """DuckDB expression: lenient day-first parse of raw time text to naive UTC."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%d-%m-%Y %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '{_full(DAY_FIRST_DASH)}') THEN try_strptime({col}, '%d-%m-%Y') "
        f"WHEN regexp_full_match({col}, '{_full(DAY_FIRST_SLASH)}') "
        f"THEN try_strptime({col}, '%d/%m/%Y %H:%M') "
        f"WHEN regexp_full_match({col}, '{_full(ISO_UTC_OR_OFFSET)}') "
        f"THEN try_cast(try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END)"
    )


def untoken_sql(col: str) -> str:
    """DuckDB expression: the text, or NULL when it is a null token."""
    return f"(CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE {col} END)"


STAR_CTES = f"""
WITH
p_outlets AS (
  SELECT store_id, {untoken_sql('store_location')} AS store_location,
         {parse_time_sql('created_at')} AS created_at
  FROM outlets),
p_menu AS (
  SELECT product_id, {untoken_sql('product_category')} AS product_category,
         {untoken_sql('product_type')} AS product_type,
         {untoken_sql('product_detail')} AS product_detail,
         CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
         {parse_time_sql('created_at')} AS created_at
  FROM menu),
p_reviews AS (
  SELECT store_id, {untoken_sql('first_name')} AS first_name,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         {parse_time_sql('created_at')} AS created_at, landed_at
  FROM reviews),
p_receipts AS (
  SELECT transaction_id, {parse_time_sql('transaction_date')} AS transaction_ts,
         transaction_date, store_id, product_id, transaction_qty, landed_at
  FROM receipts),
dim_store AS (
  SELECT store_id, store_location, created_at FROM p_outlets
  WHERE store_location IS NOT NULL),
dim_product AS (
  SELECT product_id, product_category, product_type, product_detail, unit_price, created_at
  FROM p_menu
  WHERE product_category IS NOT NULL AND product_type IS NOT NULL
    AND product_detail IS NOT NULL AND unit_price IS NOT NULL),
dim_rating AS (
  SELECT store_id, first_name, rating, created_at FROM p_reviews
  WHERE first_name IS NOT NULL AND rating IS NOT NULL),
clean_sales AS (
  SELECT transaction_id, transaction_ts AS transaction_date, store_id, product_id, transaction_qty
  FROM p_receipts
  WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND store_id IS NOT NULL
    AND product_id IS NOT NULL AND transaction_qty IS NOT NULL),
fact_sales AS (
  SELECT s.transaction_id, s.transaction_date, s.store_id, s.product_id,
         CAST(m.unit_price AS DECIMAL(18,2)) AS unit_price, s.transaction_qty,
         CAST(m.unit_price * s.transaction_qty AS DECIMAL(38,2)) AS revenue
  FROM clean_sales s JOIN menu m ON s.product_id = m.product_id)
"""


def previous_day_sql(model: str, day: str) -> str:
    """DuckDB: one model restricted to rows whose parsed time falls on ``day``."""
    col = "transaction_date" if model == "fact_sales" else "created_at"
    return (
        STAR_CTES
        + f"SELECT * FROM {model} WHERE {col} >= TIMESTAMP '{day} 00:00:00' "
        + f"AND {col} < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY"
    )


DIM_STORE_SQL = STAR_CTES + "SELECT * FROM dim_store"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
DIM_RATING_SQL = STAR_CTES + "SELECT * FROM dim_rating"
FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact_sales"
DIM_STORE_DAY_SQL = previous_day_sql("dim_store", "2024-03-05")
DIM_PRODUCT_DAY_SQL = previous_day_sql("dim_product", "2024-03-05")
DIM_RATING_DAY_SQL = previous_day_sql("dim_rating", "2024-03-05")
FACT_SALES_DAY_SQL = previous_day_sql("fact_sales", "2024-03-05")

# Rounded means in integer hundredths: exact, halves away from zero (values >= 0).
RATING_MEAN_SQL = (
    "CAST((2 * SUM(CAST(round(rating * 100) AS HUGEINT)) + COUNT(rating)) "
    "// (2 * COUNT(rating)) AS DOUBLE) / 100.0"
)

REVENUE_BY_STORE_SQL = STAR_CTES + """
SELECT s.store_location AS store, CAST(ROUND(SUM(f.revenue), 2) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_location
ORDER BY total_revenue DESC NULLS LAST, store ASC NULLS FIRST
"""

TOP_PRODUCTS_SQL = STAR_CTES + """
SELECT p.product_detail AS product, CAST(SUM(f.transaction_qty) AS BIGINT) AS total_quantity_sold
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_detail
ORDER BY total_quantity_sold DESC NULLS LAST, product ASC NULLS FIRST
LIMIT 5
"""

RATING_BY_STORE_SQL = STAR_CTES + f"""
SELECT s.store_location AS store, {RATING_MEAN_SQL} AS average_rating
FROM dim_rating r JOIN dim_store s ON r.store_id = s.store_id
GROUP BY s.store_location
ORDER BY average_rating DESC NULLS LAST, store ASC NULLS FIRST
"""

PRICE_BY_CATEGORY_SQL = STAR_CTES + """
SELECT product_category AS category,
       CAST((2 * SUM(CAST(unit_price * 100 AS HUGEINT)) + COUNT(unit_price))
            // (2 * COUNT(unit_price)) AS DOUBLE) / 100.0 AS avg_unit_price
FROM dim_product
GROUP BY product_category
ORDER BY avg_unit_price DESC NULLS LAST, category ASC NULLS FIRST
"""

REVENUE_BY_STORE_MONTH_SQL = STAR_CTES + """
SELECT s.store_location AS store, strftime(f.transaction_date, '%Y-%m') AS year_month,
       CAST(ROUND(SUM(f.revenue), 2) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY 1, 2
ORDER BY year_month ASC NULLS FIRST, store ASC NULLS FIRST
"""

RATING_BY_STORE_MONTH_SQL = STAR_CTES + f"""
SELECT s.store_location AS store, strftime(s.created_at, '%Y-%m') AS year_month,
       {RATING_MEAN_SQL} AS avg_rating
FROM dim_rating r JOIN dim_store s ON r.store_id = s.store_id
GROUP BY 1, 2
ORDER BY year_month ASC NULLS FIRST, store ASC NULLS FIRST
"""

RATING_BY_REVIEW_MONTH_SQL = STAR_CTES + f"""
SELECT s.store_location AS store, strftime(r.created_at, '%Y-%m') AS year_month,
       {RATING_MEAN_SQL} AS avg_rating
FROM dim_rating r JOIN dim_store s ON r.store_id = s.store_id
GROUP BY 1, 2
ORDER BY year_month ASC NULLS FIRST, store ASC NULLS FIRST
"""

JOIN_SALES_STORE_SQL = STAR_CTES + """
SELECT f.store_id, f.transaction_id, f.transaction_date, f.product_id, f.unit_price,
       f.transaction_qty, f.revenue, s.store_location AS store
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
"""

JOIN_SALES_PRODUCT_SQL = STAR_CTES + """
SELECT f.product_id, f.transaction_id, f.transaction_date, f.store_id, f.unit_price,
       f.transaction_qty, f.revenue, p.product_detail AS product
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
"""

JOIN_RATING_STORE_SQL = STAR_CTES + """
SELECT r.store_id, r.first_name, r.rating, strftime(r.created_at, '%Y-%m') AS rating_month,
       s.store_location AS store, strftime(s.created_at, '%Y-%m') AS store_month
FROM dim_rating r JOIN dim_store s ON r.store_id = s.store_id
"""
