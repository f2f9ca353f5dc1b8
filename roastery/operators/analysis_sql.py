"""DuckDB SQL for the sales, rating, basket and quality analyses.

Used to cross-check the Spark jobs over the same raw tables (views named
``outlets``, ``menu``, ``receipts``, ``reviews``). Built on ``STAR_CTES``.
"""

from __future__ import annotations

from roastery.operators.star_sql import (
    RATING_MEAN_SQL,
    STAR_CTES,
    parse_time_sql,
    untoken_sql,
)

BASKET_STATS_BY_STORE_SQL = STAR_CTES + """
SELECT store_id, COUNT(DISTINCT transaction_id) AS receipts, COUNT(*) AS lines,
       CAST(SUM(transaction_qty) AS BIGINT) AS units,
       COUNT(*) / COUNT(DISTINCT transaction_id) AS lines_per_receipt,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT transaction_id) AS avg_receipt_value
FROM fact_sales GROUP BY store_id
"""

DAILY_REVENUE_BY_STORE_SQL = STAR_CTES + """
SELECT store_id, CAST(transaction_date AS DATE) AS sale_date, COUNT(*) AS lines,
       CAST(SUM(transaction_qty) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_sales GROUP BY 1, 2
"""

RUNNING_REVENUE_BY_STORE_SQL = STAR_CTES + """
, daily AS (
  SELECT store_id, CAST(transaction_date AS DATE) AS sale_date, SUM(revenue) AS revenue
  FROM fact_sales GROUP BY 1, 2)
SELECT store_id, sale_date, CAST(revenue AS DECIMAL(38,2)) AS day_revenue,
       CAST(SUM(revenue) OVER (PARTITION BY store_id ORDER BY sale_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM daily
"""

REVENUE_BY_STORE_ID_MONTH_SQL = STAR_CTES + """
SELECT store_id, strftime(transaction_date, '%Y-%m') AS year_month, COUNT(*) AS lines,
       CAST(SUM(transaction_qty) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_sales GROUP BY 1, 2
"""

HOURLY_SALES_PROFILE_SQL = STAR_CTES + """
SELECT store_id, CAST(hour(transaction_date) AS INTEGER) AS hour_of_day,
       COUNT(DISTINCT transaction_id) AS receipts, CAST(SUM(transaction_qty) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_sales GROUP BY 1, 2
"""

WEEKDAY_REVENUE_SQL = STAR_CTES + """
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday,
       CAST(SUM(transaction_qty) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_sales GROUP BY 1
"""

STORE_ACTIVITY_SPAN_SQL = STAR_CTES + """
SELECT store_id, MIN(transaction_date) AS first_sale, MAX(transaction_date) AS last_sale,
       COUNT(DISTINCT CAST(transaction_date AS DATE)) AS trading_days
FROM fact_sales GROUP BY store_id
"""

REVENUE_BY_CATEGORY_MONTH_SQL = STAR_CTES + """
SELECT p.product_category AS category, strftime(f.transaction_date, '%Y-%m') AS year_month,
       CAST(SUM(f.transaction_qty) AS BIGINT) AS units,
       CAST(ROUND(SUM(f.revenue), 2) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = STAR_CTES + """
SELECT CAST(CASE GROUPING(p.product_category, strftime(f.transaction_date, '%Y-%m'))
            WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       p.product_category AS category, strftime(f.transaction_date, '%Y-%m') AS year_month,
       CAST(SUM(f.transaction_qty) AS BIGINT) AS units,
       CAST(SUM(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY ROLLUP (p.product_category, strftime(f.transaction_date, '%Y-%m'))
"""

WEIGHTED_PRICE_BY_CATEGORY_SQL = STAR_CTES + """
SELECT p.product_category AS category, CAST(SUM(f.transaction_qty) AS BIGINT) AS units,
       CAST((2 * CAST(SUM(f.revenue) * 100 AS HUGEINT) + SUM(f.transaction_qty))
            // (2 * SUM(f.transaction_qty)) AS DOUBLE) / 100.0 AS avg_paid_price
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.revenue IS NOT NULL AND f.transaction_qty > 0
GROUP BY 1
"""

CATEGORY_MIX_BY_STORE_SQL = STAR_CTES + """
, per_cat AS (
  SELECT f.store_id, p.product_category AS category, SUM(f.revenue) AS rev
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.revenue IS NOT NULL GROUP BY 1, 2)
SELECT store_id, category, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY store_id) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY store_id) AS DOUBLE) END
         AS share
FROM per_cat
"""

TOP_PRODUCTS_BY_STORE_SQL = STAR_CTES + """
, units AS (
  SELECT s.store_location AS store, p.product_detail AS product,
         CAST(SUM(f.transaction_qty) AS BIGINT) AS units
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2)
SELECT store, product, units, CAST(product_rank AS INTEGER) AS product_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY units DESC NULLS LAST, product ASC)
    AS product_rank FROM units)
WHERE product_rank <= 3
"""

_BY_STORE_MONTH = """
, by_store_month AS (
  SELECT s.store_location AS store, strftime(f.transaction_date, '%Y-%m') AS year_month,
         CAST(ROUND(SUM(f.revenue), 2) AS DOUBLE) AS total_revenue
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id GROUP BY 1, 2)
"""

STORE_RANK_BY_MONTH_SQL = STAR_CTES + _BY_STORE_MONTH + """
SELECT store, year_month, total_revenue,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY total_revenue DESC NULLS LAST)
            AS INTEGER) AS revenue_rank
FROM by_store_month
"""

REVENUE_GROWTH_BY_STORE_SQL = STAR_CTES + _BY_STORE_MONTH + """
SELECT c.store, c.year_month, c.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0
            THEN (c.total_revenue - p.total_revenue) / p.total_revenue END AS growth
FROM by_store_month c LEFT JOIN by_store_month p
  ON c.store = p.store
 AND p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

RATING_VS_REVENUE_SQL = STAR_CTES + _BY_STORE_MONTH + f"""
, by_review_month AS (
  SELECT s.store_location AS store, strftime(r.created_at, '%Y-%m') AS year_month,
         {RATING_MEAN_SQL} AS avg_rating
  FROM dim_rating r JOIN dim_store s ON r.store_id = s.store_id GROUP BY 1, 2)
SELECT COALESCE(a.store, b.store) AS store, COALESCE(a.year_month, b.year_month) AS year_month,
       a.total_revenue, b.avg_rating
FROM (SELECT * FROM by_store_month WHERE year_month IS NOT NULL) a
FULL OUTER JOIN (SELECT * FROM by_review_month WHERE year_month IS NOT NULL) b
  ON a.store = b.store AND a.year_month = b.year_month
"""

INACTIVE_STORES_SQL = STAR_CTES + """
SELECT store_id, MIN(store_location) AS store_location FROM dim_store
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM fact_sales)
GROUP BY store_id
"""

SHARED_LABELS_SQL = STAR_CTES + """
SELECT store_location, COUNT(DISTINCT store_id) AS stores FROM dim_store
WHERE store_id IS NOT NULL GROUP BY store_location HAVING COUNT(DISTINCT store_id) >= 2
"""

RATING_DISTRIBUTION_SQL = STAR_CTES + """
SELECT store_id, rating, COUNT(*) AS ratings,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY store_id) AS share
FROM dim_rating GROUP BY store_id, rating
"""

RATING_TREND_BY_STORE_SQL = STAR_CTES + """
, monthly AS (
  SELECT store_id, strftime(created_at, '%Y-%m') AS year_month, COUNT(*) AS ratings,
         AVG(rating) AS avg_rating
  FROM dim_rating WHERE store_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT c.store_id, c.year_month, c.ratings, c.avg_rating, c.avg_rating - p.avg_rating AS change
FROM monthly c LEFT JOIN monthly p
  ON c.store_id = p.store_id
 AND p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

PRODUCT_PAIRS_SQL = STAR_CTES + """
, items AS (SELECT DISTINCT transaction_id, product_id FROM fact_sales)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

FILTER_INTERVAL_SQL = f"""
SELECT * FROM receipts
WHERE {parse_time_sql('transaction_date')} >= TIMESTAMP '2024-03-05 08:00:00'
  AND {parse_time_sql('transaction_date')} < TIMESTAMP '2024-03-05 09:00:00'
"""

FILTER_PREVIOUS_DAY_SQL = f"""
SELECT * FROM receipts
WHERE CAST({parse_time_sql('transaction_date')} AS DATE) = DATE '2024-03-05'
"""

REQUIRE_NOT_NULL_SQL = f"""
SELECT * FROM receipts
WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND transaction_qty IS NOT NULL AND {untoken_sql('transaction_date')} IS NOT NULL
"""

PARSE_DAY_FIRST_SQL = f"""
SELECT transaction_date, {parse_time_sql('transaction_date')} AS parsed
FROM (SELECT DISTINCT transaction_date FROM receipts WHERE transaction_date IS NOT NULL)
"""

DEDUPE_RECEIPTS_SQL = """
SELECT transaction_id, transaction_date, store_id, product_id, transaction_qty,
       MIN(landed_at) AS landed_at, COUNT(*) AS copies
FROM receipts GROUP BY ALL
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT r.*, CASE
    WHEN r.transaction_id IS NULL THEN 'missing_transaction_id'
    WHEN {untoken_sql('r.transaction_date')} IS NULL THEN 'missing_time'
    WHEN {parse_time_sql('r.transaction_date')} IS NULL THEN 'bad_time'
    WHEN r.store_id IS NULL THEN 'missing_store'
    WHEN r.product_id IS NULL THEN 'missing_product'
    WHEN r.transaction_qty IS NULL THEN 'missing_qty'
    WHEN r.product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
      THEN 'unknown_product'
    WHEN r.transaction_qty <= 0 THEN 'bad_qty' END AS reason
  FROM receipts r)
WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'receipts.store_id' AS check_name, COUNT(*) AS orphan_rows,
       COUNT(DISTINCT store_id) AS orphan_ids
FROM receipts WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM outlets WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'receipts.product_id', COUNT(*), COUNT(DISTINCT product_id)
FROM receipts WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'reviews.store_id', COUNT(*), COUNT(DISTINCT store_id)
FROM reviews WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM outlets WHERE store_id IS NOT NULL)
"""

LATE_ROWS_REPORT_SQL = f"""
WITH t AS (
  SELECT 'receipts' AS table_name, {parse_time_sql('transaction_date')} AS ts,
         CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed FROM receipts
  UNION ALL
  SELECT 'reviews', {parse_time_sql('created_at')},
         CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) FROM reviews),
d AS (SELECT table_name, ts, epoch_us(landed) - epoch_us(ts) AS delay FROM t
      WHERE ts IS NOT NULL)
SELECT table_name, CAST(ts AS DATE) AS event_date, COUNT(*) AS late_rows,
       CAST(MAX(delay) // 3600000000 AS BIGINT) AS max_delay_hours
FROM d WHERE delay > 24 * 3600000000 GROUP BY 1, 2
"""

LANDING_VOLUME_SQL = f"""
WITH t AS (
  SELECT 'receipts' AS table_name, {parse_time_sql('transaction_date')} AS ts,
         CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed FROM receipts
  UNION ALL
  SELECT 'reviews', {parse_time_sql('created_at')},
         CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) FROM reviews)
SELECT table_name, date_trunc('hour', landed) AS landing_hour, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(landed) - epoch_us(ts) > 24 * 3600000000)
         AS late_rows
FROM t GROUP BY 1, 2
"""

_PRICE_VERSIONS = """
, pts AS (
  SELECT DISTINCT product_id, created_at, unit_price FROM p_menu
  WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND created_at IS NOT NULL),
flag AS (
  SELECT *, COALESCE(lag(unit_price) OVER (PARTITION BY product_id ORDER BY created_at, unit_price)
                     <> unit_price, TRUE) AS starts FROM pts),
versions AS (
  SELECT product_id, unit_price, created_at AS valid_from,
         lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at, unit_price) AS valid_to
  FROM flag WHERE starts)
"""

PRICE_HISTORY_SQL = STAR_CTES + _PRICE_VERSIONS + "SELECT * FROM versions"

STORE_HISTORY_SCD2_SQL = STAR_CTES + """
, v AS (SELECT DISTINCT store_id, created_at AS valid_from, store_location FROM p_outlets
        WHERE store_id IS NOT NULL AND created_at IS NOT NULL)
SELECT store_id, store_location, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY store_id ORDER BY valid_from, store_location NULLS FIRST)
"""

MENU_LATEST_SQL = STAR_CTES + """
SELECT product_id, product_category, product_type, product_detail, unit_price, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC,
         unit_price DESC NULLS LAST, product_detail ASC NULLS FIRST,
         product_category ASC NULLS FIRST, product_type ASC NULLS FIRST) AS rn
  FROM p_menu WHERE product_id IS NOT NULL AND created_at IS NOT NULL)
WHERE rn = 1
"""

BASKET_LIFT_SQL = STAR_CTES + """
, items AS (SELECT DISTINCT transaction_id, product_id FROM fact_sales),
per_product AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
  FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY 1, 2),
total AS (SELECT CAST(COUNT(DISTINCT transaction_id) AS DOUBLE) AS r FROM fact_sales)
SELECT p.product_a, p.product_b, p.receipts, pa.n AS receipts_a, pb.n AS receipts_b,
       p.receipts / t.r AS support, p.receipts / pa.n AS confidence_a_to_b,
       p.receipts / pb.n AS confidence_b_to_a, p.receipts * t.r / (pa.n * pb.n) AS lift
FROM pairs p JOIN per_product pa ON p.product_a = pa.product_id
JOIN per_product pb ON p.product_b = pb.product_id, total t
"""

REFUND_RATE_BY_STORE_SQL = STAR_CTES + _PRICE_VERSIONS + """
, priced AS (
  SELECT s.*, (SELECT COALESCE(arg_max(v.unit_price, v.valid_from) FILTER (WHERE v.valid_from <= s.transaction_date),
                               arg_min(v.unit_price, v.valid_from))
               FROM versions v WHERE v.product_id = s.product_id) * transaction_qty AS revenue
  FROM clean_sales s WHERE product_id IN (SELECT product_id FROM menu))
SELECT store_id, strftime(transaction_date, '%Y-%m') AS year_month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE transaction_qty < 0) AS refund_lines,
       (COUNT(*) FILTER (WHERE transaction_qty < 0)) / COUNT(*) AS refund_share,
       CAST(SUM(CASE WHEN transaction_qty < 0 THEN revenue END) AS DECIMAL(38,2)) AS refunded_revenue
FROM priced GROUP BY 1, 2
"""

PRICE_CHANGE_IMPACT_SQL = STAR_CTES + _PRICE_VERSIONS + """
, changes AS (
  SELECT product_id, unit_price, valid_from,
         lag(unit_price) OVER (PARTITION BY product_id ORDER BY valid_from, unit_price) AS prev_price,
         CAST(valid_from AS DATE) AS change_date
  FROM versions),
daily AS (
  SELECT product_id AS sold_product, CAST(transaction_date AS DATE) AS sale_date,
         SUM(transaction_qty) AS units
  FROM clean_sales GROUP BY 1, 2)
SELECT c.product_id, c.unit_price, c.valid_from, c.prev_price,
       CAST(COALESCE(SUM(CASE WHEN d.sale_date < c.change_date THEN d.units END), 0) AS BIGINT)
         AS units_before,
       CAST(COALESCE(SUM(CASE WHEN d.sale_date >= c.change_date THEN d.units END), 0) AS BIGINT)
         AS units_after,
       CAST(COALESCE(SUM(CASE WHEN d.sale_date >= c.change_date THEN d.units END), 0)
          - COALESCE(SUM(CASE WHEN d.sale_date < c.change_date THEN d.units END), 0) AS BIGINT)
         AS units_change
FROM changes c LEFT JOIN daily d
  ON d.sold_product = c.product_id
 AND d.sale_date >= c.change_date - INTERVAL 14 DAY AND d.sale_date < c.change_date + INTERVAL 14 DAY
WHERE c.prev_price IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
