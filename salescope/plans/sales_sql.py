"""Reference SQL for the sales jobs, for checking them on another engine (DuckDB).

Each constant is a complete statement over the landed tables, registered as views
named ``shop_orders``, ``shop_customers``, ``shop_products`` and ``shop_categories``.
Shared steps are common table expressions assembled from the fragments below.
"""

from __future__ import annotations

from salescope.functions.cleaning import WHITESPACE

# SQL text of the white-space set stripped from labels, as chr() codes.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_CURRENT = """
distinct_rows AS (SELECT DISTINCT * FROM shop_orders),
latest AS (
  SELECT order_id_number, customer_id, product_id, order_date, max(loaded_at) AS latest
  FROM distinct_rows WHERE product_id IS NOT NULL
  GROUP BY order_id_number, customer_id, product_id, order_date),
lines AS (
  SELECT d.order_id_number, d.customer_id, d.product_id, d.order_date, d.sales, d.quantity,
         d.source_file, d.sheet_row, d.loaded_at
  FROM distinct_rows d LEFT JOIN latest l
    ON d.order_id_number IS NOT DISTINCT FROM l.order_id_number
   AND d.customer_id IS NOT DISTINCT FROM l.customer_id
   AND d.product_id IS NOT DISTINCT FROM l.product_id
   AND d.order_date IS NOT DISTINCT FROM l.order_date
  WHERE d.product_id IS NULL OR d.loaded_at = l.latest)"""

_FACT = (
    _CURRENT
    + """,
fact AS (
  SELECT l.source_file, l.sheet_row, l.order_id_number, l.customer_id, l.product_id,
         l.order_date, l.sales, l.quantity, p.product_name, p.category_id, c.category_name
  FROM lines l
  JOIN shop_customers cu ON l.customer_id = cu.customer_id
  JOIN shop_products p ON l.product_id = p.product_id
  JOIN shop_categories c ON p.category_id = c.category_id)"""
)

_CUSTOMER_METRICS = (
    _FACT
    + """,
customer_metrics AS (
  SELECT customer_id, coalesce(sum(sales), 0)::DOUBLE AS TotalSpent, avg(sales) AS AvgSpent,
         count(sales)::BIGINT AS OrderCount, count(DISTINCT product_id)::BIGINT AS UniqueProducts,
         coalesce(sum(quantity), 0)::BIGINT AS TotalQuantity
  FROM fact GROUP BY customer_id)"""
)

_PRODUCT_METRICS = (
    _FACT
    + """,
product_metrics AS (
  SELECT product_id, category_id, month(order_date)::INT AS order_month,
         coalesce(sum(sales), 0)::DOUBLE AS TotalSales, avg(sales) AS AvgSales,
         coalesce(sum(quantity), 0)::BIGINT AS TotalQuantity,
         count(order_id_number)::BIGINT AS OrderCount
  FROM fact WHERE order_date IS NOT NULL
  GROUP BY product_id, category_id, month(order_date))"""
)

_CUSTOMER_ORDERS = (
    _CURRENT
    + """,
customer_orders AS (
  SELECT l.source_file, l.sheet_row, l.order_id_number, l.customer_id, l.product_id,
         l.order_date, l.sales, l.quantity, cu.customer_name, cu.segment
  FROM lines l JOIN shop_customers cu ON l.customer_id = cu.customer_id)"""
)

_PRODUCT_ORDERS = (
    _CURRENT
    + """,
catalog AS (
  SELECT p.product_id, p.product_name, p.category_id, p.list_price, c.category_name,
         c.category_group
  FROM shop_products p JOIN shop_categories c ON p.category_id = c.category_id),
product_orders AS (
  SELECT l.source_file, l.sheet_row, l.order_id_number, l.customer_id, l.product_id,
         k.product_name, k.category_id, l.order_date, l.sales, l.quantity
  FROM lines l JOIN catalog k ON l.product_id = k.product_id)"""
)

_MONTHLY = (
    _FACT
    + """,
dated AS (
  SELECT category_id, year(order_date) * 12 + month(order_date) - 1 AS m, sales, quantity
  FROM fact WHERE order_date IS NOT NULL),
bounds AS (SELECT min(m) AS lo, max(m) AS hi FROM dated),
grid AS (
  SELECT c.category_id, g.m
  FROM shop_categories c, bounds b, generate_series(b.lo, b.hi) AS g(m)),
actual AS (
  SELECT category_id, m, sum(sales) AS total_sales, sum(quantity) AS total_quantity,
         count(*) AS lines
  FROM dated GROUP BY category_id, m),
monthly AS (
  SELECT g.category_id, (g.m // 12)::INT AS year, (g.m % 12 + 1)::INT AS month, g.m,
         coalesce(a.total_sales, 0)::DOUBLE AS total_sales,
         coalesce(a.total_quantity, 0)::BIGINT AS total_quantity,
         coalesce(a.lines, 0)::BIGINT AS lines
  FROM grid g LEFT JOIN actual a ON g.category_id = a.category_id AND g.m = a.m)"""
)

#: Shared steps for reference SQL kept beside other jobs.
ORDER_STEPS, FACT_STEPS, PRODUCT_ORDER_STEPS = _CURRENT, _FACT, _PRODUCT_ORDERS

CURRENT_ORDER_LINES_SQL = "WITH" + _CURRENT + "\nSELECT * FROM lines"

LATE_ORDER_LINES_SQL = """
SELECT source_file, sheet_row, order_id_number, order_date, loaded_at,
       floor(date_diff('microsecond', order_date, loaded_at) / 86400000000)::BIGINT AS days_late
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_date IS NOT NULL
  AND date_diff('microsecond', order_date, loaded_at) > 30 * 86400000000
"""

ORDER_FILE_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE d.customer_id IS NULL)::BIGINT AS null_customer,
  count(*) FILTER (WHERE d.customer_id IS NOT NULL AND c.customer_id IS NULL)::BIGINT
    AS unknown_customer,
  count(*) FILTER (WHERE d.product_id IS NULL)::BIGINT AS null_product,
  count(*) FILTER (WHERE d.product_id IS NOT NULL AND p.product_id IS NULL)::BIGINT
    AS unknown_product,
  count(*) FILTER (WHERE d.sales IS NULL)::BIGINT AS null_sales,
  count(*) FILTER (WHERE d.order_date IS NOT NULL
    AND date_diff('microsecond', d.order_date, d.loaded_at) > 30 * 86400000000)::BIGINT
    AS late_rows
FROM d LEFT JOIN shop_customers c ON d.customer_id = c.customer_id
       LEFT JOIN shop_products p ON d.product_id = p.product_id
GROUP BY source_file
"""

ORPHAN_ORDER_LINES_SQL = (
    "WITH"
    + _CURRENT
    + """,
flagged AS (
  SELECT l.*, cu.customer_id AS cust_known, p.product_id AS prod_known,
         p.category_id AS prod_category, c.category_id AS cat_known
  FROM lines l
  LEFT JOIN shop_customers cu ON l.customer_id = cu.customer_id
  LEFT JOIN shop_products p ON l.product_id = p.product_id
  LEFT JOIN shop_categories c ON p.category_id = c.category_id)
SELECT source_file, sheet_row, order_id_number, customer_id, product_id, reason FROM (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'null_customer'
    WHEN cust_known IS NULL THEN 'unknown_customer'
    WHEN product_id IS NULL THEN 'null_product'
    WHEN prod_known IS NULL THEN 'unknown_product'
    WHEN prod_category IS NULL THEN 'null_category'
    WHEN cat_known IS NULL THEN 'unknown_category' END AS reason
  FROM flagged) WHERE reason IS NOT NULL
"""
)

SALES_FACT_SQL = "WITH" + _FACT + "\nSELECT * FROM fact"

CUSTOMER_ORDERS_SQL = "WITH" + _CUSTOMER_ORDERS + "\nSELECT * FROM customer_orders"

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.category_id, p.list_price, c.category_name, c.category_group
FROM shop_products p JOIN shop_categories c ON p.category_id = c.category_id
"""

PRODUCT_ORDERS_SQL = "WITH" + _PRODUCT_ORDERS + "\nSELECT * FROM product_orders"

CUSTOMER_METRICS_SQL = "WITH" + _CUSTOMER_METRICS + "\nSELECT * FROM customer_metrics"

PRODUCT_MONTH_METRICS_SQL = "WITH" + _PRODUCT_METRICS + "\nSELECT * FROM product_metrics"

SALES_BY_CUSTOMER_SQL = (
    "WITH"
    + _CUSTOMER_ORDERS
    + """
SELECT customer_id, coalesce(sum(sales), 0)::DOUBLE AS sales FROM customer_orders
GROUP BY customer_id"""
)

SALES_BY_PRODUCT_NAME_SQL = (
    "WITH"
    + _PRODUCT_ORDERS
    + """
SELECT product_name, coalesce(sum(sales), 0)::DOUBLE AS sales FROM product_orders
GROUP BY product_name"""
)

AVG_SALES_BY_PRODUCT_NAME_SQL = (
    "WITH"
    + _PRODUCT_ORDERS
    + """
SELECT product_name, avg(sales) AS sales FROM product_orders GROUP BY product_name"""
)

TOP_CUSTOMERS_SQL = (
    "WITH"
    + _CUSTOMER_ORDERS
    + """,
totals AS (SELECT customer_id, coalesce(sum(sales), 0)::DOUBLE AS sales FROM customer_orders
           GROUP BY customer_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sales DESC, customer_id)::INT AS rank, customer_id, sales
  FROM totals) WHERE rank <= 10"""
)

TOP_PRODUCTS_SQL = (
    "WITH"
    + _PRODUCT_ORDERS
    + """,
totals AS (SELECT product_name, coalesce(sum(sales), 0)::DOUBLE AS sales FROM product_orders
           GROUP BY product_name)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sales DESC, product_name)::INT AS rank, product_name, sales
  FROM totals) WHERE rank <= 10"""
)

BEST_SELLER_BY_SALES_SQL = (
    "WITH"
    + _PRODUCT_METRICS
    + """
SELECT category_id, order_month, product_id, TotalSales FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id, order_month
                               ORDER BY TotalSales DESC, product_id) AS rn
  FROM product_metrics) WHERE rn = 1"""
)

BEST_SELLER_BY_QUANTITY_SQL = (
    "WITH"
    + _PRODUCT_METRICS
    + """
SELECT category_id, order_month, product_id, TotalQuantity FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id, order_month
                               ORDER BY TotalQuantity DESC, product_id) AS rn
  FROM product_metrics) WHERE rn = 1"""
)

MONTHLY_CATEGORY_SALES_SQL = (
    "WITH"
    + _MONTHLY
    + """
SELECT category_id, year, month, total_sales, total_quantity, lines FROM monthly"""
)

MONTHLY_LAG_FEATURES_SQL = (
    "WITH"
    + _MONTHLY
    + """
SELECT m0.category_id, m0.year, m0.month, m0.total_sales, m0.total_quantity,
       m1.total_sales AS sales_lag1, m2.total_sales AS sales_lag2, m3.total_sales AS sales_lag3,
       m1.total_quantity AS quantity_lag1, m2.total_quantity AS quantity_lag2,
       m3.total_quantity AS quantity_lag3
FROM monthly m0
JOIN monthly m1 ON m1.category_id = m0.category_id AND m1.m = m0.m - 1
JOIN monthly m2 ON m2.category_id = m0.category_id AND m2.m = m0.m - 2
JOIN monthly m3 ON m3.category_id = m0.category_id AND m3.m = m0.m - 3"""
)

SEGMENT_SUMMARY_SQL = (
    "WITH"
    + _CUSTOMER_METRICS
    + f"""
SELECT trim(lower(cu.segment), {WHITESPACE_SQL}) AS segment, count(*)::BIGINT AS customers,
       coalesce(sum(m.TotalSpent), 0)::DOUBLE AS total_spent, avg(m.TotalSpent) AS avg_spent,
       coalesce(sum(m.OrderCount), 0)::BIGINT AS lines,
       coalesce(sum(m.TotalQuantity), 0)::BIGINT AS quantity
FROM customer_metrics m JOIN shop_customers cu ON m.customer_id = cu.customer_id
GROUP BY 1"""
)


def hash_draw_sql(seed: int, *parts: str) -> str:
    """SQL for the unsigned 32-bit MD5 draw of ``seed|part...``."""
    text = " || '|' || ".join([f"'{seed}'"] + [f"CAST({p} AS VARCHAR)" for p in parts])
    return f"('0x' || substr(md5({text}), 1, 8))::UBIGINT"


def numeric_profile_sql(source: str, columns: list[str], nan_as_null: bool = False) -> str:
    """Profile of ``columns`` of the relation ``source`` (count, mean, std, min, quartiles, max)."""
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        if nan_as_null:
            v = f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"
        parts.append(f"SELECT '{c}' AS column_name, {v} AS value FROM {source}")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({body}) GROUP BY column_name"""


PROFILE_ORDER_NUMBERS_SQL = "WITH" + _CURRENT + numeric_profile_sql("lines", ["sales", "quantity"])

PROFILE_CUSTOMER_NUMBERS_SQL = numeric_profile_sql("shop_customers", ["customer_id", "balance"])

PROFILE_CUSTOMER_TEXT_SQL = """
WITH long AS (
  SELECT 'customer_name' AS column_name, customer_name AS value FROM shop_customers
  UNION ALL SELECT 'segment', segment FROM shop_customers
  UNION ALL SELECT 'city', city FROM shop_customers),
freq AS (SELECT column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS rn
           FROM freq)
SELECT column_name, sum(c)::BIGINT AS count, count(*)::BIGINT AS unique,
       max(value) FILTER (WHERE rn = 1) AS top, max(c) FILTER (WHERE rn = 1)::BIGINT AS freq
FROM ranked GROUP BY column_name"""

_METRIC_COLS = ["TotalSpent", "AvgSpent", "OrderCount", "UniqueProducts", "TotalQuantity"]

STANDARDIZE_CUSTOMER_METRICS_SQL = (
    "WITH"
    + _CUSTOMER_METRICS
    + "\nSELECT customer_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in _METRIC_COLS
    )
    + "\nFROM customer_metrics"
)

CUSTOMER_HOLDOUT_SPLIT_SQL = (
    "WITH"
    + _CUSTOMER_METRICS
    + f"""
SELECT customer_id, {hash_draw_sql(42, 'customer_id')} < 0.25 * 4294967296 AS is_test
FROM customer_metrics"""
)

_LAGGED = (
    _PRODUCT_METRICS
    + """,
lagged_all AS (
  SELECT *,
    lag(TotalSales, 1) OVER w AS TotalSales_lag1, lag(TotalSales, 2) OVER w AS TotalSales_lag2,
    lag(TotalSales, 3) OVER w AS TotalSales_lag3,
    lag(TotalQuantity, 1) OVER w AS TotalQuantity_lag1,
    lag(TotalQuantity, 2) OVER w AS TotalQuantity_lag2,
    lag(TotalQuantity, 3) OVER w AS TotalQuantity_lag3
  FROM product_metrics
  WINDOW w AS (PARTITION BY category_id ORDER BY order_month, product_id)),
lagged AS (
  SELECT product_id, category_id, order_month, TotalSales, AvgSales, TotalQuantity, OrderCount,
         TotalSales_lag1, TotalSales_lag2, TotalSales_lag3,
         TotalQuantity_lag1, TotalQuantity_lag2, TotalQuantity_lag3
  FROM lagged_all
  WHERE AvgSales IS NOT NULL AND TotalSales_lag3 IS NOT NULL AND TotalQuantity_lag3 IS NOT NULL)"""
)

LAG_FEATURES_SQL = "WITH" + _LAGGED + "\nSELECT * FROM lagged"

FORECAST_INPUTS_SQL = (
    "WITH"
    + _LAGGED
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY order_month DESC, product_id DESC)
           AS back, count(*) OVER (PARTITION BY category_id) AS n
  FROM lagged)
SELECT category_id, ((SELECT max(order_month) FROM lagged) % 12 + 1)::INT AS next_month,
  max(TotalSales) FILTER (WHERE back = 1) AS TotalSales_lag1,
  max(TotalSales) FILTER (WHERE back = 2) AS TotalSales_lag2,
  max(TotalSales) FILTER (WHERE back = 3) AS TotalSales_lag3,
  max(TotalQuantity) FILTER (WHERE back = 1) AS TotalQuantity_lag1,
  max(TotalQuantity) FILTER (WHERE back = 2) AS TotalQuantity_lag2,
  max(TotalQuantity) FILTER (WHERE back = 3) AS TotalQuantity_lag3
FROM ranked WHERE n >= 3 GROUP BY category_id"""
)

PRODUCT_ONE_HOT_SQL = (
    "WITH"
    + _PRODUCT_METRICS
    + """,
rows AS (SELECT * FROM product_metrics WHERE category_id = 1.4)
SELECT product_id, order_month,
       (dense_rank() OVER (ORDER BY product_id) - 1)::INT AS level,
       (SELECT count(DISTINCT product_id) FROM rows)::INT AS levels, TotalSales
FROM rows"""
)

_SHEET_PARSED = f"""
sheet_rows AS (
  SELECT DISTINCT * FROM order_sheet_text
  WHERE NOT (order_id_number = 'order_id_number' AND customer_id = 'customer_id'
             AND product_id = 'product_id' AND order_date = 'order_date'
             AND sales = 'sales' AND quantity = 'quantity')),
trimmed AS (
  SELECT *, trim(order_id_number, {WHITESPACE_SQL}) AS t_order, trim(customer_id, {WHITESPACE_SQL}) AS t_cust,
         trim(product_id, {WHITESPACE_SQL}) AS t_prod, trim(order_date, {WHITESPACE_SQL}) AS t_date,
         trim(sales, {WHITESPACE_SQL}) AS t_sales, trim(quantity, {WHITESPACE_SQL}) AS t_qty
  FROM sheet_rows),
parsed AS (
  SELECT file_name, row_num, order_id_number, customer_id, product_id, order_date AS raw_date,
         sales AS raw_sales, quantity AS raw_quantity,
    CASE WHEN regexp_full_match(t_order, '[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_extract(t_order, '^([0-9]+)', 1) AS BIGINT) END AS p_order,
    CASE WHEN regexp_full_match(t_cust, '[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_extract(t_cust, '^([0-9]+)', 1) AS BIGINT) END AS p_cust,
    CASE WHEN regexp_full_match(t_prod, '[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_extract(t_prod, '^([0-9]+)', 1) AS BIGINT) END AS p_prod,
    CASE WHEN regexp_full_match(t_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
         THEN CAST(TRY_STRPTIME(substr(t_date, 1, 10), '%Y-%m-%d') AS TIMESTAMP) END AS p_date,
    CASE WHEN regexp_full_match(t_sales, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t_sales AS DOUBLE) END
      AS p_sales,
    CASE WHEN regexp_full_match(t_qty, '[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_extract(t_qty, '^([0-9]+)', 1) AS BIGINT) END AS p_qty,
    t_sales = '' AS sales_empty, t_qty = '' AS qty_empty
  FROM trimmed),
judged AS (
  SELECT *, CASE
    WHEN p_order IS NULL THEN 'order_id_number'
    WHEN p_cust IS NULL THEN 'customer_id'
    WHEN p_prod IS NULL THEN 'product_id'
    WHEN p_date IS NULL THEN 'order_date'
    WHEN p_sales IS NULL AND NOT sales_empty THEN 'sales'
    WHEN p_qty IS NULL AND NOT qty_empty THEN 'quantity' END AS reason
  FROM parsed)"""

INGEST_ORDER_SHEETS_SQL = (
    "WITH"
    + _SHEET_PARSED
    + """
SELECT file_name, row_num, p_order AS order_id_number, p_cust AS customer_id, p_prod AS product_id,
       p_date AS order_date, p_sales AS sales, p_qty AS quantity
FROM judged WHERE reason IS NULL"""
)

ORDER_SHEET_REJECTS_SQL = (
    "WITH"
    + _SHEET_PARSED
    + """
SELECT file_name, row_num, reason, CASE reason
    WHEN 'order_id_number' THEN order_id_number WHEN 'customer_id' THEN customer_id
    WHEN 'product_id' THEN product_id WHEN 'order_date' THEN raw_date
    WHEN 'sales' THEN raw_sales ELSE raw_quantity END AS raw_value
FROM judged WHERE reason IS NOT NULL"""
)

_PRODUCT_SPLIT_20 = f"{hash_draw_sql(42, 'product_id', 'order_month')} < 0.2 * 4294967296"

CATEGORY_FEATURE_MEANS_SQL = (
    "WITH"
    + _PRODUCT_METRICS
    + f"""
SELECT avg(category_id) AS category_id, avg(OrderCount) AS OrderCount,
       avg(TotalQuantity) AS TotalQuantity, avg(AvgSales) AS AvgSales,
       count(*)::BIGINT AS train_rows
FROM product_metrics
WHERE AvgSales IS NOT NULL AND NOT ({_PRODUCT_SPLIT_20})"""
)

NAIVE_FORECAST_ERRORS_SQL = (
    "WITH"
    + _MONTHLY
    + """,
pairs AS (
  SELECT m.category_id, m.total_sales AS y, p.total_sales AS p, m.total_sales - p.total_sales AS e
  FROM monthly m JOIN monthly p
    ON p.category_id = m.category_id AND p.year = m.year - 1 AND p.month = m.month)
SELECT category_id, count(*)::BIGINT AS pairs, avg(abs(e)) AS mae, avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
       100 * avg(abs(e / y)) FILTER (WHERE y <> 0) AS mape,
       100 * avg(e / y) FILTER (WHERE y <> 0) AS mpe,
       100 * sqrt(avg((e / y) * (e / y)) FILTER (WHERE y <> 0)) AS rmspe,
       count(*) FILTER (WHERE y = 0)::BIGINT AS zero_actuals
FROM pairs GROUP BY category_id"""
)

_SEGMENT_POINTS = (
    _CUSTOMER_METRICS
    + ",\nscaled AS (SELECT customer_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in _METRIC_COLS
    )
    + " FROM customer_metrics),\npoints AS (SELECT * FROM scaled WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _METRIC_COLS)
    + "),\ncentres AS (SELECT * FROM (VALUES (0, -0.3), (1, 0.5), (2, 3.0)) t(cluster, v)),\n"
    + "dists AS (SELECT p.customer_id, c.cluster, sqrt("
    + " + ".join(f"(p.{c} - c.v) * (p.{c} - c.v)" for c in _METRIC_COLS)
    + ") AS distance FROM points p, centres c),\n"
    + "assigned AS (SELECT customer_id, cluster::INT AS cluster, distance FROM (\n"
    + "  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster) AS rn\n"
    + "  FROM dists) WHERE rn = 1)"
)

ASSIGN_CUSTOMER_SEGMENTS_SQL = "WITH" + _SEGMENT_POINTS + "\nSELECT * FROM assigned"

SEGMENT_INERTIA_SQL = (
    "WITH"
    + _SEGMENT_POINTS
    + """
SELECT cluster, count(*)::BIGINT AS customers, sum(distance * distance) AS inertia
FROM assigned GROUP BY cluster"""
)

SEGMENT_SCATTER_POINTS_SQL = (
    "WITH"
    + _SEGMENT_POINTS
    + """
SELECT 'customer' AS kind, a.customer_id::BIGINT AS id, a.cluster, p.TotalSpent, p.AvgSpent,
       p.OrderCount
FROM assigned a JOIN points p USING (customer_id)
UNION ALL
SELECT 'centre', cluster::BIGINT, cluster::INT, v, v, v FROM centres"""
)

SEGMENT_LABEL_AGREEMENT_SQL = (
    "WITH"
    + _SEGMENT_POINTS
    + f""",
coded AS (
  SELECT customer_id, CASE trim(lower(segment), {WHITESPACE_SQL})
    WHEN 'retail' THEN 0 WHEN 'wholesale' THEN 1 WHEN 'online' THEN 2 WHEN 'corporate' THEN 3 END AS b
  FROM shop_customers),
pairs AS (
  SELECT a.cluster::DOUBLE AS a, c.b::DOUBLE AS b, a.cluster - c.b AS e
  FROM assigned a JOIN coded c USING (customer_id) WHERE c.b IS NOT NULL)
SELECT count(*)::BIGINT AS customers, avg(abs(e)) AS mae, avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse,
       CASE WHEN min(a) = max(a) THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (var_pop(a) * count(*)) END AS r2
FROM pairs"""
)

SEGMENT_MIGRATION_SQL = (
    "WITH"
    + _FACT
    + """,
yearly AS (
  SELECT customer_id, year(order_date)::INT AS year, coalesce(sum(sales), 0)::DOUBLE AS TotalSpent,
         avg(sales) AS AvgSpent, count(sales) AS OrderCount, count(DISTINCT product_id) AS UniqueProducts,
         coalesce(sum(quantity), 0) AS TotalQuantity
  FROM fact WHERE order_date IS NOT NULL GROUP BY customer_id, year(order_date)),
scaled AS (SELECT customer_id, year, TotalSpent AS spent, """
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in _METRIC_COLS
    )
    + """ FROM yearly),
placed AS (
  SELECT customer_id, year, spent, arg_min(cluster, (distance, cluster)) AS cluster
  FROM (SELECT *, sqrt("""
    + " + ".join(f"({c} - v) * ({c} - v)" for c in _METRIC_COLS)
    + """) AS distance FROM scaled, (VALUES (0, -0.3), (1, 0.5), (2, 3.0)) t(cluster, v))
  WHERE distance IS NOT NULL GROUP BY customer_id, year, spent),
years AS (SELECT unnest(range(min(year), max(year)))::INT AS from_year FROM yearly)
SELECT from_year, b.cluster::INT AS from_cluster, a.cluster::INT AS to_cluster, count(*) AS customers,
       coalesce(sum(b.spent), 0) AS spent_before, coalesce(sum(a.spent), 0) AS spent_after
FROM years, (SELECT DISTINCT customer_id FROM placed) c
LEFT JOIN placed b ON b.customer_id = c.customer_id AND b.year = from_year
LEFT JOIN placed a ON a.customer_id = c.customer_id AND a.year = from_year + 1
WHERE a.cluster IS NOT NULL OR b.cluster IS NOT NULL
GROUP BY ALL"""
)
