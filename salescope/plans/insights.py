"""Who comes back, what sells, at what price, and what to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.cleaning import lower_trim
from salescope.operators import joins, order_lines
from salescope.operators.aggregates import month_index, zero_sum
from salescope.plans import sales
from salescope.plans.sales_sql import FACT_STEPS, ORDER_STEPS, WHITESPACE_SQL
from salescope.sources.tables import SalesTables

#: Ranges of sales that products are ranked in side by side.
SALES_RANGES = 200


def _lines_with_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with the catalogue price and the customer's tidied segment."""
    t = SalesTables.read(spark, folder)
    catalog = joins.product_catalog(t.products, t.categories).select("product_id", "category_id", "list_price")
    buyers = t.customers.select("customer_id", lower_trim(F.col("segment")).alias("segment"))
    return order_lines.current_order_lines(t.orders).join(catalog, "product_id").join(buyers, "customer_id")


def list_price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Sales against catalogue value per category, segment and year, without returns."""
    lines = _lines_with_segment(spark, folder).where("sales >= 0 AND NOT isnan(sales) AND quantity IS NOT NULL AND list_price IS NOT NULL AND NOT isnan(list_price)")
    sums = lines.groupBy("category_id", "segment", F.year("order_date").alias("year")).agg(
        F.count("*").alias("lines"), F.sum("sales").alias("total_sales"), F.sum(F.col("quantity") * F.col("list_price")).alias("list_value")
    )
    return sums.withColumn("realised_share", F.col("total_sales") / F.nullif("list_value", F.lit(0.0)))


def dashboard_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders and buyers for every choice of month, category and segment, with subtotals.

    Every line counts in eight of them, and a task keeps the orders and buyers that it met in each,
    so the joined lines are dealt anew, a bounded number to a task.
    """
    landed = SalesTables.read(spark, folder).orders.count()
    lines = order_lines.dealt_by_order(_lines_with_segment(spark, folder), landed).withColumn("first_day", F.trunc("order_date", "month"))
    whole = lambda c: (F.grouping(c) == 1).alias(f"all_{c}")
    cube = lines.cube("first_day", "category_id", "segment").agg(
        whole("first_day"), whole("category_id"), whole("segment"),
        F.count("*").alias("lines"),
        F.count_distinct("order_id_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        zero_sum("sales").alias("total_sales"),
        zero_sum("quantity", "long").alias("total_quantity"),
    )
    return cube.select(
        F.col("all_first_day").alias("all_months"), F.col("all_category_id").alias("all_categories"), F.col("all_segment").alias("all_segments"),
        F.year("first_day").alias("year"), F.month("first_day").alias("month"), "category_id", "segment",
        "lines", "orders", "customers", "total_sales", "total_quantity",
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and sales of every later month, for customers by the month of their first order."""
    dated = sales.customer_orders(spark, folder).where("order_date IS NOT NULL")
    month = month_index(F.year("order_date"), F.month("order_date"))
    active = dated.groupBy("customer_id", month.alias("at")).agg(zero_sum("sales").alias("sales"))
    first = F.min("at").over(Window.partitionBy("customer_id"))
    since = active.withColumn("cohort", first).groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active"), F.sum("sales").alias("sales")
    )
    # From here on there is a row for each two months at most.
    latest = since.agg(F.max(F.col("cohort") + F.col("months_since")).alias("latest"))
    cohorts = since.where("months_since = 0").select("cohort", F.col("active").alias("cohort_customers")).join(F.broadcast(latest))
    grid = cohorts.select("cohort", "cohort_customers", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))).alias("months_since"))
    active_customers = F.coalesce("active", F.lit(0))
    return grid.join(since, ["cohort", "months_since"], "left").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_customers",
        active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_customers")).alias("active_share"),
        F.coalesce("sales", F.lit(0.0)).alias("total_sales"),
    )


def product_sales_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's place by sales: A for those that make the first 80%, B up to 95%, then C.

    Products are ranked inside ranges of sales side by side; only the ranges' sums are ordered.
    """
    t = SalesTables.read(spark, folder)
    sold = order_lines.current_order_lines(t.orders).groupBy(F.col("product_id").alias("sold_id")).agg(
        F.sum("sales").alias("sales"), F.max("order_date").alias("last_order_date")
    )
    total = F.round(F.coalesce("sales", F.lit(0.0)), 2)
    products = t.products.join(sold, F.col("product_id") == F.col("sold_id"), "left").select("product_id", total.alias("total_sales"), "last_order_date")
    steps = [i / SALES_RANGES for i in range(1, SALES_RANGES)]
    edges = products.agg(F.percentile_approx("total_sales", steps, 10_000).alias("edges"))
    ranged = products.join(F.broadcast(edges)).withColumn("range", F.size(F.filter("edges", lambda e: e >= F.col("total_sales")))).drop("edges")
    counted = F.greatest("total_sales", F.lit(0.0))
    ranges = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum(counted).alias("part"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = F.sum("part").over(Window.partitionBy())
    ranges = ranges.select("range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "part")], everything.alias("all_sales"))
    order = Window.partitionBy("range").orderBy(F.desc("total_sales"), "product_id")
    before = F.col("part_before") + F.coalesce(F.sum(counted).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = ranged.join(F.broadcast(ranges), "range").select(
        "product_id", "total_sales", "last_order_date",
        (F.col("n_before") + F.row_number().over(order)).alias("sales_rank"),
        (before / F.nullif("all_sales", F.lit(0.0))).alias("share_before"),
    )
    grade = F.when(F.col("total_sales") <= 0, "C").when(F.col("share_before") < 0.8, "A").when(F.col("share_before") < 0.95, "B").otherwise("C")
    return placed.withColumn("sales_class", grade)


def recommend_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each customer the ``k`` products it lacks that are most often ordered with those it has.

    A product's score is summed over the customer's products: the share of their orders that it is
    in.  An order has few lines, so its pairs are made from one small array.
    """
    fact = sales.sales_fact(spark, folder)
    baskets = fact.groupBy("order_id_number").agg(F.collect_set("product_id").alias("products"))
    held = baskets.select("products", F.explode("products").alias("product_id"))
    pairs = held.select("product_id", F.explode("products").alias("other")).groupBy("product_id", "other").agg(F.count("*").alias("together"))
    orders = pairs.where("product_id = other").select("product_id", F.col("together").alias("orders"))
    shares = pairs.where("product_id <> other").join(orders, "product_id").select("product_id", "other", (F.col("together") / F.col("orders")).alias("share"))
    owned = fact.select("customer_id", "product_id").distinct()
    scored = owned.join(shares, "product_id").groupBy("customer_id", F.col("other").alias("product_id")).agg(F.sum("share").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 9)), "product_id")
    offered = scored.join(owned, ["customer_id", "product_id"], "left_anti").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    names = SalesTables.read(spark, folder).products.select("product_id", "product_name")
    return offered.join(names, "product_id").select("customer_id", "position", "product_id", "product_name", "score")


_WITH_SEGMENT = (
    "WITH"
    + ORDER_STEPS
    + f""", told AS (
  SELECT l.*, p.category_id, p.list_price, trim(lower(c.segment), {WHITESPACE_SQL}) AS segment
  FROM lines l JOIN shop_products p ON p.product_id = l.product_id
  JOIN shop_categories k ON k.category_id = p.category_id JOIN shop_customers c ON c.customer_id = l.customer_id)"""
)

LIST_PRICE_REALISATION_SQL = (
    _WITH_SEGMENT
    + """
SELECT category_id, segment, year(order_date)::INT AS year, count(*) AS lines, sum(sales) AS total_sales,
       sum(quantity * list_price) AS list_value, sum(sales) / nullif(sum(quantity * list_price), 0) AS realised_share
FROM told WHERE sales >= 0 AND NOT isnan(sales) AND quantity IS NOT NULL AND list_price IS NOT NULL AND NOT isnan(list_price)
GROUP BY 1, 2, 3"""
)

DASHBOARD_SALES_CUBE_SQL = (
    _WITH_SEGMENT
    + """, dated AS (SELECT *, year(order_date)::INT AS year, month(order_date)::INT AS month FROM told)
SELECT grouping(month) = 1 AS all_months, grouping(category_id) = 1 AS all_categories, grouping(segment) = 1 AS all_segments,
       year, month, category_id, segment, count(*) AS lines, count(DISTINCT order_id_number) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM dated GROUP BY GROUPING SETS ((year, month, category_id, segment), (year, month, category_id), (year, month, segment),
  (category_id, segment), (year, month), (category_id), (segment), ())"""
)

CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH"
    + ORDER_STEPS
    + """, bought AS (
  SELECT l.customer_id, year(order_date) * 12 + month(order_date) - 1 AS active_in, sum(sales) AS sales
  FROM lines l JOIN shop_customers c ON c.customer_id = l.customer_id WHERE order_date IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(active_in) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1),
grid AS (SELECT cohort, n, unnest(range((SELECT max(active_in) FROM bought) - cohort + 1)) AS since FROM sizes)
SELECT (g.cohort // 12)::INT AS cohort_year, (g.cohort % 12 + 1)::INT AS cohort_month, g.since::INT AS months_since, any_value(g.n) AS cohort_customers,
       count(b.customer_id) AS active_customers, count(b.customer_id) / any_value(g.n) AS active_share, coalesce(sum(b.sales), 0)::DOUBLE AS total_sales
FROM grid g JOIN firsts f ON f.cohort = g.cohort LEFT JOIN bought b ON b.customer_id = f.customer_id AND b.active_in = g.cohort + g.since
GROUP BY 1, 2, 3"""
)

PRODUCT_SALES_CLASSES_SQL = (
    "WITH"
    + ORDER_STEPS
    + """, sold AS (
  SELECT p.product_id, round(coalesce(sum(l.sales), 0), 2)::DOUBLE AS total_sales, max(l.order_date) AS last_order_date
  FROM shop_products p LEFT JOIN lines l ON l.product_id = p.product_id GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER o AS sales_rank,
         coalesce(sum(greatest(total_sales, 0)) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           / nullif((SELECT sum(greatest(total_sales, 0)) FROM sold), 0) AS share_before
  FROM sold WINDOW o AS (ORDER BY total_sales DESC, product_id))
SELECT *, CASE WHEN total_sales <= 0 THEN 'C' WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS sales_class
FROM ranked"""
)

RECOMMEND_PRODUCTS_SQL = (
    "WITH"
    + FACT_STEPS
    + """, held AS (SELECT DISTINCT order_id_number AS o, product_id AS p FROM fact),
n AS (SELECT p, count(*) AS n FROM held GROUP BY p),
shares AS (SELECT a.p, b.p AS q, count(*) / any_value(n.n) AS share FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p JOIN n ON n.p = a.p GROUP BY 1, 2),
owned AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM fact),
scored AS (
  SELECT o.c, s.q, sum(share) AS score FROM owned o JOIN shares s ON s.p = o.p
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.c = o.c AND x.p = s.q) GROUP BY 1, 2),
placed AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY round(score, 9) DESC, q)::INT AS position FROM scored)
SELECT c AS customer_id, position, q AS product_id, product_name, score FROM placed JOIN shop_products ON product_id = q WHERE position <= 5"""
)
