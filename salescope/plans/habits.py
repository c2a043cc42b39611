"""Buying and landing habits: repeat customers, products bought together, late sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.cleaning import lower_trim
from salescope.operators.aggregates import zero_sum
from salescope.operators.order_lines import LATE_AFTER_DAYS, LINE_KEY, is_late
from salescope.plans import sales
from salescope.plans.sales_sql import FACT_STEPS, ORDER_STEPS, PRODUCT_ORDER_STEPS, WHITESPACE_SQL
from salescope.sources.tables import SalesTables


def customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers with orders in more than one calendar month, per segment and signup year."""
    t = SalesTables.read(spark, folder)
    month = F.trunc("order_date", "month")
    # Any landed version of a line has its order month, so corrections need not be applied.
    months = t.orders.where("customer_id is not null and order_date is not null").groupBy("customer_id", month.alias("month")).agg(F.lit(1))
    repeats = months.groupBy(F.col("customer_id").alias("buyer")).agg(F.count(F.lit(1)).alias("months")).where("months > 1")
    known = t.customers.join(repeats, F.col("customer_id") == F.col("buyer"), "left")
    counted = known.groupBy(lower_trim(F.col("segment")).alias("segment"), F.year("signup_date").alias("signup_year")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("buyer").alias("repeat_customers")
    )
    return counted.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance they meet.

    An order has few lines, so its pairs are made from one small array.
    """
    lines = sales.product_orders(spark, folder)
    baskets = lines.groupBy("order_id_number").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    a = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = a.select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    of = lambda x: orders.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}"))
    both = together.join(of("a"), "product_a").join(of("b"), "product_b").join(F.broadcast(total))
    return both.select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together") / F.col("n_a")).alias("share_of_a"),
        (F.col("orders_together") / F.col("n_b")).alias("share_of_b"),
        (F.col("orders_together") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def late_line_impact(spark: SparkSession, folder: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Sales and units per category and month that first landed more than ``days`` days late."""
    t = SalesTables.read(spark, folder)
    dated = t.orders.where("product_id is not null and customer_id is not null and order_date is not null")
    landed = dated.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    lines = sales.fact_of(t).join(landed, LINE_KEY)
    late = is_late(days)
    sums = lines.groupBy("category_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        zero_sum("sales").alias("total_sales"),
        F.coalesce(F.sum(F.when(late, F.col("sales"))), F.lit(0.0)).alias("late_sales"),
        zero_sum("quantity", "long").alias("total_quantity"),
        F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0)).cast("long").alias("late_quantity"),
    )
    share = lambda x: F.when(F.col(f"total_{x}") != 0, F.col(f"late_{x}") / F.col(f"total_{x}")).alias(f"late_{x}_share")
    return sums.select(
        "category_id", "year", "month", "total_sales", "late_sales", share("sales"), "total_quantity", "late_quantity", share("quantity")
    )


CUSTOMER_REPEAT_RATE_SQL = (
    "WITH"
    + ORDER_STEPS
    + f""", months AS (
  SELECT customer_id, count(DISTINCT date_trunc('month', order_date)) AS n FROM lines GROUP BY 1)
SELECT trim(lower(c.segment), {WHITESPACE_SQL}) AS segment, year(c.signup_date)::INT AS signup_year,
       count(*)::BIGINT AS customers, count(*) FILTER (m.n > 1)::BIGINT AS repeat_customers,
       count(*) FILTER (m.n > 1) / count(*) AS repeat_rate
FROM shop_customers c LEFT JOIN months m USING (customer_id) GROUP BY 1, 2"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH"
    + PRODUCT_ORDER_STEPS
    + """, held AS (SELECT DISTINCT order_id_number AS o, product_id AS p FROM product_orders),
n AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*)::BIGINT AS orders_together,
       count(*) / any_value(na.n) AS share_of_a, count(*) / any_value(nb.n) AS share_of_b,
       count(*) * (SELECT count(DISTINCT o) FROM held) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY 1, 2"""
)

LATE_LINE_IMPACT_SQL = (
    "WITH"
    + FACT_STEPS
    + f""", landed AS (
  SELECT order_id_number, customer_id, product_id, order_date, min(loaded_at) AS landed_at FROM shop_orders GROUP BY ALL),
marked AS (
  SELECT f.*, l.landed_at > f.order_date + INTERVAL {LATE_AFTER_DAYS} DAY AS late
  FROM fact f JOIN landed l USING (order_id_number, customer_id, product_id, order_date)),
sums AS (
  SELECT category_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
         coalesce(sum(sales), 0)::DOUBLE AS total_sales, coalesce(sum(sales) FILTER (late), 0)::DOUBLE AS late_sales,
         coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(quantity) FILTER (late), 0)::BIGINT AS late_quantity
  FROM marked GROUP BY 1, 2, 3)
SELECT category_id, year, month, total_sales, late_sales, late_sales / nullif(total_sales, 0) AS late_sales_share,
       total_quantity, late_quantity, late_quantity / nullif(total_quantity, 0) AS late_quantity_share
FROM sums"""
)
