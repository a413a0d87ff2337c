"""Reports that set periods side by side: what drove a year's revenue, and customers at every month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.gold import GOLD_CTES
from starforge.plans.silver import as_of_date

# Order dates before this day are taken for typing errors.
FIRST_DAY = dt.date(1900, 1, 1)


def revenue_change_drivers(flat: DataFrame) -> DataFrame:
    """Split each category's revenue change on the year before into quantity, price and range effects.

    A product sold in both years adds its old revenue times its growth in quantity, cut toward zero, to the quantity effect
    and the rest of its change to the price effect. Products that came, went or have no positive quantity make up
    the range effect. Lines are summed by product and year first; each sum then counts for its own year
    and as the past of the next, so no join is needed.
    """
    usable = flat.where("product_key IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL")
    sums = usable.groupBy("category", "product_key", F.year("order_date").alias("year")).agg(
        F.sum(F.col("sales_amount").cast("long")).alias("r"), F.sum(F.col("quantity").cast("long")).alias("q"))
    zero = F.lit(0).cast("long")
    now = F.struct(F.col("year").alias("order_year"), "r", "q", zero.alias("r0"), zero.alias("q0"), F.lit(True).alias("is_now"))
    past = F.struct((F.col("year") + 1).alias("order_year"), zero.alias("r"), zero.alias("q"), F.col("r").alias("r0"),
                    F.col("q").alias("q0"), F.lit(False).alias("is_now"))
    products = sums.select("category", "product_key", F.explode(F.array(now, past)).alias("s")).groupBy(
        "category", "product_key", "s.order_year").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("r", "q", "r0", "q0")],
        F.bool_or("s.is_now").alias("is_now"), F.bool_or(~F.col("s.is_now")).alias("is_past"))
    stayed = F.expr("q > 0 AND q0 > 0")
    # a wide decimal holds the product of two sums; div cuts toward zero
    by_quantity = F.expr("CAST(r0 AS DECIMAL(19, 0)) * CAST(q - q0 AS DECIMAL(19, 0)) div q0")
    effects = products.withColumn("by_quantity", F.when(stayed, by_quantity).otherwise(0)).withColumn(
        "by_range", F.when(stayed, 0).otherwise(F.col("r") - F.col("r0")))
    return effects.groupBy("category", "order_year").agg(
        F.sum("r").alias("revenue"), F.sum("r0").alias("previous_revenue"), F.sum("by_quantity").alias("quantity_effect"),
        F.sum(F.col("r") - F.col("r0") - F.col("by_quantity") - F.col("by_range")).alias("price_effect"),
        F.sum("by_range").alias("range_effect"), F.bool_or("is_now").alias("is_now"), F.bool_or("is_past").alias("is_past")
    ).where("is_now AND is_past").drop("is_now", "is_past")


def customer_monthly_snapshots(sales: DataFrame, customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each customer's purchases to date and in the last twelve months at every month end up to the last full month.

    Lines are summed by customer, order and month. Each sum adds to the running figures in its month and leaves
    those of the last twelve months a year later. An order with lines in several months leaves
    early where the next of its months takes over, so it counts once. Running sums see at most two rows per
    customer and month; months without a change are filled in last.
    """
    last = F.trunc(F.date_sub(as_of_date(as_of), 1), "month")
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").between(F.lit(FIRST_DAY), F.last_day(last)))
    orders = lines.groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("revenue"), F.max("sls_order_dt").alias("latest"))
    months = Window.partitionBy("customer_id", "sls_ord_num").orderBy("month")
    is_order = F.col("sls_ord_num").isNotNull().cast("long")
    year_later, zero = F.add_months("month", 12), F.lit(0).cast("long")
    placed = orders.withColumns({"goes_on": F.lead("month").over(months), "is_first": F.lag("month").over(months).isNull().cast("long")})

    def move(month, new_orders, revenue, orders_12m, revenue_12m, latest):
        values = {"month": month, "orders": new_orders, "revenue": revenue, "orders_12m": orders_12m, "revenue_12m": revenue_12m, "latest": latest}
        return F.struct(*[value.alias(name) for name, value in values.items()])

    no_day = F.lit(None).cast("date")
    moves = placed.select("customer_id", F.explode(F.array(
        move(F.col("month"), is_order * F.col("is_first"), F.col("revenue"), is_order, F.col("revenue"), F.col("latest")),
        move(F.least(year_later, "goes_on"), zero, zero, -is_order, zero, no_day),
        move(year_later, zero, zero, zero, -F.col("revenue"), no_day))).alias("m")).where(F.col("m.month") <= last)
    figures = ["orders", "revenue", "orders_12m", "revenue_12m"]
    steps = moves.groupBy("customer_id", "m.month").agg(*[F.sum(f"m.{c}").alias(c) for c in figures], F.max("m.latest").alias("latest"))
    # an inner join stays above the sums, so a customer with very many lines has been cut to a row per month by now
    steps = steps.join(customers.select(F.col("cst_id").alias("customer_id")).distinct(), "customer_id")
    in_time = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "customer_id", *[F.sum(c).over(so_far).alias(c) for c in figures], F.max("latest").over(so_far).alias("latest"),
        "month", F.coalesce(F.add_months(F.lead("month").over(in_time), -1), last).alias("until"))
    filled = running.withColumn("month_end", F.explode(F.expr("transform(sequence(month, until, INTERVAL 1 MONTH), m -> last_day(m))")))
    return filled.select("customer_id", "month_end", F.col("orders").alias("orders_to_date"), F.col("revenue").alias("revenue_to_date"),
                         "orders_12m", "revenue_12m", F.datediff("month_end", "latest").alias("days_since_last_order"))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {GOLD_CTES},
sums AS (
  SELECT category, product_key, year(order_date) AS y, sum(sales_amount)::HUGEINT AS r, sum(quantity)::HUGEINT AS q
  FROM flat_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
  GROUP BY ALL),
years AS (
  SELECT DISTINCT a.category, a.y FROM sums a JOIN sums b ON a.category IS NOT DISTINCT FROM b.category AND a.y = b.y + 1),
products AS (
  SELECT k.category, k.y, coalesce(n.r, 0) AS r, coalesce(n.q, 0) AS q, coalesce(o.r, 0) AS r0, coalesce(o.q, 0) AS q0
  FROM (SELECT DISTINCT years.category, years.y, product_key FROM years
        JOIN sums ON sums.category IS NOT DISTINCT FROM years.category AND sums.y IN (years.y, years.y - 1)) k
  LEFT JOIN sums n ON n.product_key = k.product_key AND n.y = k.y
  LEFT JOIN sums o ON o.product_key = k.product_key AND o.y = k.y - 1),
effects AS (
  SELECT *, q > 0 AND q0 > 0 AS stayed, CASE WHEN q > 0 AND q0 > 0 THEN r0 * (q - q0) // q0 ELSE 0 END AS e FROM products)
SELECT category, CAST(y AS INTEGER) AS order_year, CAST(sum(r) AS BIGINT) AS revenue, CAST(sum(r0) AS BIGINT) AS previous_revenue,
       CAST(sum(e) AS BIGINT) AS quantity_effect,
       CAST(coalesce(sum(r - r0 - e) FILTER (stayed), 0) AS BIGINT) AS price_effect,
       CAST(coalesce(sum(r - r0) FILTER (NOT stayed), 0) AS BIGINT) AS range_effect
FROM effects GROUP BY category, y
"""

# Every figure is counted anew from the lines for each month end.
CUSTOMER_MONTHLY_SNAPSHOTS_SQL = """
WITH lines AS (
  SELECT sls_cust_id AS c, sls_ord_num AS o, sls_order_dt AS d, sls_sales AS s FROM silver_sales
  WHERE sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2026-02-28' AND sls_cust_id IN (SELECT cst_id FROM silver_customers)),
ends AS (
  SELECT c, last_day(CAST(m AS DATE)) AS e FROM (
    SELECT c, unnest(generate_series(date_trunc('month', min(d))::TIMESTAMP, TIMESTAMP '2026-02-01', INTERVAL 1 MONTH)) AS m
    FROM lines GROUP BY c))
SELECT c AS customer_id, e AS month_end, count(DISTINCT o) AS orders_to_date, CAST(coalesce(sum(s), 0) AS BIGINT) AS revenue_to_date,
       count(DISTINCT o) FILTER (d > last_day(CAST(e - INTERVAL 12 MONTH AS DATE))) AS orders_12m,
       CAST(coalesce(sum(s) FILTER (d > last_day(CAST(e - INTERVAL 12 MONTH AS DATE))), 0) AS BIGINT) AS revenue_12m,
       CAST(e - max(d) AS INTEGER) AS days_since_last_order
FROM ends JOIN lines USING (c) WHERE d <= e GROUP BY c, e
"""
