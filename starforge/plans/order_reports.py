"""Reports on single sales lines: their value when ordered, their way to published revenue, what to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.deltas import CUSTOMER_HISTORY_SCD2_SQL
from starforge.plans.gold import GOLD_CTES
from starforge.plans.reports import product_pairs_in_orders
from starforge.plans.silver import clean_sales


def fact_sales_as_ordered(sales: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Every sales line with the product version and customer attributes of its order date.

    Of several versions that start on one day, the highest row id counts. Versions and customer
    periods become intervals that never overlap, so a line meets at most one of each and no line
    is repeated. A product has at most one interval per day, however often its rows repeat.
    """
    version = F.struct("prd_id", "cat_id", "prd_cost")
    started = products.where("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL").groupBy("prd_key", "prd_start_dt").agg(
        F.max(version).alias("version"))
    versions = started.withColumn("replaced", F.lead("prd_start_dt").over(
        Window.partitionBy("prd_key").orderBy("prd_start_dt")))
    of_product = (F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt")) & (
        F.col("replaced").isNull() | (F.col("replaced") > F.col("sls_order_dt")))
    of_customer = (F.col("sls_cust_id") == F.col("cst_id")) & (F.col("valid_from") <= F.col("sls_order_dt")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("sls_order_dt")))
    periods = history.select("cst_id", "valid_from", "valid_to", "cst_marital_status", "cst_gndr")
    return sales.join(versions, of_product, "left").join(periods, of_customer, "left").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        F.col("version.prd_id").alias("product_id"), F.col("version.cat_id").alias("category_id"),
        F.col("version.prd_cost").alias("cost"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        (F.col("sls_sales") - F.col("sls_quantity").cast("long") * F.col("version.prd_cost")).alias("margin"))


def revenue_reconciliation_monthly(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """How each month's source amounts become published revenue.

    ``repair_change`` comes from repaired amounts and ``fanout_change`` from lines that match several
    dimension rows. Both sides are summed by month before they meet, lines without a date as a month of their own.
    """
    month = lambda date: F.trunc(date, "month").cast("date").alias("order_month")
    total = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)
    none = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    in_source, in_gold = ["source_lines", "source_amount", "clean_amount"], [
        "gold_lines", "gold_amount", "no_product_amount", "no_customer_amount"]
    source = clean_sales(raw_sales.withColumn("raw_amount", F.col("sls_sales"))).groupBy(month("sls_order_dt")).agg(
        F.count("*").alias("source_lines"), total("raw_amount", "source_amount"), total("sls_sales", "clean_amount"))
    gold = fact.groupBy(month("order_date")).agg(
        F.count("*").alias("gold_lines"), total("sales_amount", "gold_amount"),
        total(F.when(F.col("product_key").isNull(), F.col("sales_amount")), "no_product_amount"),
        total(F.when(F.col("customer_key").isNull(), F.col("sales_amount")), "no_customer_amount"))
    both = source.select("*", *none(*in_gold)).unionByName(gold.select("*", *none(*in_source)))
    return both.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in in_source + in_gold]).select(
        "order_month", "source_lines", "source_amount",
        (F.col("clean_amount") - F.col("source_amount")).alias("repair_change"),
        (F.col("gold_amount") - F.col("clean_amount")).alias("fanout_change"), *in_gold)


def recommend_products(sales: DataFrame, products: DataFrame, customers: DataFrame,
                       neighbours: int = 10, offers: int = 5) -> DataFrame:
    """Up to ``offers`` products for each customer that they never bought.

    A product's neighbours are the ``neighbours`` products that share the most orders with it. A product
    is offered for being a neighbour of many different products that the customer bought; ties go to the product
    with more buyers, then to the smaller number. Offers are cut within tasks before rows travel. Neighbours, at most the catalogue
    for each product, are dealt out over all shuffle partitions first and sorted there. Only the product
    numbers are sent to every task, so that no lines are sorted to find the known ones.
    """
    known = products.select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = sales.where("sls_ord_num IS NOT NULL AND sls_cust_id IS NOT NULL").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id").join(F.broadcast(known), "sls_prd_key", "left_semi")
    pairs = product_pairs_in_orders(lines, min_orders=1)
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("bought"), F.col("product_b").alias("near"), "order_count"),
        F.struct(F.col("product_b").alias("bought"), F.col("product_a").alias("near"), "order_count"))).alias("p")).select("p.*")
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    closest = Window.partitionBy("bought").orderBy(F.desc("order_count"), "near")
    near = both_ways.repartition(parts, "bought").withColumn("n", F.row_number().over(closest)).where(F.col("n") <= neighbours).select("bought", "near")

    bought = lines.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("bought")).distinct()
    buyers = bought.groupBy(F.col("bought").alias("near")).agg(F.count("*").alias("buyers"))
    asked = bought.join(customers.select(F.col("cst_id").alias("customer_id")), "customer_id", "left_semi")
    support = asked.join(near, "bought").groupBy("customer_id", "near").agg(F.count("*").alias("support"))
    fresh = support.join(asked.withColumnRenamed("bought", "near"), ["customer_id", "near"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("support"), F.desc("buyers"), "near")
    return fresh.join(buyers, "near").withColumn("recommendation_rank", F.row_number().over(best)).where(
        F.col("recommendation_rank") <= offers).select(
        "customer_id", "recommendation_rank", F.col("near").alias("product_number"), "support")


FACT_SALES_AS_ORDERED_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SCD2_SQL}),
lines AS (SELECT *, row_number() OVER () AS line FROM silver_sales),
versions AS (
  SELECT line, prd_id, cat_id, prd_cost FROM lines JOIN silver_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST,
                             cat_id DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_quantity AS quantity, sls_sales AS sales_amount, prd_id AS product_id,
       cat_id AS category_id, prd_cost AS cost, cst_marital_status AS marital_status, cst_gndr AS gender,
       CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * prd_cost AS margin
FROM lines LEFT JOIN versions USING (line)
LEFT JOIN history ON cst_id = sls_cust_id AND valid_from <= sls_order_dt AND (valid_to IS NULL OR valid_to >= sls_order_dt)
"""

REVENUE_RECONCILIATION_MONTHLY_SQL = f"""
WITH {GOLD_CTES},
raw_months AS (
  SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS m, count(*) AS n, coalesce(sum(r.sls_sales), 0) AS raw,
         coalesce(sum(s.sls_sales), 0) AS clean
  FROM silver_sales s
  POSITIONAL JOIN crm_sales_details r GROUP BY 1),
gold_months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, coalesce(sum(sales_amount), 0) AS amount,
         coalesce(sum(sales_amount) FILTER (product_key IS NULL), 0) AS no_product,
         coalesce(sum(sales_amount) FILTER (customer_key IS NULL), 0) AS no_customer
  FROM fact_sales GROUP BY 1)
SELECT r.m AS order_month, r.n AS source_lines, CAST(raw AS BIGINT) AS source_amount, CAST(clean - raw AS BIGINT) AS repair_change,
       CAST(amount - clean AS BIGINT) AS fanout_change, g.n AS gold_lines, CAST(amount AS BIGINT) AS gold_amount,
       CAST(no_product AS BIGINT) AS no_product_amount, CAST(no_customer AS BIGINT) AS no_customer_amount
FROM raw_months r JOIN gold_months g ON r.m IS NOT DISTINCT FROM g.m
"""

RECOMMEND_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT sls_ord_num AS o, sls_cust_id AS c, sls_prd_key AS p FROM silver_sales
          WHERE sls_ord_num IS NOT NULL AND sls_cust_id IS NOT NULL AND sls_prd_key IN (SELECT prd_key FROM silver_products)),
near AS (
  SELECT a.p, b.p AS q FROM lines a JOIN lines b ON a.o = b.o AND a.p <> b.p GROUP BY a.p, b.p
  QUALIFY row_number() OVER (PARTITION BY a.p ORDER BY count(DISTINCT a.o) DESC, b.p) <= 10),
bought AS (SELECT DISTINCT c, p FROM lines),
support AS (
  SELECT c, q, count(*) AS support FROM bought JOIN near USING (p) WHERE c IN (SELECT cst_id FROM silver_customers) GROUP BY c, q),
ranked AS (
  SELECT c, q, support, row_number() OVER (PARTITION BY c ORDER BY support DESC, buyers DESC, q) AS n
  FROM support s JOIN (SELECT p, count(*) AS buyers FROM bought GROUP BY p) b ON b.p = s.q
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.c = s.c AND x.p = s.q))
SELECT c AS customer_id, CAST(n AS INTEGER) AS recommendation_rank, q AS product_number, support FROM ranked WHERE n <= 5
"""
