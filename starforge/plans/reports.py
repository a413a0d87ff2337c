"""Reports on customer behaviour, product performance and sales trends.

Most reports read the wide sales table (facts with both dimensions). Every
per-entity aggregate is a grouped aggregate with partial aggregation before
the shuffle, so one customer or product holding a large share of lines costs
one partial row per map task. Ranks over all customers or products use the
distributed rank operators rather than a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.ordering import neighbor_values, rank_within, value_ranks
from starforge.plans.gold import GOLD_CTES
from starforge.plans.silver import as_of_date, clean_products
from starforge.session import checkpointed


def _sum0(c: str):
    """Sum ignoring NULLs, 0 when there is nothing to add, as bigint."""
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def _month(c: str = "order_date"):
    return F.trunc(F.col(c), "month")


def agg_customers(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders, lines, quantity, revenue, first and last order and recency per customer."""
    per = (flat.filter(F.col("customer_key").isNotNull())
           .groupBy("customer_key")
           .agg(F.first("customer_number", ignorenulls=True).alias("customer_number"),
                F.count_distinct("order_number").alias("order_count"),
                F.count(F.lit(1)).alias("line_count"),
                _sum0("quantity").alias("quantity"),
                _sum0("sales_amount").alias("revenue"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    return per.select(
        "customer_key", "customer_number", F.col("order_count").cast("long").alias("order_count"),
        "line_count", "quantity", "revenue", "first_order_date", "last_order_date",
        F.datediff(as_of_date(as_of), F.col("last_order_date")).cast("int")
         .alias("days_since_last_order"))


def agg_products(flat: DataFrame) -> DataFrame:
    """Revenue, quantity, buyers, margin over cost and revenue rank within category."""
    margin_line = F.when(
        F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
        & F.col("cost").isNotNull(),
        F.col("sales_amount").cast("long")
        - F.col("quantity").cast("long") * F.col("cost").cast("long"))
    per = (flat.filter(F.col("product_key").isNotNull())
           .groupBy("product_key")
           .agg(F.first("product_number", ignorenulls=True).alias("product_number"),
                F.first("category", ignorenulls=True).alias("category"),
                _sum0("sales_amount").alias("revenue"),
                _sum0("quantity").alias("quantity"),
                F.count_distinct("customer_key").cast("long").alias("buyer_count"),
                F.coalesce(F.sum(margin_line), F.lit(0)).cast("long").alias("margin")))
    ranked = rank_within(checkpointed(per), ["category"], [("revenue", "desc")], "category_rank")
    return ranked.select("product_key", "product_number", "category", "revenue", "quantity",
                         "buyer_count", "margin", F.col("category_rank").cast("int").alias("category_rank"))


def agg_sales_monthly(flat: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and quantity with running total and change."""
    monthly = (flat.filter(F.col("order_date").isNotNull())
               .groupBy(_month().alias("month"))
               .agg(_sum0("sales_amount").alias("revenue"),
                    _sum0("quantity").alias("quantity"),
                    F.count_distinct("order_number").cast("long").alias("order_count"),
                    F.count_distinct("customer_key").cast("long").alias("customer_count")))
    return _with_trend(monthly)


def _with_trend(monthly: DataFrame) -> DataFrame:
    """Add the running total and the change on the month before.

    Both are windows over the monthly rows, one row per calendar month, so
    that window is tiny whatever the data size.
    """
    w = Window.orderBy("month")
    return monthly.select(
        "month", "revenue", "quantity", "order_count", "customer_count",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
         .alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("long").alias("revenue_change"))


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Revenue, quantity and orders of clean sales lines by ``key_range`` and month; they add up over ranges of orders."""
    return (sales.where("sls_order_dt IS NOT NULL").groupBy("key_range", _month("sls_order_dt").alias("month"))
            .agg(_sum0("sls_sales").alias("revenue"), _sum0("sls_quantity").alias("quantity"),
                 F.count_distinct("sls_ord_num").cast("long").alias("order_count")))


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """Who bought in which month, by ``key_range``: customers of several ranges must be told apart when counted."""
    return sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL").select(
        "key_range", _month("sls_order_dt").alias("month"), "sls_cust_id").distinct()


def sales_trend(totals: DataFrame, buyers: DataFrame) -> DataFrame:
    """The monthly trend from stored ``monthly_totals`` and ``monthly_buyers``."""
    sums = totals.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("revenue", "quantity", "order_count")])
    customers = buyers.groupBy("month").agg(F.count_distinct("sls_cust_id").alias("customer_count"))
    return _with_trend(sums.join(customers, "month", "left").fillna(0, ["customer_count"]))


def customer_revenue(flat: DataFrame) -> DataFrame:
    """Revenue per customer; customers whose amounts are all NULL are left out.

    A customer key has one number and one country. Grouped by all three, lines are summed without being sorted.
    """
    return (flat.filter(F.col("customer_key").isNotNull())
            .groupBy("customer_key", "customer_number", "country")
            .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
            .filter(F.col("revenue").isNotNull()))


def top_customers_by_revenue(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers, ties at the boundary included.

    Each partition is cut to its own top ranks before the few rows left meet
    in one window.
    """
    rank = F.rank().over(Window.orderBy(F.desc("revenue")))
    ranked = customer_revenue(flat).withColumn("revenue_rank", rank).where(F.col("revenue_rank") <= k)
    return ranked.select("customer_key", "customer_number", "country", "revenue",
                         "revenue_rank")


def rfm_values(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value per customer with an order date."""
    return (flat.filter(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.max("order_date").alias("_last"),
                 F.count_distinct("order_number").cast("long").alias("frequency"),
                 _sum0("sales_amount").alias("monetary"))
            .filter(F.col("_last").isNotNull())
            .select("customer_key",
                    F.datediff(as_of_date(as_of), F.col("_last")).cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def customer_rfm_scores(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Scores 1..5: 1 + floor(5 x share of customers strictly worse on the measure).

    Counting strictly smaller (or, for recency, strictly larger) values is a
    rank over all customers, done with the distributed rank operator.
    """
    values = checkpointed(rfm_values(flat, as_of))
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    ranked = values
    for measure, way, name in (("frequency", "asc", "_f"), ("monetary", "asc", "_m"), ("recency_days", "desc", "_r")):
        ranked = ranked.join(value_ranks(values, measure, way, name), measure)

    def score(rank_col: str):
        return (F.floor(F.lit(5).cast("long") * (F.col(rank_col) - 1) / F.col("_n")) + 1).cast("int")

    # N is a single-row aggregate; it is attached to every customer by a
    # broadcast join on a constant key.
    n = n.withColumn("_one", F.lit(1))
    return (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one")
            .select("customer_key", "recency_days", "frequency", "monetary",
                    score("_r").alias("r_score"), score("_f").alias("f_score"),
                    score("_m").alias("m_score")))


def _customer_months(flat: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with each customer's first order month."""
    active = (flat.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", _month().alias("month")).distinct())
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    return active.join(first, "customer_key")


def customer_cohort_retention(flat: DataFrame) -> DataFrame:
    """Per first-order month and months since: active customers, cohort size, retention."""
    cm = _customer_months(flat)
    offsets = cm.select(
        "customer_key", "cohort_month",
        F.months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("month_offset"))
    active = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = (offsets.filter(F.col("month_offset") == 0)
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def new_vs_returning_monthly(flat: DataFrame) -> DataFrame:
    cm = _customer_months(flat)
    return (cm.groupBy("month")
            .agg(F.count_if(F.col("month") == F.col("cohort_month")).cast("long")
                  .alias("new_customers"),
                 F.count_if(F.col("month") > F.col("cohort_month")).cast("long")
                  .alias("returning_customers")))


# Age bands: upper bound (exclusive) in whole years and label; older is "65+".
AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def whole_years(birth, as_of: dt.datetime):
    """Completed years from ``birth`` to the as_of date."""
    d = as_of.date()
    before_birthday = (F.month(birth) > d.month) | (
        (F.month(birth) == d.month) & (F.dayofmonth(birth) > d.day))
    return F.lit(d.year) - F.year(birth) - before_birthday.cast("int")


def age_band(birth, as_of: dt.datetime):
    age = whole_years(birth, as_of)
    out = F.when(birth.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("65+"))


def sales_by_age_band_gender(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (flat.filter(F.col("customer_key").isNotNull())
            .groupBy(age_band(F.col("birthdate"), as_of).alias("age_band"), "gender")
            .agg(F.count_distinct("customer_key").cast("long").alias("customers"),
                 F.count_distinct("order_number").cast("long").alias("order_count"),
                 _sum0("sales_amount").alias("revenue")))


def shipping_lead_time_monthly(flat: DataFrame) -> DataFrame:
    days = F.datediff(F.col("shipping_date"), F.col("order_date"))
    return (flat.filter(F.col("order_date").isNotNull())
            .groupBy(_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("shipping_date").alias("measured_lines"),
                 F.avg(days).alias("avg_days_to_ship"),
                 F.max(days).cast("int").alias("max_days_to_ship"),
                 F.count_if(days < 0).cast("long").alias("shipped_before_order"),
                 F.count_if(F.col("shipping_date") > F.col("due_date")).cast("long")
                  .alias("shipped_after_due")))


def category_share_by_year(flat: DataFrame) -> DataFrame:
    """Category revenue per order year and its share of the year's revenue.

    The share divides by a per-year total from a window over the grouped
    rows (one row per year and category), not over the sales lines.
    """
    per = (flat.filter(F.col("order_date").isNotNull())
           .groupBy(F.year("order_date").alias("order_year"), "category")
           .agg(_sum0("sales_amount").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return per.select("order_year", "category", "revenue",
                      F.when(total != 0, F.col("revenue") / total).alias("share"))


def revenue_by_country_category(flat: DataFrame) -> DataFrame:
    return (flat.groupBy("country", "category")
            .agg(F.count_distinct("order_number").cast("long").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.sum(F.col("sales_amount").cast("long")).alias("revenue")))


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: customer, earliest dates, lines, products, quantity, amount."""
    return (sales.filter(F.col("sls_ord_num").isNotNull())
            .groupBy(F.col("sls_ord_num").alias("order_number"))
            .agg(F.min("sls_cust_id").alias("customer_id"),
                 F.min("sls_order_dt").alias("order_date"),
                 F.min("sls_ship_dt").alias("ship_date"),
                 F.min("sls_due_dt").alias("due_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("sls_prd_key").cast("long").alias("distinct_products"),
                 _sum0("sls_quantity").alias("quantity"),
                 _sum0("sls_sales").alias("amount")))


def product_cost_changes(raw_products: DataFrame) -> DataFrame:
    """Cost of each product version against the version before it.

    Rows that an extract repeats are one version, so repeats go before anything is
    cleaned. Versions belong together by their full raw key and follow each other by start
    time (NULL first), row id and cost.
    """
    versions = raw_products.distinct().withColumn("raw_key", F.col("prd_key"))
    cleaned = clean_products(versions).select(
        "raw_key", F.col("prd_start_dt"), F.col("prd_id").cast("long").alias("prd_id"), F.col("prd_cost").cast("int").alias("prd_cost"),
        "cat_id", "prd_key", "prd_nm")
    with_prev = neighbor_values(cleaned, ["raw_key"], [(c, "asc") for c in ("prd_start_dt", "prd_id", "prd_cost")], ["prd_cost"], -1, "before")
    return (with_prev.filter("before IS NOT NULL")
            .select("cat_id", "prd_key", "prd_id", "prd_start_dt", F.col("before.prd_cost").alias("previous_cost"),
                    F.col("prd_cost").alias("cost"), (F.col("prd_cost") - F.col("before.prd_cost")).alias("cost_change")))


def flag_price_outliers(sales: DataFrame, fence: float = 1.5) -> DataFrame:
    """Lines whose unit price is beyond ``fence`` interquartile ranges of its product.

    Quartiles are exact (linear interpolation). Spark's ``percentile`` keeps
    a count per distinct value and merges partial results, so a product with
    a large share of lines costs memory per distinct price, not per line.
    """
    priced = sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull())
    quartiles = (priced.groupBy(F.col("sls_prd_key").alias("_pk"))
                 .agg(F.percentile(F.col("sls_price"), [0.25, 0.75]).alias("_q")))
    quartiles = quartiles.select("_pk", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return (priced.join(quartiles, priced["sls_prd_key"] == quartiles["_pk"])
            .filter((F.col("sls_price") < F.col("q1") - fence * iqr)
                    | (F.col("sls_price") > F.col("q3") + fence * iqr))
            .select("sls_ord_num", "sls_prd_key", "sls_price", "q1", "q3"))


def product_pairs_in_orders(sales: DataFrame, min_orders: int = 3,
                            block_size: int = 64) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    Only products that appear in ``min_orders`` orders can form such a pair,
    so others are dropped first. An order with n products is split into
    ceil(n / block_size) product blocks and every block pair is its own join
    cell keyed by (order, block, block): one order with a very large basket
    is spread over many tasks, each handling at most about block_size²
    pairs, instead of one task building all of its pairs. Cells are dealt out over all shuffle
    partitions, which are not merged: a few MB of them make very many pairs.
    """
    items = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
             .select(F.col("sls_ord_num").alias("o"), F.col("sls_prd_key").alias("p"))
             .distinct())
    if min_orders > 1:
        frequent = (items.groupBy("p").agg(F.count(F.lit(1)).alias("_orders"))
                    .filter(F.col("_orders") >= min_orders).select("p"))
        items = items.join(frequent, "p", "left_semi")
    sizes = items.groupBy("o").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / F.lit(block_size)).cast("int")
    placed = (items.join(sizes, "o")
              .withColumn("_nb", blocks)
              .withColumn("_b", F.pmod(F.xxhash64("p"), F.col("_nb")).cast("int")))
    cells = placed.select(
        "o", "p", "_b",
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_other"))
    cells = cells.select("o", "p", "_b",
                         F.least("_b", "_other").alias("_lo"),
                         F.greatest("_b", "_other").alias("_hi"))
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(parts, "o", "_lo", "_hi")
    a, b = cells.alias("a"), cells.alias("b")
    pairs = a.join(b, (F.col("a.o") == F.col("b.o")) & (F.col("a._lo") == F.col("b._lo"))
                   & (F.col("a._hi") == F.col("b._hi")) & (F.col("a.p") < F.col("b.p"))
                   & ((F.col("a._b") != F.col("b._b")) | (F.col("a._lo") == F.col("a._hi"))))
    return (pairs.groupBy(F.col("a.p").alias("product_a"), F.col("b.p").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= min_orders))


def approx_distinct_buyers_per_product(fact: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct buyers per product, exact for small groups."""
    return (fact.filter(F.col("product_key").isNotNull())
            .groupBy("product_key")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key")), F.lit(0))
                 .cast("double").alias("buyers_estimate")))


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
            .groupBy(_month().alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double")
                 .alias("customers_estimate")))


def approx_price_quantiles_by_category(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile unit price per category; rank error at most 1/accuracy."""
    q = F.percentile_approx(F.col("price"), [0.5, 0.9], accuracy)
    return (flat.filter(F.col("price").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# ---------------------------------------------------------------------------
# DuckDB twins over the raw tables (default run date 2026-03-01).


_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"


def _with_gold(body: str) -> str:
    return f"WITH {GOLD_CTES} {body}"


AGG_CUSTOMERS_SQL = _with_gold("""
SELECT customer_key, any_value(customer_number) AS customer_number,
       count(DISTINCT order_number) AS order_count, count(*) AS line_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(DATE '2026-03-01' - max(order_date) AS INTEGER) AS days_since_last_order
FROM flat_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
""")

AGG_PRODUCTS_SQL = _with_gold("""
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER)
            AS category_rank
FROM (SELECT product_key, any_value(product_number) AS product_number,
             any_value(category) AS category,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
             count(DISTINCT customer_key) AS buyer_count,
             CAST(sum(CASE WHEN sales_amount IS NOT NULL AND quantity IS NOT NULL
                            AND cost IS NOT NULL
                       THEN CAST(sales_amount AS BIGINT) - CAST(quantity AS BIGINT) * cost END)
                  AS BIGINT) AS margin
      FROM flat_sales WHERE product_key IS NOT NULL GROUP BY product_key) p
""")

AGG_SALES_MONTHLY_SQL = _with_gold(f"""
SELECT month, revenue, quantity, order_count, customer_count,
       CAST(sum(revenue) OVER (ORDER BY month) AS BIGINT) AS running_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS BIGINT) AS revenue_change
FROM (SELECT {_MONTH} AS month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
             count(DISTINCT order_number) AS order_count,
             count(DISTINCT customer_key) AS customer_count
      FROM flat_sales WHERE order_date IS NOT NULL GROUP BY 1) m
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _with_gold("""
SELECT * FROM (
  SELECT customer_key, customer_number, country, revenue,
         CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
  FROM (SELECT customer_key, any_value(customer_number) AS customer_number,
               any_value(country) AS country, CAST(sum(sales_amount) AS BIGINT) AS revenue
        FROM flat_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) c
  WHERE revenue IS NOT NULL) r
WHERE revenue_rank <= 10
""")

CUSTOMER_RFM_SCORES_SQL = _with_gold("""
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1)
                      / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1)
                      / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1)
                      / count(*) OVER ()) AS INTEGER) AS m_score
FROM (SELECT customer_key,
             CAST(DATE '2026-03-01' - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM flat_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
      HAVING max(order_date) IS NOT NULL) v
""")

_CUSTOMER_MONTHS_SQL = f"""
cm AS (SELECT DISTINCT customer_key, {_MONTH} AS month FROM flat_sales
       WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(month) AS cohort_month FROM cm GROUP BY customer_key)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {GOLD_CTES}, {_CUSTOMER_MONTHS_SQL},
offs AS (SELECT cm.customer_key, cohort_month,
                CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset
         FROM cm JOIN firsts USING (customer_key)),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT o.cohort_month, o.month_offset, count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM offs o JOIN sizes s USING (cohort_month)
GROUP BY o.cohort_month, o.month_offset
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {GOLD_CTES}, {_CUSTOMER_MONTHS_SQL}
SELECT month, count(*) FILTER (WHERE month = cohort_month) AS new_customers,
       count(*) FILTER (WHERE month > cohort_month) AS returning_customers
FROM cm JOIN firsts USING (customer_key) GROUP BY month
"""

_AGE_SQL = ("(2026 - year(birthdate) - CASE WHEN month(birthdate) > 3 OR "
            "(month(birthdate) = 3 AND day(birthdate) > 1) THEN 1 ELSE 0 END)")

SALES_BY_AGE_BAND_GENDER_SQL = _with_gold(f"""
SELECT CASE WHEN birthdate IS NULL THEN 'unknown'
            WHEN {_AGE_SQL} < 25 THEN 'under 25' WHEN {_AGE_SQL} < 35 THEN '25-34'
            WHEN {_AGE_SQL} < 45 THEN '35-44' WHEN {_AGE_SQL} < 55 THEN '45-54'
            WHEN {_AGE_SQL} < 65 THEN '55-64' ELSE '65+' END AS age_band,
       gender, count(DISTINCT customer_key) AS customers,
       count(DISTINCT order_number) AS order_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM flat_sales WHERE customer_key IS NOT NULL GROUP BY 1, 2
""")

SHIPPING_LEAD_TIME_MONTHLY_SQL = _with_gold(f"""
SELECT {_MONTH} AS month, count(*) AS lines, count(shipping_date) AS measured_lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE shipping_date - order_date < 0) AS shipped_before_order,
       count(*) FILTER (WHERE shipping_date > due_date) AS shipped_after_due
FROM flat_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

CATEGORY_SHARE_BY_YEAR_SQL = _with_gold("""
SELECT order_year, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY order_year) END AS share
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM flat_sales WHERE order_date IS NOT NULL GROUP BY 1, 2) y
""")

REVENUE_BY_COUNTRY_CATEGORY_SQL = _with_gold("""
SELECT country, category, count(DISTINCT order_number) AS order_count,
       count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM flat_sales GROUP BY country, category
""")

ORDER_SUMMARY_SQL = _with_gold("""
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, min(sls_ship_dt) AS ship_date,
       min(sls_due_dt) AS due_date, count(*) AS lines,
       count(DISTINCT sls_prd_key) AS distinct_products,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
""")

FLAG_PRICE_OUTLIERS_SQL = _with_gold("""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_price, q.q1, q.q3
FROM silver_sales s
JOIN (SELECT sls_prd_key, quantile_cont(sls_price, 0.25) AS q1,
             quantile_cont(sls_price, 0.75) AS q3
      FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL
      GROUP BY sls_prd_key) q ON s.sls_prd_key = q.sls_prd_key
WHERE s.sls_price IS NOT NULL
  AND (s.sls_price < q.q1 - 1.5 * (q.q3 - q.q1) OR s.sls_price > q.q3 + 1.5 * (q.q3 - q.q1))
""")

PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
               WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p
GROUP BY a.p, b.p HAVING count(*) >= 3
"""
