"""Gold star schema: customer and product dimensions, the sales fact, a wide table.

Surrogate keys are dense 1..N in a fixed column order, computed with
``assign_dense_key`` (distributed; no single-partition window). All joins are
left outer equi-joins, so unmatched rows stay with NULL attributes and
duplicate lookup keys multiply rows, as the star schema's rules require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleansing import UNKNOWN
from starforge.operators.lookup import lookup, lookup_few
from starforge.operators.ordering import assign_dense_key

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "cost", "product_line", "start_date"]
# Product keys follow start date and product number first.
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id", "product_name",
                     "category_id", "category", "subcategory", "maintenance", "cost",
                     "product_line"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "quantity", "price", "sales_amount"]


def customer_rows(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birthdate, gender fallback and country (before keys)."""
    c, d, l = customers.alias("c"), demographics.alias("d"), locations.alias("l")
    joined = (c.join(d, F.col("c.cst_key") == F.col("d.cid"), "left")
               .join(l, F.col("c.cst_key") == F.col("l.cid"), "left"))
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        F.coalesce(F.nullif(F.col("c.cst_gndr"), F.lit(UNKNOWN)), F.col("d.gen"),
                   F.lit(UNKNOWN)).alias("gender"),
        F.col("d.bdate").alias("birthdate"),
        F.col("c.cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    rows = customer_rows(customers, demographics, locations)
    return assign_dense_key(rows, CUSTOMER_COLUMNS, "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category names (before keys)."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select("id", "cat", "sub_cat", "maintenance")
    joined = current.join(cats, current["cat_id"] == cats["id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("sub_cat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    rows = product_rows(products, categories)
    keyed = assign_dense_key(rows.select(*PRODUCT_KEY_ORDER), PRODUCT_KEY_ORDER, "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every clean sales line with surrogate keys in place of natural keys.

    Both lookups are two-column projections. One customer or product can hold a large share of
    the lines, and many lines name none, so these are dealt out over all tasks.
    """
    with_product = lookup_few(sales, products.select("product_number", "product_key"), "sls_prd_key", "product_number")
    joined = lookup(with_product, customers.select("customer_id", "customer_key"), "sls_cust_id", "customer_id")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.col("sls_sales").alias("sales_amount"))


FLAT_COLUMNS = (["order_number", "order_date", "shipping_date", "due_date", "quantity",
                 "price", "sales_amount", "customer_key"] + CUSTOMER_COLUMNS
                + ["product_key"] + PRODUCT_COLUMNS)


def flat_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales facts with every customer and product attribute.

    Joining the silver lines to whole dimension rows on the natural keys
    gives exactly the fact rows joined back on surrogate keys (keys are
    unique and were assigned by the same natural-key match) with one join
    per dimension instead of two. Lines of customers and products that hold a large
    share of them are dealt out over all tasks.
    """
    line = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    c = customers.select(*[F.col(x).alias(f"_c_{x}") for x in customers.columns])
    p = products.select(*[F.col(x).alias(f"_p_{x}") for x in products.columns])
    with_product = lookup_few(sales, p.withColumn("_id", F.col("_p_product_number")), "sls_prd_key", "_id", line)
    joined = lookup(with_product, c.withColumn("_id", F.col("_c_customer_id")), "sls_cust_id", "_id", line)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("_c_customer_key").alias("customer_key"),
        *[F.col(f"_c_{x}").alias(x) for x in CUSTOMER_COLUMNS],
        F.col("_p_product_key").alias("product_key"),
        *[F.col(f"_p_{x}").alias(x) for x in PRODUCT_COLUMNS])


# ---------------------------------------------------------------------------
# DuckDB twins over the clean tables, named silver_customers and so on.

def _order_by(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


GOLD_CTES = f"""
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY {_order_by(CUSTOMER_COLUMNS)}) AS BIGINT)
           AS customer_key, *
  FROM customer_rows),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.sub_cat AS subcategory,
         k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories k ON p.cat_id = k.id
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY {_order_by(PRODUCT_KEY_ORDER)}) AS BIGINT)
           AS product_key, {", ".join(PRODUCT_COLUMNS)}
  FROM product_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
         s.sls_due_dt AS due_date, s.sls_quantity AS quantity, s.sls_price AS price,
         s.sls_sales AS sales_amount
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
flat_sales AS (
  SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.quantity, f.price,
         f.sales_amount, c.customer_key, {", ".join("c." + x for x in CUSTOMER_COLUMNS)},
         p.product_key, {", ".join("p." + x for x in PRODUCT_COLUMNS)}
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"
FLAT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM flat_sales"
