"""Silver builds: one clean table per raw extract.

Each build is a chain of column operators that Catalyst collapses into one
projection per stage; only the customer and product builds shuffle (for the
newest-row and validity windows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import cleansing as C
from starforge.operators.columns import (
    derive_category_id,
    derive_product_number,
    drop_null_keys,
    fill_missing,
    map_codes,
    null_future_dates,
    parse_int_dates,
    repair_measures,
    strip_key_prefix,
    strip_key_separators,
    strip_line_breaks,
    trim_text,
    truncate_to_date,
)
from starforge.operators.history import close_validity_intervals, dedup_latest

CUSTOMER_ATTRS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def as_of_timestamp(as_of: dt.datetime):
    """``as_of`` as a zone-free timestamp literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_date(as_of: dt.datetime):
    return F.lit(as_of.strftime("%Y-%m-%d")).cast("date")


def silver_customers(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest row per customer id, names trimmed, status and gender decoded.

    Rows without an id are dropped. Ties on the create date go to the
    smallest raw attribute tuple, so the result never depends on partitioning.
    """
    newest = dedup_latest(
        drop_null_keys(bronze, ["cst_id"]), ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last(),
         *[F.col(a).asc_nulls_first() for a in CUSTOMER_ATTRS]])
    clean = trim_text(newest, ["cst_firstname", "cst_lastname"])
    clean = map_codes(clean, "cst_marital_status", C.MARITAL_STATUS_CODES)
    clean = map_codes(clean, "cst_gndr", C.CRM_GENDER_CODES)
    clean = truncate_to_date(clean, ["cst_create_date"])
    return clean.select(
        F.col("cst_id").cast("long").alias("cst_id"), "cst_key", "cst_firstname",
        "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
        as_of_timestamp(as_of).alias("dwh_create_date"))


def clean_products(bronze: DataFrame) -> DataFrame:
    """Product rows with the key split, the cost defaulted, the line decoded and the start as a date."""
    dated = truncate_to_date(bronze, ["prd_start_dt"])
    split = derive_product_number(derive_category_id(dated, "prd_key"), "prd_key", "prd_key")
    return map_codes(fill_missing(split, {"prd_cost": 0}), "prd_line", C.PRODUCT_LINE_CODES)


def silver_products(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every product version, key split, cost defaulted, line decoded, end date recomputed.

    The validity window runs on the full raw key, before the key is split,
    so the same product number under two categories stays two histories.
    """
    ordered = close_validity_intervals(
        bronze, ["prd_key"], "prd_start_dt", ["prd_id"], "prd_end_dt")
    clean = clean_products(ordered)
    return clean.select(
        F.col("prd_id").cast("long").alias("prd_id"), "cat_id", "prd_key", "prd_nm",
        F.col("prd_cost").cast("int").alias("prd_cost"), "prd_line", "prd_start_dt",
        "prd_end_dt", as_of_timestamp(as_of).alias("dwh_create_date"))


SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def clean_sales(df: DataFrame, lenient_dates: bool = False) -> DataFrame:
    """Silver sales rules over raw sales columns; other columns pass through.

    Both repairs read the raw sales, quantity and price, never each other's
    output. ``lenient_dates`` turns an impossible eight-digit date into NULL
    instead of failing, for delivered delta files.
    """
    parsed = parse_int_dates(df, SALES_DATES, "null" if lenient_dates else "fail")
    return (repair_measures(parsed, "sls_sales", "sls_quantity", "sls_price")
            .withColumn("sls_cust_id", F.col("sls_cust_id").cast("long")))


SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", *SALES_DATES,
                 "sls_sales", "sls_quantity", "sls_price"]


def silver_sales(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every sales line with parsed dates and repaired amount and price (no shuffle)."""
    return clean_sales(bronze).select(*SALES_COLUMNS,
                                      as_of_timestamp(as_of).alias("dwh_create_date"))


def silver_demographics(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP demographics: 'NAS' prefix removed, future birthdates nulled, gender decoded."""
    clean = null_future_dates(strip_key_prefix(bronze, "cid", "NAS"), "bdate", as_of)
    clean = map_codes(clean, "gen", C.ERP_GENDER_CODES,
                      normalize=lambda c: F.upper(C.strip_line_breaks(c)))
    return clean.select("cid", "bdate", "gen", as_of_timestamp(as_of).alias("dwh_create_date"))


def silver_locations(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP locations: '-' removed from the key, country names standardized."""
    clean = strip_key_separators(bronze, "cid", "-").withColumn(
        "cntry", C.standardize_country("cntry"))
    return clean.select("cid", "cntry", as_of_timestamp(as_of).alias("dwh_create_date"))


def silver_categories(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Category lookup: line breaks and padding stripped from the maintenance flag only."""
    return strip_line_breaks(bronze, ["maintenance"]).select(
        "id", "cat", "sub_cat", "maintenance", as_of_timestamp(as_of).alias("dwh_create_date"))


SILVER_BUILDS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
