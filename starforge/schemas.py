"""Typed layouts of the bronze, silver and gold tables.

Text columns are at most 50 characters wide (20 for the ERP gender); the
width is kept as field metadata and enforced by ``check_text_width`` and
``conform_schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_WIDTH = 50


def _text(name: str, width: int = TEXT_WIDTH) -> T.StructField:
    return T.StructField(name, T.StringType(), True, {"max_length": width})


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


BRONZE = {
    "crm_cust_info": T.StructType([
        _f("cst_id", T.LongType()), _text("cst_key"), _text("cst_firstname"),
        _text("cst_lastname"), _text("cst_marital_status"), _text("cst_gndr"),
        _f("cst_create_date", T.TimestampNTZType()),
    ]),
    "crm_prd_info": T.StructType([
        _f("prd_id", T.LongType()), _text("prd_key"), _text("prd_nm"),
        _f("prd_cost", T.IntegerType()), _text("prd_line"),
        _f("prd_start_dt", T.TimestampNTZType()), _f("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        _text("sls_ord_num"), _text("sls_prd_key"), _f("sls_cust_id", T.LongType()),
        _f("sls_order_dt", T.IntegerType()), _f("sls_ship_dt", T.IntegerType()),
        _f("sls_due_dt", T.IntegerType()), _f("sls_sales", T.IntegerType()),
        _f("sls_quantity", T.IntegerType()), _f("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        _text("cid"), _f("bdate", T.DateType()), _text("gen", 20),
    ]),
    "erp_loc_a101": T.StructType([_text("cid"), _text("cntry")]),
    "erp_px_cat_g1v2": T.StructType([
        _text("id"), _text("cat"), _text("sub_cat"), _text("maintenance"),
    ]),
}

# Source extracts load CRM first, then ERP.
BRONZE_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

AUDIT_COLUMN = _f("dwh_create_date", T.TimestampNTZType())

SILVER = {
    "crm_cust_info": T.StructType([
        _f("cst_id", T.LongType()), _text("cst_key"), _text("cst_firstname"),
        _text("cst_lastname"), _text("cst_marital_status"), _text("cst_gndr"),
        _f("cst_create_date", T.DateType()), AUDIT_COLUMN,
    ]),
    "crm_prd_info": T.StructType([
        _f("prd_id", T.LongType()), _text("cat_id"), _text("prd_key"), _text("prd_nm"),
        _f("prd_cost", T.IntegerType()), _text("prd_line"),
        _f("prd_start_dt", T.DateType()), _f("prd_end_dt", T.DateType()), AUDIT_COLUMN,
    ]),
    "crm_sales_details": T.StructType([
        _text("sls_ord_num"), _text("sls_prd_key"), _f("sls_cust_id", T.LongType()),
        _f("sls_order_dt", T.DateType()), _f("sls_ship_dt", T.DateType()),
        _f("sls_due_dt", T.DateType()), _f("sls_sales", T.IntegerType()),
        _f("sls_quantity", T.IntegerType()), _f("sls_price", T.IntegerType()),
        AUDIT_COLUMN,
    ]),
    "erp_cust_az12": T.StructType([
        _text("cid"), _f("bdate", T.DateType()), _text("gen", 20), AUDIT_COLUMN,
    ]),
    "erp_loc_a101": T.StructType([_text("cid"), _text("cntry"), AUDIT_COLUMN]),
    "erp_px_cat_g1v2": T.StructType([
        _text("id"), _text("cat"), _text("sub_cat"), _text("maintenance"), AUDIT_COLUMN,
    ]),
}

DIM_CUSTOMERS = T.StructType([
    _f("customer_key", T.LongType()), _f("customer_id", T.LongType()),
    _text("customer_number"), _text("first_name"), _text("last_name"),
    _text("country"), _text("marital_status"), _text("gender"),
    _f("birthdate", T.DateType()), _f("create_date", T.DateType()),
])

DIM_PRODUCTS = T.StructType([
    _f("product_key", T.LongType()), _f("product_id", T.LongType()),
    _text("product_number"), _text("product_name"), _text("category_id"),
    _text("category"), _text("subcategory"), _text("maintenance"),
    _f("cost", T.IntegerType()), _text("product_line"), _f("start_date", T.DateType()),
])

FACT_SALES = T.StructType([
    _text("order_number"), _f("product_key", T.LongType()), _f("customer_key", T.LongType()),
    _f("order_date", T.DateType()), _f("shipping_date", T.DateType()),
    _f("due_date", T.DateType()), _f("quantity", T.IntegerType()),
    _f("price", T.IntegerType()), _f("sales_amount", T.IntegerType()),
])

# Raw delta files as delivered: one row per text line.
LANDING_LINES = T.StructType([
    _f("file_name", T.StringType()), _f("delivered_at", T.TimestampNTZType()),
    _f("line_no", T.IntegerType()), _f("line", T.StringType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list in Spark DDL, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
