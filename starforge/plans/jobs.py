"""Runnable silver and gold jobs: each takes a session and a source folder.

Silver jobs write their table by full refresh (a new committed version) and
return it read back from storage. Gold jobs publish their object as ``gold.<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.plans.publication import publish_object
from starforge.plans.warehouse import Warehouse
from starforge.sources.conform import conform_schema, width_guard


def _silver_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    metrics, check = width_guard(schemas.SILVER[name])
    wh.store.write(conform_schema(wh.silver(name), schemas.SILVER[name]), "silver", name,
                   check=check, metrics=metrics)
    return wh.store.read("silver", name)


def run_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_cust_info")


def run_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_prd_info")


def run_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "crm_sales_details")


def run_silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_cust_az12")


def run_silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_loc_a101")


def run_silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_job(spark, source_dir, "erp_px_cat_g1v2")


def run_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return publish_object(wh.store, "dim_customers", wh.dim_customers)


def run_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return publish_object(wh.store, "dim_products", wh.dim_products)


def run_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return publish_object(wh.store, "fact_sales", wh.fact_sales)


def run_flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).flat_sales
