"""Runnable quality checks: each takes a session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import checks, loads
from starforge.plans.warehouse import Warehouse
from starforge.schemas import BRONZE_ORDER


def run_check_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_pk(Warehouse(spark, source_dir).silver_customers)


def run_check_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key_spaces(Warehouse(spark, source_dir).silver_customers)


def run_profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_marital_status(Warehouse(spark, source_dir).silver_customers)


def run_check_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_pk(Warehouse(spark, source_dir).silver_products)


def run_check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_name_spaces(Warehouse(spark, source_dir).silver_products)


def run_check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_cost(Warehouse(spark, source_dir).silver_products)


def run_profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_product_line(Warehouse(spark, source_dir).silver_products)


def run_check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_date_order(Warehouse(spark, source_dir).silver_products)


def run_check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_raw_due_dates(Warehouse(spark, source_dir).bronze("crm_sales_details"))


def run_check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_date_order(Warehouse(spark, source_dir).silver_sales)


def run_check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_consistency(Warehouse(spark, source_dir).silver_sales)


def run_check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.check_birthdate_range(wh.silver_demographics, wh.as_of)


def run_profile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_gender(Warehouse(spark, source_dir).silver_demographics)


def run_profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_country(Warehouse(spark, source_dir).silver_locations)


def run_check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_category_spaces(Warehouse(spark, source_dir).silver_categories)


def run_profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_maintenance(Warehouse(spark, source_dir).silver_categories)


def run_check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key_unique(Warehouse(spark, source_dir).dim_customers)


def run_check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_key_unique(Warehouse(spark, source_dir).dim_products)


def run_check_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.check_fact_integrity(wh.fact_sales, wh.dim_customers, wh.dim_products)


def run_check_products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.check_products_without_category(wh.silver_products, wh.silver_categories)


def run_check_dimension_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.check_dimension_fanout(wh.dim_customers, wh.dim_products)


def run_check_cross_system_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.check_cross_system_matches(wh.silver_customers, wh.silver_demographics,
                                             wh.silver_locations)


def run_check_order_line_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_order_line_consistency(Warehouse(spark, source_dir).silver_sales)


def run_exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checks.exact_duplicate_rows({name: wh.bronze(name) for name in BRONZE_ORDER})


def run_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return loads.store_scorecard(wh.store, checks.quality_scorecard(wh, wh.as_of), wh.as_of)
