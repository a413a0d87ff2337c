"""Runnable reports: each takes a session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import deltas, order_reports, period_reports, reports
from starforge.plans.warehouse import Warehouse


def run_agg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.agg_customers(wh.flat_sales, wh.as_of)


def run_agg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agg_products(Warehouse(spark, source_dir).flat_sales)


def run_agg_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agg_sales_monthly(Warehouse(spark, source_dir).counted_sales)


def run_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(Warehouse(spark, source_dir).flat_sales)


def run_customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.customer_rfm_scores(wh.flat_sales, wh.as_of)


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(Warehouse(spark, source_dir).counted_sales)


def run_new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_vs_returning_monthly(Warehouse(spark, source_dir).counted_sales)


def run_sales_by_age_band_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return reports.sales_by_age_band_gender(wh.counted_sales, wh.as_of)


def run_shipping_lead_time_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_lead_time_monthly(Warehouse(spark, source_dir).described_sales)


def run_category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_year(Warehouse(spark, source_dir).described_sales)


def run_revenue_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_country_category(Warehouse(spark, source_dir).described_sales)


def run_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_summary(Warehouse(spark, source_dir).silver_sales)


def run_product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cost_changes(Warehouse(spark, source_dir).bronze("crm_prd_info"))


def run_flag_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.flag_price_outliers(Warehouse(spark, source_dir).silver_sales)


def run_product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_pairs_in_orders(
        Warehouse(spark, source_dir).bronze("crm_sales_details"))


def run_approx_distinct_buyers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_buyers_per_product(Warehouse(spark, source_dir).fact_sales)


def run_approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_monthly(Warehouse(spark, source_dir).fact_sales)


def run_approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_price_quantiles_by_category(Warehouse(spark, source_dir).described_sales)


def run_fact_sales_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return order_reports.fact_sales_as_ordered(
        wh.silver_sales, wh.silver_products, deltas.customer_history(wh.bronze("crm_cust_info")))


def run_revenue_reconciliation_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return order_reports.revenue_reconciliation_monthly(wh.bronze("crm_sales_details"), wh.fact_sales)


def run_recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return order_reports.recommend_products(wh.silver_sales, wh.silver_products, wh.silver_customers)


def run_revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_reports.revenue_change_drivers(Warehouse(spark, source_dir).counted_sales)


def run_customer_monthly_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return period_reports.customer_monthly_snapshots(wh.silver_sales, wh.silver_customers, wh.as_of)
