"""Runnable modelled reports: each takes a session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import analytics
from starforge.plans.warehouse import Warehouse


def run_customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.customer_segments(wh.flat_sales, wh.as_of)


def run_sales_forecast_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_forecast(Warehouse(spark, source_dir).described_sales)
