"""Runnable layer loads that work from the typed extracts of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import loads
from starforge.plans.publication import gold_catalogue, publish_gold
from starforge.plans.warehouse import Warehouse
from starforge.schemas import BRONZE_ORDER


def run_load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the source folder's bronze extracts."""
    wh = Warehouse(spark, source_dir)
    bronze = {name: wh.bronze(name) for name in BRONZE_ORDER}
    run = loads.load_silver(wh.store, bronze, wh.as_of)
    loads.append_audit(wh.store, run, wh.as_of)
    return loads.silver_summary(spark, run)


def run_load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both dimensions and the sales fact, then describe what a new session reads by name."""
    wh = Warehouse(spark, source_dir)
    publish_gold(wh.store, {name: wh.silver(name) for name in BRONZE_ORDER})
    return gold_catalogue(spark)


def run_init_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layer namespaces and empty typed bronze and silver tables."""
    wh = Warehouse(spark, source_dir)
    return loads.init_warehouse(wh.store)


LOAD_SILVER_SQL = " UNION ALL ".join(
    [ "SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id) AS rows_written "
      "FROM crm_cust_info"]
    + [f"SELECT '{t}', count(*) FROM {t}" for t in BRONZE_ORDER[1:]])
