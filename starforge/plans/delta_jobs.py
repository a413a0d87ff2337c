"""Runnable delta-delivery jobs: each takes a session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans import deltas, key_register, reports, restatements
from starforge.plans.gold import FACT_SALES_SQL
from starforge.plans.publication import STAR, publish_gold, published
from starforge.plans.silver import silver_products
from starforge.plans.warehouse import Warehouse
from starforge.sources.conform import retype_column
from starforge.sources.landing import CUSTOMER_TEXT, delivery_report, late_delivery_alerts, text_too_wide
from starforge.sources.ranged import RangedTable, refreshed
from starforge.sources.tables import read_table


def delivery_counts(valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Valid and quarantined line counts per delivery."""
    tagged = (valid.select("file_name", "delivered_at", F.lit(True).alias("_ok"))
              .unionByName(quarantine.select("file_name", "delivered_at",
                                             F.lit(False).alias("_ok"))))
    return (tagged.groupBy("file_name", "delivered_at")
            .agg(F.count_if("_ok").alias("valid_lines"),
                 F.count_if(~F.col("_ok")).alias("quarantined_lines")))


def run_ingest_sales_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse sales delta files into typed bronze rows; quarantine and count the rest."""
    wh = Warehouse(spark, source_dir)
    valid, quarantine = deltas.parse_sales_lines(wh.sources.landing_lines())
    wh.store.write(valid, "bronze", "sales_deltas")
    wh.store.write(quarantine, "quarantine", "sales_deltas")
    stored_valid = wh.store.read("bronze", "sales_deltas")
    stored_bad = wh.store.read("quarantine", "sales_deltas")
    wh.store.write(delivery_counts(stored_valid, stored_bad), "audit", "sales_delta_counts")
    return stored_valid


def run_load_customer_extract_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customer delta files leniently; malformed lines go to quarantine."""
    wh = Warehouse(spark, source_dir)
    valid, quarantine = deltas.customer_deltas(wh.sources.landing_lines())
    wh.store.write(valid, "bronze", "customer_deltas")
    wh.store.write(quarantine, "quarantine", "customer_deltas")
    return wh.store.read("bronze", "customer_deltas")


def run_check_text_width(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    valid, _ = deltas.customer_deltas(wh.sources.landing_lines())
    return text_too_wide(valid, CUSTOMER_TEXT, schemas.TEXT_WIDTH)


def run_delta_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_report(Warehouse(spark, source_dir).sources.landing_lines())


def run_late_delivery_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delta files that arrived too late, per file kind and day of arrival."""
    return late_delivery_alerts(run_delta_delivery_report(spark, source_dir))


def run_incremental_append_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly delivered sales past the stored mark to the incremental sales table."""
    wh = Warehouse(spark, source_dir)
    initial = wh.silver_sales.select(
        *deltas.SALES_COLUMNS, F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"))
    changes = deltas.sales_deltas(wh.sources.landing_lines()).select(
        *deltas.SALES_COLUMNS, "file_name", "delivered_at")
    return deltas.incremental_append(wh.store, "silver", "sales_incremental", initial, changes)


def _never_changed(time: str) -> list:
    kinds = zip([time, *deltas.CHANGE_PLACE], ["timestamp_ntz", "int", "string"])
    return [F.lit(None).cast(kind).alias(name) for name, kind in kinds]


def _upserted_sales(wh: Warehouse) -> DataFrame:
    """The stored sales table with all deliveries merged in; only new ones are read."""
    return refreshed(
        RangedTable(wh.store, "silver", "sales_upserted", "sls_ord_num"),
        [wh.sources.path("crm_sales_details")], [wh.sources.path("landing_lines")],
        lambda: wh.silver_sales.select(*deltas.SALES_COLUMNS, *_never_changed("last_delivered_at")),
        lambda files: deltas.keyed_sales_deltas(wh.sources.landing_lines(files)), deltas.upsert_sales)


def _merged_customers(wh: Warehouse) -> DataFrame:
    """The stored customer table with all deliveries merged in; only new ones are read."""
    return refreshed(
        RangedTable(wh.store, "silver", "customers_merged", "cst_id"),
        [wh.sources.path("crm_cust_info")], [wh.sources.path("landing_lines")],
        lambda: wh.silver_customers.select(*deltas.CUSTOMER_COLUMNS, *_never_changed("updated_at")),
        lambda files: deltas.customer_deltas(wh.sources.landing_lines(files))[0].where("cst_id IS NOT NULL"), deltas.merge_customers)


def _sales_table(wh: Warehouse) -> RangedTable:
    return RangedTable(wh.store, "silver", "sales_reloaded", "sls_ord_num")


def _reloaded_sales(wh: Warehouse) -> DataFrame:
    """The stored sales table from the first extract, later ones and all deliveries; only new deliveries are read."""
    extracts = read_table(wh.spark, wh.source_dir, "crm_sales_extracts")
    return refreshed(
        _sales_table(wh),
        [wh.sources.path("crm_sales_details"), wh.sources.path("crm_sales_extracts")], [wh.sources.path("landing_lines")],
        lambda: deltas.extracted_sales(wh.bronze("crm_sales_details"), extracts),
        lambda files: deltas.changes_after_extracts(deltas.keyed_sales_deltas(wh.sources.landing_lines(files)), extracts),
        deltas.upsert_extracted_sales)


def run_upsert_sales_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge sales deltas into the upserted sales table and rewrite it as a new version."""
    return _upserted_sales(Warehouse(spark, source_dir)).drop(*deltas.CHANGE_PLACE)


def run_merge_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite customers with their latest delivered change and rewrite the table."""
    return _merged_customers(Warehouse(spark, source_dir)).drop(*deltas.CHANGE_PLACE)


def _published_from(wh: Warehouse, job: str, tables: list[str], build) -> DataFrame:
    """Publish the star schema from ``build()`` unless the job has done so from the same files; returns the fact."""
    made_from = {"job": job, "files": wh.store.files([wh.sources.path(t) for t in tables])}
    known = wh.store.note("gold", f"{STAR}__made_from")
    if known != made_from | {"version": wh.store.current_path("gold", STAR)}:
        lines = wh.sources.landing_lines()
        wh.store.write(deltas.parse_sales_lines(lines, amounts_fit=True)[1], "quarantine", "sales_deltas")
        wh.store.write(deltas.customer_deltas(lines)[1], "quarantine", "customer_deltas")
        changed = build()
        publish_gold(wh.store, {name: changed[name] if name in changed else wh.silver(name) for name in schemas.BRONZE_ORDER})
        wh.store.save_note("gold", f"{STAR}__made_from", made_from | {"version": wh.store.current_path("gold", STAR)})
    return published(wh.store)["fact_sales"]


def run_update_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly run: carry delivered sales and customers through to the published star schema.

    Unreadable lines are kept in quarantine with their reason. Merging the same
    deliveries again changes nothing, so a run that stopped is simply repeated;
    until it ends, readers keep the star schema of the night before. A run without news writes nothing.
    """
    wh = Warehouse(spark, source_dir)
    return _published_from(wh, "update", [*schemas.BRONZE_ORDER, "landing_lines"], lambda: {
        "crm_sales_details": _upserted_sales(wh), "crm_cust_info": _merged_customers(wh)})


def run_reload_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly run over everything that has arrived: the newest extracts and all deliveries.

    Sales and customers come from tables that take in full extracts and deliveries alike, products
    from their latest extract. Whatever was replaced since the last run, the result is
    that of a first run over what lies there now.
    """
    wh = Warehouse(spark, source_dir)
    tables = [*schemas.BRONZE_ORDER, "landing_lines", "crm_sales_extracts", "crm_prd_extracts"]
    return _published_from(wh, "reload", tables, lambda: {
        "crm_sales_details": _reloaded_sales(wh), "crm_cust_info": _merged_customers(wh),
        "crm_prd_info": silver_products(_latest_products(wh), wh.as_of)})


def _latest_products(wh: Warehouse) -> DataFrame:
    """Raw products of the latest extract, or the first one if there is no later."""
    extracts = read_table(wh.spark, wh.source_dir, "crm_prd_extracts")
    latest = extracts.agg(F.max("extracted_at").alias("at")).where("at IS NOT NULL")
    rows = extracts.join(F.broadcast(latest), F.col("extracted_at") == F.col("at")).select(*schemas.BRONZE["crm_prd_info"].fieldNames())
    return rows if latest.count() else wh.bronze("crm_prd_info")


def run_reload_sales_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean sales table from the first extract, later ones and all deliveries."""
    return _reloaded_sales(Warehouse(spark, source_dir)).drop(*deltas.CHANGE_PLACE)


def run_sales_trend_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales trend over everything delivered so far.

    Its partial sums and buyers are stored by key range of the sales table, so a delivery
    costs a count of the ranges it touched, not of all sales.
    """
    wh = Warehouse(spark, source_dir)
    _reloaded_sales(wh)
    table = _sales_table(wh)
    return reports.sales_trend(table.summary("monthly_totals", reports.monthly_totals), table.summary("monthly_buyers", reports.monthly_buyers))


def run_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each order month's revenue when, as later extracts and deliveries arrived."""
    wh = Warehouse(spark, source_dir)
    return restatements.revenue_restatements(
        wh.bronze("crm_sales_details"), read_table(spark, source_dir, "crm_sales_extracts"), deltas.keyed_sales_deltas(wh.sources.landing_lines()))


def run_durable_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored key registers of customers and products up to date with all loads."""
    wh = Warehouse(spark, source_dir)
    path = wh.sources.path
    customers = key_register.register_keys(
        wh.store, "customer_keys", key_register.customer_loads(wh.bronze("crm_cust_info"), deltas.customer_deltas(wh.sources.landing_lines())[0]),
        ["customer_id"], [path("crm_cust_info"), path("landing_lines")])
    products = key_register.register_keys(
        wh.store, "product_keys", key_register.product_loads(read_table(spark, source_dir, "crm_prd_extracts")),
        ["category_id", "product_number"], [path("crm_prd_extracts")])
    return key_register.both_registers(customers, products)


def run_customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return deltas.customer_history(Warehouse(spark, source_dir).bronze("crm_cust_info"))


def run_customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return deltas.customer_changes(Warehouse(spark, source_dir).bronze("crm_cust_info"))


def run_product_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a product stayed listed with unchanged attributes."""
    return deltas.product_history(read_table(spark, source_dir, "crm_prd_extracts"))


def run_retype_customer_create_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw customers, then turn the create date of the stored table into a date.

    The new type comes with a new version of the table: until it is complete,
    readers keep the old one.
    """
    wh = Warehouse(spark, source_dir)
    wh.store.write(wh.bronze("crm_cust_info"), "bronze", "crm_cust_info")
    wh.store.write(retype_column(wh.store.read("bronze", "crm_cust_info"), "cst_create_date", "date"),
                   "bronze", "crm_cust_info")
    return spark.table("bronze.crm_cust_info")


# The sales fact over clean sales and customers that hold all deliveries.
UPDATE_WAREHOUSE_SQL = FACT_SALES_SQL.replace("FROM silver_sales s", f"FROM ({deltas.UPSERT_SALES_DELTAS_SQL}) s").replace(
    "FROM silver_customers c", f"FROM ({deltas.MERGE_CUSTOMER_CHANGES_SQL}) c")
