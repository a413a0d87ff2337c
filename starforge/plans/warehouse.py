"""One warehouse over one source folder: lazily built silver and gold frames.

Frames are built on first use and reused, so a job that needs the fact and
both dimensions computes each dimension's keys once. Silver frames are plain
lazy plans (Catalyst prunes the columns a caller does not read). Gold frames
are cut from their lineage when keys are assigned (checkpointed buckets), so
the fact and every report agree on the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import gold, silver
from starforge.session import DEFAULT_AS_OF, checkpointed, warehouse_root
from starforge.sources.store import TableStore
from starforge.sources.tables import SourceTables


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: dt.datetime = DEFAULT_AS_OF, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.sources = SourceTables(spark, source_dir)
        self.store = TableStore(spark, root or warehouse_root(spark, source_dir))
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # -- bronze and silver --------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        return getattr(self.sources, name)

    def silver(self, name: str) -> DataFrame:
        return self._memo(f"silver.{name}", lambda: silver.SILVER_BUILDS[name](
            self.bronze(name), self.as_of))

    @property
    def silver_customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @property
    def silver_products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @property
    def silver_sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def silver_demographics(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @property
    def silver_locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @property
    def silver_categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    # -- gold ---------------------------------------------------------------
    @property
    def dim_customers(self) -> DataFrame:
        return self._memo("gold.dim_customers", lambda: gold.dim_customers(
            self.silver_customers, self.silver_demographics, self.silver_locations))

    @property
    def dim_products(self) -> DataFrame:
        return self._memo("gold.dim_products", lambda: gold.dim_products(
            self.silver_products, self.silver_categories))

    @property
    def fact_sales(self) -> DataFrame:
        return self._memo("gold.fact_sales", lambda: gold.fact_sales(
            self.silver_sales, self.dim_products, self.dim_customers))

    @property
    def flat_sales(self) -> DataFrame:
        return self._memo("gold.flat_sales", lambda: gold.flat_sales(
            self.silver_sales, self.dim_customers, self.dim_products))

    @property
    def described_sales(self) -> DataFrame:
        """``flat_sales`` with NULL keys, for reports that need the attributes only."""
        return self._memo("gold.described_sales", lambda: self._flat(lambda rows, key: rows.withColumn(key, F.lit(None).cast("long"))))

    @property
    def counted_sales(self) -> DataFrame:
        """``flat_sales`` for reports that only tell customers and products apart.

        The keys differ from row to row of a dimension but are not dense, which spares putting it in order.
        """
        return self._memo("gold.counted_sales", lambda: self._flat(
            lambda rows, key: checkpointed(rows.withColumn(key, F.monotonically_increasing_id()))))

    def _flat(self, keyed) -> DataFrame:
        customers = gold.customer_rows(self.silver_customers, self.silver_demographics, self.silver_locations)
        products = gold.product_rows(self.silver_products, self.silver_categories)
        return gold.flat_sales(self.silver_sales, keyed(customers, "customer_key"), keyed(products, "product_key"))
