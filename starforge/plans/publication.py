"""Publication of the star schema: three objects that change in one step.

The customer dimension, the product dimension and the sales fact refer to each
other by surrogate keys, so a reader must never meet two of them from one load and
the third from another. All three are written as one stored table whose column
``object`` names the object of each row; the catalog objects are views over
it. Switching that table to its next version switches all of them. Each file
holds rows of one object only, so a view's filter skips the files of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import gold
from starforge.sources.store import TableStore

STAR = "star_schema"
OBJECTS = {
    "dim_customers": ["customer_key", *gold.CUSTOMER_COLUMNS],
    "dim_products": ["product_key", *gold.PRODUCT_COLUMNS],
    "fact_sales": gold.FACT_COLUMNS,
}


def publish_gold(store: TableStore, silver_frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build both dimensions and the fact from one set of silver tables and publish them together.

    A run that fails or stops leaves the three objects of the last load in use.
    Returns the published objects by name.
    """
    customers = gold.dim_customers(silver_frames["crm_cust_info"], silver_frames["erp_cust_az12"],
                                   silver_frames["erp_loc_a101"])
    products = gold.dim_products(silver_frames["crm_prd_info"], silver_frames["erp_px_cat_g1v2"])
    built = {"dim_customers": customers, "dim_products": products,
             "fact_sales": gold.fact_sales(silver_frames["crm_sales_details"], products, customers)}
    rows = [built[name].select(F.lit(name).alias("object"), *columns) for name, columns in OBJECTS.items()]
    store.write(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows), "gold", STAR)
    _create_views(store.spark)
    return published(store)


def published(store: TableStore) -> dict[str, DataFrame]:
    """The three objects of the newest complete publication, without the catalog."""
    star = store.read("gold", STAR)
    return {name: star.where(F.col("object") == name).select(*columns) for name, columns in OBJECTS.items()}


def publish_object(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Publish one gold object by itself, under the name it also has in the star schema.

    The other objects stay as they are. Keys depend only on the extracts, so they fit together as long as all
    come from the same ones; ``publish_gold`` makes sure of that.
    """
    store.write(df, "gold", f"{name}_rows")
    store.spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS SELECT * FROM gold.{name}_rows")
    return store.read("gold", f"{name}_rows")


def open_gold(store: TableStore) -> None:
    """Name the stored star schema in the catalog of a session that has not published it itself."""
    store.attach("gold", STAR)
    _create_views(store.spark)


def _create_views(spark: SparkSession) -> None:
    for name, columns in OBJECTS.items():
        spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS SELECT {', '.join(columns)} "
                  f"FROM gold.{STAR} WHERE object = '{name}'")


def gold_catalogue(spark: SparkSession) -> DataFrame:
    """Type, rows, NULLs and different values of every published column, read by name.

    Equal values are first counted within each task, so a value that fills a
    column travels as one row per task.
    """
    layout, cells = [], []
    for name in OBJECTS:
        table = spark.table(f"gold.{name}")
        layout += [(name, at, column, kind) for at, (column, kind) in enumerate(table.dtypes, 1)]
        cells.append(table.select(F.lit(name).alias("object_name"), F.inline(F.array(*[
            F.struct(F.lit(at).alias("column_position"), F.col(column).cast("string").alias("value"))
            for at, column in enumerate(table.columns, 1)]))))
    place = ["object_name", "column_position"]
    values = reduce(DataFrame.unionByName, cells).groupBy(*place, "value").agg(F.count("*").alias("n"))
    figures = values.groupBy(*place).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    columns = spark.createDataFrame(layout, "object_name string, column_position int, column_name string, data_type string")
    return columns.join(figures, place, "left").select(*columns.columns, *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count")])


def _column_sql(name: str, at: int, column: str) -> str:
    return f"""
SELECT '{name}' AS object_name, {at} AS column_position, '{column}' AS column_name,
       CASE any_value(typeof({column}))
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE 'date' END AS data_type,
       count(*) AS row_count, count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {name}"""


LOAD_GOLD_SQL = f"WITH {gold.GOLD_CTES}" + " UNION ALL ".join(
    _column_sql(name, at, column) for name, columns in OBJECTS.items() for at, column in enumerate(columns, 1))
