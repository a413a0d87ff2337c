"""Layer loads: CSV extracts to bronze, bronze to silver, the whole refresh, audit.

Each table is one independent Spark job that writes a new committed version
(full refresh), so reruns give the same tables and a failed table keeps its
previous version readable. Every load records an audit row per table
(rows, whole seconds, status, error) and stops at the first failure after
recording it.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import schemas
from starforge.plans import checks, silver
from starforge.plans.publication import publish_gold
from starforge.plans.silver import as_of_timestamp
from starforge.sources.conform import conform_schema, width_guard
from starforge.sources.landing import lenient_date
from starforge.sources.store import TableStore, WriteResult

CORRUPT = "_corrupt_record"

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()), T.StructField("seconds", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
])


class LoadError(RuntimeError):
    """A table failed to load; earlier tables are loaded, later ones untouched."""


@dataclass
class LoadRun:
    """Audit rows of one load run, printed as they happen."""

    results: list[WriteResult] = field(default_factory=list)
    log: Callable[[str], None] = print

    def record(self, result: WriteResult) -> None:
        self.results.append(result)
        if result.status == "ok":
            self.log(f"{result.layer}.{result.table_name}: {result.rows_written} rows "
                     f"in {result.seconds} s")
        else:
            self.log(f"{result.layer}.{result.table_name}: FAILED after {result.seconds} s: "
                     f"{result.error}")

    def total_seconds(self, layer: str) -> int:
        return sum(r.seconds for r in self.results if r.layer == layer)

    def audit_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(r.layer, r.table_name, r.rows_written, r.seconds, r.status, r.error)
                for r in self.results]
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _timed_write(run: LoadRun, store: TableStore, df_builder: Callable[[], DataFrame],
                 layer: str, name: str, schema: T.StructType,
                 check: Callable[[dict], None] | None = None) -> None:
    """Write one table conformed to ``schema``; over-wide text refuses the version."""
    started = time.monotonic()
    metrics, width_check = width_guard(schema)

    def checks(values: dict) -> None:
        width_check(values)
        if check is not None:
            check(values)

    try:
        result = store.write(conform_schema(df_builder(), schema), layer, name,
                             check=checks, metrics=metrics)
    except Exception as exc:
        run.record(WriteResult(layer, name, store.table_path(layer, name), None,
                               int(time.monotonic() - started), "failed",
                               f"{type(exc).__name__}: {exc}"))
        raise LoadError(f"{layer}.{name} failed: {exc}") from exc
    run.record(result)


# -- bronze -------------------------------------------------------------------
def csv_bulk_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV by position into ``schema`` (header names are ignored).

    Empty fields load as NULL, quotes are not special and only LF ends a
    line, so a CR inside a value is kept for the silver rules to strip.
    Rows that do not fit the schema keep their text in ``_corrupt_record``.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt)
            .option("header", True).option("enforceSchema", True)
            .option("sep", ",").option("quote", "\u0000").option("escape", "\u0000")
            .option("nullValue", "").option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def staged_lenient_load(spark: SparkSession, path: str, schema: T.StructType,
                        date_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Load an extract whose ``date_cols`` arrive as text, reading them leniently.

    The file is read with the date columns as strings; every CR and LF is
    removed from them and they are parsed as yyyy-MM-dd, else yyyy.MM.dd. An
    empty or impossible date gives NULL instead of failing the load. Returns the readable rows and
    the unreadable ones, such as those with an id that is no number, with their text in ``_corrupt_record``.
    """
    staged = T.StructType([T.StructField(f.name, T.StringType(), True, f.metadata)
                           if f.name in date_cols else f for f in schema.fields])
    read = csv_bulk_load(spark, path, staged).withColumns({c: lenient_date(F.translate(F.col(c), "\r\n", "")).cast(
        schema[c].dataType) for c in date_cols})
    return read.where(F.col(CORRUPT).isNull()).drop(CORRUPT), read.where(F.col(CORRUPT).isNotNull())


def load_bronze_table(run: LoadRun, store: TableStore, name: str, path: str) -> None:
    """Load one extract; any unreadable row fails the table.

    Unreadable rows are counted during the write. When there are any, they go
    to the quarantine layer with their raw text and what could be read of
    them, and the previous version of the table stays in force.
    """
    spark = store.spark
    parsed = csv_bulk_load(spark, path, schemas.BRONZE[name])
    corrupt = Observation(f"corrupt_{name}_{time.time_ns()}")
    counted = parsed.observe(corrupt, F.count_if(F.col(CORRUPT).isNotNull()).alias("bad"))

    def check(_values: dict) -> None:
        bad = int(corrupt.get["bad"])
        if bad:
            kept = store.write(parsed.filter(F.col(CORRUPT).isNotNull()), "quarantine", f"bronze_{name}")
            raise ValueError(f"{bad} unreadable rows in {path}, kept in {kept.path}")

    _timed_write(run, store, lambda: counted.filter(F.col(CORRUPT).isNull()).drop(CORRUPT),
                 "bronze", name, schemas.BRONZE[name], check)


def load_bronze(store: TableStore, sources: dict[str, str], run: LoadRun | None = None) -> LoadRun:
    """Reload all six bronze tables from their CSV files, CRM tables first."""
    run = run or LoadRun()
    for name in schemas.BRONZE_ORDER:
        load_bronze_table(run, store, name, sources[name])
    run.log(f"bronze load: {run.total_seconds('bronze')} s in total")
    return run


def bronze_summary(spark: SparkSession, run: LoadRun) -> DataFrame:
    rows = [(r.table_name, r.rows_written) for r in run.results if r.layer == "bronze"]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


# -- silver -------------------------------------------------------------------
def load_silver(store: TableStore, bronze: dict[str, DataFrame], as_of: dt.datetime,
                run: LoadRun | None = None) -> LoadRun:
    """Rebuild all six silver tables from bronze, every row stamped with ``as_of``."""
    run = run or LoadRun()
    for name in schemas.BRONZE_ORDER:
        build = silver.SILVER_BUILDS[name]
        _timed_write(run, store, lambda b=build, n=name: b(bronze[n], as_of),
                     "silver", name, schemas.SILVER[name])
    run.log(f"silver load: {run.total_seconds('silver')} s in total")
    return run


def silver_summary(spark: SparkSession, run: LoadRun) -> DataFrame:
    rows = [(r.table_name, r.rows_written) for r in run.results if r.layer == "silver"]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def stored_layer(store: TableStore, layer: str) -> dict[str, DataFrame]:
    return {name: store.read(layer, name) for name in schemas.BRONZE_ORDER}


def append_audit(store: TableStore, run: LoadRun, as_of: dt.datetime) -> DataFrame:
    """Append this run's audit rows to the persistent audit table; return them."""
    mark = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**6:06d}"
    frame = run.audit_frame(store.spark).withColumn("as_of", as_of_timestamp(as_of))
    written = store.append_batch(frame, "audit", "load_audit", mark)
    return store.spark.read.parquet(written.path).select(*AUDIT_SCHEMA.fieldNames())


def store_scorecard(store: TableStore, card: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keep one scorecard for each run date: a rerun replaces its own. Returns the rows stored."""
    mark = as_of_timestamp(as_of)
    cards = card.withColumn("as_of", mark)
    if store.exists("audit", "quality_scorecard"):
        cards = cards.unionByName(store.read("audit", "quality_scorecard").where(F.col("as_of") != mark))
    store.write(cards, "audit", "quality_scorecard")
    return store.read("audit", "quality_scorecard").where(F.col("as_of") == mark).drop("as_of")


# -- whole warehouse ----------------------------------------------------------
class _StoredWarehouse:
    """The frames the checks read, taken from stored silver and gold tables."""

    def __init__(self, store: TableStore, bronze: dict[str, DataFrame],
                 silver_frames: dict[str, DataFrame], gold_frames: dict[str, DataFrame]):
        self._bronze = bronze
        self.silver_customers = silver_frames["crm_cust_info"]
        self.silver_products = silver_frames["crm_prd_info"]
        self.silver_sales = silver_frames["crm_sales_details"]
        self.silver_demographics = silver_frames["erp_cust_az12"]
        self.silver_locations = silver_frames["erp_loc_a101"]
        self.silver_categories = silver_frames["erp_px_cat_g1v2"]
        self.dim_customers = gold_frames["dim_customers"]
        self.dim_products = gold_frames["dim_products"]
        self.fact_sales = gold_frames["fact_sales"]

    def bronze(self, name: str) -> DataFrame:
        return self._bronze[name]


def refresh_warehouse(store: TableStore, sources: dict[str, str], as_of: dt.datetime,
                      log: Callable[[str], None] = print) -> DataFrame:
    """Rebuild bronze, silver and gold from the extracts, then run every check.

    Every table is a full refresh, so a rerun or a restart after a stop ends
    with the same tables. The run's audit rows and check counts are appended
    to the audit layer. Returns (object_name, row_count) for the gold objects.
    """
    spark = store.spark
    run = LoadRun(log=log)
    try:
        load_bronze(store, sources, run)
        bronze = stored_layer(store, "bronze")
        load_silver(store, bronze, as_of, run)
    finally:
        append_audit(store, run, as_of)
    silver_frames = stored_layer(store, "silver")
    gold_frames = publish_gold(store, silver_frames)
    card = checks.quality_scorecard(
        _StoredWarehouse(store, bronze, silver_frames, gold_frames), as_of)
    store_scorecard(store, card, as_of)
    counts = [(name, frame.count()) for name, frame in gold_frames.items()]
    return spark.createDataFrame(counts, "object_name string, row_count bigint")


def init_warehouse(store: TableStore) -> DataFrame:
    """Create the bronze, silver and gold namespaces and empty typed layer tables.

    Each bronze and silver table is dropped from the catalog and recreated
    over a new, empty committed version. Returns the tables created.
    """
    spark = store.spark
    created = []
    for layer in ("bronze", "silver", "gold"):
        store.ensure_namespace(layer)
    for layer, layout in (("bronze", schemas.BRONZE), ("silver", schemas.SILVER)):
        for name in schemas.BRONZE_ORDER:
            empty = spark.createDataFrame([], layout[name])
            result = store.write(empty, layer, name)
            spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
            spark.sql(f"CREATE TABLE `{layer}`.`{name}` ({schemas.ddl(layout[name])}) "
                      f"USING parquet LOCATION '{result.path}'")
            created.append((layer, name, len(layout[name].fields)))
    return spark.createDataFrame(created, "namespace string, table_name string, columns int")
