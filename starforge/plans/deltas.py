"""Delta deliveries: parsing, incremental append, upserts and customer history.

Delivered files arrive as raw landing lines. Sales deltas are parsed,
cleaned with the silver rules (an impossible eight-digit date becomes NULL
instead of failing the load) and then appended past a high-water mark or
merged by key. Customer deltas are read leniently and merged by customer id.
Every merge picks one winning change per key with ``max_by``, a partial
aggregate, so a key with very many changes never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import cleansing as C
from starforge.operators.history import change_feed, change_periods
from starforge.operators.lookup import without_keys
from starforge.plans.silver import CUSTOMER_ATTRS, clean_products, clean_sales
from starforge.sources.landing import (
    CUSTOMER_TEXT,
    parse_customer_lines,
    parse_sales_lines,
)
from starforge.sources.store import TableStore

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]

# Where in its delivery a merged row came from; NULL for rows never changed.
CHANGE_PLACE = ["last_line_no", "last_file_name"]

# Mark of the first batch of an incrementally built table (sorts before any time).
INITIAL_MARK = "00000000T000000000000"


def clean_delta_sales(valid: DataFrame) -> DataFrame:
    """Valid sales delta rows cleaned by the silver rules, dates parsed leniently."""
    return clean_sales(valid, lenient_dates=True).select(
        *SALES_COLUMNS, "file_name", "delivered_at", "line_no")


def clean_customer_columns() -> list:
    """Silver customer cleaning of one row: names trimmed, status and gender decoded."""
    return [
        F.col("cst_id").cast("long").alias("cst_id"), "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
    ]


def sales_deltas(lines: DataFrame) -> DataFrame:
    """Delivered sales lines, cleaned; lines whose amount is beyond an integer are left to quarantine."""
    valid, _ = parse_sales_lines(lines, amounts_fit=True)
    return clean_delta_sales(valid)


def keyed_sales_deltas(lines: DataFrame) -> DataFrame:
    """The changes that a merge by order and product can use."""
    return sales_deltas(lines).where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")


# -- incremental append -------------------------------------------------------
def _mark_of(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def _time_of(mark: str) -> dt.datetime | None:
    if mark == INITIAL_MARK:
        return None
    return dt.datetime.strptime(mark, "%Y%m%dT%H%M%S%f")


def incremental_append(store: TableStore, layer: str, name: str, initial: DataFrame,
                       changes: DataFrame, ts: str = "delivered_at") -> DataFrame:
    """Append rows of ``changes`` newer than the table's stored high-water mark.

    The table is a set of committed batch folders whose names carry the
    mark, so rows and mark are committed together: a run that stops before
    its commit leaves no visible rows and no moved mark, and the rerun
    appends exactly that batch. ``initial`` seeds an empty table. Returns
    the whole table.
    """
    marks = store.batch_marks(layer, name)
    if not marks:
        store.append_batch(initial, layer, name, INITIAL_MARK)
        marks = [INITIAL_MARK]
    mark = _time_of(max(marks))
    newer = changes if mark is None else changes.filter(
        F.col(ts) > F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    upper = newer.agg(F.max(ts).alias("m")).first()["m"]
    if upper is not None:
        batch = newer.filter(F.col(ts) <= F.lit(upper.strftime("%Y-%m-%d %H:%M:%S.%f"))
                             .cast("timestamp_ntz"))
        store.append_batch(batch, layer, name, _mark_of(upper))
        store.merge_batches(layer, name)
    return store.read_batches(layer, name)


# -- upserts ------------------------------------------------------------------
def latest_change_per_key(changes: DataFrame, keys: list[str], order: list[str],
                          columns: list[str]) -> DataFrame:
    """One change per key: the greatest by ``order``, via a partial ``max_by`` aggregate."""
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (changes.groupBy(*keys).agg(F.max_by(row, rank).alias("_w"))
            .select("_w.*"))


def _merge_latest(target: DataFrame, changes: DataFrame, keys: list[str], columns: list[str], time: str) -> DataFrame:
    """Target rows never changed, and the latest change of each other key.

    Changed rows of the target keep their delivery time, line and file and
    compete with the new changes, so the order in which deliveries are
    applied does not matter.
    """
    place = [time, *CHANGE_PLACE]
    arrived = changes.select(*columns, F.col("delivered_at").alias(time), F.col("line_no").alias("last_line_no"),
                             F.col("file_name").alias("last_file_name"))
    known = arrived.unionByName(target.where(F.col(time).isNotNull()).select(*columns, *place))
    winners = latest_change_per_key(known, keys, place, columns + place)
    untouched = without_keys(target.where(F.col(time).isNull()), known, keys)
    return untouched.select(*columns, *place).unionByName(winners)


def upsert_sales(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace target lines by the latest change per (order, product); others stay.

    Target rows carry ``last_delivered_at`` and ``CHANGE_PLACE`` (NULL for
    lines never changed). Changes with a NULL key part are dropped; the winner
    is the latest delivery, then the highest line number (file name breaks
    exact ties).
    """
    usable = changes.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    return _merge_latest(target, usable, ["sls_ord_num", "sls_prd_key"], SALES_COLUMNS, "last_delivered_at")


def latest_extracts(extracts: DataFrame) -> DataFrame:
    """Each order in the later extracts with the time of the latest one that lists it."""
    return extracts.where("sls_ord_num IS NOT NULL").groupBy("sls_ord_num").agg(F.max("extracted_at").alias("extracted_at"))


def extracted_sales(base: DataFrame, extracts: DataFrame) -> DataFrame:
    """Clean sales from raw lines after later extracts have re-exported recent orders.

    An order found in later extracts takes exactly its lines from the latest of
    them, so lines cancelled since then disappear. ``extracted_at`` tells which it was.
    """
    latest = latest_extracts(extracts)
    first = without_keys(base, latest, ["sls_ord_num"]).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    taken = extracts.join(latest, ["sls_ord_num", "extracted_at"], "left_semi")
    columns = [*SALES_COLUMNS, "extracted_at"]
    return clean_sales(first.select(*columns).unionByName(taken.select(*columns)), lenient_dates=True).withColumns({
        "last_delivered_at": F.lit(None).cast("timestamp_ntz"), "last_line_no": F.lit(None).cast("int"),
        "last_file_name": F.lit(None).cast("string")})


def changes_after_extracts(changes: DataFrame, extracts: DataFrame) -> DataFrame:
    """Changes delivered after the extract that their order was taken from, which knew all earlier ones."""
    return changes.join(latest_extracts(extracts), "sls_ord_num", "left").where(
        "extracted_at IS NULL OR delivered_at > extracted_at").withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))


def upsert_extracted_sales(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``upsert_sales`` for rows of ``extracted_sales`` and ``changes_after_extracts``."""
    return _merge_latest(target, changes, ["sls_ord_num", "sls_prd_key"], [*SALES_COLUMNS, "extracted_at"], "last_delivered_at")


def clean_customer_changes(changes: DataFrame) -> DataFrame:
    """Delivered customers with an id, cleaned by the silver rules."""
    return changes.filter(F.col("cst_id").isNotNull()).select(
        *clean_customer_columns(), "cst_create_date", "delivered_at", "line_no", "file_name")


def merge_customers(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite customers by their latest delivered change (no history kept).

    ``target`` has the silver customer columns plus ``updated_at`` and
    ``CHANGE_PLACE``; changes are cleaned by the silver rules. One row per
    customer id of either side.
    """
    return _merge_latest(target, clean_customer_changes(changes), ["cst_id"], CUSTOMER_COLUMNS, "updated_at")


# -- product history ----------------------------------------------------------
def product_history(extracts: DataFrame) -> DataFrame:
    """Type 2 history over repeated complete extracts of the product table.

    One row per run of consecutive extracts that list a product with equal
    attributes, so a product that is missing from an extract ends its period. Of several rows in
    one extract the latest start counts, then the highest row id. A product has at most one row per
    extract by then, so its window is as short as the list of extracts.
    """
    attributes = ["prd_nm", "prd_cost", "prd_line", "prd_start_dt"]
    in_time = Window.orderBy("extracted_at")
    times = extracts.select("extracted_at").distinct().select(
        "extracted_at", F.row_number().over(in_time).alias("n"), F.lead("extracted_at").over(in_time).alias("next_at"))
    rows = clean_products(extracts.where("prd_key IS NOT NULL").withColumn("started", F.col("prd_start_dt")))
    listed = rows.groupBy("extracted_at", "cat_id", "prd_key").agg(F.max_by(
        F.struct(*attributes), F.struct("started", "prd_id", "prd_nm", "prd_cost", "prd_line")).alias("row"))
    product = Window.partitionBy("cat_id", "prd_key").orderBy("n")
    goes_on = (F.lag("n").over(product) == F.col("n") - 1) & F.lag("row").over(product).eqNullSafe(F.col("row"))
    runs = listed.join(times, "extracted_at").withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")) \
        .withColumn("run", F.sum("begins").over(product))
    return runs.groupBy("cat_id", "prd_key", "run").agg(
        F.first("row").alias("row"), F.min("extracted_at").alias("valid_from"), F.max_by("next_at", "n").alias("valid_to")) \
        .select("cat_id", "prd_key", "row.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


# -- customer history ---------------------------------------------------------
def customer_versions(bronze_customers: DataFrame) -> DataFrame:
    """Cleaned attributes of every dated customer row, with its ``day``."""
    return (bronze_customers
            .filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
            .select(*clean_customer_columns(), F.col("cst_create_date").cast("date").alias("day")))


def customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Type 2 history of cleaned customer attributes, one row per unchanged period.

    Rows need an id and a create date. Rows of one id and day collapse to the
    largest attribute tuple (NULL lowest), a partial aggregate.
    """
    daily = (customer_versions(bronze_customers).groupBy("cst_id", "day")
             .agg(F.max(F.struct(*CUSTOMER_ATTRS)).alias("_a"))
             .select("cst_id", "day", *[F.col(f"_a.{a}").alias(a) for a in CUSTOMER_ATTRS]))
    return change_periods(daily, ["cst_id"], "day", CUSTOMER_ATTRS)


def customer_changes(bronze_customers: DataFrame) -> DataFrame:
    """Attribute-level change feed between consecutive raw customer versions."""
    versions = (bronze_customers
                .filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
                .select("cst_id", *CUSTOMER_ATTRS, "cst_create_date").distinct())
    order = [("cst_create_date", "asc")] + [(a, "asc") for a in CUSTOMER_ATTRS]
    return change_feed(versions, ["cst_id"], order, "cst_create_date", CUSTOMER_ATTRS)


def customer_deltas(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return parse_customer_lines(lines)


# ---------------------------------------------------------------------------
# DuckDB twins. Beside the raw tables they read the clean ones: silver_sales and so on, and clean_sales_deltas,
# clean_customer_deltas and clean_customer_versions for cleaned rows that are not merged yet.

_CR = "chr(13)"


def _split_sales_sql() -> str:
    return f"""
sales_lines AS (
  SELECT file_name, delivered_at, line_no,
         string_split(CASE WHEN suffix(line, {_CR}) THEN left(line, length(line) - 1)
                           ELSE line END, ',') AS f
  FROM landing_lines
  WHERE starts_with(file_name, 'crm/sales_delta_') AND line_no <> 1
    AND (CASE WHEN suffix(line, {_CR}) THEN left(line, length(line) - 1) ELSE line END) <> ''),
sales_valid AS (
  SELECT NULLIF(f[1], '') AS sls_ord_num, NULLIF(f[2], '') AS sls_prd_key,
         TRY_CAST(NULLIF(f[3], '') AS BIGINT) AS sls_cust_id,
         TRY_CAST(NULLIF(f[4], '') AS INTEGER) AS sls_order_dt,
         TRY_CAST(NULLIF(f[5], '') AS INTEGER) AS sls_ship_dt,
         TRY_CAST(NULLIF(f[6], '') AS INTEGER) AS sls_due_dt,
         TRY_CAST(NULLIF(f[7], '') AS INTEGER) AS sls_sales,
         TRY_CAST(NULLIF(f[8], '') AS INTEGER) AS sls_quantity,
         TRY_CAST(NULLIF(f[9], '') AS INTEGER) AS sls_price,
         file_name, delivered_at, line_no
  FROM sales_lines
  WHERE len(f) = 9
    AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
    {" ".join(f"AND (f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))" for i in range(4, 10))}
)"""


INGEST_SALES_DELTAS_SQL = f"WITH {_split_sales_sql()} SELECT * FROM sales_valid"

INCREMENTAL_APPEND_SALES_SQL = f"""
SELECT {", ".join(SALES_COLUMNS)}, CAST(NULL AS VARCHAR) AS file_name,
       CAST(NULL AS TIMESTAMP) AS delivered_at
FROM silver_sales
UNION ALL
SELECT {", ".join(SALES_COLUMNS)}, file_name, delivered_at FROM clean_sales_deltas
"""

UPSERT_SALES_DELTAS_SQL = f"""
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key
                                 ORDER BY delivered_at DESC, line_no DESC,
                                          file_name DESC) AS rn
    FROM clean_sales_deltas WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL) w
  WHERE rn = 1)
SELECT {", ".join(SALES_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS last_delivered_at
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.sls_ord_num = s.sls_ord_num AND w.sls_prd_key = s.sls_prd_key)
UNION ALL
SELECT {", ".join(SALES_COLUMNS)}, delivered_at FROM winners
"""

_CUSTOMER_LINES_SQL = """
cust_lines AS (
  SELECT file_name, delivered_at, line_no,
         string_split(replace(replace(line, chr(13), ''), chr(10), ''), ',') AS f
  FROM landing_lines
  WHERE starts_with(file_name, 'crm/cust_delta_') AND line_no <> 1),
cust_valid AS (
  SELECT TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS cst_id,
         NULLIF(f[2], '') AS cst_key, NULLIF(f[3], '') AS cst_firstname,
         NULLIF(f[4], '') AS cst_lastname, NULLIF(f[5], '') AS cst_marital_status,
         NULLIF(f[6], '') AS cst_gndr,
         CAST(coalesce(try_strptime(trim(f[7], ' '), '%Y-%m-%d'),
                       try_strptime(trim(f[7], ' '), '%Y.%m.%d')) AS DATE) AS cst_create_date,
         file_name, delivered_at, line_no
  FROM cust_lines
  WHERE len(f) = 7
    AND (f[1] = '' OR (regexp_full_match(f[1], '[0-9]+')
                       AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)))"""

LOAD_CUSTOMER_EXTRACT_LENIENT_SQL = f"WITH {_CUSTOMER_LINES_SQL} SELECT * FROM cust_valid"

CHECK_TEXT_WIDTH_SQL = f"""
WITH {_CUSTOMER_LINES_SQL},
cells AS (
  {" UNION ALL ".join(f"SELECT file_name, delivered_at, line_no, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS char_length FROM cust_valid" for c in CUSTOMER_TEXT)})
SELECT * FROM cells WHERE char_length > 50
"""

MERGE_CUSTOMER_CHANGES_SQL = f"""
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY delivered_at DESC, line_no DESC,
                                                   file_name DESC) AS rn
    FROM clean_customer_deltas) w
  WHERE rn = 1)
SELECT {", ".join(CUSTOMER_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS updated_at
FROM silver_customers s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.cst_id = s.cst_id)
UNION ALL
SELECT {", ".join(CUSTOMER_COLUMNS)}, delivered_at FROM winners
"""

_ATTRS = ", ".join(CUSTOMER_ATTRS)

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id, day ORDER BY
      {", ".join(f"{a} DESC NULLS LAST" for a in CUSTOMER_ATTRS)}) AS rn
    FROM clean_customer_versions) d WHERE rn = 1),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY day) AS pos,
         {" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER (PARTITION BY cst_id ORDER BY day)" for a in CUSTOMER_ATTRS)} AS changed
  FROM daily),
starts AS (SELECT * FROM flagged WHERE pos = 1 OR changed)
SELECT cst_id, {_ATTRS}, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY cst_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(day) OVER (PARTITION BY cst_id ORDER BY day) IS NULL AS is_current
FROM starts
"""

CUSTOMER_CHANGE_FEED_SQL = f"""
WITH v AS (
  SELECT DISTINCT cst_id, {_ATTRS}, cst_create_date FROM crm_cust_info
  WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
p AS (
  SELECT *, row_number() OVER w AS pos,
         {", ".join(f"lag({a}) OVER w AS prev_{a}" for a in CUSTOMER_ATTRS)}
  FROM v
  WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date,
               {", ".join(f"{a} ASC NULLS FIRST" for a in CUSTOMER_ATTRS)}))
{" UNION ALL ".join(f"SELECT cst_id, cst_create_date AS changed_at, '{a}' AS column_name, prev_{a} AS old_value, {a} AS new_value FROM p WHERE pos > 1 AND {a} IS DISTINCT FROM prev_{a}" for a in CUSTOMER_ATTRS)}
"""
