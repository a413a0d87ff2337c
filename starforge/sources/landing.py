"""Parsing delivered delta files from raw landing lines.

A delivery is one (file_name, delivered_at); line 1 of each is the header.
Lines are split on every comma (quotes are not special) and validated field
by field with built-in expressions, so parsing is a narrow, shuffle-free
projection. Each parser returns the typed rows and a quarantine of rejected
lines with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALES_PREFIX = "crm/sales_delta_"
CUSTOMER_PREFIX = "crm/cust_delta_"

SALES_TEXT = ["sls_ord_num", "sls_prd_key"]
SALES_NUMBERS = [("sls_cust_id", "bigint"), ("sls_order_dt", "int"), ("sls_ship_dt", "int"),
                 ("sls_due_dt", "int"), ("sls_sales", "int"), ("sls_quantity", "int"),
                 ("sls_price", "int")]
CUSTOMER_TEXT = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
MAX_INT = 2**31 - 1
DELIVERY = ["file_name", "delivered_at", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "delivered_at", "line_no", "line", "reason"]


def drop_one_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def _integer_field(c: Column, sql_type: str, signed: bool = True) -> tuple[Column, Column]:
    """(value, ok) for a field that must be empty or an ASCII integer of ``sql_type``.

    The pattern forbids spaces and signs other than a leading minus; the
    try-cast rejects values outside the type's range.
    """
    pattern = r"^-?[0-9]+\z" if signed else r"^[0-9]+\z"
    value = c.try_cast(sql_type)
    ok = (c == "") | (c.rlike(pattern) & value.isNotNull())
    return F.when(c != "", value), ok


def delivery_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines of deliveries whose file name starts with ``prefix`` (header skipped)."""
    return lines.filter(F.col("file_name").startswith(prefix) & (F.col("line_no") != 1))


def parse_sales_lines(lines: DataFrame, amounts_fit: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed sales delta rows and quarantined lines.

    Blank lines (empty after dropping one trailing CR) are skipped. A valid
    line has exactly nine fields and fields 3-9 empty or integers that fit
    (bigint for the customer id, int otherwise). With ``amounts_fit``, quantity times price has
    to fit as well, so that amounts can be repaired.
    """
    text = drop_one_trailing_cr(F.col("line"))
    data = (delivery_lines(lines, SALES_PREFIX)
            .withColumn("_text", text).filter(F.col("_text") != "")
            .withColumn("_f", F.split(F.col("_text"), ",", -1)))
    parsed, checks = [], []
    for i, (name, sql_type) in enumerate(SALES_NUMBERS, start=2):
        value, ok = _integer_field(F.col("_f")[i], sql_type)
        parsed.append(value.alias(name))
        checks.append((ok, f"bad {name}"))
    reason = F.when(F.size("_f") != 9, F.concat(F.lit("expected 9 fields, got "),
                                                 F.size("_f").cast("string")))
    for ok, label in checks:
        reason = reason.when(~ok, F.lit(label))
    if amounts_fit:
        amount = F.col("_f")[7].try_cast("bigint") * F.abs(F.col("_f")[8].try_cast("bigint"))
        reason = reason.when(F.abs(amount) > MAX_INT, F.lit("amount out of range"))
    staged = data.select(
        *DELIVERY, "line",
        _empty_as_null(F.col("_f")[0]).alias("sls_ord_num"),
        _empty_as_null(F.col("_f")[1]).alias("sls_prd_key"),
        *parsed, reason.alias("reason"))
    valid = staged.filter(F.col("reason").isNull()).select(
        *SALES_TEXT, *[n for n, _ in SALES_NUMBERS], *DELIVERY)
    quarantine = staged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def lenient_date(c: Column) -> Column:
    """A text date as yyyy-MM-dd, else yyyy.MM.dd; anything else is NULL, never an error."""
    t = F.trim(c)
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "yyyy.MM.dd"))


def parse_customer_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer delta rows (create date read leniently) and quarantined lines.

    Every CR and LF is removed before splitting. A valid line has exactly
    seven fields and a first field that is empty or digits fitting bigint.
    """
    data = (delivery_lines(lines, CUSTOMER_PREFIX)
            .withColumn("_f", F.split(F.translate(F.col("line"), "\r\n", ""), ",", -1)))
    cst_id, id_ok = _integer_field(F.col("_f")[0], "bigint", signed=False)
    reason = (F.when(F.size("_f") != 7, F.concat(F.lit("expected 7 fields, got "),
                                                  F.size("_f").cast("string")))
              .when(~id_ok, F.lit("bad cst_id")))
    staged = data.select(
        *DELIVERY, "line",
        cst_id.alias("cst_id"),
        *[_empty_as_null(F.col("_f")[i]).alias(name)
          for i, name in enumerate(CUSTOMER_TEXT, start=1)],
        lenient_date(F.col("_f")[6]).alias("cst_create_date"),
        reason.alias("reason"))
    valid = staged.filter(F.col("reason").isNull()).select(
        "cst_id", *CUSTOMER_TEXT, "cst_create_date", *DELIVERY)
    quarantine = staged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def text_too_wide(rows: DataFrame, columns: list[str], width: int) -> DataFrame:
    """One row per (row, column) whose value is longer than ``width`` code points."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.char_length(F.col(c)).cast("int").alias("char_length"))
                      for c in columns])
    return (rows.select(*DELIVERY, F.inline(cells))
            .filter(F.col("char_length") > width)
            .select("file_name", "delivered_at", "line_no", "column_name", "char_length"))


def delivery_report(lines: DataFrame) -> DataFrame:
    """One row per delivery: kind, business date, lag, repeat number, data and blank lines."""
    name = F.col("file_name")
    per = (lines.groupBy("file_name", "delivered_at")
           .agg(F.count_if(F.col("line_no") != 1).alias("data_lines"),
                F.count_if((F.col("line_no") != 1)
                           & (drop_one_trailing_cr(F.col("line")) == "")).alias("blank_lines")))
    kind = (F.when(name.startswith(SALES_PREFIX), F.lit("sales"))
            .when(name.startswith(CUSTOMER_PREFIX), F.lit("customers")))
    digits = (F.when(name.startswith(SALES_PREFIX),
                     F.substring(name, len(SALES_PREFIX) + 1, 8))
              .when(name.startswith(CUSTOMER_PREFIX),
                    F.substring(name, len(CUSTOMER_PREFIX) + 1, 8)))
    business = F.try_to_date(digits, "yyyyMMdd")
    seconds = F.timestamp_diff("SECOND", business.cast("timestamp_ntz"), F.col("delivered_at"))
    # Earlier deliveries of the same file; the window holds one row per delivery.
    repeat = F.rank().over(Window.partitionBy("file_name").orderBy("delivered_at"))
    return per.select(
        "file_name", "delivered_at", kind.alias("kind"), business.alias("business_date"),
        F.floor(seconds / 3600).cast("long").alias("lag_hours"),
        repeat.cast("int").alias("delivery_number"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("blank_lines").cast("long").alias("blank_lines"))


# Hours after its business date that a delivery may arrive: sales files come
# daily, customer files weekly and named by the first day of their week.
ALLOWED_LAG_HOURS = {"sales": 72, "customers": 176}


def late_delivery_alerts(report: DataFrame, allowed: dict[str, int] | None = None) -> DataFrame:
    """Kinds and days of arrival with deliveries later than their kind allows.

    ``report`` comes from ``delivery_report``. Repeat deliveries count like
    first ones; a lag equal to the limit is not late.
    """
    limit = F.lit(None).cast("long")
    for kind, hours in (allowed or ALLOWED_LAG_HOURS).items():
        limit = F.when(F.col("kind") == kind, hours).otherwise(limit)
    late = F.coalesce(F.col("lag_hours") > limit, F.lit(False))
    return report.groupBy("kind", F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count("*").alias("deliveries"), F.count_if(late).alias("late_deliveries"),
        F.count_distinct(F.when(late, F.col("file_name"))).alias("late_files"),
        F.max("lag_hours").alias("max_lag_hours")).where("late_deliveries > 0")


# DuckDB twin of ``delivery_report`` over the raw landing lines.
DELTA_DELIVERY_REPORT_SQL = f"""
SELECT file_name, delivered_at, kind, business_date,
       CAST(floor(date_diff('second', CAST(business_date AS TIMESTAMP), delivered_at) / 3600.0)
            AS BIGINT) AS lag_hours,
       CAST(rank() OVER (PARTITION BY file_name ORDER BY delivered_at) AS INTEGER)
         AS delivery_number,
       data_lines, blank_lines
FROM (
  SELECT file_name, delivered_at,
         CASE WHEN starts_with(file_name, '{SALES_PREFIX}') THEN 'sales'
              WHEN starts_with(file_name, '{CUSTOMER_PREFIX}') THEN 'customers' END AS kind,
         CAST(try_strptime(
           CASE WHEN starts_with(file_name, '{SALES_PREFIX}')
                  THEN substr(file_name, {len(SALES_PREFIX) + 1}, 8)
                WHEN starts_with(file_name, '{CUSTOMER_PREFIX}')
                  THEN substr(file_name, {len(CUSTOMER_PREFIX) + 1}, 8) END,
           '%Y%m%d') AS DATE) AS business_date,
         count(*) FILTER (WHERE line_no <> 1) AS data_lines,
         count(*) FILTER (WHERE line_no <> 1 AND (CASE WHEN suffix(line, chr(13))
              THEN left(line, length(line) - 1) ELSE line END) = '') AS blank_lines
  FROM landing_lines GROUP BY file_name, delivered_at) d
"""
