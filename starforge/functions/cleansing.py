"""Cleansing rules as Spark column expressions.

Every function returns a ``Column`` built from built-ins, so the rules stay
inside whole-stage codegen and compose into one ``select`` per table.
Functions that need integer division take column names, because Spark's
``div`` operator is only reachable through SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a value that is unknown or could not be decoded.
UNKNOWN = "N/A"

# Code tables for the decoded columns: raw code (upper-cased, trimmed) to label.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_NAMES = {
    "DE": "Germany", "GERMANY": "Germany",
    "US": "United States", "USA": "United States", "UNITED STATES": "United States",
}

_REST = 2**31 - 1  # substring length meaning "to the end of the string"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and CR stay."""
    return F.trim(_col(c))


def strip_line_breaks(c: str | Column) -> Column:
    """Remove every CR and LF anywhere in the value, then trim spaces."""
    return F.trim(F.translate(_col(c), "\r\n", ""))


def normalized_code(c: str | Column) -> Column:
    """Upper-cased, space-trimmed code used to look up a label."""
    return F.upper(F.trim(_col(c)))


def decode(code: Column, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Map a normalized code to its label; anything else, NULL included, is ``default``."""
    out = None
    for raw, label in mapping.items():
        out = (F.when(code == raw, F.lit(label)) if out is None
               else out.when(code == raw, F.lit(label)))
    return out.otherwise(F.lit(default))


def decode_marital_status(c: str | Column) -> Column:
    return decode(normalized_code(c), MARITAL_STATUS_CODES)


def decode_crm_gender(c: str | Column) -> Column:
    """CRM gender: only the one-letter codes decode, so 'Male' gives N/A."""
    return decode(normalized_code(c), CRM_GENDER_CODES)


def decode_product_line(c: str | Column) -> Column:
    return decode(normalized_code(c), PRODUCT_LINE_CODES)


def decode_erp_gender(c: str | Column) -> Column:
    """ERP gender: CR/LF removed, trimmed, upper-cased; letters or words decode."""
    return decode(F.upper(strip_line_breaks(c)), ERP_GENDER_CODES)


def standardize_country(c: str | Column) -> Column:
    """Known spellings map to one name; NULL or blank is N/A; others pass cleaned."""
    raw = _col(c)
    cleaned = strip_line_breaks(raw)
    key = F.upper(cleaned)
    out = None
    for spelling, name in COUNTRY_NAMES.items():
        out = (F.when(key == spelling, F.lit(name)) if out is None
               else out.when(key == spelling, F.lit(name)))
    return out.when(raw.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(cleaned)


def category_id(key: str | Column) -> Column:
    """First five characters of a product key with '-' turned into '_'."""
    return F.translate(F.substring(_col(key), 1, 5), "-", "_")


def product_number(key: str | Column) -> Column:
    """Product key from character 7 on, trailing spaces dropped ('' if shorter)."""
    return F.rtrim(F.substring(_col(key), 7, _REST))


def drop_prefix_any_case(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    col = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(col, 1, n)) == prefix.upper(),
                  F.substring(col, n + 1, _REST)).otherwise(col)


def fill_missing(c: str | Column, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def untrimmed(c: str | Column) -> Column:
    """True when a value has leading or trailing spaces; NULL never flags."""
    col = _col(c)
    return col != F.trim(col)


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
            .when(month.isin(4, 6, 9, 11), F.lit(30))
            .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .otherwise(F.lit(0)))


def parse_yyyymmdd(c: str, lenient: bool = False) -> Column:
    """Parse an integer yyyymmdd date held in column ``c``.

    NULL, 0 and values whose decimal text is not eight characters give NULL.
    An eight-character value that is no calendar date fails the job, or
    gives NULL when ``lenient``. The digits are split with integer
    arithmetic and checked against the calendar: a small, flat expression
    that stays fast in generated code, with no text formatting per row.
    """
    n = f"`{c}`"
    year, month, day = (F.expr(f"{n} DIV 10000"), F.expr(f"({n} DIV 100) % 100"),
                        F.expr(f"{n} % 100"))
    is_date = (F.col(c).between(10_000_000, 99_999_999) & month.between(1, 12) & (day >= 1)
               & (day <= _days_in_month(year, month)))
    parsed = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    if lenient:
        return F.when(is_date, parsed)
    eight_chars = (F.col(c).between(10_000_000, 99_999_999)
                   | F.col(c).between(-9_999_999, -1_000_000))
    failed = F.raise_error(F.concat(F.lit("not a yyyymmdd date: "), F.col(c).cast("string")))
    return F.when(is_date, parsed).when(eight_chars, failed)


def repair_sales(sales: str, quantity: str, price: str) -> Column:
    """Sales amount recomputed as quantity x |price| when missing, not positive or inconsistent.

    A NULL quantity or price leaves the comparison unknown, so a positive
    amount is then kept.
    """
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(sales: str, quantity: str, price: str) -> Column:
    """Unit price derived from the raw amount when missing or not positive.

    Integer division truncating toward zero; a zero quantity gives NULL.
    """
    p = F.col(price)
    derived = F.expr(f"CAST(`{sales}` DIV NULLIF(`{quantity}`, 0) AS INT)")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
