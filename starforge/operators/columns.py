"""DataFrame-level cleansing operators.

Each takes a frame and column names and returns a frame, so builds read as a
list of steps. They only add projections or filters; Catalyst collapses a
chain of them into one ``Project`` per stage.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import cleansing as C


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond)


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: C.trim_spaces(c) for c in cols})


def strip_line_breaks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove every CR and LF, then trim spaces; letter case is kept."""
    return df.withColumns({c: C.strip_line_breaks(c) for c in cols})


def map_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
              default: str = C.UNKNOWN,
              normalize: Callable[[str], Column] = C.normalized_code) -> DataFrame:
    """Replace a code by its label; codes are normalized before the lookup."""
    return df.withColumn(col, C.decode(normalize(col), dict(mapping), default))


def derive_category_id(df: DataFrame, key: str, out: str = "cat_id") -> DataFrame:
    return df.withColumn(out, C.category_id(key))


def derive_product_number(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.withColumn(out, C.product_number(key))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: C.fill_missing(c, v) for c, v in defaults.items()})


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Sequence[str], on_invalid: str = "fail") -> DataFrame:
    """Parse yyyymmdd integers; an impossible date fails, or is NULL with ``on_invalid='null'``."""
    if on_invalid not in ("fail", "null"):
        raise ValueError("on_invalid is 'fail' or 'null'")
    return df.withColumns({c: C.parse_yyyymmdd(c, on_invalid == "null") for c in cols})


def repair_measures(df: DataFrame, sales: str, quantity: str, price: str) -> DataFrame:
    """Repair sales amount and unit price in one projection, both from raw values."""
    return df.withColumns({sales: C.repair_sales(sales, quantity, price),
                           price: C.repair_price(sales, quantity, price)})


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any letter case."""
    return df.withColumn(col, C.drop_prefix_any_case(col, prefix))


def strip_key_separators(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    return df.withColumn(col, F.translate(F.col(col), chars, ""))


def null_future_dates(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """Dates after the as_of day become NULL; old dates are kept."""
    day = F.lit(as_of.strftime("%Y-%m-%d")).cast("date")
    return df.withColumn(col, F.when(F.col(col) <= day, F.col(col)))
