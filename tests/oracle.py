"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import duckdb

from starforge.plans import deltas
from starforge.plans.warehouse import Warehouse

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
              "erp_loc_a101", "erp_px_cat_g1v2", "landing_lines", "crm_sales_extracts"]
SILVER_TABLES = ["customers", "products", "sales", "demographics", "locations", "categories"]
_CLEAN: dict[str, str] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def clean_duck(spark, folder: str) -> duckdb.DuckDBPyConnection:
    """The raw tables and beside them the clean ones, as the library writes them."""
    con = duck(folder)
    if folder not in _CLEAN:
        _CLEAN[folder] = tempfile.mkdtemp(prefix="clean-tables-")
        wh = Warehouse(spark, folder)
        lines = wh.sources.landing_lines()
        tables = {f"silver_{name}": getattr(wh, f"silver_{name}") for name in SILVER_TABLES}
        tables["clean_sales_deltas"] = deltas.sales_deltas(lines)
        tables["clean_customer_deltas"] = deltas.clean_customer_changes(deltas.customer_deltas(lines)[0])
        tables["clean_customer_versions"] = deltas.customer_versions(wh.bronze("crm_cust_info"))
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{_CLEAN[folder]}/{name}")
    for name in [*(f"silver_{name}" for name in SILVER_TABLES), "clean_sales_deltas", "clean_customer_deltas", "clean_customer_versions"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_CLEAN[folder]}/{name}/*.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    """The Spark frame and the SQL give the same multiset of rows and the same columns."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert list(df.columns) == cols, (df.columns, cols)
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")
