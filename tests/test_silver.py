"""The six clean tables from a few made-up raw rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

from starforge import schemas
from starforge.plans import silver

AS_OF = dt.datetime(2026, 3, 1)
D, T = dt.date, dt.datetime


def _clean(spark, name: str, rows: list[tuple]) -> list[tuple]:
    table = silver.SILVER_BUILDS[name](spark.createDataFrame(rows, schemas.BRONZE[name]), AS_OF)
    assert table.columns[-1] == "dwh_create_date" and {r[-1] for r in table.collect()} <= {AS_OF}
    return sorted((tuple(r)[:-1] for r in table.collect()), key=str)


def test_customers(spark):
    rows = [(1, "CU1 ", " Ann ", "Lee\t", " m ", "f", T(2025, 1, 2, 9)), (1, "CU1", "Old", "Lee", "S", "F", T(2025, 1, 1)),
            (1, "CU1", "Undated", "Lee", "S", "F", None), (None, "CU9", "No", "Id", "S", "F", T(2025, 1, 1)),
            (2, None, None, None, "Married", "Male", None), (3, "B", "x", "x", "S ", "M", T(2025, 1, 1)), (3, "A", "y", "y", "S ", "M", T(2025, 1, 1))]
    assert _clean(spark, "crm_cust_info", rows) == [
        (1, "CU1 ", "Ann", "Lee\t", "Married", "Female", D(2025, 1, 2)), (2, None, None, None, "N/A", "N/A", None),
        (3, "A", "y", "y", "Single", "Male", D(2025, 1, 1))]


def test_products(spark):
    rows = [(1, "FR-CB-X-1 ", " Frame", None, "r ", T(2022, 7, 1), T(2000, 1, 1)), (2, "FR-CB-X-1 ", "Frame", 7, "S", T(2023, 7, 1), None),
            (3, "FR-CB-X-1", "Frame", -7, "x", T(2023, 7, 1), None), (4, None, None, 1, None, None, None)]
    assert _clean(spark, "crm_prd_info", rows) == [
        (1, "FR_CB", "X-1", " Frame", 0, "Road", D(2022, 7, 1), D(2023, 6, 30)), (2, "FR_CB", "X-1", "Frame", 7, "Other Sales", D(2023, 7, 1), None),
        (3, "FR_CB", "X-1", "Frame", -7, "N/A", D(2023, 7, 1), None), (4, None, None, None, 1, "N/A", None, None)]


def test_sales(spark):
    rows = [("SO1", "X ", 1, 20250102, 0, 2025010, None, 2, -10), ("SO2", None, None, None, 20250103, 20250104, 21, 2, None)]
    assert _clean(spark, "crm_sales_details", rows) == [
        ("SO1", "X ", 1, D(2025, 1, 2), None, None, 20, 2, None), ("SO2", None, None, None, D(2025, 1, 3), D(2025, 1, 4), 21, 2, 10)]


def test_erp_tables(spark):
    assert _clean(spark, "erp_cust_az12", [("NASCU1", D(1900, 1, 1), "F\r"), ("nasCU2", D(2026, 3, 2), " m"), ("NASNASCU3", D(2026, 3, 1), "")]) == [
        ("CU1", D(1900, 1, 1), "Female"), ("CU2", None, "Male"), ("NASCU3", D(2026, 3, 1), "N/A")]
    assert _clean(spark, "erp_loc_a101", [("C-U-1", " usa\r"), ("CU-2", "Deutschland "), ("CU-3", "\r"), ("CU-4", "de")]) == [
        ("CU1", "United States"), ("CU2", "Deutschland"), ("CU3", "N/A"), ("CU4", "Germany")]
    assert _clean(spark, "erp_px_cat_g1v2", [("AB_CD", " Bikes", None, " Yes\r")]) == [("AB_CD", " Bikes", None, "Yes")]
