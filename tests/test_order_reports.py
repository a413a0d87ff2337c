"""Reports on order lines, against small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from starforge.plans import order_reports
from starforge.plans.deltas import changes_after_extracts, extracted_sales, upsert_extracted_sales

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, "
         "sls_quantity int, sls_sales int")
RAW = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
       "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2025, month, n)


def test_a_line_takes_the_version_of_its_day(spark):
    sales = spark.createDataFrame([("A", "P", 1, day(5), 2, 50), ("B", "P", 1, day(20), 2, 50), ("C", "P", 1, None, 2, 50),
                                   ("D", "P", 1, day(1), 2, 50), ("E", None, None, day(9), 1, 5)], SALES)
    products = spark.createDataFrame(
        [(1, "C1", "P", 10, day(3)), (3, "C2", "P", 11, day(10)), (2, "C3", "P", 12, day(10)), (4, "C4", "P", 9, None),
         (None, "C5", "P", 1, day(3))], "prd_id long, cat_id string, prd_key string, prd_cost int, prd_start_dt date")
    history = spark.createDataFrame(
        [(1, "Single", "Male", day(2), day(5)), (1, "Married", "Male", day(6), None)],
        "cst_id long, cst_marital_status string, cst_gndr string, valid_from date, valid_to date")
    rows = order_reports.fact_sales_as_ordered(sales, products, history).select(
        "order_number", "product_id", "cost", "marital_status", "margin").collect()
    assert sorted(map(tuple, rows)) == [
        ("A", 1, 10, "Single", 30), ("B", 3, 11, "Married", 28), ("C", None, None, None, None),
        ("D", None, None, None, None), ("E", None, None, None, None)]


def test_source_amounts_add_up_to_published_revenue(spark):
    raw = spark.createDataFrame([("A", "P", 1, 20250105, 0, 0, None, 2, 5), ("B", "P", 1, 20250106, 0, 0, 7, 1, 7),
                                 ("C", "Q", 1, 0, 0, 0, 3, 1, 3)], RAW)
    fact = spark.createDataFrame([(1, 1, day(5), 10), (2, 1, day(5), 10), (1, None, day(6), 7), (None, 1, None, 3)],
                                 "product_key long, customer_key long, order_date date, sales_amount int")
    rows = order_reports.revenue_reconciliation_monthly(raw, fact).collect()
    assert {tuple(r) for r in rows} == {(day(1), 2, 7, 10, 10, 3, 27, 0, 7), (None, 1, 3, 0, 0, 1, 3, 3, 0)}


def test_offers_are_neighbours_never_bought(spark):
    orders = {"1": (1, "ABC"), "2": (2, "AB"), "3": (3, "A"), "4": (4, "BD"), "5": (5, "Z")}
    sales = spark.createDataFrame([(o, p, c, day(1), 1, 1) for o, (c, basket) in orders.items() for p in basket * 2], SALES)
    products = spark.createDataFrame([(p,) for p in "ABCD"], "prd_key string")
    customers = spark.createDataFrame([(c,) for c in (1, 2, 3, 5)], "cst_id long")
    rows = order_reports.recommend_products(sales, products, customers, offers=2).collect()
    # B is ordered with A, C and D; customer 3 bought A only and is offered B (3 buyers) before C
    assert sorted(map(tuple, rows)) == [(1, 1, "D", 1), (2, 1, "C", 2), (2, 2, "D", 1), (3, 1, "B", 1), (3, 2, "C", 1)]


def test_an_order_follows_its_latest_extract_and_later_changes(spark):
    def line(order, product, amount):
        return order, product, 1, 20250101, 20250102, 20250230, amount, 1, amount

    early, late, after = (dt.datetime(2026, 1, d) for d in (1, 10, 20))
    base = spark.createDataFrame([line("A", "P", 1), line("B", "P", 1), line("C", "P", 1), line(None, "P", 1)], RAW)
    extracts = spark.createDataFrame(
        [(early, *line("A", "P", 2)), (late, *line("A", "Q", 3)), (late, *line("A", "Q", 3)), (early, *line("B", "P", 4)),
         (late, *line(None, "P", 9))], "extracted_at timestamp_ntz, " + RAW)
    changes = spark.createDataFrame(
        [("A", "Q", 8, early, 2), ("B", "P", 5, after, 2), ("B", "P", 6, late, 3), ("C", "P", 7, early, 4)],
        "sls_ord_num string, sls_prd_key string, sls_sales int, delivered_at timestamp_ntz, line_no int").selectExpr(
        "*", "1L AS sls_cust_id", "DATE'2025-01-01' AS sls_order_dt", "DATE'2025-01-01' AS sls_ship_dt",
        "DATE'2025-01-01' AS sls_due_dt", "1 AS sls_quantity", "sls_sales AS sls_price", "'f' AS file_name")
    rows = upsert_extracted_sales(extracted_sales(base, extracts), changes_after_extracts(changes, extracts))
    found = rows.select("sls_ord_num", "sls_prd_key", "sls_sales", "extracted_at", "last_delivered_at").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("A", "Q", 3, late, None), ("A", "Q", 3, late, None), ("B", "P", 5, None, after), ("C", "P", 7, None, early),
        (None, "P", 1, None, None)], key=str)
