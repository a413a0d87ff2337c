"""Reports that compare periods, against small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from starforge.plans.period_reports import customer_monthly_snapshots, revenue_change_drivers


def test_effects_explain_the_change(spark):
    rows = [("Bikes", 1, 2024, 3, 100), ("Bikes", 1, 2025, 2, 90),  # 100 * (2 - 3) / 3 = -33.3, cut to -33
            ("Bikes", 2, 2024, 1, 40), ("Bikes", 3, 2025, 1, 70),  # one left, one came
            ("Bikes", 4, 2024, 0, 5), ("Bikes", 4, 2025, 1, 6),  # no quantity to compare with
            (None, 5, 2024, 2, 20), (None, 5, 2025, 6, 60), (None, 5, 2027, 6, 60), ("Caps", 6, 2025, 1, 1), ("Bikes", None, 2025, 1, 999)]
    flat = spark.createDataFrame([(c, p, dt.date(y, 5, 5), q, r) for c, p, y, q, r in rows],
                                 "category string, product_key long, order_date date, quantity int, sales_amount int")
    found = sorted(map(tuple, revenue_change_drivers(flat).collect()), key=str)
    assert found == [("Bikes", 2025, 166, 145, -33, 23, 31), (None, 2025, 60, 20, 40, 0, 0)]


def test_an_order_over_several_months_counts_once(spark):
    day = dt.date
    lines = [(1, "A", day(2024, 1, 31), 10), (1, "A", day(2024, 3, 1), 5), (1, None, day(2024, 3, 9), None), (1, "B", day(2024, 3, 9), 1),
             (1, "C", day(2025, 6, 1), 99), (1, "D", day(1899, 1, 1), 7), (9, "E", day(2024, 1, 1), 7), (None, "F", day(2024, 1, 1), 7), (2, "G", None, 7)]
    sales = spark.createDataFrame(lines, "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int")
    customers = spark.createDataFrame([(1,), (2,), (3,)], "cst_id long")
    found = {r.month_end: tuple(r)[2:] for r in customer_monthly_snapshots(sales, customers, dt.datetime(2025, 5, 1)).collect()}
    assert len(found) == 16 and min(found) == day(2024, 1, 31) and max(found) == day(2025, 4, 30)
    assert found[day(2024, 1, 31)] == (1, 10, 1, 10, 0)
    assert found[day(2024, 2, 29)] == (1, 10, 1, 10, 29)
    assert found[day(2024, 3, 31)] == (2, 16, 2, 16, 22)
    assert found[day(2025, 1, 31)] == (2, 16, 2, 6, 328)  # order A still counts by its line of March
    assert found[day(2025, 3, 31)] == (2, 16, 0, 0, 387)
