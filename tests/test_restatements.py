"""Restated months equal the differences between full rebuilds at each arrival."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.plans import deltas
from starforge.plans.restatements import revenue_restatements
from starforge.plans.warehouse import Warehouse
from starforge.sources.tables import read_table

RAW = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
       "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
MONTH = dt.date(2025, 1, 1)


def rebuilt(base, extracts, changes, at) -> dict:
    """Lines and revenue by month if nothing had arrived after ``at``."""
    extracts, changes = extracts.where(F.col("extracted_at") <= F.lit(at)), changes.where(F.col("delivered_at") <= F.lit(at))
    sales = deltas.upsert_extracted_sales(deltas.extracted_sales(base, extracts), deltas.changes_after_extracts(changes, extracts))
    months = sales.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(F.count("*").alias("n"), F.sum("sls_sales").alias("r"))
    return {row.m: (row.n, row.r or 0) for row in months.collect()}


def assert_explains_rebuilds(base, extracts, changes, times) -> None:
    found = revenue_restatements(base, extracts, changes).collect()
    assert all((r.lines_before, r.revenue_before) != (r.lines_after, r.revenue_after) for r in found)
    for at in times:
        expected = rebuilt(base, extracts, changes, at)
        for month in {r.order_month for r in found}:
            upto = [r for r in found if r.order_month == month and r.known_at <= at]
            after = [r for r in found if r.order_month == month and r.known_at > at]
            if upto:
                last = max(upto, key=lambda r: r.known_at)
                assert (last.lines_after, last.revenue_after) == expected.get(month, (0, 0))
            if after:
                following = min(after, key=lambda r: r.known_at)
                assert (following.lines_before, following.revenue_before) == expected.get(month, (0, 0))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_samples(spark, data_root, sample):
    wh = Warehouse(spark, f"{data_root}/{sample}")
    extracts = read_table(spark, wh.source_dir, "crm_sales_extracts").checkpoint()
    changes = deltas.keyed_sales_deltas(wh.sources.landing_lines()).checkpoint()
    arrivals = extracts.select(F.col("extracted_at").alias("t")).union(changes.select("delivered_at")).distinct()
    times = sorted(r.t for r in arrivals.collect())
    assert_explains_rebuilds(wh.bronze("crm_sales_details"), extracts, changes, [dt.datetime(1990, 1, 1), *times[::max(1, len(times) // 4)], times[-1]])


def test_extract_and_change_of_one_moment(spark):
    early, late, after = (dt.datetime(2026, 1, d) for d in (1, 10, 20))
    line = lambda order, product, amount: (order, product, 1, 20250101, 20250102, 20250103, amount, 1, amount)
    base = spark.createDataFrame([line("A", "P", 1), line("A", "P", 1), line("B", None, 5), line(None, "P", 7)], RAW)
    extracts = spark.createDataFrame([(late, *line("A", "P", 2)), (late, *line(None, "P", 9))], "extracted_at timestamp_ntz, " + RAW)
    changes = spark.createDataFrame([("A", "P", 50, early, 2), ("A", "P", 60, late, 2), ("A", "P", 3, after, 2), ("A", "P", 4, after, 3)],
                                    "sls_ord_num string, sls_prd_key string, sls_sales int, delivered_at timestamp_ntz, line_no int").selectExpr(
        "*", "1L AS sls_cust_id", "DATE'2025-01-01' AS sls_order_dt", "DATE'2025-01-01' AS sls_ship_dt",
        "DATE'2025-01-01' AS sls_due_dt", "1 AS sls_quantity", "sls_sales AS sls_price", "'f' AS file_name")
    found = sorted(map(tuple, revenue_restatements(base, extracts, changes).collect()))
    # two lines of A become one change, then the extract's line, then the later change; B and the nameless line stay
    assert found == [(early, MONTH, 4, 3, 14, 62), (late, MONTH, 3, 3, 62, 14), (after, MONTH, 3, 3, 14, 16)]
    assert revenue_restatements(base, extracts.limit(0), changes.limit(0)).count() == 0


def test_only_orders_that_arrive_again_are_joined(spark, monkeypatch):
    base = spark.range(20_000).selectExpr(
        "concat('O', id) AS sls_ord_num", "'P' AS sls_prd_key", "id AS sls_cust_id", "20250101 AS sls_order_dt", "20250102 AS sls_ship_dt",
        "20250103 AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity", "1 AS sls_price")
    extracts = base.where("sls_cust_id % 100 = 0").selectExpr("TIMESTAMP_NTZ'2026-01-10 00:00:00' AS extracted_at", "*").withColumn("sls_sales", F.lit(3)) \
        .withColumn("sls_price", F.lit(3))
    changes = deltas.clean_sales(base.limit(0)).selectExpr("*", "'f' AS file_name", "TIMESTAMP_NTZ'2026-01-10 00:00:00' AS delivered_at", "2 AS line_no")
    joined, plain_join = Observation(), type(base).join

    def watched(left, right, on=None, how=None):
        return plain_join(left.observe(joined, F.count(F.lit(1)).alias("rows")) if "reloads" in right.columns else left, right, on, how)

    monkeypatch.setattr(type(base), "join", watched)
    found = list(map(tuple, revenue_restatements(base, extracts, changes).collect()))
    assert found == [(dt.datetime(2026, 1, 10), MONTH, 20_000, 20_000, 20_000, 20_400)] and joined.get["rows"] < 500
