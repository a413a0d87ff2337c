"""Reports on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from starforge import schemas
from starforge.plans import reports

JULY = [dt.datetime(year, 7, 1) for year in (2022, 2023, 2024)]


def test_product_cost_changes(spark):
    row = lambda i, key, cost, start: (i, key, "Name", cost, "M ", start, None)
    rows = [row(1, "AB-CD-X", 5, JULY[0]), row(1, "AB-CD-X", 5, JULY[0]),  # delivered twice: one version
            row(2, "AB-CD-X", None, JULY[1]), row(3, "AB-CD-X", 7, JULY[2]), row(4, "AB-CD-X", 7, JULY[2]),
            row(5, "EF-GH-X", 9, JULY[0]),  # the same number in another category
            row(6, None, 1, None), row(7, None, 2, JULY[0])]
    found = reports.product_cost_changes(spark.createDataFrame(rows, schemas.BRONZE["crm_prd_info"])).collect()
    assert sorted((r.prd_id, r.cat_id, r.prd_key, r.previous_cost, r.cost, r.cost_change) for r in found) == [
        (2, "AB_CD", "X", 5, 0, -5), (3, "AB_CD", "X", 0, 7, 7), (4, "AB_CD", "X", 7, 7, 0), (7, None, None, 1, 2, 1)]


def test_pairs_are_built_in_all_shuffle_partitions(spark):
    """A few MB of orders make many pairs, so adaptive execution must not merge the tasks that build them."""
    rows = [(f"SO{o}", f"P{p}") for o in range(4) for p in range(3)]
    pairs = reports.product_pairs_in_orders(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string"))
    assert sorted(map(tuple, pairs.collect())) == [("P0", "P1", 4), ("P0", "P2", 4), ("P1", "P2", 4)]
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()


def test_customer_revenue_is_summed_without_sorting_lines(spark, capsys):
    lines = spark.createDataFrame([(1, "C1", "Peru", 5), (1, "C1", "Peru", 7), (2, "C2", None, None), (3, None, None, 4), (None, None, None, 9)],
                                  "customer_key long, customer_number string, country string, sales_amount int")
    found = reports.customer_revenue(lines)
    assert sorted(map(tuple, found.collect())) == [(1, "C1", "Peru", 12), (3, None, None, 4)]
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
