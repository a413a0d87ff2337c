"""Physical plans: pushdown, partial top-1, no Python evaluation in the hot path."""

from __future__ import annotations

import datetime as dt

from starforge.plans import gold, silver
from starforge.sources.tables import SourceTables

AS_OF = dt.datetime(2026, 3, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_customer_limits_before_the_shuffle(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.001")
    plan = _plan(silver.silver_customers(src.crm_cust_info, AS_OF))
    assert plan.count("WindowGroupLimit") >= 2


def test_fact_plan_stays_in_the_jvm(spark, data_root):
    src = SourceTables(spark, f"{data_root}/sf0.001")
    products = gold.dim_products(silver.silver_products(src.crm_prd_info, AS_OF),
                                 silver.silver_categories(src.erp_px_cat_g1v2, AS_OF))
    customers = gold.dim_customers(silver.silver_customers(src.crm_cust_info, AS_OF),
                                   silver.silver_demographics(src.erp_cust_az12, AS_OF),
                                   silver.silver_locations(src.erp_loc_a101, AS_OF))
    fact = gold.fact_sales(silver.silver_sales(src.crm_sales_details, AS_OF), products, customers)
    plan = _plan(fact)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


def test_bucketed_keys_use_no_full_single_partition_window(spark):
    from starforge.operators.ordering import assign_dense_key

    df = spark.range(200).selectExpr("id % 7 AS g", "id AS x")
    plan = _plan(assign_dense_key(df, ["g", "x"], "k", buckets=4))
    # the only single-partition exchange carries the per-bucket totals
    assert plan.count("SinglePartition") == 1
    assert "hashpartitioning(_bucket" in plan
