"""Lookups equal a plain left join and spread frequent and missing keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.operators import lookup as lookups
from starforge.operators.lookup import apart, frequent_values, lookup, lookup_few, without_keys
from starforge.plans import deltas, gold


def test_lookup_equals_left_join(spark):
    facts = spark.range(2000).select(F.when(F.col("id") % 10 < 3, 1).when(F.col("id") % 10 < 5, None).otherwise(F.col("id") % 97).alias("k"),
                                     (F.col("id") % 50).alias("v"))
    table = spark.createDataFrame([(i, f"n{i}") for i in range(90)] + [(1, "twice"), (None, "none")], "key long, name string")
    found = lookup(facts, table, "k", "key")
    plain = facts.join(table, facts.k == table.key, "left").drop("key")
    assert found.columns == ["k", "v", "name"]
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    assert frequent_values(facts, "k", 8) == [1]


def test_lookup_in_few_rows_equals_left_join(spark, monkeypatch):
    facts = spark.range(2000).select(F.when(F.col("id") % 10 > 3, F.col("id") % 97).alias("k"), "id")
    table = spark.createDataFrame([(i, f"n{i}") for i in range(90)] + [(1, "twice"), (None, "none")], "key long, name string")
    plain = sorted(map(str, facts.join(table, facts.k == table.key, "left").drop("key").collect()))
    for most in (500, 10):  # sent whole, then shuffled
        monkeypatch.setattr(lookups, "_FEW_ROWS", most)
        found = lookup_few(facts, table, "k", "key")
        assert found.columns == ["k", "id", "name"] and sorted(map(str, found.collect())) == plain


def test_sales_are_not_shuffled_to_find_their_products(spark):
    sales = spark.range(2000).selectExpr(
        "concat('O', id) AS sls_ord_num", "concat('P', id % 50) AS sls_prd_key", "id AS sls_cust_id",
        *[f"DATE'2025-01-01' AS {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[f"1 AS {c}" for c in ("sls_quantity", "sls_price", "sls_sales")])
    products = spark.range(40).selectExpr("concat('P', id) AS product_number", "id AS product_key").localCheckpoint()
    customers = spark.range(2000).selectExpr("id AS customer_id", "id AS customer_key").localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
        fact = gold.fact_sales(sales, products, customers)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert fact.where("product_key IS NOT NULL AND customer_key IS NOT NULL").count() == 1600
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(sls_cust_id" in plan and "hashpartitioning(sls_prd_key" not in plan


def test_frequent_keys_spread_over_tasks(spark):
    """One key holds 30 % of the rows and a fifth has none; no task of a shuffled join gets twice the median."""
    facts = spark.range(80_000).select(F.when(F.col("id") % 10 < 3, 1).when(F.col("id") % 10 < 5, None).otherwise(F.col("id")).alias("k"), "id")
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = lookup(facts, spark.range(80_000).select(F.col("id").alias("key"), F.lit("x").alias("name")), "k", "key")
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert len(sizes) == 8 and sizes[-1] < 2 * sizes[4]


def test_wide_sales_of_a_frequent_customer_spread_over_tasks(spark):
    """One customer holds half of the lines; no task of a shuffled join gets twice the median."""
    sales = spark.range(40_000).selectExpr(
        "concat('O', id) AS sls_ord_num", "concat('P', id % 1000) AS sls_prd_key", "if(id % 2 = 0, 1, id) AS sls_cust_id",
        *[f"DATE'2025-01-01' AS {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[f"1 AS {c}" for c in ("sls_quantity", "sls_price", "sls_sales")])
    customers = spark.range(40_000).select("id", *[F.col("id").alias(c) for c in ["customer_key", *gold.CUSTOMER_COLUMNS]]).drop("id")
    products = spark.range(1000).select("id", *[F.concat(F.lit("P"), "id").alias(c) for c in ["product_key", *gold.PRODUCT_COLUMNS]]).drop("id")
    before = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        flat = gold.flat_sales(sales, customers, products)
        sizes = sorted(r["count"] for r in flat.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert sum(sizes) == 40_000 and len(sizes) == 8 and sizes[-1] < 2 * sizes[4]


def test_rows_without_keys_equal_an_anti_join(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("O"), F.col("id") % 500)).alias("k"), (F.col("id") % 3).alias("l"), "id")
    keys = spark.createDataFrame([(f"O{i}", i % 3) for i in range(0, 600, 20)] + [("O20", 2), (None, 1)], "k string, l long")
    for on in (["k"], ["k", "l"]):
        found = without_keys(rows, keys, on)
        assert found.columns == rows.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(keys, on, "left_anti").select(*rows.columns).collect()))
        maybe, rest = apart(rows, keys, on)
        assert maybe.count() < 200 and maybe.count() + rest.count() == 3000
    assert without_keys(rows, keys.limit(0), ["k"]).count() == 3000


def test_merge_shuffles_few_rows_that_did_not_change(spark):
    """One line in fifty changes; the join with the changes gets little more than those lines."""
    sales = spark.range(20_000).selectExpr(
        "concat('O', id) AS sls_ord_num", "'P' AS sls_prd_key", "id AS sls_cust_id",
        *[f"DATE'2025-01-01' AS {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[f"1 AS {c}" for c in ("sls_sales", "sls_quantity", "sls_price")],
        "CAST(NULL AS timestamp_ntz) AS last_delivered_at", "CAST(NULL AS int) AS last_line_no", "CAST(NULL AS string) AS last_file_name")
    changes = sales.where("sls_cust_id % 50 = 0").select(
        *deltas.SALES_COLUMNS, F.lit("f").alias("file_name"), F.lit("2026-01-01").cast("timestamp_ntz").alias("delivered_at"), F.lit(2).alias("line_no"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    joined = Observation()
    plain_join = type(sales).join

    def watched(left, right, on=None, how=None):
        return plain_join(left.observe(joined, F.count(F.lit(1)).alias("rows")) if how == "left_anti" else left, right, on, how)

    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(sales), "join", watched)
            merged = deltas.upsert_sales(sales, changes)
        rows = merged.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 20_000 and sum(r.last_line_no == 2 for r in rows) == 400
    assert joined.get["rows"] < 500
