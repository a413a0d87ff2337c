"""Distributed keys and ranks equal the plain single-window results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.ordering import assign_dense_key, beside, global_rank, in_order, neighbor_values, rank_within


def _key(row):
    return tuple((v is not None, v if v is not None else 0) if not isinstance(v, str)
                 else (True, v) for v in row)


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # small domains force ties, repeats and NULLs
        rows.append((rnd.choice([None, "a", "b", "B", "a "]), rnd.choice([None, 1, 2, 3]),
                     rnd.choice([None, 10, 20])))
    rows += [("hot", 1, 1)] * 150  # one value held by a large share of rows
    return spark.createDataFrame(rows, "g string, x int, y int")


@pytest.mark.parametrize("buckets", [1, 3, 16, None])
def test_dense_key_is_row_number(spark, buckets):
    df = _frame(spark)
    keyed = assign_dense_key(df, ["g", "x", "y"], "k", buckets=buckets)
    got = sorted(((r.k, r.g, r.x, r.y) for r in keyed.collect()), key=_key)
    assert [k for k, *_ in got] == list(range(1, df.count() + 1))
    w = Window.orderBy(F.col("g").asc_nulls_first(), F.col("x").asc_nulls_first(),
                       F.col("y").asc_nulls_first())
    want = sorted(((r.k, r.g, r.x, r.y) for r in
                   df.select(F.row_number().over(w).alias("k"), "g", "x", "y").collect()), key=_key)
    assert got == want


@pytest.mark.parametrize("buckets", [1, 5, None])
def test_global_rank_is_sql_rank(spark, buckets):
    df = _frame(spark)
    got = sorted((tuple(r) for r in global_rank(df, [("x", "desc"), ("y", "asc")], "r",
                                                buckets=buckets).collect()),
                 key=_key)
    w = Window.orderBy(F.col("x").desc_nulls_last(), F.col("y").asc_nulls_first())
    want = sorted((tuple(r) for r in df.withColumn("r", F.rank().over(w)).collect()), key=_key)
    assert got == want


def test_rank_within_groups_is_sql_rank(spark):
    df = _frame(spark)
    got = sorted((tuple(r) for r in rank_within(df, ["g"], [("x", "desc")], "r", buckets=4).collect()), key=_key)
    w = Window.partitionBy("g").orderBy(F.col("x").desc_nulls_last())
    want = sorted((tuple(r) for r in df.withColumn("r", F.rank().over(w)).collect()), key=_key)
    assert got == want


def test_empty_frame(spark):
    df = spark.createDataFrame([], "g string, x int")
    assert assign_dense_key(df, ["g", "x"], "k").count() == 0


@pytest.mark.parametrize("buckets", [1, 3, 40])
def test_neighbors_match_windows(spark, buckets):
    df = _frame(spark)
    for group, order in ((["g"], [("x", "asc"), ("y", "desc")]), ([], [("g", "asc"), ("x", "asc"), ("y", "asc")])):
        w = Window.partitionBy(*group).orderBy(*[
            F.col(c).asc_nulls_first() if way == "asc" else F.col(c).desc_nulls_last() for c, way in order])
        for step, plain in ((-1, F.lag), (1, F.lead)):
            got = neighbor_values(df, group, order, ["x", "y"], step, "near", buckets=buckets)
            want = df.select("g", "x", "y", plain(F.struct("x", "y")).over(w).alias("near"))
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_neighbors_need_no_self_join_and_no_window_over_the_group(spark):
    """One key holds nearly all rows; its neighbours still come from every bucket."""
    df = spark.range(20_000).select(F.lit("hot").alias("g"), F.col("id").alias("x"))
    placed = in_order(df, [("g", "asc"), ("x", "asc")], buckets=8)
    sizes = [r["count"] for r in placed.groupBy("_bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8
    found = beside(placed, ["g"], ["x"], 1, "near")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "rightHint=(strategy=broadcast)" in plan and "SortMergeJoin" not in plan
    assert found.where("near.x = x + 1").count() == 19_999
