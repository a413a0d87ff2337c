"""Merged tables follow new extracts and deliveries, and rewrite only what changed."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.plans import delta_jobs, jobs
from starforge.sources.ranged import RangedTable, range_of, refreshed
from starforge.sources.store import TableStore

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
          "crm_prd_extracts", "crm_sales_extracts"]


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def _files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


@pytest.fixture()
def source(spark, data_root, scratch_dir):
    """A folder of the smallest tables, its deliveries split into one file a week, the last of them not yet there."""
    folder = f"{scratch_dir}/source"
    os.makedirs(f"{folder}/landing_lines.parquet")
    for name in TABLES:
        pq.write_table(pq.read_table(f"{data_root}/sf0.001/{name}.parquet"), f"{folder}/{name}.parquet")
    lines = pq.read_table(f"{data_root}/sf0.001/landing_lines.parquet")
    start = dt.datetime(2026, 1, 1)
    weeks: dict[int, list[int]] = {}
    for i, at in enumerate(lines["delivered_at"].to_pylist()):
        weeks.setdefault((at - start).days // 7, []).append(i)
    parts = [lines.take(pa.array(rows)) for _, rows in sorted(weeks.items())]
    for i, part in enumerate(parts[:-1]):
        pq.write_table(part, f"{folder}/landing_lines.parquet/week-{i}.parquet")
    before = spark.conf.get("spark.starforge.warehouse.dir")
    yield folder, lambda: pq.write_table(parts[-1], f"{folder}/landing_lines.parquet/week-last.parquet")
    spark.conf.set("spark.starforge.warehouse.dir", before)


def _fresh(spark, job, folder, scratch_dir, tag) -> list[str]:
    """What a first run over the folder gives."""
    before = spark.conf.get("spark.starforge.warehouse.dir")
    spark.conf.set("spark.starforge.warehouse.dir", f"{scratch_dir}/fresh-{tag}")
    try:
        return _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.starforge.warehouse.dir", before)


@pytest.mark.parametrize("job", [delta_jobs.run_upsert_sales_deltas, delta_jobs.run_merge_customer_changes, delta_jobs.run_reload_sales_extracts,
                                 delta_jobs.run_sales_trend_current,
                                 delta_jobs.run_update_warehouse, delta_jobs.run_reload_warehouse], ids=lambda j: j.__name__)
def test_later_runs_equal_a_first_run(spark, scratch_dir, source, job):
    folder, last_week_arrives = source
    root = f"{scratch_dir}/wh"
    spark.conf.set("spark.starforge.warehouse.dir", root)
    first = _rows(job(spark, folder))
    written = _files(root)
    assert _rows(job(spark, folder)) == first and _files(root) == written  # no news, nothing written

    last_week_arrives()
    second = _rows(job(spark, folder))
    assert second != first and second == _fresh(spark, job, folder, scratch_dir, "late")

    for name in ("crm_sales_details", "crm_cust_info"):  # new extracts with a few rows
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet").slice(0, 10), f"{folder}/{name}.parquet")
    third = _rows(job(spark, folder))
    assert third != second and third == _fresh(spark, job, folder, scratch_dir, "cut")


def test_merge_rewrites_only_ranges_with_changes(spark, scratch_dir):
    table = RangedTable(TableStore(spark, scratch_dir), "silver", "t", "k")
    table.replace(spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("k"), F.lit(0).alias("v")), {"a": []})
    before = table._state()["folders"]
    changes = spark.createDataFrame([(501, 1), (5000, 2)], "k long, v int")
    newest = lambda rows, new: rows.join(new, "k", "left_anti").select("k", "v").unionByName(new)
    table.merge(changes, newest, {"a": ["f"]})
    after = table._state()["folders"]
    assert len(before) > 3 and sum(before[r] != after[r] for r in before) == 2
    found = {r.k: r.v for r in table.read().collect()}
    assert found[501] == 1 and found[5000] == 2 and found[1] == 0 and table.read().count() == 1001
    assert table.sources() == {"a": ["f"]}
    for i in range(20):
        table.merge(changes.where("k = 501").withColumn("v", F.lit(i)), newest, {})
    assert table.read().count() == 1001 and {r.v for r in table.read().where("k = 501").collect()} == {19}


def test_first_merge_computes_its_rows_once(spark, scratch_dir):
    table, seen = RangedTable(TableStore(spark, scratch_dir), "silver", "t", "k"), spark.sparkContext.accumulator(0)

    def counted(rows, _new):
        return spark.createDataFrame(rows.rdd.map(lambda row: seen.add(1) or row), "k long")

    found = refreshed(table, [], [], lambda: spark.range(1000).toDF("k"), lambda _files: spark.range(0), counted)
    assert found.count() == 1000 and len(table._state()["folders"]) > 3
    assert seen.value == 1000


def test_summary_follows_only_rewritten_ranges(spark, scratch_dir):
    table = RangedTable(TableStore(spark, scratch_dir), "silver", "t", "k")
    table.replace(spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("k"), F.lit(1).alias("v")), {})
    counts = lambda rows: rows.where("v > 0").groupBy("key_range").agg(F.count_distinct("k").alias("keys"), F.sum("v").alias("v"))
    total = lambda: table.summary("counts", counts).agg(F.sum("keys"), F.sum("v")).first()
    folders = lambda: table.store.note("silver", "t__counts__state")["folders"]
    assert tuple(total()) == (900, 1000)
    before = folders()
    changes = spark.createDataFrame([(501, 5), (5000, 2)], "k long, v int")
    newest = lambda rows, new: rows.join(new, "k", "left_anti").select("k", "v").unionByName(new)
    table.merge(changes, newest, {})
    assert tuple(total()) == (901, 1006)
    after = folders()
    assert sum(before[r] != after[r] for r in before) == 2
    table.merge(changes.where("k = 501"), lambda rows, new: rows.withColumn("v", F.lit(0)), {})  # a range without anything to count
    assert total()["sum(keys)"] < 901 and len(folders()) == len(before) - 1


def test_trend_from_stored_parts_equals_one_over_all_lines(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        sales = delta_jobs.run_reload_sales_extracts(spark, folder).where("sls_order_dt IS NOT NULL")
        whole = sales.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
            F.coalesce(F.sum("sls_sales"), F.lit(0)), F.coalesce(F.sum("sls_quantity"), F.lit(0)),
            F.count_distinct("sls_ord_num"), F.count_distinct("sls_cust_id"))
        trend = delta_jobs.run_sales_trend_current(spark, folder)
        rows = sorted(map(tuple, trend.collect()))
        assert [r[:5] for r in rows] == sorted(map(tuple, whole.collect())) and len(rows) > 3
        assert rows[-1][5] == sum(r[1] for r in rows) and rows[0][6] is None and rows[2][6] == rows[2][1] - rows[1][1]


def test_range_of_counts_bounds(spark):
    for bounds in ([], ["b"], ["b", "d", "d", "f", "h"]):
        keys = spark.createDataFrame([(k,) for k in [None, "", "a", "b", "c", "d", "g", "h", "z"]], "k string")
        for row in keys.select("k", range_of(F.col("k"), bounds).alias("r")).collect():
            assert row.r == (-1 if row.k is None else sum(b <= row.k for b in bounds))


def test_gold_objects_are_there_after_their_own_jobs(spark, data_root):
    for name, job in (("dim_customers", jobs.run_dim_customers), ("dim_products", jobs.run_dim_products), ("fact_sales", jobs.run_fact_sales)):
        found = job(spark, f"{data_root}/sf0.001")
        named = spark.newSession().table(f"gold.{name}")
        assert named.columns == found.columns and named.count() == found.count() > 0
