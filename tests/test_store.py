"""Versioned tables: failures keep the previous version; batches carry their mark."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import loads
from starforge.sources.store import TableStore


def test_failed_refresh_keeps_previous_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(3), "silver", "t")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(bad, "silver", "t")
    assert sorted(r.id for r in store.read("silver", "t").collect()) == [0, 1, 2]


def test_rejected_check_keeps_previous_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(2), "bronze", "t")

    def reject(values):
        raise ValueError(f"{values['rows']} rows rejected")

    with pytest.raises(ValueError):
        store.write(spark.range(7), "bronze", "t", check=reject)
    assert store.read("bronze", "t").count() == 2
    assert store.write(spark.range(7), "bronze", "t", check=lambda values: None).rows_written == 7
    assert store.read("bronze", "t").count() == 7


def test_batches_and_marks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append_batch(spark.range(2), "silver", "log", "20260101T000000000000")
    store.append_batch(spark.range(3), "silver", "log", "20260105T000000000000")
    assert store.batch_marks("silver", "log") == ["20260101T000000000000", "20260105T000000000000"]
    assert store.read_batches("silver", "log").count() == 5


def test_many_batches_stay_in_few_folders(spark, scratch_dir, monkeypatch):
    """A merge that stops before its commit changes nothing; the next one makes up for it."""
    monkeypatch.setattr("starforge.sources.store.MERGED_BATCHES", 3)
    store = TableStore(spark, scratch_dir)
    for n in range(30):
        store.append_batch(spark.range(n, n + 1), "silver", "log", f"{n:06d}")
        if n == 8:
            os.makedirs(f"{scratch_dir}/silver/log/merged-3-000000-000008-stopped")  # no _SUCCESS in it
        if n != 12:
            store.merge_batches("silver", "log")
        assert sorted(r.id for r in store.read_batches("silver", "log").collect()) == list(range(n + 1))
        assert max(store.batch_marks("silver", "log")) == f"{n:06d}"
    assert len(store.batches("silver", "log")) <= 8


def test_bronze_csv_load_counts_rows(spark, scratch_dir):
    path = f"{scratch_dir}/cat.csv"
    with open(path, "w", newline="") as fh:
        # made-up category extract: padded values and a CR inside a value survive
        fh.write("ID,CAT,SUBCAT,MAINTENANCE\nAB_CD, Bikes ,Road,No\r\nAB_EF,,Tour,Yes\n")
    store = TableStore(spark, scratch_dir + "/wh")
    run = loads.LoadRun(log=lambda m: None)
    loads.load_bronze_table(run, store, "erp_px_cat_g1v2", path)
    rows = sorted(tuple(r) for r in store.read("bronze", "erp_px_cat_g1v2").collect())
    assert rows == [("AB_CD", " Bikes ", "Road", "No\r"), ("AB_EF", None, "Tour", "Yes")]
    assert run.results[0].rows_written == 2


@pytest.mark.parametrize("bad", [1, 12])
def test_unreadable_rows_fail_the_table_and_are_kept(spark, scratch_dir, bad):
    path, good = f"{scratch_dir}/sales.csv", "SO1,X,1,20250101,20250102,20250103,1,1,1\n"
    store, run = TableStore(spark, scratch_dir + "/wh"), loads.LoadRun(log=lambda m: None)
    with open(path, "w") as fh:
        fh.write("h\n" + good)
    loads.load_bronze_table(run, store, "crm_sales_details", path)
    with open(path, "w") as fh:
        # made-up sales lines with unreadable numbers
        fh.write("h\n" + good * 2 + "".join(f"SO{i},X,abc,1,1,1,1,1,1\n" for i in range(bad)))
    spark.catalog.refreshByPath(path)
    with pytest.raises(loads.LoadError, match=f"{bad} unreadable rows"):
        loads.load_bronze_table(run, store, "crm_sales_details", path)
    assert [(r.status, r.rows_written) for r in run.results] == [("ok", 1), ("failed", None)]
    assert store.read("bronze", "crm_sales_details").count() == 1
    assert spark.table("bronze.crm_sales_details").count() == 1
    kept = {r[loads.CORRUPT] for r in store.read("quarantine", "bronze_crm_sales_details").collect()}
    assert kept == {f"SO{i},X,abc,1,1,1,1,1,1" for i in range(bad)}


def test_one_scorecard_per_run_date(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/wh")
    card = lambda n: spark.createDataFrame([("c", "violation", n)], "check_name string, kind string, result_rows long")
    for day, n in ((1, 5), (2, 6), (1, 7)):
        stored = loads.store_scorecard(store, card(n), dt.datetime(2026, 3, day))
        assert [r.result_rows for r in stored.collect()] == [n]
    assert sorted(r.result_rows for r in store.read("audit", "quality_scorecard").collect()) == [6, 7]


def test_staged_lenient_load_reads_mixed_date_styles(spark, scratch_dir):
    from starforge import schemas

    path = f"{scratch_dir}/cust.csv"
    with open(path, "w", newline="") as fh:
        # made-up customer extract with dates as text in two styles, one impossible
        fh.write("id,key,first,last,status,gender,created\n"
                 "1,CU1,Ann,Lee,M,F,2026-01-05\r\n2,CU2,Bo,Wu,S,M,2026.01.06\n"
                 "3,CU3,Cy,Li,S,M,2026-02-30\n4,CU4,Di,Xu,S,M,\nfive,CU5,Ed,Yu,S,M,2026-01-05\n")
    df, bad = loads.staged_lenient_load(spark, path, schemas.BRONZE["crm_cust_info"],
                                        ["cst_create_date"])
    got = {r.cst_id: r.cst_create_date for r in df.collect()}
    assert got == {1: dt.datetime(2026, 1, 5), 2: dt.datetime(2026, 1, 6), 3: None, 4: None}
    assert [r[loads.CORRUPT] for r in bad.collect()] == ["five,CU5,Ed,Yu,S,M,2026-01-05"]
