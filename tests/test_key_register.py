"""Registered keys are dense, ordered by first load, and never change."""

from __future__ import annotations

import datetime as dt

import pytest

from starforge.plans import delta_jobs
from starforge.plans.key_register import register_keys
from starforge.sources.store import TableStore

T1, T2, T3 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))


@pytest.fixture()
def register(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")

    def load(rows, tag):
        path = f"{scratch_dir}/{tag}"
        spark.createDataFrame(rows, "category_id string, product_number string, loaded_at timestamp_ntz").write.mode("ignore").parquet(path)
        return {(r.category_id, r.product_number): (r.surrogate_key, r.first_loaded_at)
                for r in register_keys(store, "keys", spark.read.parquet(path), ["category_id", "product_number"], [path]).collect()}
    return store, load


def test_later_loads_only_add(register):
    store, load = register
    rows = [("B", "x", T1), ("A", "y", T2), ("B", "x", T2), (None, "z", T1), ("a", "x", T1), ("Z", "q", None), ("Z", "q", T1)]
    first = load(rows, "a")
    assert first == {("Z", "q"): (1, None), (None, "z"): (2, T1), ("B", "x"): (3, T1), ("a", "x"): (4, T1), ("A", "y"): (5, T2)}
    assert load(rows, "a") == first and len(store.batches("gold", "keys")) == 1
    # one load arrives late, one product is gone, one is new
    second = load([("C", "late", T1), ("A", "y", T1), (None, "z", T3), ("A", "new", T3)], "b")
    assert second == first | {("C", "late"): (6, T1), ("A", "new"): (7, T3)}
    assert load([], "c") == second


def test_a_stopped_run_leaves_no_gap(register, monkeypatch):
    store, load = register
    load([("A", "x", T1)], "a")
    with monkeypatch.context() as broken:
        broken.setattr(store, "save_note", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            load([("B", "x", T2)], "b")
    assert load([("B", "x", T2), ("C", "x", T2)], "c") == {("A", "x"): (1, T1), ("B", "x"): (2, T2), ("C", "x"): (3, T2)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_samples(spark, data_root, sample):
    rows = delta_jobs.run_durable_dimension_keys(spark, f"{data_root}/{sample}").collect()
    for dimension, order in (("customer", lambda r: r.customer_id), ("product", lambda r: (r.category_id.encode(), r.product_number.encode()))):
        members = sorted((r for r in rows if r.dimension == dimension), key=lambda r: r.surrogate_key)
        assert [r.surrogate_key for r in members] == list(range(1, len(members) + 1)) and len(members) > 3
        assert len({order(r) for r in members}) == len(members)
        assert members == sorted(members, key=lambda r: (r.first_loaded_at or dt.datetime.min, order(r)))
