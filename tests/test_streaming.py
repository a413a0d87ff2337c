"""Streaming results do not depend on batching, stops or restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from starforge.plans import deltas
from starforge.sources.store import TableStore
from starforge.sources.tables import read_landing_lines
from starforge.streaming import read_landing_stream, start_daily_revenue, start_sales_ingest
from starforge.streaming.sales_stream import add_daily_revenue


def _split_by_day(src: str, landing: str) -> list[str]:
    """Write the landing lines as one file per delivery day (in delivery order)."""
    table = pq.read_table(src)
    days = pc.strftime(table["delivered_at"], format="%Y%m%d")
    names = []
    for day in sorted(set(days.to_pylist())):
        part = table.filter(pc.equal(days, day))
        name = f"{landing}/stage/lines_{day}.parquet"
        os.makedirs(os.path.dirname(name), exist_ok=True)
        pq.write_table(part, name)
        names.append(name)
    return names


def _arrive(names, landing):
    os.makedirs(f"{landing}/in", exist_ok=True)
    for n in names:
        os.replace(n, f"{landing}/in/{os.path.basename(n)}")


def test_ingest_and_daily_revenue_survive_restart(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    landing = f"{scratch_dir}/landing"
    names = _split_by_day(f"{src}/landing_lines.parquet", landing)
    half = len(names) // 2
    store = TableStore(spark, f"{scratch_dir}/wh")
    sink, bad, ck = f"{scratch_dir}/clean", f"{scratch_dir}/bad", f"{scratch_dir}/ck"

    def run_once():
        lines = read_landing_stream(spark, f"{landing}/in/*.parquet", max_files_per_trigger=8)
        for q in start_sales_ingest(lines, sink, bad, f"{ck}/ingest"):
            q.awaitTermination()
        lines = read_landing_stream(spark, f"{landing}/in/*.parquet", max_files_per_trigger=12)
        start_daily_revenue(lines, store, "stream", "daily", f"{ck}/daily").awaitTermination()

    _arrive(names[:half], landing)
    run_once()
    _arrive(names[half:], landing)
    run_once()
    run_once()

    batch_lines = read_landing_lines(spark, src)
    expected = deltas.sales_deltas(batch_lines)
    got = spark.read.parquet(sink)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, expected.select(*got.columns).collect()), key=repr)

    unique = expected.dropDuplicates(["file_name", "line_no"])
    want = {r[0]: (r[1], r[2]) for r in unique.groupBy("sls_order_dt").agg(
        {"*": "count", "sls_sales": "sum"}).collect()}
    daily = {r.order_date: (r.lines, r.revenue) for r in store.read("stream", "daily").collect()}
    assert set(daily) == set(want)
    for day, (lines, revenue) in want.items():
        assert daily[day] == (lines, revenue or 0)


def test_repeated_triggers_and_deliveries_count_once(spark, scratch_dir, monkeypatch):
    """Made-up lines: every trigger re-delivers old ones; some triggers stop after each of their steps and are repeated."""
    monkeypatch.setattr("starforge.sources.store.MERGED_BATCHES", 3)
    store = TableStore(spark, scratch_dir)
    schema = "file_name string, line_no int, sls_order_dt date, sls_sales int"
    line = lambda n: (f"crm/sales_delta_2026010{n % 3}_s00.csv", n, dt.date(2026, 1, 1 + n % 2), None if n == 4 else n)
    for trigger in range(10):
        batch = spark.createDataFrame([line(n) for n in range(max(0, trigger - 5), trigger + 2)] * 2, schema)
        for step in ("write", "save_note", "merge_batches") if trigger in (0, 4, 7) else ():
            with monkeypatch.context() as stopped:
                stopped.setattr(store, step, lambda *a, **k: 1 / 0)
                try:
                    add_daily_revenue(store, "stream", "daily", batch, trigger)
                except ZeroDivisionError:
                    pass
        add_daily_revenue(store, "stream", "daily", batch, trigger)
        seen = [line(n) for n in range(trigger + 2)]
        want = {day: (sum(r[2] == day for r in seen), sum(r[3] or 0 for r in seen if r[2] == day)) for day in {r[2] for r in seen}}
        assert {r.order_date: (r.lines, r.revenue) for r in store.read("stream", "daily").collect()} == want
    assert len(store.batches("stream", "daily_lines")) < 6


def test_daily_revenue_keeps_no_state_in_memory(spark, data_root, scratch_dir):
    lines = read_landing_stream(spark, f"{data_root}/sf0.001/landing_lines*.parquet")
    query = start_daily_revenue(lines, TableStore(spark, f"{scratch_dir}/wh"), "stream", "daily", f"{scratch_dir}/ck")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
