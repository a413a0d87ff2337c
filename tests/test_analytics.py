"""Approximate and modelled reports against exact or held-out answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from starforge.plans import analytics, reports


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(3)
    rows = [(p, rnd.randrange(0, 5000) if rnd.random() > 0.05 else None,
             dt.date(2024, 1 + p % 12, 1)) for p in range(20) for _ in range(3000)]
    fact = spark.createDataFrame(rows, "product_key long, customer_key long, order_date date")
    est = {r[0]: r[1] for r in reports.approx_distinct_buyers_per_product(fact).collect()}
    exact = {r[0]: r[1] for r in fact.groupBy("product_key").agg(
        F.count_distinct("customer_key")).collect()}
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
    monthly = reports.approx_distinct_customers_monthly(fact).collect()
    exact_m = {r[0]: r[1] for r in fact.filter(F.col("customer_key").isNotNull())
               .groupBy(F.trunc("order_date", "month")).agg(
                   F.count_distinct("customer_key")).collect()}
    for r in monthly:
        assert abs(r.customers_estimate - exact_m[r.month]) <= 0.05 * exact_m[r.month]


def test_price_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(c, rnd.choice([1, 5, 5, 9, 20, 31, 77, 100]) if rnd.random() > 0.1 else None)
            for c in ["a", "b", None] for _ in range(5000)]
    flat = spark.createDataFrame(rows, "category string, price int")
    for r in reports.approx_price_quantiles_by_category(flat).collect():
        prices = sorted(p for c, p in rows if c == r.category and p is not None)
        n = len(prices)
        assert r.lines == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i for i, p in enumerate(prices) if p == value]
            assert min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_forecast_recovers_trend_and_season(spark):
    months = [dt.date(2020 + m // 12, 1 + m % 12, 1) for m in range(48)]
    season = [1.0 + 0.2 * math.sin(2 * math.pi * m / 12) for m in range(12)]
    rows = [("x", d, i, (1000 + 25 * i) * season[d.month - 1]) for i, d in enumerate(months)]
    history = spark.createDataFrame(rows, "category string, month date, t int, revenue double")
    train = history.filter(F.col("t") < 42)
    out = {r.month: r.forecast_revenue for r in analytics.forecast_monthly(train, 6).collect()}
    for cat, month, t, revenue in rows[42:]:
        assert abs(out[month] - revenue) / revenue < 0.03


def test_segments_separate_clear_groups(spark):
    rows = []
    for i in range(60):
        rows.append((i, "SO%d" % i, dt.date(2026, 2, 20), 5000))
        rows.append((i, "SO%d" % i, dt.date(2026, 2, 21), 5000))
    for i in range(60, 120):
        rows.append((i, "SO%d" % i, dt.date(2022, 1, 1), 10))
    flat = spark.createDataFrame(rows, "customer_key long, order_number string, order_date date, "
                                       "sales_amount int")
    seg = {r.customer_key: r.segment for r in
           analytics.customer_segments(flat, dt.datetime(2026, 3, 1), k=2).collect()}
    assert {seg[i] for i in range(60)} == {1}
    assert {seg[i] for i in range(60, 120)} == {0}
