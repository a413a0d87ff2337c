"""Modelled reports: customer behaviour segments and a monthly revenue forecast.

Both fit on aggregates Spark computes in parallel. k-means runs in Spark ML
(each iteration is one distributed pass; only the k centres reach the
driver). The forecast fits a least-squares trend per category from five
grouped sums and a seasonal index from grouped ratios, so the history is
never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.reports import rfm_values
from starforge.session import checkpointed

# Two years show each calendar month twice.
SEASONAL_MONTHS = 24


def customer_segments(flat: DataFrame, as_of: dt.datetime, k: int = 4,
                      seed: int = 42) -> DataFrame:
    """Cluster customers on log-scaled, standardized recency, frequency and monetary value.

    Segments are numbered 0..k-1 by ascending mean monetary value of their
    members, so the numbering does not depend on the random start.
    """
    values = checkpointed(rfm_values(flat, as_of))
    features = values.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"))
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = (clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
             .withColumn("segment", (F.row_number().over(
                 Window.orderBy("_mean", "_cluster")) - 1).cast("int")))
    return (clustered.join(F.broadcast(order), "_cluster")
            .select("customer_key", "recency_days", "frequency", "monetary", "segment"))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL category is its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def monthly_category_revenue(flat: DataFrame) -> DataFrame:
    """Revenue per category and month, with empty months inside the history as 0."""
    monthly = (flat.filter(F.col("order_date").isNotNull())
               .groupBy("category", F.trunc("order_date", "month").alias("month"))
               .agg(F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0))
                    .cast("double").alias("revenue")))
    spans = monthly.groupBy("category").agg(F.min("month").alias("_first"),
                                            F.max("month").alias("_last"))
    calendar = spans.select(
        "category", "_first",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (_join_on(calendar, monthly, ["category", "month"], "left")
            .select("category", "month",
                    F.months_between("month", "_first").cast("int").alias("t"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def forecast_monthly(history: DataFrame, horizon: int = 6,
                     group: str = "category") -> DataFrame:
    """Forecast ``horizon`` months per group: linear trend times a seasonal index.

    The trend is ordinary least squares of revenue on the month number. The
    seasonal index of a calendar month is the mean ratio of revenue to trend
    in that month, normalized to average 1. It counts in proportion to the
    months seen, fully from ``SEASONAL_MONTHS`` on. Forecasts are not negative.
    """
    sums = history.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.max("t").alias("t_last"),
        F.max("month").alias("last_month"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = (sums.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    ratios = (_join_on(history, fit.select(group, "slope", "intercept", "n"), [group])
              .withColumn("_trend", trend)
              .filter(F.col("_trend") > 0)
              .groupBy(group, F.month("month").alias("moy"))
              .agg(F.avg(F.col("revenue") / F.col("_trend")).alias("_ratio"),
                   F.first("n").alias("n")))
    norm = ratios.groupBy(group).agg(F.avg("_ratio").alias("_mean_ratio"))
    seasonal = (_join_on(ratios, norm, [group])
                .select(group, "moy",
                        F.when(F.col("_mean_ratio") > 0, 1 + F.least(F.lit(1.0), F.col("n") / SEASONAL_MONTHS)
                               * (F.col("_ratio") / F.col("_mean_ratio") - 1)).otherwise(F.lit(1.0))
                        .alias("seasonal_index")))
    future = fit.select(
        group, "slope", "intercept", "n", "t_last", "last_month",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = future.select(
        group, "slope", "intercept", "n",
        F.add_months("last_month", F.col("h")).alias("month"),
        (F.col("t_last") + F.col("h")).alias("t"))
    future = future.withColumn("trend_revenue", trend).withColumn("moy", F.month("month"))
    return (_join_on(future, seasonal, [group, "moy"], "left")
            .select(group, "month",
                    F.greatest(F.lit(0.0), F.col("trend_revenue")
                               * F.coalesce("seasonal_index", F.lit(1.0))).alias("forecast_revenue"),
                    "trend_revenue",
                    F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
                    F.col("n").cast("int").alias("history_months")))


def sales_forecast(flat: DataFrame, horizon: int = 6) -> DataFrame:
    return forecast_monthly(monthly_category_revenue(flat), horizon)
