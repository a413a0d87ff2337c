"""How sales figures of past months changed as later extracts and deliveries arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.lookup import apart
from starforge.plans.deltas import SALES_COLUMNS, latest_change_per_key
from starforge.plans.silver import clean_sales


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("revenue")]


def _counted(lines: DataFrame, since: Column, kind: str) -> DataFrame:
    """Clean lines summed by order, product and month, so that frequent orders shrink before any join."""
    return lines.withColumn("since", since.cast("timestamp_ntz")).groupBy(
        "sls_ord_num", "sls_prd_key", "since", F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        *_totals()).withColumn("kind", F.lit(kind))


def _first_after(times: str, when: Column) -> Column:
    """The earliest of some arrival times for which ``when(time)`` holds."""
    return F.array_min(F.filter(times, when))


def lines_with_lifetime(base: DataFrame, extracts: DataFrame, changes: DataFrame) -> DataFrame:
    """When each clean sales line was in force: from the arrival ``since`` up to, not including, ``until``.

    A line ends with the next extract that lists its order, or with the next change of its order and product.
    A change that an extract of the same moment or later already knows never comes into force. ``since`` is NULL for
    the first extract. An order has at most one arrival per extract and a product of it one per delivery, so the
    lists of arrivals stay short however many lines an order has. Lines of the first extract whose order never
    arrives again, usually nearly all, are summed by month right away.
    """
    extracts = extracts.where("sls_ord_num IS NOT NULL")
    reloads = extracts.groupBy("sls_ord_num").agg(F.collect_set("extracted_at").alias("reloads"))
    winners = latest_change_per_key(changes, ["sls_ord_num", "sls_prd_key", "delivered_at"], ["line_no", "file_name"],
                                    [*SALES_COLUMNS, "delivered_at"])
    edits = changes.groupBy("sls_ord_num", "sls_prd_key").agg(F.collect_set("delivered_at").alias("edits"))
    arrived = extracts.select("sls_ord_num").unionByName(changes.select("sls_ord_num"))
    maybe, rest = apart(base, arrived, ["sls_ord_num"])
    settled = clean_sales(rest, lenient_dates=True).groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(*_totals())
    lines = (_counted(clean_sales(maybe, lenient_dates=True), F.lit(None), "extract")
             .unionByName(_counted(clean_sales(extracts, lenient_dates=True), F.col("extracted_at"), "extract"))
             .unionByName(_counted(winners, F.col("delivered_at"), "change")))
    later = lambda at: F.col("since").isNull() | (at > F.col("since"))
    reloaded = _first_after("reloads", lambda at: later(at) | ((F.col("kind") == "change") & (at == F.col("since"))))
    return (lines.join(reloads, "sls_ord_num", "left").join(edits, ["sls_ord_num", "sls_prd_key"], "left")
            .withColumn("until", F.least(reloaded, _first_after("edits", later)))
            .where("since IS NULL OR until IS NULL OR until > since")
            .select("order_month", "since", "until", "lines", "revenue")
            .unionByName(settled.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("since", "until")})))


def revenue_restatements(base: DataFrame, extracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines and revenue of each order month before and after every arrival that changed them.

    ``base`` and ``extracts`` hold raw lines, ``changes`` cleaned ones. Every line adds to its month when it
    comes into force and takes itself away when it ends, so all arrivals are worked out in one pass instead of
    one rebuild for each. The running sums have one row per month and arrival.
    """
    came = F.struct(F.col("since").alias("known_at"), "lines", "revenue")
    went = F.struct(F.col("until").alias("known_at"), (-F.col("lines")).alias("lines"), (-F.col("revenue")).alias("revenue"))
    moves = lines_with_lifetime(base, extracts, changes).select(
        "order_month", F.explode(F.when(F.col("until").isNull(), F.array(came)).otherwise(F.array(came, went))).alias("m"))
    steps = moves.groupBy("order_month", "m.known_at").agg(F.sum("m.lines").alias("lines"), F.sum("m.revenue").alias("revenue"))
    so_far = Window.partitionBy("order_month").orderBy(F.col("known_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (steps.withColumns({"lines_after": F.sum("lines").over(so_far), "revenue_after": F.sum("revenue").over(so_far)})
            .where("known_at IS NOT NULL AND (lines <> 0 OR revenue <> 0)")
            .select("known_at", "order_month", (F.col("lines_after") - F.col("lines")).alias("lines_before"), "lines_after",
                    (F.col("revenue_after") - F.col("revenue")).alias("revenue_before"), "revenue_after"))
