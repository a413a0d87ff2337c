"""Version-history operators: newest row per key, validity intervals, SCD2, change feed."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.ordering import OrderSpec, beside, in_order, neighbor_values


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Written as ``row_number() = 1`` so Catalyst plans a partial group limit
    before the shuffle: each map task forwards at most one row per key, and a
    hot key never reaches the final sort whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def close_validity_intervals(df: DataFrame, keys: Sequence[str], start: str,
                             tie_break: Sequence[str], end: str) -> DataFrame:
    """Set ``end`` to the next version's start minus one day; NULL for the last version.

    Versions are ordered by ``start`` (NULL first) then ``tie_break``. The
    next version comes from sorted buckets, not a window over the key, so a
    key with very many versions is still spread over many tasks.
    """
    order = [(start, "asc")] + [(c, "asc") for c in tie_break]
    joined = neighbor_values(df, keys, order, [start], 1, "_next")
    return joined.withColumn(end, F.date_sub(F.col(f"_next.{start}"), 1)).drop("_next")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_periods(df: DataFrame, keys: Sequence[str], ts: str, attrs: Sequence[str],
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type 2 history: one row per run of unchanged ``attrs`` per key.

    ``df`` must hold one row per (key, ts). A period starts at the first row
    and wherever an attribute differs from the previous row (NULL equals
    NULL); it ends the day before the next period starts. Rows are sorted once:
    the starts are found in the same buckets as the changes.
    """
    placed = in_order(df.select(*keys, ts, *attrs), [(c, "asc") for c in [*keys, ts, *attrs]])
    with_prev = beside(placed, keys, attrs, -1, "_prev")
    changed = F.col("_prev").isNull()
    for a in attrs:
        changed = changed | ~_same(F.col(a), F.col(f"_prev.{a}"))
    starts = beside(with_prev.filter(changed), keys, [ts], 1, "_next")
    return (starts.select(*keys, *attrs, F.col(ts).alias(valid_from), F.date_sub(F.col(f"_next.{ts}"), 1).alias(valid_to))
            .withColumn("is_current", F.col(valid_to).isNull()))


def change_feed(df: DataFrame, keys: Sequence[str], order: OrderSpec, ts: str,
                attrs: Sequence[str]) -> DataFrame:
    """One row per changed attribute between consecutive versions of a key.

    Versions are ordered by ``order`` (then the remaining columns). Columns:
    the keys, ``changed_at`` (the later version's ``ts``), ``column_name``,
    ``old_value`` and ``new_value`` as text.
    """
    text = df.select(*keys, ts, *[F.col(a).cast("string").alias(a) for a in attrs])
    with_prev = neighbor_values(text, keys, order, attrs, -1, "_prev")
    diffs = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(f"_prev.{a}").alias("old_value"),
                 F.col(a).alias("new_value"),
                 (~_same(F.col(a), F.col(f"_prev.{a}"))).alias("_diff"))
        for a in attrs])
    return (with_prev.filter("_prev IS NOT NULL")
            .select(*keys, F.col(ts).alias("changed_at"), F.inline(diffs))
            .filter(F.col("_diff"))
            .drop("_diff"))
