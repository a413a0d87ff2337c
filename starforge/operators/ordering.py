"""Global order positions without a single-partition window.

``row_number()`` or ``rank()`` over an unpartitioned window moves every row to
one task. These operators get the same numbers with distributed work:

1. collapse rows that are equal in the order columns into one row with a
   copy count (a partial aggregate, so a hot value never lands whole on one
   task);
2. range-partition the distinct tuples into order-preserving buckets and
   checkpoint them with their bucket id, so bucket ids survive executor
   loss and recomputation. The range sampling, the checkpoint count and the
   checkpoint write all reuse the aggregation's shuffle files, so the input
   is computed once;
3. number rows inside each bucket with a windowed running sum, and add the
   bucket's offset, a running sum over the per-bucket totals. That table
   has one row per bucket, so broadcasting it has a known bound.

Neighbours in the order come from the same buckets: a window inside each
bucket finds all but those of its first and last row, which come from the edges
of the other buckets, again one row per bucket.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir

# Sort direction per column: "asc" sorts NULL first, "desc" sorts NULL last.
OrderSpec = Sequence[tuple[str, str]]

_COPY_CHUNK = 1 << 20  # copies expanded per generated array, bounding memory


def sort_exprs(order: OrderSpec) -> list[Column]:
    out = []
    for name, direction in order:
        col = F.col(name)
        out.append(col.asc_nulls_first() if direction == "asc" else col.desc_nulls_last())
    return out


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_order(df: DataFrame, order: OrderSpec, buckets: int | None = None) -> DataFrame:
    """Distinct tuples of the order columns, sorted and stored in buckets.

    ``_copies`` is the number of input rows with the tuple, ``_bucket`` its bucket and ``_at``
    a number that rises along the whole order, with gaps. The order columns come first.
    """
    checkpoint_dir(df.sparkSession)
    exprs = sort_exprs(order)
    histogram = df.groupBy(*[name for name, _ in order]).agg(F.count(F.lit(1)).alias("_copies"))
    return (histogram.repartitionByRange(_bucket_count(df, buckets), *exprs).sortWithinPartitions(*exprs)
            .withColumn("_at", F.monotonically_increasing_id())
            .withColumn("_bucket", F.spark_partition_id())
            .checkpoint(eager=True))


def ordered_counts(df: DataFrame, order: OrderSpec, buckets: int | None = None) -> DataFrame:
    """One row per distinct order tuple with ``_copies`` and ``_before``.

    ``_copies`` is the number of input rows holding the tuple and
    ``_before`` the number of input rows strictly earlier in the order.
    """
    ranged = in_order(df, order, buckets)
    totals = ranged.groupBy("_bucket").agg(F.sum("_copies").alias("_bucket_rows"))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(earlier_buckets), F.lit(0)).alias("_offset"))
    earlier_rows = (Window.partitionBy("_bucket").orderBy("_at")
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn("_before", (F.col("_offset")
                                    + F.coalesce(F.sum("_copies").over(earlier_rows), F.lit(0)))
                        .cast("long"))
            .drop("_offset", "_bucket", "_at"))


def assign_dense_key(df: DataFrame, order_cols: Iterable[str], key: str,
                     buckets: int | None = None) -> DataFrame:
    """Number all rows 1..N by ``order_cols`` ascending, NULL first.

    ``order_cols`` must be every column of ``df``: rows identical in all of
    them are interchangeable and take consecutive keys. The result has
    ``key`` first, then the columns of ``df`` in their original order.
    """
    order_cols = list(order_cols)
    if sorted(order_cols) != sorted(df.columns):
        raise ValueError("order_cols must list every column of the frame")
    positions = ordered_counts(df, [(c, "asc") for c in order_cols], buckets)
    return _expand_copies(positions).select(
        (F.col("_before") + F.col("_i") + 1).cast("long").alias(key), *df.columns)


def _expand_copies(positions: DataFrame) -> DataFrame:
    """Repeat each distinct row ``_copies`` times, with ``_i`` = 0.._copies-1.

    Copies are generated in chunks so no single array holds more than
    ``_COPY_CHUNK`` entries, however many times a row repeats.
    """
    chunks = positions.withColumn(
        "_chunk", F.explode(F.sequence(
            F.lit(0).cast("long"),
            F.floor((F.col("_copies") - 1) / F.lit(_COPY_CHUNK)).cast("long"))))
    return chunks.withColumn(
        "_i", F.explode(F.sequence(
            F.col("_chunk") * _COPY_CHUNK,
            F.least(F.col("_copies"), (F.col("_chunk") + 1) * _COPY_CHUNK) - 1)))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def rank_within(df: DataFrame, group: Sequence[str], order: OrderSpec, name: str,
                buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` over ``PARTITION BY group ORDER BY order``, skew-safe, as bigint.

    Only the distinct values of the group and order columns are ordered: a
    rank is one plus the rows before the value, less those before its group.
    The ranks are joined back to the rows, so ``df`` is read twice; pass a
    checkpointed frame if it is expensive.
    """
    group, keyed = list(group), list(dict.fromkeys([*group, *(c for c, _ in order)]))
    positions = ordered_counts(df.select(*keyed), [(g, "asc") for g in group] + list(order), buckets)
    start = F.lit(0)
    if group:
        starts = (positions.groupBy(*group).agg(F.min("_before").alias("_group_start"))
                  .select(*[F.col(g).alias(f"_g_{g}") for g in group], "_group_start"))
        positions = positions.join(starts, _null_safe_on(positions, starts, group, "_g_"))
        start = F.col("_group_start")
    ranks = positions.select(*[F.col(c).alias(f"_t_{c}") for c in keyed],
                             (F.col("_before") - start + 1).alias(name))
    return df.join(ranks, _null_safe_on(df, ranks, keyed, "_t_")).select(*df.columns, name)


def value_ranks(df: DataFrame, column: str, direction: str, name: str) -> DataFrame:
    """Each value of a column with ``name`` = 1 + number of rows strictly earlier (SQL ``rank``)."""
    return ordered_counts(df.select(column), [(column, direction)]).select(column, (F.col("_before") + 1).alias(name))


def global_rank(df: DataFrame, order: OrderSpec, name: str,
                buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows strictly earlier in ``order`` (SQL ``rank``)."""
    return rank_within(df, [], order, name, buckets)


def beside(placed: DataFrame, group: Sequence[str], cols: Sequence[str], step: int, name: str) -> DataFrame:
    """Add ``name``, a struct of ``cols`` from the next (``step`` 1) or previous (-1) row of the group.

    ``placed`` comes from ``in_order``, ordered by ``group`` first; rows may have been dropped or columns added since.
    Without such a row the struct is NULL. A group of any size is spread over
    all its buckets; only the outermost row of each bucket is exchanged.
    """
    near, far = (F.lead, F.min_by) if step > 0 else (F.lag, F.max_by)
    row = F.struct(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], *cols)
    edges = placed.groupBy("_bucket").agg(far(row, "_at").alias("_edge"))
    across = edges.select(F.col("_bucket").alias("_of"), near("_edge").over(Window.orderBy("_bucket")).alias("_across"))
    found = placed.withColumn("_near", near(row).over(Window.partitionBy("_bucket").orderBy("_at"))) \
        .join(F.broadcast(across), F.col("_bucket") == F.col("_of")).withColumn("_near", F.coalesce("_near", "_across"))
    same = F.col("_near").isNotNull()
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_near._g{i}"))
    return found.withColumn(name, F.when(same, F.struct(*[F.col(f"_near.{c}").alias(c) for c in cols]))) \
        .drop("_near", "_of", "_across")


def neighbor_values(df: DataFrame, group: Sequence[str], order: OrderSpec,
                    cols: Sequence[str], step: int, name: str,
                    buckets: int | None = None) -> DataFrame:
    """Attach ``name``, a struct of ``cols`` from the row ``step`` places later in its group.

    ``step=1`` gives SQL ``lead``, ``step=-1`` gives ``lag``; rows without
    such a neighbour get NULL. The remaining columns break ties (ascending), and of
    rows that are equal in every column one is the other's neighbour.
    """
    keyed = [c for c, _ in order]
    rest = [c for c in df.columns if c not in group and c not in keyed]
    full = [(g, "asc") for g in group] + list(order) + [(c, "asc") for c in rest]
    found = _expand_copies(beside(in_order(df, full, buckets), group, cols, step, name))
    has_twin = F.col("_i") < F.col("_copies") - 1 if step > 0 else F.col("_i") > 0
    return found.select(*df.columns, F.when(has_twin, F.struct(*cols)).otherwise(F.col(name)).alias(name))
