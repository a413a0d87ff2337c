"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Near vectors are likely to
come close on at least one curve, so a query is compared with the vectors in
the key ranges around its own on every curve, on the original vectors. How far
around is measured on a sample of queries. Vectors without any structure would need
nearly the whole table on every curve; for them, one pass over the table is
cheaper and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.hilbert import hilbert_keys
from starforge.llm.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
CURVES = 8
RANGES = 256
DIMENSIONS = 4
BITS = 12
LEAST_RANGE = 50
# Queries compared with the whole table to choose the windows, and the share of their neighbours to be in them.
SAMPLE = 64
RECALL = 0.95
BLOCK_ROWS = 4096

_POINT = "curve int, key long, vec_id long, vector array<double>, is_query boolean"


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Reads ``vec_id`` and ``embedding``; queries are the rows where ``is_query``
    holds, and candidates are all rows but the query's own. Vectors that are
    null, zero, of another length than most or hold a null or non-finite value
    take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id. An empty table gives no rows.

    Each curve is cut into up to ``RANGES`` key ranges of about equal size, and a
    query meets those around its own that ``windows`` finds to be enough. Ranges are dealt out in blocks of bounded size.
    """
    value = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size, rows, queries, longest = usable.agg(
        F.mode(F.size("vector"), True), F.count("*"), F.count_if("is_query"), F.max(norm)).first()
    if not rows:
        size, longest = 1, 1.0
    usable = usable.where(F.size("vector") == size)
    points = usable.mapInArrow(lambda batches: _points(batches, size, longest), _POINT)
    bounds, reach = windows(usable, points, min(RANGES, rows // LEAST_RANGE), k)
    placed = points.where(F.col("curve") < len(bounds))
    if bounds[0]:
        of_curve = F.create_map(*[F.lit(x) for curve, cuts in enumerate(bounds) for x in (curve, cuts)])
        placed = placed.withColumn("range", range_of_key(F.col("key"), of_curve[F.col("curve")], len(bounds[0])))
    else:
        placed = placed.withColumn("range", F.lit(0))

    ranges = len(bounds[0]) + 1
    parts = -(-rows // (ranges * BLOCK_ROWS)) or 1
    query_parts = -(-queries * (2 * reach + 1) // (ranges * BLOCK_ROWS)) or 1
    some = lambda n: F.pmod(F.hash("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = placed.where("NOT is_query").withColumn("part", some(parts)).withColumn("query_part", every(query_parts))
    asked = placed.where("is_query").withColumn("range", F.explode(F.sequence(
        F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))))) \
        .withColumn("part", every(parts)).withColumn("query_part", some(query_parts))
    found = candidates.unionByName(asked).groupBy("curve", "range", "part", "query_part").applyInArrow(
        lambda table: _best(table, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def range_of_key(key: Column, cuts: Column, n: int) -> Column:
    """How many of ``n`` sorted cuts are below a key, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(cuts, at + step - 1) < key, F.lit(False)), at + step).otherwise(at))


def windows(usable: DataFrame, points: DataFrame, ranges: int, k: int) -> tuple[list[list[int]], int]:
    """Cuts between the key ranges of each curve, and how many ranges to both sides a query has to reach.

    Up to ``SAMPLE`` queries are compared with the whole table. The reach is the least that holds
    ``RECALL`` of their neighbours on some curve. If the windows of all curves would then be as large as the
    table, or there are too few rows for ranges, the answer is a single curve without cuts: every query meets every row once.
    """
    everything: tuple[list[list[int]], int] = ([[]], 0)
    if ranges < 2:
        return everything
    sample = usable.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow().combine_chunks()
    if not len(sample):
        return everything
    asked = pa.table([sample["vec_id"], sample["vector"], pa.array([True] * len(sample))], names=["vec_id", "vector", "is_query"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = usable.mapInArrow(lambda batches: _best_of_each(batches, asked, k), "query_id long, vec_id long, score double") \
        .distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "vec_id").toArrow().to_pylist()

    cuts = points.where("NOT is_query").groupBy("curve").agg(
        F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10_000).alias("cuts"))
    bounds = [r.cuts for r in cuts.orderBy("curve").collect()]
    wanted = list({pair["vec_id"] for pair in near} | set(sample["vec_id"].to_pylist()))
    keys = {(r.curve, r.is_query, r.vec_id): int(np.searchsorted(bounds[r.curve], r.key)) for r in
            points.where(F.col("vec_id").isin(wanted)).select("curve", "is_query", "vec_id", "key").collect()}
    apart = sorted(min(abs(keys[c, True, pair["query_id"]] - keys[c, False, pair["vec_id"]]) for c in range(CURVES)) for pair in near)
    reach = apart[int(np.ceil(RECALL * len(apart))) - 1] if apart else 0
    return (bounds, reach) if CURVES * (2 * reach + 1) < ranges else everything


def _best_of_each(batches: Iterator[pa.RecordBatch], asked: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.table([batch["vec_id"], batch["vector"], pa.array([False] * len(batch))], names=asked.column_names)
        yield from _best(pa.concat_tables([asked, rows]), k).to_batches()


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _points(batches: Iterator[pa.RecordBatch], size: int, longest: float) -> Iterator[pa.RecordBatch]:
    """Keys of candidates and queries on every curve.

    One more coordinate gives all candidates the length of the longest, which
    turns the largest inner product into the nearest point.
    """
    curves = []
    for curve in range(CURVES):
        rng = np.random.default_rng(curve)
        curves.append((np.linalg.qr(rng.normal(size=(size + 1, min(DIMENSIONS, size + 1))))[0], rng.random(DIMENSIONS)))
    for batch in batches:
        vectors, asked = _matrix(batch["vector"]), batch["is_query"].to_numpy(zero_copy_only=False)
        lengths = np.sqrt((vectors ** 2).sum(1))
        for as_query, rows in ((False, np.arange(len(batch))), (True, np.flatnonzero(asked))):
            scaled = vectors[rows] / (lengths[rows, None] if as_query else longest)
            extra = np.zeros(len(rows)) if as_query else np.sqrt(np.maximum(0, 1 - (lengths[rows] / longest) ** 2))
            for curve, (projection, shift) in enumerate(curves):
                unit = (np.column_stack([scaled, extra]) @ projection + 1) / 4 + shift[:projection.shape[1]] / 2
                keys = hilbert_keys(np.clip(unit * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), curve, np.int32)), pa.array(keys), batch["vec_id"].take(at),
                    batch["vector"].take(at), pa.array(np.full(len(rows), as_query))],
                    ["curve", "key", "vec_id", "vector", "is_query"])


def _best(table: pa.Table, k: int) -> pa.Table:
    """The best candidates of a block for each query in it.

    A matrix product nominates them; their scores are then summed one by one
    in the same order, so that equal vectors get equal scores.
    """
    table = table.combine_chunks()
    asked = table["is_query"].to_numpy()
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks())
    query_ids, queries, ids, vectors = ids[asked], vectors[asked], ids[~asked], vectors[~asked]
    out: list[tuple] = []
    for begin in range(0, len(queries) if len(ids) else 0, 256):
        scores = queries[begin:begin + 256] @ vectors.T
        for query_id, query, row in zip(query_ids[begin:], queries[begin:], scores):
            near = np.arange(len(ids))
            if len(ids) > k + 1:
                least = np.partition(row, -(k + 1))[-(k + 1)]
                near = np.flatnonzero(row >= least - 1e-9 * abs(least) - 1e-300)
            near = near[ids[near] != query_id]
            exact = (vectors[near] * query).sum(1)
            order = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(order), query_id), ids[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def run_nearest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector of the embeddings table."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
