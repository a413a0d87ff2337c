"""Near pairs of 64-bit fingerprints by a joint walk over binary tries."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
NODE_LIMIT = 50_000
FRONTIER = 1 << 20

_U64 = np.uint64


def linked_values(values: np.ndarray, pairs: np.ndarray, max_bits: int) -> np.ndarray:
    """Label each value with the least index it links to, directly or through others.

    A row of ``pairs`` holds two tries to compare, as index ranges into the
    ``values``, which are sorted within each: ``(a_from, a_to, b_from, b_to)``.
    Equal ranges compare a trie with itself.
    The walk descends both nodes of a pair together, bit by bit, adds up the
    differing bits and drops a pair once they exceed ``max_bits``.
    """
    labels = np.arange(len(values))
    ones: dict[int, np.ndarray] = {}
    stack = [(0, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
    while stack:
        level, now = stack.pop()
        if len(now) > FRONTIER:
            stack += [(level, part) for part in np.array_split(now, 2)]
            continue
        a0, a1, b0, b1, used = now.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        labels = _united(labels, x[near], y[near])
        now = now[~single]
        if not len(now) or level == BITS:
            continue
        if level not in ones:
            ones[level] = np.concatenate([[0], np.cumsum((values >> _U64(BITS - 1 - level)) & _U64(1), dtype=np.int64)])
        a0, a1, b0, b1, used = now.T
        count = ones[level]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = (a0 == b0) & (a1 == b1)
        children = np.concatenate([
            np.stack([a0, am, b0, bm, used], 1), np.stack([am, a1, bm, b1, used], 1),
            np.stack([a0, am, bm, b1, used + 1], 1), np.stack([am, a1, b0, bm, used + 1], 1)[~same]])
        alone = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
        full = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2])
        stack.append((level + 1, children[full & ~alone & (children[:, 4] <= max_bits)]))
    return labels


def _united(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    while len(x):
        a, b = labels[x], labels[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def near_links(fingerprints: DataFrame, max_bits: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    ``fingerprints`` has one column ``fingerprint`` of distinct longs. Fingerprints that differ in at
    most ``max_bits`` bits agree on one of ``max_bits + 1`` blocks, so the
    fingerprints are stored in as many tries, each rotated to begin with one of the
    blocks, and only values below one block node are compared. A block
    node of more than ``node_limit`` values is split: its next levels are
    walked as Spark rows, one group for each pair of nodes still within the
    budget. Each group returns a spanning forest, not all of its pairs.
    """
    blocks = max_bits + 1
    width = BITS // blocks
    turned = F.explode(F.array(*[
        F.struct(F.lit(r).alias("turn"), _rotated(F.col("fingerprint"), r * width).alias("value"))
        for r in range(blocks)])).alias("t")
    rows = fingerprints.select(turned).select(
        "t.turn", F.shiftrightunsigned("t.value", BITS - width).alias("block"), "t.value")
    sizes = rows.groupBy("turn", "block").count().where("count > 1").select(
        "turn", "block", F.greatest(F.lit(0), F.ceil(F.log2(F.col("count") / node_limit))).cast("int").alias("levels"))
    nodes = rows.join(sizes, ["turn", "block"]).mapInArrow(
        lambda batches: _node_pairs(batches, width, max_bits),
        "turn int, block long, node long, apart long, side int, value long")
    keys = ["turn", "block", "node", "apart"]
    ready = nodes.repartition(*keys).sortWithinPartitions(*keys, "side", F.col("value").bitwiseXOR(F.lit(-1 << 63)))
    return ready.mapInArrow(lambda batches: _walk(batches, width, max_bits), "a long, b long")


def _rotated(value, by: int):
    return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


def _node_pairs(batches: Iterator[pa.RecordBatch], width: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Send each value to all node pairs of its block that are within the budget."""
    for batch in batches:
        levels = batch["levels"].to_numpy()
        value = batch["value"].to_numpy().view(_U64)
        for n in np.unique(levels).tolist():
            rows = np.flatnonzero(levels == n)
            own = (value[rows] << _U64(width)) >> _U64(BITS - n) if n else np.zeros(len(rows), _U64)
            for k in range(min(n, max_bits) + 1):
                for bits in itertools.combinations(range(n), k):
                    mask = _U64(sum(1 << b for b in bits))
                    node = np.minimum(own, own ^ mask)
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([
                        part["turn"], part["block"], pa.array(node.view(np.int64)),
                        pa.array(np.full(len(rows), mask).view(np.int64)),
                        pa.array((own != node).astype(np.int32)), part["value"]],
                        ["turn", "block", "node", "apart", "side", "value"])


def _walk(batches: Iterator[pa.RecordBatch], width: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Walk the node pairs of sorted rows; a pair that a batch cuts off waits for the next batch."""
    names = ["turn", "block", "node", "apart", "side", "value"]
    rest = [np.zeros(0, np.int64)] * len(names)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([old, batch[n].to_numpy().astype(np.int64)]) for old, n in zip(rest, names)]
        if not len(rest[0]):
            continue
        keys = np.stack(rest[:4], 1)
        begins = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
        if batch is not None:
            begins = begins[:-1]
        if len(begins) < 2:
            continue
        whole = [column[:begins[-1]] for column in rest]
        rest = [column[begins[-1]:] for column in rest]
        yield _forest(whole, begins, max_bits)


def _forest(columns: list[np.ndarray], begins: np.ndarray, max_bits: int) -> pa.RecordBatch:
    turn, _, _, apart, side, value = columns
    lo, hi = begins[:-1], begins[1:]
    right = np.concatenate([[0], np.cumsum(side)])
    middle = hi - (right[hi] - right[lo])
    itself = apart[lo] == 0
    pairs = np.stack([lo, np.where(itself, hi, middle), np.where(itself, lo, middle), hi], 1)
    pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & ~(itself & (hi - lo == 1))]
    labels = linked_values(value.view(_U64), pairs, max_bits)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    by = (turn[linked] * (BITS // (max_bits + 1))).astype(_U64)
    back = [_turned_back(value[i].view(_U64), by) for i in (linked, labels[linked])]
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in back], ["a", "b"])


def _turned_back(value: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.where(by == 0, value, (value >> by) | (value << ((_U64(BITS) - by) % _U64(BITS))))
