"""Vector codes against a plain version that measures every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from starforge.llm.codes import Codebook, compressed

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    part = lambda v, p: v[p * size:(p + 1) * size]
    books = [[part(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    near = lambda point, book: min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[near(part(v, p), book)[1]].append(part(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    name = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    result, by_label = {}, {}
    for i, v, label in kept:
        found = [near(part(v, p), books[p]) for p in range(8)]
        error = sum(d for d, _ in found)
        by_label[label] = by_label.get(label, 0) + error
        result[i] = ("".join(f"{e:02x}" for _, e in found), error, label)
    return {i: (code, error, by_label[label], name) for i, (code, error, label) in result.items()}


def test_codes_equal_plain_version(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.2))) for c in rng.choice(centres)], rng.choice([1, 2, None]), "x") for i in range(300)]
    rows += [(i, [float(rng.randint(-1, 1)) for _ in range(16)], 3, "x") for i in range(300, 400)]  # many ties
    rows += [(900, None, 1, "x"), (901, [], 1, "x"), (902, [math.nan] * 16, 1, "x"), (903, [None] + [1.0] * 15, 1, "x"),
             (904, [math.inf] * 16, 1, "x"), (905, [0.0] * 16, 1, "x")]
    rng.shuffle(rows)
    found = compressed(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == plain_codes(rows)


def test_masks_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 100_000):
        entries = rng.integers(-spread, spread, (64, 5))
        points = np.concatenate([rng.integers(-3 * spread, 3 * spread, (500, 5)), entries])
        distances = ((points[:, None] - entries[None]) ** 2).sum(2)
        best, least = Codebook(entries).nearest(points)
        assert (best == distances.argmin(1)).all() and (least == distances.min(1)).all()


def test_odd_tables(spark):
    assert compressed(spark.createDataFrame([], SCHEMA)).count() == 0
    nothing = [(None, None, None, "x")] * 3
    assert compressed(spark.createDataFrame(nothing, SCHEMA)).count() == 0
    repeated = [(1, [1.0, 2.0, 3.0], None, "x")] * 3 + [(None, [1e30, -1e30, 0.0], None, "x"), (2, [1.0], 1, "x")]
    rows = compressed(spark.createDataFrame(repeated, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0)]
