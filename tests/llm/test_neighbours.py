"""Nearest neighbours against brute force: recall, exact scores, ties and unusable vectors."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.hilbert import hilbert_keys
from starforge.llm import neighbours
from starforge.llm.neighbours import nearest, run_nearest


def brute_force(ids, vectors, k, step) -> dict[int, list[tuple[int, float]]]:
    result = {}
    for i, query in zip(ids, vectors):
        if i % step == 0:
            scores = sorted((-float((v * query).sum()), j) for j, v in zip(ids, vectors) if j != i)
            result[i] = [(j, -s) for s, j in scores[:k]]
    return result


def test_curve_visits_every_cell_in_steps_of_one():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_recall_on_the_embeddings_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    expected = brute_force([r.vec_id for r in rows], np.array([r.embedding for r in rows], float), 20, 20)
    found = run_nearest(spark, f"{data_root}/sf0.1").collect()
    assert len(found) == 20 * len(expected)
    pairs = {(r.query_id, r.vec_id) for r in found}
    hits = sum((q, v) in pairs for q, near in expected.items() for v, _ in near)
    assert hits >= 0.9 * 20 * len(expected)


def test_small_table_is_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(40, 5)), 1)
    vectors[10:15] = vectors[3]
    vectors[20] *= 7
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(40, None, "x"), (60, [0.0] * 5, "x"), (80, [1.0, None, 1.0, 1.0, 1.0], "x"),
             (100, [1.0, float("nan"), 1.0, 1.0, 1.0], "x"), (120, [float("inf")] * 5, "x"), (140, [1.0], "x"),
             (None, [1.0] * 5, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest(frame, F.col("vec_id") % 10 == 0, k=8).orderBy("query_id", "rank").collect()
    expected = brute_force(range(40), vectors, 8, 10)
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [
        (q, n, v) for q, near in expected.items() for n, (v, _) in enumerate(near, 1)]
    assert np.allclose([r.score for r in found], [s for near in expected.values() for _, s in near], rtol=1e-14)
    few = nearest(frame.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_clustered_vectors_meet_a_small_part_of_the_table(spark, monkeypatch):
    """Made-up vectors in tight groups: the curves find them while each query meets under a tenth of the rows."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(400, 24))
    vectors = np.repeat(centres / np.linalg.norm(centres, axis=1)[:, None], 40, axis=0) + rng.normal(size=(16_000, 24)) * 0.005
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(8).cache()
    chosen = []
    measure = neighbours.windows
    monkeypatch.setattr(neighbours, "windows", lambda *args: chosen.append(measure(*args)) or chosen[-1])
    found = {(r.query_id, r.vec_id) for r in nearest(frame, F.col("vec_id") % 20 == 0, 20).collect()}
    (bounds, reach), = chosen
    assert len(bounds) == neighbours.CURVES and neighbours.CURVES * (2 * reach + 1) / (len(bounds[0]) + 1) < 0.1
    scores = vectors[::20] @ vectors.T
    scores[np.arange(800), np.arange(0, 16_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([(20 * q, v) in found for q, row in enumerate(best.tolist()) for v in row]) >= 0.9


def test_vectors_without_structure_are_compared_once(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    expected = brute_force([r.vec_id for r in rows], np.array([r.embedding for r in rows], float), 20, 20)
    found = run_nearest(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, v) for q, near in sorted(expected.items()) for v, _ in near]
