"""Source mixing against a plain sharing-out of words, and its promises to each document."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starforge.llm.mixing import mixed_documents, rounded

SCHEMA = "doc_id long, text string, source string, size string, unit string, target string"


def n_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, wanted, targets = set(names), 1.5 * sum(sizes.values()), {}
    while left:
        share = wanted / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * share > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if s in full else weights[s] * share for s in (full or left)}
        wanted -= sum(2 * sizes[s] for s in full)
        left = left - full if full else set()
    return targets


def test_targets_are_met(spark):
    rng = random.Random(4)
    names = [None, "", "ä", "b", "B", "zz", "a.example"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 30, 200])), rng.choice(names + ["b"] * 4), "x", "x", "x") for i in range(3000)]
    rows += [(-1, None, "b", "x", "x", "x"), (None, "a b\x0bc", "b", "x", "x", "x"), (None, "a b\x0bc", "b", "x", "x", "x"),
             (7, " one word ", "b", "x", "x", "x"), (8, "none", "empty", "x", "x", "x"), (9, "", "hollow", "x", "x", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mixed_documents(frame.repartition(5)).collect()
    again = mixed_documents(frame.repartition(3)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert sorted((r.doc_id or 0, r.size) for r in found) == sorted((i or 0, n_words(t)) for i, t, *_ in rows)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += n_words(text)
    expected = plain_targets(sizes)
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(sizes[s], round(t, 6)) for s, t in expected.items()}
    by_target = defaultdict(int)
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        by_target[round(r.target, 6)] += r.taken
    for target in set(round(t, 6) for t in expected.values()):
        total = sum(t for t in expected.values() if round(t, 6) == target)
        assert abs(by_target[target] - total) <= 200, (target, total, by_target[target])


@pytest.mark.parametrize("units", [1, 3, 64, 65, 5000])
def test_rounding_keeps_sums_and_chances(spark, units):
    """Words taken stay near the words held, and small and large units are taken equally often."""
    frame = spark.range(units).select(F.lit("s").alias("source"), F.col("id").alias("unit"),
                                      F.when(F.col("id") % 2 == 0, 3.0).otherwise(40.0).alias("words"))
    found = rounded(frame.withColumn("held", F.col("words") * 0.3)).toPandas()
    assert sorted(found.unit) == list(range(units))
    assert abs(found.words[found.taken].sum() - 0.3 * found.words.sum()) <= 20
    if units == 5000:
        for _, kind in found.groupby("words"):
            assert abs(kind.taken.mean() - 0.3) < 0.04


def test_odd_tables(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    hollow = mixed_documents(spark.createDataFrame([(1, None, None, "x", "x", "x")] * 2, SCHEMA)).collect()
    assert [tuple(r) for r in hollow] == [(1, 0, 0, 0.0, 0)] * 2
