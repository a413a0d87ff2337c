"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starforge.llm.periods import periodic_runs, run_digests, runs_of


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)  # a multiple of the period gives the same stretch
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abc"[:rng.randint(1, 3)] if rng.random() < 0.6 else "abcdefghij", k=rng.randint(1, 17))
        piece = (unit * 9)[:rng.randint(1, 7 * len(unit))]
        words += piece
    return words


def test_runs_equal_brute_force():
    rng = random.Random(11)
    hits = 0
    for _ in range(1500):
        words = made_up_words(rng)
        start, length, period = runs_of(np.array([ord(w) for w in words], np.uint64))
        expected = plain_runs(words)
        hits += len(expected)
        assert list(zip(start.tolist(), length.tolist(), period.tolist())) == expected, words
    assert hits > 1000


def test_texts_come_back_with_one_period(spark):
    rng = random.Random(12)
    texts = [rng.choice([" ", "\n", " \t"]).join(made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " ", "x", "go " * 50_000, "é è " * 9, texts[3], texts[3], " ".join(str(i % 1000) for i in range(30_000))]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(5)
    found = {r.doc_id: r for r in run_digests(periodic_runs(frame)).collect()}
    kept = {r.doc_id: r.text for r in periodic_runs(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1 if i == 304 else 1000)]
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        assert kept[i] == " ".join(w for j, w in enumerate(words) if j not in gone)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(found[i])[1:] == (len(runs), s, n, q, 1000 * n // q if runs else None,
                                       digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(kept[i]))


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
