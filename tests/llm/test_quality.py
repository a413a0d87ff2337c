"""The quality model: Kneser-Ney probabilities against a plain version, held-out accuracy, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm.quality import CHAR_BITS, ORDER, grams, judged_quality, perplexities, probabilities


def plain_model(counts: dict[tuple, int]):
    """Interpolated modified Kneser-Ney, written down from its definition."""
    tables = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        tables[k] = Counter(g[1:] for g in tables[k + 1])
    cuts = {}
    for k, table in tables.items():
        n1, n2, n3, n4 = (sum(c == i for c in table.values()) or 1 for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        cuts[k] = [min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1)]
    contexts = defaultdict(list)
    for k, table in tables.items():
        for gram, c in table.items():
            contexts[k, gram[:-1]].append(c)

    def p(gram: tuple) -> float:
        k = len(gram)
        if k == 0:
            return 1 / (1 << CHAR_BITS)
        below, followers = p(gram[1:]), contexts.get((k, gram[:-1]))
        if not followers:
            return below
        cut = lambda c: cuts[k][min(c, 3) - 1]
        c = tables[k].get(gram, 0)
        return ((c - cut(c) if c else 0) + sum(map(cut, followers)) * below) / sum(followers)

    return p


def unpacked(code: int) -> tuple:
    return tuple(code >> CHAR_BITS * i & 0xFFFF for i in range(ORDER - 1, -1, -1))


def test_probabilities_equal_the_definition(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aaabbc dé", k=60)) for _ in range(20)]
    other = ["".join(rng.choices("abcxyz é", k=60)) for _ in range(5)]
    codes = [grams(pa.array(t), 0, len(t))[0].tolist() for t in (texts, other)]
    counts = Counter(codes[0])
    p = plain_model({unpacked(g): n for g, n in counts.items()})
    found = probabilities(spark.createDataFrame(list(counts.items()), "gram long, n long"),
                          spark.createDataFrame([(g,) for g in set(codes[0] + codes[1])], "gram long")).collect()
    assert len(found) == len(set(codes[0] + codes[1]))
    for row in found:
        assert math.isclose(row.log_p, math.log(p(unpacked(row.gram))), rel_tol=1e-9)
    context = unpacked(codes[0][7])[:-1]
    assert sum(p((*context, c)) for c in range(1 << CHAR_BITS)) == pytest.approx(1)


def test_held_out_accuracy(spark, data_root):
    """Trained on the labels of most documents, judged on those of the others."""
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 5 == 0
    found = judged_quality(documents, labels.where(~held)).join(labels.where(held), "doc_id")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.97 and kept[0] <= 0.5


def test_rare_language_is_judged_by_unseen_texts(spark):
    """Made-up languages of random words: clean texts of a rare one stay, though few trusted texts are in it."""
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefgh"), ("zz", "qrstuvwxyz"))}
    langs = ["aa"] * 300 + ["zz"] * 60
    rows = [(i, lang, " ".join(rng.choices(words[lang], k=60))) for i, lang in enumerate(langs)]
    labels = [(i, 1) for i in range(len(rows)) if i < 250 or i >= 340]
    found = judged_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"),
                           spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert sum(r.kept for r in found if 300 <= r.doc_id < 340) >= 36
    assert {r.threshold for r in found if r.lang == "zz"} != {r.threshold for r in found if r.lang == "aa"}


def test_odd_rows(spark):
    rows = [(i, "en", "plain words in a plain text", "x") for i in range(20)]
    rows += [(50, "en", "", "x"), (51, "en", None, "x"), (52, None, "plain words", "x"), (None, "en", "plain words", "x"),
             (None, "en", "plain words", "x"), (53, "xx", "\U0001F600 7 8", "x"), (54, "en", "text " * 50_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, perplexity string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(None, 1), (0, 1)], "doc_id long, quality int")
    found = judged_quality(documents, labels).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.kept} >= set(range(20))
    assert {r.doc_id for r in found if r.perplexity is None} == {50, 51}
    assert judged_quality(documents.limit(0), labels).count() == 0
    assert not any(r.kept for r in judged_quality(documents, labels.limit(0)).collect())


def test_long_texts_sparse_ids_and_copies(spark):
    """Made-up texts with text ids far apart; every copy of a text gets one score."""
    rng = random.Random(8)
    letters = "abcdefgh    "
    rows = [(f"id-{i * 10**9}", "en", "".join(rng.choices(letters, k=300))) for i in range(50)]
    rows += [(f"long-{i}", "en", "".join(rng.choices(letters, k=1_000_000))) for i in range(12)]
    rows += [(None, "en", "the same made-up text")] * 3000
    labels = [(f"id-{i * 10**9}", 1) for i in range(40)]
    found = judged_quality(spark.createDataFrame(rows, "doc_id string, lang string, text string").repartition(6),
                           spark.createDataFrame(labels, "doc_id string, quality int")).collect()
    assert len(found) == len(rows) and all(r.perplexity for r in found)
    assert len({r.perplexity for r in found if r.doc_id is None}) == 1


def test_perplexity_does_not_depend_on_what_counts_as_common(spark):
    """Rare n-grams, which are joined, and common ones, which are looked up, add up to the plain model's answer."""
    rng = random.Random(21)
    texts = ["".join(rng.choices("aaabbc dé", k=rng.randint(0, 80))) for _ in range(60)] + ["zzz", "", None]
    codes = [grams(pa.array([t or ""]), 0, 1)[0].tolist() for t in texts]
    counts = Counter((i % 4, g) for i, c in enumerate(codes[:40]) for g in c)
    p = plain_model({unpacked(g): n for g, n in sum((Counter({g: n}) for (_, g), n in counts.items()), Counter()).items()})
    documents = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)] * 2, "doc_id long, lang string, text string").repartition(3)
    table = spark.createDataFrame([(f, g, n) for (f, g), n in counts.items()], "fold long, gram long, n long")
    for common in (1, 100, 1 << 20):
        found = perplexities(documents, table, common).collect()
        assert len(found) == 2 * len(texts)
        for row in found:
            own = codes[row.doc_id]
            assert (row.perplexity is None) == (not own)
            if own:
                assert math.isclose(row.perplexity, math.exp(-sum(math.log(p(unpacked(g))) for g in own) / len(own)), rel_tol=1e-9)
