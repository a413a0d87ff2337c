"""Benchmark leaks against a brute-force alignment of every item with every document."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from starforge.llm.contamination import MASKS, MIN_WORDS, SIMILARITY, contaminated, longest_overlap, without_leaks


def plain_leaks(documents, items) -> set:
    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    found = set()
    for doc_id, text in documents:
        doc = words(text)
        for item_id, test in items:
            item = words(test)
            for shift in range(-len(item) + 1, len(doc)):
                pairs = [doc[shift + j] == w for j, w in enumerate(item) if 0 <= shift + j < len(doc)]
                for a in range(len(pairs)):
                    for b in range(a + MIN_WORDS, len(pairs) + 1):
                        if sum(pairs[a:b]) >= SIMILARITY * (b - a):
                            found.add((doc_id, item_id))
    return found


def made_up_case():
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(200)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([8, 15, 30])))) for i in range(12)]
    items += [(50, items[3][1]), (51, None), (52, "")]
    documents = []
    for i in range(40):
        text = rng.choices(vocabulary, k=rng.choice([3, 40, 80]))
        if i % 2:
            leak = items[i % 12][1].split()
            for _ in range(i % 3):
                leak[rng.randrange(len(leak))] = "replaced"
            text[10:10] = leak[:20] if i % 5 == 0 else leak
        documents.append((i, ", ".join(text).upper() if i % 4 == 1 else " ".join(text)))
    return [*documents, (100, None), (101, ""), (102, items[1][1]), (103, items[1][1])], items


def test_leaks_equal_brute_force(spark):
    documents, items = made_up_case()
    expected = plain_leaks(documents, items)
    assert any(i == 50 for _, i in expected)
    assert len(expected) > 12
    docs = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.n_equal >= SIMILARITY * r.n_words and r.n_words >= MIN_WORDS for r in found)
    clean = {r.doc_id for r in without_leaks(docs, bench).collect()}
    assert clean == {d for d, _ in documents} - {d for d, _ in expected}


def test_every_way_to_replace_words_leaves_a_seed():
    """Longer passages hold one of 13 to 25 words with at most the same share replaced."""
    for size in range(MIN_WORDS, 2 * MIN_WORDS):
        seeds = [sum(1 << at + i for i, used in enumerate(mask) if used == "1")
                 for mask in MASKS for at in range(size - len(mask) + 1)]
        for replaced in itertools.combinations(range(size), size // 5):
            gone = sum(1 << i for i in replaced)
            assert any(not seed & gone for seed in seeds), (size, replaced)


def test_longest_overlap_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 30)) < 0.7
        a, b = longest_overlap(equal, 0.8)
        longest = max([j - i for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
                       if equal[i:j].sum() * 1000 >= 800 * (j - i)], default=0)
        assert b - a == longest


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contaminated(docs.limit(0), bench).count() == 0
    assert contaminated(docs, bench.limit(0)).count() == 0


def test_item_of_book_length(spark):
    """A made-up test text of 100,000 words, twice in the table, and documents that quote it."""
    rng = random.Random(6)
    book = [f"w{rng.randrange(30_000)}" for _ in range(100_000)]
    quotes = {1: (50_000, 40), 2: (0, 13), 3: (99_980, 20), 4: (10, 8)}
    rows = [(d, " ".join(["before"] * d + book[at:at + n] + ["after"])) for d, (at, n) in quotes.items()]
    rows.append((5, " ".join(book)))
    items = [(1, " ".join(book)), (2, " ".join(book)), (3, " ".join(book[50_000:50_015]))]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    lengths = {1: 40, 2: 13, 3: 20, 5: 100_000}
    equal = {(r.doc_id, r.item_id): r.n_equal for r in found.collect()}
    assert equal == {(d, i): n for d, n in lengths.items() for i in (1, 2)} | {(1, 3): 15, (5, 3): 15}
