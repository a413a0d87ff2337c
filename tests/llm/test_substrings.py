"""Passage removal against a brute-force count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starforge.llm.automaton import SuffixAutomaton
from starforge.llm.substrings import without_repeats

WINDOW = 12


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        result.append((len(words), len(gone), " ".join(kept)))
    return result


def made_up_texts() -> list[str | None]:
    rng = random.Random(23)
    vocabulary = [f"w{i}" for i in range(60)]
    passages = [rng.choices(vocabulary, k=n) for n in (11, 12, 13, 25, 40)]
    texts = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 20, 60]))
        for _ in range(rng.choice([0, 1, 2])):
            at, passage = rng.randrange(len(words) + 1), rng.choice(passages)
            cut = rng.randrange(3)
            words[at:at] = passage[cut:]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return [*texts, texts[4], texts[4], "", None, " ", "same " * 30, "a b " * 40, "É x é " * 9, "one"]


@pytest.mark.parametrize("common_anchor", [1000, 3])
def test_removal_equals_brute_force(spark, common_anchor):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(5)
    found = without_repeats(frame, WINDOW, common_anchor).collect()
    expected = plain_removal(texts, WINDOW)
    assert sum(n > 0 for _, n, _ in expected) > 40
    assert {r.shard: (r.n_words, r.n_removed, r.text) for r in found} == dict(enumerate(expected))
    assert all(r.doc_id == (r.shard if r.shard % 9 else None) for r in found)


def test_automaton_counts_places():
    rng = random.Random(1)
    for _ in range(60):
        strings = [("".join(rng.choices("ab", k=rng.randint(1, 9))), rng.randint(1, 2)) for _ in range(4)]
        automaton = SuffixAutomaton(strings)
        for places in (1, 2, 3):
            for text, _ in strings:
                expected = []
                for end in range(1, len(text) + 1):
                    lengths = [n for n in range(end + 1) if n == 0 or sum(
                        count * sum(s.startswith(text[end - n:end], i) for i in range(len(s)))
                        for s, count in strings) >= places]
                    expected.append(max(lengths))
                assert list(automaton.matching_statistics(text, places)) == expected


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
