"""SimHash near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from starforge.llm import hamming
from starforge.llm.simhash import keep_first, near_duplicates


def plain_fingerprint(text: str | None, k: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    root[i], changed = root[j], True
    return root


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([4, 60, 200]))) for _ in range(40)]
    copies = []
    for text in texts[:20]:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            copies.append(" ".join(words))
    return [*texts, *copies, texts[0], texts[0].upper(), "", None, " \n", "one", "one two", "é x a b c",
            "the same words " * 5000]


def test_components_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    expected = plain_components(prints, 2)
    assert len(set(expected.values())) < len(texts) - 10
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}


@pytest.mark.parametrize("limit", [50_000, 3])
def test_links_connect_all_near_values(spark, limit):
    """A low node limit splits the block nodes; the components stay the same."""
    rng = random.Random(limit)
    values = {0, 1, 3, 7, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(25)}
    values |= {rng.getrandbits(40) for _ in range(100)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    links = [(r.a, r.b) for r in hamming.near_links(frame, 2, limit).collect()]
    unsigned = {s: v for v, s in signed.items()}
    assert all((unsigned[a] ^ unsigned[b]).bit_count() <= 64 for a, b in links)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        x, y = sorted((top(unsigned[a]), top(unsigned[b])))
        root[y] = x
    assert {v: top(v) for v in values} == plain_components({v: v for v in values}, 2)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A B C D", "y"), (2, "something else entirely here", None), (None, "a b c d", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.source) for r in kept.collect()) == [(1, "y"), (2, None)]


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "words without an id"), (None, "words without an id")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d", "words without an id"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
