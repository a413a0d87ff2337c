"""Packing: every id lies in one piece, windows are full, sequences need no padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starforge.llm.packing import END_ID, TOKENIZER, WINDOW, Packer, Piece, pack
from starforge.llm.tokens import WordIds, read_tokenizer

ODD_WORDS = ["a<|endoftext|>b", "<|EndOfText|>,", "don't, I'M we'll'", "x é é. ÉÉ, ẞ ﬁ \x85a\x1cb", "12345.6!! a1,b2.", "The THE the,",
             "", "\n\t ", "日本語 テスト。", "Σας ΣΑΣ, $$$ word%%% ...,"]


def test_word_ids_equal_the_tokenizer():
    definition = read_tokenizer(TOKENIZER)
    plain, words = Tokenizer.from_str(definition), WordIds(definition)
    for text in [*ODD_WORDS, " ".join(ODD_WORDS)]:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_only_so_many_words_are_remembered_and_frequent_ones_stay():
    words, looked_up = WordIds(read_tokenizer(TOKENIZER)), []
    find = words._find
    words._find = lambda word: looked_up.append(word) or find(word)
    for start in range(0, 600_000, 1000):  # numbers that never repeat, made up for the test
        words.of_text("common " + " ".join(map(str, range(start, start + 1000))))
    assert len(words) + len(words.older) < 500_000
    assert looked_up.count(b"common") == 1


def test_a_smaller_memory_for_words_gives_the_same_ids():
    definition = read_tokenizer(TOKENIZER)
    few, many = WordIds(definition, 100), WordIds(definition)
    for start in range(0, 5000, 50):  # numbers made up for the test
        text = "common " + " ".join(map(str, range(start, start + 50)))
        assert few.of_text(text) == many.of_text(text)
    assert len(few) + len(few.older) < 500 < len(many)


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta,", "Gamma.", "délta"], k=rng.choice([1, 30, 900, 5000])))
             for _ in range(60)]
    texts += [None, "", texts[0], *ODD_WORDS]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    definition = read_tokenizer(TOKENIZER)
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3), definition).collect()
    plain = Tokenizer.from_str(definition)
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(of_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts]).tolist()
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] <= WINDOW and ends[-1].bit_count() == 1


def test_level_has_least_sum_of_squares():
    rng, packer = random.Random(5), Packer(window=32, most_open=1000)
    for i in range(400):
        size = rng.randint(1, 31)
        counts = packer.levels.copy()
        sums = {}
        for level in range(32 - size + 1):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 32
                sums[level] = int((after ** 2).sum())
        assert sums[packer._level_for(size)] == min(sums.values())
        list(packer.add(Piece(i, 0, bytes(4 * size), size)))


def test_open_windows_stay_bounded():
    packer = Packer(window=2048, most_open=8)
    full = [w for i in range(100) for w in packer.add(Piece(i, 0, bytes(4 * 1100), 1100))]
    assert packer.levels.sum() <= 8
    assert all(sum(map(len, w)) == 2048 for w in full)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(TOKENIZER)).count() == 0
