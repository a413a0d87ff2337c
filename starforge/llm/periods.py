"""Stretches of a text that repeat themselves, such as looping model output.

A block of words that lies in a periodic stretch occurs again one period
later. Blocks of every power of two in length therefore ask an index over the
suffixes of their text for their next occurrence nearby; the distance is a
candidate for the period, and the stretch is extended to both sides as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mixed, text_slices, words_of

# A stretch counts from this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_U64 = np.uint64


class SuffixOrder:
    """Suffixes of a sequence in order, and where those with an equal beginning start in that order.

    ``ranks[k][i]`` is the first place in ``order`` of a suffix that shares its first ``2**k``
    symbols with suffix ``i``, so equal ranks mean equal blocks.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.ranks = [np.full(n + 1, -1, np.int32)]
        self.ranks[0][self.order] = _first_equal(symbols[self.order], np.arange(n))
        length = 1
        while True:
            rank = self.ranks[-1]
            places = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[self.order]] > 1)
            if not len(places):
                return
            unsorted = self.order[places]
            key = rank[unsorted].astype(np.int64) * (n + 1) + rank[np.minimum(unsorted + length, n)] + 1
            by_key = np.argsort(key, kind="stable")
            self.order[places] = unsorted[by_key]
            finer = rank.copy()
            finer[unsorted[by_key]] = _first_equal(key[by_key], places)
            self.ranks.append(finer)
            length *= 2

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols are equal from places ``a`` and ``b > a`` on, or before them."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            at, other = (a + total, b + total) if forward else (a - total - (1 << k), b - total - (1 << k))
            equal = self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(other, 0)]
            total += (equal & (at >= 0)).astype(np.int64) << k
        return total


def _first_equal(ordered: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place of the first of each group of equal neighbours."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return places[np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))]


class WaveletTree:
    """Values by place, split bit by bit, so that ranges of places can be searched by value."""

    def __init__(self, values: np.ndarray) -> None:
        self.zeros: list[np.ndarray] = []
        self.bits = int(len(values)).bit_length()
        for bit in range(self.bits - 1, -1, -1):
            is_zero = values >> bit & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def successor(self, begin: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least value above ``value`` at the places from ``begin`` to ``end``, or -1."""
        smaller, left, right = np.zeros(len(begin), np.int64), begin, end
        for level, zeros in enumerate(self.zeros):
            one = (value + 1) >> (self.bits - 1 - level) & 1 == 1
            a, b = zeros[left], zeros[right]
            smaller += np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        found, nth, left, right = np.zeros(len(begin), np.int64), smaller.copy(), begin, end
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[left], zeros[right]
            one = nth >= b - a
            nth -= np.where(one, b - a, 0)
            found += one.astype(np.int64) << (self.bits - 1 - level)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return np.where(smaller < end - begin, found, -1)


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period.

    A run of period q holds a block of b words, q <= b < 2q or b = 2, that begins at a multiple
    of b/2 and occurs again q words later, as the run has four periods. The block cannot occur
    earlier, because the run would then have a smaller period.
    """
    n = len(symbols)
    found = [np.zeros((3, 0), np.int64)]
    if n >= LEAST_WORDS:
        suffixes = SuffixOrder(symbols)
        tree = WaveletTree(suffixes.order)
        for k in range(1, len(suffixes.ranks)):
            size, rank = 1 << k, suffixes.ranks[k]
            at = np.arange(0, n, size // 2)
            equal = np.bincount(rank[:n], minlength=n)[rank[at]]
            at, equal = at[equal > 1], equal[equal > 1]
            begin = rank[at].astype(np.int64)
            period = tree.successor(begin, begin + equal, at) - at
            near = (period > (size // 2 if k > 1 else 0)) & (period <= size)
            at, period = at[near], period[near]
            # Neighbouring blocks with one period lie in one run.
            fresh = np.ones(len(at), bool)
            fresh[1:] = (at[1:] - at[:-1] > size // 2) | (period[1:] != period[:-1])
            at, period = at[fresh], period[fresh]
            before = suffixes.common(at, at + period, False)
            found.append(np.stack([at - before, before + period + suffixes.common(at, at + period, True), period]))
    start, length, period = np.concatenate(found, axis=1)
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, period, length = np.unique(np.stack([start, period, length])[:, long], axis=1)
    return start, length, period


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All periodic runs of every text, and the text with each run cut down to one period.

    Reads ``doc_id`` and ``text``; words are what ASCII white space separates. A run is a stretch in which
    words one period apart are equal, which no neighbouring word extends, with at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods; its period is the smallest possible. Returns ``doc_id``,
    ``runs`` (``start`` in words, ``length``, ``period``, by start and period) and ``text``, the kept words
    joined by one space. A null or empty text has no runs and gives an empty
    text; repeated rows are each returned.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _collapsed, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string")


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in text_slices(batch["text"]):
            words = words_of(batch["text"], begin, end)
            text = words.text_of()
            # Words of different texts count as different, so no run crosses from one to the next.
            start, length, period = runs_of(mixed(words.hashes() + text.astype(_U64) * _U64(0x9E3779B97F4A7C15)))
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            owner = text[start]
            fields = [pa.array(c) for c in (start - words.first[owner], length, period)]
            offsets = np.searchsorted(owner, np.arange(end - begin + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(begin, end - begin),
                pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                pa.array([_joined(words, kept, i) for i in range(end - begin)], pa.string())], ["doc_id", "runs", "text"])


def _joined(words, kept: np.ndarray, text: int) -> bytes:
    first, last = words.first[text], words.first[text + 1]
    if first == last:
        return b""
    found = words.data[words.starts[first]:words.ends[last - 1]].tobytes().split()
    return b" ".join(found if kept[first:last].all() else compress(found, kept[first:last].tolist()))


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: the longest run, and hashes of all runs and of the kept text.

    Of equally long runs the first counts, then the one with the smaller period; without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
