"""Test passages that leaked into training documents, found by spaced seeds.

A seed mask looks at some of the words in a short stretch and ignores the
others, so a passage whose words were partly replaced still shares seeds with
the original. Seeds only nominate places; each is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, rows_with, stored
from starforge.llm.words import Words, mixed, text_slices, words_of

# Words that each mask compares (1) and ignores (0). Any 13 words or more of which
# at most a fifth is replaced keep a seed of at least one of these masks.
MASKS = ("111011001", "110001111", "1111010001", "10000110111")
MIN_WORDS = 13
SIMILARITY = 0.8
FILTER_BITS = 24

_U64 = np.uint64
_SCALE = 1000


def seeds(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the words at which a seed begins and the seeds' hashes."""
    text = words.text_of()
    for number, mask in enumerate(MASKS, 1):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number, _U64)
        for i, used in enumerate(mask):
            if used == "1":
                total = total * _U64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        at = np.flatnonzero(text[:n] == text[len(mask) - 1:])
        yield at, mixed(total[at])


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch whose share of true values is high enough."""
    sums = np.concatenate([[0], np.cumsum(equal * _SCALE - round(similarity * _SCALE))])
    begins = np.searchsorted(-np.minimum.accumulate(sums), -sums, side="left")
    end = int(np.argmax(np.arange(len(sums)) - begins))
    return int(begins[end]), end


def contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                 similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a passage of ``benchmark``, one row per document and test item.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the benchmark; case and ASCII punctuation do not count. A leak is an
    aligned stretch of at least ``min_words`` words of which the share
    ``similarity`` is equal. Returns ``doc_id``, ``item_id``, ``start_word``
    in the document, ``n_words`` and ``n_equal`` of the longest stretch. Null
    texts hold nothing; repeated documents and items with equal texts are each
    reported. Items shorter than ``min_words`` are too short to prove a leak.

    A bitmap of fixed size, whatever the number of test items, drops nearly
    all seeds of the documents before they are joined. Only texts with a common
    seed are then read again, each with the stretch of the item that lies beside it.
    """
    named = benchmark.where("text IS NOT NULL").select("item_id", F.md5("text").alias("item"), "text")
    items = named.groupBy("item").agg(F.first("text").alias("text"))
    tested = stored(items.mapInArrow(_item_seeds, "item string, seed long, item_at int"))
    item_words = stored(items.mapInArrow(_item_words, "item string, words binary"))
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(tested))

    keyed = documents.select("doc_id", "text", F.md5("text").alias("key")).where("text IS NOT NULL")
    hits = keyed.select("key", "text").mapInArrow(
        lambda batches: _document_seeds(batches, bitmap.value), "key string, size int, seed long, at int")
    shifts = hits.join(tested, "seed").groupBy("key", "size", "item").agg(
        F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    begin = F.greatest(F.lit(0), -F.array_max("shifts"))
    length = F.col("size") - F.array_min("shifts") - begin
    beside = F.substring(F.col("words"), 8 * begin + 1, 8 * length)
    places = stored(shifts.join(item_words, "item").select(
        "key", F.struct("item", begin.alias("begin"), beside.alias("words"), "shifts").alias("place"))
        .groupBy("key").agg(F.collect_list("place").alias("places")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = rows_with(keyed, "key", places).select("doc_id", "text", "places").mapInArrow(
        lambda batches: _compared(batches, min_words, similarity),
        f"doc_id {id_type}, item string, start_word long, n_words long, n_equal long")
    return found.join(named.select("item", "item_id"), "item").select("doc_id", "item_id", "start_word", "n_words", "n_equal")


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            words = words_of(batch["text"], i, i + 1, plain=True)
            for at, seed in seeds(words, words.hashes()):
                yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(np.full(len(at), i))), pa.array(seed.view(np.int64)),
                                                  pa.array(at.astype(np.int32))], ["item", "seed", "item_at"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [words_of(batch["text"], i, i + 1, plain=True).hashes().tobytes() for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch["item"], pa.array(words, pa.binary())], ["item", "words"])


def _bitmap(tested: DataFrame) -> np.ndarray:
    """Which values the first ``FILTER_BITS`` bits of the test seeds take."""
    bucket = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    rows = tested.select(bucket.alias("bucket")).groupBy(F.shiftright("bucket", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket % 64 AS int)))").alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in rows.toLocalIterator():
        bitmap[row["at"]] = row["bits"]
    return bitmap.view(_U64)


def _document_seeds(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in text_slices(batch["text"]):
            words = words_of(batch["text"], begin, end, plain=True)
            text = words.text_of()
            for at, seed in seeds(words, words.hashes()):
                bucket = seed >> _U64(64 - FILTER_BITS)
                found = (bitmap[bucket >> _U64(6)] >> (bucket & _U64(63))) & _U64(1) == 1
                at, seed = at[found], seed[found]
                owner = text[at]
                yield pa.RecordBatch.from_arrays([
                    batch["key"].take(pa.array(begin + owner)), pa.array(np.diff(words.first)[owner].astype(np.int32)),
                    pa.array(seed.view(np.int64)), pa.array((at - words.first[owner]).astype(np.int32))], ["key", "size", "seed", "at"])


def _compared(batches: Iterator[pa.RecordBatch], min_words: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, places in enumerate(batch["places"]):
            hashes = words_of(batch["text"], i, i + 1, plain=True).hashes()
            for place in places.as_py():
                item, best = np.frombuffer(place["words"], _U64), (0, 0, 0)
                for shift in place["shifts"]:
                    shift += place["begin"]
                    begin, end = max(0, shift), min(len(hashes), shift + len(item))
                    equal = hashes[begin:end] == item[begin - shift:end - shift]
                    a, b = longest_overlap(equal, similarity)
                    best = max(best, (b - a, int(equal[a:b].sum()), -(begin + a)))
                if best[0] >= min_words:
                    rows.append((i, place["item"], -best[2], *best[:2]))
        which, *columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(which, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, [pa.string(), *[pa.int64()] * 3]))],
            ["doc_id", "item", "start_word", "n_words", "n_equal"])


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test passage, judged by their text, whatever their id."""
    leaks = stored(contaminated(documents.select(F.md5("text").alias("doc_id"), "text"), benchmark)
                   .select(F.col("doc_id").alias("_text")).distinct())
    return documents.join(leaks, F.md5("text") == F.col("_text"), "left_anti")


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaks of the benchmark table into the whole documents table."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
