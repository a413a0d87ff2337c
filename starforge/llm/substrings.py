"""Removal of long passages that occur more than once in a corpus.

Every window of words belongs to the short run of words in it with the least
hash, its anchor. Equal windows have equal anchors, so anchors deal the corpus into
shards that can be searched apart: only passages around a repeated anchor
travel, and each shard's suffix automaton tells which spans of them recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.automaton import SuffixAutomaton
from starforge.llm.tables import read_table, stored
from starforge.llm.words import inside_text, run_hashes, text_slices, words_of

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
COMMON_ANCHOR = 1000
REMEMBERED = 200_000

_PLACE = "text_key long, text_size int, begin int, end int"
_ROW = f"shard long, passage binary, text binary, places int, {_PLACE}"


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values, by the first of them."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def anchor_places(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which an anchor of some window begins, and the anchors."""
    runs, width = run_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1
    least = _sliding(np.minimum, runs, width) * inside_text(first, window)
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    at = np.flatnonzero((most == runs) & (most > 0)) if len(least) else np.zeros(0, np.int64)
    return at, runs[at]


def anchored_windows(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: their first and last window and the anchor."""
    at = np.flatnonzero(inside_text(first, window))
    anchor = _sliding(np.minimum, run_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)[at]
    if not len(at):
        return at, at, anchor
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(at) > 1)) + 1
    begins = np.concatenate([[0], new])
    return at[begins], at[np.concatenate([new - 1, [len(at) - 1]])], anchor[begins]


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS, common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Cut every passage of ``window`` words or more that also begins elsewhere.

    Words are split at ASCII white space. A word goes if any window over it
    has the same words as a window that begins at another place, in the same
    document or another; all are judged on the input. Returns the documents
    with ``text`` holding the kept words, joined by one space, and with
    ``n_words`` and ``n_removed``, which replace columns of those names. A
    null text has no words. Repeated rows repeat all their windows, and ids
    play no part, so they may be null.

    The search keeps no group in one place that grows with the corpus: an
    anchor with more than ``common_anchor`` places is dealt out by single windows,
    and each task sends a passage only once, however often it saw it.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    keyed = documents.select(F.struct(*[text.alias(c) if c == "text" else c for c in columns]).alias("document"),
                             F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("text_size"))
    same_text = ["text_key", "text_size"]
    anchors = stored(keyed.select(F.col("document.text").alias("text"), *same_text).mapInArrow(
        lambda batches: _anchors(batches, window), "text_key long, text_size int, anchor long, places long"))
    repeated = stored(anchors.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select(
        "anchor", (F.col("places") > common_anchor).alias("common")))
    wanted = anchors.join(repeated, "anchor").groupBy(*same_text).agg(
        F.collect_set(F.struct("anchor", "common")).alias("anchors"))

    passages = keyed.join(wanted, same_text).mapInArrow(lambda batches: _passages(batches, window), _ROW)
    spans = passages.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _repeated_spans(batches, window), _PLACE)
    per_text = spans.groupBy(*same_text).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    document = keyed.schema["document"].dataType.simpleString()
    return keyed.join(per_text, same_text, "left").select("document", "spans").mapInArrow(
        _cut, f"document {document}, n_words long, n_removed long").select("document.*", "n_words", "n_removed")


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in text_slices(batch["text"]):
            words = words_of(batch["text"], begin, end)
            at, anchor = anchor_places(words.hashes(), words.first, window)
            rows, places = np.unique(np.stack([words.text_of()[at], anchor.view(np.int64)], 1), axis=0, return_counts=True)
            text = pa.array(begin + rows[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"].take(text), batch["text_size"].take(text), pa.array(rows[:, 1]), pa.array(places)],
                ["text_key", "text_size", "anchor", "places"])


class _Rows:
    """Rows of passages and decided spans, sent on in batches."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def decided(self, place: tuple) -> None:
        self.rows.append((place[0], None, None, 0, *place))

    def batch(self) -> pa.RecordBatch:
        names = ["shard", "passage", "text", "places", "text_key", "text_size", "begin", "end"]
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        columns = zip(*self.rows) if self.rows else [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Passages around repeated anchors, each once per task, and the spans that the task itself saw twice."""
    seen: dict[bytes, list] = {}
    out = _Rows()

    def flush() -> None:
        for passage, (shard, text, places, place) in seen.items():
            out.rows.append((shard, passage, text, places, *place))
        seen.clear()

    for batch in batches:
        texts = batch["document"].field("text")
        for i in range(len(batch)):
            key, size = batch["text_key"][i].as_py(), batch["text_size"][i].as_py()
            wanted = batch["anchors"][i].values
            anchors = wanted.field("anchor").to_numpy()
            common = set(anchors[wanted.field("common").to_numpy(zero_copy_only=False)].tolist())
            words = words_of(texts, i, i + 1)
            first, last, anchor = anchored_windows(words.hashes(), words.first, window)
            anchor = anchor.view(np.int64)
            chosen = np.isin(anchor, anchors)
            joined = b" ".join(texts[i].as_py().encode().split())
            lengths = words.ends - words.starts + 1
            at = np.concatenate([[0], np.cumsum(lengths)]).tolist()
            here = [0, 0]  # the span of this text that is known to recur, so far
            for a, b, shard in zip(first[chosen].tolist(), last[chosen].tolist(), anchor[chosen].tolist()):
                single = shard in common
                for begin, end in [(p, p + window) for p in range(a, b + 1)] if single else [(a, b + window)]:
                    content = joined[at[begin]:at[end] - 1]
                    passage = xxhash.xxh3_128_digest(content)
                    known = seen.get(passage)
                    if known is None:
                        route = int.from_bytes(passage[:8], "little", signed=True) if single else shard
                        seen[passage] = [route, None if single else content, 1, (key, size, begin, end)]
                        continue
                    if known[2] == 1:
                        known[2] = 2
                        out.decided(known[3])
                    if begin > here[1]:
                        if here[1]:
                            out.decided((key, size, *here))
                        here = [begin, end]
                    here[1] = end
            if here[1]:
                out.decided((key, size, *here))
            if len(seen) > REMEMBERED:
                flush()
            if len(out.rows) > 20_000:
                yield out.batch()
    flush()
    yield out.batch()


def _repeated_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Pass decided spans on and search each shard's passages for spans with two places or more."""
    shard, group = None, []

    def spans(rows: list[dict]) -> Iterator[tuple]:
        places: dict[bytes, int] = {}
        texts = {}
        for row in rows:
            places[row["passage"]] = places.get(row["passage"], 0) + row["places"]
            texts[row["passage"]] = row["text"]
        searched = {p: t.split(b" ") for p, t in texts.items() if t is not None}
        alone = any(places[p] == 1 for p in searched)
        automaton = SuffixAutomaton([(t, places[p]) for p, t in searched.items()]) if alone else None
        for row in rows:
            key, size, begin, end = row["text_key"], row["text_size"], row["begin"], row["end"]
            if places[row["passage"]] > 1:
                if row["places"] == 1:
                    yield key, size, begin, end
            elif row["passage"] in searched:
                lengths = automaton.matching_statistics(searched[row["passage"]], places=2)
                for at, length in enumerate(lengths, begin + 1):
                    if length >= window:
                        yield key, size, at - length, at

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * 4
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["text_key", "text_size", "begin", "end"])

    for batch in batches:
        decided = batch.filter(pa.compute.is_null(batch["passage"]))
        yield decided.select(["text_key", "text_size", "begin", "end"])
        found: list[tuple] = []
        for row in batch.filter(pa.compute.is_valid(batch["passage"])).to_pylist():
            if row["shard"] != shard:
                found.extend(spans(group))
                shard, group = row["shard"], []
            group.append(row)
        yield batch_of(found)
    yield batch_of(list(spans(group)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document = batch["document"]
        texts, totals, removed = [], [], []
        for text, spans in zip(document.field("text"), batch["spans"]):
            words = text.as_py().encode().split()
            totals.append(len(words))
            if spans.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, spans.values.field("begin").to_numpy(), 1)
                np.add.at(gone, spans.values.field("end").to_numpy(), -1)
                words = [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        names = [f.name for f in document.type]
        yield pa.RecordBatch.from_arrays([
            pa.StructArray.from_arrays([kept if n == "text" else document.field(n) for n in names], names),
            pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["document", "n_words", "n_removed"])


def with_unique_text(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages; those with no words left go.

    ``n_chars``, if there is one, is the length of the new text.
    """
    kept = without_repeats(documents).where("n_words > n_removed")
    return kept.select(*[F.length("text").cast(documents.schema[c].dataType).alias(c) if c == "n_chars" else c
                         for c in documents.columns])


def run_substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a digest of the kept words for the whole documents table."""
    kept = without_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
