"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint sums up its word shingles: a bit is set if more than
half of the shingle hashes have it set. Documents whose fingerprints differ in
few bits are linked, and linked documents form one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.hamming import near_links
from starforge.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over A-Z lower-cased words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.add.reduce(set_bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each document as a long; a null text is empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch["text"]]
            found = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate component of every document.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row
    for each input row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits)
    and ``component_id``, the smallest id that the document reaches over links
    of at most ``max_bits`` differing bits. Documents without words have
    fingerprint zero and are linked like any other. A row without an id belongs
    to the component of its fingerprint; a component with no id at all has a
    null ``component_id``. Only distinct fingerprints are compared, so copies
    cost nothing beyond their own row.
    """
    prints = stored(fingerprints(documents, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate component: one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so repeated rows and rows without an id count like others.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")))
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, max_bits)
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    first = found.select(F.col("doc_id").alias("row"), "component_id").join(rows, "row").groupBy("component_id").agg(
        F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components over the whole documents table."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
