"""Vectors compressed to short codes, one small codebook for each part of a vector.

Vectors are cut into equal parts, and each part is written as the number of the
nearest entry in its codebook. The entry is found by intersecting bit masks:
for every coordinate, the entries sorted by it carry the mask of all entries up
to each place, so the entries within a radius in that coordinate are two masks
apart. The entries left in all coordinates are the only ones to be measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Scaled components stop here, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 28
BLOCK_ROWS = 8192

_U64 = np.uint64


class Codebook:
    """The entries for one part of the vectors, at most 64, ready for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        bits = _U64(1) << order.T.astype(_U64)
        self.masks = np.concatenate([np.zeros((len(bits), 1), _U64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.radius = max(1, int(np.sqrt(np.median(gaps))) // 2)

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that differ by at most ``radius`` in every coordinate."""
        found = np.full(len(points), ~_U64(0))
        for values, places, masks in zip(points.T, self.sorted, self.masks):
            found &= masks[np.searchsorted(places, values + radius, "right")] ^ masks[np.searchsorted(places, values - radius, "left")]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each point, ties to the lower one, and its squared distance.

        An entry at a distance within the radius is nearer than all that the masks left out.
        Points without such an entry ask again, with the distance of the best one found or twice the radius.
        """
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            candidates = self.within(points[left], radius)
            for number, entry in enumerate(self.entries):
                at = np.flatnonzero(candidates >> _U64(number) & _U64(1))
                rows = left[at]
                distance = ((points[rows] - entry) ** 2).sum(1)
                nearer = (distance < least[rows]) | (distance == least[rows]) & (number < best[rows])
                best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
            reached = np.ceil(np.sqrt(np.minimum(least[left], 1 << 62).astype(float))).astype(np.int64) + 1
            again = least[left] > radius ** 2
            radius = np.where(candidates[again] != 0, reached[again], 2 * radius[again])
            left = left[again]
        return best, least


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled integer ``vector`` of the rows fit for coding.

    Rows are left out if their vector is null or empty, holds a null or non-finite component,
    or has another length than most (ties: the shorter).
    """
    value = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", "label", value.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    scaled = F.transform("vector", lambda x: F.floor(F.least(F.greatest(x * SCALE, F.lit(float(-LARGEST))), F.lit(float(LARGEST)))))
    return usable.where(F.size("vector") == (lengths.length if lengths else 0)).withColumn("vector", scaled)


def codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks fitted to all rows of ``whole_vectors``, as integers by part, entry and coordinate.

    They start as the vectors with the smallest ids. Each round ties every part to its nearest
    entry and moves the entry to the mean of its parts, rounded down; an entry without parts stays.
    Tasks send back only sums per entry. Fewer rows than ``entries`` give as many entries; no rows give
    none. A length that ``parts`` does not divide is filled up with zeros.
    """
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = _parts(first, parts).transpose(1, 0, 2).copy() if len(first) else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if len(first) else 0):
        sums = vectors.select("vector").mapInArrow(
            lambda batches, books=books: _sums(batches, books), "part int, entry int, at int, total long, n long") \
            .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        part, entry, at, total, n = (sums[c].to_numpy() for c in ("part", "entry", "at", "total", "n"))
        books = books.copy()
        books[part, entry, at] = total // n
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and the squared ``error`` of each of ``whole_vectors``."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(lambda batches: _codes(batches, books),
                              f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compressed(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors, with the error of each row and of each label.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``code``, ``error``,
    ``label_error`` (the errors of equal labels added up, null counting as a label) and
    ``codebooks_sha256``, which names the codebooks. Repeated rows are each
    returned; an empty table gives no rows.
    """
    usable = whole_vectors(vectors)
    books = codebooks(usable)
    rows = stored(coded(usable, books))
    labels = stored(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors by row, part and coordinate."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(begin, BLOCK_ROWS)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    search = [Codebook(entries) for entries in books]
    totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
    for block in _blocks(batches):
        points = _parts(block["vector"], len(books))
        for part, book in enumerate(search):
            best, _ = book.nearest(points[:, part])
            np.add.at(totals[part], best, points[:, part])
            counts[part] += np.bincount(best, minlength=books.shape[1])[:, None]
    places = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(p.astype(np.int32)) for p in places), pa.array(totals[places]), pa.array(counts[places])],
        ["part", "entry", "at", "total", "n"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    search = [Codebook(entries) for entries in books] if books.size else []
    for block in _blocks(batches):
        points = _parts(block["vector"], len(books))
        codes, error = np.zeros((len(block), len(books)), np.uint8), np.zeros(len(block), np.int64)
        for part, book in enumerate(search):
            best, distance = book.nearest(points[:, part])
            codes[:, part] = best
            error += distance
        yield pa.RecordBatch.from_arrays(
            [block["vec_id"], block["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
            ["vec_id", "label", "code", "error"])


def run_vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the whole embeddings table."""
    return compressed(read_table(spark, source_dir, "embeddings"))
