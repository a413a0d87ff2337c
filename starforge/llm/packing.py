"""Packing of documents into token windows of equal length.

Documents are placed one by one. A level array counts the partially filled
windows of every fill level, and a document goes to the level that leaves the
smallest sum of squared counts, which keeps many different gaps on offer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.llm.tokens import CACHED_WORDS, read_tokenizer, word_ids

WINDOW = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
OPEN_WINDOWS = 512
ID_BYTES = 4
# Where packing has the workers' memory to itself, they remember more words; the default number doubles its time on large corpora.
MANY_WORDS = 500_000

PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens))


@dataclass
class Packer:
    """Sum-of-squares packer that returns windows, as lists of pieces, once they are full."""

    window: int = WINDOW
    most_open: int = OPEN_WINDOWS
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.window + 1, np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        if len(piece):
            yield from self._put(self._level_for(len(piece)), piece)
        while self.levels.sum() > self.most_open:
            yield from self._pour()

    def close(self) -> Iterator[list[Piece]]:
        """Empty the packer: gaps are filled by cutting, the last window at powers of two."""
        while self.levels.sum() > 1:
            yield from self._pour()
        rest = [p for windows in self.open.values() for w in windows for p in w]
        self.open.clear()
        self.levels[:] = 0
        while left := sum(map(len, rest)):
            room, part = 1 << (left.bit_length() - 1), []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, after = piece.cut(room)
                    rest.insert(0, after)
                part.append(piece)
                room -= len(piece)
            yield part

    def _level_for(self, size: int) -> int:
        """The level, 0 for a new window, with the least sum of squares; the fullest on a tie."""
        before, after = self.levels[:self.window - size + 1], self.levels[size:]
        change = np.where(before > 0, (2 * after + 1) - (2 * before - 1), np.iinfo(np.int64).max)
        change[-1] -= before[-1] > 0  # a full window leaves the levels
        change[0] = 2 * after[0] + 1
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _put(self, level: int, piece: Piece) -> Iterator[list[Piece]]:
        content = self._take(level) if level else []
        content.append(piece)
        filled = level + len(piece)
        if filled == self.window:
            yield content
        else:
            self.open[filled].append(content)
            self.levels[filled] += 1

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _pour(self) -> Iterator[list[Piece]]:
        """Cut up the emptiest window to fill the gaps of the fullest ones."""
        for piece in self._take(int(np.flatnonzero(self.levels)[0])):
            while len(piece):
                used = np.flatnonzero(self.levels)
                level = int(used[-1]) if len(used) else 0
                part, piece = piece.cut(min(len(piece), self.window - level))
                yield from self._put(level, part)


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
         cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenize whole documents and pack them into windows of ``window`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns; ``tokenizer`` is
    the definition that ``read_tokenizer`` returns. ``end_id`` closes each
    document; a null or empty text is that id alone, and repeated rows are
    packed as often as they occur. Documents are cut where a window ends. Workers remember the ids of one to two
    times ``cached_words`` words; fewer take less memory and more time.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Windows are full, except that
    each task cuts its last one at powers of two, so no sequence needs padding.

    Every input partition is packed on its own, with no shuffle. Sequence ids
    hold the partition's number, so a task that is run again gives the same rows.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, packer = word_ids(tokenizer, cached_words), Packer(window)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[list[Piece]] = []
        id_type = pa.int64()

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for content in waiting:
                offset = 0
                for p in content:
                    for column, value in zip(columns, (p.doc_id, p.start, len(p), p.ids, p.doc_tokens, sequence, offset)):
                        column.append(value)
                    offset += len(p)
                sequence += 1
            waiting.clear()
            kinds = [id_type, *PIECES.types]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["doc_id", *PIECES.names])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = ids.of_text(text.as_py() or "") + end
                waiting.extend(packer.add(Piece(doc_id.as_py(), 0, found, len(found) // ID_BYTES)))
                if len(waiting) >= 1000:
                    yield rows()
        waiting.extend(packer.close())
        yield rows()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        packed, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(documents: DataFrame, tokenizer: str, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pieces of packed documents with a checksum in place of their ids."""
    return pack(documents, tokenizer, cached_words=cached_words).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the whole documents table with the tokenizer in ``TOKENIZER_DIR``."""
    return packed_pieces(read_table(spark, source_dir, "documents"), read_tokenizer(TOKENIZER), MANY_WORDS)
