"""Words of many texts at once, as numpy arrays over an Arrow buffer.

A word is a run of bytes other than ASCII white space. Words and runs of words
get 64-bit hashes from prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20260301)).integers(1, 1 << 63, 256, dtype=_U64)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.ones(1, _U64), np.ones(1, _U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = np.full((2, size), [[self.base], [_inverse(self.base)]], _U64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_IN_WORD, _IN_RUN = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


@dataclass
class Words:
    """Words of a slice of texts; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        up, down = _IN_WORD.get(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, _U64)
        np.cumsum(_BYTE_CODES[self.data] * up[:-1], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    up, down = _IN_RUN.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, _U64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * down[:n])


def inside_text(first: np.ndarray, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each word stays in one text."""
    n = int(first[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + length <= ends


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into ranges of rows of about ``limit`` bytes, at least one row each."""
    offsets = _offsets(texts)
    begin, n = 0, len(texts)
    while begin < n:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(n, max(end, begin + 1))
        yield begin, end
        begin = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    found = np.frombuffer(texts.buffers()[1], kind) if texts.buffers()[1] else np.zeros(1, kind)
    return found[texts.offset:texts.offset + len(texts) + 1]


def _bytes(texts: pa.Array, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the rows from ``begin`` to ``end`` and where each row begins in them."""
    offsets = _offsets(texts)[begin:end + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def plain_bytes(texts: pa.Array, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Like the bytes of the rows, with A-Z as a-z and ASCII punctuation as spaces."""
    data, offsets = _bytes(texts, begin, end)
    return _PLAIN[data], offsets


def words_of(texts: pa.Array, begin: int, end: int, plain: bool = False) -> Words:
    """Words of the rows from ``begin`` to ``end``; a null text has none.

    With ``plain``, A-Z count as a-z and ASCII punctuation as white space.
    """
    data, offsets = (plain_bytes if plain else _bytes)(texts, begin, end)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
