"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np

_U64 = np.uint64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of integer coordinates below ``2**bits`` on the curve through all cells.

    Cells that follow one another on the curve are neighbours. Columns times
    ``bits`` may not exceed 63.
    """
    axes = list(cells.T.astype(_U64))
    for level in range(bits - 1, 0, -1):
        high, below = _U64(1 << level), _U64((1 << level) - 1)
        for i, axis in enumerate(axes):
            turned = (axis & high) != 0
            swapped = np.where(turned, _U64(0), (axes[0] ^ axis) & below)
            axes[i] = axis ^ swapped
            axes[0] = axes[0] ^ np.where(turned, below, swapped) if i else axis ^ np.where(turned, below, _U64(0))
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    parity = np.zeros(len(cells), _U64)
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((axes[-1] & _U64(1 << level)) != 0, _U64((1 << level) - 1), _U64(0))
    keys = np.zeros(len(cells), _U64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << _U64(1) | ((axis ^ parity) >> _U64(level)) & _U64(1)
    return keys.view(np.int64)
