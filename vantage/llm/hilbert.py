"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of non-negative integers below ``2 ** bits`` on the Hilbert curve through them.

    The coordinates are turned into the curve's own axes from the highest bit
    down, all points at once, and their bits are then interleaved.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        low = high - 1
        for i in range(dims):
            turned = (x[i] & high) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & high, high - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            place = place << 1 | (x[i] >> b & 1)
    return place
