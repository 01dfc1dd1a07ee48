"""Places along a Hilbert curve, for ordering vectors so that near ones stand together."""

from __future__ import annotations

import numpy as np


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the curve of each row of ``cells``, one grid point per row.

    Coordinates are below ``2**bits``; rows may have at most ``63 // bits``.
    Going from coarse to fine, a set bit mirrors the finer part of the first
    coordinate and a clear one swaps it with the coordinate at hand; the Gray
    code of the resulting bits, read plane by plane, is the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        finer = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(mirrored, finer, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(1, bits)):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    places = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            places = places << 1 | (axis >> bit & 1)
    return places
