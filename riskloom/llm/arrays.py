"""NumPy helpers for ragged data stored as flat arrays with row offsets."""

from __future__ import annotations

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array, given the row ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast 64-bit hash mix, suitable for deterministic pseudo-random ordering."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_MULTIPLIER
    return mixed


def minimizers(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size``.

    Selection depends only on the window's contents, so identical windows select the same offset
    and adjacent windows usually agree: about ``2 / (window_size + 1)`` of positions are selected.
    See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).
    """
    window_minima = mix64(values) & ~_LOW_32_BITS_MASK | np.arange(
        len(values), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        span += step
    return (window_minima & _LOW_32_BITS_MASK).view(np.int64)
