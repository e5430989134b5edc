"""Vectorized CRC-32 for batches of short byte strings within a Spark task."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from equisift.llm.arrays import run_starts, unpack

# The reflected CRC-32 polynomial used by zlib and Spark's `crc32`.
_POLYNOMIAL = 0xEDB88320

# Longer strings fall back to zlib: they are too rare to vectorize, and each byte costs an iteration.
_MAX_COLUMNS = 128


def _build_lookup_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    return table


_LOOKUP_TABLE = _build_lookup_table()


def crc32(values: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 checksum of each value.

    Values of equal length are stacked as the rows of a byte matrix. Their checksums are updated
    together, one column at a time, and then scattered back to the original positions.
    """
    data, offsets = unpack(values)
    widths = np.minimum(np.diff(offsets), _MAX_COLUMNS + 1).astype(np.uint8)
    sorted_indices = np.argsort(widths, kind="stable")
    checksums = np.empty(len(values), np.uint32)
    for start, end in pairwise([*run_starts(widths[sorted_indices]), len(values)]):
        rows = sorted_indices[start:end]
        if (width := int(widths[rows[0]])) <= _MAX_COLUMNS:
            checksums[rows] = _crc32_rows(
                sliding_window_view(data, width)[offsets[rows]]
            )
        else:
            checksums[rows] = [
                zlib.crc32(data[offsets[row] : offsets[row + 1]]) for row in rows
            ]
    return checksums


def _crc32_rows(matrix: np.ndarray) -> np.ndarray:
    states = np.full(len(matrix), 0xFFFFFFFF, np.uint32)
    for column in matrix.T:
        states = _LOOKUP_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return ~states
