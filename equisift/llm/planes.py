"""Compact binary cells for the rows of integers that tasks send each other.

A row is laid out in planes: the lowest byte of every value, then the next, as far as its largest
value needs. Bytes of one plane resemble each other, so an entropy coder shrinks them, which the
shuffle's own compression cannot do. A cell is the number of planes, the number of values, and the
compressed planes. Nothing is lost.
"""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from equisift.llm.arrays import lengths_to_offsets, unpack

_HEADER_FORMAT = "<BI"


def compress(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One cell per row of integers, none of them negative."""
    codec, cells = pa.Codec("zstd", 1), []
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    digits = little_endian.view(np.uint8).reshape(-1, values.itemsize)
    for start, end in pairwise(bounds):
        n_planes = (int(values[start:end].max(initial=0)).bit_length() + 7) // 8
        planes = np.ascontiguousarray(digits[start:end, :n_planes].T).ravel()
        header = struct.pack(_HEADER_FORMAT, n_planes, end - start)
        cells.append(header + codec.compress(planes, asbytes=True))
    return pa.array(cells, pa.binary())


def decompress(
    cells: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that `compress` was given."""
    codec, (data, offsets) = pa.Codec("zstd"), unpack(cells)
    shapes = [
        struct.unpack_from(_HEADER_FORMAT, data, offset) for offset in offsets[:-1]
    ]
    bounds = lengths_to_offsets([n_values for _, n_values in shapes])
    values = np.zeros(bounds[-1], np.dtype(dtype).newbyteorder("<"))
    digits = values.view(np.uint8).reshape(-1, values.itemsize)
    for row, (n_planes, n_values) in enumerate(shapes):
        body = data[offsets[row] + struct.calcsize(_HEADER_FORMAT) : offsets[row + 1]]
        planes = np.frombuffer(codec.decompress(body, n_planes * n_values), np.uint8)
        for place, plane in enumerate(planes.reshape(n_planes, n_values)):
            digits[bounds[row] : bounds[row + 1], place] = plane
    return values, bounds


def compress_sorted(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like `compress`, for ascending rows of unsigned 64-bit values. Only the gaps are stored."""
    gaps = np.diff(values, prepend=np.uint64(0))
    firsts = bounds[:-1][np.diff(bounds) > 0]
    gaps[firsts] = values[firsts]
    return compress(gaps, bounds)


def decompress_sorted(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that `compress_sorted` was given."""
    values, bounds = decompress(cells, np.uint64)
    for start, end in pairwise(bounds):
        np.cumsum(values[start:end], out=values[start:end])
    return values, bounds
