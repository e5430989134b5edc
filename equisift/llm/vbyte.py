"""Byte-aligned variable-length integer encoding with separate control bytes.

Implements the Stream VByte layout of Lemire, Kurz and Rupp (2018). An unsigned 32-bit value takes
one to four little-endian data bytes. Each control byte stores the byte length minus one of four
values, starting from its lowest two bits. Every row starts a new control byte, so rows can be
moved, concatenated and decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from equisift.llm.arrays import lengths_to_offsets, pack, concat_ranges

_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)

# Lookup tables by control byte: the group's total data size, and each value's offset and bit mask.
_GROUP_BYTES = _LENGTHS.sum(axis=1, dtype=np.uint8)
_OFFSETS = np.cumsum(_LENGTHS, axis=1, dtype=np.uint8) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype("<u4")

# Lookup table by control byte: which of the 16 bytes of four uint32 values are stored.
_STORED_BYTE_MASKS = _MASKS.view(np.uint8) > 0


def encode(values: np.ndarray, row_offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row as control and data bytes, zero-padding it to a multiple of four values."""
    padding = -np.diff(row_offsets) % 4
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(row_offsets[1:], padding), 0
    )
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << 2 * i for i in range(4))
    data = np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    control_offsets = lengths_to_offsets((np.diff(row_offsets) + padding) // 4)
    data_offsets = lengths_to_offsets(_GROUP_BYTES.take(control))[control_offsets]
    return pack(control, control_offsets), pack(data, data_offsets)


def compute_data_size(control: np.ndarray) -> int:
    """Return the number of data bytes described by the control bytes."""
    return int(_GROUP_BYTES.take(control).sum(dtype=np.int64))


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array, where row `i` has `lengths[i]` values."""
    # Read four bytes at each value's offset, then mask out the bytes of the following values.
    buffer = np.concatenate([data, np.zeros(3, np.uint8)])
    unaligned_view = np.ndarray(len(data), "<u4", buffer, strides=(1,))
    group_starts = lengths_to_offsets(_GROUP_BYTES.take(control))[:-1]
    offsets = np.repeat(group_starts, 4) + _OFFSETS.take(control, axis=0).ravel()
    padded = unaligned_view[offsets] & _MASKS.take(control, axis=0).ravel()
    padding = -lengths % 4
    return np.delete(
        padded,
        concat_ranges(lengths_to_offsets(lengths + padding)[1:] - padding, padding),
    )
