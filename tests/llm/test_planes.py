"""Tests for lossless round trips and compressed size of integer rows."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from equisift.llm import planes
from equisift.llm.arrays import lengths_to_offsets


def int_rows_strategy(max_value):
    return st.lists(st.lists(st.integers(0, max_value), max_size=20), max_size=6)


def flatten_rows(rows, dtype):
    return np.array([*chain(*rows)], dtype), lengths_to_offsets(
        [len(row) for row in rows]
    )


def assert_arrays_equal(actual, expected):
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@settings(deadline=None)
@given(st.data(), st.sampled_from([np.int32, np.int64, np.uint64]))
def test_arbitrary_rows_round_trip(data, dtype):
    rows = flatten_rows(data.draw(int_rows_strategy(np.iinfo(dtype).max)), dtype)
    assert_arrays_equal(planes.decompress(planes.compress(*rows), dtype), rows)


@settings(deadline=None)
@given(int_rows_strategy(2**64 - 1))
def test_sorted_rows_round_trip_when_compressed_rows_are_reordered(rows):
    rows = [sorted(row) for row in rows]
    compressed = planes.compress_sorted(*flatten_rows(rows, np.uint64))
    rotated = pa.chunked_array([compressed[1:], compressed[:1]])
    assert_arrays_equal(
        planes.decompress_sorted(rotated), flatten_rows(rows[1:] + rows[:1], np.uint64)
    )


def test_fingerprint_and_count_compress_to_under_six_and_a_half_bytes():
    rng, n = np.random.default_rng(0), 600_000
    fingerprints = np.sort(rng.integers(0, 2**64, n, np.uint64))
    offsets = np.arange(0, n + 1, 5_000)
    compressed_counts = planes.compress(rng.zipf(3, n), offsets)
    assert (
        planes.compress_sorted(fingerprints, offsets).nbytes + compressed_counts.nbytes
        < 6.5 * n
    )
