"""Map-side deduplication that drops superseded price bars before the shuffle.

The closing bar is determined by three columns, so Spark has to sort whole rows to find it. This
module groups a bounded buffer of bars by a single integer key instead. Spark then performs the
final deduplication on the remaining bars.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BUFFERED_BARS = 1_000_000

_ROWS_PER_BATCH = 20_000
_INT64_MIN = np.iinfo(np.int64).min


def thin_batches(
    batches: Iterable[pa.RecordBatch], held_bars: int = MAX_BUFFERED_BARS
) -> Iterator[pa.RecordBatch]:
    """Yield the closing bar per `ticker` and `period` from each buffer of about `held_bars` rows.

    Close prices must be finite. If present, `day_mask` is aggregated per group with bitwise OR.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= held_bars:
            buffer = _select_closing_bars(buffer)
            n_buffered = sum(map(len, buffer))
            if 2 * n_buffered > held_bars:
                yield from buffer
                buffer, n_buffered = [], 0
    if n_buffered:
        yield from _select_closing_bars(buffer)


def _select_closing_bars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    bars = pa.Table.from_batches(batches).combine_chunks()
    order, starts = _group_by_ticker_period(bars)
    group_sizes = np.diff(starts, append=len(order))
    is_candidate = np.ones(len(order), bool)
    for values, sentinel in (
        (_to_day_numbers(bars["trade_date"]), _INT64_MIN),
        (
            bars["fetched_at"].cast(pa.int64()).fill_null(_INT64_MIN).to_numpy(),
            _INT64_MIN,
        ),
        (bars["close_price"].to_numpy(), -np.inf),
    ):
        values = np.where(is_candidate, values[order], sentinel)
        is_candidate &= values == np.repeat(
            np.maximum.reduceat(values, starts), group_sizes
        )
    closing_bars = bars.take(
        np.maximum.reduceat(np.where(is_candidate, order, -1), starts)
    )
    if (mask_index := bars.schema.get_field_index("day_mask")) >= 0:
        masks = np.bitwise_or.reduceat(
            bars["day_mask"].fill_null(0).to_numpy()[order], starts
        )
        closing_bars = closing_bars.set_column(
            mask_index, bars.field(mask_index), pa.array(masks, mask=masks == 0)
        )
    return closing_bars.to_batches(_ROWS_PER_BATCH)


def _group_by_ticker_period(bars: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices grouped by ticker and period, and each group's start offset."""
    ticker_codes = (
        bars["ticker"]
        .chunk(0)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    keys = (ticker_codes.astype(np.int64) << 32) + _to_day_numbers(bars["period"])
    order = np.argsort(keys)
    return order, np.append(0, np.flatnonzero(np.diff(keys[order])) + 1)


def _to_day_numbers(dates: pa.ChunkedArray) -> np.ndarray:
    """Convert dates to days since the epoch. Nulls sort first, as in Spark."""
    return (
        dates.cast(pa.int32())
        .fill_null(np.iinfo(np.int32).min)
        .to_numpy()
        .astype(np.int64)
    )
