"""Extract close prices from a provider's price frame, on the driver or on executors.

A frame has one row per day. A *wide* frame has one column per ticker and price field; a *flat*
frame holds a single, unnamed ticker. Both are read in the layout that pandas writes:

* In Parquet, a wide column is named like `('ABC.NS', 'Close')`, and a flat column like `Close`.
* In CSV, the first column holds the dates. A wide file has two header rows, which start with
  `Ticker` and `Price` in either order, and a flat file has one.
"""

from __future__ import annotations

import ast
import csv
import io
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A column's (ticker, field name). The ticker is None in a flat frame.
ColumnLabel = tuple[str | None, str]

_CLOSE_PATTERN = re.compile("close", re.IGNORECASE | re.ASCII)


def parse_column_label(name: str) -> ColumnLabel:
    """Parse a column name into its ticker and field name."""
    try:
        match ast.literal_eval(name) if name.startswith("(") else None:
            case (str(ticker), str(field)):
                return ticker, field
    except (SyntaxError, ValueError):
        pass
    return None, name


def find_close_columns(labels: Sequence[ColumnLabel]) -> list[int]:
    """Return the index of each ticker's first field that starts with "close" (never `Adj Close`)."""
    index_by_ticker = {}
    for index, (ticker, field) in enumerate(labels):
        if _CLOSE_PATTERN.match(field):
            index_by_ticker.setdefault(ticker, index)
    return list(index_by_ticker.values())


def parse_frame(content: bytes) -> dict:
    """Parse a file into `is_flat` and string `days` and `closes`, or a `problem` on failure."""
    try:
        return (
            _parse_parquet(content)
            if content.startswith(b"PAR1")
            else _parse_csv(content)
        )
    except (ValueError, OSError, csv.Error, pa.ArrowException) as error:
        return {"problem": str(error)}


def _parse_parquet(content: bytes) -> dict:
    table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    date_columns = [
        c
        for c in table.columns
        if pa.types.is_date(c.type) or pa.types.is_timestamp(c.type)
    ]
    if not date_columns:
        raise ValueError("it has no column of dates")
    labels = [parse_column_label(name) for name in table.column_names]
    closes = [
        (*labels[i], table[i].cast(pa.string()).to_pylist())
        for i in find_close_columns(labels)
    ]
    is_flat = len(labels) > 1 and all(ticker is None for ticker, _ in labels)
    return {
        "is_flat": is_flat,
        "days": date_columns[0].cast(pa.string()).to_pylist(),
        "closes": closes,
    }


def _parse_csv(content: bytes) -> dict:
    buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
    lines = [line for line in csv.reader(buffer, strict=True) if line]
    if not lines:
        raise ValueError("it is empty")
    headers = {line[0]: line[1:] for line in lines[:2]}
    if is_flat := headers.keys() != {"Ticker", "Price"}:
        labels, rows = [(None, field) for field in lines[0][1:]], lines[1:]
    else:
        labels, rows = (
            list(zip(headers["Ticker"], headers["Price"], strict=True)),
            lines[2:],
        )
    closes = [
        (*labels[i], [row[i + 1] if i + 1 < len(row) else None for row in rows])
        for i in find_close_columns(labels)
    ]
    return {"is_flat": is_flat, "days": [row[0] for row in rows], "closes": closes}
