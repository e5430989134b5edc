"""Convert the price provider's wide or flat frames to long-format close prices; see `frame_files`.

Empty or non-finite values and rows without a date are dropped. Duplicate dates within a frame are
deduplicated by keeping the highest close.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from equisift.errors import InputError
from equisift.functions.numbers import is_finite
from equisift.sources.frame_files import (
    find_close_columns,
    parse_frame,
    parse_column_label,
)
from equisift.toolkit import files
from equisift.toolkit.scratch import checkpoint

_PARSED_FRAME_SCHEMA = (
    "problem string, is_flat boolean, days array<string>,"
    " closes array<struct<ticker: string, heading: string, cells: array<string>>>"
)
_MISSING_TICKER_ERROR = "it is a flat frame, and its ticker is not given"


def unpivot_closes(
    df: DataFrame, ticker: str | None = None, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a frame of any size to (`id_cols`..., ticker, trade_date, heading, close_price).

    Close columns are identified from the schema, so Spark can prune the rest. Trade dates come
    from the first date or timestamp column; timestamps use the session time zone. `ticker` is
    required for a flat frame.
    """
    labels = [parse_column_label(name) for name in df.columns]
    date_indices = [
        index
        for index, (name, dtype) in enumerate(df.dtypes)
        if dtype.startswith(("date", "timestamp")) and name not in id_cols
    ]
    if not date_indices:
        raise InputError("a price frame cannot be read: it has no column of dates")
    if ticker is None and all(label_ticker is None for label_ticker, _ in labels):
        raise InputError(f"a price frame cannot be read: {_MISSING_TICKER_ERROR}")

    # Labels contain dots and quotes and may be duplicated, so reference columns by position.
    names = [name if name in id_cols else f"_{i}" for i, name in enumerate(df.columns)]
    renamed_df = df.toDF(*names)
    close_indices = find_close_columns(labels)
    closes = expr(
        f"array({', '.join(f'try_cast(_{i} AS double)' for i in close_indices)})"
    )
    label_array = from_json(
        lit(json.dumps([labels[i] for i in close_indices])), "array<array<string>>"
    )
    # A single generator handles all tickers; `unpivot` would compile one projection per ticker.
    exploded_df = renamed_df.select(
        *id_cols,
        col(f"_{date_indices[0]}").alias("day"),
        posexplode(closes).alias("column", "cell"),
    )
    ticker_col, heading_col = (label_array[col("column")][i] for i in (0, 1))
    labelled_df = exploded_df.withColumns(
        {"ticker": coalesce(ticker_col, lit(ticker)), "heading": heading_col}
    )
    return _select_preferred_closes(labelled_df, id_cols)


def read_wide_table(
    spark: SparkSession, path: str, ticker: str | None = None
) -> DataFrame:
    """Read a Parquet frame as daily bars, using the file modification time as `fetched_at`."""
    fetched_at = col("_metadata.file_modification_time").alias("fetched_at")
    return unpivot_closes(
        spark.read.parquet(path).select("*", fetched_at), ticker, ["fetched_at"]
    )


def read_frame_files(
    spark: SparkSession, directory: str, flat_tickers: DataFrame | None = None
) -> DataFrame:
    """Read frame files as (response_id, ticker, trade_date, heading, close_price, fetched_at).

    Each Parquet or CSV file under a `response_id=N` subdirectory is one frame. Schemas differ
    between files, so close columns are identified on the executors, with no per-file query plan.
    `flat_tickers` maps the `response_id` of each flat frame to its `ticker`. Raises `InputError`
    if any file is invalid.
    """
    if not files.exists(spark, directory):
        raise InputError(f"there are no price frames at {directory}")
    schema = StructType.fromDDL(_PARSED_FRAME_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(contents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_frame(content.as_py()) for content in contents], arrow_type
        )

    response_id = regexp_extract("path", ".*/response_id=(-?[0-9]+)/", 1).try_cast(
        "long"
    )
    files_df = spark.read.load(directory, "binaryFile", recursiveFileLookup="true")
    frames_df = files_df.withColumns(
        {"response_id": response_id, "frame": parse("content")}
    ).selectExpr("path", "response_id", "modificationTime AS fetched_at", "frame.*")
    frames_df = checkpoint(_with_flat_ticker(frames_df, flat_tickers))
    _validate_frames(frames_df)

    cells_df = (
        frames_df.select(
            "response_id", "fetched_at", "flat_ticker", "days", inline("closes")
        )
        .withColumn("ticker", coalesce("ticker", "flat_ticker"))
        .select("*", inline(arrays_zip("days", "cells")).alias("day", "cell"))
    )
    return _select_preferred_closes(cells_df, ["response_id"], carried=["fetched_at"])


def _with_flat_ticker(
    frames_df: DataFrame, flat_tickers: DataFrame | None
) -> DataFrame:
    """Add the `flat_ticker` column, which is null if a response maps to conflicting tickers."""
    if flat_tickers is None:
        return frames_df.withColumn("flat_ticker", lit(None).cast("string"))
    unique_ticker = when(F.min("ticker") == F.max("ticker"), F.min("ticker")).alias(
        "flat_ticker"
    )
    return frames_df.join(
        flat_tickers.groupBy("response_id").agg(unique_ticker), "response_id", "left"
    )


def _validate_frames(frames_df: DataFrame) -> None:
    error = coalesce(
        when(isnull("response_id"), "it lies in no folder response_id=N"),
        "problem",
        when(col("is_flat") & isnull("flat_ticker"), _MISSING_TICKER_ERROR),
    )
    message = concat("path", lit(": "), error)
    n_invalid, first_error = frames_df.agg(count(message), F.min(message)).first()
    if n_invalid:
        raise InputError(
            f"{n_invalid} price frames cannot be read, such as {first_error}"
        )


def _select_preferred_closes(
    cells_df: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    typed_df = cells_df.withColumns(
        {
            "trade_date": col("day").try_cast("date"),
            "close_price": col("cell").try_cast("double"),
        }
    )
    keys = [*keys, "ticker", "trade_date"]
    value_cols = ["heading", "close_price", *carried]
    max_close = F.max(struct("close_price", "heading", *carried)).alias("highest")
    valid_df = typed_df.where(is_finite("close_price")).dropna(
        subset=["ticker", "trade_date"]
    )
    return (
        valid_df.groupBy(*keys)
        .agg(max_close)
        .select(*keys, *[f"highest.{name}" for name in value_cols])
    )
