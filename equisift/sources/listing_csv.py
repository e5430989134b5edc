"""Read and write exchange listing files in CSV format."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from equisift.errors import InputError
from equisift.exchanges import Exchange
from equisift.sources.csv_files import CSV_DIALECT, create_csv_reader
from equisift.sources.schemas import INPUT_SCHEMAS, create_empty_df
from equisift.toolkit import files
from equisift.toolkit.ranking import add_global_row_number

log = logging.getLogger(__name__)


def write_listing_csv(
    listings_df: DataFrame, exchange: Exchange, output_dir: str
) -> None:
    """Write listings to a new directory with the exchange's CSV headers, extra columns first."""
    headers = dict(exchange.csv_headers)
    extra_cols = [name for name in listings_df.columns if name.lower() not in headers]
    renamed_cols = [col(column).alias(header) for column, header in headers.items()]
    listings_df.select(*extra_cols, *renamed_cols).write.options(
        **CSV_DIALECT, quoteAll="true"
    ).csv(output_dir)


def read_listing_csv(spark: SparkSession, path: str, exchange: Exchange) -> DataFrame:
    """Read a listing file, or a directory of files with one layout, into the exchange's schema.

    Columns are matched by header, in any order. A missing file returns an empty DataFrame, and a
    missing header raises `InputError`. If there is no `line_no` column, rows are numbered in file
    order, because the last row for each symbol takes precedence.
    """
    schema = INPUT_SCHEMAS[exchange.table]
    if not files.exists(spark, path):
        log.warning("The %s listing file %s does not exist", exchange.code, path)
        return create_empty_df(spark, schema)

    raw_df = create_csv_reader(spark, path).csv(path)
    cols_by_header = {
        header.strip(): _quoted_column(header) for header in raw_df.columns
    }
    if missing := [
        header for _, header in exchange.csv_headers if header not in cols_by_header
    ]:
        raise InputError(
            f"{path} lacks the {exchange.code} header {', '.join(missing)}"
        )

    data_cols = [
        cols_by_header[header].alias(column) for column, header in exchange.csv_headers
    ]
    if "line_no" in cols_by_header:
        listings_df = raw_df.select(
            cols_by_header["line_no"].try_cast("long").alias("line_no"), *data_cols
        )
    else:
        file_split_cols = ["_metadata.file_path", "_metadata.file_block_start"]
        sort_key = struct(*file_split_cols, monotonically_increasing_id()).alias(
            "place"
        )
        listings_df = add_global_row_number(
            raw_df.select(sort_key, *data_cols), ["place"], "line_no"
        )
    return listings_df.select(*schema.names)


def _quoted_column(header: str) -> Column:
    return col("`" + header.replace("`", "``") + "`")
