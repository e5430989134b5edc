"""Normalise exchange listings and select the current listing for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, max_by, struct, when

from equisift.exchanges import BSE, NSE, Exchange
from equisift.functions.text import clean_isin, clean_symbol, empty_to_null, strip


def normalize_listings(raw_df: DataFrame, exchange: Exchange) -> DataFrame:
    """Normalise an exchange's table to the schema (exchange, line_no, symbol, ticker, isin, name)."""
    cleaned = raw_df.withColumn("symbol", clean_symbol(exchange.symbol_column))
    return cleaned.select(
        lit(exchange.code).alias("exchange"),
        "line_no",
        "symbol",
        concat("symbol", lit(exchange.suffix)).alias("ticker"),
        clean_isin("isin").alias("isin"),
        strip(exchange.name_column).alias("name"),
    )


def union_listing_lines(nse: DataFrame, bse: DataFrame) -> DataFrame:
    """Union the normalised lines of both exchanges, including invalid lines."""
    return normalize_listings(nse, NSE).unionByName(normalize_listings(bse, BSE))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have both a symbol and an ISIN."""
    return lines.filter(col("symbol").isNotNull() & col("isin").isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `status` (`valid`, `no_symbol` or `no_isin`). Blank names become null, as in a CSV file."""
    status = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("isin").isNull(), "no_isin")
        .otherwise("valid")
    )
    return lines.withColumns({"name": empty_to_null("name"), "status": status})


def get_current_listings(lines: DataFrame) -> DataFrame:
    """Deduplicate listings by exchange and symbol, keeping the last valid line.

    `n_lines` counts the symbol's valid lines and `first_line_no` is their lowest line number.
    """
    return (
        filter_valid_lines(lines)
        .groupBy("exchange", "symbol")
        .agg(
            max_by(struct("ticker", "isin", "name", "line_no"), "line_no").alias(
                "last"
            ),
            count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
        )
        .select("exchange", "symbol", "last.*", "n_lines", "first_line_no")
    )
