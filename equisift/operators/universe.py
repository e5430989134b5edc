"""The stock universe: companies with fundamentals, matched to listings and deduplicated by ISIN."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    max_by,
    struct,
)

from equisift.exchanges import BSE, NSE
from equisift.functions.text import clean_symbol
from equisift.operators.listings import get_current_listings, filter_valid_lines
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.ranking import add_global_row_number
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import salted_join

log = logging.getLogger(__name__)

STOCK_COLUMNS = ("isin", "ticker", "symbol", "name", "exchange")

# Sort key for the universe. Gaps are allowed, which avoids computing a global row number.
UNIVERSE_ORDER_COLUMN = "first_seen"


def get_available_companies(companies: DataFrame) -> DataFrame:
    """Return (row_no, symbol) for companies with fundamentals data, keeping duplicates."""
    available = companies.filter(col("data_available") == 1)
    cleaned = available.select("row_no", clean_symbol("ticker").alias("symbol"))
    return cleaned.filter(col("symbol").isNotNull())


def _listing_priority() -> Column:
    """Return a sort key that is highest for the preferred listing: NSE, then the later line."""
    return struct(col("exchange") == NSE.code, "line_no")


def resolve_listings(available: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per available symbol with its NSE listing, falling back to BSE.

    An unmatched symbol defaults to NSE and is used as its own ISIN and name. `matched_on` records
    which case applied; `first_row_no` and `last_row_no` give the row range of its duplicates.
    """
    symbols = available.groupBy("symbol").agg(
        F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no")
    )
    listing = struct("isin", "ticker", "name", "exchange")
    listings = filter_valid_lines(lines).groupBy("symbol")
    listings = listings.agg(max_by(listing, _listing_priority()).alias("listing"))
    default_listing = struct(
        col("symbol").alias("isin"),
        concat("symbol", lit(NSE.suffix)).alias("ticker"),
        col("symbol").alias("name"),
        lit(NSE.code).alias("exchange"),
    )
    return (
        symbols.join(listings, "symbol", "left")
        .withColumn("matched_on", coalesce("listing.exchange", lit("none")))
        .withColumn("listing", coalesce("listing", default_listing))
        .select("symbol", "listing.*", "matched_on", "first_row_no", "last_row_no")
    )


def deduplicate_by_isin(resolved: DataFrame) -> DataFrame:
    """Keep the last company for each ISIN, with the sort position of the first."""
    stock = struct("ticker", "symbol", "name", "exchange", "last_row_no")
    return (
        resolved.groupBy("isin")
        .agg(
            max_by(stock, "last_row_no").alias("stock"),
            F.min("first_row_no").alias(UNIVERSE_ORDER_COLUMN),
        )
        .select("isin", "stock.*", UNIVERSE_ORDER_COLUMN)
    )


def build_universe(
    companies: DataFrame, lines: DataFrame, counts: ObservedMetrics
) -> DataFrame:
    """Build and checkpoint the stocks to screen, with `STOCK_COLUMNS` and `UNIVERSE_ORDER_COLUMN`.

    If no company is available, falls back to all NSE symbols without deduplicating by ISIN.
    The `available` and `universe` row counts are recorded in `counts`.
    """

    def materialise(stocks: DataFrame) -> DataFrame:
        return checkpoint(
            counts.watch(
                stocks.select(*STOCK_COLUMNS, UNIVERSE_ORDER_COLUMN), "universe"
            )
        )

    available = counts.watch(get_available_companies(companies), "available")
    stocks = materialise(deduplicate_by_isin(resolve_listings(available, lines)))
    if counts["universe"]:
        return stocks
    log.warning("No company is available: the universe falls back to all NSE listings")
    nse_listings = get_current_listings(lines.filter(col("exchange") == NSE.code))
    return materialise(
        nse_listings.withColumnRenamed("first_line_no", UNIVERSE_ORDER_COLUMN)
    )


def with_positions(stocks: DataFrame) -> DataFrame:
    """Prepend `pos`, the 1-based row number in universe order, and drop the sort key."""
    numbered = add_global_row_number(stocks, [UNIVERSE_ORDER_COLUMN], "pos")
    return numbered.select("pos", *stocks.columns).drop(UNIVERSE_ORDER_COLUMN)


def limit_universe(universe: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` stocks of the universe, for a trial run."""
    return universe.orderBy(UNIVERSE_ORDER_COLUMN).limit(limit)


def explain_resolution(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each available company's listing and which company was kept for its ISIN."""
    available = get_available_companies(companies)
    resolved = checkpoint(resolve_listings(available, lines))
    deduplicated = deduplicate_by_isin(resolved).select(
        "isin",
        col("last_row_no").alias("kept_row_no"),
        col("ticker").alias("kept_ticker"),
    )
    joined = salted_join(resolved, deduplicated, ["isin"], spread_by=["symbol"])
    is_kept = (col("row_no") == col("kept_row_no")).alias("kept")
    return salted_join(available, joined, ["symbol"], spread_by=["row_no"]).select(
        "row_no",
        "symbol",
        "matched_on",
        "isin",
        "ticker",
        "name",
        is_kept,
        "kept_ticker",
    )


def get_listed_shares(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every ISIN on either exchange, with its cross-listing and fundamentals coverage."""
    covered = (
        get_available_companies(companies)
        .groupBy("symbol")
        .agg(lit(True).alias("covered"))
    )
    ranked_listing = struct(_listing_priority().alias("preference"), "ticker", "name")
    symbols = (
        get_current_listings(lines)
        .join(covered, "symbol", "left")
        .groupBy("symbol", "isin")
        .agg(
            F.max(ranked_listing).alias("choice"),
            bool_or(col("exchange") == NSE.code).alias("on_nse"),
            bool_or(col("exchange") == BSE.code).alias("on_bse"),
            bool_or(col("covered").isNotNull()).alias("covered"),
        )
    )
    return symbols.groupBy("isin").agg(
        F.max("choice")["ticker"].alias("ticker"),
        F.max("choice")["name"].alias("name"),
        count_if("on_nse").alias("nse_symbols"),
        count_if("on_bse").alias("bse_symbols"),
        bool_or(col("on_nse") & col("on_bse")).alias("same_symbol"),
        bool_or("covered").alias("has_fundamentals"),
    )
