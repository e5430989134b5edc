"""Queries on exchange listings and the stock universe."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equisift.exchanges import BSE, EXCHANGES, NSE
from equisift.operators import issuers, listings, universe
from equisift.plans.screen import Screen
from equisift.plans.universe import (
    ingest_listing_files,
    load_listing_lines,
    write_universe,
)
from equisift.queries import query
from equisift.sources.listing_csv import write_listing_csv
from equisift.sources.schemas import INPUT_SCHEMAS, create_empty_df


@query
def universe_build(run: Screen) -> DataFrame:
    """Build the universe of stocks to screen, one row per ISIN, numbered in company list order."""
    return write_universe(run.inputs, run.scratch("universe"))


@query
def universe_nse_fallback(run: Screen) -> DataFrame:
    """Build the fallback universe of all NSE symbols, used when the company list is unavailable."""
    empty_companies = create_empty_df(run.inputs.spark, INPUT_SCHEMAS["companies"])
    return write_universe(
        run.inputs.with_sources(companies=empty_companies), run.scratch("universe")
    )


@query
def listing_csv_ingest(run: Screen) -> DataFrame:
    """Export listings in each exchange's CSV format, then ingest, clean and classify every row."""
    inputs = run.inputs
    output_dir = run.scratch("listings")
    paths = {exchange: f"{output_dir}/{exchange.table}.csv" for exchange in EXCHANGES}
    for exchange, path in paths.items():
        if inputs.exists(exchange.table):
            write_listing_csv(inputs.read_whole(exchange.table), exchange, path)
    return ingest_listing_files(run.inputs.spark, paths[NSE], paths[BSE], output_dir)


@query
def listing_directory(run: Screen) -> DataFrame:
    """Return the current listing for each symbol and exchange."""
    listing_lines = load_listing_lines(run.inputs)
    return listings.get_current_listings(listing_lines).drop("first_line_no")


@query
def company_resolution(run: Screen) -> DataFrame:
    """Report each available company's matched listing and the company retained for each ISIN."""
    inputs = run.inputs
    return universe.explain_resolution(
        inputs.read("companies"), load_listing_lines(inputs)
    )


@query
def combined_exchange_universe(run: Screen) -> DataFrame:
    """Return one row per listed share, with its cross-listing and fundamentals coverage."""
    inputs = run.inputs
    return universe.get_listed_shares(
        inputs.read("companies"), load_listing_lines(inputs)
    )


@query
def issuer_groups(run: Screen) -> DataFrame:
    """Group symbols by issuer, following symbol and ISIN changes transitively."""
    return issuers.group_issuers(load_listing_lines(run.inputs))
