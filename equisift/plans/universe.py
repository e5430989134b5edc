"""Jobs that load the listings and fundamentals and build the universe from them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from equisift.errors import EmptyUniverseError
from equisift.exchanges import BSE, NSE
from equisift.operators import fundamentals, listings, universe
from equisift.sources.inputs import Inputs
from equisift.sources.listing_csv import read_listing_csv
from equisift.sources.tables import Table, replace_tables
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)

FUNDAMENTALS_TABLES = ("companies", "key_metrics", "annual_profit_loss")


def load_listing_lines(inputs: Inputs) -> DataFrame:
    """Load the normalised listing lines of both exchanges, treating a missing source as empty."""
    return listings.union_listing_lines(
        inputs.read_or_empty(NSE.table), inputs.read_or_empty(BSE.table)
    )


def load_universe(inputs: Inputs, counts: ObservedMetrics | None = None) -> DataFrame:
    """Materialize the stocks to screen, falling back to NSE listings if `companies` is missing.

    `counts` records the `nse_listings` and `bse_listings` row counts, along with the metrics from
    `build_universe`.
    """
    inputs.check(optional=[NSE.table, BSE.table, "companies"])
    counts = counts or ObservedMetrics()
    lines = listings.union_listing_lines(
        counts.watch(inputs.read_or_empty(NSE.table), "nse_listings"),
        counts.watch(inputs.read_or_empty(BSE.table), "bse_listings"),
    )
    return universe.build_universe(inputs.read_or_empty("companies"), lines, counts)


def require_stocks(n_stocks: int) -> None:
    """Raise if the universe is empty, so that valid output is never overwritten with no rows."""
    if n_stocks == 0:
        raise EmptyUniverseError(
            "the universe is empty: no available company and no NSE listing"
        )


def write_universe(inputs: Inputs, output: str) -> DataFrame:
    """Build the universe, add row positions and write it to `<output>/universe`."""
    counts = ObservedMetrics()
    stocks = load_universe(inputs, counts)
    require_stocks(counts["universe"])
    return Table(inputs.spark, f"{output}/universe").replace(
        universe.with_positions(stocks)
    )


def ingest_listing_files(
    spark: SparkSession, nse_csv: str, bse_csv: str, output: str
) -> DataFrame:
    """Read both exchanges' CSV files and return every line with its validation status.

    Valid lines are written to `<output>/listings` and the rest to `<output>/listings_quarantine`.
    """
    raw_listings = read_listing_csv(spark, nse_csv, NSE), read_listing_csv(
        spark, bse_csv, BSE
    )
    lines = checkpoint(
        listings.classify_lines(listings.union_listing_lines(*raw_listings))
    )
    is_valid = col("status") == "valid"
    written = replace_tables(
        output,
        listings=lines.filter(is_valid),
        listings_quarantine=lines.filter(~is_valid),
    )
    return written["listings"].unionByName(written["listings_quarantine"])


def copy_fundamentals(inputs: Inputs, output: str) -> DataFrame:
    """Copy the fundamentals tables to `<output>/<table>` and return a profile of their keys.

    All tables are validated before any is copied, and a copy with missing rows is never committed.
    """

    def copy_table(name: str) -> DataFrame:
        source_df = inputs.read_whole(name)
        n_rows = source_df.count()
        written = Table(inputs.spark, f"{output}/{name}").replace(
            source_df, expected_rows=n_rows
        )
        log.info("Copied %d rows of %s", n_rows, name)
        return written

    inputs.check(FUNDAMENTALS_TABLES)
    written = run_concurrently(
        inputs.spark, *[partial(copy_table, name) for name in FUNDAMENTALS_TABLES]
    )
    copies = dict(zip(FUNDAMENTALS_TABLES, written))
    return fundamentals.profile_keys(copies, copies["companies"])
