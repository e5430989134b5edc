"""Queries on downloaded and stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from equisift.functions.dates import next_month_start
from equisift.operators import downloads, price_audits, prices, twins
from equisift.operators.universe import with_positions
from equisift.plans.prices import (
    PriceHistory,
    ingest_downloads,
    refresh_weekly_closes,
    write_adjusted_closes,
)
from equisift.plans.screen import Screen
from equisift.plans.universe import load_universe
from equisift.queries import query
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.ranking import top_n_per_group

TOP_PERFORMERS = 15


def _read_bars(run: Screen) -> DataFrame:
    return run.inputs.read("daily_prices")


@query
def download_requests(run: Screen) -> DataFrame:
    """Plan the next download batches for stocks in the universe with missing or stale prices."""
    inputs = run.inputs
    return downloads.plan_requests(
        load_universe(inputs), inputs.read("daily_prices"), run.config
    )


@query
def download_attempts(run: Screen) -> DataFrame:
    """Classify each download batch as accepted, partial or failed after retries."""
    return downloads.summarize_batch_outcomes(run.inputs.read("price_batches"))


@query
def price_download_ingest(run: Screen) -> DataFrame:
    """Unpivot the provider's wide-format responses into a persisted table of daily closes."""
    return ingest_downloads(run.inputs, run.scratch("downloads"))


@query
def price_history_upsert(run: Screen) -> DataFrame:
    """Upsert the downloads into the price history and return it with the changes marked."""
    inputs = run.inputs
    output_dir = run.scratch("prices")
    history = PriceHistory(run.inputs.spark, output_dir)
    downloaded_closes, _ = run_concurrently(
        inputs.spark,
        lambda: ingest_downloads(inputs, output_dir),
        lambda: history.create_if_missing(inputs.read("daily_prices")),
    )
    return history.merge(downloaded_closes)


@query
def weekly_closes_refresh(run: Screen) -> DataFrame:
    """Refresh the persisted weekly closes for next month's run and return the changes."""
    inputs = run.inputs
    output_dir = run.scratch("prices")
    bars = inputs.read("daily_prices")
    refresh_weekly_closes(bars, run.config, output_dir)
    all_bars = bars.unionByName(
        downloads.extract_downloaded_closes(inputs.read("price_batches"))
    )
    return refresh_weekly_closes(
        all_bars, run.config.on(next_month_start(run.config.run_date)), output_dir
    )


@query
def daily_closes(run: Screen) -> DataFrame:
    """Return one close per ticker and day within the lookback window."""
    return prices.daily_closes(_read_bars(run), run.config).drop("fetched_at")


@query
def split_adjusted_closes(run: Screen) -> DataFrame:
    """Adjust the daily closes for splits and dividends, and persist them as a table."""
    return write_adjusted_closes(run.inputs, run.config, run.scratch("prices"))


@query
def weekly_closes(run: Screen) -> DataFrame:
    """Return each ticker's Friday closes, with nulls for weeks without trading."""
    return prices.weekly_closes(run.series, run.config)


@query
def weekly_returns(run: Screen) -> DataFrame:
    """Compute weekly returns for the factor model, forward-filling prices over missing weeks."""
    return run.returns


@query
def weekly_returns_unfilled(run: Screen) -> DataFrame:
    """Compute weekly returns between adjacent traded weeks only, without forward-filling."""
    return prices.compute_adjacent_week_returns(run.series, run.config)


@query
def price_performance(run: Screen) -> DataFrame:
    """Return each ticker's three-year price change, with its start and end weeks."""
    return prices.compute_price_performance(run.series, run.config)


@query
def top_price_performers(run: Screen) -> DataFrame:
    """Return the stocks in the universe with the highest three-year price change."""
    performance = prices.compute_price_performance(run.universe_series, run.config)
    stocks = performance.filter(col("price_perf_3yr").isNotNull()).join(
        run.universe, "ticker"
    )
    top_stocks = top_n_per_group(
        stocks, [], [desc("price_perf_3yr"), "ticker"], TOP_PERFORMERS
    )
    return top_stocks.select(
        "row_rank", "ticker", "name", "anchor_week", "latest_week", "price_perf_3yr"
    )


@query
def price_coverage(run: Screen) -> DataFrame:
    """Check whether each of the universe's download batches has sufficient price coverage."""
    inputs = run.inputs
    stocks = with_positions(load_universe(inputs))
    return price_audits.batch_coverage(stocks, inputs.read("daily_prices"), run.config)


@query
def history_gates(run: Screen) -> DataFrame:
    """Check whether each stock in the universe has enough closes and returns to be modelled."""
    counts = prices.count_price_history(run.universe_series)
    return price_audits.classify_history_status(run.universe, counts, run.config)


@query
def trading_gaps(run: Screen) -> DataFrame:
    """Find suspensions and other gaps in weekly prices, which the model treats as zero returns."""
    return price_audits.find_weekly_gaps(run.series, run.config)


@query
def price_jump_audit(run: Screen) -> DataFrame:
    """Detect zero closes, price spikes and unadjusted splits."""
    return price_audits.find_price_jumps(
        prices.daily_closes(_read_bars(run), run.config)
    )


@query
def price_feed_quality(run: Screen) -> DataFrame:
    """Summarise how often each ticker's bars are voided, revised or delivered late."""
    return price_audits.summarize_feed_quality(_read_bars(run))


@query
def approx_traded_tickers(run: Screen) -> DataFrame:
    """Estimate the number of distinct tickers and ticker-days with a price, by month and exchange."""
    return price_audits.estimate_coverage(_read_bars(run))


@query
def approx_return_quantiles(run: Screen) -> DataFrame:
    """Measure market breadth as approximate lower, middle and upper return quantiles per week."""
    return price_audits.compute_return_quantiles(run.returns)


@query
def duplicate_price_series(run: Screen) -> DataFrame:
    """Find ticker pairs whose returns over the past year have a correlation of at least 0.99."""
    return twins.find_correlated_pairs(run.returns, run.config)
