"""Data quality checks for price feed issues that the screen would not otherwise report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    last,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from equisift.config import ScreenConfig
from equisift.exchanges import BSE, NSE
from equisift.functions.dates import utc_date, week_ending
from equisift.functions.numbers import finite_or_null, is_finite
from equisift.operators.downloads import BATCH_SIZE, meets_min_coverage
from equisift.operators.prices import has_enough_closes, has_enough_history


def batch_coverage(
    stocks: DataFrame,
    bars: DataFrame,
    config: ScreenConfig,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Group stocks into download batches by `pos` and count those with a close in each batch."""
    priced_tickers = (
        bars.filter(config.in_lookback("trade_date") & is_finite("close_price"))
        .groupBy("ticker")
        .agg(lit(True).alias("present"))
    )
    n_requested = count("*")
    n_present = count("present")
    return (
        stocks.join(priced_tickers, "ticker", "left")
        .groupBy(ceil(col("pos") / batch_size).alias("batch_no"))
        .agg(
            n_requested.alias("n_requested"),
            n_present.alias("n_present"),
            meets_min_coverage(n_present, n_requested).alias("enough"),
            (n_present == 0).alias("all_missing"),
        )
    )


def insufficient_history_reason(config: ScreenConfig) -> Column:
    """Return why `n_closes` or `n_returns` is too low to fit a model, or null if both suffice."""
    return (
        when(isnull("n_closes"), "no_prices")
        .when(~has_enough_closes(config), "few_closes")
        .when(~has_enough_history(config), "few_returns")
    )


def classify_history_status(
    universe: DataFrame, counts: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Return each stock's `count_price_history` counts and status: `ready` or a failure reason."""
    return universe.join(counts, "ticker", "left").select(
        "isin",
        "ticker",
        coalesce("n_closes", lit(0)).alias("n_closes"),
        when(has_enough_closes(config), col("n_returns"))
        .otherwise(0)
        .alias("n_returns"),
        coalesce(insufficient_history_reason(config), lit("ready")).alias("status"),
    )


def find_weekly_gaps(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Find each gap of consecutive empty weeks per ticker, with the closes before and after it."""
    previous_traded_week = week_ending("previous_trade_date")
    return (
        series.filter(has_enough_closes(config) & col("close_price").isNotNull())
        .select(
            "ticker",
            date_add(previous_traded_week, 7).alias("first_week"),
            date_sub("traded_week", 7).alias("last_week"),
            (datediff("traded_week", previous_traded_week) / 7 - 1)
            .cast("long")
            .alias("n_weeks"),
            col("previous_close").alias("close_before"),
            col("close_price").alias("close_after"),
        )
        .filter(col("n_weeks") > 0)
    )


def find_price_jumps(
    closes: DataFrame, min_ratio: float = 0.6, max_ratio: float = 1.6
) -> DataFrame:
    """Find daily closes that are non-positive or too far from the previous positive close."""
    close = col("close_price")
    window = Window.partitionBy("ticker").orderBy("trade_date")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_close = last(when(close > 0, close), ignorenulls=True).over(window)
    problem = (
        when(close <= 0, "not_positive")
        .when(col("ratio") < min_ratio, "fall")
        .when(col("ratio") > max_ratio, "rise")
    )
    return (
        closes.select(
            "ticker",
            "trade_date",
            "close_price",
            previous_close.alias("previous_close"),
        )
        .withColumn("ratio", try_divide(close, "previous_close"))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def summarize_feed_quality(bars: DataFrame) -> DataFrame:
    """Count bars without a finite close, revised days and late-arriving days per ticker."""
    close = finite_or_null("close_price")
    first_fetched_at = F.min(when(is_finite("close_price"), col("fetched_at")))
    daily_stats = bars.groupBy("ticker", "trade_date").agg(
        count("*").alias("n_bars"),
        count(close).alias("n_closes"),
        (F.min(close) < F.max(close)).alias("revised"),
        datediff(utc_date(first_fetched_at), "trade_date").alias("delay"),
    )
    has_close = col("n_closes") > 0
    return daily_stats.groupBy("ticker").agg(
        F.sum("n_bars").alias("n_bars"),
        F.sum(col("n_bars") - col("n_closes")).alias("n_void"),
        count_if(has_close).alias("n_days"),
        count_if("revised").alias("n_revised_days"),
        count_if(col("delay") > 0).alias("n_late_days"),
        F.max("delay").alias("max_delay_days"),
        F.max(when(has_close, col("trade_date"))).alias("last_trade_date"),
    )


def find_revisions_since(
    bars: DataFrame, cutoff: datetime, config: ScreenConfig
) -> DataFrame:
    """Count, per ticker, the lookback days whose close arrived or was corrected after `cutoff`.

    Only trade dates with a bar fetched after `cutoff` can have changed, so only those are
    compared. Tickers with no close on any of those dates are omitted.
    """
    valid_bars = bars.filter(
        config.in_lookback("trade_date") & is_finite("close_price")
    )
    new_bars = valid_bars.filter(
        col("fetched_at").isNull() | (col("fetched_at") > cutoff)
    )
    affected_dates = new_bars.select("trade_date").distinct()
    version = struct("fetched_at", "close_price")
    known_version = when(col("fetched_at") <= cutoff, version)
    return (
        valid_bars.join(broadcast(affected_dates), "trade_date", "semi")
        .groupBy("ticker", "trade_date")
        .agg(F.max(known_version).alias("known"), F.max(version).alias("latest"))
        .groupBy("ticker")
        .agg(
            count_if(isnull("known")).alias("n_late"),
            expr("count_if(known.close_price != latest.close_price) AS n_corrected"),
        )
    )


def estimate_coverage(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Count bars and estimate distinct tickers and ticker-days per exchange and month (or `All`).

    The estimates use HyperLogLog++ sketches, so each task shuffles one fixed-size row per month
    and exchange, and neither duplicates nor row order affect them.
    """
    exchange = (
        when(col("ticker").endswith(NSE.suffix), NSE.code)
        .when(col("ticker").endswith(BSE.suffix), BSE.code)
        .otherwise("other")
    )
    valid_bars = bars.filter(is_finite("close_price")).select(
        exchange.alias("exchange"),
        trunc("trade_date", "month").alias("month"),
        xxhash64("ticker").alias("ticker_id"),
        xxhash64("ticker", "trade_date").alias("ticker_day_id"),
    )
    totals = valid_bars.groupingSets(
        [["month", "exchange"], ["exchange"]], "month", "exchange"
    ).agg(
        count("*").alias("n_bars"),
        approx_count_distinct("ticker_id", relative_error).alias("n_tickers"),
        approx_count_distinct("ticker_day_id", relative_error).alias("n_ticker_days"),
    )
    month_label = coalesce(col("month").cast("string").substr(1, 7), lit("All"))
    return totals.withColumn("month", month_label).withColumnRenamed(
        "month", "trade_month"
    )


def compute_return_quantiles(returns: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each week's 5th, 50th and 95th return percentiles, to a rank error of 1/accuracy."""
    quantiles = percentile_approx("ret", [0.05, 0.5, 0.95], accuracy)
    return returns.groupBy("week_end").agg(
        count("*").alias("n_returns"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )
