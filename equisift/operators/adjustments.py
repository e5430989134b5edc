"""Adjust close prices for splits and dividends, and filter out bad ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    struct,
    when,
)

from equisift.config import ScreenConfig
from equisift.functions.numbers import is_finite

# A price above this multiple of both adjacent prices is treated as a bad tick, not a real move.
SPIKE_RATIO = 10


def get_effective_actions(actions: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return the latest corporate action per ticker and `ex_date` in the lookback period.

    The latest record is used even if its split ratio and dividend are null.
    """
    latest_terms = max_by(struct("split_ratio", "dividend"), "action_id")
    return (
        actions.filter(config.in_lookback("ex_date"))
        .groupBy("ticker", "ex_date")
        .agg(latest_terms.alias("terms"))
        .select("ticker", "ex_date", "terms.*")
    )


def adjust_closes(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `adj_factor` and `adj_close`, back-adjusting each daily close for splits and dividends.

    An action scales all closes before its ex-date by (1 - dividend / P) / split_ratio, where P is
    the last positive close before that date. A ratio that is not a finite positive number defaults
    to 1, and a dividend that is not between 0 and P is ignored.

    Closes and `actions` (from `get_effective_actions`) are unioned and windowed by ticker, because
    a join would duplicate each close for every later action. The number of calendar days bounds
    the size of each window partition.
    """
    events = closes.withColumn("is_close", lit(True)).unionByName(
        actions.withColumnRenamed("ex_date", "trade_date").withColumn(
            "is_close", lit(False)
        ),
        allowMissingColumns=True,
    )
    ticker_window = Window.partitionBy("ticker")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    asc_window = ticker_window.orderBy("trade_date", "is_close").rowsBetween(
        *cumulative_frame
    )
    desc_window = ticker_window.orderBy(
        desc("trade_date"), desc("is_close")
    ).rowsBetween(*cumulative_frame)

    close, dividend, ratio = map(col, ("close_price", "dividend", "split_ratio"))
    last_close = last(when(close > 0, close), ignorenulls=True).over(asc_window)
    dividend_yield = when(
        (dividend > 0) & (dividend < last_close), dividend / last_close
    ).otherwise(0.0)
    split_factor = when(is_finite(ratio) & (ratio > 0), ratio).otherwise(1.0)
    return (
        events.withColumn("factor", (1 - dividend_yield) / split_factor)
        .withColumn("adj_factor", product("factor").over(desc_window))
        .filter("is_close")
        .select(
            *closes.columns,
            "adj_factor",
            (close * col("adj_factor")).alias("adj_close"),
        )
    )


def to_daily_bars(adjusted_closes: DataFrame) -> DataFrame:
    """Convert the output of `adjust_closes` to the daily bar schema so that any job can read it."""
    return adjusted_closes.withColumn("close_price", col("adj_close")).drop(
        "adj_factor", "adj_close"
    )


def filter_tradable_prices(closes: DataFrame) -> DataFrame:
    """Keep positive daily closes, dropping spikes above `SPIKE_RATIO` times both adjacent closes."""
    close = col("close_price")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    prev_threshold, next_threshold = (
        SPIKE_RATIO * shift(close).over(ticker_window) for shift in (lag, lead)
    )
    is_spike = coalesce((close > prev_threshold) & (close > next_threshold), lit(False))
    return (
        closes.filter(close > 0)
        .withColumn("_spike", is_spike)
        .filter("NOT _spike")
        .drop("_spike")
    )
