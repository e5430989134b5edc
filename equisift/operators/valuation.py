"""Valuation: estimate each stock's fair P/E and derive its fair price and upside."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from equisift.config import ScreenConfig
from equisift.functions.numbers import exceeds, finite_or_null, percent_above
from equisift.functions.text import empty_to_null
from equisift.toolkit.ranking import medians
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import look_up

# Return on capital and margin in percent; debt, reserves and assets in crore.
OPERATING_METRICS = ("roce", "margin", "debt", "reserves", "assets")

UNCLASSIFIED = "Unknown"

# Adds `predicted_pe`, the fair P/E, to a DataFrame with the columns of `latest_quotes`.
ValuationPredictor = Callable[[DataFrame], DataFrame]

# Fits a predictor on market data: the latest quotes of all tickers.
ValuationModel = Callable[[DataFrame], ValuationPredictor]


def fill_missing_classification(column: str) -> Column:
    """Replace a null or empty sector or industry with `UNCLASSIFIED`."""
    return coalesce(empty_to_null(column), lit(UNCLASSIFIED))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each ticker. Nulls are not filled from older quotes.

    Non-finite numbers become null. `actual_pe` is null unless price and EPS are both positive.
    """
    quote = struct(
        *[
            fill_missing_classification(name).alias(name)
            for name in ("sector", "industry")
        ],
        *[
            finite_or_null(name).alias(name)
            for name in ("current_price", "eps", *OPERATING_METRICS)
        ],
    )
    latest_quote = max_by(quote, struct("quoted_at", "quote_id"))
    price, eps = col("current_price"), col("eps")
    actual_pe = when((price > 0) & (eps > 0), try_divide(price, eps)).alias("actual_pe")
    return (
        quotes.groupBy("ticker")
        .agg(latest_quote.alias("quote"))
        .select("ticker", "quote.*")
        .select(
            "ticker", "sector", "industry", price, eps, actual_pe, *OPERATING_METRICS
        )
    )


def filter_profitable(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null P/E."""
    return quotes.filter(col("actual_pe").isNotNull())


def compute_imputation_values(market: DataFrame) -> dict[str, float]:
    """Return the fill value for each operating metric: its exact median, or zero if it has none."""
    median_row = medians(market, [], OPERATING_METRICS, row_key="ticker").first()
    return {name: median_row[name] or 0.0 for name in OPERATING_METRICS}


def impute_metrics(quotes: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill the missing operating metrics, and count them per row in `n_filled`."""
    n_filled = sum(isnull(name).cast("int") for name in fill_values)
    return quotes.withColumn("n_filled", n_filled).fillna(dict(fill_values))


def sector_median_pe(market: DataFrame) -> ValuationPredictor:
    """Fit an easily audited `ValuationModel` that predicts the median P/E of the stock's sector."""
    sector_medians = medians(market, ["sector"], ["actual_pe"], row_key="ticker")
    sector_medians = checkpoint(
        sector_medians.withColumnRenamed("actual_pe", "predicted_pe")
    )
    return lambda stocks: look_up(
        stocks, sector_medians, ["sector"], ["ticker"], how="left"
    )


def with_fair_value(predictions: DataFrame, config: ScreenConfig) -> DataFrame:
    """Add `fair_price`, `valuation_upside_pct` and the `undervalued` flag.

    The upside is computed from P/E multiples rather than prices. The two are mathematically
    equivalent, but this gives exactly zero for a stock that trades at its fair multiple.
    """
    fair_price = when(col("actual_pe").isNotNull(), col("predicted_pe") * col("eps"))
    upside = percent_above("predicted_pe", "actual_pe")
    return predictions.withColumns(
        {
            "fair_price": fair_price,
            "valuation_upside_pct": upside,
            "undervalued": exceeds(upside, config.min_upside_pct),
        }
    )
