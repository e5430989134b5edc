"""Live tables built from daily bars and the price provider's responses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, unix_date, unix_micros

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.dates import weekday_bitmask, week_ending
from equisift.functions.numbers import exceeds, is_finite, percent_above
from equisift.operators import downloads, factor_model, prices
from equisift.streaming.folds import TickerWeeksAggregator
from equisift.streaming.keyed_state import aggregate_by_key
from equisift.streaming.live_table import LiveTable
from equisift.toolkit.scratch import checkpoint


class LiveWeeklyCloses(LiveTable):
    """Live table of the closing bar for each ticker and traded week."""

    source = "daily_prices"
    keys = ("ticker", "week_end")

    def changes(self, stream: DataFrame) -> DataFrame:
        return prices.aggregate_traded_weeks(stream).drop("day_mask")


class LiveExpectedSharpe(LiveTable):
    """Live table of each modelled ticker's expected Sharpe ratio and pass/fail result.

    A late bar can fill a missing week, change the adjacent returns and move a ticker above or below
    a minimum history threshold, so a ticker's state holds all its weeks. Each micro-batch reads and
    refits only the affected tickers, and deletes those that no longer qualify.

    The lookback window is fixed and has its own subdirectory, so a new run date starts a new table.
    """

    source = "daily_prices"
    keys = ("ticker",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        factor_returns: DataFrame,
        config: ScreenConfig,
    ) -> None:
        super().__init__(spark, f"{location}/{config.first_day}_{config.last_day}")
        self.config = config
        factors_df = factor_model.select_factors(factor_returns, config)
        factors_df = factors_df.filter(col("week_end") == week_ending("week_end"))
        # Safe to collect: bounded by the Fridays in the lookback, regardless of the ticker count.
        rows = sorted(
            factors_df.select(unix_date("week_end"), *config.factors).collect()
        )
        matrix = np.array(rows, float).reshape(-1, 1 + len(config.factors))
        self.fold = TickerWeeksAggregator(
            factor_fridays=matrix[:, 0].astype(np.int32),
            factors=matrix[:, 1:],
            weekly_risk_free=config.risk_free_rate / WEEKS_PER_YEAR,
            min_closes=config.min_daily_closes,
            min_returns=config.min_weekly_returns,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        is_valid_close = self.config.in_lookback("trade_date") & is_finite(
            "close_price"
        )
        bars_df = stream.filter(is_valid_close).select(
            "ticker",
            unix_date(week_ending("trade_date")).alias("friday"),
            unix_date("trade_date").alias("day"),
            unix_micros("fetched_at").alias("fetched_at"),
            col("close_price").alias("close"),
            weekday_bitmask("trade_date").alias("days"),
        )
        metrics = factor_model.annualized_metrics(
            struct("premium", "volatility"), self.config
        )
        fits_df = aggregate_by_key(bars_df, "ticker", self.fold).withColumns(metrics)
        passed = factor_model.passes_sharpe(self.config).alias("passed")
        return fits_df.select(
            "ticker", "n_obs", "expected_return", "expected_sharpe", passed
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.table.upsert(
            batch_df.withColumn("dropped_out", col("n_obs") == 0), "dropped_out"
        )


class LiveUpside(LiveTable):
    """Live table of a snapshot's picks, repriced at their latest close on or after the run date.

    Each run date has its own subdirectory, so a new snapshot starts a new table.
    """

    source = "daily_prices"
    keys = ("ticker",)

    def __init__(
        self, spark: SparkSession, location: str, records_df: DataFrame
    ) -> None:
        self.run_date = records_df.agg(F.max("run_date")).first()[0]
        super().__init__(spark, f"{location}/{self.run_date or 'undated'}")
        fair_price = min_by("fair_price", struct("file_id", "pos")).alias("fair_price")
        self.picks = checkpoint(records_df.groupBy("ticker").agg(fair_price))

    def changes(self, stream: DataFrame) -> DataFrame:
        if self.run_date:
            stream = stream.filter(col("trade_date") >= self.run_date)
        return prices.last_bars(stream).drop("fetched_at")

    def apply(self, batch_df: DataFrame) -> None:
        upside = percent_above("fair_price", "close_price")
        # Materialise the batch first: a join with an empty picks table would skip it, and Spark
        # only commits state once the batch has been consumed.
        repriced_df = checkpoint(batch_df).join(self.picks, "ticker")
        self.table.upsert(
            repriced_df.withColumns(
                {"live_upside_pct": upside, "undervalued": exceeds(upside, 0)}
            )
        )


class LiveDownloadHealth(LiveTable):
    """Live table of the price provider's errors, retries and incomplete responses per hour."""

    source = "price_batches"
    keys = ("hour_start",)

    def changes(self, stream: DataFrame) -> DataFrame:
        return downloads.compute_hourly_health(stream)
