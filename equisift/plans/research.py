"""Research jobs: historical backfills, style clustering and portfolio analysis of the picks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.errors import SettingsError
from equisift.functions.numbers import is_finite
from equisift.operators import (
    adjustments,
    factor_history,
    factor_model,
    portfolio,
    prices,
    styles,
)
from equisift.operators.attribution import attribute_returns
from equisift.operators.snapshot_history import get_published_run_dates
from equisift.plans.screen import Screen
from equisift.plans.universe import load_universe
from equisift.sources import snapshots
from equisift.sources.inputs import Inputs
from equisift.sources.partitioned import PartitionedTable
from equisift.sources.tables import Table
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)


def backfill_factor_screen(
    inputs: Inputs,
    config: ScreenConfig,
    first_run: date,
    last_run: date,
    output: str,
    redo: bool = False,
    runs_per_pass: int = 24,
) -> DataFrame:
    """Backfill `<output>/screen_history` for each month start in a range and return those rows.

    Completed run dates, including those with no picks, are skipped unless `redo` is set.
    Partitions outside the range are never modified. Each pass over the prices processes a batch
    of `runs_per_pass` dates and is committed before the next one starts.
    """
    run_dates = factor_history.get_monthly_run_dates(first_run, last_run)
    if not run_dates:
        raise SettingsError(
            f"there is no first of a month from {first_run} to {last_run}"
        )
    history = PartitionedTable(inputs.spark, f"{output}/screen_history", "run_date")
    completed = set() if redo else history.partitions()
    pending = [run_date for run_date in run_dates if str(run_date) not in completed]
    log.info("%d of %d run dates are left to screen", len(pending), len(run_dates))

    universe = load_universe(inputs)
    bars = inputs.read("daily_prices")
    factor_returns = inputs.read("factor_returns")
    for start in range(0, len(pending), runs_per_pass):
        batch_dates = pending[start : start + runs_per_pass]
        fits = factor_history.fit_factors_by_run(
            bars, factor_returns, batch_dates, config, universe
        )
        picks = factor_history.select_picks_by_run(universe, fits, config)
        history.replace_partitions(picks, batch_dates)
    return history.read().filter(col("run_date").between(first_run, last_run))


def write_styles(run: Screen, output: str) -> DataFrame:
    """Write `<output>/style_centres` and `<output>/styles`, and return each ticker's style."""
    fits = factor_model.fit_factors(run.aligned_returns, run.config)
    assignments, centroids = styles.cluster_styles(fits, run.config)
    Table(run.inputs.spark, f"{output}/style_centres").replace(centroids)
    return Table(run.inputs.spark, f"{output}/styles").replace(assignments)


def write_portfolio(
    run: Screen, output: str, min_obs: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Write max-Sharpe weights for the picks with a valid risk estimate to `<output>/portfolio`."""
    has_risk_estimate = (col("n_obs") >= min_obs) & (col("residual_sd") > 0)
    picks = run.valued_candidates.filter(col("undervalued") & has_risk_estimate)
    factor_weeks = run.factor_weeks.join(
        run.returns.select("week_end").distinct(), "week_end"
    )
    weights = portfolio.compute_max_sharpe_weights(picks, factor_weeks, run.config)
    return Table(run.inputs.spark, f"{output}/portfolio").replace(weights)


def track_published_picks(run: Screen, documents: DataFrame) -> DataFrame:
    """Compute the published picks' split- and dividend-adjusted track record over the lookback."""
    picks = _get_published_picks(documents)
    bars = run.inputs.read("daily_prices").filter(run.config.in_lookback("trade_date"))
    run_dates = get_published_run_dates(documents)
    first_run = min(filter(None, run_dates), default=run.config.run_date)
    first_entry = first_run - timedelta(days=factor_history.MAX_ENTRY_AGE_DAYS)
    steps = _materialize_price_steps_since(first_entry, run, picks, bars, run_dates)
    trade_dates = bars.filter(is_finite("close_price")).select("trade_date").distinct()
    return portfolio.compute_track_record(
        picks, run_dates, steps, trade_dates.filter(col("trade_date") >= first_run)
    )


def _materialize_price_steps_since(
    first_day: date,
    run: Screen,
    picks: DataFrame,
    bars: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Checkpoint `compute_price_steps` for the picks' adjusted, tradable prices since `first_day`.

    Older bars only determine whether a ticker's first price is a spike. They are therefore read
    only for tickers whose first price is a possible entry price and is followed by a drop large
    enough to indicate a spike.
    """

    def compute_steps(stocks: DataFrame, bars: DataFrame) -> DataFrame:
        closes = prices.reduce_bars_for_stocks(stocks, bars, prices.daily_closes)
        tradable = adjustments.filter_tradable_prices(
            run.adjust(closes.drop("fetched_at"))
        )
        return portfolio.compute_price_steps(tradable, run_dates)

    has_sharp_drop = col("close_price") > adjustments.SPIKE_RATIO * col("next_close")
    is_possible_spike = (
        isnull("change") & col("ends_run") & has_sharp_drop
    ).eqNullSafe(True)
    recent_bars = bars.filter(col("trade_date") >= first_day)
    metrics = ObservedMetrics()
    steps = compute_steps(picks.select("ticker").distinct(), recent_bars)
    steps = checkpoint(metrics.watch(steps, n_in_doubt=count_if(is_possible_spike)))
    if not metrics["n_in_doubt"]:
        return steps
    possible_spikes = checkpoint(
        steps.filter(is_possible_spike).select("ticker", "trade_date")
    )
    validated_steps = compute_steps(possible_spikes, bars).join(
        possible_spikes, possible_spikes.columns, "semi"
    )
    return steps.filter(~is_possible_spike).unionByName(checkpoint(validated_steps))


def explain_published_returns(run: Screen, documents: DataFrame) -> DataFrame:
    """Run `attribute_returns` on all published picks, aggregating only their tickers' bars."""
    picks = _get_published_picks(documents)
    series = prices.weekly_series(
        run.bars, run.config, picks.select("ticker").distinct()
    )
    returns = prices.weekly_returns(series, run.config)
    run_dates = get_published_run_dates(documents)
    return attribute_returns(picks, run_dates, returns, run.factor_weeks, run.config)


def _get_published_picks(documents: DataFrame) -> DataFrame:
    records = snapshots.explode_stock_records(snapshots.parse_documents(documents))
    return checkpoint(records.select("run_date", "ticker").dropna().distinct())
