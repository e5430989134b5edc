"""Queries on the factor model and the first stage of the screen."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from equisift.operators import factor_history, factor_model, factor_studies, prices
from equisift.plans.prices import PriceHistory
from equisift.plans.research import backfill_factor_screen, write_styles
from equisift.plans.screen import Screen, write_candidates, write_proxy_factors
from equisift.queries import query

HISTORY_RUNS = 24


def _fit_factor_model(run: Screen) -> DataFrame:
    return factor_model.fit_factors(run.aligned_returns, run.config)


def _get_recent_run_dates(run: Screen) -> list[date]:
    start_date = run.config.run_date - timedelta(days=31 * HISTORY_RUNS)
    return factor_history.get_monthly_run_dates(start_date, run.config.run_date)[
        -HISTORY_RUNS:
    ]


@query
def factor_aligned_returns(run: Screen) -> DataFrame:
    """Return weekly returns joined to the factor returns for the same week."""
    aligned = run.aligned_returns
    return aligned.select(
        "ticker", "week_end", "ret", "excess_ret", "origin", *run.config.factors
    )


@query
def factor_regression(run: Screen) -> DataFrame:
    """Estimate each ticker's weekly alpha, factor exposures and volatility."""
    beta_columns = [f"beta_{name}" for name in run.config.factors]
    return _fit_factor_model(run).select(
        "ticker", "n_obs", "alpha", *beta_columns, "volatility"
    )


@query
def factor_expected_sharpe(run: Screen) -> DataFrame:
    """Compute the annual return and Sharpe ratio implied by each ticker's factor exposures."""
    fits = _fit_factor_model(run)
    return fits.select(
        "ticker", "n_obs", "expected_return", "annual_volatility", "expected_sharpe"
    )


@query
def factor_screen(run: Screen) -> DataFrame:
    """Select the candidates: stocks in the universe with an expected Sharpe ratio above 1."""
    return write_candidates(run, run.scratch("screen"))


@query
def factor_screen_fallback(run: Screen) -> DataFrame:
    """Report which screening results would change if only the fallback factors were available."""
    returns = prices.weekly_returns(run.universe_series, run.config)
    factor_returns = run.inputs.read("factor_returns")
    comparison = factor_studies.compare_fallback_results(
        returns, factor_returns, run.config
    )
    return comparison.join(run.universe, "ticker").select("isin", *comparison.columns)


@query
def factor_screen_confidence(run: Screen) -> DataFrame:
    """Estimate each candidate's probability of passing the screen by bootstrapping weeks."""
    returns = prices.weekly_returns(run.universe_series, run.config)
    aligned = factor_model.align_factors(returns, run.factor_weeks, run.config)
    return factor_studies.bootstrap_pass_probabilities(aligned, run.config)


@query
def factor_fit_diagnostics(run: Screen) -> DataFrame:
    """Compute the explained variance, residual risk and t-statistics of each regression."""
    return factor_model.fit_diagnostics(_fit_factor_model(run), run.config)


@query
def factor_set_comparison(run: Screen) -> DataFrame:
    """Compare each ticker's expected Sharpe ratio across 1-, 3-, 5- and 6-factor models."""
    return factor_model.compare_factor_sets(run.aligned_returns, run.config)


@query
def rolling_market_beta(run: Screen) -> DataFrame:
    """Compute each ticker's market beta and volatility over a rolling one-year window."""
    return factor_studies.compute_rolling_beta(run.aligned_returns)


@query
def robust_factor_regression(run: Screen) -> DataFrame:
    """Estimate each ticker's exposures with Huber regression, which downweights outlier weeks."""
    return factor_studies.fit_huber_regressions(run.aligned_returns, run.config)


@query
def factor_style_clusters(run: Screen) -> DataFrame:
    """Group tickers into eight clusters by factor exposure, to help diversify picks."""
    return write_styles(run, run.scratch("styles"))


@query
def fallback_factor_build(run: Screen) -> DataFrame:
    """Build proxies for the six weekly factors from the universe's prices and fundamentals."""
    return write_proxy_factors(run, run.scratch("factors"))


@query
def point_in_time_factors(run: Screen) -> DataFrame:
    """Build the six weekly factors from portfolios sorted on point-in-time filings."""
    return write_proxy_factors(run, run.scratch("factors"), from_filings=True)


@query
def factor_screen_backfill(run: Screen) -> DataFrame:
    """Backfill the candidates for each of the last 24 monthly runs."""
    run_dates = _get_recent_run_dates(run)
    output_dir = run.scratch("backfill")
    return backfill_factor_screen(
        run.inputs, run.config, run_dates[0], run_dates[-1], output_dir
    )


@query
def factor_screen_backtest(run: Screen) -> DataFrame:
    """Backtest each past monthly run's candidates against the universe over the following month."""
    past_dates = _get_recent_run_dates(run)[:-1]
    bars = run.inputs.read("daily_prices")
    factor_returns = run.inputs.read("factor_returns")
    fits = factor_history.fit_factors_by_run(
        bars, factor_returns, past_dates, run.config, run.universe
    )
    picks = factor_history.select_picks_by_run(run.universe, fits, run.config)
    return factor_history.backtest(run.universe, picks, bars, past_dates)


@query
def stored_history_screen(run: Screen, min_buckets: int = 4) -> DataFrame:
    """Run the factor screen on a price history bucketed by ticker, to avoid shuffling prices."""
    output_dir = run.scratch("history")
    history = PriceHistory(run.inputs.spark, output_dir)
    history.create_if_missing(run.inputs.read("daily_prices"), min_buckets)
    bucketed_inputs = run.inputs.with_sources(daily_prices=history.read())
    return write_candidates(Screen(bucketed_inputs, run.config), output_dir)
