"""Portfolio optimisation for the current month's picks and the track record of past picks."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    datediff,
    equal_null,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    product,
    when,
    zeroifnull,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.operators.factor_history import MAX_ENTRY_AGE_DAYS
from equisift.operators.prices import with_entry_close
from equisift.toolkit.scratch import checkpoint

# Fractions of the Newton step that the line search evaluates in a single pass.
_LINE_SEARCH_STEP_SIZES = [0.0, *(0.5**halvings for halvings in range(40))]


def compute_max_sharpe_weights(
    stocks: DataFrame, factor_weeks: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Compute the long-only weights that maximise the expected Sharpe ratio.

    `stocks` must have ticker, sector, expected_return, the betas and a positive residual_sd. Under
    the factor model, a stock's optimal holding is its risk premium minus the priced cost of its
    factor exposures, floored at zero and divided by its residual variance (Elton, Gruber and
    Padberg, 1979). The solver therefore needs only one price per factor and never builds a
    stock-by-stock covariance matrix.

    Returns no rows if no stock is expected to beat the risk-free rate.
    """
    stocks = checkpoint(stocks)
    betas = [f"beta_{name}" for name in config.factors]
    # Safe to collect: one row per week. Projecting onto the eigenvectors decorrelates the factors.
    factor_returns = np.array(factor_weeks.select(*config.factors).collect()).reshape(
        -1, len(betas)
    )
    covariance = (
        np.atleast_2d(np.cov(factor_returns.T))
        if len(factor_returns) > 1
        else np.eye(len(betas))
    )
    variances, axes = np.linalg.eigh(covariance)
    axes = (axes * np.sqrt(np.maximum(variances, 0))).T
    exposures = {
        f"exposure_{n}": expr(_dot_product_sql(betas, axis))
        for n, axis in enumerate(axes)
    }
    stocks = stocks.withColumns(
        {
            "premium": (col("expected_return") - config.risk_free_rate)
            / WEEKS_PER_YEAR,
            "variance": col("residual_sd") ** 2,
            **exposures,
        }
    )
    raw_weight = expr(
        f"{_surplus_sql(exposures, _solve_factor_prices(stocks, exposures))} / variance"
    )
    total_weight, premium, residual_variance, *loadings = stocks.agg(
        F.sum(raw_weight),
        F.sum(raw_weight * col("premium")),
        F.sum(raw_weight**2 * col("variance")),
        *[F.sum(raw_weight * col(name)) for name in exposures],
    ).first()

    weighted = stocks.select(
        "ticker", "sector", "expected_return", raw_weight.alias("weight")
    )
    if not total_weight:
        weighted = weighted.limit(0)
        total_weight = 1.0
        premium = 0.0
        residual_variance = 1.0
        loadings = []
    premium *= WEEKS_PER_YEAR / total_weight
    volatility = (
        math.sqrt(WEEKS_PER_YEAR * (residual_variance + np.dot(loadings, loadings)))
        / total_weight
    )
    return weighted.withColumns(
        {
            "weight": col("weight") / total_weight,
            "portfolio_return": lit(premium + config.risk_free_rate),
            "portfolio_volatility": lit(volatility),
            "portfolio_sharpe": lit(premium / volatility),
        }
    )


def _dot_product_sql(columns: Collection[str], weights: np.ndarray) -> str:
    terms = zip(columns, weights.tolist(), strict=True)
    return " + ".join(f"{name} * {weight!r}D" for name, weight in terms)


def _surplus_sql(exposures: Collection[str], factor_prices: np.ndarray) -> str:
    return f"greatest(premium - ({_dot_product_sql(exposures, factor_prices)}), 0D)"


def _solve_factor_prices(stocks: DataFrame, exposures: Collection[str]) -> np.ndarray:
    """Minimise |factor_prices|^2 + sum(surplus^2 / variance), a convex piecewise quadratic.

    Newton's method converges exactly once the active set of stocks stops changing.
    """
    factor_prices = np.zeros(len(exposures))
    while True:
        step = _newton_step(stocks, exposures, factor_prices)
        costs = _evaluate_step_sizes(stocks, exposures, factor_prices, step)
        best_size = min(costs, key=costs.get, default=0.0)
        factor_prices = factor_prices + best_size * step
        if not best_size or costs[best_size] >= costs[0.0] * (1 - 1e-12):
            return factor_prices


def _newton_step(
    stocks: DataFrame, exposures: Collection[str], factor_prices: np.ndarray
) -> np.ndarray:
    active = stocks.withColumn(
        "surplus", expr(_surplus_sql(exposures, factor_prices))
    ).filter("surplus > 0")
    products = [
        f"sum({a} * {b} / variance)" for a in exposures for b in (*exposures, "surplus")
    ]
    sums = np.array([value or 0.0 for value in active.selectExpr(*products).first()])
    sums = sums.reshape(len(factor_prices), -1)
    return np.linalg.solve(
        np.eye(len(factor_prices)) + sums[:, :-1], sums[:, -1] - factor_prices
    )


def _evaluate_step_sizes(
    stocks: DataFrame,
    exposures: Collection[str],
    factor_prices: np.ndarray,
    step: np.ndarray,
) -> dict[float, float]:
    """Evaluate the objective at every line search step size in one pass over the stocks."""
    candidates = stocks.selectExpr(
        "variance",
        f"premium - ({_dot_product_sql(exposures, factor_prices)}) AS margin",
        f"{_dot_product_sql(exposures, step)} AS change",
        f"explode(array({', '.join(f'{size!r}D' for size in _LINE_SEARCH_STEP_SIZES)})) AS share",
    )
    cost = expr("sum(pow(greatest(margin - share * change, 0D), 2) / variance)")
    sums = candidates.groupBy("share").agg(cost).collect()
    return {
        size: total + np.sum((factor_prices + size * step) ** 2) for size, total in sums
    }


def _as_of_run_date(runs: Sequence[date]) -> Column:
    """Return the latest run date on or before `trade_date`."""
    run_dates = lit(list(runs)).cast("array<date>")
    return array_max(F.filter(run_dates, lambda run: run <= col("trade_date")))


def compute_price_steps(prices: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Return each daily close with its `run_date`, `change` from the prior close and `next_close`.

    `ends_run` flags a ticker's last close before another run; only these can be entry prices.
    Input that comes directly from a per-ticker window needs no extra shuffle or sort.
    """
    close = col("close_price")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    next_close = lead(close).over(ticker_window)
    next_run = lead("run_date").over(ticker_window)
    steps = prices.select(
        "ticker", "trade_date", close, _as_of_run_date(runs).alias("run_date")
    )
    return steps.withColumns(
        {
            "change": close - lag(close).over(ticker_window),
            "next_close": next_close,
            "ends_run": isnull(next_close) | ~equal_null("run_date", next_run),
        }
    )


def compute_track_record(
    picks: DataFrame, runs: Sequence[date], prices: DataFrame, days: DataFrame
) -> DataFrame:
    """Compute the daily value, from a base of 100, of an equal-weight portfolio of each run's picks.

    `picks` holds distinct (run_date, ticker) pairs, `prices` holds positive daily closes or the
    stored output of `compute_price_steps`, and `days` holds the distinct `trade_date`s to report.
    A pick is bought at its last close before the run, unless that is over `MAX_ENTRY_AGE_DAYS`
    old, and keeps its last price if it stops trading. A run with no holdings stays in cash.

    Each price change counts only towards its own day, so no forward fill is needed. The
    unpartitioned windows cover just one row per day of the lookback.
    """
    day = col("trade_date")
    steps = (
        prices
        if "ends_run" in prices.columns
        else checkpoint(compute_price_steps(prices, runs))
    )
    entries = with_entry_close(picks, steps.filter("ends_run"))
    holdings = checkpoint(
        entries.filter(datediff("run_date", "entry_date") <= MAX_ENTRY_AGE_DAYS)
    )
    gains = (
        steps.join(holdings, ["ticker", "run_date"])
        .groupBy(day)
        .agg(F.sum(col("change") / col("entry_close")).alias("gain"))
    )
    holding_counts = holdings.groupBy("run_date").agg(count("*").alias("n_held"))

    date_window = Window.orderBy(day)
    cumulative_gain = F.sum("gain").over(Window.partitionBy("run_date").orderBy(day))
    ends_run = col("run_date") != lead("run_date").over(date_window)
    prior_growth = product("closing").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("portfolio_value")
    return (
        days.withColumn("run_date", _as_of_run_date(runs))
        .dropna()
        .join(gains, "trade_date", "left")
        .join(holding_counts, "run_date", "left")
        .withColumn("growth", 1 + zeroifnull(cumulative_gain / col("n_held")))
        .withColumn("closing", when(ends_run, col("growth")))
        .select(
            day,
            "run_date",
            zeroifnull("n_held").alias("n_held"),
            (100 * coalesce(prior_growth, lit(1.0)) * col("growth")).alias(
                "portfolio_value"
            ),
        )
        .withColumn("peak_value", greatest(F.max(value).over(date_window), lit(100.0)))
        .withColumn("share_of_peak", value / col("peak_value"))
    )
