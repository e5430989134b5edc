"""Robustness checks for factor fits: fallback factors, rolling betas, Huber fits and bootstrapping.

A ticker has at most one aligned row per lookback week, so the lookback length bounds the size of
every window partition and every group passed to a pandas UDF.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pandas_udf,
    pmod,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.regression import fit_huber, bootstrap_sharpe_ratios
from equisift.operators.factor_model import (
    PRIMARY_SOURCE,
    align_factors,
    passes_sharpe,
    regression_sums,
    select_factors,
    solve_fits,
)

# In residual standard deviations; on normal errors the fit is 95% as efficient as least squares.
HUBER_CUTOFF = 1.345


def compare_fallback_results(
    returns: DataFrame, factor_returns: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Compare each ticker's screen result with and without the primary factors, in one pass."""
    baseline_factors = select_factors(factor_returns, config)
    fallback_factors = select_factors(
        factor_returns.where(col("origin") != PRIMARY_SOURCE), config
    )
    scenarios = baseline_factors.withColumn("is_usual", lit(True))
    scenarios = scenarios.unionByName(
        fallback_factors.withColumn("is_usual", lit(False))
    )

    aligned = align_factors(returns, scenarios, config, "left")
    sums = aligned.groupBy("ticker", "is_usual").agg(*regression_sums(config.factors))

    def scenario_value(in_scenario: Column, column: str) -> Column:
        return F.max(when(in_scenario, col(column)))

    is_baseline = col("is_usual")
    passes_baseline = passes_sharpe(config, "usual_sharpe")
    passes_fallback = passes_sharpe(config, "fallback_sharpe")
    outcome = (
        when(passes_baseline & passes_fallback, "both")
        .when(passes_baseline, "usual_only")
        .when(passes_fallback, "fallback_only")
        .otherwise("neither")
    )
    return (
        solve_fits(sums, config)
        .groupBy("ticker")
        .agg(
            scenario_value(is_baseline, "expected_sharpe").alias("usual_sharpe"),
            scenario_value(~is_baseline, "expected_sharpe").alias("fallback_sharpe"),
            scenario_value(~is_baseline, "expected_return").alias("fallback_return"),
        )
        .withColumn("verdict", outcome)
    )


def compute_rolling_beta(
    aligned: DataFrame,
    n_weeks: int = WEEKS_PER_YEAR,
    min_obs: int = WEEKS_PER_YEAR // 2,
) -> DataFrame:
    """Compute market beta and annual volatility over a trailing window of `n_weeks` calendar weeks.

    A sliding frame would recompute every window, and differencing cumulative sums would retain
    an outlier's rounding error after it left the window. Instead, time is split into blocks of
    `n_weeks`: a window is the head of its own block plus the tail of the previous one, and each
    part is a running aggregate over rows inside the window (van Herk, 1992).
    """
    week_no = floor(unix_date("week_end") / 7)
    exploded = aligned.select(
        "ticker",
        "week_end",
        "ret",
        "mkt_rf",
        explode(lit([False, True])).alias("in_tail"),
    ).withColumns(
        {
            "block": floor(week_no / n_weeks) + col("in_tail").cast("int"),
            "place": pmod(week_no, lit(n_weeks)),
        }
    )
    block_window = Window.partitionBy("ticker", "block")
    in_tail = col("in_tail")
    running_frame = Window.unboundedPreceding, Window.currentRow
    head = _window_moments(
        ~in_tail, block_window.orderBy("place", in_tail).rowsBetween(*running_frame)
    )
    tail = _window_moments(
        in_tail,
        block_window.orderBy(desc("place"), in_tail).rowsBetween(*running_frame),
    )

    def pooled_comoment(a: str, b: str) -> Column:
        """Merge the head and tail sums of deviation products (Chan, Golub and LeVeque, 1979)."""
        correction = (
            f"(head.{a} - tail.{a}) * (head.{b} - tail.{b}) * head.n * tail.n / n_obs"
        )
        return expr(f"head.{a}{b} + coalesce(tail.{a}{b} + {correction}, 0)")

    variance = pooled_comoment("y", "y") / (col("n_obs") - 1)
    return (
        exploded.withColumns({"head": head, "tail": tail})
        .withColumn("n_obs", expr("head.n + tail.n"))
        .where(~in_tail & (col("n_obs") >= max(min_obs, 2)))
        .select(
            "ticker",
            "week_end",
            "n_obs",
            try_divide(pooled_comoment("x", "y"), pooled_comoment("x", "x")).alias(
                "beta"
            ),
            sqrt(variance * WEEKS_PER_YEAR).alias("annual_volatility"),
        )
    )


def _window_moments(condition: Column, window: WindowSpec) -> Column:
    """Return the count, means and co-moments of market (x) and stock (y) returns in matching rows."""
    x = when(condition, col("mkt_rf"))
    y = when(condition, col("ret"))
    xx = regr_sxx(y, x).over(window)
    yy = regr_syy(y, x).over(window)

    def mean(values: Column, sum_squares: Column) -> Column:
        """Return the mean, exact for constant values so that a constant window has zero variance."""
        return when(sum_squares == 0, F.max(values).over(window)).otherwise(
            avg(values).over(window)
        )

    return struct(
        count(x).over(window).alias("n"),
        mean(x, xx).alias("x"),
        mean(y, yy).alias("y"),
        xx.alias("xx"),
        regr_sxy(y, x).over(window).alias("xy"),
        yy.alias("yy"),
    )


def _collect_weekly_observations(config: ScreenConfig) -> Column:
    """Collect a ticker's factor and excess returns into a flat array, ordered by week."""
    observation = struct(
        "week_end", array(*config.factors, "excess_ret").alias("values")
    )
    return flatten(sort_array(collect_list(observation))["values"]).alias("weeks")


def fit_huber_regressions(
    aligned: DataFrame, config: ScreenConfig, min_obs: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Refit each ticker with Huber loss to downweight outliers such as price spikes and splits.

    The cutoff is fixed from the OLS residuals; tickers without any residuals are omitted.
    """
    n_cols = len(config.factors) + 1
    columns = ["cutoff", "loss", "alpha", *(f"beta_{name}" for name in config.factors)]

    @pandas_udf(", ".join(f"{name} double" for name in columns))
    def fit_huber_batch(observations: pd.Series) -> pd.DataFrame:
        fits = np.full((len(observations), len(columns)), np.nan)
        for i, values in enumerate(observations):
            matrix = values.reshape(-1, n_cols)
            if fit := fit_huber(matrix[:, :-1], matrix[:, -1], HUBER_CUTOFF):
                fits[i] = np.hstack(fit)
        return pd.DataFrame(fits, columns=columns)

    return (
        aligned.groupBy("ticker")
        .agg(count("*").alias("n_obs"), _collect_weekly_observations(config))
        .where(col("n_obs") >= min_obs)
        .withColumn("fit", fit_huber_batch.asNondeterministic()("weeks"))
        .select("ticker", "n_obs", "fit.*")
        .where(col("cutoff").isNotNull())
    )


def bootstrap_pass_probabilities(
    aligned: DataFrame, config: ScreenConfig, n_resamples: int = 400
) -> DataFrame:
    """For each ticker that passes the screen, return the share of bootstrap resamples that pass.

    400 resamples keep the standard error at or below 0.025. The random seed is derived from the
    ticker, so the estimates do not depend on the partitioning or on the other tickers.
    """
    n_cols = len(config.factors) + 1
    min_weekly_sharpe = config.min_sharpe / math.sqrt(WEEKS_PER_YEAR)

    @pandas_udf("double")
    def estimate_pass_probability(
        tickers: pd.Series, observations: pd.Series
    ) -> pd.Series:
        probabilities = []
        for ticker, values in zip(tickers, observations):
            matrix = values.reshape(-1, n_cols)
            seed = zlib.crc32(ticker.encode())
            sharpe_ratios = bootstrap_sharpe_ratios(
                matrix[:, :-1], matrix[:, -1], n_resamples, seed
            )
            probabilities.append(np.mean(sharpe_ratios > min_weekly_sharpe))
        return pd.Series(probabilities, dtype=float)

    sums = aligned.groupBy("ticker").agg(
        _collect_weekly_observations(config), *regression_sums(config.factors)
    )
    passing_fits = solve_fits(sums, config).where(passes_sharpe(config))
    pass_probability = estimate_pass_probability("ticker", "weeks").alias("pass_chance")
    return passing_fits.select("ticker", "n_obs", "expected_sharpe", pass_probability)
