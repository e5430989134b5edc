"""Fit a factor regression per stock and derive its expected Sharpe ratio.

The model follows Fama and French (2015) with Carhart's (1997) momentum factor. Spark aggregates
each stock's weekly returns into sums of products, so the pandas UDF solves one row per stock.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    equal_null,
    explode,
    pandas_udf,
    struct,
    try_divide,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.numbers import exceeds, is_finite
from equisift.functions.regression import least_squares, product_terms

log = logging.getLogger(__name__)

PRIMARY_SOURCE = "primary"
FALLBACK_SOURCE = "fallback"


def get_complete_factor_weeks(
    factor_returns: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Return the lookback weeks in which all factors are finite, deduplicated by week and origin.

    The result has at most one row per origin and lookback day, regardless of the number of
    stocks, so it is safe to broadcast.
    """
    is_complete = reduce(Column.__and__, map(is_finite, config.factors))
    is_known_origin = col("origin").isin(PRIMARY_SOURCE, FALLBACK_SOURCE)
    return (
        factor_returns.where(
            config.in_lookback("week_end") & is_known_origin & is_complete
        )
        .select("week_end", "origin", *config.factors)
        .dropDuplicates(["week_end", "origin"])
    )


def select_factors(factor_returns: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return complete weeks from the primary source, or the fallback if it has no lookback rows.

    All weeks come from the same source.
    """
    lookback_df = factor_returns.where(config.in_lookback("week_end"))
    primary, fallback = (
        lookback_df.where(col("origin") == origin)
        for origin in (PRIMARY_SOURCE, FALLBACK_SOURCE)
    )
    if not primary.isEmpty():
        return get_complete_factor_weeks(primary, config)
    fallback_message = (
        "there is no fallback either" if fallback.isEmpty() else "using the fallback"
    )
    log.warning(
        "No primary factors for the run of %s: %s", config.run_date, fallback_message
    )
    return get_complete_factor_weeks(fallback, config)


def align_factors(
    returns: DataFrame,
    factor_weeks: DataFrame,
    config: ScreenConfig,
    how: str = "inner",
) -> DataFrame:
    """Join weekly returns to the output of `get_complete_factor_weeks` and add the excess return."""
    excess_return = col("ret") - config.risk_free_rate / WEEKS_PER_YEAR
    return returns.withColumn("excess_ret", excess_return).join(
        broadcast(factor_weeks), "week_end", how
    )


def _factor_product_exprs(factors: Sequence[str]) -> dict[str, str]:
    """Map column names to SQL expressions for the pairwise products of the intercept and factors."""
    variables = ["one", *factors]
    operands = ["if(excess_ret is null, 0d, 1d)", *factors]
    return {
        f"sum_{variables[i]}_{variables[j]}": f"{operands[i]} * {operands[j]}"
        for i, j in product_terms(len(variables))
    }


def _regression_sum_names(factors: Sequence[str]) -> list[str]:
    """Return the sum column names in `least_squares` order. `deviation` is the demeaned return."""
    variables = ["one", *factors, "deviation"]
    return [
        f"sum_{variables[i]}_{variables[j]}" for i, j in product_terms(len(variables))
    ]


def regression_sums(factors: Sequence[str]) -> list[Column]:
    """Return aggregates that compute the regression's sufficient statistics from aligned returns.

    Sums involving the return are centred on its running mean to avoid catastrophic cancellation.
    """
    aggregates = {
        **{
            name: f"sum({product})"
            for name, product in _factor_product_exprs(factors).items()
        },
        **{
            f"sum_{name}_deviation": f"regr_sxy(excess_ret, {name})" for name in factors
        },
        "sum_one_deviation": "0d",
        "sum_deviation_deviation": "regr_syy(excess_ret, excess_ret)",
        "level": "avg(excess_ret)",
        "lowest": "min(excess_ret)",
        "highest": "max(excess_ret)",
    }
    return [F.expr(f"{aggregate} as {name}") for name, aggregate in aggregates.items()]


def merge_regression_sums(
    partial_sums: DataFrame, keys: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Merge the partial `regression_sums` of a few disjoint segments of weeks per key.

    Each segment's deviations are recentred on the pooled mean (Chan, Golub and LeVeque, 1979).
    """
    key_window = Window.partitionBy(*keys)
    n_weeks = col("sum_one_one")
    pooled_mean = F.sum(n_weeks * col("level")).over(key_window) / F.sum(n_weeks).over(
        key_window
    )
    aggregates = {
        **{name: f"sum({name})" for name in _factor_product_exprs(factors)},
        **{
            f"sum_{name}_deviation": f"sum(sum_{name}_deviation + sum_one_{name} * gap)"
            for name in ("one", *factors)
        },
        "sum_deviation_deviation": "sum(sum_deviation_deviation + sum_one_one * gap * gap)",
        "level": "min(common)",
        "lowest": "min(lowest)",
        "highest": "max(highest)",
    }
    with_offsets = partial_sums.withColumn("common", pooled_mean).withColumn(
        "gap", F.expr("level - common")
    )
    return with_offsets.groupBy(*keys).agg(
        *[F.expr(f"{expr} as {name}") for name, expr in aggregates.items()]
    )


def _least_squares_fit_struct(factors: Sequence[str]) -> Column:
    """Return the OLS fit on `factors` as a struct, from `regression_sums` that include them."""
    n_factors = len(factors)
    stat_names = ["premium", "volatility", "r_squared", "residual_sd"]
    coefficients = ["alpha", *(f"beta_{name}" for name in factors)]
    columns = [*coefficients, *(f"{name}_error" for name in coefficients), *stat_names]

    @pandas_udf(", ".join(f"{name} double" for name in columns))
    def solve_ols(
        sums: pd.DataFrame, is_constant: pd.Series, mean_return: pd.Series
    ) -> pd.DataFrame:
        fit = least_squares(sums.to_numpy(float), is_constant.to_numpy(bool), n_factors)
        fit["coefficients"][:, 0] += mean_return.to_numpy(float)
        arrays = [
            fit[name] for name in ["coefficients", "standard_errors", *stat_names]
        ]
        return pd.DataFrame(np.column_stack(arrays), columns=columns)

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it in filters.
    solve_udf = solve_ols.asNondeterministic()
    return solve_udf(
        struct(*_regression_sum_names(factors)),
        equal_null("lowest", "highest"),
        "level",
    )


def annualized_metrics(fit: Column, config: ScreenConfig) -> dict[str, Column]:
    """Return the annualised expected return, volatility and Sharpe ratio.

    Alpha is excluded because it would make the expected return equal the historical mean.
    """
    premium = fit["premium"] * WEEKS_PER_YEAR
    volatility = fit["volatility"] * math.sqrt(WEEKS_PER_YEAR)
    return {
        "expected_return": premium + config.risk_free_rate,
        "annual_volatility": volatility,
        "expected_sharpe": try_divide(premium, volatility),
    }


def solve_fits(sums: DataFrame, config: ScreenConfig) -> DataFrame:
    """Solve each row's regression, replacing its `regression_sums` columns with the results.

    The results are `n_obs`, `alpha`, a `beta_<factor>` per factor, an `_error` per coefficient,
    the weekly `volatility`, `r_squared`, `residual_sd`, `expected_return`, `annual_volatility`
    and `expected_sharpe`. All but `n_obs` are null with fewer weeks than factors plus two, or
    with linearly dependent factors. The Sharpe ratio is null for constant returns.
    """
    intermediate_cols = {
        *_regression_sum_names(config.factors),
        "level",
        "lowest",
        "highest",
    }
    metrics = annualized_metrics(col("fit"), config)
    return sums.withColumn("fit", _least_squares_fit_struct(config.factors)).select(
        *[name for name in sums.columns if name not in intermediate_cols],
        col("sum_one_one").cast("long").alias("n_obs"),
        "fit.*",
        *[value.alias(name) for name, value in metrics.items()],
    )


def fit_factors(aligned: DataFrame, config: ScreenConfig) -> DataFrame:
    """Fit the factor model per ticker. See `solve_fits` for the output columns."""
    return solve_fits(
        aligned.groupBy("ticker").agg(*regression_sums(config.factors)), config
    )


def passes_sharpe(config: ScreenConfig, column: str = "expected_sharpe") -> Column:
    """Return whether the Sharpe ratio exceeds `config.min_sharpe`. A missing ratio fails."""
    return exceeds(column, config.min_sharpe)


def fit_diagnostics(fits: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return R-squared, residual risk and t-statistics for fits with non-zero volatility."""
    coefficients = {"t_alpha": "alpha"} | {
        f"t_{name}": f"beta_{name}" for name in config.factors
    }
    t_values = [
        try_divide(name, f"{name}_error").alias(t) for t, name in coefficients.items()
    ]
    non_constant_fits = fits.where(col("volatility") > 0)
    return non_constant_fits.select(
        "ticker", "n_obs", "r_squared", "residual_sd", *t_values
    )


def compare_factor_sets(
    aligned: DataFrame, config: ScreenConfig, model_sizes: Sequence[int] = (1, 3, 5, 6)
) -> DataFrame:
    """Screen each ticker under nested models that use the first n factors, for n in `model_sizes`.

    The smaller models need only a subset of the full model's sums, so one aggregation is enough.
    """
    sums = aligned.groupBy("ticker").agg(*regression_sums(config.factors))
    fits = sums.withColumns(
        {f"fit_{n}": _least_squares_fit_struct(config.factors[:n]) for n in model_sizes}
    )
    models = [
        F.expr(f"struct({n} as n_factors, fit_{n}.premium, fit_{n}.volatility)")
        for n in model_sizes
    ]
    return (
        fits.select("ticker", explode(array(*models)).alias("fit"))
        .withColumns(annualized_metrics(col("fit"), config))
        .select("ticker", "fit.n_factors", "expected_return", "expected_sharpe")
        .withColumn("passed", passes_sharpe(config))
    )
