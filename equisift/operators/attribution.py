"""Attribute each published pick's holding-period return to factor and stock-specific components."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, date_sub, lit, size

from equisift.config import ScreenConfig
from equisift.operators import factor_model
from equisift.toolkit.scratch import checkpoint


def attribute_returns(
    picks: DataFrame,
    run_dates: Sequence[date],
    returns: DataFrame,
    weekly_factors: DataFrame,
    config: ScreenConfig,
) -> DataFrame:
    """Decompose the excess return of each distinct (run_date, ticker) by factor.

    Betas are fitted on the `n_obs` weeks that ended before the run. The holding period is the
    `n_weeks` that start between that run and the next one in `run_dates`, which must be sorted.
    Over that period, `from_<factor>` is the beta times the summed factor return, and
    `stock_specific` is the residual of `excess_return`. Picks without a fit or without any week in
    the holding period are omitted.

    Weekly data is pre-aggregated once per ticker and period between runs, so all picks of a ticker
    reuse the same few partial sums.
    """
    run_date_array = lit(list(run_dates)).cast("array<date>")

    def count_runs_as_of(day: Column) -> Column:
        return size(F.filter(run_date_array, lambda run_date: run_date <= day))

    weeks = weekly_factors.withColumns(
        {
            "run_at_open": count_runs_as_of(date_sub("week_end", 6)),
            "run_at_close": count_runs_as_of(col("week_end")),
        }
    )
    period_sums = checkpoint(
        factor_model.align_factors(returns, weeks, config)
        .groupBy("ticker", "run_at_open", "run_at_close")
        .agg(
            F.sum("excess_ret").alias("earned"),
            *factor_model.regression_sums(config.factors),
        )
    )
    keys = ["run_date", "ticker"]
    run_number = array_position(run_date_array, col("run_date"))
    pick_periods = picks.join(period_sums, "ticker")
    estimation_periods = pick_periods.filter(col("run_at_close") < run_number)
    estimation_sums = factor_model.merge_regression_sums(
        estimation_periods, keys, config.factors
    )
    fits = factor_model.solve_fits(estimation_sums, config).filter(
        col("alpha").isNotNull()
    )
    holding_returns = (
        pick_periods.filter(col("run_at_open") == run_number)
        .groupBy(*keys)
        .agg(
            F.sum("sum_one_one").cast("long").alias("n_weeks"),
            F.sum("earned").alias("excess_return"),
            *[F.sum(f"sum_one_{name}").alias(name) for name in config.factors],
        )
    )
    contributions = {
        f"from_{name}": col(f"beta_{name}") * col(name) for name in config.factors
    }
    residual = (col("excess_return") - sum(contributions.values())).alias(
        "stock_specific"
    )
    attributed = fits.join(holding_returns, keys).withColumns(contributions)
    return attributed.select(
        *keys, "n_obs", "n_weeks", "excess_return", *contributions, residual
    )
