"""Metrics for the two-stage screen, and diagnostics on which stocks it drops and why."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.numbers import exceeds
from equisift.operators.factor_model import (
    align_factors,
    passes_sharpe,
    regression_sums,
    solve_fits,
)
from equisift.operators.price_audits import insufficient_history_reason
from equisift.operators.prices import has_enough_history, performance_aggregates
from equisift.operators.valuation import fill_missing_classification
from equisift.toolkit.ranking import medians
from equisift.toolkit.scratch import checkpoint


def ticker_metrics(
    series: DataFrame,
    factor_weeks: DataFrame,
    config: ScreenConfig,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute all price-based screening metrics per ticker in a single pass.

    `extra_aggs` holds additional named per-ticker aggregates to compute in the same pass.
    """
    is_valid_obs = (
        has_enough_history(config) & col("ret").isNotNull() & col("origin").isNotNull()
    )
    variables = {
        name: when(is_valid_obs, col(name)) for name in (*config.factors, "excess_ret")
    }
    keys = ["ticker", "n_closes", "n_returns"]
    sums = (
        align_factors(series, factor_weeks, config, "left")
        .withColumns(variables)
        .groupBy(*keys)
        .agg(
            *performance_aggregates(config),
            *regression_sums(config.factors),
            *[value.alias(name) for name, value in extra_aggs.items()],
        )
    )
    metric_cols = [
        "price_perf_3yr",
        "n_obs",
        "expected_sharpe",
        "expected_return",
        *extra_aggs,
    ]
    risk_cols = [*(f"beta_{name}" for name in config.factors), "residual_sd"]
    return solve_fits(sums, config).select(*keys, *metric_cols, *risk_cols)


def find_price_warnings(
    series: DataFrame, factor_weeks: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Flag price data quality issues for each ticker that passes the factor screen.

    The screen does not reject delisted stocks or those fitted on only a few weeks. `warnings`
    lists `stale` (last traded over four weeks ago), `short` (fitted on less than a year), `thin`
    (over 20% of weeks empty) and `jumpy` (a weekly move of 45% or more, such as a stock split).
    """
    metrics = ticker_metrics(
        series,
        factor_weeks,
        config,
        last_week=F.max("last_week"),
        empty_share=avg(isnull("close_price").cast("int")),
        largest_move=F.max(F.abs("ret")),
    )
    warnings = concat_ws(
        ",",
        when(datediff(lit(config.run_date), "last_week") > 28, "stale"),
        when(col("n_obs") < WEEKS_PER_YEAR, "short"),
        when(col("empty_share") > 0.2, "thin"),
        when(col("largest_move") >= 0.45, "jumpy"),
    )
    metric_cols = [
        "expected_sharpe",
        "n_obs",
        "last_week",
        "empty_share",
        "largest_move",
    ]
    passing = metrics.filter(passes_sharpe(config))
    return passing.select("ticker", *metric_cols, warnings.alias("warnings"))


def stage_counts(spark: SparkSession, funnel: Mapping[str, int]) -> DataFrame:
    """Return (stage_no, stage, n_rows) for each funnel stage, in the order given."""
    rows = [
        struct(lit(stage_no), lit(stage), lit(n_rows).cast("long"))
        for stage_no, (stage, n_rows) in enumerate(funnel.items(), start=1)
    ]
    counts = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return counts.toDF("stage_no", "stage", "n_rows")


def assign_drop_reasons(valuations: DataFrame, config: ScreenConfig) -> DataFrame:
    """Label each stock with the first screening check it failed, or `selected`."""
    model_outcome = (
        when(isnull("expected_sharpe"), "no_sharpe")
        .when(~passes_sharpe(config), "low_sharpe")
        .when(~col("has_quote"), "no_quote")
        .when(isnull("actual_pe"), "no_pe")
        .when(~col("undervalued"), "not_undervalued")
        .otherwise("selected")
    )
    outcome = coalesce(insufficient_history_reason(config), model_outcome).alias(
        "outcome"
    )
    return valuations.select(
        "isin", "ticker", outcome, "expected_sharpe", "valuation_upside_pct"
    )


def sweep_thresholds(
    valuations: DataFrame,
    sharpe_levels: Sequence[float] = (0.5, 0.75, 1.0, 1.25, 1.5),
    upside_levels: Sequence[int] = (0, 10, 25, 50),
) -> DataFrame:
    """Compute pick counts, mean return and mean upside for each Sharpe and upside threshold pair.

    Stocks are pre-aggregated by sector and the highest thresholds they exceed, so only the
    aggregated rows are exploded across the pairs.
    """

    def max_level_exceeded(column: str, levels: Sequence[float]) -> Column:
        exceeded = [
            when(exceeds(column, level), level)
            for level in sorted(levels, reverse=True)
        ]
        return coalesce(*exceeded)

    threshold_pairs = array(
        *[
            struct(lit(sharpe).alias("min_sharpe"), lit(upside).alias("min_upside_pct"))
            for sharpe, upside in product(sharpe_levels, upside_levels)
        ]
    )
    threshold_cols = ["min_sharpe", "min_upside_pct"]
    totals = (
        valuations.groupBy(
            "sector",
            max_level_exceeded("expected_sharpe", sharpe_levels).alias("sharpe_level"),
            max_level_exceeded("valuation_upside_pct", upside_levels).alias(
                "upside_level"
            ),
        )
        .agg(
            count("*").alias("n"),
            F.sum("expected_return").alias("returns"),
            F.sum("valuation_upside_pct").alias("upsides"),
        )
        .select("*", inline(threshold_pairs))
        .filter("sharpe_level >= min_sharpe and upside_level >= min_upside_pct")
        .groupBy(*threshold_cols)
        .agg(
            F.sum("n").alias("n_stocks"),
            count_distinct("sector").alias("n_sectors"),
            (F.sum("returns") / F.sum("n")).alias("mean_return"),
            (F.sum("upsides") / F.sum("n")).alias("mean_upside_pct"),
        )
    )
    grid = valuations.sparkSession.range(1, numPartitions=1).select(
        inline(threshold_pairs)
    )
    return grid.join(totals, threshold_cols, "left").fillna(
        0, ["n_stocks", "n_sectors"]
    )


def profile_sectors(stocks: DataFrame, config: ScreenConfig) -> DataFrame:
    """Compute each sector's size, candidate count and exact medians from quoted, enriched stocks."""
    median_aliases = {
        "expected_sharpe": "median_sharpe",
        "actual_pe": "median_pe",
        "revenue_cagr_3yr": "median_cagr",
        "npm_avg_3yr": "median_margin",
        "price_perf_3yr": "median_perf",
    }
    sector = fill_missing_classification("sector").alias("sector")
    stocks = checkpoint(
        stocks.select(sector, "ticker", "market_cap_cr", *median_aliases)
    )
    totals = stocks.groupBy("sector").agg(
        count("*").alias("n_stocks"),
        count_if(passes_sharpe(config)).alias("n_candidates"),
        F.sum("market_cap_cr").alias("total_market_cap_cr"),
    )
    sector_medians = medians(stocks, ["sector"], list(median_aliases), row_key="ticker")
    return totals.join(
        sector_medians.withColumnsRenamed(median_aliases), "sector", "left"
    )
