"""Build proxies for the six factors from stock data when no factor source is available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    make_date,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from equisift.config import FACTORS, WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.numbers import exceeds, finite_or_null
from equisift.operators.factor_model import FALLBACK_SOURCE
from equisift.toolkit.ranking import medians, add_group_row_number
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import look_up

# Momentum is the past year's return excluding the last month. Long the top 30%, short the bottom 30%.
MOMENTUM_SKIPPED_WEEKS = 4
MOMENTUM_TAIL = 0.3

# Filing-based portfolios rebalance each 1 July, using fiscal years that ended within the age limit.
REBALANCING_MONTH = 7
MAX_FILING_AGE_MONTHS = 24


def assign_portfolio_sides(stocks: DataFrame) -> DataFrame:
    """Split tickers at each factor's median score: true for long, false for short, null if unscored.

    The long sides hold small companies, those with high reserves relative to market cap, those
    with a high return on capital, and those with slow revenue growth (a proxy for low
    investment). Only current fundamentals are available, so the sides are the same every week.
    This is adequate for estimating exposures, but would add look-ahead bias to a backtest.
    """
    market_cap = when(col("market_cap_cr") > 0, col("market_cap_cr"))
    scores = {
        "smb": -market_cap,
        "hml": col("reserves") / market_cap,
        "rmw": col("roce"),
        "cma": -col("revenue_cagr_3yr"),
    }
    scored = checkpoint(
        stocks.select(
            "ticker", *[finite_or_null(score).alias(f) for f, score in scores.items()]
        )
    )
    median_scores = medians(scored, [], list(scores), row_key="ticker").first()
    return scored.withColumns(
        {name: col(name) > lit(median_scores[name]) for name in scores}
    )


def assign_yearly_sides(stocks: DataFrame, filings: DataFrame) -> DataFrame:
    """Assign sides like `assign_portfolio_sides`, but per ticker and `year`, as of 1 July.

    Use each company's latest filing for its latest fiscal year at that date, so neither later
    restatements nor current figures cause look-ahead bias. Value is book-to-market,
    profitability is operating profit over book value, and investment is asset growth.
    """
    rebalance_date = make_date("year", lit(REBALANCING_MONTH), lit(1))
    expiry_date = add_months("period_end", MAX_FILING_AGE_MONTHS)
    market_cap, book_value, assets, prior_assets = (
        when(exceeds(name, 0), col(name))
        for name in ("market_cap", "book_value", "assets", "prior_assets")
    )
    scores = {
        "smb": -market_cap,
        "hml": book_value / market_cap,
        "rmw": col("operating_profit") / book_value,
        "cma": -assets / prior_assets,
    }
    score_struct = struct(
        *[finite_or_null(score).alias(name) for name, score in scores.items()]
    )
    scored = checkpoint(
        filings.withColumn(
            "year", explode(sequence(year("period_end"), year(expiry_date)))
        )
        .filter(
            (greatest("period_end", "filed_on") < rebalance_date)
            & (rebalance_date <= expiry_date)
        )
        .groupBy("symbol", "year")
        .agg(
            max_by(score_struct, struct("period_end", "filed_on", "filing_id")).alias(
                "figures"
            )
        )
        .join(stocks, "symbol")
        .select("ticker", "year", "figures.*")
    )
    yearly_medians = medians(scored, ["year"], list(scores), row_key="ticker")
    yearly_medians = checkpoint(
        yearly_medians.select("year", struct(*scores).alias("middle"))
    )
    with_medians = look_up(scored, yearly_medians, ["year"], spread_by=["ticker"])
    return with_medians.withColumns(
        {f: col(f) > col("middle")[f] for f in scores}
    ).drop("middle")


def proxy_factors(
    returns: DataFrame, sides: DataFrame, config: ScreenConfig
) -> DataFrame:
    """Compute weekly returns of equal-weighted portfolios, in the factor table's schema.

    `sides` has one row per ticker, or per ticker and `year`. The market factor is the mean excess
    return of the week's `n_stocks`; the other factors are long minus short, and null for weeks
    in which either side is empty. Outliers are not trimmed or winsorised.
    """
    ret = col("ret")
    portfolio_year = year(add_months("week_end", 1 - REBALANCING_MONTH))
    join_keys = [name for name in sides.columns if name not in FACTORS]
    weekly_returns = _with_momentum_sides(returns).withColumn("year", portfolio_year)

    def mean_return(in_portfolio: Column) -> Column:
        return avg(when(in_portfolio, ret))

    market_factor, *long_short_factors = FACTORS
    return (
        weekly_returns.join(sides.hint("merge"), join_keys, "left")
        .groupBy("week_end")
        .agg(
            lit(FALLBACK_SOURCE).alias("origin"),
            (avg(ret) - config.risk_free_rate / WEEKS_PER_YEAR).alias(market_factor),
            *[
                (mean_return(col(f)) - mean_return(~col(f))).alias(f)
                for f in long_short_factors
            ],
            count("*").alias("n_stocks"),
        )
    )


def _with_momentum_sides(returns: DataFrame) -> DataFrame:
    """Add `wml`: true for the week's momentum winners, false for its losers. Break ties by ticker."""
    ticker_window = Window.partitionBy("ticker").orderBy(unix_date("week_end"))

    def sum_over_past_year(values: Column) -> Column:
        cumsum_at_end, cumsum_before_start = (
            F.sum(values).over(
                ticker_window.rangeBetween(
                    Window.unboundedPreceding, -7 * (lag_weeks + 1)
                )
            )
            for lag_weeks in (MOMENTUM_SKIPPED_WEEKS, WEEKS_PER_YEAR)
        )
        return cumsum_at_end - zeroifnull(cumsum_before_start)

    has_enough_history = zeroifnull(sum_over_past_year(lit(1))) >= WEEKS_PER_YEAR // 2
    momentum = sum_over_past_year(log1p("ret"))
    with_momentum = checkpoint(
        returns.withColumns({"has_past": has_enough_history, "momentum": momentum})
    )
    ranked = add_group_row_number(
        with_momentum,
        ["week_end", "has_past"],
        ["momentum", "ticker"],
        name="rank",
        size="n",
    )
    tail_size = MOMENTUM_TAIL * col("n")
    is_winner = col("n") - col("rank") < tail_size
    is_loser = col("rank") - 1 < tail_size
    return ranked.withColumn(
        "wml", when(col("has_past") & (is_winner != is_loser), is_winner)
    )
