"""Company fundamentals: market cap, revenue growth and net margin.

Symbols are joined as stored, without normalisation. `profile_keys` counts the rows that have a
non-normalised join key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from equisift.functions.dates import fiscal_period_start, month_number
from equisift.functions.numbers import nan_to_null
from equisift.functions.text import clean_symbol
from equisift.toolkit.ranking import add_group_row_number, top_n_per_group

# Growth and margin look back this many statements, which need not be consecutive years.
TREND_PERIODS = 3


def _latest_first_order() -> list[Column]:
    return [desc("period_start"), desc("row_no")]


def _parse_statements(profit_loss: DataFrame) -> DataFrame:
    return profit_loss.filter(col("ticker").isNotNull()).select(
        "row_no",
        col("ticker").alias("symbol"),
        "year_label",
        fiscal_period_start("year_label").alias("period_start"),
        nan_to_null("sales_cr").alias("sales_cr"),
        nan_to_null("net_profit_cr").alias("net_profit_cr"),
    )


def get_valid_statements(profit_loss: DataFrame) -> DataFrame:
    """Return the income statements that have a symbol, sales and a full fiscal year label."""
    is_valid = col("period_start").isNotNull() & col("sales_cr").isNotNull()
    return _parse_statements(profit_loss).filter(is_valid).drop("year_label")


def rank_statements(statements: DataFrame) -> DataFrame:
    """Add `recency`, 1 for a symbol's latest statement. A restatement ranks ahead of the original."""
    return add_group_row_number(
        statements, ["symbol"], _latest_first_order(), "recency"
    )


def compute_statement_trends(
    statements: DataFrame, periods: int = TREND_PERIODS
) -> DataFrame:
    """Compute revenue CAGR and average net margin per symbol, both in percent.

    Growth is compounded over the `n_periods` periods up to the latest statement (`periods`, or
    fewer for a short history) and requires positive sales at both ends. The margin is the mean of
    the `n_used` non-null ratios in the latest statements; older ones never replace a null ratio.
    `span_months` is the actual number of months that the growth rate covers.
    """
    recent = top_n_per_group(
        statements, ["symbol"], _latest_first_order(), periods + 1, "recency"
    )
    n_periods = (count("*") - 1).cast("int")
    end_sales = min_by("sales_cr", "recency")
    start_sales = max_by("sales_cr", "recency")
    cagr = (
        F.pow(try_divide(end_sales, start_sales), try_divide(lit(1.0), n_periods)) - 1
    )
    margin = when(col("recency") <= periods, try_divide("net_profit_cr", "sales_cr"))
    month = month_number("period_start")
    return recent.groupBy("symbol").agg(
        n_periods.alias("n_periods"),
        nan_to_null(when((start_sales > 0) & (end_sales > 0), 100 * cagr)).alias(
            "revenue_cagr_3yr"
        ),
        count(margin).cast("int").alias("n_used"),
        nan_to_null(100 * avg(margin)).alias("npm_avg_3yr"),
        when(n_periods > 0, F.max(month) - F.min(month)).alias("span_months"),
    )


def compute_revenue_growth(statements: DataFrame) -> DataFrame:
    """Return each symbol's revenue CAGR and its number of available statements."""
    counts = statements.groupBy("symbol").agg(count("*").alias("n_statements"))
    growth = counts.join(compute_statement_trends(statements), "symbol")
    return growth.select("symbol", "n_statements", "n_periods", "revenue_cagr_3yr")


def get_market_caps(key_metrics: DataFrame) -> DataFrame:
    """Return the market cap in crore from each symbol's first row, even if it is null."""
    by_symbol = key_metrics.groupBy(col("ticker").alias("symbol"))
    return by_symbol.agg(
        nan_to_null(min_by("market_cap", "row_no")).alias("market_cap_cr")
    )


def attach_fundamentals(
    stocks: DataFrame, key_metrics: DataFrame, profit_loss: DataFrame
) -> DataFrame:
    """Left join market cap, revenue growth and net margin, keeping stocks with missing values."""
    trends = compute_statement_trends(get_valid_statements(profit_loss))
    trends = trends.select("symbol", "revenue_cagr_3yr", "npm_avg_3yr")
    return stocks.join(get_market_caps(key_metrics), "symbol", "left").join(
        trends, "symbol", "left"
    )


def audit_statements(profit_loss: DataFrame) -> DataFrame:
    """Report rejected statements by reason, duplicate periods and the growth span per symbol."""
    status = (
        when(col("year_label").rlike("(?i)TTM"), "n_ttm")
        .when(isnull("period_start"), "n_bad_label")
        .when(isnull("sales_cr"), "n_no_sales")
        .otherwise("n_usable")
    )
    classified = _parse_statements(profit_loss).withColumn("verdict", status)
    period_counts = classified.groupBy("symbol", "verdict", "period_start").count()

    def count_with_status(name: str) -> Column:
        return F.sum(when(col("verdict") == name, col("count")).otherwise(0))

    is_valid = col("verdict") == "n_usable"
    counts = period_counts.groupBy("symbol").agg(
        F.sum("count").alias("n_rows"),
        *[
            count_with_status(name).alias(name)
            for name in ("n_ttm", "n_bad_label", "n_no_sales", "n_usable")
        ],
        (count_with_status("n_usable") - count_if(is_valid)).alias("n_repeated"),
        F.max(when(is_valid, col("period_start"))).alias("latest_period"),
    )
    spans = compute_statement_trends(get_valid_statements(profit_loss)).select(
        "symbol", "span_months"
    )
    return counts.join(spans, "symbol", "left")


def profile_keys(tables: Mapping[str, DataFrame], companies: DataFrame) -> DataFrame:
    """Count each table's rows, distinct symbols, and rows with missing, non-normalised or orphan keys."""
    symbol = clean_symbol("ticker")
    known_symbols = companies.groupBy(symbol.alias("symbol")).agg(
        lit(True).alias("known")
    )
    has_key = col("symbol").isNotNull()

    def sum_or_zero(values: Column) -> Column:
        return coalesce(F.sum(values), lit(0))

    profiles = [
        df.groupBy(symbol.alias("symbol"))
        .agg(count("*").alias("n"), count_if(col("ticker") != symbol).alias("n_untidy"))
        .join(known_symbols, "symbol", "left")
        .agg(
            lit(name).alias("table_name"),
            sum_or_zero(col("n")).alias("n_rows"),
            sum_or_zero(when(~has_key, col("n"))).alias("n_keyless"),
            count("symbol").alias("n_symbols"),
            sum_or_zero(col("n_untidy")).alias("n_untidy"),
            sum_or_zero(when(has_key & isnull("known"), col("n"))).alias("n_orphans"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
