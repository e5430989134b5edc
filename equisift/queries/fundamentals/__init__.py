"""Queries on company income statements and market capitalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equisift.operators import fundamentals, prices
from equisift.plans.screen import Screen
from equisift.plans.universe import copy_fundamentals
from equisift.queries import query


def _read_valid_statements(run: Screen) -> DataFrame:
    return fundamentals.get_valid_statements(run.inputs.read("annual_profit_loss"))


@query
def fundamentals_load(run: Screen) -> DataFrame:
    """Copy and verify the three fundamentals tables, and return a profile of their keys."""
    return copy_fundamentals(run.inputs, run.scratch("fundamentals"))


@query
def annual_statements(run: Screen) -> DataFrame:
    """Rank each symbol's valid annual statements, newest first."""
    return fundamentals.rank_statements(_read_valid_statements(run))


@query
def revenue_cagr(run: Screen) -> DataFrame:
    """Compute each symbol's revenue CAGR over up to three of its most recent periods."""
    return fundamentals.compute_revenue_growth(_read_valid_statements(run))


@query
def net_margin_average(run: Screen) -> DataFrame:
    """Compute each symbol's mean net profit margin over its last three statements."""
    trends = fundamentals.compute_statement_trends(_read_valid_statements(run))
    return trends.select("symbol", "n_used", "npm_avg_3yr")


@query
def statement_audit(run: Screen) -> DataFrame:
    """Report the statements excluded from growth and margin, and each span's actual length."""
    return fundamentals.audit_statements(run.inputs.read("annual_profit_loss"))


@query
def universe_enrichment(run: Screen) -> DataFrame:
    """Enrich the universe with market cap, revenue growth, net margin and price performance."""
    performance = prices.compute_price_performance(run.universe_series, run.config)
    stocks = run.enrich(run.universe).join(performance, "ticker", "left")
    metric_columns = (
        "market_cap_cr",
        "revenue_cagr_3yr",
        "npm_avg_3yr",
        "price_perf_3yr",
    )
    return stocks.select("isin", "ticker", "symbol", *metric_columns)
