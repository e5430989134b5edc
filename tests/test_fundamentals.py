"""Test revenue growth, profit margin and market cap against hand-computed values."""

import pytest

from equisift.operators import fundamentals
from tests.support import NAN, collect_by_key, make_df, collect_sorted


def compute_trends(spark, histories):
    """Compute trends from a mapping of symbol to yearly (sales, profit) pairs, oldest first."""
    rows = [
        (-year, symbol, f"Mar {year}", sales, profit)
        for symbol, history in histories.items()
        for year, (sales, profit) in enumerate(history, start=2015)
    ]
    statements = fundamentals.get_valid_statements(
        make_df(spark, "annual_profit_loss", rows)
    )
    return collect_by_key(fundamentals.compute_statement_trends(statements), "symbol")


def test_revenue_cagr_spans_up_to_three_periods_and_requires_positive_endpoints(spark):
    cases = {
        "four": ([1, 100, 110, 121, 133.1], 10),
        "three": ([100, 120, 144], 20),
        "two": ([100, None, NAN, 150], 50),
        "one": ([100], None),
        "zero start": ([0, 100, 110, 121], None),
        "negative end": ([100, 110, -1], None),
        "bad middle": ([100, -5, 0, 800], 100),
    }
    trends = compute_trends(
        spark, {name: [(s, 1) for s in sales] for name, (sales, _) in cases.items()}
    )
    growth = {name: row.revenue_cagr_3yr for name, row in trends.items()}
    assert growth == pytest.approx(
        {name: expected for name, (_, expected) in cases.items()}
    )


def test_margin_is_mean_of_ratios_over_last_three_statements(spark):
    cases = {
        "zero sales": ([(100, 10), (200, 10), (0, 5)], 7.5),
        "no replacement": ([(100, 50), (100, 10), (100, None), (100, 30)], 20),
        "negative sales": ([(-100, 10)], -10),
        "nothing usable": ([(100, NAN)], None),
    }
    trends = compute_trends(
        spark, {name: history for name, (history, _) in cases.items()}
    )
    margins = {name: row.npm_avg_3yr for name, row in trends.items()}
    assert margins == pytest.approx(
        {name: expected for name, (_, expected) in cases.items()}
    )


def test_market_cap_uses_first_row_per_symbol_even_if_null(spark):
    rows = [
        (2, "A", 500.0),
        (1, "A", None),
        (3, "B", 7.0),
        (4, "B", 8.0),
        (5, "C", NAN),
    ]
    market_caps = fundamentals.get_market_caps(make_df(spark, "key_metrics", rows))
    assert collect_sorted(market_caps) == [("A", None), ("B", 7.0), ("C", None)]
