"""Tests for built-in queries on small synthetic datasets with hand-computed expected results."""

import json
from dataclasses import replace
from datetime import date, timedelta
from itertools import accumulate, cycle, islice

import pytest

from equisift.operators import factor_history, snapshot_history
from equisift.queries import CONFIG
from equisift.queries.catalog import get_all_queries
from equisift.sources.schemas import INPUT_SCHEMAS, create_empty_df
from tests.support import NAN, utc_timestamp, make_bars, make_df, collect_sorted

FRIDAY = date(2025, 1, 3)
ONE_FACTOR_CONFIG = replace(CONFIG, factors=("mkt_rf",))

# Market returns alternate between +3% and -1%. A stock with the same returns for n weeks has beta 1,
# an annual risk premium of 52%, and a weekly standard deviation of 2% * sqrt(n / (n - 1)).
MARKET_RETURNS = (0.03, -0.01)
SHARPE_OF_12_WEEKS = 0.52 / (0.02 * (52 * 12 / 11) ** 0.5)


@pytest.fixture(scope="module")
def ask(spark):
    empty_sources = {
        name: create_empty_df(spark, schema) for name, schema in INPUT_SCHEMAS.items()
    }

    def run_query(name, config=CONFIG, **tables):
        sources = empty_sources | {
            table: make_df(spark, table, rows) for table, rows in tables.items()
        }
        return collect_sorted(get_all_queries()[name](spark, "unused", config, sources))

    return run_query


def approx_rows(rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def nth_friday(n):
    return FRIDAY + timedelta(weeks=n)


def make_companies(*symbols):
    return [(i, symbol, 1) for i, symbol in enumerate(symbols, 1)]


def make_bars_from_returns(ticker, returns, n_weeks=12, start_date=FRIDAY):
    weekly_returns = islice(cycle(returns), n_weeks)
    return make_bars(
        ticker,
        accumulate(weekly_returns, lambda p, r: p * (1 + r), initial=100),
        start_date,
    )


def market(origin="primary", returns=MARKET_RETURNS):
    return [
        (nth_friday(n), origin, returns[(n - 1) % len(returns)], *[0.0] * 5)
        for n in range(-9, 52)
    ]


def make_quotes(*rows):
    return [
        (i, row[0], utc_timestamp(FRIDAY), row[1], None, row[2], 1.0)
        for i, row in enumerate(rows)
    ]


def snapshot(file_id, run_date, *stocks):
    """Build a snapshot file row from (symbol, upside[, sector[, fair price]]) tuples."""
    fields = ("symbol", "valuation_upside_pct", "sector", "fair_price")
    records = [{"ticker": stock[0], **dict(zip(fields, stock))} for stock in stocks]
    return file_id, run_date, json.dumps({"stocks": records})


LISTING_INPUTS = {
    "nse_map": [
        (1, "abc", "IN1", None),
        (2, "OLD", "IN2", "Old"),
        (3, "NEW", "IN2", "New"),
    ],
    "bse_map": [
        (1, "ABC", "IN1", "Abc"),
        (9, "TWO", "IN2", "Two"),
        (3, "SOLO", "IN3", "Solo"),
    ],
    "companies": [
        *make_companies(" abc", "OLD", "TWO", "LOST", "ABC"),
        (6, "SOLO", 0),
        (7, " ", 1),
    ],
}


def test_company_resolution(ask):
    assert ask("company_resolution", **LISTING_INPUTS) == [
        (1, "ABC", "NSE", "IN1", "ABC.NS", None, False, "ABC.NS"),
        (2, "OLD", "NSE", "IN2", "OLD.NS", "Old", False, "TWO.BO"),
        (3, "TWO", "BSE", "IN2", "TWO.BO", "Two", True, "TWO.BO"),
        (4, "LOST", "none", "LOST", "LOST.NS", "LOST", True, "LOST.NS"),
        (5, "ABC", "NSE", "IN1", "ABC.NS", None, True, "ABC.NS"),
    ]


def test_combined_exchange_universe(ask):
    assert ask("combined_exchange_universe", **LISTING_INPUTS) == [
        ("IN1", "ABC.NS", None, 1, 1, True, True),
        ("IN2", "NEW.NS", "New", 2, 1, False, True),
        ("IN3", "SOLO.BO", "Solo", 0, 1, False, False),
    ]


def test_price_coverage_requires_54_of_60_tickers(ask):
    symbols = [f"S{i}" for i in range(122)]
    bars = [
        bar
        for s in symbols[:54] + symbols[60:113]
        for bar in make_bars(f"{s}.NS", [0], FRIDAY)
    ]
    bars += make_bars("S120.NS", [NAN], FRIDAY) + make_bars(
        "S121.NS", [1], CONFIG.run_date
    )
    assert ask(
        "price_coverage", companies=make_companies(*symbols), daily_prices=bars * 2
    ) == [
        (1, 60, 54, True, False),
        (2, 60, 53, False, False),
        (3, 2, 0, False, True),
    ]


def test_top_price_performers_limits_to_15_and_breaks_ties_by_ticker(ask):
    last_closes = dict(zip("ABCDEFGHIJKLMNOP", [20] * 15 + [40])) | {"OUTSIDE": 99}
    bars = [
        b
        for s, c in last_closes.items()
        for b in make_bars(f"{s}.NS", [10] * 10 + [c], FRIDAY)
    ]
    actual = ask(
        "top_price_performers",
        companies=make_companies(*"PONMLKJIHGFEDCBA"),
        daily_prices=bars,
    )
    assert actual == [
        (
            rank,
            f"{symbol}.NS",
            symbol,
            FRIDAY,
            nth_friday(10),
            300.0 if symbol == "P" else 100.0,
        )
        for rank, symbol in enumerate("PABCDEFGHIJKLMN", 1)
    ]


def test_trading_gaps(ask):
    bars = make_bars("A", [1, None, 0, None, None, 3, *range(4, 12)], FRIDAY)
    bars += make_bars("TEN_CLOSES", [1, None, *range(9)], FRIDAY)
    assert ask("trading_gaps", daily_prices=bars) == [
        ("A", nth_friday(1), nth_friday(1), 1, 1.0, 0.0),
        ("A", nth_friday(3), nth_friday(4), 2, 0.0, 3.0),
    ]


def test_price_jump_audit_thresholds_are_exclusive(ask):
    bars = make_bars("EDGE", [100, 60, 96], FRIDAY) + make_bars(
        "A", [0, 100, 59, -59, 95], FRIDAY
    )
    assert ask("price_jump_audit", daily_prices=bars) == [
        ("A", nth_friday(0), 0.0, None, None, "not_positive"),
        ("A", nth_friday(2), 59.0, 100.0, 0.59, "fall"),
        ("A", nth_friday(3), -59.0, 59.0, -1.0, "not_positive"),
        ("A", nth_friday(4), 95.0, 59.0, 95 / 59, "rise"),
    ]


def test_price_feed_quality(ask):
    versions = [
        (0, 5.0, 23.9),
        (0, 6.0, 99),
        (1, NAN, 1),
        (1, 7.0, 24),
        (1, 7.0, 24),
        (2, None, 1),
    ]
    bars = [
        ("A", nth_friday(n), close, utc_timestamp(nth_friday(n), hours))
        for n, close, hours in versions
    ]
    assert ask(
        "price_feed_quality", daily_prices=bars + make_bars("VOID", [NAN], FRIDAY)
    ) == [
        ("A", 6, 2, 2, 1, 1, 1, nth_friday(1)),
        ("VOID", 1, 1, 0, 0, 0, None, None),
    ]


def test_download_requests_treats_closes_older_than_7_days_as_stale(ask):
    bars = make_bars("FRESH.NS", [1], date(2025, 12, 25)) + make_bars(
        "OLD.NS", [1], date(2025, 12, 24)
    )
    stale_request = (1, "OLD.NS", "stale", date(2025, 12, 24))
    assert ask(
        "download_requests", companies=make_companies("FRESH", "OLD"), daily_prices=bars
    ) == [(*stale_request, date(2025, 12, 25))]
    assert ask(
        "download_requests", companies=make_companies("OLD", "NONE"), daily_prices=bars
    ) == [
        (1, "NONE.NS", "missing", None, date(2016, 1, 4)),
        (*stale_request, date(2016, 1, 4)),
    ]


def test_candidate_price_warnings(ask):
    bars = make_bars_from_returns(
        "SOUND.NS", MARKET_RETURNS, 52, nth_friday(-4)
    ) + make_bars_from_returns("WEAK.NS", MARKET_RETURNS, 51, nth_friday(-4))
    bars += make_bars_from_returns("JUMPY.NS", (0.5, -0.25), 52, nth_friday(-4))
    bars += make_bars_from_returns("LIVELY.NS", (0.44, -0.25), 52, nth_friday(-4))
    for ticker, n_missing in (("GAPPY.NS", 10), ("THIN.NS", 11)):
        ticker_bars = make_bars_from_returns(ticker, MARKET_RETURNS, 52, nth_friday(-4))
        bars += [
            bar
            for i, bar in enumerate(ticker_bars)
            if i not in range(2, 2 * n_missing + 1, 2)
        ]
    companies = make_companies("SOUND", "WEAK", "JUMPY", "LIVELY", "GAPPY", "THIN")
    tables = {"companies": companies, "daily_prices": bars, "factor_returns": market()}
    actual = ask("candidate_price_warnings", ONE_FACTOR_CONFIG, **tables)
    assert [(ticker, *rest) for ticker, _, *rest in actual] == approx_rows(
        [
            ("GAPPY.NS", 52, nth_friday(48), 10 / 53, 0.03, ""),
            ("JUMPY.NS", 52, nth_friday(48), 0.0, 0.5, "jumpy"),
            ("LIVELY.NS", 52, nth_friday(48), 0.0, 0.44, ""),
            ("SOUND.NS", 52, nth_friday(48), 0.0, 0.03, ""),
            ("THIN.NS", 52, nth_friday(48), 11 / 53, 0.03, "thin"),
            ("WEAK.NS", 51, nth_friday(47), 0.0, 0.03, "stale,short"),
        ]
    )


def test_factor_set_comparison_has_no_fit_on_constant_factors(ask):
    actual = ask(
        "factor_set_comparison",
        daily_prices=make_bars_from_returns("A", MARKET_RETURNS),
        factor_returns=market(),
    )
    unfitted_rows = [("A", n_factors, None, None, False) for n_factors in (3, 5, 6)]
    assert actual == approx_rows(
        [("A", 1, 0.585, SHARPE_OF_12_WEEKS, True), *unfitted_rows]
    )


def test_factor_screen_fallback(ask):
    # Fallback market returns have the same mean and variance as the primary's but are uncorrelated.
    fallback_returns = (0.03, 0.03, -0.01, -0.01)
    stock_returns = {
        "B": (0.03, 0.01, 0.01, -0.01),
        "F": fallback_returns,
        "N": (0.0,),
        "U": MARKET_RETURNS,
    }
    tables = {
        "companies": make_companies(*stock_returns),
        "daily_prices": [
            bar
            for s in stock_returns
            for bar in make_bars_from_returns(f"{s}.NS", stock_returns[s])
        ],
        "factor_returns": market() + market("fallback", fallback_returns),
    }
    blended_sharpe = SHARPE_OF_12_WEEKS / 2**0.5
    assert ask("factor_screen_fallback", ONE_FACTOR_CONFIG, **tables) == approx_rows(
        [
            ("B", "B.NS", blended_sharpe, blended_sharpe, 0.325, "both"),
            ("F", "F.NS", 0.0, SHARPE_OF_12_WEEKS, 0.585, "fallback_only"),
            ("N", "N.NS", None, None, 0.065, "neither"),
            ("U", "U.NS", SHARPE_OF_12_WEEKS, 0.0, 0.065, "usual_only"),
        ]
    )


def test_backtest_entry_price_is_at_most_14_days_old(spark):
    march, july = date(2025, 3, 1), date(2025, 7, 1)
    bars = make_bars("UP", [100, 150, 999], date(2025, 2, 15), step=40)
    bars += make_bars("TOO_OLD", [100, 900], date(2025, 2, 14), step=40)
    bars += make_bars("DOWN", [100, 80], date(2025, 2, 28), step=31)
    bars += make_bars("HALTED", [100, 5], date(2025, 2, 28), step=32)
    universe_df = make_df(
        spark, "ticker string", [("UP",), ("TOO_OLD",), ("DOWN",), ("HALTED",)]
    )
    picks = [(march, ticker) for ticker in ("UP", "TOO_OLD", "HALTED")]
    result_df = factor_history.backtest(
        universe_df,
        make_df(spark, "run_date date, ticker string", picks),
        make_df(spark, "daily_prices", bars),
        [march, july],
    )
    assert collect_sorted(result_df) == approx_rows(
        [(march, 3, 0.1, 2, 0.25, 0.5), (july, 0, None, 0, None, None)]
    )


def test_statement_audit(ask):
    period_labels = [
        "ttm",
        "March 2025",
        None,
        "Mar 2025",
        "mar 2025",
        "2024",
        "Mar 2021",
        "Mar 2015",
    ]
    rows = [(i, "A", label, 1.0, 1.0) for i, label in enumerate(period_labels)]
    rows += [
        (20, "A", "Mar 2026", NAN),
        (21, "B", "Mar 2020", 0.0),
        (22, "b", "TTM"),
        (23,),
    ]
    assert ask("statement_audit", annual_profit_loss=rows) == [
        ("A", 9, 1, 2, 1, 5, 1, date(2025, 3, 1), 48),
        ("B", 1, 0, 0, 0, 1, 0, date(2020, 3, 1), None),
        ("b", 1, 1, 0, 0, 0, 0, None, None),
    ]


# The Tea sector's median P/E is 20 (FAIR), between CHEAP (16) and CONTRARY (40).
SCREEN_INPUTS = {
    "nse_map": [(1, "CHEAP", "CHEAP", "Cheap"), (2, None, None, None)],
    "companies": make_companies(
        *"CHEAP CHEAP FAIR LOSS MUTE CONTRARY FLAT BRIEF RARE NONE".split()
    ),
    "daily_prices": [
        *(
            bar
            for s in ("CHEAP", "FAIR", "LOSS", "MUTE")
            for bar in make_bars_from_returns(f"{s}.NS", MARKET_RETURNS)
        ),
        *make_bars_from_returns("CONTRARY.NS", MARKET_RETURNS[::-1]),
        *make_bars_from_returns("FLAT.NS", (0.0,)),
        *make_bars("BRIEF.NS", [1] * 11, FRIDAY, step=1),
        *make_bars_from_returns("RARE.NS", MARKET_RETURNS, 9),
    ],
    "factor_returns": market(),
    "valuation_inputs": make_quotes(
        ("CHEAP.NS", "Tea", 16.0),
        ("FAIR.NS", "Tea", 20.0),
        ("CONTRARY.NS", "Tea", 40.0),
        ("LOSS.NS", "Tea", 0.0),
    ),
    "key_metrics": [(1, "CHEAP", 5.0), (2, "CHEAP", 900.0), (3, "FAIR", 7.0)],
    "annual_profit_loss": [
        (1, "FAIR", "2023", 100.0, 10.0),
        (2, "FAIR", "2024", 150.0, 45.0),
    ],
}


def test_screen_funnel(ask):
    counts = [
        n_rows
        for *_, n_rows in ask("screen_funnel", ONE_FACTOR_CONFIG, **SCREEN_INPUTS)
    ]
    assert counts == [2, 0, 10, 9, 6, 4, 1]


def test_screen_drop_reasons(ask):
    assert [
        row[1:]
        for row in ask("screen_drop_reasons", ONE_FACTOR_CONFIG, **SCREEN_INPUTS)
    ] == approx_rows(
        [
            ("BRIEF.NS", "few_returns", None, None),
            ("CHEAP.NS", "selected", SHARPE_OF_12_WEEKS, 25.0),
            ("CONTRARY.NS", "low_sharpe", -SHARPE_OF_12_WEEKS, -50.0),
            ("FAIR.NS", "not_undervalued", SHARPE_OF_12_WEEKS, 0.0),
            ("FLAT.NS", "no_sharpe", None, None),
            ("LOSS.NS", "no_pe", SHARPE_OF_12_WEEKS, None),
            ("MUTE.NS", "no_quote", SHARPE_OF_12_WEEKS, None),
            ("NONE.NS", "no_prices", None, None),
            ("RARE.NS", "few_closes", None, None),
        ]
    )


def test_threshold_sweep_thresholds_are_exclusive(ask):
    assert ask("threshold_sweep", ONE_FACTOR_CONFIG, **SCREEN_INPUTS) == approx_rows(
        (sharpe, upside, *((1, 1, 0.585, 25.0) if upside < 25 else (0, 0, None, None)))
        for sharpe in (0.5, 0.75, 1.0, 1.25, 1.5)
        for upside in (0, 10, 25, 50)
    )


def test_sector_profile(ask):
    return_pct = 100 * ((1.03 * 0.99) ** 6 - 1)
    assert ask("sector_profile", ONE_FACTOR_CONFIG, **SCREEN_INPUTS) == approx_rows(
        [
            ("Tea", 4, 3, 12.0, SHARPE_OF_12_WEEKS, 20.0, 50.0, 20.0, return_pct),
            ("Unknown", 5, 1, None, SHARPE_OF_12_WEEKS, None, None, None, 0.0),
        ]
    )


def test_snapshot_changes_treats_malformed_snapshot_as_empty_run(ask):
    snapshot_files = [
        snapshot(1, nth_friday(0), ("A", 1.0), ("B", 2.0)),
        snapshot(3, nth_friday(1), ("B", 9.0)),
        snapshot(2, nth_friday(1), ("C", 3.0), ("B", 4.0)),
        (4, nth_friday(2), "{cut off on purpose"),
    ]
    assert ask("snapshot_changes", snapshot_files=snapshot_files) == [
        (nth_friday(1), "A", "left", 1.0, None),
        (nth_friday(1), "B", "stayed", 2.0, 4.0),
        (nth_friday(1), "C", "entered", None, 3.0),
        (nth_friday(2), "B", "left", 4.0, None),
        (nth_friday(2), "C", "left", 3.0, None),
    ]


def test_snapshot_pick_returns_uses_91_day_holding_period(ask):
    run_date = date(2025, 10, 1)
    picks = [(symbol, 1.0, None, 12.0) for symbol in ("A", "B", "UNPRICED")]
    snapshot_files = [
        snapshot(1, run_date, *picks),
        snapshot(2, date(2025, 10, 2), *picks),
    ]
    closes = [
        ("A", -999, 10.0),
        ("A", 0, 11.9),
        ("A", 90, 12.0),
        ("A", 91, 50.0),
        ("B", 0, 5.0),
    ]
    bars = [
        (ticker, run_date + timedelta(offset), close, utc_timestamp(FRIDAY))
        for ticker, offset, close in closes
    ]
    assert ask(
        "snapshot_pick_returns", snapshot_files=snapshot_files, daily_prices=bars
    ) == approx_rows(
        [
            (run_date, "A", 12.0, 10.0, 12.0, 20.0, date(2025, 12, 30)),
            (run_date, "B", 12.0, None, 5.0, None, None),
            (run_date, "UNPRICED", 12.0, None, None, None, None),
        ]
    )


def test_holding_period_join_fanout_is_independent_of_history_length(spark):
    closes_df = make_df(
        spark, "daily_prices", make_bars("A", [1] * 3000, date(2016, 1, 1), step=1)
    )
    picks = [(date(year, 2, 1), "A") for year in range(2016, 2023)]
    picks = make_df(spark, "run_date date, ticker string", picks)
    counts_df = (
        snapshot_history.join_holding_period_closes(picks, closes_df, 91)
        .groupBy("run_date")
        .count()
    )
    assert collect_sorted(counts_df, "count") == [(91,)] * 7


SNAPSHOT_STOCKS = [
    ("Z", 90.0, "Tea"),
    ("LEAD", 99.0, "Jute"),
    ("A", 90.0, "Tea"),
    ("A", 5.0, None),
]
SNAPSHOT_STOCKS += [(f"S{n:02d}", 50.0 - n, "Oil") for n in range(14)]
SESSION_INPUTS = {
    "snapshot_files": [
        snapshot(1, nth_friday(1), *SNAPSHOT_STOCKS),
        snapshot(2, nth_friday(0), ("GONE", 500.0)),
    ],
    "dashboard_edits": [
        (1, 1, utc_timestamp(FRIDAY), "mark", "LEAD", True),
        (2, 2, utc_timestamp(FRIDAY), "sector", None, None, "Tea"),
        (3, 2, utc_timestamp(FRIDAY), "mark", "Z", True),
        (4, 2, utc_timestamp(FRIDAY), "restore"),
        (5, 2, utc_timestamp(FRIDAY), "mark", "A", True),
        (6, 3, utc_timestamp(FRIDAY), "mark", "lead", True),
        (7, 3, utc_timestamp(FRIDAY), "sector", None, None, "Nowhere"),
    ],
}


def test_session_kpis_excludes_hidden_top_stock(ask):
    assert ask("session_kpis", **SESSION_INPUTS) == [
        (1, 17, 2, 90.0, "Z"),
        (2, 16, 3, 99.0, "LEAD"),
        (3, 18, 3, 99.0, "LEAD"),
    ]


def test_session_top_undervalued_reranks_when_top_stock_is_hidden(ask):
    assert ask("session_top_undervalued", **SESSION_INPUTS) == [
        (1, 1, "All", "A", 90.0),
        (1, 2, "All", "Z", 90.0),
        *((1, n + 3, "All", f"S{n:02d}", 50.0 - n) for n in range(13)),
        (2, 1, "Tea", "Z", 90.0),
    ]
