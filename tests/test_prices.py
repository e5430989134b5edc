"""Tests for weekly series, downloads, persisted price tables and approximate price queries."""

from dataclasses import replace
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from equisift import Inputs
from equisift.operators import downloads, price_audits, prices, twins
from equisift.plans.prices import PriceHistory, ingest_downloads, refresh_weekly_closes
from equisift.queries import CONFIG
from equisift.queries import prices as queries
from equisift.queries.catalog import load_query_sql
from equisift.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    utc_timestamp,
    make_bars,
    get_executed_plan,
    make_df,
    collect_sorted,
    run_sql,
    stopped_before_commit,
)

FRIDAY = date(2020, 1, 3)
NO_MINIMUM_CONFIG = replace(CONFIG, min_daily_closes=1, min_weekly_returns=1)


def build_weekly_series(spark, bars):
    return prices.weekly_series(make_df(spark, "daily_prices", bars), CONFIG)


def make_response(
    response_id, batch_id, attempt, requested_tickers, returned_tickers, error=None
):
    columns = [
        {"ticker": ticker, "heading": "Close", "cells": [float(response_id)]}
        for ticker in returned_tickers
    ]
    return (
        response_id,
        batch_id,
        attempt,
        utc_timestamp(FRIDAY, response_id),
        requested_tickers,
        error,
        [FRIDAY],
        columns,
    )


def test_daily_closes_keep_latest_finite_bar_and_break_ties_by_highest_close(spark):
    versions = [(99.0, 1), (5.0, 2), (6.0, 2), (6.0, 2), (None, 3), (NAN, 4), (INF, 5)]
    bars = [
        ("A", FRIDAY, close, utc_timestamp(FRIDAY, hour)) for close, hour in versions
    ]
    closes_df = prices.daily_closes(make_df(spark, "daily_prices", bars))
    assert collect_sorted(closes_df, "close_price") == [(6.0,)]


def test_missing_week_has_null_close_and_zero_return(spark):
    closes = {4: 100.0, 5: 102.0, 6: 104.0, 22: 130.0}
    series_df = build_weekly_series(
        spark,
        [
            ("A", date(2024, 1, day), closes[day], utc_timestamp(FRIDAY))
            for day in closes
        ],
    )
    weekly_closes = collect_sorted(prices.weekly_closes(series_df, NO_MINIMUM_CONFIG))
    assert {week.day: close for _, week, close in weekly_closes} == {
        5: 102,
        12: 104,
        19: None,
        26: 130,
    }
    filled_returns = collect_sorted(prices.weekly_returns(series_df, NO_MINIMUM_CONFIG))
    assert [row[2:] for row in filled_returns] == [
        (104 / 102 - 1, False),
        (0.0, True),
        (0.25, False),
    ]
    assert collect_sorted(
        prices.compute_adjacent_week_returns(series_df, NO_MINIMUM_CONFIG), "ret"
    ) == [(104 / 102 - 1,)]


def test_ready_status_requires_eleven_closes_and_six_returns(spark):
    bars = [
        *make_bars("TEN_CLOSES", range(1, 11), FRIDAY),
        *make_bars("ELEVEN_CLOSES", range(1, 12), FRIDAY),
        *make_bars("FIVE_RETURNS", range(1, 37), FRIDAY, step=1),
        *make_bars("SIX_RETURNS", range(1, 38), FRIDAY, step=1),
        *make_bars("ZEROS", [0] * 5 + [1] * 6, FRIDAY),
    ]
    tickers = {bar[0] for bar in bars} | {"UNPRICED"}
    universe_df = make_df(
        spark, "isin string, ticker string", [(ticker, ticker) for ticker in tickers]
    )
    counts_df = prices.count_price_history(build_weekly_series(spark, bars * 2))
    assert collect_sorted(
        price_audits.classify_history_status(universe_df, counts_df, CONFIG).drop(
            "isin"
        )
    ) == [
        ("ELEVEN_CLOSES", 11, 10, "ready"),
        ("FIVE_RETURNS", 36, 5, "few_returns"),
        ("SIX_RETURNS", 37, 6, "ready"),
        ("TEN_CLOSES", 10, 0, "few_closes"),
        ("UNPRICED", 0, 0, "no_prices"),
        ("ZEROS", 11, 5, "few_returns"),
    ]


def test_performance_is_anchored_155_weeks_back_or_at_first_close(spark):
    bars = [
        *make_bars("LONG", range(1, 201), FRIDAY),
        *make_bars(
            "EMPTY_ANCHOR",
            [None if close == 45 else close for close in range(1, 201)],
            FRIDAY,
        ),
        *make_bars("SHORT", range(1, 21), FRIDAY),
    ]
    result_df = prices.compute_price_performance(
        build_weekly_series(spark, bars), CONFIG
    )
    assert collect_sorted(result_df, "ticker", "anchor_close", "price_perf_3yr") == [
        ("EMPTY_ANCHOR", None, None),
        ("LONG", 45.0, pytest.approx(344.4444444)),
        ("SHORT", 1.0, 1900.0),
    ]


def test_batch_is_accepted_at_90_percent_coverage_or_falls_back_to_last_successful_attempt(
    spark,
):
    tickers = [f"T{n}" for n in range(60)]
    responses = [
        make_response(1, 1, 1, tickers, tickers[:54]),
        make_response(2, 1, 2, tickers, tickers),
        make_response(3, 2, 1, tickers, tickers[:53]),
        make_response(4, 2, 2, tickers, tickers[:1]),
        make_response(5, 2, 3, tickers, tickers, error="timed out"),
        make_response(6, 3, 1, tickers, [], error="timed out"),
    ]
    assert collect_sorted(
        downloads.summarize_batch_outcomes(make_df(spark, "price_batches", responses))
    ) == [
        (1, 2, 0, 1, 54, "accepted"),
        (2, 3, 1, 2, 1, "partial"),
        (3, 1, 1, None, 0, "failed"),
    ]


def test_ingest_is_idempotent_and_reports_failed_batches(spark, tmp_path, caplog):
    responses = [
        make_response(1, 1, 1, ["A"], ["A", "UNASKED"]),
        make_response(2, 2, 1, ["B"], [], "reset"),
    ]
    inputs = Inputs(
        spark, "unused", {"price_batches": make_df(spark, "price_batches", responses)}
    )
    for _ in range(2):
        ingest_downloads(inputs, str(tmp_path))
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/downloaded_closes"), "ticker"
    ) == [("A",)]
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/failed_batches"), "batch_id"
    ) == [(2,)]
    assert "1 download batches failed" in caplog.text


def test_interrupted_merge_is_retryable_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))
    unaffected_date = date(2020, 5, 6)
    history.create_if_missing(
        make_df(
            spark,
            "daily_prices",
            make_bars("A", [1], unaffected_date) + make_bars("A", [2, 3], FRIDAY),
        )
    )
    updates_df = make_df(spark, "daily_prices", make_bars("A", [1, 4, 5], FRIDAY))
    with stopped_before_commit(), pytest.raises(OSError):
        history.merge(updates_df)
    assert collect_sorted(history.merge(updates_df), "close_price", "outcome") == [
        (1.0, "unchanged"),
        (2.0, "unchanged"),
        (4.0, "updated"),
        (5.0, "inserted"),
    ]
    assert collect_sorted(history.merge(updates_df), "outcome") == [("unchanged",)] * 4
    assert (
        len(list(tmp_path.glob("price_history/*/trade_month=2020-05-01/*.parquet")))
        == 1
    )


def test_refresh_matches_full_recompute_after_interruption(
    spark, awkward_dir, tmp_path
):
    year_boundary_df = make_df(
        spark, "daily_prices", make_bars("A", range(1, 40), date(2025, 12, 1), step=1)
    )
    bars_df = Inputs(spark, awkward_dir).read("daily_prices").union(year_boundary_df)
    later_config = CONFIG.on(date(2026, 2, 1))
    refresh_weekly_closes(bars_df, CONFIG, str(tmp_path))
    with stopped_before_commit(), pytest.raises(OSError):
        refresh_weekly_closes(bars_df, later_config, str(tmp_path))
    changes_df = refresh_weekly_closes(bars_df, later_config, str(tmp_path))
    assert {row.outcome for row in changes_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert refresh_weekly_closes(bars_df, later_config, str(tmp_path)).isEmpty()
    expected_df = prices.weekly_closes(
        prices.weekly_series(bars_df, later_config), later_config
    )
    assert collect_sorted(
        read_table(spark, f"{tmp_path}/weekly_closes"), *expected_df.columns
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_coverage_estimates_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = """
        SELECT coalesce(month, 'All'), exchange, count(*), count(DISTINCT ticker),
            count(DISTINCT (ticker, trade_date))
        FROM (
            SELECT *, strftime(trade_date, '%Y-%m') AS month,
                CASE right(ticker, 3) WHEN '.NS' THEN 'NSE' WHEN '.BO' THEN 'BSE' ELSE 'other' END
                    AS exchange
            FROM daily_prices WHERE isfinite(close_price)
        )
        GROUP BY exchange, ROLLUP (month)"""
    exact = sorted(tuple(row.values()) for row in run_sql(sql, folder).to_pylist())
    estimated = collect_sorted(queries.approx_traded_tickers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, sample_dir):
    large_sample = np.sort(np.random.default_rng(0).standard_t(3, 30_000))
    returns_pdf = run_sql(load_query_sql("weekly_returns"), sample_dir).to_pandas()
    returns_by_week = {
        week: np.sort(group.ret) for week, group in returns_pdf.groupby("week_end")
    }
    estimates = collect_sorted(queries.approx_return_quantiles(spark, sample_dir))
    assert [row[0] for row in estimates] == sorted(returns_by_week)

    single_week_df = make_df(
        spark, "week_end date, ret double", [(FRIDAY, ret) for ret in large_sample]
    )
    estimates += collect_sorted(price_audits.compute_return_quantiles(single_week_df))
    for sorted_returns, (_, n, *quantiles) in zip(
        [*returns_by_week.values(), large_sample], estimates
    ):
        assert n == len(sorted_returns)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(sorted_returns == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1


def reference_correlated_pairs(returns_by_ticker):
    valid_series = {
        ticker: rets
        for ticker, rets in returns_by_ticker.items()
        if len(rets) == 52 and np.ptp(rets) > 0
    }
    pairs = (
        (a, b, np.corrcoef(valid_series[a], valid_series[b])[0, 1])
        for a, b in combinations(sorted(valid_series), 2)
    )
    return [
        (a, b, pytest.approx(correlation))
        for a, b, correlation in pairs
        if correlation >= 0.99
    ]


def test_duplicate_price_series_match_brute_force_on_sample_data(spark, sample_dir):
    returns_pdf = (
        run_sql(load_query_sql("weekly_returns"), sample_dir)
        .to_pandas()
        .sort_values("week_end")
    )
    last_year_pdf = returns_pdf[
        returns_pdf.week_end.between(date(2025, 1, 3), date(2025, 12, 26))
    ]
    expected = reference_correlated_pairs(
        {
            ticker: group.ret.to_numpy()
            for ticker, group in last_year_pdf.groupby("ticker")
        }
    )
    assert (
        expected
        and collect_sorted(queries.duplicate_price_series(spark, sample_dir))
        == expected
    )


def test_correlated_pairs_are_found_for_exact_duplicates_and_near_threshold(
    spark, spread_out
):
    rng = np.random.default_rng(5)
    base_returns = rng.normal(0, 0.03, 52)
    series = {f"COPY{n}": base_returns for n in range(12)}
    series |= {
        "SCALED": 2 * base_returns + 0.01,
        "MIRROR": -base_returns,
        "SHORT": base_returns[:51],
    }
    series |= {f"FLAT{n}": np.full(52, 0.01) for n in range(2)}
    for n in range(30):
        series[f"A{n}"] = rng.normal(0, 0.03, 52)
        series[f"B{n}"] = series[f"A{n}"] + rng.normal(0, 0.0042, 52)
    start_date = date(2025, 1, 3)
    rows = [
        bar[:3]
        for ticker, rets in series.items()
        for bar in make_bars(ticker, rets, start_date)
    ]
    returns_df = make_df(spark, "ticker string, week_end date, ret double", rows)
    assert collect_sorted(
        twins.find_correlated_pairs(returns_df, CONFIG)
    ) == reference_correlated_pairs(series)


def test_lsh_band_size_and_count_grow_with_series_count():
    def choose_layout(n_series):
        collisions = {n_bits: n_series**2 / 2 * 0.62**n_bits for n_bits in range(63)}
        return twins.choose_band_layout(n_series, collisions, 0.99, 0.001)

    small_layout = choose_layout(10**3)
    large_layout = choose_layout(10**9)
    assert small_layout[0] < large_layout[0] <= 62 and small_layout[1] < large_layout[1]
    assert twins.choose_band_layout(0, {}, 1.0, 0.001) == (8, 1)


def test_candidate_pair_count_stays_near_linear_for_correlated_stocks(spark):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    rng, n_series = np.random.default_rng(6), 20_000
    common_factor = normalize(rng.normal(size=52))
    noise = normalize(rng.normal(size=(n_series, 52)))
    vectors = normalize(0.7**0.5 * common_factor + 0.3**0.5 * noise)
    vectors[100:200] = normalize(vectors[:100] + 0.14 * noise[100:200])
    table = pa.table({"series": np.arange(n_series), "vector": list(vectors)})
    pairs_df = twins.find_candidate_pairs(spark.createDataFrame(table), 52, 0.99, 0.001)
    assert pairs_df.count() < 25 * n_series
    assert pairs_df.where("series_a < 100 AND series_b = series_a + 100").count() >= 98


def test_revision_check_is_limited_to_refetched_dates(spark):
    cutoff = utc_timestamp(date(2021, 1, 1))
    refetched_at = utc_timestamp(date(2021, 1, 2))
    bars = make_bars("A", range(1, 30), FRIDAY) + make_bars("B", range(1, 30), FRIDAY)
    bars += [
        ("A", FRIDAY, 9.0, refetched_at),
        ("A", date(2020, 1, 6), 2.0, refetched_at),
    ]
    bars += [
        ("B", FRIDAY, 1.0, refetched_at),
        ("B", date(2020, 1, 10), NAN, refetched_at),
    ]
    bars += [("B", date(2020, 1, 7), 5.0, cutoff)]
    revisions_df = price_audits.find_revisions_since(
        make_df(spark, "daily_prices", bars), cutoff, CONFIG
    )
    assert collect_sorted(revisions_df) == [("A", 1, 1), ("B", 0, 0)]
    plan = get_executed_plan(revisions_df)
    assert plan.find("LeftSemi") > plan.rindex("Sort")
