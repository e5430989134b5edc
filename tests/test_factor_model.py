"""Test the factor model and related analyses against known parameters and NumPy references."""

from dataclasses import replace
from datetime import date, timedelta
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from equisift import Inputs
from equisift.config import FACTORS
from equisift.functions.regression import least_squares
from equisift.operators import (
    factor_history,
    factor_model,
    factor_proxies,
    factor_studies,
)
from equisift.operators.styles import cluster_styles
from equisift.plans.research import backfill_factor_screen
from equisift.plans.screen import Screen
from equisift.queries import CONFIG
from equisift.queries import factors as queries
from equisift.queries.catalog import load_query_sql
from tests.support import (
    NAN,
    collect_by_key,
    double_columns_ddl,
    make_df,
    collect_sorted,
    run_sql,
    stopped_before_commit,
)

BETA_COLUMNS = [f"beta_{name}" for name in FACTORS]
ALIGNED_SCHEMA = "ticker string, week_end date, " + double_columns_ddl(
    ["ret", "excess_ret", *FACTORS]
)
WEEKS = [date(2020, 1, 3) + timedelta(weeks=n) for n in range(200)]
FACTOR_VALUES = np.random.default_rng(0).normal(0.002, 0.02, (200, 6))
TRUE_BETAS = np.array([1.2, 0.5, -0.3, 0.0, 0.8, -1.0])


def make_aligned_rows(ticker, excess_returns, factors=FACTOR_VALUES):
    observations = zip(WEEKS, excess_returns, factors)
    return [
        (ticker, week, excess + 0.065 / 52, excess, *values)
        for week, excess, values in observations
    ]


def with_intercept(factors):
    return np.column_stack([np.ones(len(factors)), factors])


def reference_sharpe(factors, returns):
    coefficients, _, rank, _ = np.linalg.lstsq(with_intercept(factors), returns)
    if rank < 7 or np.ptp(returns) == 0:
        return NAN
    return coefficients[1:] @ factors.mean(axis=0) * np.sqrt(52) / returns.std(ddof=1)


def load_observations(input_dir):
    aligned = run_sql(load_query_sql("factor_aligned_returns"), input_dir).to_pandas()
    groups = aligned.groupby("ticker")
    return {
        ticker: (rows[list(FACTORS)].to_numpy(), rows.excess_ret.to_numpy())
        for ticker, rows in groups
    }


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(2, 60))
def test_least_squares_from_sums_matches_numpy_lstsq(seed, n_factors, n_extra_weeks):
    variables = np.random.default_rng(seed).normal(
        0.002, 0.02, (n_factors + n_extra_weeks, n_factors + 1)
    )
    rows = with_intercept(variables)
    sums = (rows.T @ rows)[np.triu_indices(n_factors + 2)]
    fit = least_squares(sums[None], np.array([False]), n_factors)
    expected = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0]
    np.testing.assert_allclose(fit["coefficients"][0], expected, rtol=1e-7, atol=1e-10)


def test_fit_recovers_true_betas_and_tolerates_degenerate_tickers(spark):
    exact_returns = 0.001 + FACTOR_VALUES @ TRUE_BETAS
    collinear, constant, zero = (FACTOR_VALUES.copy() for _ in range(3))
    collinear[:, 5], constant[:, 2], zero[:, 0] = (
        0.3 * collinear[:, 0] - collinear[:, 1],
        0.0123,
        0,
    )
    rows = [
        *make_aligned_rows("EXACT", exact_returns),
        *make_aligned_rows("EIGHT_WEEKS", exact_returns[:8]),
        *make_aligned_rows("SEVEN_WEEKS", exact_returns[:7]),
        *make_aligned_rows("DEPENDENT", exact_returns, collinear),
        *make_aligned_rows("CONSTANT_FACTOR", exact_returns, constant),
        *make_aligned_rows("ZERO_FACTOR", exact_returns, zero),
        *make_aligned_rows("OVERFLOW", exact_returns * 1e200),
        *make_aligned_rows("FLAT", [0.1] * 200),
    ]
    result = factor_model.fit_factors(make_df(spark, ALIGNED_SCHEMA, rows), CONFIG)
    fits = collect_by_key(result)
    for ticker in ("EXACT", "EIGHT_WEEKS"):
        actual = [fits[ticker][name] for name in ["alpha", *BETA_COLUMNS]]
        assert actual == pytest.approx([0.001, *TRUE_BETAS], abs=1e-9)
    assert fits["EXACT"].expected_sharpe == pytest.approx(
        reference_sharpe(FACTOR_VALUES, exact_returns)
    )
    for ticker in (
        "SEVEN_WEEKS",
        "DEPENDENT",
        "CONSTANT_FACTOR",
        "ZERO_FACTOR",
        "OVERFLOW",
    ):
        assert set(fits[ticker][2:]) == {None}
    flat_fit = fits["FLAT"]
    assert {flat_fit[name] for name in [*BETA_COLUMNS, "volatility"]} == {0.0}
    assert (flat_fit.expected_return, flat_fit.expected_sharpe) == (0.065, None)

    diagnostics = collect_by_key(factor_model.fit_diagnostics(result, CONFIG))
    assert set(diagnostics) == {"EXACT", "EIGHT_WEEKS"}
    assert diagnostics["EXACT"][2:] == (1.0, 0.0, *[None] * 7)


def test_low_variance_returns_keep_precision_in_direct_and_merged_fits(spark):
    series = {}
    for growth, decimals in ((0.01, 4), (0.01, 6), (0.005, 6)):
        closes = np.round(1000 * (1 + growth) ** np.arange(320, 521), decimals)
        series[f"{growth}/{decimals}"] = closes[1:] / closes[:-1] - 1
    rows = [row for name in series for row in make_aligned_rows(name, series[name])]
    aligned = make_df(
        spark, ALIGNED_SCHEMA, rows + make_aligned_rows("FLAT", [0.1] * 200)
    )
    by_year = aligned.groupBy("ticker", F.year("week_end"))
    partial_sums = by_year.agg(*factor_model.regression_sums(FACTORS))
    merged_sums = factor_model.merge_regression_sums(partial_sums, ["ticker"], FACTORS)
    direct_fits = factor_model.fit_factors(aligned, CONFIG)
    for result in (direct_fits, factor_model.solve_fits(merged_sums, CONFIG)):
        fits = collect_by_key(result)
        assert {fits["FLAT"][name] for name in [*BETA_COLUMNS, "volatility"]} == {0.0}
        assert (
            collect_by_key(factor_model.fit_diagnostics(result, CONFIG)).keys()
            == series.keys()
        )
        for name, returns in series.items():
            slopes = np.linalg.lstsq(
                with_intercept(FACTOR_VALUES), returns - returns[0]
            )[0][1:]
            actual = [fits[name][column] for column in [*BETA_COLUMNS, "volatility"]]
            np.testing.assert_allclose(
                actual[:-1], slopes, atol=1e-6 * np.abs(slopes).max()
            )
            np.testing.assert_allclose(actual[-1], returns.std(ddof=1), rtol=1e-6)


def test_fallback_factors_are_used_only_when_primary_has_no_rows_in_lookback(
    spark, caplog
):
    fallback = [(week, "fallback", *FACTOR_VALUES[0]) for week in WEEKS[:2]]
    incomplete = (WEEKS[0], "primary", NAN, *FACTOR_VALUES[0][1:])
    too_old = (date(2016, 1, 1), "primary", *FACTOR_VALUES[0])

    def get_selected_origins(rows):
        return collect_sorted(
            factor_model.select_factors(make_df(spark, "factor_returns", rows), CONFIG),
            "origin",
        )

    assert (
        get_selected_origins([*fallback, incomplete]) == []
        and "fallback" not in caplog.text
    )
    assert get_selected_origins([*fallback, too_old]) == [("fallback",)] * 2
    assert "using the fallback" in caplog.text


def test_candidates_are_invariant_to_scaled_and_duplicate_bars(spark, awkward_dir):
    bars = Inputs(spark, awkward_dir).read("daily_prices")
    scaled = (
        bars.union(bars)
        .withColumn("close_price", col("close_price") * 4)
        .repartition(5)
    )
    runs = [
        Screen(Inputs(spark, awkward_dir, {"daily_prices": df}), CONFIG)
        for df in (bars, scaled)
    ]
    baseline, actual = (
        dict(collect_sorted(run.candidates, "ticker", "expected_sharpe"))
        for run in runs
    )
    assert baseline and actual == pytest.approx(baseline)


def test_outlier_has_no_effect_after_leaving_rolling_window(spark):
    rows = make_aligned_rows("SPIKE", [0.1] * 30 + [1e12] + [0.1] * 169)
    rows += make_aligned_rows(
        "STILL_MARKET", FACTOR_VALUES[:, 0], np.full((200, 6), 0.007)
    )
    result = factor_studies.compute_rolling_beta(make_df(spark, ALIGNED_SCHEMA, rows))
    spike_rows = collect_by_key(result.where("ticker = 'SPIKE'"), "week_end")
    assert (
        sorted(spike_rows) == WEEKS[25:]
        and spike_rows[WEEKS[81]].annual_volatility > 1e11
    )
    assert {spike_rows[week][2:] for week in WEEKS[82:]} == {(52, 0.0, 0.0)}
    assert set(collect_sorted(result.where("ticker = 'STILL_MARKET'"), "beta")) == {
        (None,)
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_robust_regression_minimizes_huber_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ols_diagnostics = run_sql(
        load_query_sql("factor_fit_diagnostics"), folder
    ).to_pylist()
    residual_sds = {
        r["ticker"]: r["residual_sd"]
        for r in ols_diagnostics
        if r["n_obs"] >= 52 and r["residual_sd"]
    }
    fits = collect_by_key(queries.robust_factor_regression(spark, folder))
    observations = load_observations(folder)
    assert fits and fits.keys() == residual_sds.keys()
    for ticker, fit in fits.items():
        factors, returns = observations[ticker]
        residuals = returns - with_intercept(factors) @ fit[4:]
        abs_residuals = np.abs(residuals)
        loss = np.where(
            abs_residuals <= fit.cutoff,
            abs_residuals**2 / 2,
            fit.cutoff * (abs_residuals - fit.cutoff / 2),
        ).sum()
        assert (fit.n_obs, fit.cutoff, fit.loss) == pytest.approx(
            (len(abs_residuals), 1.345 * residual_sds[ticker], loss)
        )
        # The loss is convex, so a zero gradient implies a global minimum.
        gradient = with_intercept(factors).T @ np.clip(residuals / fit.cutoff, -1, 1)
        assert np.abs(gradient).max() < 1e-6


def test_pass_probabilities_are_deterministic_and_match_reference_bootstrap(
    spark, awkward_dir
):
    confidence = collect_by_key(queries.factor_screen_confidence(spark, awkward_dir))
    candidates = run_sql(load_query_sql("factor_screen"), awkward_dir)[
        "ticker"
    ].to_pylist()
    assert sorted(confidence) == sorted(candidates)
    assert any(0.2 < row.pass_chance < 0.8 for row in confidence.values())

    rng = np.random.default_rng(1)
    observations = load_observations(awkward_dir)
    for ticker, row in confidence.items():
        factors, returns = observations[ticker]
        draws = rng.integers(len(returns), size=(1000, len(returns)))
        pass_rate = np.mean(
            [reference_sharpe(factors[draw], returns[draw]) > 1 for draw in draws]
        )
        assert row.n_obs == len(returns) and row.pass_chance == pytest.approx(
            pass_rate, abs=0.1
        )
    rerun_df = queries.factor_screen_confidence(spark, awkward_dir)
    assert dict(collect_sorted(rerun_df, "ticker", "pass_chance")) == {
        t: r.pass_chance for t, r in confidence.items()
    }


def test_styles_form_eight_compact_clusters_around_centroids(spark, sample_dir):
    styles = (
        queries.factor_style_clusters(spark, sample_dir).orderBy("ticker").toPandas()
    )
    fits = (
        run_sql(load_query_sql("factor_regression"), sample_dir)
        .to_pandas()
        .set_index("ticker")
    )
    expected = (
        fits[fits.alpha.notna() & (fits.n_obs >= 52)]
        .sort_index()[BETA_COLUMNS]
        .clip(-3, 3)
    )
    np.testing.assert_allclose(styles[BETA_COLUMNS], expected, atol=1e-9)

    points = styles[BETA_COLUMNS].to_numpy()
    centroids = styles.groupby("style_id")[BETA_COLUMNS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == list(range(1, 9))
    np.testing.assert_allclose(
        styles.distance, np.choose(styles.style_id - 1, distances.T), atol=1e-9
    )
    assert np.mean(styles.distance <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (styles.distance**2).sum() <= 0.8 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_points", [0, 3, 9])
def test_cluster_count_is_capped_by_distinct_point_count(spark, n_points):
    schema = "ticker string, n_obs long, " + double_columns_ddl(
        ["alpha", *BETA_COLUMNS]
    )
    rows = [(f"T{n}", 60, 0.0, *[(n % n_points) / 10] * 6) for n in range(4 * n_points)]
    members, centroids = cluster_styles(make_df(spark, schema, rows), CONFIG)
    assert members.count() == len(rows)
    assert collect_sorted(centroids, "style_id") == [
        (n + 1,) for n in range(min(n_points, 8))
    ]


def test_empty_k_means_clusters_are_reseeded_from_farthest_points(spark):
    schema = "ticker string, n_obs long, " + double_columns_ddl(
        ["alpha", *BETA_COLUMNS]
    )
    betas = [0.0, 0.1, 0.2, 0.3, 2.0, 2.0, -2.5]
    fits = make_df(
        spark, schema, [(f"T{n}", 60, 0.0, *[x] * 6) for n, x in enumerate(betas)]
    )

    def assign_single_cluster(points, *_):
        return points.withColumn("style_id", lit(1)), 1

    with mock.patch("equisift.operators.styles._k_means", assign_single_cluster):
        members, _ = cluster_styles(fits, CONFIG, n_styles=3)
    assert [style for _, style in collect_sorted(members, "ticker", "style_id")] == [
        1,
        1,
        1,
        1,
        3,
        3,
        2,
    ]


def test_proxy_factors_recover_true_premiums_and_full_market_crash(spark):
    # Sixteen stocks, one per long/short combination; each earns the factors it is long in.
    stocks, returns = [], []
    for n in range(16):
        is_small, is_value, is_profitable, is_low_growth = sides = [
            (n >> bit) & 1 for bit in range(4)
        ]
        market_cap = 10.0 if is_small else 1000.0
        stocks.append(
            (
                f"T{n}",
                market_cap,
                market_cap * (1 + is_value),
                20.0 * is_profitable,
                -5.0 * is_low_growth,
            )
        )
        weekly_returns = FACTOR_VALUES[:, 0] + FACTOR_VALUES[:, 1:5] @ sides
        weekly_returns[100] -= 0.4
        returns += [(f"T{n}", week, ret) for week, ret in zip(WEEKS, weekly_returns)]
    schema = "ticker string, " + double_columns_ddl(
        ["market_cap_cr", "reserves", "roce", "revenue_cagr_3yr"]
    )
    sides = factor_proxies.assign_portfolio_sides(
        make_df(spark, schema, [*stocks, ("NO_FIGURES", 0.0)])
    )
    panel = make_df(spark, "ticker string, week_end date, ret double", returns)
    proxies = (
        factor_proxies.proxy_factors(panel, sides, CONFIG)
        .toPandas()
        .sort_values("week_end")
    )

    return_matrix = np.array([ret for _, _, ret in returns]).reshape(16, -1)
    np.testing.assert_allclose(
        proxies[list(FACTORS[1:5])], FACTOR_VALUES[:, 1:5], atol=1e-12
    )
    np.testing.assert_allclose(
        proxies.mkt_rf, return_matrix.mean(axis=0) - 0.065 / 52, atol=1e-12
    )
    assert proxies.wml.iloc[:30].isna().all()
    for week in range(52, 200):
        momentum = np.log1p(return_matrix[:, week - 52 : week - 4]).sum(axis=1)
        winners, losers = (
            (outranked_by.sum(axis=1) < 0.3 * 16)
            for outranked_by in (
                momentum > momentum[:, None],
                momentum < momentum[:, None],
            )
        )
        spread = (
            return_matrix[winners, week].mean() - return_matrix[losers, week].mean()
        )
        assert proxies.wml.iloc[week] == pytest.approx(spread)


def test_yearly_sides_use_only_filings_before_july(spark):
    def make_filing(filing_id, symbol, year, filed_on, market_cap):
        return filing_id, symbol, date(year, 3, 31), filed_on, market_cap

    filings = [
        make_filing(1, "A", 2020, date(2020, 6, 30), 10.0),
        make_filing(2, "B", 2020, date(2020, 5, 1), 20.0),
        make_filing(3, "A", 2020, date(2020, 7, 1), 30.0),
        make_filing(4, "A", 2019, date(2021, 1, 1), 1.0),
    ]
    stocks = make_df(spark, "symbol string, ticker string", ["AA", "BB"])
    sides = factor_proxies.assign_yearly_sides(
        stocks, make_df(spark, "company_filings", filings)
    )
    assert collect_sorted(sides.where("smb"), "year", "ticker") == [
        (2020, "A"),
        (2021, "B"),
    ]


@pytest.mark.parametrize(
    "build", [queries.fallback_factor_build, queries.point_in_time_factors]
)
def test_proxy_market_factor_correlates_with_held_out_primary(spark, sample_dir, build):
    proxies = build(spark, sample_dir)
    primary = factor_model.select_factors(
        Inputs(spark, sample_dir).read("factor_returns"), CONFIG
    )
    joined = proxies.join(
        primary.select("week_end", col("mkt_rf").alias("truth")), "week_end"
    )
    assert joined.corr("mkt_rf", "truth") > 0.85
    assert factor_model.select_factors(proxies, CONFIG).count() > 480


def test_batched_fits_match_individual_runs_with_custom_config(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    config = replace(
        CONFIG, lookback_days=75, factors=("mkt_rf",), min_weekly_returns=10
    )
    run_dates = [
        date(2024, 3, 1),
        date(2024, 8, 1),
        date(2024, 9, 1),
        date(2025, 11, 1),
    ]
    bars = inputs.read("daily_prices")
    factor_returns = inputs.read("factor_returns")
    batched_fits = factor_history.fit_factors_by_run(
        bars, factor_returns, run_dates, config
    ).collect()
    assert {row.run_date for row in batched_fits} == set(run_dates)
    for run_date in run_dates:
        run = Screen(inputs, config.on(run_date))
        expected = collect_sorted(
            factor_model.fit_factors(run.aligned_returns, config),
            "ticker",
            "n_obs",
            "alpha",
        )
        actual = sorted(
            (r.ticker, r.n_obs, pytest.approx(r.alpha))
            for r in batched_fits
            if r.run_date == run_date
        )
        assert expected == actual


def test_backfill_resumes_after_interruption_and_can_recompute_one_date(
    spark, awkward_dir, tmp_path, caplog
):
    october, november, december = (date(2025, month, 1) for month in (10, 11, 12))

    def run_backfill(start_date=october, end_date=december, config=CONFIG, **options):
        inputs = Inputs(spark, awkward_dir)
        return backfill_factor_screen(
            inputs, config, start_date, end_date, str(tmp_path), **options
        )

    with stopped_before_commit(after=1), pytest.raises(OSError):
        run_backfill(runs_per_pass=2)
    with caplog.at_level("INFO", "equisift"):
        history = collect_sorted(run_backfill(), "run_date", "ticker")
    assert "1 of 3 run dates are left" in caplog.text
    assert len(set(history)) == len(history)
    assert {run_date for run_date, _ in history} == {october, november, december}

    run_backfill(november, november, replace(CONFIG, min_sharpe=1e6), redo=True)
    assert collect_sorted(run_backfill(), "run_date", "ticker") == [
        row for row in history if row[0] != november
    ]
