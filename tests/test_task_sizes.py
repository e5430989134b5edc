"""Tests that more tickers increase partition count, not partition size, with identical results."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from equisift import Inputs
from equisift.operators import factor_history, prices, snapshot_history
from equisift.plans.screen import Screen
from equisift.queries import CONFIG
from equisift.queries import factors as queries
from equisift.queries.catalog import load_query_sql
from equisift.toolkit import skew
from tests.support import (
    assert_same_rows,
    make_bars,
    get_executed_plan,
    make_df,
    collect_sorted,
    run_sql,
    session_settings,
)

MARCH = date(2025, 3, 1)


def get_explicit_shuffle_sizes(plan):
    """Return the partition counts of ticker shuffles that override the session default."""
    matches = re.findall(
        r"hashpartitioning\(ticker#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return set(map(int, matches))


def is_repartitioned_before_sort(plan):
    """Return whether bars are reduced map-side and explicitly repartitioned before any sort."""
    pre_sort_plan = plan[plan.rindex("Sort [") :]
    return bool(re.search(r"REPARTITION_BY_NUM.*MapInArrow", pre_sort_plan, re.DOTALL))


@pytest.fixture
def bars(spark):
    """Return bars for two tickers, duplicated across partitions.

    In March, UP doubles and DOWN halves.
    """
    rows = make_bars("UP", [1, 2, 3, 5, 3, 4], date(2025, 2, 21))
    rows += make_bars("DOWN", [9, 8, 7, None, 5, 4], date(2025, 2, 21))
    return make_df(spark, "daily_prices", rows * 3)


def test_rolling_windows_use_more_partitions_than_session_default(
    spark, awkward_dir, spread_out
):
    with mock.patch.object(prices, "WEEKS_PER_TASK", 1_000):
        betas_df = queries.rolling_market_beta(spark, awkward_dir)
    result = betas_df.withColumn("task", spark_partition_id()).toArrow()
    assert len(result["task"].unique()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    expected = run_sql(load_query_sql("rolling_market_beta"), awkward_dir)
    assert_same_rows(result.drop_columns("task"), expected)


def test_multi_run_factor_fit_sizes_partitions_by_universe(
    spark, awkward_dir, spread_out
):
    screen = Screen(Inputs(spark, awkward_dir), CONFIG)
    run_dates = factor_history.get_monthly_run_dates(
        date(2025, 10, 1), date(2025, 12, 1)
    )
    input_dfs = screen.inputs.read("daily_prices"), screen.inputs.read("factor_returns")
    with mock.patch.object(prices, "WEEKS_PER_TASK", 1_000):
        plan = get_executed_plan(
            factor_history.fit_factors_by_run(
                *input_dfs, run_dates, CONFIG, screen.universe
            )
        )
    (n_partitions,) = get_explicit_shuffle_sizes(plan)
    assert n_partitions >= screen.universe.count() // 2
    assert set(re.findall(r"hashpartitioning\(ticker#\d+, (\d+)\)", plan)) == {
        str(n_partitions)
    }


def test_backtest_returns_are_unchanged_with_many_small_partitions(
    spark, awkward_dir, spread_out
):
    with mock.patch.object(prices, "WEEKS_PER_TASK", 1_000):
        returns_df = queries.factor_screen_backtest(spark, awkward_dir)
    (n_partitions,) = get_explicit_shuffle_sizes(get_executed_plan(returns_df))
    assert n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(
        returns_df.toArrow(),
        run_sql(load_query_sql("factor_screen_backtest"), awkward_dir),
    )


def test_backtest_repartitions_bars_before_sorting(spark, bars):
    universe_df = make_df(spark, "ticker string", [("UP",), ("DOWN",)])
    picks_df = broadcast(
        make_df(spark, "run_date date, ticker string", [(MARCH, "UP")])
    )
    with mock.patch.object(prices, "WEEKS_PER_TASK", 1):
        returns_df = factor_history.backtest(universe_df, picks_df, bars, [MARCH])
    assert collect_sorted(returns_df) == [(MARCH, 2, 0.25, 1, 1.0, 1.0)]
    assert is_repartitioned_before_sort(get_executed_plan(returns_df))


def test_weekly_series_repartitions_bars_before_sorting(bars):
    with mock.patch.object(prices, "WEEKS_PER_TASK", 100):
        series_df = prices.weekly_series(bars, CONFIG)
    assert collect_sorted(series_df) == collect_sorted(
        prices.forward_fill_weeks(prices.aggregate_traded_weeks(bars))
    )
    assert is_repartitioned_before_sort(get_executed_plan(series_df))


def test_pick_returns_repartitions_bars_before_sorting(spark, bars):
    schema = "run_date date, ticker string, fair_price double, file_id long, pos long"
    records_df = make_df(
        spark, schema, [(MARCH, "UP", 5.0, 1, 1), (MARCH, "DOWN", 9.0, 1, 2)]
    )
    checkpoint_patch = mock.patch.object(
        snapshot_history, "checkpoint", wraps=snapshot_history.checkpoint
    )
    with mock.patch.object(
        prices, "WEEKS_PER_TASK", 100
    ), checkpoint_patch as checkpoint_spy:
        returns_df = snapshot_history.pick_returns(records_df, [MARCH], bars, CONFIG)
    assert collect_sorted(returns_df, "ticker", "realised_pct") == [
        ("DOWN", -50.0),
        ("UP", 100.0),
    ]
    assert is_repartitioned_before_sort(
        get_executed_plan(checkpoint_spy.call_args.args[0])
    )


def test_repartition_by_keys_is_not_coalesced_by_aqe(spark):
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(2 * n_partitions)}
    ):
        repartitioned_df = skew.repartition_by_keys(
            spark.range(100 * n_partitions), n_partitions, "id"
        )
        assert (
            len(set(repartitioned_df.select(spark_partition_id()).collect()))
            == n_partitions
        )
