"""Tests that the fast paths for finding a period's closing bar match a full sort of its bars."""

from datetime import date, timedelta
from random import Random
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import bit_or

from equisift.functions.closing_bars import thin_batches
from equisift.functions.dates import weekday_bitmask, week_ending
from equisift.functions.numbers import is_finite
from equisift.operators import prices, snapshot_history
from equisift.plans.prices import PriceHistory
from equisift.queries import CONFIG
from equisift.sources.partitioned import PartitionedTable
from tests.support import (
    INF,
    NAN,
    utc_timestamp,
    get_executed_plan,
    make_df,
    collect_sorted,
)

BARS_SCHEMA = "ticker string, trade_date date, close_price double, fetched_at timestamp"
DAYS = [date(2025, 1, 20) + timedelta(days=n) for n in range(30)]


@pytest.fixture(scope="module")
def bars(spark):
    """Return unsorted bars with duplicates, ties, invalid closes and nulls in every column."""
    column_values = (
        ["A", "B", "C", "", None],
        [*DAYS, date(1969, 12, 30), None],
        [-1.0, 0.0, 1.0, 2.0, 3.0, NAN, INF, None],
        [utc_timestamp(DAYS[-1], 1), utc_timestamp(DAYS[-1], 2), None],
    )
    rng = Random(0)
    return make_df(
        spark, BARS_SCHEMA, [tuple(map(rng.choice, column_values)) for _ in range(600)]
    )


@pytest.mark.parametrize("held_bars", [1, 100, 10_000])
def test_pre_aggregation_preserves_weekly_closing_bar_and_traded_days(
    spark, bars, held_bars
):
    week_columns = {
        "period": week_ending("trade_date"),
        "day_mask": weekday_bitmask("trade_date"),
    }
    valid_df = bars.filter(is_finite("close_price")).withColumns(week_columns)
    reduced_table = pa.Table.from_batches(
        thin_batches(valid_df.toArrow().to_batches(40), held_bars)
    )
    reduced_df = spark.createDataFrame(
        reduced_table, valid_df.schema
    ).withColumnRenamed("period", "week_end")
    expected = collect_sorted(prices.aggregate_traded_weeks(bars))
    assert (
        collect_sorted(
            prices.last_bars(reduced_df, "week_end", day_mask=bit_or("day_mask"))
        )
        == expected
    )
    assert (len(reduced_table) == len(expected)) == (held_bars > 1)


def test_weekly_series_does_not_sort_raw_bars(bars):
    series = prices.weekly_series(bars, CONFIG)
    plan = get_executed_plan(series)
    assert plan.find("MapInArrow") > plan.rindex("Sort")
    recent_bars = bars.filter(CONFIG.in_lookback("trade_date"))
    assert collect_sorted(series) == collect_sorted(
        prices.forward_fill_weeks(prices.aggregate_traded_weeks(recent_bars))
    )


def test_history_loads_with_one_shuffle_and_aggregates_weeks_without_sort(
    spark, bars, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))
    bars_2025 = bars.filter("year(trade_date) = 2025")
    original_write = PartitionedTable._write_buckets
    with mock.patch.object(
        PartitionedTable, "_write_buckets", autospec=True
    ) as mock_write:
        mock_write.side_effect = original_write
        history.create_if_missing(bars_2025, min_buckets=2)
    assert get_executed_plan(mock_write.call_args.args[1]).count("Exchange") == 1
    closes = prices.daily_closes(bars_2025)
    assert collect_sorted(history.read(), *closes.columns) == collect_sorted(closes)

    weeks = prices.aggregate_traded_weeks(history.read(), True)
    expected = prices.aggregate_traded_weeks(bars_2025)
    assert "Sort" not in get_executed_plan(weeks)
    assert collect_sorted(weeks, *expected.columns) == collect_sorted(expected)


def test_pick_returns_match_for_daily_closes_and_raw_bars(spark, bars):
    run_dates = [DAYS[5], DAYS[20]]
    bars_with_ticker = bars.filter("ticker IS NOT NULL")
    picks = [
        (run_date, ticker, 2.0, 1, 1)
        for run_date in run_dates
        for ticker in ("A", "B", "NONE")
    ]
    schema = "run_date date, ticker string, fair_price double, file_id long, pos long"
    picks_df = make_df(spark, schema, picks)
    closes = prices.daily_closes(bars_with_ticker)
    returns_df = snapshot_history.pick_returns(
        picks_df, run_dates, closes, CONFIG, one_per_day=True
    )
    expected = collect_sorted(
        snapshot_history.pick_returns(picks_df, run_dates, bars_with_ticker, CONFIG)
    )
    assert collect_sorted(returns_df) == expected and len(expected) == len(picks)
