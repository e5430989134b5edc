"""Tests for tracking published picks: which prices are shuffled and when older closes apply."""

import json
from datetime import date
from unittest import mock

import pytest

from equisift import Inputs
from equisift.operators import portfolio, prices
from equisift.plans.research import track_published_picks
from equisift.plans.screen import Screen
from equisift.queries import CONFIG
from tests.support import (
    NAN,
    utc_timestamp,
    make_bars,
    get_executed_plan,
    make_df,
    collect_sorted,
)

RUN = date(2025, 6, 2)
EVE = date(2025, 6, 1)
LONG_AGO = date(2020, 1, 6)


def track_published_list(spark, tickers, bars):
    body = json.dumps({"stocks": [{"ticker": ticker} for ticker in tickers]})
    snapshots_df = make_df(
        spark, "snapshot_files", [{"file_id": 1, "run_date": RUN, "body": body}]
    )
    sources = {
        "daily_prices": make_df(spark, "daily_prices", bars),
        "corporate_actions": make_df(spark, "corporate_actions", []),
    }
    return track_published_picks(
        Screen(Inputs(spark, "unused", sources), CONFIG), snapshots_df
    )


def values(track_record_df):
    return [
        pytest.approx(row)
        for row in collect_sorted(track_record_df, "n_held", "portfolio_value")
    ]


def test_only_recent_bars_are_deduplicated_and_only_entry_prices_are_reshuffled(spark):
    bars = make_bars("A", [50] * 100, LONG_AGO) + make_bars(
        "A", [8, 9, 10], date(2025, 5, 30), 1
    )
    with (
        mock.patch.object(
            prices, "daily_closes", wraps=prices.daily_closes
        ) as daily_closes_spy,
        mock.patch.object(
            portfolio, "with_entry_close", wraps=prices.with_entry_close
        ) as entry_close_spy,
    ):
        track_record_df = track_published_list(
            spark, ["A"], bars + make_bars("A", [11, 12], RUN, 1)
        )
    assert values(track_record_df) == [(1, 110), (1, 120)]
    assert [call.args[0].count() for call in daily_closes_spy.call_args_list] == [5]
    assert collect_sorted(entry_close_spy.call_args.args[1], "close_price") == [
        (10,),
        (12,),
    ]
    assert "lag(" not in get_executed_plan(track_record_df)


@pytest.mark.parametrize(
    ("older", "expected"),
    [
        ([1], (0, 100)),
        ([1, 0, NAN], (0, 100)),
        ([1, 90], (1, 5)),
        ([], (1, 5)),
    ],
)
def test_entry_price_spike_check_uses_previous_close_regardless_of_age(
    spark, older, expected
):
    bars = make_bars("A", older, LONG_AGO) + make_bars("A", [100, 5], EVE, 1)
    assert values(track_published_list(spark, ["A"], bars)) == [expected]


def test_tracking_handles_null_tickers_duplicates_and_revisions(spark, spread_out):
    bars = make_bars("A", [10, 12], EVE, 1) + make_bars(None, [1, 100], EVE, 1)
    spike_bars = make_bars("B", [1, 90], LONG_AGO) + make_bars("B", [100, 5], EVE, 1)
    revised_bar = ("B", date(2020, 1, 13), 0.0, utc_timestamp(date(2020, 1, 14)))
    track_record_df = track_published_list(
        spark, ["A", "A", None, "B", "unpriced"], [*bars * 2, *spike_bars, revised_bar]
    )
    assert values(track_record_df) == [(1, 120)]


def test_tracking_holds_cash_without_picks_and_returns_no_rows_without_prices(spark):
    assert values(
        track_published_list(spark, [], make_bars("A", [10, 12], EVE, 1))
    ) == [(0, 100)]
    assert values(track_published_list(spark, ["A"], [])) == []
