"""Tests that runs reuse a stage only if its inputs and settings match, with identical results."""

from dataclasses import replace
from datetime import date
from unittest import mock

import pytest

from equisift import Inputs
from equisift.operators import prices
from equisift.plans.gate import CoverageError
from equisift.plans.screen import Screen, run_monthly_screen
from equisift.plans.sharing import IncrementalScreen
from equisift.queries import CONFIG
from tests.support import assert_same_rows

SHARED_STAGES = {
    "universe",
    "market",
    "appraiser",
    "n_quoted",
    "factor_weeks",
    "measured",
}


@pytest.fixture(scope="module")
def base(spark, awkward_dir):
    return Screen(Inputs(spark, awkward_dir), CONFIG)


def filter_run_input(screen, table, condition):
    filtered_sources = {table: screen.inputs.read(table).filter(condition)}
    return replace(screen, inputs=screen.inputs.with_sources(**filtered_sources))


@pytest.mark.parametrize(
    ("table", "redone"),
    [
        ("companies", {"universe", "n_quoted", "measured"}),
        ("nse_map", {"universe", "n_quoted", "measured"}),
        ("bse_map", {"universe", "n_quoted", "measured"}),
        ("valuation_inputs", {"market", "appraiser", "n_quoted"}),
        ("factor_returns", {"factor_weeks", "measured"}),
        ("daily_prices", {"measured"}),
        ("corporate_actions", {"measured"}),
        ("key_metrics", set()),
    ],
)
def test_changed_input_invalidates_dependent_stages(base, table, redone):
    assert (
        SHARED_STAGES
        - IncrementalScreen.of(filter_run_input(base, table, "false"), base).shared
        == redone
    )


@pytest.mark.parametrize(
    ("settings", "redone"),
    [
        ({"config": replace(CONFIG, min_upside_pct=50)}, set()),
        ({"config": replace(CONFIG, min_sharpe=2)}, {"factor_weeks", "measured"}),
        ({"config": CONFIG.on(date(2026, 2, 1))}, {"factor_weeks", "measured"}),
        ({"limit": 3}, {"universe", "n_quoted", "measured"}),
        ({"model": mock.sentinel.model}, {"appraiser"}),
        ({"measure": mock.sentinel.measure}, {"measured"}),
    ],
)
def test_changed_setting_invalidates_dependent_stages(base, settings, redone):
    assert (
        SHARED_STAGES - IncrementalScreen.of(replace(base, **settings), base).shared
        == redone
    )


def test_retry_after_quote_outage_does_not_reread_prices(base, tmp_path):
    """The edge-case inputs contain null keys and duplicate rows; the outage removes all quotes."""
    outage_screen = filter_run_input(base, "valuation_inputs", "false")
    with mock.patch.object(
        prices, "weekly_series", wraps=prices.weekly_series
    ) as weekly_series_spy:
        with pytest.raises(CoverageError, match="no_quotes"):
            run_monthly_screen(outage_screen, f"{tmp_path}/shared")
        retry_result = run_monthly_screen(
            IncrementalScreen.of(base, outage_screen), f"{tmp_path}/shared"
        )
    assert weekly_series_spy.call_count == 1

    expected = run_monthly_screen(base, f"{tmp_path}/alone")
    assert (retry_result.stage_counts, retry_result.coverage) == (
        expected.stage_counts,
        expected.coverage,
    )
    assert_same_rows(retry_result.records.toArrow(), expected.records.toArrow())
