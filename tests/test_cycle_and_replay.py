"""Test the monthly cycle and run replay against the reference SQL for their individual steps."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from unittest import mock

import pytest

from equisift import Inputs
from equisift.operators import universe, valuation
from equisift.plans.cycle import run_cycle
from equisift.plans.replay import replay_run
from equisift.queries import CONFIG
from equisift.queries.catalog import load_query_sql
from equisift.queries.screen import monthly_cycle
from equisift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    stopped_before_commit,
)

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def run_sql_as_of(run_date, name, input_dir, **tables):
    """Run a query's SQL with the lookback window of `run_date` and optional table overrides."""
    sql = load_query_sql(name)
    config = CONFIG.on(run_date)
    sql = sql.replace(str(CONFIG.first_day), str(config.first_day))
    return run_sql(
        sql.replace(str(CONFIG.last_day), str(config.last_day)), input_dir, **tables
    )


def expected_history(input_dir):
    run_dates = run_sql("SELECT DISTINCT run_date FROM snapshot_files", input_dir)[
        "run_date"
    ].to_pylist()
    upsides_by_run = {run_date: {} for run_date in sorted(run_dates)}
    records = run_sql(
        f"{load_query_sql('snapshot_read')} ORDER BY file_id, pos", input_dir
    )
    for record in records.to_pylist():
        upsides_by_run[record["run_date"]].setdefault(
            record["symbol"], record["valuation_upside_pct"]
        )
    upsert_sql = load_query_sql("price_history_upsert")
    for run_date in (JANUARY, FEBRUARY):
        picks = run_sql_as_of(
            run_date, "monthly_screen_peer_pe", input_dir, daily_prices=upsert_sql
        )
        upsides_by_run[run_date] = {
            row["symbol"]: row["valuation_upside_pct"] for row in picks.to_pylist()
        }

    excluded = run_sql("FROM exclusions", input_dir)["symbol"].to_pylist()
    ranking = sorted(
        (-upside, symbol)
        for symbol, upside in upsides_by_run[FEBRUARY].items()
        if symbol not in excluded
    )
    display_values = {
        (FEBRUARY, symbol): (
            rank,
            f"{Decimal(repr(-sort_key)).quantize(Decimal('0.1'), ROUND_HALF_UP)}%",
        )
        for rank, (sort_key, symbol) in enumerate(ranking, 1)
    }
    rows, entry_dates, previous = [], {}, {}
    for run_date, current in upsides_by_run.items():
        entry_dates |= dict.fromkeys(current.keys() - previous.keys(), run_date)
        for symbol in sorted(current | previous) if run_date > min(run_dates) else ():
            movement = (
                "left"
                if symbol not in current
                else "stayed" if symbol in previous else "entered"
            )
            upsides = (
                pytest.approx(run_upsides.get(symbol))
                for run_upsides in (previous, current)
            )
            display = display_values.get((run_date, symbol), (None, None))
            rows.append(
                (run_date, symbol, movement, *upsides, entry_dates[symbol], *display)
            )
        previous = current
    assert display_values
    return rows


def test_retrying_interrupted_cycle_does_not_lose_or_duplicate_runs(
    spark, awkward_dir, tmp_path
):
    def run_cycle_on(run_date):
        return run_cycle(Inputs(spark, awkward_dir), CONFIG.on(run_date), str(tmp_path))

    def read_last_updated():
        (cards,) = read_table(spark, f"{tmp_path}/dashboard/cards").collect()
        return datetime.fromisoformat(cards.last_updated).replace(tzinfo=UTC)

    started_at = datetime.now(UTC).replace(microsecond=0)
    run_cycle_on(JANUARY)
    first_updated_at = read_last_updated()
    with stopped_before_commit("/dashboard"), pytest.raises(OSError):
        run_cycle_on(FEBRUARY)
    assert started_at <= read_last_updated() == first_updated_at

    assert collect_sorted(run_cycle_on(FEBRUARY)) == expected_history(awkward_dir)
    assert first_updated_at < read_last_updated() <= datetime.now(UTC)
    archived_dates = collect_sorted(
        read_table(spark, f"{tmp_path}/snapshot_archive"), "run_date"
    )
    assert archived_dates[-3:] == [(DECEMBER,), (JANUARY,), (FEBRUARY,)]
    assert not read_table(spark, f"{tmp_path}/pick_returns").isEmpty()


def test_cycles_with_same_inputs_build_universe_and_valuation_once(spark, awkward_dir):
    with (
        mock.patch.object(
            universe, "build_universe", wraps=universe.build_universe
        ) as universe_spy,
        mock.patch.object(
            valuation, "latest_quotes", wraps=valuation.latest_quotes
        ) as quotes_spy,
        mock.patch.object(valuation, "medians", wraps=valuation.medians) as medians_spy,
    ):
        changes = monthly_cycle(spark, awkward_dir)
    assert [spy.call_count for spy in (universe_spy, quotes_spy, medians_spy)] == [
        1,
        1,
        1,
    ]
    assert collect_sorted(changes) == expected_history(awkward_dir)


def test_replay_uses_point_in_time_data_and_counts_late_and_corrected_closes(
    spark, sample_dir, tmp_path
):
    outputs = replay_run(
        Inputs(spark, sample_dir), CONFIG, str(tmp_path), datetime(2025, 12, 1, 3)
    )
    cutoff = "TIMESTAMPTZ '2025-12-01 03:00:00+00'"
    revised = {"valuation_inputs": f"FROM valuation_inputs WHERE quoted_at <= {cutoff}"}
    original = {
        **revised,
        "daily_prices": f"FROM daily_prices WHERE fetched_at <= {cutoff}",
    }

    def run_reference(query_name, overrides):
        return run_sql_as_of(DECEMBER, query_name, sample_dir, **overrides)

    stocks = outputs["stocks"].toArrow()
    history_checks = run_reference("history_gates", original).drop_columns("status")
    revised_outcomes = run_reference("screen_drop_reasons", revised).select([1, 2, 3])
    revised_outcomes = revised_outcomes.rename_columns(
        ["ticker", "revised_outcome", "revised_sharpe"]
    )
    for expected in (
        history_checks,
        run_reference("screen_drop_reasons", original),
        revised_outcomes,
    ):
        assert_same_rows(stocks.select(expected.column_names), expected)
    for table, query_name in (
        ("stage_counts", "screen_funnel"),
        ("batch_coverage", "price_coverage"),
    ):
        stored = read_table(spark, f"{tmp_path}/replay/{table}")
        assert_same_rows(stored.toArrow(), run_reference(query_name, original))
    assert [path.name for path in tmp_path.iterdir()] == ["replay"]

    revised_closes, original_closes = (
        run_reference("daily_closes", overrides).to_pandas()
        for overrides in (revised, original)
    )
    closes = revised_closes.merge(
        original_closes, "left", ["ticker", "trade_date"], suffixes=("", "_old")
    )
    closes["n_late"] = closes.close_price_old.isna()
    closes["n_corrected"] = ~closes.n_late & (
        closes.close_price != closes.close_price_old
    )
    actual = stocks.to_pandas().set_index("ticker")[["n_late", "n_corrected"]]
    expected_counts = (
        closes.groupby("ticker")[actual.columns]
        .sum()
        .reindex(actual.index, fill_value=0)
    )
    assert actual.equals(expected_counts) and actual.any(axis=None)
