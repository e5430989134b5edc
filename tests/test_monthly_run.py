"""Test the monthly run end to end through the CLI and check its query plans."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import count

from equisift import Inputs
from equisift.cli import main
from equisift.operators import factor_history, prices, screen
from equisift.plans.dashboard import load_current_records
from equisift.plans.screen import Screen
from equisift.queries import CONFIG
from equisift.queries.catalog import load_query_sql
from equisift.queries.prices import download_attempts
from equisift.sources.schemas import STOCK_RECORD_SCHEMA
from equisift.sources.snapshots import read_snapshot
from equisift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_bars,
    get_executed_plan,
    make_df,
    collect_sorted,
    run_sql,
    session_settings,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(command, input_dir=awkward_dir):
        return main(
            [*command.split(), "--inputs", str(input_dir), "--output", str(tmp_path)],
            spark,
        )

    return run_command


def published(spark, snapshot_path):
    records = load_current_records(read_snapshot(spark, str(snapshot_path)))
    return records.select(*STOCK_RECORD_SCHEMA.names).toArrow()


def test_failed_runs_preserve_published_snapshot_for_dashboard(
    spark, run, awkward_dir, tmp_path, caplog
):
    options = "--min-sharpe 1.5 --min-upside-pct 10 --run-time 2026-01-01T03:00"
    assert run(f"screen --run-date 2026-01-01 --model sector-median {options}") == 0
    assert re.findall(r"Stage (\w+): \d+", caplog.text)[3:] == [
        "universe",
        "with_returns",
        "high_sharpe",
        "undervalued",
    ]

    assert (
        run(f"screen --source key_metrics=parquet:{awkward_dir}/companies.parquet") == 1
    )
    assert "required column key_metrics.market_cap is missing" in caplog.text
    missing_source = f"parquet:{tmp_path}/nowhere"
    assert (
        run(
            f"screen --source companies={missing_source} --source nse_map={missing_source}"
        )
        == 1
    )
    assert "the universe is empty" in caplog.text
    make_df(spark, "factor_returns", []).write.parquet(f"{tmp_path}/no_weeks")
    assert run(f"screen --source factor_returns=parquet:{tmp_path}/no_weeks") == 1
    assert "no factor week" in caplog.text and "using the fallback" not in caplog.text

    threshold_filter = "WHERE expected_sharpe > 1.5 AND valuation_upside_pct > 10"
    expected = run_sql(
        f"FROM ({load_query_sql('monthly_screen_peer_pe')}) {threshold_filter}",
        awkward_dir,
    )
    assert expected.num_rows > 0
    assert_same_rows(published(spark, tmp_path / "snapshot"), expected)

    assert run("exclusions --restore-all") == run("dashboard") == 0
    cards = collect_sorted(
        read_table(spark, f"{tmp_path}/dashboard/cards"), "n_stocks", "last_updated"
    )
    assert cards == [(expected.num_rows, "2026-01-01 03:00:00")]


def test_trial_publishes_subset_of_full_run_to_separate_snapshot(
    spark, run, awkward_dir, tmp_path
):
    assert (
        run("screen --run-date 2026-01-01 --model sector-median --trial --limit 20")
        == 0
    )
    trial_tickers_sql = (
        f"SELECT ticker FROM ({load_query_sql('universe_build')}) WHERE pos <= 20"
    )
    expected = run_sql(
        f"FROM ({load_query_sql('monthly_screen_peer_pe')}) WHERE ticker IN ({trial_tickers_sql})",
        awkward_dir,
    )
    assert expected.num_rows > 0
    assert_same_rows(published(spark, tmp_path / "trial_snapshot"), expected)
    assert not (tmp_path / "snapshot").exists()


def test_screen_accepts_stored_price_history_as_source(
    spark, run, awkward_dir, tmp_path
):
    assert run("ingest-prices --run-date 2026-01-01") == 0
    price_source = f"daily_prices=table:{tmp_path}/price_history"
    assert run(f"candidates --run-date 2025-12-01 --source {price_source}") == 0
    backfill_sql = load_query_sql("factor_screen_backfill")
    expected = run_sql(
        f"SELECT ticker, expected_sharpe FROM ({backfill_sql}) WHERE run_date = '2025-12-01'",
        awkward_dir,
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/candidates")
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


@pytest.mark.parametrize(
    ("line", "result"),
    [
        ("universe", "universe"),
        ("copy-fundamentals", "annual_profit_loss"),
        ("score --run-date 2026-01-01 --factors mkt_rf,smb,hml", "scored_candidates"),
        ("styles --run-date 2026-01-01", "style_centres"),
        ("backfill --since 2025-12-15 --run-date 2026-01-01", "screen_history"),
        ("exclusions", "exclusions"),
        ("archive", "spells"),
        ("export", "export_quarantine"),
        ("peers --count 2", "peers"),
        ("adjust-prices --run-date 2026-01-01", "adjusted_closes"),
        ("replay --run-time 2025-11-01T03:00 --lookback-days 400", "replay/stocks"),
        (
            "portfolio --run-date 2026-01-01 --model sector-median --adjust-closes",
            "portfolio",
        ),
        ("query trading_gaps", "queries/trading_gaps"),
    ],
)
def test_each_command_writes_its_output_table(spark, run, tmp_path, line, result):
    assert run(line) == 0
    assert not read_table(spark, f"{tmp_path}/{result}").isEmpty()


def test_retraining_supersedes_previous_model(run, tmp_path, capsys):
    assert run("train") == run("train") == run("superseded model") == 0
    assert capsys.readouterr().out.splitlines() == [f"{tmp_path}/model/v0000000001"]


def test_listing_files_are_ingested_from_input_directory(spark, run, tmp_path):
    (tmp_path / "bse_map.csv").write_text("ISIN,FinInstrmNm,TckrSymb\nIN1,Abc,abc\n")
    assert run("ingest-listings", tmp_path) == 0
    assert collect_sorted(read_table(spark, f"{tmp_path}/listings"), "ticker") == [
        ("ABC.BO",)
    ]


def test_stream_processes_available_data_and_stops(spark, run, awkward_dir, tmp_path):
    Inputs(spark, awkward_dir).read("daily_prices").write.parquet(f"{tmp_path}/feed")
    assert (
        run(f"stream expected-sharpe --run-date 2026-01-01 --feed {tmp_path}/feed") == 0
    )
    live_df = read_table(
        spark, f"{tmp_path}/live/expected-sharpe/2016-01-04_2025-12-31/table"
    )
    assert_same_rows(
        live_df.toArrow(),
        run_sql(load_query_sql("stream_expected_sharpe"), awkward_dir),
    )


def test_proxy_factors_can_be_used_as_factor_source(
    spark, run, sample_dir, tmp_path, caplog
):
    assert run("build-factors --run-date 2026-01-01", sample_dir) == 0
    proxy_source = f"factor_returns=table:{tmp_path}/proxy_factors"
    assert (
        run(f"candidates --run-date 2026-01-01 --source {proxy_source}", sample_dir)
        == 0
    )
    assert "using the fallback" in caplog.text
    assert not read_table(spark, f"{tmp_path}/candidates").isEmpty()


def test_screen_can_approximate_missing_factors(
    spark, run, sample_dir, tmp_path, caplog
):
    options = (
        f"--approximate-factors --source factor_returns=parquet:{tmp_path}/nowhere"
    )
    assert (
        run(f"screen --run-date 2026-01-01 --model sector-median {options}", sample_dir)
        == 0
    )
    assert "approximating the factors" in caplog.text
    assert published(spark, tmp_path / "snapshot").num_rows > 0


def test_published_snapshots_are_archived_even_when_empty(spark, run, tmp_path):
    assert run("screen --model sector-median --run-date 2026-01-01") == 0
    symbols = sorted(published(spark, tmp_path / "snapshot")["symbol"].to_pylist())
    assert (
        run("screen --model sector-median --run-date 2026-02-01 --min-sharpe 1e9") == 0
    )
    assert run(f"archive --source snapshot_files=parquet:{tmp_path}/nowhere") == 0

    changes, validity_periods = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("changes", "spells")
    )
    assert symbols and collect_sorted(changes, "symbol", "movement") == [
        (s, "left") for s in symbols
    ]
    assert collect_sorted(validity_periods, "symbol", "valid_from", "valid_to") == [
        (symbol, date(2026, 1, 1), date(2026, 2, 1)) for symbol in symbols
    ]


def test_query_respects_run_date_lookback_and_source_options(spark, run, tmp_path):
    bars = make_df(
        spark, "daily_prices", make_bars("OWN", range(1, 20), date(2001, 3, 1), step=1)
    )
    bars.write.orc(f"{tmp_path}/bars")
    options = f"--run-date 2001-03-10 --lookback-days 2 --source daily_prices=orc:{tmp_path}/bars"
    assert run(f"query daily_closes {options}") == 0
    assert collect_sorted(read_table(spark, f"{tmp_path}/queries/daily_closes")) == [
        ("OWN", date(2001, 3, 8), 8.0),
        ("OWN", date(2001, 3, 9), 9.0),
    ]


def test_source_options_are_passed_to_reader(spark, run, tmp_path):
    (tmp_path / "companies.csv").write_text("row_no;ticker;data_available\n1;own;1\n")
    assert run("universe --source-option companies.sep=;") == 1
    source_args = f"--source companies=csv:{tmp_path}/companies.csv --source-option companies.sep=;"
    assert run(f"universe {source_args}") == 0
    assert collect_sorted(read_table(spark, f"{tmp_path}/universe"), "ticker") == [
        ("OWN.NS",)
    ]


def test_screen_accepts_custom_factor_model(spark, awkward_dir):
    def score_by_row_count(series, factor_weeks, config):
        return series.groupBy("ticker").agg((count("*") / 500).alias("expected_sharpe"))

    stages = Screen(Inputs(spark, awkward_dir), CONFIG, measure=score_by_row_count)
    long_series = stages.universe_series.groupBy("ticker").count().filter("count > 500")
    assert (
        collect_sorted(stages.candidates, "ticker")
        == collect_sorted(long_series, "ticker")
        != []
    )


def find_price_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "close_price" in line
    ]


def test_screen_scans_prices_once_and_aggregates_before_shuffle(
    spark, awkward_dir, spread_out
):
    stages = Screen(Inputs(spark, awkward_dir), CONFIG)
    plan = get_executed_plan(
        screen.ticker_metrics(stages.series, stages.factor_weeks, CONFIG)
    )
    (scan,) = find_price_scans(plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(trade_date", scan)
    assert len(re.findall(r"Exchange hashpartitioning\(ticker", plan)) == 2
    assert re.search(
        r"Exchange hashpartitioning\(ticker[^\n]*\n[^\n]*partial_max", plan
    )
    assert plan.count("ArrowEvalPython") == 1 and "SinglePartition" not in plan


@pytest.mark.parametrize(("limit", "meets_raw_bars"), [(1000, True), (10, False)])
def test_universe_is_broadcast_joined_to_raw_bars_only_when_small(
    spark, awkward_dir, spread_out, limit, meets_raw_bars
):
    with mock.patch.object(prices, "MAX_BROADCAST_TICKERS", limit):
        plan = get_executed_plan(
            Screen(Inputs(spark, awkward_dir), CONFIG).universe_series
        )
    assert (plan.index("LeftSemi") > plan.index("partial_max")) == meets_raw_bars
    assert ("BroadcastHashJoin" in plan) == meets_raw_bars


def test_download_attempts_prunes_unused_nested_columns(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(download_attempts(spark, awkward_dir))
    assert "frame:array<struct<ticker:string>>" in plan


def test_backfill_scans_prices_once_for_all_run_dates(spark, awkward_dir, spread_out):
    inputs = Inputs(spark, awkward_dir)
    run_dates = factor_history.get_monthly_run_dates(
        date(2025, 1, 1), date(2025, 12, 1)
    )
    bars = inputs.read("daily_prices")
    factor_returns = inputs.read("factor_returns")
    fits = factor_history.fit_factors_by_run(bars, factor_returns, run_dates, CONFIG)
    assert len(find_price_scans(get_executed_plan(fits))) == 1
