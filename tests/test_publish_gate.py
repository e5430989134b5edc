"""Tests for the monthly run's coverage validation, outage handling and per-stage row counts."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from equisift import Inputs, SettingsError
from equisift.plans.gate import Coverage, CoverageError, CoverageValidator
from equisift.plans.screen import Screen, run_monthly_screen
from equisift.plans.valuation import make_persisted_forest_model
from equisift.queries import CONFIG
from equisift.queries.catalog import load_query_sql
from equisift.sources.snapshots import read_snapshot
from equisift.sources.versions import list_version_paths
from tests.support import collect_sorted, run_sql


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("snapshot"))


@pytest.fixture(scope="module")
def first_run(inputs, location):
    return run_monthly_screen(Screen(inputs, CONFIG), location)


def filter_inputs(inputs, **conditions):
    filtered_sources = {
        table: inputs.read(table).filter(condition)
        for table, condition in conditions.items()
    }
    return inputs.with_sources(**filtered_sources)


@pytest.mark.parametrize(
    ("n_priced", "n_quoted", "reason"),
    [
        (0, 0, "no_prices"),
        (90, 0, "no_quotes"),
        (59, 80, "too_few_prices"),
        (90, 29, "too_few_quotes"),
        (67, 80, "lost_prices"),
        (90, 59, "lost_quotes"),
    ],
)
def test_validator_reports_first_failed_check(n_priced, n_quoted, reason):
    config = replace(
        CONFIG, min_priced_pct=60, min_quoted_pct=30, max_coverage_loss_pct=25
    )
    validator = CoverageValidator(config, published=Coverage(100, 90, 80))
    validator.admit(Coverage(100, 68, 60))
    CoverageValidator(config).admit(Coverage(100, 60, 30))
    with pytest.raises(CoverageError, match=f"{reason}.*{n_priced} of 100 stocks"):
        validator.admit(Coverage(100, n_priced, n_quoted))


def test_default_thresholds_accept_one_priced_and_one_quoted_stock():
    CoverageValidator(CONFIG, published=Coverage(100, 90, 80)).admit(
        Coverage(100, 1, 1)
    )
    with pytest.raises(SettingsError):
        replace(CONFIG, min_priced_pct=101)


def test_run_reports_coverage(first_run, awkward_dir):
    sql = f"""
        SELECT count(*) AS n_universe,
            count_if(ticker IN (SELECT ticker FROM ({load_query_sql("daily_closes")}))) AS n_priced,
            count_if(ticker IN (SELECT ticker FROM ({load_query_sql("peer_fair_value")}))) AS n_quoted
        FROM ({load_query_sql("universe_build")})"""
    assert first_run.coverage == Coverage(**run_sql(sql, awkward_dir).to_pylist()[0])


@pytest.mark.parametrize(
    ("outage", "reason"),
    [
        ({"daily_prices": "false", "valuation_inputs": "false"}, "no_prices"),
        (
            {"daily_prices": "isnan(close_price) or trade_date >= '2026-01-01'"},
            "no_prices",
        ),
        ({"valuation_inputs": "current_price <= 0"}, "no_quotes"),
        ({"daily_prices": "hash(ticker) % 2 = 0"}, "lost_prices"),
    ],
)
def test_outage_fails_run_and_leaves_snapshot_unchanged(
    spark, inputs, location, first_run, outage, reason
):
    config = replace(CONFIG, max_coverage_loss_pct=10)
    versions_before = list_version_paths(spark, location)
    with pytest.raises(CoverageError) as exc_info:
        run_monthly_screen(Screen(filter_inputs(inputs, **outage), config), location)
    assert exc_info.value.reason == reason
    assert exc_info.value.coverage.n_universe == first_run.coverage.n_universe
    assert list_version_paths(spark, location) == versions_before


def test_forest_model_is_not_trained_when_quote_coverage_fails(inputs, tmp_path):
    config = replace(CONFIG, min_quoted_pct=100)
    model = make_persisted_forest_model(f"{tmp_path}/model")
    with pytest.raises(CoverageError, match="too_few_quotes"):
        run_monthly_screen(Screen(inputs, config, model), f"{tmp_path}/snapshot")
    assert list(tmp_path.iterdir()) == []


def test_run_without_picks_publishes_empty_list(spark, inputs, location, first_run):
    assert first_run.stage_counts["undervalued"] > 0
    result = run_monthly_screen(
        Screen(inputs, replace(CONFIG, min_upside_pct=math.inf)), location
    )
    assert result.stage_counts == first_run.stage_counts | {"undervalued": 0}
    ((body,),) = collect_sorted(read_snapshot(spark, location), "body")
    assert '"stocks":[]' in body


def test_stage_counts_scan_each_input_once(spark, inputs, awkward_dir, tmp_path):
    tables = ["nse_map", "bse_map", "companies", "daily_prices", "valuation_inputs"]
    rows_read = {table: spark.sparkContext.accumulator(0) for table in tables}

    def read_with_row_counter(table):
        accumulator = rows_read[table]
        df = inputs.read(table)

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    screen = Screen(
        inputs.with_sources(
            **{table: read_with_row_counter(table) for table in tables}
        ),
        CONFIG,
    )
    result = run_monthly_screen(screen, str(tmp_path))
    expected = (
        run_sql(load_query_sql("screen_funnel"), awkward_dir)
        .sort_by("stage_no")
        .to_pylist()
    )
    assert list(result.stage_counts.items()) == [
        (row["stage"], row["n_rows"]) for row in expected
    ]
    assert [rows_read[table].value for table in tables] == [
        inputs.read(t).count() for t in tables
    ]


@pytest.mark.parametrize("no_company", ["false", "row_no = 123456789"])
def test_stage_counts_include_rows_pruned_by_optimizer(inputs, first_run, no_company):
    screen = Screen(
        filter_inputs(inputs, companies=expr(no_company), bse_map="false"), CONFIG
    )
    assert screen.funnel("universe") == {
        "nse_listings": first_run.stage_counts["nse_listings"],
        "bse_listings": 0,
        "available": 0,
        "universe": screen.universe.count(),
    }
