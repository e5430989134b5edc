"""Queries for the end-to-end monthly screen and its diagnostics."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from equisift.functions.dates import next_month_start
from equisift.operators import screen
from equisift.operators.universe import with_positions
from equisift.plans.cycle import run_cycle
from equisift.plans.replay import replay_run
from equisift.plans.research import write_portfolio
from equisift.plans.screen import (
    RUN_TIME_OF_DAY,
    TRIAL_LIMIT,
    Screen,
    run_monthly_screen,
)
from equisift.plans.valuation import make_persisted_forest_model
from equisift.queries import query


@query
def monthly_screen(run: Screen) -> DataFrame:
    """Publish stocks with a high expected Sharpe ratio that the random forest rates undervalued."""
    output_dir = run.scratch("screen")
    run = replace(run, model=make_persisted_forest_model(f"{output_dir}/model"))
    return run_monthly_screen(run, f"{output_dir}/snapshot").records


@query
def monthly_screen_peer_pe(run: Screen) -> DataFrame:
    """Run the monthly screen with the sector median P/E as an auditable fair P/E."""
    return run_monthly_screen(run, run.scratch("snapshot")).records


@query
def monthly_screen_trial(run: Screen) -> DataFrame:
    """Run a trial screen on the first stocks in the universe and return each stock's result."""
    run = replace(run, limit=TRIAL_LIMIT)
    run_monthly_screen(run, run.scratch("snapshot"))
    passed = col("undervalued").alias("passed")
    valuation_results = run.valued_candidates.select(
        "ticker", "valuation_upside_pct", passed
    )
    return (
        with_positions(run.measured)
        .join(valuation_results, "ticker", "left")
        .select(
            "pos", "isin", "ticker", "expected_sharpe", "valuation_upside_pct", "passed"
        )
        .fillna({"passed": False})
    )


@query
def monthly_cycle(run: Screen) -> DataFrame:
    """Run this month's and next month's cycles; return final list changes and dashboard ranks."""
    output_dir = run.scratch("cycle")
    for run_date in (run.config.run_date, next_month_start(run.config.run_date)):
        run_time = datetime.combine(run_date, RUN_TIME_OF_DAY)
        changes = run_cycle(
            run.inputs,
            run.config.on(run_date),
            output_dir,
            run.model,
            run_time,
            base=run,
        )
    return changes


@query
def past_run_replay(run: Screen, run_time: datetime | None = None) -> DataFrame:
    """Replay a past run (default: last monthly run) and compare each stock's result then and now."""
    run_time = run_time or datetime.combine(
        run.config.last_day.replace(day=1), RUN_TIME_OF_DAY
    )
    return replay_run(run.inputs, run.config, run.scratch("replay"), run_time)["stocks"]


@query
def pick_portfolio_weights(run: Screen) -> DataFrame:
    """Compute long-only weights for the picks that maximise the expected Sharpe ratio."""
    return write_portfolio(run, run.scratch("portfolio"))


@query
def screen_funnel(run: Screen) -> DataFrame:
    """Count the rows that reach each stage of the screen."""
    return screen.stage_counts(run.inputs.spark, run.funnel())


@query
def screen_drop_reasons(run: Screen) -> DataFrame:
    """Label each stock in the universe with its drop reason, or as selected."""
    return screen.assign_drop_reasons(run.valued, run.config)


@query
def candidate_price_warnings(run: Screen) -> DataFrame:
    """Flag candidates that qualify on stale, short or sparse price histories, or on price jumps."""
    return screen.find_price_warnings(run.universe_series, run.factor_weeks, run.config)


@query
def threshold_sweep(run: Screen) -> DataFrame:
    """Report the count and quality of the picks for 20 threshold pairs."""
    return screen.sweep_thresholds(run.valued)


@query
def sector_profile(run: Screen) -> DataFrame:
    """Summarise each sector's size, candidates and typical metrics as benchmarks for its picks."""
    return screen.profile_sectors(run.enrich(run.quote(run.measured)), run.config)
