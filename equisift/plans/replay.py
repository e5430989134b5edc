"""Replay a past run on point-in-time data and measure the effect of later price revisions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from equisift.config import ScreenConfig
from equisift.operators import price_audits, screen
from equisift.operators.universe import with_positions
from equisift.plans.screen import Screen
from equisift.sources.inputs import Inputs
from equisift.sources.tables import replace_tables_atomically


def replay_run(
    inputs: Inputs, config: ScreenConfig, output: str, run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Screen the current universe as of `run_time` (default: now), then again with all bars.

    The run date is the UTC date of `run_time`; a naive datetime is treated as UTC. Both runs use
    sector-median valuation on the quotes available at `run_time`. No snapshot is published.
    Three tables are written to `<output>/replay` and returned: `stocks` (each stock's outcome in
    both runs), and the original run's `stage_counts` and `batch_coverage`.
    """
    run_time = run_time or datetime.now(UTC)
    run_time = (
        run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    )
    config = config.on(run_time.date())
    bars = inputs.read("daily_prices")
    quotes = inputs.read("valuation_inputs").filter(col("quoted_at") <= run_time)
    as_of_bars = bars.filter(col("fetched_at") <= run_time)
    original = Screen(
        inputs.with_sources(daily_prices=as_of_bars, valuation_inputs=quotes), config
    )
    revised = original.with_bars(bars)

    original_outcomes = screen.assign_drop_reasons(original.valued, config).drop("isin")
    revised_outcomes = screen.assign_drop_reasons(revised.valued, config).selectExpr(
        "ticker", "outcome AS revised_outcome", "expected_sharpe AS revised_sharpe"
    )
    history_counts = original.measured.select("ticker", "n_closes", "n_returns")
    stocks = (
        price_audits.classify_history_status(original.universe, history_counts, config)
        .drop("status")
        .join(original_outcomes, "ticker")
        .join(revised_outcomes, "ticker")
        .join(
            price_audits.find_revisions_since(bars, run_time, config), "ticker", "left"
        )
        .fillna(0, ["n_late", "n_corrected"])
    )
    indexed_universe = with_positions(original.universe)
    return replace_tables_atomically(
        f"{output}/replay",
        stocks=stocks.select("isin", *stocks.drop("isin").columns),
        stage_counts=screen.stage_counts(inputs.spark, original.funnel()),
        batch_coverage=price_audits.batch_coverage(
            indexed_universe, as_of_bars, config
        ),
    )
