"""History of the published list: entries and exits, listing spells, and pick returns.

Records are first deduplicated by run and symbol, so no window partition exceeds the run count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from equisift.config import ScreenConfig
from equisift.functions.dates import month_number
from equisift.functions.numbers import percent_above
from equisift.operators.prices import get_period_closes, with_entry_close
from equisift.toolkit.scratch import checkpoint

HOLDING_DAYS = 91


def get_published_run_dates(documents: DataFrame) -> list[date]:
    """Return the sorted, distinct run dates, including runs with no readable records."""
    return sorted(
        row.run_date for row in documents.select("run_date").distinct().collect()
    )


def _run_number(run_date: Column, runs: Sequence[date]) -> Column:
    return array_position(lit(list(runs)).cast("array<date>"), run_date).cast("int")


def _next_run_date(run_date: Column, runs: Sequence[date]) -> Column:
    """Return the date of the next run, or null for the latest run."""
    return get(lit(list(runs)).cast("array<date>"), _run_number(run_date, runs))


def _first_in_run(column: str) -> Column:
    return min_by(column, struct("file_id", "pos"))


def get_run_holdings(records: DataFrame) -> DataFrame:
    """Return one row per run and symbol, with its first record's `upside` and its `peak_upside`."""
    return (
        records.filter(col("symbol").isNotNull())
        .groupBy("run_date", "symbol")
        .agg(
            _first_in_run("valuation_upside_pct").alias("upside"),
            F.max("valuation_upside_pct").alias("peak_upside"),
        )
    )


def diff_holdings(holdings: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Label symbols as `entered`, `stayed` or `left` for each run after the first."""
    run_date = col("run_date")
    comparison_sides = array(
        struct(run_date.alias("compared_in"), lit(True).alias("is_current")),
        struct(
            _next_run_date(run_date, runs).alias("compared_in"),
            lit(False).alias("is_current"),
        ),
    )
    is_current = col("is_current")
    movement = (
        when(bool_and(is_current), "entered")
        .when(bool_or(is_current), "stayed")
        .otherwise("left")
    )
    return (
        holdings.select("symbol", "upside", inline(comparison_sides))
        .filter(_run_number(col("compared_in"), runs) > 1)
        .groupBy(col("compared_in").alias("run_date"), "symbol")
        .agg(
            movement.alias("movement"),
            F.max(when(~is_current, col("upside"))).alias("previous_upside"),
            F.max(when(is_current, col("upside"))).alias("current_upside"),
        )
    )


def build_listing_spells(holdings: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Group each symbol's consecutive runs into spells. `valid_to` is null for an open spell."""
    run_date = col("run_date")
    runs_held = row_number().over(Window.partitionBy("symbol").orderBy(run_date))
    return (
        holdings.withColumn("runs_missed", _run_number(run_date, runs) - runs_held)
        .groupBy("symbol", "runs_missed")
        .agg(
            F.min(run_date).alias("valid_from"),
            _next_run_date(F.max(run_date), runs).alias("valid_to"),
            count("*").alias("n_runs"),
            F.max("peak_upside").alias("peak_upside"),
            F.max(run_date).alias("last_run"),
        )
        .drop("runs_missed")
    )


def compute_spell_changes(
    spells: DataFrame, holdings: DataFrame, run_date: date
) -> DataFrame:
    """Return the rows to upsert for spells that the next run closes, extends or opens.

    Spells that already include the run are skipped, so the merge is idempotent.
    """
    run_holdings = holdings.filter(col("run_date") == run_date)
    run_holdings = run_holdings.select(
        "symbol", "run_date", col("peak_upside").alias("run_peak")
    )
    is_held = col("run_date").isNotNull()
    return (
        spells.filter(isnull("valid_to"))
        .join(run_holdings, "symbol", "full")
        .filter(isnull("last_run") | (col("last_run") < run_date))
        .select(
            "symbol",
            coalesce("valid_from", "run_date").alias("valid_from"),
            when(~is_held, lit(run_date)).alias("valid_to"),
            (coalesce("n_runs", lit(0)) + is_held.cast("long")).alias("n_runs"),
            greatest("peak_upside", "run_peak").alias("peak_upside"),
            coalesce("run_date", "last_run").alias("last_run"),
        )
    )


def with_listed_since(changes: DataFrame, spells: DataFrame) -> DataFrame:
    """Add the start date of each symbol's current or just-closed spell to `diff_holdings` rows."""
    intervals = spells.selectExpr(
        "symbol AS listed", "valid_from AS listed_since", "valid_to"
    )
    run_date = col("run_date")
    in_interval = run_date.between(col("listed_since"), coalesce("valid_to", run_date))
    joined = changes.join(
        intervals, (col("symbol") == col("listed")) & in_interval, "left"
    )
    return joined.drop("listed", "valid_to")


def pick_returns(
    records: DataFrame,
    runs: Sequence[date],
    bars: DataFrame,
    config: ScreenConfig,
    holding_days: int = HOLDING_DAYS,
    one_per_day: bool = False,
) -> DataFrame:
    """Compute each pick's realised return and the date it first reached its fair price, if any.

    Only runs whose holding period ends within the lookback are included. Each pick is joined only
    to closes from the months in which it is held, regardless of archive size. Set `one_per_day`
    only if `bars` is unique by ticker and date.
    """
    cutoff_date = config.last_day - timedelta(days=holding_days)
    picks = checkpoint(
        records.filter((col("run_date") <= cutoff_date) & col("ticker").isNotNull())
        .groupBy("run_date", "ticker")
        .agg(_first_in_run("fair_price").alias("fair_price"))
    )
    # Only the last close before the first run is needed, so all earlier dates form one period.
    day_before_first_run = min(runs, default=config.run_date) - timedelta(days=1)
    period = greatest("trade_date", lit(day_before_first_run))
    bars = bars.filter(config.in_lookback("trade_date"))
    tickers = picks.select("ticker").distinct()
    trade_date = col("trade_date")
    close = col("close_price")
    closes = get_period_closes(tickers, bars, period, config.lookback_days, one_per_day)
    closes = checkpoint(closes.select("ticker", trade_date, close))

    outcomes = (
        join_holding_period_closes(picks, closes, holding_days)
        .groupBy("run_date", "ticker")
        .agg(
            max_by(close, trade_date).alias("exit_close"),
            F.min(when(close >= col("fair_price"), trade_date)).alias("reached_on"),
        )
    )
    realised_pct = percent_above("exit_close", "entry_close").alias("realised_pct")
    joined = with_entry_close(picks, closes).join(
        outcomes, ["run_date", "ticker"], "left"
    )
    return joined.select(
        *picks.columns, "entry_close", "exit_close", realised_pct, "reached_on"
    )


def join_holding_period_closes(
    picks: DataFrame, closes: DataFrame, holding_days: int
) -> DataFrame:
    """Join each pick to the closes in its holding period, via an equi-join on ticker and month."""
    last_day = date_add("run_date", holding_days - 1)
    months = explode(sequence(month_number("run_date"), month_number(last_day)))
    closes_by_month = closes.withColumn("month", month_number("trade_date")).hint(
        "merge"
    )
    joined = picks.withColumn("month", months).join(
        closes_by_month, ["ticker", "month"]
    )
    return joined.filter(col("trade_date").between(col("run_date"), last_day))
