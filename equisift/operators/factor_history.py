"""The factor screen as it would have run on earlier firsts of the month, and how its picks did."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    least,
    length,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from equisift.config import ScreenConfig
from equisift.errors import SettingsError
from equisift.functions.dates import month_number, month_start, next_month_start
from equisift.operators import factor_model, prices

log = logging.getLogger(__name__)

# A stock can be bought on a run date only if its last close is at most this old.
MAX_ENTRY_AGE_DAYS = 14


def get_monthly_run_dates(first: date, last: date) -> list[date]:
    """The firsts of the month from `first` through `last`."""
    run_dates = []
    run_date = first if first.day == 1 else next_month_start(first)
    while run_date <= last:
        run_dates.append(run_date)
        run_date = next_month_start(run_date)
    return run_dates


def fit_factors_by_run(
    bars: DataFrame,
    factor_returns: DataFrame,
    run_dates: Sequence[date],
    config: ScreenConfig,
    stocks: DataFrame | None = None,
) -> DataFrame:
    """The fit of every ticker, or of `stocks`, as a separate run on each date would have found it.

    The prices are read and shuffled once for all runs. A weekly return is the same in every run
    that sees it, and those runs are consecutive, so weeks are first summed by the range of runs
    that sees them. Only these few sums per ticker are then handed out to the runs.
    """
    if not run_dates or any(run_date.day != 1 for run_date in run_dates):
        raise SettingsError("run dates must be one or more firsts of a month")
    first, last = min(run_dates), max(run_dates)
    span = replace(
        config, run_date=last, lookback_days=config.lookback_days + (last - first).days
    )
    # The final join would add this filter to just one of the two branches below. Stating it here
    # keeps their plans equal, so that they share one scan and its shuffles.
    series = prices.weekly_series(bars, span, stocks).filter(col("ticker").isNotNull())

    counts = [F.sum(name).alias(name) for name in ("n_closes", "n_returns")]
    events = _build_history_events(series, config)
    history = _aggregate_segments_by_run(events, ["ticker"], counts, run_dates, config)
    history = history.groupBy("ticker", "run_date").agg(*counts)
    modelled = history.filter(prices.has_enough_history(config))

    origins = _select_factor_sources_by_run(factor_returns, run_dates, config)
    factor_weeks = factor_model.get_complete_factor_weeks(factor_returns, span)
    factor_weeks = factor_weeks.filter(col("origin").isin(*set(origins.values())))
    returns = series.filter(col("ret").isNotNull()).withColumns(
        {
            "oldest": col("previous_trade_date"),
            "newest": greatest("week_end", _trading_resume_date()),
        }
    )
    aligned = factor_model.align_factors(returns, factor_weeks, config)
    keys = ["ticker", "origin"]
    aggregates = factor_model.regression_sums(config.factors)
    stretches = _aggregate_segments_by_run(aligned, keys, aggregates, run_dates, config)
    sums = factor_model.merge_regression_sums(
        stretches, [*keys, "run_date"], config.factors
    )
    origin_of = create_map(*[lit(item) for pair in origins.items() for item in pair])
    sums = sums.filter(col("origin") == origin_of[col("run_date")])
    return factor_model.solve_fits(sums, config).join(modelled, ["ticker", "run_date"])


def _aggregate_segments_by_run(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    run_dates: Sequence[date],
    config: ScreenConfig,
) -> DataFrame:
    """Per key and `run_date`, a few aggregates of the rows whose days are all in its lookback."""
    eve_of_first_run = lit(min(run_dates) - timedelta(days=1))
    expiry = least(date_add("oldest", config.lookback_days), lit(max(run_dates)))
    return (
        rows.withColumn(
            "first_run", month_number(greatest("newest", eve_of_first_run)) + 1
        )
        .withColumn("last_run", month_number(expiry))
        .filter(col("first_run") <= col("last_run"))
        .groupBy(*keys, "first_run", "last_run")
        .agg(*aggregates)
        .withColumn("run", explode(sequence("first_run", "last_run")))
        .withColumn("run_date", month_start(col("run")))
    )


def _trading_resume_date() -> Column:
    """The first day with a close in `traded_week`: from then on, a run sees the row's week."""
    return date_sub("traded_week", length(F.bin("day_mask")) - 1)


def _build_history_events(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Weekly returns and daily closes, with the `oldest` and `newest` day that each needs seen.

    A week's closes are counted together, unless some run's lookback starts or ends among them.
    """
    friday, days = col("traded_week"), col("days")
    is_split = least(F.day(friday), F.day(date_add(friday, config.lookback_days))) < 7
    whole_week = lit([None, 0b1111111])
    each_day = lit([None, *(1 << n for n in range(7))])
    is_return = days.isNull()
    n_closes = bit_count(days.bitwiseAND(col("day_mask")))
    has_closes = col("close_price").isNotNull() & (n_closes > 0)
    day = date_sub(friday, length(F.bin(days)) - 1)
    return (
        series.withColumn(
            "days", explode(when(is_split, each_day).otherwise(whole_week))
        )
        .filter(when(is_return, col("ret").isNotNull()).otherwise(has_closes))
        .select(
            "ticker",
            when(is_return, col("previous_trade_date")).otherwise(day).alias("oldest"),
            when(is_return, _trading_resume_date()).otherwise(day).alias("newest"),
            zeroifnull(n_closes).alias("n_closes"),
            is_return.cast("int").alias("n_returns"),
        )
    )


def _select_factor_sources_by_run(
    factor_returns: DataFrame, run_dates: Sequence[date], config: ScreenConfig
) -> dict[date, str]:
    """The factor source of each run: the fallback where the primary has no row in the lookback."""
    primary = factor_returns.filter(col("origin") == factor_model.PRIMARY_SOURCE)
    counts = [
        count_if(config.on(run_date).in_lookback("week_end")) for run_date in run_dates
    ]
    origins = {}
    for run_date, n_weeks in zip(run_dates, primary.agg(*counts).first()):
        if not n_weeks:
            log.warning(
                "No primary factors for the run of %s: using the fallback", run_date
            )
        origins[run_date] = (
            factor_model.PRIMARY_SOURCE if n_weeks else factor_model.FALLBACK_SOURCE
        )
    return origins


def select_picks_by_run(
    universe: DataFrame, fits: DataFrame, config: ScreenConfig
) -> DataFrame:
    """The universe's stocks that pass the factor screen in each run of `fits_by_run`."""
    picks = fits.filter(factor_model.passes_sharpe(config)).join(universe, "ticker")
    return picks.select(
        "run_date", "isin", "ticker", "n_obs", "expected_sharpe", "expected_return"
    )


def backtest(
    universe: DataFrame, picks: DataFrame, bars: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Per run: the mean return of the picks and of the whole universe over the following month."""
    flagged = picks.select("run_date", "ticker", lit(True).alias("picked"))
    pick_return = when(col("picked"), col("ret"))
    totals = (
        _compute_holding_returns(universe, bars, run_dates)
        .join(flagged, ["run_date", "ticker"], "left")
        .groupBy("run_date")
        .agg(
            count("ret").alias("n_universe"),
            avg("ret").alias("universe_return"),
            count(pick_return).alias("n_picks"),
            avg(pick_return).alias("picks_return"),
            avg((pick_return > 0).cast("int")).alias("hit_rate"),
        )
    )
    one_row = bars.sparkSession.range(1, numPartitions=1)
    runs = one_row.select(explode(lit(list(run_dates))).alias("run_date"))
    return runs.join(totals, "run_date", "left").fillna(0, ["n_universe", "n_picks"])


def _compute_holding_returns(
    stocks: DataFrame, bars: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """The return from each run date to the next of every stock that could be bought on it."""
    day = col("trade_date")
    first_day = min(run_dates) - timedelta(days=MAX_ENTRY_AGE_DAYS)
    last_sale = next_month_start(max(run_dates))
    needed = bars.filter((day >= first_day) & (day < last_sale))
    next_run = date_add(last_day(day), 1)
    closes = prices.get_period_closes(
        stocks, needed, next_run, (last_sale - first_day).days
    )
    entries = closes.withColumnRenamed("period", "run_date")

    in_order = Window.partitionBy("ticker").orderBy("run_date")
    traded_again = lead("run_date").over(in_order) == add_months("run_date", 1)
    change = try_divide(lead("close_price").over(in_order), "close_price") - 1
    tradable = (col("close_price") > 0) & (
        datediff("run_date", day) <= MAX_ENTRY_AGE_DAYS
    )
    held = entries.withColumn("ret", when(traded_again, change).otherwise(0.0))
    return held.filter(tradable).select("run_date", "ticker", "ret")
