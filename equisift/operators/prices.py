"""Derive daily closes, weekly closes, weekly returns and price performance from raw daily bars.

Polling can produce any number of bars per ticker, so bars are always aggregated by ticker and
period first, starting map-side. Per-ticker windows run afterwards, once each ticker's row count
is bounded by the number of periods.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from equisift.config import ScreenConfig
from equisift.functions.closing_bars import thin_batches
from equisift.functions.dates import weekday_bitmask, week_ending
from equisift.functions.numbers import is_finite, percent_above
from equisift.toolkit.skew import (
    repartition_by_keys,
    is_partitioned_by,
    get_shuffle_parallelism,
)

# Three-year performance compares the last weekly row with the 156th from the end.
PERFORMANCE_WEEKS = 156

MAX_BROADCAST_TICKERS = 500_000

# Target weekly rows per task, assuming every ticker trades throughout the lookback.
WEEKS_PER_TASK = 1_000_000


def last_bars(
    bars: DataFrame, *period: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the closing bar for each ticker and period from a batch or streaming DataFrame.

    Bars without a finite close are ignored, so an empty revision never overrides a valid close.
    Selects the latest trade date, breaking ties by latest fetch and then highest close. Row order
    and duplicates do not affect the selection.
    """
    closing_bar = F.max(struct("trade_date", "fetched_at", "close_price"))
    return (
        bars.filter(is_finite("close_price"))
        .groupBy("ticker", *period)
        .agg(
            closing_bar.alias("_bar"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .withColumns(
            {n: col("_bar")[n] for n in ("trade_date", "close_price", "fetched_at")}
        )
        .drop("_bar")
    )


def last_closes(
    closes: DataFrame, *period: Column | str, **aggregates: Column
) -> DataFrame:
    """Like `last_bars`, for rows unique per ticker and day. Compares only dates, avoiding a sort."""
    closing_aggs = {
        name: max_by(name, "trade_date") for name in ("close_price", "fetched_at")
    }
    aggregates |= {"_day": F.max("trade_date"), **closing_aggs}
    return (
        closes.filter(is_finite("close_price"))
        .groupBy("ticker", *period)
        .agg(*[value.alias(name) for name, value in aggregates.items()])
        .withColumnRenamed("_day", "trade_date")
    )


def preaggregate_bars(
    bars: DataFrame, period: Column, day_mask: Column | None = None
) -> DataFrame:
    """Pre-aggregate bars without a shuffle, preserving `last_bars` per ticker and `period` date.

    Each task emits about one bar per ticker and period, regardless of polling frequency. An
    output bar's `day_mask` is the bitwise OR of the masks of the bars it replaces.
    """
    mask_cols = [] if day_mask is None else [day_mask.alias("day_mask")]
    valid_bars = bars.filter(is_finite("close_price")).select(
        "ticker",
        "trade_date",
        "close_price",
        "fetched_at",
        period.alias("period"),
        *mask_cols,
    )
    return valid_bars.mapInArrow(thin_batches, valid_bars.schema.toNullable()).drop(
        "period"
    )


def _aggregate_closes(
    bars: DataFrame, period: Column, n_tasks: int, day_mask: Column | None = None
) -> DataFrame:
    """Apply `last_bars` per `period` date, sorting pre-aggregated bars in at least `n_tasks` tasks."""
    preaggregated = preaggregate_bars(bars, period, day_mask).withColumn(
        "period", period
    )
    if n_tasks > get_shuffle_parallelism(bars.sparkSession):
        # Without this, the aggregation sorts each file split and then each default shuffle partition.
        preaggregated = preaggregated.repartition(n_tasks, "ticker", "period")
    mask_aggs = {} if day_mask is None else {"day_mask": bit_or("day_mask")}
    return last_bars(preaggregated, "period", **mask_aggs)


def daily_closes(bars: DataFrame, config: ScreenConfig | None = None) -> DataFrame:
    """Return daily (ticker, trade_date, close_price, fetched_at), optionally within the lookback."""
    return last_bars(
        bars.filter(config.in_lookback("trade_date")) if config else bars, "trade_date"
    )


def reduce_bars_for_stocks(
    stocks: DataFrame,
    bars: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    n_tasks: int = 0,
) -> DataFrame:
    """Reduce bars to one row per ticker and period, keeping only the tickers in `stocks`.

    A small ticker list is broadcast to filter the raw bars. A large one is shuffle-joined, in at
    least `n_tasks` tasks, to the reduced rows, which have no hot keys.
    """
    tickers = stocks.select("ticker")
    if tickers.count() <= MAX_BROADCAST_TICKERS:
        return reduce_fn(bars.join(broadcast(tickers), "ticker", "semi"))
    if n_tasks:
        # Spark pushes this join below a repartition of the reduced rows, so the ticker list must
        # set the partition count.
        tickers = repartition_by_keys(tickers, n_tasks, "ticker")
    return reduce_fn(bars).join(tickers, "ticker", "semi")


def get_period_closes(
    stocks: DataFrame,
    bars: DataFrame,
    period: Column,
    n_days: int,
    one_per_day: bool = False,
) -> DataFrame:
    """Return the closing bar for each stock and `period` date, from bars spanning `n_days` days.

    The task count scales with stocks and days to keep sorts bounded, unless bucketing by ticker
    already limits task size. Set `one_per_day` only if bars are unique per ticker and day.
    """
    if one_per_day or is_partitioned_by(bars, "ticker"):
        aggregate_fn = last_closes if one_per_day else last_bars
        return reduce_bars_for_stocks(
            stocks, bars, lambda df: aggregate_fn(df, period.alias("period"))
        )
    n_tasks = _estimate_series_tasks(stocks, n_days)
    return reduce_bars_for_stocks(
        stocks, bars, lambda df: _aggregate_closes(df, period, n_tasks)
    )


def with_entry_close(picks: DataFrame, closes: DataFrame) -> DataFrame:
    """Add `entry_date` and `entry_close`, the last close before the run, to each (run_date, ticker).

    This as-of join uses a union and a per-ticker window, which avoids join fan-out.
    """
    bar = expr("struct(trade_date AS entry_date, close_price AS entry_close)")
    events = picks.withColumn("trade_date", col("run_date")).unionByName(
        closes.select("ticker", "trade_date", bar.alias("bar")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("ticker").orderBy("trade_date", isnull("run_date"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("entry", last("bar", ignorenulls=True).over(window))
    return events.filter(isnull("bar")).select(*picks.columns, "entry.*")


def aggregate_traded_weeks(bars: DataFrame, one_per_day: bool = False) -> DataFrame:
    """Aggregate raw bars directly to the closing bar for each ticker and traded `week_end`.

    Bit n of `day_mask` is set if there is a close n days before the Friday. This allows counting
    daily closes without shuffling daily rows.
    """
    week_end = week_ending("trade_date").alias("week_end")
    aggregate_fn = last_closes if one_per_day else last_bars
    return aggregate_fn(bars, week_end, day_mask=bit_or(weekday_bitmask("trade_date")))


def _aggregate_weeks_by_ticker(bars: DataFrame, n_tasks: int) -> DataFrame:
    """Like `aggregate_traded_weeks`, but partitioned by ticker. Sorts only pre-aggregated bars."""
    traded_weeks = _aggregate_closes(
        bars, week_ending("trade_date"), n_tasks, weekday_bitmask("trade_date")
    )
    return repartition_by_keys(
        traded_weeks.withColumnRenamed("period", "week_end"), n_tasks, "ticker"
    )


def forward_fill_weeks(traded_weeks: DataFrame) -> DataFrame:
    """Return every week from each ticker's first traded week to its last, with the weekly return.

    An empty week has a null `close_price`. Returns use forward-filled prices, so its `ret` is zero
    and the full change falls in the next traded week. `ret` is null in the first week and after a
    zero close. Every row includes the ticker's `n_closes`, `n_returns`, `first_week` and
    `last_week`. `traded_week` and `day_mask` refer to the row's week or, if it is empty, to the
    next traded week.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("week_end")
    full_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weeks_elapsed = (
        datediff("week_end", lag("week_end").over(ticker_window)) / 7
    ).cast("int")
    returns_in_step = when(col("previous_close") != 0, col("_weeks")).otherwise(0)
    steps = traded_weeks.withColumns(
        {
            "previous_close": lag("close_price").over(ticker_window),
            "previous_trade_date": lag("trade_date").over(ticker_window),
            "_weeks": coalesce(weeks_elapsed, lit(1)),
            "n_closes": F.sum(bit_count("day_mask")).over(full_window),
            "first_week": F.min("week_end").over(full_window),
            "last_week": F.max("week_end").over(full_window),
        }
    ).withColumn("n_returns", F.sum(returns_in_step).over(full_window))

    close = when(col("_weeks_back") == 0, col("close_price"))
    return (
        steps.withColumn("_weeks_back", explode(sequence(col("_weeks") - 1, lit(0))))
        .withColumns(
            {
                "traded_week": col("week_end"),
                "week_end": date_sub("week_end", 7 * col("_weeks_back")),
                "close_price": close,
                "ret": try_divide(coalesce(close, "previous_close"), "previous_close")
                - 1,
            }
        )
        .drop("_weeks", "_weeks_back", "trade_date", "fetched_at")
    )


def weekly_series(
    bars: DataFrame,
    config: ScreenConfig,
    stocks: DataFrame | None = None,
    one_per_day: bool = False,
) -> DataFrame:
    """Build the `forward_fill_weeks` series over the lookback, for all tickers or only `stocks`.

    The weekly metrics derive from this series. Downstream per-ticker windows and aggregations run
    in the same tasks, so the task count scales with the number of tickers, unless bucketing by
    ticker already limits task size. Set `one_per_day` only if bars are unique per ticker and day.
    """
    bars = bars.filter(config.in_lookback("trade_date"))
    is_partitioned = is_partitioned_by(bars, "ticker")
    ticker_source = bars if stocks is None else stocks
    n_tasks = (
        0
        if is_partitioned
        else _estimate_series_tasks(ticker_source, config.lookback_days)
    )

    def aggregate_weeks(df: DataFrame) -> DataFrame:
        return (
            aggregate_traded_weeks(df, one_per_day)
            if is_partitioned
            else _aggregate_weeks_by_ticker(df, n_tasks)
        )

    traded_weeks = (
        aggregate_weeks(bars)
        if stocks is None
        else reduce_bars_for_stocks(stocks, bars, aggregate_weeks, n_tasks)
    )
    return forward_fill_weeks(traded_weeks)


def _estimate_series_tasks(df: DataFrame, n_days: int) -> int:
    """Estimate the number of tasks needed for `n_days` days of prices for the tickers in `df`."""
    (n_tickers,) = df.agg(approx_count_distinct("ticker")).first()
    return math.ceil(n_tickers * n_days / 7 / WEEKS_PER_TASK)


def has_enough_closes(config: ScreenConfig) -> Column:
    """Return whether a ticker has enough daily closes for a weekly series."""
    return col("n_closes") >= config.min_daily_closes


def has_enough_history(config: ScreenConfig) -> Column:
    """Return whether a ticker has enough daily closes and weekly returns to be modelled."""
    return has_enough_closes(config) & (col("n_returns") >= config.min_weekly_returns)


def weekly_closes(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return (ticker, week_end, close_price) for tickers with enough closes; null in empty weeks."""
    return series.filter(has_enough_closes(config)).select(
        "ticker", "week_end", "close_price"
    )


def weekly_returns(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Return (ticker, week_end, ret, was_empty) for tickers with enough history."""
    valid_returns = series.filter(has_enough_history(config) & col("ret").isNotNull())
    return valid_returns.select(
        "ticker", "week_end", "ret", isnull("close_price").alias("was_empty")
    )


def compute_adjacent_week_returns(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Compute returns between consecutive traded weeks only, so gaps add no zero returns."""
    follows_traded_week = datediff("week_end", week_ending("previous_trade_date")) == 7
    returns = series.filter(has_enough_closes(config) & follows_traded_week)
    returns = returns.filter(col("close_price").isNotNull() & col("ret").isNotNull())
    recounted = returns.withColumn(
        "n_returns", count("*").over(Window.partitionBy("ticker"))
    )
    return recounted.filter(has_enough_history(config)).select(
        "ticker", "week_end", "ret"
    )


def count_price_history(series: DataFrame) -> DataFrame:
    """Return (ticker, n_closes, n_returns) for every ticker with a close."""
    first_rows = series.filter(col("traded_week") == col("first_week"))
    return first_rows.select("ticker", "n_closes", "n_returns")


def performance_aggregates(config: ScreenConfig) -> list[Column]:
    """Return aggregate expressions for a ticker's three-year percentage price change.

    A shorter series is measured from its first week. If the anchor week is empty or its close
    is not positive, the result is null; there is no fallback to an adjacent week.
    """
    anchor_week = greatest(
        "first_week", date_sub("last_week", 7 * (PERFORMANCE_WEEKS - 1))
    )

    def close_for_week(week: Column) -> Column:
        is_target_week = has_enough_closes(config) & (col("week_end") == week)
        return F.max(when(is_target_week, col("close_price")))

    anchor_close = close_for_week(anchor_week)
    latest_close = close_for_week(col("last_week"))
    return [
        F.max(anchor_week).alias("anchor_week"),
        anchor_close.alias("anchor_close"),
        F.max("last_week").alias("latest_week"),
        latest_close.alias("latest_close"),
        percent_above(latest_close, anchor_close).alias("price_perf_3yr"),
    ]


def compute_price_performance(series: DataFrame, config: ScreenConfig) -> DataFrame:
    """Compute `performance_aggregates` for every ticker with enough closes."""
    by_ticker = series.filter(has_enough_closes(config)).groupBy("ticker")
    return by_ticker.agg(*performance_aggregates(config))


def diff_weekly_closes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two tables of weekly closes."""
    keys = ["ticker", "week_end"]
    before = old.selectExpr(*keys, "close_price as old_close", "true as in_old")
    after = new.selectExpr(*keys, "close_price as new_close", "true as in_new")
    change_type = (
        when(isnull("in_old"), "inserted")
        .when(isnull("in_new"), "deleted")
        .when(~equal_null("old_close", "new_close"), "updated")
    )
    return (
        before.join(after, keys, "full")
        .select(*keys, change_type.alias("outcome"), "old_close", "new_close")
        .filter(col("outcome").isNotNull())
    )
