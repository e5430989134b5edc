"""Plan batch price downloads, select the best attempt per batch and extract the close prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from equisift.config import ScreenConfig
from equisift.functions.dates import utc_hour
from equisift.functions.numbers import is_finite
from equisift.operators.prices import daily_closes
from equisift.operators.universe import UNIVERSE_ORDER_COLUMN
from equisift.toolkit.ranking import add_global_row_number, top_n_per_group

# Tickers per request, and the minimum percentage of them that an accepted response must cover.
BATCH_SIZE = 60
MIN_COVERAGE_PCT = 90


def meets_min_coverage(n_present: Column, n_requested: Column) -> Column:
    """Check the coverage threshold, using integer arithmetic so that exactly 54 of 60 passes."""
    return n_present.cast("long") * 100 >= n_requested.cast("long") * MIN_COVERAGE_PCT


def plan_requests(
    universe: DataFrame,
    bars: DataFrame,
    config: ScreenConfig,
    max_age_days: int = 7,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign stocks whose stored closes are missing or stale to provider request batches.

    A request covers a single date range, so stocks are batched in order of their last close date.
    `fetch_from` is the earliest missing date across the stocks in the batch.
    """
    last_trade_dates = (
        bars.filter(config.in_lookback("trade_date") & is_finite("close_price"))
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last_trade_date"))
    )
    is_missing = isnull("last_trade_date")
    is_stale = datediff(lit(config.run_date), "last_trade_date") > max_age_days
    to_fetch = universe.join(last_trade_dates, "ticker", "left").filter(
        is_missing | is_stale
    )
    sort_columns = ["last_trade_date", UNIVERSE_ORDER_COLUMN]
    numbered = add_global_row_number(
        to_fetch.select("ticker", *sort_columns), sort_columns, "pos"
    )

    batch_no = ceil(col("pos") / batch_size)
    first_missing_date = coalesce(date_add("last_trade_date", 1), lit(config.first_day))
    return numbered.select(
        batch_no.alias("batch_no"),
        "ticker",
        when(is_missing, "missing").otherwise("stale").alias("reason"),
        "last_trade_date",
        F.min(first_missing_date)
        .over(Window.partitionBy(batch_no))
        .alias("fetch_from"),
    )


def _score_responses(responses: DataFrame) -> DataFrame:
    """Add coverage metrics and `merit`, a sort key that is highest for the preferred response.

    Prefer the first attempt with sufficient coverage, falling back to the last error-free attempt.
    """
    has_error = col("error_text").isNotNull()
    n_tickers = array_size(array_compact(array_distinct("frame.ticker")))
    with_coverage = responses.withColumns(
        {
            "has_error": has_error,
            "n_requested": array_size("requested"),
            "n_returned": coalesce(when(~has_error, n_tickers), lit(0)).cast("long"),
        }
    ).withColumn(
        "sufficient", meets_min_coverage(col("n_returned"), col("n_requested"))
    )
    attempt_priority = when(col("sufficient"), -col("attempt")).otherwise(
        col("attempt")
    )
    sort_key = struct("sufficient", attempt_priority.alias("turn"), "response_id")
    return with_coverage.withColumn("merit", when(~has_error, sort_key))


def summarize_batch_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize each batch's attempts, selected attempt and outcome (`accepted`, `partial` or `failed`)."""
    best_response = max_by(struct("attempt", "n_returned", "sufficient"), "merit")
    n_returned = coalesce(best_response["n_returned"], lit(0))
    outcome = (
        when(n_returned == 0, "failed")
        .when(best_response["sufficient"], "accepted")
        .otherwise("partial")
    )
    return (
        _score_responses(responses)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_attempts"),
            count_if("has_error").alias("n_errors"),
            best_response["attempt"].alias("used_attempt"),
            n_returned.alias("n_returned"),
            outcome.alias("outcome"),
        )
    )


def extract_downloaded_closes(responses: DataFrame) -> DataFrame:
    """Unpivot the wide frame of each batch's best response to one close per requested ticker and day.

    A ticker's closes come from its first column whose heading starts with "close"
    (case-insensitive), which excludes `Adj Close`. All other columns are pruned before any shuffle.
    """

    def is_requested_close(column: Column) -> Column:
        is_close = column["heading"].rlike(r"(?i)\Aclose")
        return is_close & array_contains("requested", column["ticker"])

    def is_first_for_ticker(column: Column, index: Column) -> Column:
        return array_position("closes.ticker", column["ticker"]) == index + 1

    candidates = (
        _score_responses(responses)
        .filter(col("error_text").isNull())
        .withColumn("closes", F.filter("frame", is_requested_close))
    )
    best_responses = top_n_per_group(candidates, ["batch_id"], [desc("merit")], 1)
    close_series = best_responses.select(
        "fetched_at", "trade_dates", inline(F.filter("closes", is_first_for_ticker))
    )
    exploded_closes = inline(arrays_zip("trade_dates", "cells")).alias(
        "trade_date", "close_price"
    )
    bars = close_series.select("ticker", "fetched_at", exploded_closes)
    return daily_closes(bars.filter(col("trade_date").isNotNull()))


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count errors, retries and low-coverage responses per UTC hour, for batch or streaming input."""
    return (
        _score_responses(responses)
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("n_responses"),
            count_if(col("attempt") > 1).alias("n_retries"),
            count_if("has_error").alias("n_errors"),
            count_if(~col("has_error") & ~col("sufficient")).alias("n_short"),
            F.sum("n_requested").alias("n_requested"),
            F.sum("n_returned").alias("n_returned"),
        )
    )
