"""Jobs that ingest downloaded prices into the daily and weekly tables."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, trunc, when

from equisift.config import ScreenConfig
from equisift.errors import SettingsError
from equisift.operators import adjustments, downloads, prices
from equisift.sources.inputs import Inputs
from equisift.sources.partitioned import BucketSpec, KeyedTable, PartitionedTable
from equisift.sources.schemas import TRADE_MONTH
from equisift.sources.tables import Table
from equisift.sources.wide_frames import read_frame_files
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)

# A single task fits the model for all tickers in a bucket. MAX_BUCKETS is Spark's default limit.
BARS_PER_BUCKET = 10_000_000
MAX_BUCKETS = 100_000

_DAY_KEYS = ["ticker", "trade_date"]


def ingest_downloads(inputs: Inputs, output: str) -> DataFrame:
    """Store the provider's responses as `<output>/downloaded_closes` and return those closes.

    Batches that failed completely are listed in `<output>/failed_batches` and skipped.
    """
    responses = inputs.read("price_batches")
    failed_batches = downloads.summarize_batch_outcomes(responses).filter(
        col("outcome") == "failed"
    )
    failures_table = Table(inputs.spark, f"{output}/failed_batches")
    if n_failed := failures_table.replace(failed_batches).count():
        log.warning(
            "%d download batches failed completely: see %s",
            n_failed,
            failures_table.location,
        )
    closes = downloads.extract_downloaded_closes(responses)
    return Table(inputs.spark, f"{output}/downloaded_closes").replace(closes)


def ingest_frames(
    spark: SparkSession, folder: str, output: str, flat_tickers: DataFrame | None = None
) -> DataFrame:
    """Merge the closes of `read_frame_files` into `<output>/frame_closes`, and return that table.

    It has one row per response, ticker and day, so ingesting the same frames again adds none.
    """
    table = KeyedTable(spark, f"{output}/frame_closes", ["response_id", *_DAY_KEYS])
    table.upsert(read_frame_files(spark, folder, flat_tickers))
    return table.read()


class PriceHistory:
    """`<output>/price_history`: one close per ticker and day, by month and by bucket of tickers.

    A merge reads and rewrites only the months that the new bars fall in. A screen reads only the
    months of its lookback, and fits each bucket where it reads it, without shuffling a price.
    A history that needs only one bucket gets none, so that many tasks can still share it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = PartitionedTable(spark, f"{output}/price_history", TRADE_MONTH)

    def read(self) -> DataFrame:
        """Return the stored closes with their month column, usable anywhere daily bars are."""
        return self.table.read()

    def create_if_missing(self, bars: DataFrame, min_buckets: int = 1) -> None:
        """Create the table from raw bars unless it exists, sizing the bucket count by row count."""
        if self.table.exists():
            return
        n_buckets = min(math.ceil(bars.count() / BARS_PER_BUCKET), MAX_BUCKETS)
        if bucket_spec := _make_ticker_buckets(max(n_buckets, min_buckets)):
            preaggregated = _with_month(
                prices.preaggregate_bars(bars, col("trade_date"))
            )
            self.table.replace_reduced(
                preaggregated,
                bucket_spec,
                lambda df, *file_cols: prices.last_bars(df, "trade_date", *file_cols),
            )
        else:
            self.table.replace(_daily_closes_with_month(bars))

    def rebucket(self, n_buckets: int) -> None:
        """Rewrite the table with `n_buckets` buckets, unless it already has that many."""
        if (bucket_spec := _make_ticker_buckets(n_buckets)) != self.table.buckets():
            self.table.replace(self.read(), bucket_spec)

    def merge(self, bars: DataFrame) -> DataFrame:
        """Upsert bars and return the full history with each row's merge `outcome`.

        Stored closes are deduplicated together with the new bars, so merging the same or older
        bars is a no-op. Outcomes are evaluated lazily.
        """
        metrics = ObservedMetrics()
        new_closes = checkpoint(
            metrics.watch(
                _daily_closes_with_month(bars), months=collect_set(TRADE_MONTH)
            )
        )
        months = sorted(metrics["months"])
        existing_closes = self.table.read(months)
        self.table.replace_partitions(
            _daily_closes_with_month(existing_closes.unionByName(new_closes))
        )
        log.info(
            "Merged new prices into %s", ", ".join(f"{month:%Y-%m}" for month in months)
        )

        history = self.read()
        is_affected = col(TRADE_MONTH).isin(months)
        old_closes = existing_closes.select(
            *_DAY_KEYS, col("close_price").alias("old_close")
        )
        outcome = (
            when(isnull("old_close"), "inserted")
            .when(col("old_close") != col("close_price"), "updated")
            .otherwise("unchanged")
        )
        merged = (
            history.filter(is_affected)
            .join(old_closes, _DAY_KEYS, "left")
            .withColumn("outcome", outcome)
        )
        unaffected = history.filter(~is_affected).withColumn(
            "outcome", lit("unchanged")
        )
        return unaffected.unionByName(merged.drop("old_close")).drop(TRADE_MONTH)


def _daily_closes_with_month(bars: DataFrame) -> DataFrame:
    return _with_month(prices.daily_closes(bars))


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn(TRADE_MONTH, trunc("trade_date", "month"))


def _make_ticker_buckets(n_buckets: int) -> BucketSpec | None:
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise SettingsError(f"a price history takes 1 to {MAX_BUCKETS} buckets")
    return BucketSpec(n_buckets, _DAY_KEYS) if n_buckets > 1 else None


def write_adjusted_closes(
    inputs: Inputs, config: ScreenConfig, output: str
) -> DataFrame:
    """Write split- and dividend-adjusted closes to `<output>/adjusted_closes`."""
    closes = prices.daily_closes(inputs.read("daily_prices"), config).drop("fetched_at")
    actions = adjustments.get_effective_actions(
        inputs.read("corporate_actions"), config
    )
    adjusted = adjustments.adjust_closes(closes, actions)
    return Table(inputs.spark, f"{output}/adjusted_closes").replace(adjusted)


def refresh_weekly_closes(
    bars: DataFrame, config: ScreenConfig, output: str
) -> DataFrame:
    """Bring `<output>/weekly_closes` to this run's lookback, and return the changes made.

    The weeks are worked out from all bars, since a revision of any age can change one, but only
    the years with a change are rewritten. The first refresh inserts the whole table.
    """
    table = PartitionedTable(bars.sparkSession, f"{output}/weekly_closes", "year")
    recomputed = prices.weekly_closes(prices.weekly_series(bars, config), config)
    merge_keys = ["ticker", "week_end"]
    year = F.year("week_end").alias("year")
    if not table.exists():
        table.replace(recomputed.select("*", year))
        return prices.diff_weekly_closes(recomputed.limit(0), table.read())

    changes = checkpoint(prices.diff_weekly_closes(table.read(), recomputed))
    close = col("new_close").alias("close_price")
    is_expired = col("outcome") == "deleted"
    table.merge(
        changes.select(*merge_keys, close, year, is_expired.alias("expired")),
        merge_keys,
        "expired",
    )
    return changes
