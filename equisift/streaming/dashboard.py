"""Live tables built from dashboard edits and newly published snapshot documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    transform,
    unix_micros,
)

from equisift.operators import dashboard, sessions
from equisift.sources import snapshots
from equisift.sources.partitioned import KeyedTable
from equisift.streaming.folds import SessionEditsAggregator
from equisift.streaming.keyed_state import aggregate_by_key
from equisift.streaming.live_table import LiveTable
from equisift.toolkit.scratch import checkpoint

# Quarantined documents are stored in full and can be several megabytes each.
_DOCUMENTS_PER_PARTITION = 100


class LiveSessions(LiveTable):
    """Live table of each dashboard session's hidden symbols and selected sector.

    Edits are deduplicated by `edit_id` and aggregated into per-session state, so a micro-batch
    reads and rewrites only the affected sessions and never reprocesses earlier edits.
    """

    source = "dashboard_edits"
    keys = ("session_id",)
    rows_per_core = 2_000

    def changes(self, stream: DataFrame) -> DataFrame:
        actions_df = sessions.classify_edits(stream.dropDuplicates(["edit_id"]))
        actions_df = actions_df.withColumn("edited_at", unix_micros("edited_at"))
        return aggregate_by_key(
            actions_df, "session_id", SessionEditsAggregator()
        ).select(
            "session_id",
            "n_edits",
            timestamp_micros("last_edit_at").alias("last_edit_at"),
            coalesce("sector", lit(dashboard.ALL_SECTORS)).alias("sector_choice"),
            "n_excluded",
            "excluded",
        )


class LiveSnapshotCards(LiveTable):
    """Live table of each run's dashboard cards, computed from its snapshot documents.

    Each document is parsed once and stored as a one-row summary. A run's cards are recomputed
    from these summaries whenever another document arrives for that run. Unreadable documents are
    written to `<location>/quarantine`.
    """

    source = "snapshot_files"
    keys = ("run_date",)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.summaries = KeyedTable(spark, f"{location}/documents", ["file_id"])
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", ["file_id"], _DOCUMENTS_PER_PARTITION
        )

    def apply(self, batch_df: DataFrame) -> None:
        parsed_df = checkpoint(snapshots.parse_documents(batch_df))
        self.quarantine.upsert(snapshots.get_unreadable_documents(parsed_df))
        affected_df = self.summaries.upsert(_summarise_documents(parsed_df)).select(
            "run_date"
        )

        # Also rewrite the run currently flagged `is_current`, in case a newer run supersedes it.
        if self.table.exists():
            affected_df = affected_df.union(
                self.table.read().filter("is_current").select("run_date")
            )
        run_dates = [row.run_date for row in affected_df.distinct().collect()]
        is_current = col("run_date") == lit(max(run_dates, default=None))
        self.table.upsert(
            self.summaries.read()
            .filter(col("run_date").isin(run_dates))
            .groupBy("run_date")
            .agg(
                count("*").alias("n_files"),
                count_if("unreadable").alias("n_unreadable"),
                F.sum("n_stocks").alias("n_stocks"),
                *dashboard.top_stock_card_columns(F.min("leader")),
                is_current.alias("is_current"),
            )
        )


def _summarise_documents(parsed_df: DataFrame) -> DataFrame:
    def sort_key(stock: Column, index: Column) -> Column:
        upside = stock["valuation_upside_pct"]
        symbol = stock["symbol"]
        return dashboard.top_stock_sort_key(upside, col("file_id"), index + 1, symbol)

    return parsed_df.select(
        "file_id",
        "run_date",
        isnull("document").alias("unreadable"),
        coalesce(array_size("document.stocks"), lit(0)).alias("n_stocks"),
        array_min(transform("document.stocks", sort_key)).alias("leader"),
    )
