"""Jobs that write the dashboard's report tables and maintain its exclusion list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from equisift.operators import dashboard, sessions
from equisift.sources import snapshots
from equisift.sources.inputs import Inputs
from equisift.sources.partitioned import KeyedTable
from equisift.sources.schemas import INPUT_SCHEMAS, create_empty_df
from equisift.sources.tables import replace_tables_atomically
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)


def load_current_records(documents: DataFrame) -> DataFrame:
    """Parse the latest run's stock records and checkpoint them for reuse across views."""
    parsed = snapshots.parse_documents(snapshots.filter_latest_run(documents))
    return checkpoint(snapshots.explode_stock_records(parsed))


def load_current_records_from_lines(lines: DataFrame) -> DataFrame:
    """Load the same records as `load_current_records`, but from flattened snapshots."""
    return checkpoint(snapshots.filter_latest_run(lines).filter(col("pos") > 0))


def write_dashboard(
    documents: DataFrame,
    exclusions: DataFrame,
    output: str,
    sector: str = dashboard.ALL_SECTORS,
) -> dict[str, DataFrame]:
    """Run `write_views` on the latest snapshot in `documents`."""
    return write_views(load_current_records(documents), exclusions, output, sector)


def write_views(
    records: DataFrame,
    exclusions: DataFrame,
    output: str,
    sector: str = dashboard.ALL_SECTORS,
) -> dict[str, DataFrame]:
    """Write each view of a snapshot's records to `<output>/<view>` and return them by name.

    All views are replaced atomically. A missing or empty snapshot logs a warning and produces
    empty views instead of failing.
    """
    if records.isEmpty():
        log.warning("No screened stocks: the snapshot is missing, unreadable or empty")
    visible = checkpoint(dashboard.apply_exclusions(records, exclusions))
    sector_records = dashboard.filter_sector(visible, sector)
    table, sectors = run_concurrently(
        records.sparkSession,
        lambda: dashboard.build_report_table(sector_records),
        lambda: dashboard.build_sector_choices(visible),
    )
    return replace_tables_atomically(
        output,
        table=table,
        formatted_table=dashboard.format_table(table),
        cards=dashboard.build_summary_cards(records, exclusions),
        sectors=sectors,
        scatter=dashboard.build_scatter_points(sector_records),
        top_undervalued=dashboard.get_most_undervalued(visible, sector),
    )


class ExclusionList:
    """The distinct symbols hidden from the shared report, stored at `<output>/exclusions`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = KeyedTable(spark, f"{output}/exclusions", keys=["symbol"])

    def create_if_missing(self, symbols: DataFrame) -> None:
        """Initialise the list with `symbols` if it does not exist."""
        if not self.table.exists():
            self.table.replace(symbols.select("symbol").dropna().distinct())

    def merge(self, edits: DataFrame) -> DataFrame:
        """Add every symbol left hidden by a session. A restore only undoes that session's edits.

        Returns the merged list, with `was_stored` and the `n_sessions` that hide each symbol.
        """
        hidden = sessions.get_hidden_symbols(sessions.classify_edits(edits))
        session_counts = checkpoint(
            hidden.groupBy("symbol").agg(count("*").alias("n_sessions"))
        )
        inserted = self.table.upsert(
            session_counts.select("symbol").join(self.table.read(), "symbol", "anti")
        )
        return (
            self.table.read()
            .join(inserted.withColumn("was_stored", lit(False)), "symbol", "left")
            .join(session_counts, "symbol", "left")
            .fillna({"was_stored": True, "n_sessions": 0})
        )

    def restore_all(self) -> None:
        """Clear the list so that the report shows every stock again."""
        self.table.replace(
            create_empty_df(self.table.spark, INPUT_SCHEMAS["exclusions"])
        )


def load_current_exclusions(inputs: Inputs, output: str) -> DataFrame:
    """Read the stored exclusion list, or the `exclusions` input if no list exists yet."""
    table = ExclusionList(inputs.spark, output).table
    return table.read() if table.exists() else inputs.read_or_empty("exclusions")
