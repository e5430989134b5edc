"""Jobs that maintain and process the archive of published snapshots."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    shiftleft,
    unix_date,
    xxhash64,
)

from equisift.config import ScreenConfig
from equisift.operators import snapshot_history
from equisift.sources import snapshots
from equisift.sources.partitioned import KeyedTable, PartitionedTable
from equisift.sources.tables import Table, replace_tables
from equisift.sources.versions import iter_committed_versions, get_current_version
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)


class SnapshotArchive:
    """`<output>/snapshot_archive`: every run's documents, in the layout of `snapshot_files`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = PartitionedTable(spark, f"{output}/snapshot_archive", "run_date")

    def read(self) -> DataFrame:
        """Read all archived documents."""
        return self.table.read()

    def create_if_missing(self, documents: DataFrame) -> None:
        """Initialise the archive with documents from earlier runs if it does not exist."""
        if not self.table.exists():
            self.table.replace_partitions(documents)

    def add_published(self, location: str) -> None:
        """Archive new snapshots from `location`. A run's latest version replaces its partition."""
        spark = self.table.spark
        archived_paths = self.table.notes().get("published", [])
        latest_by_run = {}
        for version in iter_committed_versions(spark, location):
            latest_by_run.setdefault(version.notes["run_date"], version)
        if new_versions := [
            version
            for version in latest_by_run.values()
            if version.path not in archived_paths
        ]:
            documents = reduce(
                DataFrame.union,
                [snapshots.read_snapshot_version(spark, v) for v in new_versions],
            )
            # IDs restart at 1 in each snapshot, so put the run date in the high bits for uniqueness.
            file_id = shiftleft(unix_date("run_date").cast("long"), 32) + col("file_id")
            paths = [version.path for version in latest_by_run.values()]
            self.table.replace_partitions(
                documents.withColumn("file_id", file_id), published=paths
            )


def flatten_archive(documents: DataFrame, output: str) -> DataFrame:
    """Write all stock records to `<output>/snapshot_records` and return them.

    Unreadable documents are written intact to `<output>/snapshot_quarantine` with their `file_id`.
    """
    spark = documents.sparkSession
    parsed = checkpoint(snapshots.parse_documents(documents))
    quarantine = Table(spark, f"{output}/snapshot_quarantine")
    if n_unreadable := quarantine.replace(
        snapshots.get_unreadable_documents(parsed)
    ).count():
        log.warning(
            "%d documents are unreadable: see %s", n_unreadable, quarantine.location
        )
    return Table(spark, f"{output}/snapshot_records").replace(
        snapshots.explode_stock_records(parsed)
    )


def extract_archive_holdings(documents: DataFrame) -> DataFrame:
    """Parse the documents and return the symbols held in each run."""
    records = snapshots.explode_stock_records(snapshots.parse_documents(documents))
    return snapshot_history.get_run_holdings(records)


def update_spells(documents: DataFrame, output: str) -> DataFrame:
    """Incrementally update `<output>/spells` to the latest run in `documents` and return it.

    The table metadata stores a fingerprint (document count and hash) of each processed run. Only
    newer runs are parsed, and they are upserted in order. If an earlier run arrives late or its
    documents change, the table is fully rebuilt.
    """
    spells = KeyedTable(
        documents.sparkSession, f"{output}/spells", keys=["symbol", "valid_from"]
    )
    fingerprint = concat_ws(
        " ", "run_date", count("*"), bit_xor(xxhash64("file_id", "body"))
    )
    run_rows = sorted(documents.groupBy("run_date").agg(fingerprint).collect())
    runs = [run_date for run_date, _ in run_rows]
    fingerprints = [value for _, value in run_rows]

    current_version = get_current_version(spells.spark, spells.location)
    stored_fingerprints = current_version and current_version.notes.get("runs")
    if (
        not stored_fingerprints
        or stored_fingerprints != fingerprints[: len(stored_fingerprints)]
    ):
        rebuilt = snapshot_history.build_listing_spells(
            extract_archive_holdings(documents), runs
        )
        return spells.replace(rebuilt, runs=fingerprints)

    for n_runs, run_date in enumerate(
        runs[len(stored_fingerprints) :], len(stored_fingerprints) + 1
    ):
        holdings = extract_archive_holdings(
            documents.filter(col("run_date") == run_date)
        )
        changes = snapshot_history.compute_spell_changes(
            spells.read(), holdings, run_date
        )
        spells.upsert(changes, runs=fingerprints[:n_runs])
        log.info("Merged the run of %s into the spells", run_date)
    return spells.read()


def write_list_history(
    documents: DataFrame,
    bars: DataFrame,
    config: ScreenConfig,
    output: str,
    one_per_day: bool = False,
) -> dict[str, DataFrame]:
    """Write the `changes`, `spells` and `pick_returns` tables under `output` and return them.

    Set `one_per_day` only if `bars` is unique by ticker and date.
    """

    def write_changes_and_returns() -> dict[str, DataFrame]:
        runs = snapshot_history.get_published_run_dates(documents)
        records = checkpoint(
            snapshots.explode_stock_records(snapshots.parse_documents(documents))
        )
        return replace_tables(
            output,
            changes=snapshot_history.diff_holdings(
                snapshot_history.get_run_holdings(records), runs
            ),
            pick_returns=snapshot_history.pick_returns(
                records, runs, bars, config, one_per_day=one_per_day
            ),
        )

    tables, spells = run_concurrently(
        documents.sparkSession,
        write_changes_and_returns,
        lambda: update_spells(documents, output),
    )
    return {**tables, "spells": spells}
