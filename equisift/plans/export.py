"""Export snapshots for downstream consumers."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from equisift.errors import SettingsError
from equisift.sources import exports, snapshots
from equisift.sources.tables import Table
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)

EXPORT_FORMATS = ("file", "lines")


@dataclass(frozen=True)
class SnapshotExport:
    """Exports the latest run as a single JSON `file` and all runs as JSON `lines` to a folder."""

    folder: str
    forms: Collection[str] = EXPORT_FORMATS

    def __post_init__(self) -> None:
        if not self.forms or not set(self.forms) <= set(EXPORT_FORMATS):
            raise SettingsError(
                f"a snapshot can be exported as {' or '.join(EXPORT_FORMATS)}"
            )

    @property
    def file(self) -> str:
        """The fixed path of the JSON file that dashboards read."""
        return f"{self.folder}/data/screened_stocks.json"

    @property
    def lines(self) -> str:
        """The path of the JSON Lines export."""
        return f"{self.folder}/snapshot_lines"

    def write(self, documents: DataFrame) -> date | None:
        """Export the documents, overwriting each configured format, and return the latest run date.

        The export never falls back to an older run if the latest one is unreadable. Unreadable
        documents are logged and quarantined in `<folder>/export_quarantine`.
        """
        metrics = ObservedMetrics()
        parsed = snapshots.parse_documents(documents)
        unreadable_count = count_if(isnull("document"))
        parsed = checkpoint(
            metrics.watch(parsed, latest=F.max("run_date"), unreadable=unreadable_count)
        )
        quarantine = Table(documents.sparkSession, f"{self.folder}/export_quarantine")
        quarantine.replace(snapshots.get_unreadable_documents(parsed))
        if n_unreadable := metrics["unreadable"]:
            log.warning(
                "%d documents are unreadable: see %s", n_unreadable, quarantine.location
            )

        records = snapshots.explode_stock_records(parsed, mark_empty_lists=True)
        if "lines" in self.forms:
            exports.write_lines(records, self.lines)
        if "file" in self.forms:
            is_latest = col("run_date").eqNullSafe(lit(metrics["latest"]))
            exports.write_single_file(records.filter(is_latest), self.file)
        return metrics["latest"]
