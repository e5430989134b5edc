"""The end-to-end pipeline run on the first of each month, from ingestion to the dashboard."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from equisift.config import ScreenConfig
from equisift.operators.snapshot_history import with_listed_since
from equisift.operators.valuation import ValuationModel, sector_median_pe
from equisift.plans.archive import SnapshotArchive, write_list_history
from equisift.plans.dashboard import load_current_exclusions, write_dashboard
from equisift.plans.export import SnapshotExport
from equisift.plans.prices import PriceHistory, ingest_downloads
from equisift.plans.screen import Screen, run_monthly_screen
from equisift.plans.sharing import IncrementalScreen
from equisift.sources.inputs import Inputs
from equisift.sources.snapshots import read_snapshot
from equisift.toolkit.concurrency import run_concurrently


def run_cycle(
    inputs: Inputs,
    config: ScreenConfig,
    output: str,
    model: ValuationModel = sector_median_pe,
    run_time: datetime | None = None,
    export: SnapshotExport | None = None,
    base: Screen | None = None,
) -> DataFrame:
    """Merge the downloads, screen, publish, archive, and write the history and the dashboard.

    The snapshot is timestamped with `run_time`, which defaults to now. Every step overwrites its
    own output for the run date, so an interrupted cycle can simply be rerun. If the run fails the
    quality gate, the cycle stops with only the prices merged. `export` writes the full archive.
    Cycles with the same `base` reuse its results where their inputs allow; see `IncrementalScreen`.

    Returns each run's changes to the list, with each symbol's `listed_since` date. Symbols in the
    current run also have their `row_rank` and `upside_text` from the dashboard table.
    """
    spark = inputs.spark
    snapshot_path = f"{output}/snapshot"
    prices = PriceHistory(spark, output)
    archive = SnapshotArchive(spark, output)
    downloads, *_ = run_concurrently(
        spark,
        lambda: ingest_downloads(inputs, output),
        lambda: prices.create_if_missing(inputs.read_or_empty("daily_prices")),
        lambda: archive.create_if_missing(inputs.read_or_empty("snapshot_files")),
    )
    prices.merge(downloads)
    closes = prices.read()
    screen = Screen(
        inputs.with_sources(daily_prices=closes), config, model, one_bar_per_day=True
    )
    if base:
        screen = IncrementalScreen.of(screen, base)
    run_monthly_screen(screen, snapshot_path, run_time or datetime.now(UTC))
    archive.add_published(snapshot_path)
    if export:
        export.write(archive.read())

    published = read_snapshot(spark, snapshot_path)
    exclusions = load_current_exclusions(inputs, output)
    history, views = run_concurrently(
        spark,
        lambda: write_list_history(
            archive.read(), closes, config, output, one_per_day=True
        ),
        lambda: write_dashboard(published, exclusions, f"{output}/dashboard"),
    )
    dashboard_rows = views["formatted_table"].select(
        lit(config.run_date).alias("run_date"),
        col("clean_ticker").alias("symbol"),
        "row_rank",
        col("valuation_upside_pct").alias("upside_text"),
    )
    changes = with_listed_since(history["changes"], history["spells"])
    return changes.join(dashboard_rows, ["run_date", "symbol"], "left")
