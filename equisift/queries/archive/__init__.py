"""Queries on the archive of all published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from equisift.operators.snapshot_history import (
    diff_holdings,
    pick_returns,
    get_published_run_dates,
)
from equisift.plans.archive import (
    extract_archive_holdings,
    flatten_archive,
    update_spells,
)
from equisift.plans.export import SnapshotExport
from equisift.plans.research import explain_published_returns, track_published_picks
from equisift.plans.screen import Screen
from equisift.queries import query
from equisift.sources.exports import read_lines, read_single_file
from equisift.sources.snapshots import parse_documents, explode_stock_records


def _read_documents(run: Screen) -> DataFrame:
    return run.inputs.read("snapshot_files")


@query
def snapshot_read(run: Screen) -> DataFrame:
    """Flatten all parseable snapshot documents into a persisted table of typed stock records."""
    return flatten_archive(_read_documents(run), run.scratch("archive"))


@query
def snapshot_changes(run: Screen) -> DataFrame:
    """Return the stocks added to, retained in or removed from the published list in each run."""
    documents = _read_documents(run)
    return diff_holdings(
        extract_archive_holdings(documents), get_published_run_dates(documents)
    )


@query
def snapshot_spells(run: Screen) -> DataFrame:
    """Return each stock's continuous holding periods after merging in the latest run."""
    documents = _read_documents(run)
    output_dir = run.scratch("archive")
    prior_run_dates = get_published_run_dates(documents)[:-1]
    update_spells(documents.filter(col("run_date").isin(prior_run_dates)), output_dir)
    return update_spells(documents, output_dir).drop("last_run")


@query
def snapshot_pick_returns(run: Screen) -> DataFrame:
    """Compute each published pick's 13-week return and when it reached its fair price."""
    documents = _read_documents(run)
    bars = run.inputs.read("daily_prices")
    records = explode_stock_records(parse_documents(documents))
    return pick_returns(records, get_published_run_dates(documents), bars, run.config)


@query
def published_track_record(run: Screen) -> DataFrame:
    """Compute the daily value and drawdown of a portfolio rebalanced at every snapshot."""
    return track_published_picks(run, _read_documents(run))


@query
def pick_return_attribution(run: Screen) -> DataFrame:
    """Decompose each published pick's return until the next run into factor and residual terms."""
    return explain_published_returns(run, _read_documents(run))


@query
def snapshot_export(run: Screen) -> DataFrame:
    """Export the archive as JSON Lines and its latest run as one JSON file, then read both back."""
    spark = run.inputs.spark
    export = SnapshotExport(run.scratch("export"))
    latest_run_date = lit(export.write(_read_documents(run))).cast("date")
    file_columns = {"form": lit("file"), "run_date": latest_run_date, "file_id": lit(0)}
    lines = read_lines(spark, export.lines).select(lit("lines").alias("form"), "*")
    return lines.unionByName(
        read_single_file(spark, export.file).withColumns(file_columns)
    )
