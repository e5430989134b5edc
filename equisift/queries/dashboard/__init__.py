"""Queries for the dashboard's shared report and per-session views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equisift.operators import dashboard, sessions
from equisift.plans.dashboard import (
    ExclusionList,
    load_current_records,
    write_dashboard,
)
from equisift.plans.screen import Screen
from equisift.queries import query


def _read_records(run: Screen) -> DataFrame:
    return load_current_records(run.inputs.read_or_empty("snapshot_files"))


def _read_exclusions(run: Screen) -> DataFrame:
    return run.inputs.read_or_empty("exclusions")


def _get_visible_records(run: Screen) -> DataFrame:
    return dashboard.apply_exclusions(_read_records(run), _read_exclusions(run))


def _read_edit_actions(run: Screen) -> DataFrame:
    return sessions.classify_edits(run.inputs.read("dashboard_edits"))


@query
def dashboard_report(run: Screen, sector: str = dashboard.ALL_SECTORS) -> DataFrame:
    """Write the latest snapshot's ranked table, KPI cards, sectors and charts; return the table."""
    documents = run.inputs.read_or_empty("snapshot_files")
    output_dir = run.scratch("dashboard")
    return write_dashboard(documents, _read_exclusions(run), output_dir, sector)[
        "table"
    ]


@query
def dashboard_kpis(run: Screen) -> DataFrame:
    """Return the KPI cards: stock count, highest upside with its symbol, and last update time."""
    return dashboard.build_summary_cards(_read_records(run), _read_exclusions(run))


@query
def dashboard_sectors(run: Screen) -> DataFrame:
    """Return the sector filter options in display order, with the stock count for each."""
    return dashboard.build_sector_choices(_get_visible_records(run))


@query
def dashboard_table_formatted(run: Screen) -> DataFrame:
    """Return the ranked table with numeric columns formatted for display."""
    return dashboard.format_table(
        dashboard.build_report_table(_get_visible_records(run))
    )


@query
def risk_return_points(run: Screen, sector: str = "Industrials") -> DataFrame:
    """Return the scatter plot points of Sharpe ratio versus upside for the selected sector."""
    return dashboard.build_scatter_points(
        dashboard.filter_sector(_get_visible_records(run), sector)
    )


@query
def top_undervalued(run: Screen) -> DataFrame:
    """Return the 15 most undervalued stocks for each sector filter option."""
    return dashboard.get_most_undervalued(_get_visible_records(run))


@query
def exclusions_merge(run: Screen) -> DataFrame:
    """Merge the sessions' deletions into the persisted exclusion list and return the result."""
    exclusions = ExclusionList(run.inputs.spark, run.scratch("dashboard"))
    exclusions.create_if_missing(_read_exclusions(run))
    return exclusions.merge(run.inputs.read("dashboard_edits"))


@query
def session_exclusions(run: Screen) -> DataFrame:
    """Return the symbols hidden in each session's final state, and when they were hidden."""
    return sessions.get_hidden_symbols(_read_edit_actions(run)).drop("sector_choice")


@query
def session_kpis(run: Screen) -> DataFrame:
    """Return the KPI cards for each session's final state."""
    return sessions.build_session_cards(_read_records(run), _read_edit_actions(run))


@query
def session_top_undervalued(run: Screen) -> DataFrame:
    """Return each session's final bar chart data, with its deletions and sector filter applied."""
    return sessions.build_session_charts(_read_records(run), _read_edit_actions(run))
