"""Queries that rebuild each live table by replaying its stored input as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from equisift.plans.dashboard import load_current_records
from equisift.plans.screen import Screen
from equisift.queries import query
from equisift.streaming.dashboard import LiveSessions, LiveSnapshotCards
from equisift.streaming.feeds import replay_as_stream
from equisift.streaming.live_table import LiveTable
from equisift.streaming.prices import (
    LiveDownloadHealth,
    LiveExpectedSharpe,
    LiveUpside,
    LiveWeeklyCloses,
)


def _replay_live_query(
    run: Screen, kind: type[LiveTable], *arguments: object
) -> DataFrame:
    live_table = kind(run.inputs.spark, run.scratch("live"), *arguments)
    state_partitions = live_table.size_state(run.inputs.read(live_table.source).count())
    return live_table.catch_up(
        replay_as_stream(run.inputs, live_table.source), state_partitions
    )


@query
def stream_weekly_closes(run: Screen) -> DataFrame:
    """Maintain the closing bar per ticker and week, applying late-arriving corrections."""
    return _replay_live_query(run, LiveWeeklyCloses)


@query
def stream_expected_sharpe(run: Screen) -> DataFrame:
    """Update each ticker's expected Sharpe ratio and screening result as its bars arrive."""
    return _replay_live_query(
        run, LiveExpectedSharpe, run.inputs.read("factor_returns"), run.config
    )


@query
def stream_live_upside(run: Screen) -> DataFrame:
    """Reprice the latest snapshot's picks at their latest close; flag those still undervalued."""
    return _replay_live_query(
        run, LiveUpside, load_current_records(run.inputs.read("snapshot_files"))
    )


@query
def stream_download_health(run: Screen) -> DataFrame:
    """Compute hourly indicators of rate limiting by the price provider."""
    return _replay_live_query(run, LiveDownloadHealth)


@query
def stream_session_state(run: Screen) -> DataFrame:
    """Track each session's hidden symbols and sector filter, handling late and duplicate edits."""
    return _replay_live_query(run, LiveSessions)


@query
def stream_snapshot_feed(run: Screen) -> DataFrame:
    """Update each run's KPI cards as its snapshot documents are published."""
    return _replay_live_query(run, LiveSnapshotCards)
