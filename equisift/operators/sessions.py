"""Per-session dashboard state: hidden symbols and the resulting views.

State is computed with aggregations instead of replaying edits. A symbol is hidden if and only if
it was marked after the session's last restore, so out-of-order or duplicate edits have no effect.

To avoid cross joining sessions with the snapshot, the snapshot is ranked once and each session's
view is derived from the few ranks that it hides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from equisift.operators import dashboard
from equisift.toolkit.ranking import (
    add_global_row_number,
    add_group_row_number,
    top_n_per_group,
)
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import salted_join


def _edit_sort_key() -> Column:
    """Return the sort key that determines the order in which a session's edits apply."""
    return struct("edited_at", "edit_id")


def classify_edits(edits: DataFrame) -> DataFrame:
    """Map each edit to an action: `hide` a symbol, `restore` all, `choose` a sector, or `none`.

    `symbol` is an empty string unless the action is `hide`.
    """
    kind = col("kind")
    is_hide = (kind == "mark") & col("marked") & col("clean_ticker").isNotNull()
    action = (
        when(is_hide, "hide")
        .when(kind == "restore", "restore")
        .when((kind == "sector") & col("sector").isNotNull(), "choose")
        .otherwise("none")
    )
    symbol = when(is_hide, col("clean_ticker")).otherwise("")
    actions = edits.withColumns({"action": action, "symbol": symbol})
    return actions.select(
        "session_id", "edited_at", "edit_id", "action", "symbol", "sector"
    )


def _action_sort_key(action: str) -> Column:
    return when(col("action") == action, _edit_sort_key())


def _latest_sector_choice() -> Column:
    latest_sector = max_by("sector", _action_sort_key("choose"))
    return coalesce(latest_sector, lit(dashboard.ALL_SECTORS)).alias("sector_choice")


def get_session_settings(actions: DataFrame) -> DataFrame:
    """Return each session's `last_restore` and `sector_choice`. Restores don't reset the sector."""
    last_restore = F.max(_action_sort_key("restore")).alias("last_restore")
    return actions.groupBy("session_id").agg(last_restore, _latest_sector_choice())


def get_hidden_symbols(actions: DataFrame) -> DataFrame:
    """Return (session_id, symbol, sector_choice, excluded_at) for symbols that remain hidden."""
    hide_actions = actions.filter(col("action") == "hide")
    return (
        salted_join(
            hide_actions,
            get_session_settings(actions),
            ["session_id"],
            spread_by=["edit_id"],
        )
        .filter(isnull("last_restore") | (_edit_sort_key() > col("last_restore")))
        .groupBy("session_id", "symbol", "sector_choice")
        .agg(F.min("edited_at").alias("excluded_at"))
    )


def _find_first_available_ranks(
    sessions: DataFrame, hidden_ranks: DataFrame, limit: int
) -> DataFrame:
    """Return each session's lowest `limit` non-hidden `rank` values, numbered by `row_rank`.

    A range of available ranks starts at rank 1 or after a hidden rank, and ends at the next hidden
    rank. Only these boundaries are shuffled, so the cost scales with the number of hidden records
    rather than the size of the ranking.
    """
    keys = sessions.columns
    boundaries = (
        hidden_ranks.selectExpr(
            *keys, "stack(2, rank, -1, rank + 1, 1) as (rank, opens)"
        )
        .unionByName(sessions.selectExpr(*keys, "1L as rank", "1 as opens"))
        .groupBy(*keys, "rank")
        .agg(F.sum("opens").alias("opens"))
        .filter(col("opens") != 0)
    )
    rank_window = Window.partitionBy(*keys).orderBy("rank")
    length = least(lead("rank").over(rank_window) - col("rank"), lit(limit))
    available_ranges = checkpoint(
        top_n_per_group(boundaries, keys, ["rank"], 2 * limit)
        .withColumn("length", length)
        .filter(col("opens") > 0)
        .withColumn("before", F.sum("length").over(rank_window) - col("length"))
        .filter(col("before") < limit)
    )
    offset = col("before")
    row_ranks = sequence(offset + 1, least(offset + col("length"), lit(limit)))
    rank = col("rank") + col("row_rank") - offset - 1
    exploded = available_ranges.withColumn("row_rank", explode(row_ranks))
    return exploded.select(*keys, rank.alias("rank"), "row_rank")


def build_session_cards(records: DataFrame, actions: DataFrame) -> DataFrame:
    """Build each session's final summary cards: the snapshot totals minus its hidden records."""
    symbol_stats = records.groupBy("symbol").agg(
        count("*").alias("n_records"), dashboard.top_stock_agg().alias("leader")
    )
    ranking = add_global_row_number(
        symbol_stats, [asc_nulls_last("leader"), "symbol"], "rank"
    )
    hidden = checkpoint(get_hidden_symbols(actions).select("session_id", "symbol"))
    hidden_ranks = salted_join(hidden, ranking, ["symbol"], spread_by=["session_id"])

    top_ranks = _find_first_available_ranks(
        actions.select("session_id").distinct(), hidden_ranks, 1
    )
    hidden_counts = hidden_ranks.groupBy("session_id").agg(
        F.sum("n_records").alias("lost")
    )
    n_stocks, n_sectors = records.agg(count("*"), count_distinct("sector")).first()
    return (
        salted_join(top_ranks, ranking, ["rank"], spread_by=["session_id"], how="left")
        .join(hidden_counts, "session_id", "left")
        .join(_count_fully_hidden_sectors(records, hidden), "session_id", "left")
        .select(
            "session_id",
            (n_stocks - zeroifnull("lost")).alias("n_stocks"),
            (n_sectors - zeroifnull("emptied")).alias("n_sectors"),
            *dashboard.top_stock_card_columns(col("leader")),
        )
    )


def _count_fully_hidden_sectors(records: DataFrame, hidden: DataFrame) -> DataFrame:
    """Count, per session, the sectors in which every symbol is hidden."""
    members = (
        records.filter(col("sector").isNotNull()).select("symbol", "sector").distinct()
    )
    hidden_members = salted_join(hidden, members, ["symbol"], spread_by=["session_id"])
    hidden_counts = checkpoint(hidden_members.groupBy("session_id", "sector").count())
    sector_sizes = members.groupBy("sector").count()
    fully_hidden = salted_join(
        hidden_counts, sector_sizes, ["sector", "count"], spread_by=["session_id"]
    )
    return fully_hidden.groupBy("session_id").agg(count("*").alias("emptied"))


def build_session_charts(
    records: DataFrame, actions: DataFrame, limit: int = dashboard.CHART_SIZE
) -> DataFrame:
    """Build each session's final bar chart, applying its hidden symbols and sector choice."""
    entries = dashboard.explode_sector_choices(records).select(
        "sector_choice", "symbol", "valuation_upside_pct", "file_id", "pos"
    )
    # A symbol's records are hidden together, so only its top `limit` can ever appear in a chart.
    order = dashboard.upside_sort_order()
    entries = top_n_per_group(entries, ["sector_choice", "symbol"], order, limit).drop(
        "row_rank"
    )
    ranking = checkpoint(
        add_group_row_number(entries, ["sector_choice"], order, "rank")
    )

    hidden = checkpoint(get_hidden_symbols(actions).drop("excluded_at"))
    hidden_ranks = salted_join(
        hidden, ranking, ["sector_choice", "symbol"], spread_by=["session_id"]
    )
    sessions = get_session_settings(actions).select("session_id", "sector_choice")
    visible_ranks = _find_first_available_ranks(sessions, hidden_ranks, limit)
    return salted_join(
        visible_ranks, ranking, ["sector_choice", "rank"], spread_by=["session_id"]
    ).select(
        "session_id",
        "row_rank",
        "sector_choice",
        col("symbol").alias("clean_ticker"),
        "valuation_upside_pct",
    )
