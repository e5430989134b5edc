"""Build the dashboard views of a snapshot: summary cards, sector list, table and chart data.

Exclusions apply to all views. The sector filter applies only to the table and the charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from equisift.functions import formats
from equisift.sources.snapshots import NOT_AVAILABLE
from equisift.toolkit.ranking import add_global_row_number, top_n_per_group
from equisift.toolkit.skew import salted_join

ALL_SECTORS = "All"
CHART_SIZE = 15

# The numeric columns of the table, in display order, with their formats.
TABLE_FORMATS = {
    "expected_sharpe": formats.RATIO_FORMAT,
    "expected_return": formats.PERCENT_FORMAT,
    "current_price": formats.RUPEES_FORMAT,
    "fair_price": formats.RUPEES_FORMAT,
    "valuation_upside_pct": formats.PERCENT_FORMAT,
    "market_cap_cr": formats.WHOLE_RUPEES_FORMAT,
    "revenue_cagr_3yr": formats.PERCENT_FORMAT,
    "npm_avg_3yr": formats.PERCENT_FORMAT,
    "price_perf_3yr": formats.PERCENT_FORMAT,
}


def upside_sort_order() -> list[Column]:
    """Return the sort order of the table and bar chart: highest upside first, with tie-breakers."""
    return [
        desc_nulls_last("valuation_upside_pct"),
        asc_nulls_last("symbol"),
        asc("file_id"),
        asc("pos"),
    ]


def top_stock_sort_key(
    upside: Column, file_id: Column, pos: Column, symbol: Column
) -> Column:
    """Build a key that sorts the top stock first: highest upside, then earliest in the snapshot."""
    key = struct(
        (-upside).alias("downside"),
        file_id.alias("file_id"),
        pos.alias("pos"),
        symbol.alias("symbol"),
    )
    return when(upside.isNotNull(), key)


def top_stock_agg() -> Column:
    """Return an aggregate expression for the minimum `top_stock_sort_key`."""
    return F.min(
        top_stock_sort_key(
            *map(col, ["valuation_upside_pct", "file_id", "pos", "symbol"])
        )
    )


def top_stock_card_columns(sort_key: Column) -> list[Column]:
    """Extract `max_upside` and `top_symbol` from a `top_stock_sort_key` (null if nothing is shown)."""
    symbol = when(sort_key.isNull(), NOT_AVAILABLE).otherwise(sort_key["symbol"])
    return [(-sort_key["downside"]).alias("max_upside"), symbol.alias("top_symbol")]


def apply_exclusions(records: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop records whose symbol exactly matches an excluded symbol."""
    excluded_symbols = exclusions.select("symbol").distinct()
    return salted_join(
        records,
        excluded_symbols,
        ["symbol"],
        spread_by=["file_id", "pos"],
        how="left_anti",
    )


def filter_sector(records: DataFrame, sector: str = ALL_SECTORS) -> DataFrame:
    """Return the records in `sector`, or all records for `ALL_SECTORS`."""
    return records if sector == ALL_SECTORS else records.filter(col("sector") == sector)


def explode_sector_choices(records: DataFrame) -> DataFrame:
    """Explode each record into one row per `sector_choice`: `ALL_SECTORS` and its own sector."""
    choices = array_distinct(array_compact(array(lit(ALL_SECTORS), "sector")))
    return records.withColumn("sector_choice", explode(choices))


def build_summary_cards(records: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return one row with the visible stock count, the top stock and the snapshot's update time."""
    last_updated = nullif("last_updated", lit(NOT_AVAILABLE))
    symbol_stats = records.groupBy("symbol").agg(
        count("*").alias("n"),
        top_stock_agg().alias("leader"),
        F.max(last_updated).alias("time"),
    )
    excluded_symbols = exclusions.groupBy("symbol").agg(lit(True).alias("hidden"))
    is_visible = isnull("hidden")
    return symbol_stats.join(excluded_symbols, "symbol", "left").agg(
        coalesce(F.sum(when(is_visible, col("n"))), lit(0)).alias("n_stocks"),
        *top_stock_card_columns(F.min(when(is_visible, col("leader")))),
        coalesce(F.max("time"), lit(NOT_AVAILABLE)).alias("last_updated"),
    )


def build_sector_choices(visible_records: DataFrame) -> DataFrame:
    """Return the sector filter options with stock counts, ranked `ALL_SECTORS` first, then by name."""
    entries = explode_sector_choices(visible_records).select(
        "sector_choice", lit(1).alias("n")
    )
    default_entry = visible_records.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_SECTORS), lit(0)
    )
    counts = (
        entries.union(default_entry)
        .groupBy(col("sector_choice").alias("sector"))
        .agg(F.sum("n").alias("n_stocks"))
    )
    ranked = add_global_row_number(
        counts, [col("sector") != ALL_SECTORS, "sector"], "row_rank"
    )
    return ranked.select("row_rank", "sector", "n_stocks")


def build_report_table(filtered_records: DataFrame) -> DataFrame:
    """Build the ranked table, with an unchecked delete checkbox and expected return in percent."""
    ranked = add_global_row_number(filtered_records, upside_sort_order(), "row_rank")
    return ranked.withColumn("expected_return", col("expected_return") * 100).select(
        "row_rank",
        lit(False).alias("delete_mark"),
        col("symbol").alias("clean_ticker"),
        "name",
        "sector",
        "industry",
        *TABLE_FORMATS,
    )


def format_table(table: DataFrame) -> DataFrame:
    """Format the numeric columns from `build_report_table` for display and drop `delete_mark`."""
    formatted_columns = {
        name: formats.format_numeric(name, pattern)
        for name, pattern in TABLE_FORMATS.items()
    }
    return table.drop("delete_mark").withColumns(formatted_columns)


def build_scatter_points(filtered_records: DataFrame) -> DataFrame:
    """Select the points and tooltip values for the Sharpe ratio vs. upside scatter plot."""
    return filtered_records.select(
        "file_id",
        "pos",
        "symbol",
        "name",
        "sector",
        "expected_sharpe",
        "valuation_upside_pct",
        (col("expected_return") * 100).alias("expected_return_pct"),
        "market_cap_cr",
        "revenue_cagr_3yr",
        "npm_avg_3yr",
    )


def get_most_undervalued(
    visible_records: DataFrame, sector: str | None = None, limit: int = CHART_SIZE
) -> DataFrame:
    """Return the bar chart's top stocks by upside for `sector`, or for every choice by default."""
    exploded = explode_sector_choices(visible_records)
    if sector is not None:
        exploded = exploded.filter(col("sector_choice") == sector)
    return top_n_per_group(
        exploded, ["sector_choice"], upside_sort_order(), limit
    ).select(
        "sector_choice",
        "row_rank",
        col("symbol").alias("clean_ticker"),
        "name",
        "valuation_upside_pct",
        "expected_sharpe",
    )
