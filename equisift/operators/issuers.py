"""Resolve issuers across symbol and ISIN changes using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, when

from equisift.operators.listings import filter_valid_lines
from equisift.toolkit import skew
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import salted_join


def group_issuers(lines: DataFrame) -> DataFrame:
    """Group symbols that are transitively linked by shared ISINs, on current or superseded lines.

    Return one row per symbol, with its group's smallest symbol and the group's symbol and ISIN
    counts.
    """
    pairs = checkpoint(filter_valid_lines(lines).select("symbol", "isin").distinct())
    # Link each symbol to its ISIN's smallest symbol to avoid generating all pairwise edges.
    min_symbols = pairs.groupBy("isin").agg(F.min("symbol").alias("low"))
    edges = salted_join(pairs, min_symbols, ["isin"], spread_by=["symbol"])
    edges = checkpoint(edges.select(col("symbol").alias("high"), "low"))
    roots = connected_components(edges.filter(col("high") != col("low")))

    members = checkpoint(
        edges.groupBy("high")
        .agg(count_if(col("high") == col("low")).alias("isins_led"))
        .join(roots, "high", "left")
        .select(
            col("high").alias("symbol"),
            coalesce("low", "high").alias("group_symbol"),
            "isins_led",
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(
        count("*").alias("n_symbols"), F.sum("isins_led").alias("n_isins")
    )
    with_sizes = salted_join(
        members, group_sizes, ["group_symbol"], spread_by=["symbol"]
    )
    return with_sizes.select("symbol", "group_symbol", "n_symbols", "n_isins")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `high` to its component's smallest node, given edges (high, low) with high > low.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a chain converges in a number
    of iterations that is logarithmic in its length.
    """
    while True:
        edges = checkpoint(edges.distinct())
        adjacency = _symmetrize_edges(edges)
        n_lower_neighbours = count_if(col("other") < col("node"))
        degrees = adjacency.groupBy("node").agg(
            count("*").alias("degree"), n_lower_neighbours.alias("lower")
        )
        is_unconverged = (col("lower") > 0) & (col("degree") > 1)
        n_unconverged, max_degree = degrees.agg(
            count_if(is_unconverged), F.max("degree")
        ).first()
        if n_unconverged == 0:
            return edges

        is_skewed = max_degree > skew.ROWS_PER_SALT
        large_star = (
            _with_min_neighbour(adjacency, is_skewed)
            .filter(col("other") > col("node"))
            .select(
                col("other").alias("node"), least("node", "smallest").alias("other")
            )
        )
        new_high = when(col("other") == col("smallest"), col("node")).otherwise(
            col("other")
        )
        edges = _with_min_neighbour(large_star, is_skewed).select(
            new_high.alias("high"), col("smallest").alias("low")
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "other")
    )


def _with_min_neighbour(adjacency: DataFrame, is_skewed: bool) -> DataFrame:
    """Add each node's minimum neighbour as `smallest`, using a salted join for skewed graphs.

    A window needs only one shuffle, but requires each node's neighbours to fit in one task.
    """
    if not is_skewed:
        return adjacency.withColumn(
            "smallest", F.min("other").over(Window.partitionBy("node"))
        )
    min_neighbours = adjacency.groupBy("node").agg(F.min("other").alias("smallest"))
    return salted_join(adjacency, min_neighbours, ["node"], spread_by=["other"])
