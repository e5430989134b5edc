"""Connected components, from an explicit edge list or from pairwise comparisons within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from equisift.llm.arrays import SLICE_BYTES, lengths_to_offsets, run_starts, unpack
from equisift.llm.frames import materialize
from equisift.toolkit.skew import look_up

# Approximate number of edges that a task labels at a time.
LINKS_PER_TASK = 1_000_000

# Groups are split into blocks with these approximate limits on member count and content bytes.
BLOCK_MEMBERS = 1_000
BLOCK_BYTES = 2 << 20

# Approximate number of a group's nodes replicated to all its blocks. Several are sampled in case
# some are outliers.
GUESTS = 12

# A predicate tests which candidate rows are linked to a given row. The factory builds one from a
# batch's contents.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]

_LINKS_SCHEMA = "node long, component long"


def connected_components(links_df: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` in an edge list with the smallest reachable node as its `component`.

    Each partition first labels its own edges locally. A node with multiple labels creates edges
    between those labels, which are contracted and labelled recursively until none remain.
    """
    edges_df = materialize(links_df.toDF("a", "b").filter("a != b"), "links")
    labels_df = materialize(
        edges_df.mapInArrow(partial(_label_nodes, LINKS_PER_TASK), _LINKS_SCHEMA),
        "labels",
    )
    min_labels_df = materialize(
        labels_df.groupBy("node").agg(F.min("component").alias("label")), "least"
    )
    label_edges_df = look_up(
        labels_df, min_labels_df, ["node"], spread_by=["component"]
    ).filter("component != label")
    label_edges_df = materialize(
        label_edges_df.select("component", "label").toDF("a", "b").distinct(),
        "label-links",
    )
    if not (n_edges := label_edges_df.count()):
        return min_labels_df.toDF("node", "component")

    merged_df = _components_by_contraction(
        label_edges_df, ceil(n_edges / LINKS_PER_TASK), seed
    ).toDF("label", "component")
    nodes_df = look_up(
        min_labels_df, merged_df, ["label"], spread_by=["node"], how="left"
    )
    component = coalesce("component", "label").alias("component")
    return materialize(nodes_df.select("node", component), "components")


def _components_by_contraction(
    edges_df: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    """Run one round of random-mate contraction, then label the remaining edges in `n_partitions`.

    A round merges at least a quarter of the nodes on average, and never collects all the edges of
    a high-degree node in one task.
    """
    mates_df = materialize(_random_mate_nodes(edges_df, seed), "mates")
    for endpoint, other_endpoint in ("ab", "ba"):
        edges_df = look_up(
            edges_df,
            mates_df.toDF(endpoint, "mate"),
            [endpoint],
            spread_by=[other_endpoint],
        )
        edges_df = edges_df.select(col("mate").alias(endpoint), other_endpoint)
    merged_df = connected_components(edges_df.repartition(n_partitions), seed + 1).toDF(
        "mate", "root"
    )
    roots_df = look_up(mates_df, merged_df, ["mate"], spread_by=["node"], how="left")
    roots_df = materialize(
        roots_df.select("node", coalesce("root", "mate").alias("root")), "roots"
    )
    min_nodes_df = materialize(
        roots_df.groupBy("root").agg(F.min("node").alias("component")), "smallest"
    )
    return materialize(
        look_up(roots_df, min_nodes_df, ["root"], ["node"]).drop("root"), "merged"
    )


def _random_mate_nodes(edges_df: DataFrame, seed: int) -> DataFrame:
    """Flip a seeded coin per node and map each tails node to its smallest heads neighbour, if any."""

    def is_heads(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) >= 0

    symmetric_edges_df = edges_df.union(edges_df.select("b", "a")).toDF(
        "node", "neighbour"
    )
    mate = F.min(when(is_heads("neighbour") & ~is_heads("node"), col("neighbour")))
    return symmetric_edges_df.groupBy("node").agg(coalesce(mate, "node").alias("mate"))


def _label_nodes(
    max_edges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_chunks = []
    for batch in batches:
        edge_chunks.append(np.column_stack([batch["a"], batch["b"]]))
        if sum(map(len, edge_chunks)) >= max_edges:
            yield _label_local_components(edge_chunks)
            edge_chunks = []
    if edge_chunks:
        yield _label_local_components(edge_chunks)


def _label_local_components(edge_chunks: list[np.ndarray]) -> pa.RecordBatch:
    nodes, edges = np.unique(np.concatenate(edge_chunks), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return pa.record_batch({"node": nodes, "component": nodes[parent]})


def components_within_groups(
    members_df: DataFrame,
    predicate_factory: LinkPredicateFactory,
    max_outside_blocks: float = inf,
) -> tuple[DataFrame, DataFrame]:
    """Compute the components that comparing every pair of nodes within each group would produce.

    `members_df` has `group`, `node` and `content`. Pairs are never materialized: each task builds a
    spanning forest over one tile of a group and skips nodes it has already connected. In the first
    pass each block is a tile, and a few of the group's nodes are replicated to every block to
    connect them. The shortest node is always replicated, since a bare template may be the only link
    between the texts derived from it. This resolves a large group of similar nodes in linear time.
    In the second pass, nodes outside a group's largest component are compared with all its other
    nodes, two blocks per tile, so no link is missed.

    The second pass is quadratic in the number of dissimilar nodes. It skips only groups with more
    than `max_outside_blocks` blocks of them. Those groups are returned for the caller to handle, as
    a second DataFrame of `group` and `node`.
    """
    members_df = members_df.withColumn("bytes", octet_length("content"))
    members_df = materialize(members_df, "members")
    groups_df = members_df.groupBy("group").agg(
        _count_blocks(lit(True)),
        count("*").alias("size"),
        min_by("node", "bytes").alias("shortest"),
    )
    groups_df = materialize(groups_df.filter("blocks > 1"), "large-groups")
    n_blocks = coalesce("blocks", lit(1))
    is_sampled = pmod(xxhash64("group", "node"), col("size")) < GUESTS
    is_replicated = is_sampled | (col("node") == col("shortest"))
    tile_ids = when(is_replicated, _index_sequence(n_blocks)).otherwise(
        array(_assign_block(n_blocks))
    )
    tiled_df = look_up(members_df, groups_df, ["group"], spread_by=["node"], how="left")
    tiled_df = tiled_df.withColumn("tile", explode(tile_ids)).withColumn(
        "component", col("node")
    )
    components_df = connected_components(_spanning_links(tiled_df, predicate_factory))
    if groups_df.isEmpty():
        return components_df, members_df.select("group", "node").limit(0)

    large_groups_df = look_up(
        members_df, groups_df, ["group"], spread_by=["node"], how="left_semi"
    )
    large_groups_df = look_up(
        large_groups_df, components_df, ["node"], spread_by=["group"], how="left"
    )
    large_groups_df = materialize(
        large_groups_df.withColumn("component", coalesce("component", "node")),
        "unsettled",
    )
    block_counts_df = materialize(
        _count_unresolved_blocks(large_groups_df), "remaining-blocks"
    )
    large_groups_df = look_up(
        large_groups_df, block_counts_df, ["group"], spread_by=["node"]
    )
    exceeds_limit = col("outside") > max_outside_blocks
    if not block_counts_df.filter(~exceeds_limit).isEmpty():
        links_df = _spanning_links(
            _assign_unresolved_tiles(large_groups_df.filter(~exceeds_limit)),
            predicate_factory,
        )
        components_df = connected_components(components_df.union(links_df))
    return components_df, large_groups_df.filter(exceeds_limit).select("group", "node")


def _count_blocks(condition: Column, name: str = "blocks") -> Column:
    block_fraction = greatest(
        lit(1 / BLOCK_MEMBERS), least(col("bytes") / BLOCK_BYTES, lit(1.0))
    )
    return F.ceil(F.sum(when(condition, block_fraction).otherwise(0))).alias(name)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _index_sequence(n: Column) -> Column:
    return sequence(lit(0).cast("long"), n - 1)


def _count_unresolved_blocks(members_df: DataFrame) -> DataFrame:
    """Count the blocks inside and outside the largest (`main`) component of each disconnected group."""
    sizes_df = members_df.groupBy("group", "component").count()
    main_df = sizes_df.groupBy("group").agg(
        F.max(struct("count", "component"))["component"]
    )
    main_df = materialize(main_df.toDF("group", "main"), "main-components")
    in_main = col("component") == col("main")
    return (
        look_up(members_df, main_df, ["group"], spread_by=["node"])
        .groupBy("group", "main")
        .agg(_count_blocks(in_main, "inside"), _count_blocks(~in_main, "outside"))
        .filter("outside > 0")
    )


def _assign_unresolved_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each block outside the main component with every block, numbering outside blocks first."""
    in_main = col("component") == col("main")
    n_inside = col("inside")
    n_outside = col("outside")
    block_id = when(in_main, n_outside + _assign_block(n_inside)).otherwise(
        _assign_block(n_outside)
    )
    partner_ids = _index_sequence(
        when(in_main, n_outside).otherwise(n_outside + n_inside)
    )
    members_df = members_df.withColumn("partner", explode(partner_ids))
    return members_df.withColumn(
        "tile", array(least(block_id, "partner"), greatest(block_id, "partner"))
    )


def _spanning_links(
    tiled_df: DataFrame, predicate_factory: LinkPredicateFactory
) -> DataFrame:
    grouped_df = tiled_df.groupBy("group", "tile").agg(
        collect_list(struct("component", "content")).alias("members")
    )
    return grouped_df.select("members").mapInArrow(
        partial(_link_within_tiles, predicate_factory), _LINKS_SCHEMA
    )


def _link_within_tiles(
    predicate_factory: LinkPredicateFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components, contents = batch["members"].flatten().flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        slice_starts = run_starts(unpack(contents)[1][offsets[:-1]] // SLICE_BYTES)
        for start, end in pairwise([*slice_starts, len(batch)]):
            rows = slice(offsets[start], offsets[end])
            labels, is_linked = components[rows].to_numpy(), predicate_factory(
                contents[rows]
            )
            links = [
                link
                for tile_range in pairwise(offsets[start : end + 1] - offsets[start])
                for link in _build_spanning_forest(
                    np.arange(*tile_range), labels, is_linked
                )
            ]
            nodes, roots = np.array(links, np.int64).reshape(-1, 2).T.copy()
            yield pa.record_batch({"node": nodes, "component": roots})


def _build_spanning_forest(
    rows: np.ndarray, labels: np.ndarray, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Link each label to its smallest reachable label. Rows sharing a label are already connected."""
    unvisited = rows[np.argsort(labels[rows], kind="stable")]
    while len(unvisited) > 1:
        root, frontier, unvisited = labels[unvisited[0]], [unvisited[0]], unvisited[1:]
        while frontier and len(unvisited):
            row = frontier.pop()
            is_connected = labels[unvisited] == labels[row]
            is_connected[~is_connected] = is_linked(row, unvisited[~is_connected])
            yield from (
                (label, root) for label in set(labels[unvisited[is_connected]]) - {root}
            )
            frontier.extend(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
