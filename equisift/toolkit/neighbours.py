"""Exact k-nearest-neighbour search within groups for low-dimensional data, without a cross join.

Candidates are sorted along a Z-order curve and packed into an R-tree of bounding boxes, one table
per level (Kamel and Faloutsos, 1993). Each query point traverses the tree twice, using equi-joins
that expand each box into its `FAN_OUT` children. The first pass follows only the nearest boxes to
find a search radius containing enough candidates. The second visits every box within that radius.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, lit, struct

from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.ranking import add_group_row_number, top_n_per_group
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import look_up

FAN_OUT = 16


def find_nearest_neighbours(
    query_df: DataFrame,
    candidates_df: DataFrame,
    group: str,
    key: str,
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each query row's `k` nearest candidates in its group, excluding the row itself.

    Returns (key, group, rank, neighbour, squared_distance), where `neighbour` is a struct of the
    candidate's key and its remaining columns. Both inputs need a unique `key`, a `group` and
    non-negative integer coordinates in `axes`, all non-null. Ties are broken by the smaller key.
    Skew is supported: a single group, or even a single point, may hold most of the rows.
    """
    point_cols, limit = [group, *axes], k + 1
    neighbour = struct(key, *candidates_df.drop(key, *point_cols).columns).alias(
        "neighbour"
    )
    # Candidates with identical coordinates always tie, so only the first k + 1 can be selected.
    pruned_df = top_n_per_group(candidates_df, point_cols, [key], limit).select(
        *point_cols, neighbour
    )
    tree = _BoundingBoxTree(pruned_df, group, axes)

    def select_nearest_boxes(boxes_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            boxes_df, point_cols, ["_gap", "_off_centre", "_node"], limit
        )

    approx_df = tree.descend(
        query_df.select(*point_cols).distinct(), select_nearest_boxes
    )
    radius_df = approx_df.groupBy(*point_cols).agg(F.max("_gap").alias("_radius"))
    in_radius_df = tree.descend(
        radius_df, lambda df: df.filter(col("_gap") <= col("_radius"))
    )

    order_by = [col("_gap"), col("neighbour")[key]]
    nearest_df = checkpoint(
        top_n_per_group(in_radius_df, point_cols, order_by, limit).select(
            *point_cols, "neighbour", "_gap"
        )
    )
    pairs_df = look_up(
        query_df.select(key, *point_cols), nearest_df, point_cols, [key]
    ).filter(order_by[1] != col(key))
    return top_n_per_group(pairs_df, [key], order_by, k, "rank").select(
        key, group, "rank", "neighbour", col("_gap").alias("squared_distance")
    )


class _BoundingBoxTree:
    """A packed R-tree per group. Box `_node` encloses the child boxes that have it as `_parent`."""

    def __init__(
        self, candidates_df: DataFrame, group: str, axes: Sequence[str]
    ) -> None:
        self._group, self._axes = group, list(axes)
        metrics = ObservedMetrics()
        candidates_df = checkpoint(
            metrics.watch(candidates_df, top=F.max(array_max(array(*axes))))
        )
        z_order_df = candidates_df.withColumn("_z", self._z_order(metrics["top"] or 0))
        numbered_df = add_group_row_number(
            z_order_df, [group], ["_z", *axes, "neighbour"], "_number"
        )
        bounds = [
            col(axis).alias(f"_{end}_{axis}")
            for axis in axes
            for end in ("low", "high")
        ]
        boxes_df = numbered_df.select(
            group, (col("_number") - 1).alias("_node"), *bounds, "neighbour"
        )

        parent = expr(f"_node div {FAN_OUT}")
        self._levels = [boxes_df.withColumn("_parent", parent)]
        max_group_size = numbered_df.agg(F.max("_number")).first()[0] or 0
        while FAN_OUT ** len(self._levels) < max_group_size:
            boxes_df = (
                self._levels[0]
                .groupBy(group, col("_parent").alias("_node"))
                .agg(
                    *[F.min(f"_low_{axis}").alias(f"_low_{axis}") for axis in axes],
                    *[F.max(f"_high_{axis}").alias(f"_high_{axis}") for axis in axes],
                )
            )
            self._levels.insert(0, checkpoint(boxes_df.withColumn("_parent", parent)))

    def descend(
        self, points_df: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pair points with candidates, expanding only the boxes that `prune` keeps at each level.

        `_gap` is the squared distance from a point to a box or, at the leaf level, to a candidate.
        """
        distances = {
            "_gap": self._sum_of_squares(
                "greatest(_low_{0} - {0}, {0} - _high_{0}, 0)"
            ),
            "_off_centre": self._sum_of_squares("({0} - (_low_{0} + _high_{0}) div 2)"),
        }
        frontier_df = points_df.withColumn("_node", lit(0).cast("long"))
        for boxes_df in self._levels:
            parents_df = checkpoint(
                frontier_df.select(*points_df.columns, col("_node").alias("_parent"))
            )
            children_df = look_up(
                parents_df, boxes_df, [self._group, "_parent"], self._axes
            )
            frontier_df = prune(children_df.withColumns(distances))
        return frontier_df

    def _sum_of_squares(self, template: str) -> Column:
        return expr(
            " + ".join(
                f"bigint({template}) * {template}".format(axis) for axis in self._axes
            )
        )

    def _z_order(self, top: int) -> Column:
        """Interleave the high bits of all axes into a Z-order value; `top` is the max coordinate."""
        n_bits = max(top.bit_length(), 1)
        bits = [(bit, axis) for bit in range(n_bits) for axis in self._axes][-63:]
        bit_exprs = (f"bigint(getbit({axis}, {bit}))" for bit, axis in bits)
        terms = (
            f"shiftleft({bit_expr}, {shift})"
            for shift, bit_expr in enumerate(bit_exprs)
        )
        return expr(" | ".join(terms))
