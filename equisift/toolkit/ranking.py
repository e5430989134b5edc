"""Skew-resistant row numbering, top-N and exact medians that never send a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from equisift.toolkit.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    name: str = "row_rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in column `name`.

    Spark applies rank limits of up to 1,000 both before and after the shuffle, so each task
    shuffles at most `limit` rows of a skewed group.
    """
    if not group_cols:
        rows = rows.orderBy(*order_by).limit(limit)
    ranked_df = rows.withColumn(
        name, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(name) <= limit).withColumn(name, col(name).cast("long"))


def add_global_row_number(rows: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number. `order_by` must not produce ties.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = _range_partition_and_sort(rows, order_by)
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(name, partition_offset + col("_index") + 1).drop(
        "_range", "_index"
    )


def add_group_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, if `size` is given, the group size in that column.

    A skewed group spans several range partitions, and only its per-partition counts are shuffled
    to a single task. `order_by` must not produce ties, and group keys must not be null.
    """
    sorted_df = _range_partition_and_sort(rows, [*group_cols, *order_by])
    window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(window.orderBy("_range")) - col("_rows")
    offsets_df = (
        sorted_df.groupBy("_range", *group_cols)
        .agg(count("*").alias("_rows"), F.min("_index").alias("_first"))
        .withColumn("_shift", preceding_rows - col("_first") + 1)
    )
    if size:
        offsets_df = offsets_df.withColumn(size, F.sum("_rows").over(window))
    numbered_df = sorted_df.join(offsets_df, ["_range", *group_cols])
    numbered_df = numbered_df.withColumn(name, col("_index") + col("_shift"))
    return numbered_df.select(*rows.columns, name, *([size] if size else []))


def _range_partition_and_sort(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition ID (`_range`) and index within it (`_index`).

    Range boundaries are sampled, so the checkpoint is needed to keep them stable across downstream
    reads and after executor loss.
    """
    # The generated ID stores the partition ID in the upper bits and the row index in the lower 33.
    row_index = monotonically_increasing_id() % (1 << 33)
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({"_range": spark_partition_id(), "_index": row_index})
    )


def medians(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str], row_key: str
) -> DataFrame:
    """Compute the exact median of each column's non-null values per group, keeping column names.

    Spark's built-in `median` buffers all of a group's values in one task's memory. This uses a
    distributed sort instead, with `row_key` as a tiebreaker that spreads equal values across
    partitions. Groups with no non-null values are omitted.
    """
    unpivoted_df = rows.unpivot(
        [*group_cols, row_key], list(columns), "_column", "_value"
    )
    ranked_df = add_group_row_number(
        unpivoted_df.filter(col("_value").isNotNull()),
        [*group_cols, "_column"],
        ["_value", row_key],
        name="_rank",
        size="_size",
    )
    middle_df = ranked_df.filter(F.abs(2 * col("_rank") - col("_size") - 1) <= 1)
    return middle_df.groupBy(*group_cols).agg(
        *[
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        ]
    )
