"""Global prefix sums over a DataFrame, computed from the totals of its range partitions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from equisift.llm.frames import get_shuffle_partitions, unique_column_name


class PrefixSums:
    """Exclusive prefix sums of one or more columns, ordered by a sort key.

    Totals are computed on a narrow, materialized projection of the rows. Only the minimum key and
    the totals of each range partition are collected to the driver. This fixes the range boundaries,
    so `apply` shuffles the wide rows only once and task retries are deterministic.

    `key` names a struct column of numbers and strings. Ties are ordered arbitrarily. `sum_cols`
    maps each output column to the long or double column that it sums.
    """

    def __init__(
        self, narrow_df: DataFrame, key: str, sum_cols: Mapping[str, str]
    ) -> None:
        self._key = key
        self._amounts = dict(sum_cols)
        self._schema = narrow_df.schema
        partition_stats_df = (
            narrow_df.repartitionByRange(
                get_shuffle_partitions(narrow_df.sparkSession), key
            )
            .groupBy(spark_partition_id())
            .agg(
                to_json(F.min(key)),
                struct(*[F.sum(c).alias(c) for c in sum_cols.values()]),
            )
        )
        partition_stats = sorted(partition_stats_df.collect())
        self._first_keys = [min_key for _, min_key, _ in partition_stats]
        self._offsets = {
            value_col: list(
                accumulate(
                    (totals[value_col] for *_, totals in partition_stats), initial=0
                )
            )
            for value_col in sum_cols.values()
        }

    def total(self, value_col: str) -> int | float:
        """Return the sum of `value_col` over all rows."""
        return self._offsets[value_col][-1]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the prefix sum columns to `df` and return it sorted by key.

        `df` must contain the same rows as `narrow_df`, but may have additional columns.
        """
        partition_col = unique_column_name(df, "key_range")
        partitioned_df = df.withColumn(partition_col, self._range_number())
        partitioned_df = partitioned_df.repartitionById(
            max(len(self._first_keys), 1), partition_col
        )
        window = Window.partitionBy(partition_col).orderBy(self._key)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_sums = {
            output_col: self._offset(value_col)[col(partition_col)]
            + coalesce(F.sum(value_col).over(window), lit(0))
            for output_col, value_col in self._amounts.items()
        }
        return partitioned_df.withColumns(prefix_sums).drop(partition_col)

    def _offset(self, value_col: str) -> Column:
        return _array_literal(
            json.dumps(self._offsets[value_col]), self._schema[value_col].dataType
        )

    def _range_number(self) -> Column:
        """Binary search for the index of the last range whose minimum key is <= the row's key."""
        min_keys_json = f"[{','.join(self._first_keys)}]"
        min_keys = _array_literal(min_keys_json, self._schema[self._key].dataType)
        strides = [
            1 << bit for bit in range(len(self._first_keys).bit_length(), -1, -1)
        ]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(min_keys, index + stride) <= col(self._key)
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)


def _array_literal(json_array: str, element_type: DataType) -> Column:
    return from_json(lit(json_array), ArrayType(element_type))
