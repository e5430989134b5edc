"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when rows are joined to an aggregate of their own group. These joins count
the rows per key first and salt only the hot keys, so other keys are never replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from equisift.toolkit.scratch import checkpoint

ROWS_PER_SALT = 500_000
ROWS_PER_TILE = 2_000

BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 16 << 20
BROADCAST_HOT_KEYS = 100_000


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether a materialized lookup table is within the broadcast row and byte limits.

    The size in bytes is estimated by casting each row to a string.
    """
    row_bytes = octet_length(struct("*").cast("string"))
    n_rows, n_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure a materialized lookup table and add a broadcast hint if it is small enough."""
    return broadcast(lookup) if _is_broadcastable(lookup) else lookup


def is_partitioned_by(rows: DataFrame, key: str) -> bool:
    """Check whether rows are co-located by `key` without a shuffle, as in a bucketed table."""
    plan = rows.select(key).distinct()._jdf.queryExecution().executedPlan()
    return "Exchange" not in plan.toString()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the task count a default shuffle can rely on.

    Spark may coalesce shuffle partitions down to one per core.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(rows: DataFrame, min_tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, using the session default unless it yields fewer than `min_tasks`."""
    if min_tasks > get_shuffle_parallelism(rows.sparkSession):
        return rows.repartition(min_tasks, *keys)
    return rows.repartition(*keys)


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a materialized lookup table.

    Uses a broadcast join if the lookup table is small, and `salted_join` otherwise.
    """
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a lookup table that has few rows per key, salting the hot keys.

    The salt is a hash of the `spread_by` columns, which should distinguish rows within a key, so
    it is deterministic across task retries. `how` must be an inner join or any kind of left join.
    """
    rows, lookup = _HotKeys(rows, keys, ROWS_PER_SALT).salt(
        rows, lookup, spread_by, "_salt"
    )
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Each side of a hot key is split into blocks, and each pair of blocks gets its own join key.
    """
    hot_left, hot_right = (
        _HotKeys(side, keys, ROWS_PER_TILE) for side in (left, right)
    )
    right_columns = right.columns
    left, right = hot_left.salt(left, right, left.columns, "_left_block")
    right, left = hot_right.salt(right, left, right_columns, "_right_block")
    tile_keys = [*keys, "_left_block", "_right_block"]
    # Small inputs can produce a huge result, so fix the partition count to prevent coalescing.
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = left.repartition(n_tasks, *tile_keys), right.repartition(
        n_tasks, *tile_keys
    )
    return left.join(right.hint("merge"), tile_keys).drop("_left_block", "_right_block")


class _HotKeys:
    """The keys with too many rows for one salt bucket, and the number of buckets each needs.

    The top `BROADCAST_HOT_KEYS` keys are broadcast. The rest use a shuffle join, which they
    cannot skew because each holds less than 1 / `BROADCAST_HOT_KEYS` of the rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_salt: int
    ) -> None:
        salt_counts = rows.groupBy(*keys).agg(
            ceil(count("*") / rows_per_salt).alias("_parts")
        )
        self._keys = list(keys)
        self._parts = checkpoint(salt_counts.filter(col("_parts") > 1))
        self._count = self._parts.count()

    def salt(
        self,
        skewed: DataFrame,
        replicated: DataFrame,
        spread_by: Sequence[str],
        name: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Assign one salt to each `skewed` row and explode `replicated` over its keys' salts."""
        # Null keys never match, so their rows can go to any partition.
        has_null_key = array_contains(array(*[isnull(key) for key in self._keys]), True)
        row_hash = xxhash64(lit(name), *spread_by)
        (skewed, n_salts), (replicated, _) = self._with_parts(skewed), self._with_parts(
            replicated
        )
        row_salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
        all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
        return (
            skewed.withColumn(name, row_salt).drop("_parts", "_cooler_parts"),
            replicated.withColumn(name, all_salts).drop("_parts", "_cooler_parts"),
        )

    def _with_parts(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        if not self._count:
            return rows, lit(1)
        if self._count <= BROADCAST_HOT_KEYS:
            n_salts = coalesce("_parts", lit(1))
            return rows.join(broadcast(self._parts), self._keys, "left"), n_salts

        top_keys = self._parts.orderBy(desc("_parts"), *self._keys).limit(
            BROADCAST_HOT_KEYS
        )
        # Salt rows the broadcast join already matched, so they spread out and don't match again.
        route_salt = when(isnull("_parts"), 0).otherwise(xxhash64(*rows.columns))
        rows = rows.join(broadcast(top_keys), self._keys, "left").withColumn(
            "_route", route_salt
        )
        fallback = self._parts.toDF(*self._keys, "_cooler_parts").withColumn(
            "_route", lit(0)
        )
        rows = rows.join(checkpoint(fallback), [*self._keys, "_route"], "left").drop(
            "_route"
        )
        return rows, coalesce("_parts", "_cooler_parts", lit(1))
