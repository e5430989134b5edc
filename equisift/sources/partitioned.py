"""Parquet tables with partition-level copy-on-write updates.

Each write stores the affected partitions in a new version, whose commit file maps every partition
to the version that contains it. Writes are therefore atomic, and reads are plain scans.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from equisift.sources.schemas import create_empty_df
from equisift.sources.versions import (
    Version,
    get_current_version,
    new_version,
    require_current_version,
)
from equisift.toolkit import files
from equisift.toolkit.metrics import ObservedMetrics
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import repartition_by_keys

ROWS_PER_KEY_PARTITION = 250_000

_KEY_PARTITION_COLUMN = "key_part"
_BUCKET_COLUMN = "_bucket"

# Buckets are sized for one read task each. Writes sort every row, so they need more parallelism.
_WRITERS_PER_BUCKET = 8


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    delete_col: str | None = None,
) -> DataFrame:
    """Upsert one row per key, or delete the key if the change has `delete_col` set to true.

    Keys must not be null. The operation is idempotent.
    """
    unchanged_df = target_df.join(changes_df, list(keys), "anti")
    return (
        _filter_upserts(changes_df, delete_col)
        .unionByName(unchanged_df)
        .select(*target_df.columns)
    )


def _filter_upserts(changes_df: DataFrame, delete_col: str | None) -> DataFrame:
    return (
        changes_df.filter(~col(delete_col).eqNullSafe(True)).drop(delete_col)
        if delete_col
        else changes_df
    )


@dataclass(frozen=True)
class BucketSpec:
    """Bucket layout: `count` files per partition, hashed on `sort_by[0]`, sorted by `sort_by`."""

    count: int
    sort_by: Sequence[str]


class PartitionedTable:
    """A table partitioned by a calendar column, whose partitions can be overwritten independently.

    A table with a `BucketSpec` is read through the Spark catalog, the only way to expose bucketing
    to the planner, so that aggregations and joins on the bucket column avoid a shuffle. The reading
    session registers each version as a separate external table, so no metastore is required.
    """

    def __init__(self, spark: SparkSession, location: str, partition_col: str) -> None:
        self.spark = spark
        self.location = location
        self.column = partition_col

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.notes())

    def notes(self) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict if there are no commits."""
        version = get_current_version(self.spark, self.location)
        return version.notes if version else {}

    def partitions(self) -> set[str]:
        """Return the partition values written so far as strings, including empty partitions."""
        return set(self.notes().get("partitions", ()))

    def buckets(self) -> BucketSpec | None:
        """Return the bucket spec, or None if the table is not bucketed."""
        spec = self.notes().get("buckets")
        return BucketSpec(**spec) if spec else None

    def replace(
        self, df: DataFrame, buckets: BucketSpec | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table. Subsequent partition writes reuse `buckets`."""
        self._commit(df, {}, buckets, notes)

    def replace_reduced(
        self, df: DataFrame, buckets: BucketSpec, aggregate_fn: Callable[..., DataFrame]
    ) -> None:
        """Overwrite the table with an aggregate of `df`, using one shuffle to aggregate and bucket.

        `aggregate_fn(df, *columns)` must add `columns` to its grouping keys and preserve the schema.
        """
        self._commit(df, {}, buckets, {}, aggregate_fn)

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[Any] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partition_values`."""
        base_partitions = self.notes().get("partitions", {}) | dict.fromkeys(
            map(str, partition_values)
        )
        self._commit(df, base_partitions, self.buckets(), notes)

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], delete_col: str | None = None
    ) -> None:
        """Merge materialized changes into the affected partitions using `apply_changes`.

        A key's partition value must never change.
        """
        affected = [
            value for (value,) in changes_df.select(self.column).distinct().collect()
        ]
        self.replace_partitions(
            apply_changes(self.read(affected), changes_df, keys, delete_col), affected
        )

    def read(self, partition_values: Sequence[Any] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later writes do not affect the result."""
        version = require_current_version(self.spark, self.location)
        if version.notes.get("buckets"):
            df = self.spark.table(self._register(version)).select(*version.schema.names)
            return (
                df
                if partition_values is None
                else df.filter(col(self.column).isin(list(partition_values)))
            )
        scans = [
            self.spark.read.schema(version.schema)
            .option("basePath", version_path)
            .parquet(*paths)
            for version_path, paths in self.folders(version, partition_values).items()
        ]
        return reduce(
            DataFrame.unionByName, scans, create_empty_df(self.spark, version.schema)
        )

    def folders(
        self, version: Version, partition_values: Iterable[Any] | None
    ) -> dict[str, list[str]]:
        """Return the paths of the given partitions (all if None), grouped by version path."""
        partition_versions = version.notes["partitions"]
        paths_by_version = defaultdict(list)
        for value in (
            partition_versions
            if partition_values is None
            else map(str, partition_values)
        ):
            if partition_versions.get(value):
                version_path = f"{self.location}/{partition_versions[value]}"
                paths_by_version[version_path].append(
                    f"{version_path}/{self.column}={value}"
                )
        return paths_by_version

    def _commit(
        self,
        df: DataFrame,
        base_partitions: dict,
        buckets: BucketSpec | None,
        notes: dict,
        aggregate_fn: Callable[..., DataFrame] | None = None,
    ) -> None:
        notes = notes | {
            "schema": df.schema.jsonValue(),
            "partition_column": self.column,
        }
        with new_version(self.spark, self.location, **notes) as version:
            if buckets:
                repartitioned_df = self._by_file(df, buckets)
                if aggregate_fn:
                    repartitioned_df = aggregate_fn(
                        repartitioned_df, self.column, _BUCKET_COLUMN
                    )
                self._write_buckets(
                    repartitioned_df.select(*df.columns), version, buckets
                )
            else:
                # Without the rebalance, every task would write a file into every partition.
                repartitioned_df = df.hint("rebalance", self.column)
                repartitioned_df.write.partitionBy(self.column).parquet(version.path)
            name_parts = (
                name.partition("=")
                for name in files.list_names(self.spark, version.path)
            )
            new_partitions = {
                value: version.name
                for column, _, value in name_parts
                if column == self.column
            }
            version.notes["partitions"] = base_partitions | new_partitions

    def _by_file(self, df: DataFrame, buckets: BucketSpec) -> DataFrame:
        # Match Spark's bucket ID calculation so that each file is written by a single task.
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, pmod(F.hash(buckets.sort_by[0]), lit(buckets.count))
        )
        return repartition_by_keys(
            bucketed_df,
            _WRITERS_PER_BUCKET * buckets.count,
            self.column,
            _BUCKET_COLUMN,
        )

    def _write_buckets(
        self, df: DataFrame, version: Version, buckets: BucketSpec
    ) -> None:
        table_name = f"equisift_{uuid.uuid4().hex}"
        bucket_key = buckets.sort_by[0]
        version.notes.update(buckets=asdict(buckets), catalog_name=table_name)
        writer = df.write.partitionBy(self.column).bucketBy(buckets.count, bucket_key)
        path = files.qualify_path(self.spark, version.path)
        writer.sortBy(*buckets.sort_by).saveAsTable(table_name, "parquet", path=path)

    def _register(self, version: Version) -> str:
        """Add a bucketed version and its partitions to the catalog if missing; return its name."""
        table_name = version.notes["catalog_name"]
        buckets = BucketSpec(**version.notes["buckets"])
        root = (
            files.qualify_path(self.spark, self.location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({version.schema.toNullable().toDDL()})"
            f" USING parquet PARTITIONED BY ({self.column}) CLUSTERED BY ({buckets.sort_by[0]})"
            f" SORTED BY ({', '.join(buckets.sort_by)}) INTO {buckets.count} BUCKETS"
            f" LOCATION '{root}/{version.name}'"
        )
        partition_clauses = " ".join(
            f"PARTITION ({self.column} = '{value}') LOCATION '{root}/{version_name}/{self.column}={value}'"
            for value, version_name in version.notes["partitions"].items()
            if version_name
        )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
            )
        return table_name


class KeyedTable:
    """A table with one row per key, hash-partitioned on its non-null `keys`.

    An upsert reads and rewrites only the affected partitions. Once those average more than twice
    `rows_per_partition`, the table is repartitioned. The cost of a small upsert therefore does not
    grow with the table, and a full rewrite happens only when the table has doubled in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        rows_per_partition: int = ROWS_PER_KEY_PARTITION,
    ) -> None:
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.rows_per_partition = rows_per_partition
        self._parts = PartitionedTable(spark, location, _KEY_PARTITION_COLUMN)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._parts.exists()

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Later writes do not affect the result."""
        version = require_current_version(self.spark, self.location)
        paths_by_version = self._parts.folders(version, partitions)
        paths = [
            path
            for partition_paths in paths_by_version.values()
            for path in partition_paths
        ]
        if not paths:
            return create_empty_df(self.spark, version.schema).drop(
                _KEY_PARTITION_COLUMN
            )
        return (
            self.spark.read.schema(version.schema)
            .parquet(*paths)
            .drop(_KEY_PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the whole table and return a DataFrame over the written data."""
        metrics = ObservedMetrics()
        df = checkpoint(metrics.watch(df, "n_rows"))
        self._deal(df, metrics["n_rows"], notes)
        return self.read()

    def upsert(
        self, changes_df: DataFrame, delete_col: str | None = None, **notes: Any
    ) -> DataFrame:
        """Merge changes using `apply_changes`, creating the table if needed, and return them.

        The changes are checkpointed so that they are computed only once. The upsert is idempotent,
        so an interrupted job can safely retry it.
        """
        metrics = ObservedMetrics()
        n_partitions = self._parts.notes().get("n_parts")
        affected_partitions = collect_set(self._partition(n_partitions or 1))
        changes_df = checkpoint(
            metrics.watch(changes_df, "n_rows", touched=affected_partitions)
        )
        if not n_partitions:
            self._deal(
                _filter_upserts(changes_df, delete_col), metrics["n_rows"], notes
            )
            return changes_df

        target_df = self.read(metrics["touched"])
        avg_partition_rows = (target_df.count() + metrics["n_rows"]) / max(
            len(metrics["touched"]), 1
        )
        if avg_partition_rows > 2 * self.rows_per_partition:
            merged_df = apply_changes(self.read(), changes_df, self.keys, delete_col)
            self._deal(merged_df, avg_partition_rows * n_partitions, notes)
        else:
            merged_df = self._placed(
                apply_changes(target_df, changes_df, self.keys, delete_col),
                n_partitions,
            )
            notes |= {"keys": self.keys, "n_parts": n_partitions}
            self._parts.replace_partitions(merged_df, metrics["touched"], **notes)
        return changes_df

    def _deal(self, df: DataFrame, n_rows: float, notes: dict[str, Any]) -> None:
        n_partitions = max(math.ceil(n_rows / self.rows_per_partition), 1)
        self._parts.replace(
            self._placed(df, n_partitions),
            keys=self.keys,
            n_parts=n_partitions,
            **notes,
        )

    def _partition(self, n_partitions: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(n_partitions))

    def _placed(self, df: DataFrame, n_partitions: int) -> DataFrame:
        return df.withColumn(_KEY_PARTITION_COLUMN, self._partition(n_partitions))
