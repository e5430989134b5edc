"""Parquet output tables with atomic writes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from equisift.errors import EquisiftError
from equisift.sources.partitioned import KeyedTable, PartitionedTable
from equisift.sources.versions import (
    Version,
    get_current_version,
    new_version,
    require_current_version,
    list_version_paths,
)
from equisift.toolkit.concurrency import run_concurrently


def _read_version(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.schema(version.schema).parquet(version.path)


class Table:
    """A table that is always overwritten in full. See `partitioned` for incremental updates."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> DataFrame:
        """Overwrite the whole table and return a DataFrame over the written data.

        If `expected_rows` is given and the written row count differs, raise `EquisiftError`
        without committing, so the previous version remains current.
        """
        with new_version(
            self.spark, self.location, schema=df.schema.jsonValue()
        ) as version:
            df.write.parquet(version.path)
            written_df = _read_version(self.spark, version)
            if (
                expected_rows is not None
                and (actual_rows := written_df.count()) != expected_rows
            ):
                raise EquisiftError(
                    f"{version.path} has {actual_rows} rows, not {expected_rows}"
                )
        return written_df

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the result."""
        return _read_version(
            self.spark, require_current_version(self.spark, self.location)
        )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of any job output table, including one in a multi-table commit."""
    parent_dir, _, name = location.rstrip("/").rpartition("/")
    parent_version = get_current_version(spark, parent_dir) if parent_dir else None
    if parent_version and name in parent_version.notes.get("tables", {}):
        return _read_member_table(spark, parent_version, name)
    version = require_current_version(spark, location)
    if "keys" in version.notes:
        return KeyedTable(spark, location, version.notes["keys"]).read()
    if "partition_column" in version.notes:
        return PartitionedTable(
            spark, location, version.notes["partition_column"]
        ).read()
    return _read_version(spark, version)


def list_superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List the version paths of a table, snapshot or model that can expire once readers finish.

    This includes directories orphaned by failed writes, but never a write that may be in progress.
    """
    current_version = require_current_version(spark, location)
    referenced_paths = {
        f"{location}/{name}"
        for name in current_version.notes.get("partitions", {}).values()
    }
    older_paths = [
        path
        for path in list_version_paths(spark, location)
        if path < current_version.path
    ]
    return [path for path in older_paths if path not in referenced_paths]


def replace_tables(base_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the tables at `<base_dir>/<name>` concurrently and return the written data."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(Table(spark, f"{base_dir}/{name}").replace, tables[name])
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def replace_tables_atomically(
    location: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Like `replace_tables`, but commit all tables atomically in a single version of `location`."""
    spark = next(iter(tables.values())).sparkSession
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    with new_version(spark, location, tables=schemas) as version:
        writes = [
            partial(tables[name].write.parquet, f"{version.path}/{name}")
            for name in tables
        ]
        run_concurrently(spark, *writes)
    return {name: _read_member_table(spark, version, name) for name in tables}


def _read_member_table(spark: SparkSession, version: Version, name: str) -> DataFrame:
    notes = {"schema": version.notes["tables"][name]}
    return _read_version(spark, Version(f"{version.path}/{name}", notes))
