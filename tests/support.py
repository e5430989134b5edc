"""Helpers shared by the tests: building small inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equisift.operators import prices
from equisift.session import create_session
from equisift.sources.schemas import INPUT_SCHEMAS
from equisift.toolkit import files, skew

NAN = float("nan")
INF = float("inf")


def get_data_folder(name: str) -> str:
    """One of the folders of input tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def start_session(shared_folder: str) -> SparkSession:
    """A local session in a time zone other than UTC, on which no result may depend."""
    settings = {
        # As on a cluster, Python workers cannot import the package from the current folder.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": shared_folder,
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster without the optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    spark = create_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Change SQL settings for the length of a block."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Send small inputs down the paths of large ones: salts, tiles, ranges and shuffled joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    tiny_limits = mock.patch.multiple(
        skew, ROWS_PER_SALT=4, ROWS_PER_TILE=2, BROADCAST_ROWS=-1
    )
    no_broadcast = mock.patch.object(prices, "MAX_BROADCAST_TICKERS", 0)
    with session_settings(spark, settings), tiny_limits, no_broadcast:
        yield


@contextmanager
def stopped_before_commit(location_ending: str = "", after: int = 0) -> Iterator[None]:
    """Fail like a killed job: once the data of a write is in place, but before it is committed.

    The first `after` writes to a location with this ending still succeed.
    """
    write_text = files.write_text
    allowance = iter(range(after))

    def commit_or_fail(spark: SparkSession, path: str, text: str) -> None:
        location = path.rsplit("/", 2)[0]
        if location.endswith(location_ending) and next(allowance, None) is None:
            raise OSError("stopped on purpose")
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", commit_or_fail):
        yield


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """A DataFrame of tuples or dicts. `schema` may be DDL or the name of an input table."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def double_columns_ddl(names: Iterable[str]) -> str:
    """The DDL of double columns with these names."""
    return ", ".join(f"{name} double" for name in names)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """An Arrow table of tuples or dicts; absent values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def utc_timestamp(day: date, hours: float = 12) -> datetime:
    """An instant some hours after a day began in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(hours=hours)


def make_bars(
    ticker: str, closes: Iterable[float | None], first: date, step: int = 7
) -> list[tuple]:
    """Daily bars `step` days apart. A close of None leaves its day out."""
    days = ((first + timedelta(days=step * n), close) for n, close in enumerate(closes))
    return [
        (ticker, day, float(close), utc_timestamp(day))
        for day, close in days
        if close is not None
    ]


def get_executed_plan(result: DataFrame) -> str:
    """The physical plan that a result was actually computed with."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """The result as sorted tuples, optionally of some columns only."""
    result = result.select(*columns) if columns else result
    return sorted(
        map(tuple, result.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_by_key(result: DataFrame, key: str = "ticker") -> dict:
    """The rows of a result by a column that has to be unique."""
    rows = result.collect()
    keyed = {row[key]: row for row in rows}
    assert len(keyed) == len(rows), f"{key} repeats"
    return keyed


def run_sql(statement: str, folder: str, **replaced: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder, some `replaced` by a query's result."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        for table, source in replaced.items():
            connection.execute(f"CREATE TABLE new_{table} AS {source}")
            connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """The same columns and, in any order, the same rows. Doubles match to a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    inexact = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=inexact.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        got = actual[name]
        wanted = expected[name].cast(actual[name].type)
        if name in inexact:
            assert got.is_null().equals(
                wanted.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                got, wanted, rtol=tolerance, atol=1e-11, err_msg=name
            )
        elif not got.equals(wanted):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            first = next((a, b) for a, b in pairs if a[name] != b[name])
            raise AssertionError(f"{name} differs: {first[0]} instead of {first[1]}")
