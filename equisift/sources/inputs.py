"""Input source configuration, loading and schema validation."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from equisift.errors import InputError
from equisift.exchanges import EXCHANGES
from equisift.sources.csv_files import read_csv
from equisift.sources.listing_csv import read_listing_csv
from equisift.sources.schemas import (
    INPUT_SCHEMAS,
    NON_NULLABLE_COLUMNS,
    TRADE_MONTH,
    create_empty_df,
)
from equisift.sources.tables import read_table
from equisift.sources.wide_frames import read_wide_table
from equisift.toolkit import files
from equisift.toolkit.concurrency import run_concurrently

log = logging.getLogger(__name__)

# Formats with column names but no types. Values are read as strings and then cast.
_TEXT_FORMATS = ("csv", "json")

_LISTING_TABLES = {exchange.table: exchange for exchange in EXCHANGES}


@dataclass(frozen=True)
class Source:
    """An input source in any `spark.read` format, or in the `table` format written by the jobs.

    Database sources have options but no path. Daily prices also support the `wide` format: a
    provider's frame stored as Parquet, which requires the `ticker` option if its columns are flat.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Inputs:
    """Loads a run's input tables from `<folder>/<table>.parquet`, unless overridden in `sources`.

    A table may also be supplied as a DataFrame, such as the output of an upstream job.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        sources: Mapping[str, Source | DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self._sources = dict(sources or {})
        self._loaded: dict[str, DataFrame] = {}
        if unknown := sorted(self._sources.keys() - INPUT_SCHEMAS.keys()):
            raise InputError(f"there is no input called {', '.join(unknown)}")

    def with_sources(self, **sources: Source | DataFrame) -> Inputs:
        """Return a copy with the sources of the given tables overridden."""
        return Inputs(self.spark, self.folder, self._sources | self._loaded | sources)

    def source(self, table: str) -> Source | DataFrame:
        """Return the configured source for a table, or its default Parquet source."""
        return self._sources.get(table, Source(f"{self.folder}/{table}.parquet"))

    def exists(self, table: str) -> bool:
        """Return False only if the table is not yet loaded and its source path does not exist."""
        source = self.source(table)
        has_path = isinstance(source, Source) and source.path is not None
        return (
            table in self._loaded
            or not has_path
            or files.exists(self.spark, source.path)
        )

    def check(self, required: Iterable[str] = (), optional: Iterable[str] = ()) -> None:
        """Validate the given tables up front so that the job fails fast on unreadable input."""
        tables = [*required, *filter(self.exists, optional)]
        pending = [
            partial(self.read_whole, table)
            for table in tables
            if table not in self._loaded
        ]
        run_concurrently(self.spark, *pending)

    def read(self, table: str) -> DataFrame:
        """Read a table's required columns, cast to their declared types."""
        df = self.read_whole(table)
        schema = INPUT_SCHEMAS[table]
        # Casting rebuilds nested values, which would prevent nested schema pruning.
        matches_schema = all(column in df.schema.fields for column in schema)
        return df.selectExpr(*schema.names) if matches_schema else df.to(schema)

    def read_bars(self, start_date: date, end_date: date) -> DataFrame:
        """Read `daily_prices`, pruning any `trade_month` partitions outside the date range."""
        prices_df = self.read_whole("daily_prices")
        if (TRADE_MONTH, "date") not in prices_df.dtypes:
            return self.read("daily_prices")
        in_range = col(TRADE_MONTH).between(start_date.replace(day=1), end_date)
        return self.with_sources(daily_prices=prices_df.filter(in_range)).read(
            "daily_prices"
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        if not self.exists(table):
            log.warning("Input %s does not exist and counts as empty", table)
            return create_empty_df(self.spark, INPUT_SCHEMAS[table])
        return self.read(table)

    def read_whole(self, table: str) -> DataFrame:
        """Read all columns of a table, validating the names and types of the required ones."""
        if table not in self._loaded:
            df = self._load(table)
            if mismatches := _find_schema_mismatches(
                df.schema, INPUT_SCHEMAS[table], table
            ):
                raise InputError("; ".join(mismatches))
            self._loaded[table] = df
        return self._loaded[table]

    def _load(self, table: str) -> DataFrame:
        source = self.source(table)
        if not isinstance(source, Source):
            return source
        if not self.exists(table):
            raise InputError(f"input {table} does not exist at {source.path}")
        if source.format == "table":
            return read_table(self.spark, source.path)
        if source.format == "wide":
            return read_wide_table(
                self.spark, source.path, source.options.get("ticker")
            )
        if source.format == "csv" and table in _LISTING_TABLES:
            return read_listing_csv(self.spark, source.path, _LISTING_TABLES[table])
        try:
            df = _load_source(self.spark, source)
        except AnalysisException as error:
            raise InputError(f"input {table} cannot be read: {error}") from error
        return _cast_to_schema(df, table) if source.format in _TEXT_FORMATS else df


def _load_source(spark: SparkSession, source: Source) -> DataFrame:
    if source.format == "csv":
        return read_csv(spark, source.path, source.options)
    default_options = {"primitivesAsString": "true"} if source.format == "json" else {}
    reader = spark.read.format(source.format).options(**default_options)
    return reader.options(**source.options).load(source.path)


def _cast_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to their declared types, after a pass that counts cast failures.

    Unparseable values become null, and their count is logged. A null in a non-nullable column
    raises `InputError`.
    """
    column_names = {name.lower() for name in raw_df.columns}
    fields = [column for column in INPUT_SCHEMAS[table] if column.name in column_names]
    casts = {
        column.name: col(column.name).try_cast(column.dataType) for column in fields
    }
    null_counts = [
        struct(count_if(value.isNull()), count_if(value.isNull() & _is_non_empty(name)))
        for name, value in casts.items()
    ]
    for name, (n_null, n_unparsed) in zip(
        casts, raw_df.agg(*null_counts, count("*")).first()
    ):
        if n_null and name in NON_NULLABLE_COLUMNS[table]:
            raise InputError(
                f"{table}.{name} is missing or unreadable in {n_null} rows"
            )
        if n_unparsed:
            log.warning(
                "%d values of %s.%s do not parse and become null",
                n_unparsed,
                table,
                name,
            )
    return raw_df.withColumns(casts)


def _is_non_empty(column: str) -> Column:
    return col(column).cast("string") != ""


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> list[str]:
    """Return a message for each missing field or incompatible type, including nested fields."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {column.name.lower(): column.dataType for column in actual}
        mismatches = []
        for column in expected:
            name = f"{path}.{column.name}"
            if column.name in actual_types:
                mismatches += _find_schema_mismatches(
                    actual_types[column.name], column.dataType, name
                )
            else:
                mismatches.append(f"required column {name} is missing")
        return mismatches
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(actual.elementType, expected.elementType, path)
    is_compatible = (
        actual == expected
        or (isinstance(expected, IntegralType) and isinstance(actual, IntegralType))
        or (isinstance(expected, DoubleType) and isinstance(actual, NumericType))
        or (
            isinstance(expected, TimestampType) and isinstance(actual, TimestampNTZType)
        )
    )
    if is_compatible:
        return []
    return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
