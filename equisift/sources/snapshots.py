"""Publish and read the JSON snapshots that deliver screening results to the dashboard.

A snapshot consists of one or more documents `{"last_updated": ..., "stocks": [...]}`, ordered by
`file_id`. In Spark, each document is represented as a row (file_id, run_date, body).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    get,
    isnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from equisift.errors import PublishError
from equisift.functions.numbers import nan_to_null
from equisift.sources.record_lines import JsonRecordFile
from equisift.sources.schemas import (
    INPUT_SCHEMAS,
    SNAPSHOT_DOCUMENT_SCHEMA,
    STOCK_RECORD_SCHEMA,
    create_empty_df,
)
from equisift.sources.versions import Version, get_current_version, new_version
from equisift.toolkit import files
from equisift.toolkit.ranking import add_global_row_number

log = logging.getLogger(__name__)

# The snapshot timestamp format, and the placeholder for a missing timestamp or symbol.
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
NOT_AVAILABLE = "N/A"

RECORDS_PER_DOCUMENT = 10_000

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "\u0004end of document"

# Captures everything up to the next NaN token that is not inside a JSON string.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


@contextmanager
def reporting_failure(location: str) -> Iterator[None]:
    """Re-raise write failures as `PublishError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError) as error:
        raise PublishError(
            f"the snapshot at {location} was not replaced: {error}"
        ) from error


def publish_snapshot(
    stocks: DataFrame,
    order_by: str,
    location: str,
    run_time: datetime,
    run_date: date | None = None,
    records_per_document: int = RECORDS_PER_DOCUMENT,
    **notes: object,
) -> str:
    """Publish `stocks` as the current snapshot at `location` and return the new version's path.

    Documents are bounded in size and written in parallel. Empty input still produces one document
    with an empty array. Readers see the previous snapshot until the new one is committed.

    The snapshot is timestamped with `run_time` and assigned to `run_date`, which defaults to the
    date of `run_time`. `notes` are stored as commit metadata for the next run to read.
    """
    spark = stocks.sparkSession
    run_date = run_date or run_time.date()
    with reporting_failure(location):
        documents_df = _batch_into_documents(
            stocks, order_by, records_per_document
        ).select(
            "file_id",
            lit(run_time.strftime(TIME_FORMAT)).alias("last_updated"),
            "stocks",
        )
        with new_version(
            spark, location, run_date=run_date.isoformat(), **notes
        ) as version:
            documents_df.write.partitionBy("file_id").options(
                **JSON_WRITE_OPTIONS
            ).json(version.path)
    log.info("Published the snapshot of %s to %s", run_time, version.path)
    return version.path


def _batch_into_documents(stocks: DataFrame, order_by: str, size: int) -> DataFrame:
    record = struct(*_build_record_columns(prefix=""))
    entries_df = add_global_row_number(
        stocks.select(order_by, record.alias("record")), [order_by], "_pos"
    )
    entries_df = entries_df.select(
        (floor((col("_pos") - 1) / size) + 1).alias("file_id"),
        struct("_pos", "record").alias("entry"),
    )
    placeholder_df = stocks.sparkSession.range(1, 2, numPartitions=1).toDF("file_id")
    return (
        entries_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(sort_array(collect_list("entry"))["record"].alias("stocks"))
    )


def _build_record_columns(prefix: str) -> list[Column]:
    """Return the columns of a stock record, replacing NaN with null."""
    columns = []
    for field in STOCK_RECORD_SCHEMA:
        value = col(prefix + field.name)
        is_double = isinstance(field.dataType, DoubleType)
        columns.append((nan_to_null(value) if is_double else value).alias(field.name))
    return columns


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents of the current snapshot at `location`, or of a single JSON file.

    An exported file is split into documents no larger than published ones. Any other file is read
    as a single document. If the location has no snapshot, the result is empty.
    """
    if files.is_file(spark, location):
        return _with_run_date(_read_file_documents(spark, location), None)
    if version := get_current_version(spark, location):
        return read_snapshot_version(spark, version)
    return create_empty_df(spark, INPUT_SCHEMAS["snapshot_files"])


def _read_file_documents(spark: SparkSession, path: str) -> DataFrame:
    record_file = JsonRecordFile.read(spark, path)
    if record_file and record_file.n_records:
        return record_file.documents(RECORDS_PER_DOCUMENT)
    return spark.read.text(path, wholetext=True).withColumn("file_id", lit(1))


def read_snapshot_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read the documents of a specific published snapshot version."""
    return _with_run_date(
        spark.read.text(version.path, wholetext=True), version.notes["run_date"]
    )


def _with_run_date(documents_df: DataFrame, run_date: str | None) -> DataFrame:
    return documents_df.select(
        col("file_id").cast("long"),
        lit(run_date).cast("date").alias("run_date"),
        col("value").alias("body"),
    )


def filter_latest_run(documents_df: DataFrame) -> DataFrame:
    """Return the latest run's documents, with no fallback to older runs if they are unreadable."""
    run_date = documents_df.agg(F.max("run_date")).first()[0]
    return documents_df.filter(col("run_date").eqNullSafe(lit(run_date)))


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each `body` into a `document` struct, keeping `body` only where parsing fails.

    `from_json` ignores trailing content after the first value. To detect it, the body is parsed
    as the first element of an array whose second element is a sentinel. The parser reaches the
    sentinel only if the body is one complete JSON object with nothing after it.
    """
    body = col("body")
    sanitized_body = regexp_replace(body, _UNQUOTED_NAN_PATTERN, "$1null")
    sentinel = json.dumps({"last_updated": _END_SENTINEL})
    wrapped_body = concat(
        lit("["),
        when(body.contains("NaN"), sanitized_body).otherwise(body),
        lit(f",{sentinel}]"),
    )
    schema = f"array<{SNAPSHOT_DOCUMENT_SCHEMA.simpleString()}>"
    parsed = from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)

    pair = col("_pair")
    is_complete = (F.size(pair) == 2) & (get(pair, 1)["last_updated"] == _END_SENTINEL)
    # The explode blocks predicate pushdown, so downstream filters do not parse the body again.
    return (
        documents_df.withColumn("_pair", explode(array(parsed)))
        .withColumn("document", when(is_complete, get(pair, 0)))
        .withColumn("body", when(isnull("document"), body))
        .drop("_pair")
    )


def get_unreadable_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from `parse_documents` to quarantine, with the failure reason."""
    reason = when(length("body") > 0, "malformed").otherwise("empty")
    return parsed_df.filter(col("document").isNull()).select(
        "file_id", "run_date", reason.alias("reason"), "body"
    )


def explode_stock_records(
    parsed_df: DataFrame, mark_empty_lists: bool = False
) -> DataFrame:
    """Explode `parse_documents` output into one typed row per stock, with a 1-based array `pos`.

    With `mark_empty_lists`, a valid document with no stocks produces one row with `pos` 0.
    """
    explode_fn = posexplode_outer if mark_empty_lists else posexplode
    exploded_df = parsed_df.filter(col("document").isNotNull()).select(
        "file_id",
        "run_date",
        coalesce("document.last_updated", lit(NOT_AVAILABLE)).alias("last_updated"),
        explode_fn("document.stocks").alias("index", "stock"),
    )
    pos = zeroifnull(col("index") + 1).cast("long").alias("pos")
    return exploded_df.select(
        "file_id", pos, "run_date", "last_updated", *_build_record_columns("stock.")
    )


def assign_global_positions(records_df: DataFrame) -> DataFrame:
    """Renumber `pos` across all documents in one snapshot's `explode_stock_records` output."""
    numbered_df = add_global_row_number(records_df, ["file_id", "pos"], "_pos")
    return numbered_df.select(
        "last_updated", col("_pos").alias("pos"), *STOCK_RECORD_SCHEMA.names
    )
