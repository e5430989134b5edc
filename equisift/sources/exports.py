"""Export snapshots for downstream consumers as a single JSON file or as flat JSON Lines.

Both formats are built from *lines*: the rows of `explode_stock_records`, where an empty stock list
is represented by one placeholder row with `pos` 0. Missing values are written as null, and
non-ASCII characters are escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    nullif,
    stack,
    struct,
    to_json,
    when,
)

from equisift.errors import InputError
from equisift.sources.record_lines import (
    CLOSING_LINE,
    JsonRecordFile,
    format_header_line,
)
from equisift.sources.schemas import (
    SNAPSHOT_LINE_SCHEMA,
    STOCK_RECORD_SCHEMA,
    create_empty_df,
)
from equisift.sources.snapshots import (
    JSON_WRITE_OPTIONS,
    NOT_AVAILABLE,
    reporting_failure,
)
from equisift.sources.versions import get_current_version, new_version
from equisift.toolkit import files


def write_lines(lines: DataFrame, location: str) -> None:
    """Overwrite the JSON Lines at a location. Rows store their position, so no shuffle is needed."""
    with reporting_failure(location), new_version(
        lines.sparkSession, location
    ) as version:
        lines.select(*SNAPSHOT_LINE_SCHEMA.names).write.options(
            **JSON_WRITE_OPTIONS
        ).json(version.path)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the JSON Lines at a location in parallel splits; return an empty DataFrame if absent."""
    version = get_current_version(spark, location)
    if version is None:
        return create_empty_df(spark, SNAPSHOT_LINE_SCHEMA)
    return spark.read.schema(SNAPSHOT_LINE_SCHEMA).json(version.path, mode="FAILFAST")


def write_single_file(lines: DataFrame, path: str) -> None:
    """Overwrite a file with one run's lines as `{"last_updated": ..., "stocks": [...]}`.

    `last_updated` is the run's latest timestamp. Records are serialised in parallel. A file can
    have only one writer, so a single task sorts them on disk and streams them out, one per line,
    without holding the full list in memory.
    """
    is_record = col("pos") > 0
    sort_key = struct("file_id", "pos")
    max_last_updated = F.max(nullif("last_updated", lit(NOT_AVAILABLE)))
    last_updated, first_key = lines.agg(
        max_last_updated, F.min(when(is_record, sort_key))
    ).first()
    file_id, pos = first_key or (0, 0)
    separator = when((col("file_id") == file_id) & (col("pos") == pos), " ").otherwise(
        ","
    )
    record_json = concat(
        separator, to_json(struct(*STOCK_RECORD_SCHEMA.names), JSON_WRITE_OPTIONS)
    )
    records = (
        lines.filter(is_record)
        .select(lit(1), record_json, sort_key)
        .toDF("part", "text", "place")
    )

    header = format_header_line(last_updated or NOT_AVAILABLE)
    header_footer = stack(*map(lit, (2, 0, header, 2, CLOSING_LINE))).alias(
        "part", "text"
    )
    header_footer_df = lines.sparkSession.range(1, numPartitions=1).select(
        header_footer
    )
    output_df = records.unionByName(
        header_footer_df, allowMissingColumns=True
    ).repartition(1)
    with reporting_failure(path), files.replacing_file(
        lines.sparkSession, path
    ) as staging_path:
        output_df.sortWithinPartitions("part", "place").select("text").write.options(
            compression="none", maxRecordsPerFile=0
        ).text(staging_path)


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file from `write_single_file` in parallel splits, as (pos, last_updated, record...).

    An empty stock list yields one row with `pos` 0, and a truncated file raises `InputError`.
    Use `read_snapshot` for files in any other JSON layout.
    """
    record_file = JsonRecordFile.read(spark, path)
    if record_file is None:
        raise InputError(f"{path} is not an exported snapshot, or is incomplete")
    records = record_file.records
    if not record_file.n_records:
        records = spark.range(1, numPartitions=1).selectExpr(
            "id AS pos", "string(null) AS text"
        )
    record = from_json("text", STOCK_RECORD_SCHEMA, {"mode": "FAILFAST"})
    parsed = records.withColumns(
        {"last_updated": lit(record_file.last_updated), "record": record}
    )
    return parsed.select("pos", "last_updated", "record.*")
