"""Read CSV files with headers, splitting them across tasks where it is safe to do so.

A quoted value may contain a line break, so a task that starts mid-file cannot tell whether a line
starts a record. Spark therefore reads such files in multiline mode, with one task per file. Most
files, especially price histories, have one record per line. A parallel pre-scan of the lines
verifies this, and the files are then parsed in input splits according to their size.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

log = logging.getLogger(__name__)

# RFC 4180 quoting. An explicit line separator preserves line breaks inside values.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# These options skip the pre-scan: either the caller has chosen the read mode, or the lines cannot
# be validated as plain text.
_RECORD_FRAMING_OPTIONS = {
    "multiline",
    "quote",
    "escape",
    "linesep",
    "encoding",
    "charset",
    "comment",
}


def read_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files as string columns. If the header ends in CRLF, assume that all lines do."""
    reader = create_csv_reader(spark, path, options)
    df = reader.csv(path)
    if any(name.endswith("\r") for name in df.columns):
        return reader.option("lineSep", "\r\n").csv(path)
    return df


def create_csv_reader(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrameReader:
    """Create a reader for a CSV file, or a directory of files with the same header.

    A header mismatch between files fails the read instead of misaligning columns. `options` are
    Spark CSV options. Setting `multiLine` skips the pre-scan for values with line breaks.
    """
    user_options = {name.lower(): value for name, value in (options or {}).items()}
    multiline = bool(
        user_options.keys() & _RECORD_FRAMING_OPTIONS
    ) or not _is_splittable_by_line(spark, path, user_options)
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline, enforceSchema=False)
    return reader.options(**user_options)


def _is_splittable_by_line(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> bool:
    """Check that all lines are validly quoted and none is whitespace-only (split reads skip those)."""
    separator = options.get("sep", options.get("delimiter", ",")).replace(r"\t", "\t")
    if len(separator) != 1:
        return False
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+)'
    line = col("value")
    has_invalid_quoting = line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\r?\z"
    )
    lines = spark.read.options(**options).text(path, lineSep="\n")
    if lines.filter(has_invalid_quoting | line.rlike(r"\A[\x00-\x20]++\z")).isEmpty():
        return True
    log.info("Not every line of %s is a record, so each file is read by one task", path)
    return False
