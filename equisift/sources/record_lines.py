"""A splittable JSON layout that allows a single-file snapshot to be read in parallel.

The header line opens the JSON object and its array, and the footer line closes both. Each line in
between holds one record, prefixed with a comma, or with a space for the first record.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    when,
)

from equisift.toolkit.ranking import add_global_row_number

CLOSING_LINE = "]}"

_OPENING_LINE_PATTERN = re.compile(
    r'\{"last_updated": ("(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-f]{4})*"), "stocks": \['
)

# In other layouts a single line may hold the entire file, so only a prefix is inspected.
_MAX_HEADER_LENGTH = 10_000


def format_header_line(last_updated: str) -> str:
    """Return the header line for a file with the given timestamp."""
    return f'{{"last_updated": {json.dumps(last_updated)}, "stocks": ['


@dataclass(frozen=True)
class JsonRecordFile:
    """A snapshot file's timestamp and `records`, with columns `pos` (1-based) and `text` (JSON)."""

    last_updated: str
    n_records: int
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> JsonRecordFile | None:
        """Read a file, returning None if it is truncated or uses a different layout."""
        sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
        lines_df = spark.read.text(path, lineSep="\n").select(
            "value", sort_key.alias("place")
        )
        line = col("value")
        line_prefix = line.substr(1, _MAX_HEADER_LENGTH)
        is_first, is_subsequent = (
            line.startswith(separator + "{") & line.endswith("}") for separator in " ,"
        )
        stats = lines_df.agg(
            min_by(line_prefix, "place").alias("opening"),
            max_by(line_prefix, "place").alias("closing"),
            count_if(is_first | is_subsequent).alias("n_records"),
            count_if(~is_first & ~is_subsequent).alias("n_others"),
            count_if(is_first).alias("n_first"),
            min_by(is_subsequent, when(is_first | is_subsequent, col("place"))).alias(
                "comma_leads"
            ),
        ).first()

        header_match = _OPENING_LINE_PATTERN.fullmatch(stats.opening or "")
        has_valid_envelope = (
            header_match and stats.closing == CLOSING_LINE and stats.n_others == 2
        )
        if not has_valid_envelope or stats.n_first > 1 or stats.comma_leads:
            return None
        json_df = lines_df.filter(is_first | is_subsequent).withColumn(
            "text", substr(line, lit(2))
        )
        records_df = add_global_row_number(
            json_df.drop("value"), ["place"], "pos"
        ).select("pos", "text")
        return cls(json.loads(header_match[1]), stats.n_records, records_df)

    def documents(self, records_per_document: int) -> DataFrame:
        """Batch the records into snapshot documents with columns `file_id` (1-based) and `value`."""
        file_id = expr(f"(pos - 1) div {records_per_document} + 1").alias("file_id")
        records_json = array_join(
            sort_array(collect_list(struct("pos", "text")))["text"], ","
        )
        body = concat(
            lit(format_header_line(self.last_updated)), records_json, lit(CLOSING_LINE)
        )
        return self.records.groupBy(file_id).agg(body.alias("value"))
