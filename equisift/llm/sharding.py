"""Split documents into contiguous shards of near-equal byte size using only Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from equisift.errors import SettingsError
from equisift.llm.frames import materialize, row_key, unique_column_name, text_or_empty
from equisift.llm.prefix_sums import PrefixSums


def assign_shards(docs: DataFrame, n_shards: int, seed: int | None = None) -> DataFrame:
    """Add `size`, `shard` and `slot` columns to the documents.

    A document's size is its UTF-8 byte length plus one for a separator. Documents are ordered by
    ID, their cumulative size is split into `n_shards` equal byte ranges, and each document is
    assigned to the range containing its midpoint. Each shard is therefore within one document's
    size of the mean. `slot` is the zero-based position within the shard. The texts are shuffled
    once, and the output is ordered by shard and slot.

    With a `seed`, the order is random but reproducible, as needed for training, and duplicate rows
    are placed independently. Numbering the duplicates costs one extra shuffle of the texts.

    Null text has size 1, and null IDs sort first. Rows with the same ID are ordered by text hash,
    and duplicate rows each get a slot. A very long document or a small table can leave shards
    empty. An input column that collides with a new one is preserved with a leading underscore.
    """
    if n_shards < 1:
        raise SettingsError("n_shards must be at least 1")
    for name in docs.columns:
        if name.lower() in ("size", "shard", "slot"):
            docs = docs.withColumnRenamed(name, unique_column_name(docs, name.lower()))
    key_col, count_col, byte_offset_col, row_offset_col = (
        unique_column_name(docs, name)
        for name in ("key", "one", "bytes_before", "rows_before")
    )
    size = octet_length(text_or_empty()).cast("long") + 1
    sized_df = docs.withColumns(
        {key_col: row_key(), "size": size, count_col: lit(1).cast("long")}
    )
    if seed is not None:
        occurrence = row_number().over(Window.partitionBy(key_col).orderBy(count_col))
        random_key = xxhash64(lit(seed), key_col, occurrence).alias("draw")
        sized_df = sized_df.withColumn(key_col, struct(random_key, key_col))
    narrow_df = materialize(sized_df.select(key_col, "size", count_col), "sizes")
    prefix_sums = PrefixSums(
        narrow_df, key_col, {byte_offset_col: "size", row_offset_col: count_col}
    )

    # Double the midpoint to keep it an integer; use decimal so multiplying by n_shards cannot overflow.
    doubled_midpoint = (2 * col(byte_offset_col) + col("size")).cast("decimal(20, 0)")
    doubled_total = lit(max(2 * prefix_sums.total("size"), 1))
    shard = call_function("div", doubled_midpoint * n_shards, doubled_total).cast("int")
    start_rows = _shard_start_rows(
        prefix_sums.apply(narrow_df).withColumn("shard", shard),
        row_offset_col,
        n_shards,
    )
    return (
        prefix_sums.apply(sized_df)
        .withColumn("shard", shard)
        .withColumn("slot", col(row_offset_col) - start_rows[col("shard")])
        .drop(key_col, count_col, byte_offset_col, row_offset_col)
    )


def _shard_start_rows(
    sharded_df: DataFrame, row_offset_col: str, n_shards: int
) -> Column:
    """Return an array column with the offset of each shard's first row."""
    start_by_shard = dict(
        sharded_df.groupBy("shard").agg(F.min(row_offset_col)).collect()
    )
    return from_json(
        lit(str([start_by_shard.get(s, 0) for s in range(n_shards)])), "array<long>"
    )


def write_shards(docs: DataFrame, n_shards: int, output_path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each shard's files in slot order."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_path)
