"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from equisift.toolkit.scratch import new_scratch_path
from equisift.toolkit.skew import broadcast_if_small

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single value can be several megabytes, so check sizes after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for jobs run inside the `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    Like a checkpoint, the output survives executor loss. Unlike one, it is compressed and supports
    column pruning. Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_id(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample up to `n_rows` rows for model fitting, taking the smallest `doc_id` hashes.

    Large hashes are filtered out first. Otherwise every task would emit its own top `n_rows`.
    """
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sample_fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= sample_fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(n_rows)
    )


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in `keys.key`, keeping all columns."""
    return _join_on_row_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `keys.key`, keeping all columns."""
    return _join_on_row_key(docs, keys, "left_anti")


def apply_dedup_flags(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter documents by deduplication flags (`key`, `kept`), leaving one row per kept key."""
    duplicate_keys = materialize(
        flags.groupBy("key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter(~col("kept") | (col("n_rows") > 1)),
        "duplicates",
    )
    key_col = unique_column_name(docs, "key")
    duplicate_rows = _join_on_row_key(docs, duplicate_keys.filter("kept"), "left_semi")
    deduplicated = (
        duplicate_rows.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return anti_join_keys(docs, duplicate_keys).union(deduplicated)


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    join_keys = broadcast_if_small(keys.select(col("key").alias(key_col)))
    return docs.join(join_keys, row_key() == col(key_col), how)
