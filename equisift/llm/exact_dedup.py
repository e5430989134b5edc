"""Exact deduplication by salted aggregation, using only built-in Spark functions.

Duplicates are aggregated in three stages, each grouping by both the digest and the full text:

1. within each task, before the shuffle;
2. within each salt bucket of a digest, so that no single task receives every copy of a text;
3. across the partial results of a digest's salt buckets.

Only hot digests, whose duplicates have a high row count or total size, are salted. For all other
digests the second stage has already seen every copy, so their text is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
)

from equisift.llm.frames import (
    materialize,
    apply_dedup_flags,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from equisift.toolkit.skew import salted_join

NUM_SALT_BUCKETS = 64

# A digest is hot above 10% of an average task's rows or bytes: at most ten per task by each metric.
_HOT_DIGESTS_PER_TASK = 10

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hexadecimal."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept and digest.

    Among identical texts, the document with the largest id is kept. Different texts are never
    grouped, even if their digests collide. Null and empty texts form one group. Non-null ids take
    precedence over null ids. Rows with the same id and text each count towards `group_size` and
    get the same `kept` flag. Very long texts are compared in full. Empty input returns no rows.
    """
    return _flag_duplicates(docs, digest).select(
        "key.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return one row per distinct text, keeping all columns. See `find_exact_duplicates`."""
    return apply_dedup_flags(docs, _flag_duplicates(docs, digest))


def _flag_duplicates(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    texts = docs.select(
        row_key(), digest(text_or_empty()).alias("digest"), text_or_empty()
    )
    doc_sizes = materialize(
        texts.withColumn("size", octet_length("text")).drop("text"), "digests"
    )
    doc_digests = doc_sizes.drop("size")
    hot = _find_hot_digests(doc_sizes)
    groups = materialize(_combine(texts, hot).drop("text"), "copy-groups")

    # Join on the digest alone where it maps to one text; only collisions also need the text.
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    collisions = materialize(collisions, "shared-digests")
    if collisions.isEmpty():
        matched = salted_join(doc_digests, groups, ["digest"], spread_by=["key"])
    else:
        collision_free_groups = groups.join(collisions, "digest", "left_anti")
        colliding_texts = salted_join(
            texts, collisions, ["digest"], ["key"], "left_semi"
        )
        matched = salted_join(
            doc_digests, collision_free_groups, ["digest"], ["key"]
        ).unionByName(
            salted_join(
                colliding_texts,
                _combine(colliding_texts, hot),
                ["digest", "text"],
                ["key"],
            ).drop("text")
        )
    return matched.withColumn("kept", col("key.doc_id").eqNullSafe(col("keep_id")))


def _find_hot_digests(doc_sizes: DataFrame) -> DataFrame:
    max_hot_digests = _HOT_DIGESTS_PER_TASK * get_shuffle_partitions(
        doc_sizes.sparkSession
    )
    size_aggs = [count("*").alias("n_rows"), F.sum("size").alias("n_bytes")]
    rows_limit, bytes_limit = (
        total / max_hot_digests for total in doc_sizes.agg(*size_aggs).fillna(0).first()
    )
    exceeds_limit = (col("n_rows") > rows_limit) | (col("n_bytes") > bytes_limit)
    hot = (
        doc_sizes.groupBy("digest")
        .agg(*size_aggs)
        .filter(exceeds_limit & (col("n_rows") > 1))
    )
    return broadcast(materialize(hot.select("digest"), "hot-digests"))


def _combine(texts: DataFrame, hot: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct text: digest, text, keep_id and group_size."""
    singletons = texts.select(
        "digest", "text", col("key.doc_id").alias("keep_id"), lit(1).alias("group_size")
    )
    # Salt by partition id so that each task's partial aggregate shuffles a text only once.
    salted = singletons.join(hot, "digest", "left_semi")
    salted = salted.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
    partial_groups = _merge_duplicate_groups(salted, "salt")
    return _merge_duplicate_groups(partial_groups).unionByName(
        _merge_duplicate_groups(singletons.join(hot, "digest", "left_anti"))
    )


def _merge_duplicate_groups(groups: DataFrame, *extra_keys: str) -> DataFrame:
    return groups.groupBy("digest", *extra_keys, "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
