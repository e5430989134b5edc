"""Tests for shard assignment against a cumulative sum computed in plain Python."""

import zlib
from collections import Counter
from random import Random

import pytest

from equisift.errors import SettingsError
from equisift.llm import queries
from equisift.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import as_if_large, get_executed_plan

RNG = Random(2)
ROWS = [(n * 7, generate_text(RNG, RNG.randint(1, 80)) + "é") for n in range(400)]


def size_in_bytes(text):
    return len((text or "").encode()) + 1


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS, ROWS[:3], []], ids=len)
def test_assigns_each_document_to_shard_containing_its_midpoint(spark, rows):
    with as_if_large(spark):
        sharded_rows = (
            assign_shards(documents(spark, rows), 16).orderBy("shard", "slot").collect()
        )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    ids = [(row.doc_id is not None, row.doc_id) for row in sharded_rows]
    assert ids == sorted(ids)

    total = sum(size_in_bytes(text) for _, text in rows)
    offset = 0
    shard_counts = Counter()
    for row in sharded_rows:
        shard = (2 * offset + size_in_bytes(row.text)) * 16 // (2 * total)
        assert (row.size, row.shard, row.slot) == (
            size_in_bytes(row.text),
            shard,
            shard_counts[shard],
        )
        assert row.key == row["a.b"] == row["_size"] == row["_shard"] == "mine"
        offset += row.size
        shard_counts[shard] += 1


def test_written_shard_sizes_are_balanced_within_one_document(spark, tmp_path):
    write_shards(documents(spark, ROWS), 5, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(stored_df, "doc_id", "text") == Counter(ROWS)
    sizes = dict(stored_df.groupBy("shard").sum("size").collect())
    assert sizes.keys() == set(range(5))
    max_doc_size = max(size_in_bytes(text) for _, text in ROWS)
    assert all(
        abs(size - sum(sizes.values()) / 5) <= max_doc_size for size in sizes.values()
    )


def test_plan_has_one_shuffle_and_no_single_partition_exchange(spark, sample_dir):
    plan = get_executed_plan(
        assign_shards(spark.read.parquet(f"{sample_dir}/documents.parquet"), 16)
    )
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan for keyword in ("SinglePartition", "Python", "Arrow")
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(SettingsError):
        assign_shards(documents(spark, ROWS), 0)


def test_seeded_order_separates_duplicates_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ROWS * 2)
    sharded_df = assign_shards(docs, 16, seed=1)
    assert sharded_df.groupBy("doc_id", "shard").count().filter(
        "count > 1"
    ).count() < 0.15 * len(ROWS)
    assert bag(sharded_df) == bag(assign_shards(docs.repartition(5), 16, seed=1))
    assert bag(sharded_df, "doc_id", "text") == Counter(ROWS * 2)


def test_query_shards_sample_by_byte_size(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    total = sum(size_in_bytes(text) for _, text in rows)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, text in rows:
        size = size_in_bytes(text)
        checksum = zlib.crc32((text or "").encode())
        shard = (2 * offset + size) * 16 // (2 * total)
        expected.append(
            (doc_id, size, checksum, "bytes", shard, shard_counts[shard], None)
        )
        offset += size
        shard_counts[shard] += 1
    assert bag(queries.balanced_shards(spark, sample_dir)) == Counter(expected)
