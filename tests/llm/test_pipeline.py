"""Tests for each pipeline stage, run on the sample data with synthetic test cases added."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import count, count_distinct

import corpus_pipeline
from equisift.llm.frames import materialize
from equisift.llm.queries import table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    read_sample_rows,
    split_words,
)
from tests.support import make_df

CLEAN, COPY, NEAR_COPY, LEAK, JUNK, NULLS = range(10**6, 10**6 + 6)


def generate_synthetic_rows(data_dir):
    """Generate synthetic documents by shuffling words from high-quality, non-toxic sample documents."""
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    words = [
        w for n, *label in labels[:40] if label == [1, 0] for w in texts[n].split(" ")
    ]
    clean, other = (" ".join(Random(seed).sample(words, 300)) for seed in (1, 2))
    (benchmark_text,) = max(
        read_sample_rows(data_dir, "benchmark", "text"), key=lambda row: len(row[0])
    )
    synthetic_texts = [
        clean,
        clean,
        f"{clean} one more",
        f"{other} {benchmark_text}",
        "BUY!! NOW$$$ " * 80,
    ]
    rows = [
        (n, text, "en", "src0", len(text))
        for n, text in enumerate(synthetic_texts, CLEAN)
    ]
    return [*rows, (NULLS,)]


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    docs = table(spark, sample_dir, "documents")
    docs = docs.union(make_df(spark, docs.schema, generate_synthetic_rows(sample_dir)))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, sample_dir), name)
    return results


def test_each_filter_removes_expected_documents(stages):
    remaining_ids = {
        name: {n for (n,) in bag(stages[name], "doc_id") if n >= CLEAN}
        for name in stages
    }
    assert remaining_ids["quality"] == {CLEAN, COPY, NEAR_COPY, LEAK}
    assert remaining_ids["near_dedup"] == {CLEAN, LEAK}
    assert remaining_ids["decontamination"] == {CLEAN}


def test_stages_do_not_modify_retained_rows(stages):
    *stage_dfs, sharded_df = stages.values()
    assert all(docs.columns == stage_dfs[0].columns for docs in stage_dfs)
    raw, filtered, deduplicated, decontaminated, mixed = map(bag, stage_dfs)
    assert (
        raw > filtered > deduplicated > decontaminated
        and decontaminated.total() > 0.6 * raw.total()
    )
    # The weights of 20 similarly sized sources sum to 55, so the top weight gets 5 * 20 / 55 = 1.8 epochs.
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert bag(sharded_df, *stage_dfs[0].columns) == mixed

    def count_words(rows):
        return sum(len(split_words(text)) for _, text, *_ in rows.elements())

    assert count_words(mixed) == pytest.approx(count_words(decontaminated), rel=0.03)


def test_repeated_documents_get_unique_slots(stages):
    positions = bag(stages["sharding"], "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions.elements())
    assert positions == Counter(
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    )


def test_repeated_documents_are_spread_across_shards(stages):
    counts_df = (
        stages["sharding"].groupBy("doc_id").agg(count("*"), count_distinct("shard"))
    )
    docs_by_shard_count = Counter(
        n_shards for _, n_rows, n_shards in counts_df.collect() if n_rows == 2
    )
    assert docs_by_shard_count[2] > 5 * docs_by_shard_count[1]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", EDGE_CASE_ROWS[3:]),
        ("near_dedup", set(EDGE_CASE_ROWS)),
        ("decontamination", EDGE_CASE_ROWS),
        ("mixing", EDGE_CASE_ROWS),
        ("sharding", EDGE_CASE_ROWS),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, sample_dir, name, kept
):
    docs = documents(spark, EDGE_CASE_ROWS, ", lang string, source string")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    passthrough_values = (None, None, *["mine"] * (len(docs.columns) - 4))
    rows = Counter(tuple(row)[: len(docs.columns)] for row in result.collect())
    assert rows == Counter((*row, *passthrough_values) for row in kept)


def test_empty_input_returns_no_rows_and_intermediate_outputs_are_removed(
    spark, sample_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
    new_prefixes = [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    ]
    assert [name for name in new_prefixes if name != "rdd"] == ["sharding"]
