"""Test importance resampling against Python and SQL reference implementations."""

import hashlib
import math
import zlib
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from equisift import SettingsError
from equisift.llm import importance, queries
from equisift.llm.crc import crc32
from equisift.llm.importance import (
    SamplingConfig,
    HashedNgrams,
    TargetModel,
    rank_samples,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_sorted

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_sample(rows, target_texts, ngrams, config):
    def hash_ngrams(text):
        words = split_words(text, WORD_PATTERN)
        sizes = range(1, ngrams.max_words + 1)
        word_ngrams = (
            words[i : i + n] for n in sizes for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % ngrams.n_buckets
            for ngram in word_ngrams
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_raw = raw_counts.total() + ngrams.n_buckets
    n_target = target_counts.total() + ngrams.n_buckets
    ratios = {
        b: (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in raw_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        hash_input = str(config.seed) if doc_id is None else f"{config.seed}:{doc_id}"
        uniform = (
            int(hashlib.sha256(hash_input.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        is_eligible = len(split_words(text, WORD_PATTERN)) >= config.min_words
        (eligible if is_eligible else ineligible).append(
            (doc_id, len(log_ratios), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    sample_size = len(eligible) * config.percent // 100
    ranked = enumerate(eligible + ineligible, start=1)
    return Counter(
        (*row, rank if rank <= sample_size else None) for rank, row in ranked
    )


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


@given(
    st.lists(
        st.binary(max_size=12) | st.binary(min_size=120, max_size=300), max_size=20
    )
)
@example([b"", b""])
def test_vectorized_crc32_matches_zlib(values):
    assert crc32(pa.array([b"cut off", *values])[1:]).tolist() == list(
        map(zlib.crc32, values)
    )


@pytest.mark.parametrize(
    ("ngrams", "draw", "block"),
    [
        (HashedNgrams(), SamplingConfig(), 1 << 19),
        (
            HashedNgrams(max_words=3, n_buckets=64),
            SamplingConfig(percent=100, min_words=0, seed=1),
            97,
        ),
        (HashedNgrams(max_words=1, n_buckets=1), SamplingConfig(percent=0), 1000),
    ],
)
def test_sample_matches_python_reference(spark, spread_out, ngrams, draw, block):
    rng = Random(3)
    rows = [
        (n, generate_text(rng, n % 50).title().replace("a ", "a,_é-"))
        for n in range(300)
    ]
    rows += EDGE_CASE_ROWS
    target_texts = [
        None,
        "",
        *(generate_text(rng, 40, vocabulary=30) for _ in range(20)),
    ]
    docs = documents(spark, rows)
    with mock.patch.object(importance, "WORDS_PER_BLOCK", block):
        result = rank_samples(
            docs, TargetModel.fit(docs, make_text_df(spark, target_texts), ngrams), draw
        )
    assert bag(result, *COLUMNS) == reference_sample(rows, target_texts, ngrams, draw)


def test_breaks_score_ties_by_smallest_id(spark):
    docs = documents(
        spark, [(doc_id, "same text") for doc_id in (5, None, -1, 3, 9, 4)]
    )
    model = TargetModel(HashedNgrams(), np.zeros(10_000, np.int64))
    with mock.patch.object(SamplingConfig, "noise", lambda _: lit(0)):
        result = rank_samples(docs, model, SamplingConfig(percent=59, min_words=2))
    assert collect_sorted(result.dropna(subset="rank"), "rank", "doc_id") == [
        (1, -1),
        (2, 3),
        (3, 4),
    ]


def test_sample_favors_target_distribution_and_keeps_full_rows(spark):
    rng = Random(5)

    def generate_target_text():
        return generate_text(rng, 60, vocabulary=40).replace("o", "y").replace("i", "q")

    rows = [
        (n, generate_target_text() if n % 5 == 0 else generate_text(rng, 60))
        for n in range(500)
    ]
    docs = documents(spark, rows)
    model = TargetModel.fit(
        docs, make_text_df(spark, [generate_target_text() for _ in range(200)])
    )
    sampled_df = resample(docs, model, SamplingConfig(percent=10))
    assert bag(sampled_df) < bag(docs) and sampled_df.count() == 50
    assert sampled_df.filter("doc_id % 5 = 0").count() >= 35


def test_handles_empty_corpus_and_empty_target(spark):
    rows = [(n, generate_text(Random(n), 30)) for n in range(8)]
    empty_df = documents(spark, [])
    docs = documents(spark, rows)
    assert resample(empty_df, TargetModel.fit(empty_df, docs)).count() == 0
    result = rank_samples(docs, TargetModel.fit(docs, empty_df))
    assert bag(result, *COLUMNS) == reference_sample(
        rows, [], HashedNgrams(), SamplingConfig()
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: HashedNgrams(0),
        lambda: HashedNgrams(2, 1 << 21),
        lambda: SamplingConfig(101),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(SettingsError):
        build()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.target_draw(spark, sample_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_same_rows(result.toArrow(), run_sql(queries.TARGET_DRAW_SQL, sample_dir))
