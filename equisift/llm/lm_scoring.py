"""Score a corpus with a distributed n-gram language model trained on that same corpus.

The corpus is split into blocks of a few megabytes. Each block sends its distinct n-grams and local
training counts to shards partitioned by fingerprint. Each shard sums the counts and returns the
totals that each block requested. The block then builds only the part of the backoff automaton it
can reach and uses it to score its tokens. No counts are pruned.

A frequent n-gram is sent once per block. To limit the fan-in per shard, the blocks of a large
corpus are hash-partitioned into regions, which merge their requests and forward them level by
level in a tree aggregation.

N-grams are identified by 64-bit fingerprints, as is usual for large models. With a trillion
distinct n-grams, about one in twenty million collides with another and shares its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from equisift.llm import planes
from equisift.llm.arrays import row_sums, run_starts, text_slices, unpack
from equisift.llm.automaton import END, BackoffAutomaton, Smoothing, ngram_fingerprints
from equisift.llm.frames import materialize, text_or_empty
from equisift.llm.words import split_words

BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 1_000_000

# Approximate maximum fan-in: the number of blocks or regions that one shard serves.
ASKERS_PER_SHARD = 4_096

_END_FINGERPRINT = np.uint64(0x9E3779B97F4A7C15)

# A block's fingerprints are a raw uint64 array. All other binary columns use `planes` compression.
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, tokens binary, fingerprints binary,"
    " n_tokens long, train_tokens long"
)
_REQUESTS_SCHEMA = "block long, shard long, fingerprints binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, n_seen long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame, held_out: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and an end token is appended.
    Returns one row per document with doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under the add-one unigram model) and score (log10
    probability under the automaton).

    A null or empty text contains only the end token. A null `held_out` is treated as true. Ids are
    passed through, and duplicate rows are counted and scored separately. With no training data,
    all tokens are unknown and all scores are 0. A text longer than a block is not split. Empty
    input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        text_or_empty(),
    )
    blocks = texts.mapInArrow(
        partial(_tokenize_into_blocks, BLOCK_BYTES), _BLOCKS_SCHEMA
    )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    corpus_stats = blocks.agg(count("*"), F.sum("n_tokens"), F.sum("train_tokens"))
    n_blocks, n_tokens, train_tokens = corpus_stats.fillna(0).first()

    levels = _levels(n_blocks, n_tokens)
    totals = [
        _compute_corpus_counts(blocks, n, levels) for n in range(1, smoothing.order + 1)
    ]
    (n_words,) = totals[0].agg(F.sum("n_seen")).fillna(0).first()

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, train_tokens, n_words, smoothing)

    responses = reduce(DataFrame.unionByName, totals).drop("n_seen")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )


class _AggregationLevel(NamedTuple):
    """Region count and shards per region at one tree level. The last level has a single region."""

    n_regions: int
    n_shards: int


def _levels(n_blocks: int, n_tokens: int) -> list[_AggregationLevel]:
    """Plan the aggregation tree, subdividing shards as regions grow to keep shard size bounded."""
    levels = []
    n_regions = max(n_blocks, 1)
    n_shards = 1
    while not levels or n_regions > 1:
        n_regions = math.ceil(n_regions / ASKERS_PER_SHARD)
        n_shards *= n_tokens // (n_regions * n_shards * TOKENS_PER_SHARD) + 1
        levels.append(_AggregationLevel(n_regions, n_shards))
    return levels


def _compute_corpus_counts(
    blocks: DataFrame, n: int, levels: Sequence[_AggregationLevel]
) -> DataFrame:
    """Return corpus-wide training counts for each block's n-grams, one row per block and shard."""
    token_streams = blocks.select("block", "held_out", "tokens", "fingerprints")
    requests = token_streams.mapInArrow(
        partial(_emit_count_requests, n, levels[0].n_shards), _REQUESTS_SCHEMA
    )
    return materialize(_answer(requests, *levels), "ngram-counts").withColumn(
        "n", lit(n)
    )


def _answer(
    requests: DataFrame, level: _AggregationLevel, *higher_levels: _AggregationLevel
) -> DataFrame:
    """Return one row of totals per request. Each region acts as one block at the next level."""
    if not higher_levels:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _TOTALS_SCHEMA
        )
    n_next_shards = higher_levels[0].n_shards

    def merge_requests(shard_requests: pa.Table) -> pa.Table:
        fingerprints, _ = planes.decompress_sorted(shard_requests["fingerprints"])
        ngrams, ngram_indices = np.unique(fingerprints, return_inverse=True)
        counts = np.zeros(len(ngrams), np.int64)
        np.add.at(counts, ngram_indices, _unpack_counts(shard_requests))
        return pa.table(
            _build_shard_requests(
                shard_requests["region"][0], ngrams, counts, n_next_shards
            )
        )

    region = pmod(xxhash64("block"), lit(level.n_regions))
    requests = materialize(requests.withColumn("region", region), "ngram-requests")
    grouped_requests = requests.groupBy("region", "shard")
    responses = _answer(
        grouped_requests.applyInArrow(merge_requests, _REQUESTS_SCHEMA), *higher_levels
    )
    responses = responses.withColumn(
        "coarse", expr(f"shard div {n_next_shards // level.n_shards}")
    )
    responses = materialize(responses, "ngram-counts").groupBy("block", "coarse")
    return grouped_requests.cogroup(responses).applyInArrow(
        _propagate_totals, _TOTALS_SCHEMA
    )


def _tokenize_into_blocks(
    max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes):
        words = split_words(batch["text"])
        tokens = np.insert(words.ids + 1, words.bounds[1:], END)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["held_out"]
                ),
                "tokens": planes.compress(tokens, np.array([0, len(tokens)])),
                "fingerprints": [
                    np.insert(words.fingerprints(), END, _END_FINGERPRINT).tobytes()
                ],
                "n_tokens": [len(tokens)],
                "train_tokens": [int((np.diff(words.bounds) + 1)[is_train].sum())],
            }
        )


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a single-row block into its tokens, token fingerprints and document offsets."""
    tokens, _ = planes.decompress(block["tokens"], np.int32)
    fingerprints, _ = unpack(block["fingerprints"], np.uint64)
    return tokens, fingerprints, np.insert(np.flatnonzero(tokens == END) + 1, 0, 0)


def _emit_count_requests(
    n: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, token_fingerprints, doc_offsets = _decode_block(block)
        *_, (ends, fingerprints) = ngram_fingerprints(tokens, token_fingerprints, n)
        held_out = block["held_out"][0].values.to_numpy(zero_copy_only=False)
        held_out_ngrams = np.sort(
            fingerprints[np.repeat(held_out, np.diff(doc_offsets))[ends]]
        )
        ngrams, counts = np.unique(fingerprints, return_counts=True)
        np.subtract.at(counts, np.searchsorted(ngrams, held_out_ngrams), 1)
        yield _build_shard_requests(block["block"][0], ngrams, counts, n_shards)


def _build_shard_requests(
    requester_id: pa.Scalar, ngrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition the sorted `ngrams` by fingerprint so shard responses align with them."""
    shards = ((ngrams >> np.uint64(33)).astype(np.int64) * n_shards) >> 31
    starts = run_starts(shards)
    offsets = np.append(starts, len(ngrams))
    return pa.record_batch(
        {
            "block": pa.repeat(requester_id, len(starts)),
            "shard": shards[starts],
            "fingerprints": planes.compress_sorted(ngrams, offsets),
            "counts": planes.compress(counts, offsets),
        }
    )


def _unpack_counts(table: pa.Table) -> np.ndarray:
    return planes.decompress(table["counts"], np.int64)[0]


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts across the corpus and return the totals for each request."""
    fingerprints, offsets = planes.decompress_sorted(requests["fingerprints"])
    ngram_indices, ngrams = pd.factorize(fingerprints)
    totals = np.zeros(len(ngrams), np.int64)
    np.add.at(totals, ngram_indices, _unpack_counts(requests))
    return _build_responses(
        requests, totals[ngram_indices], offsets, np.count_nonzero(totals)
    )


def _propagate_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
    """Map the totals for a region shard's merged requests back to the original requests."""
    fingerprints, offsets = planes.decompress_sorted(requests["fingerprints"])
    _, ngram_indices = np.unique(fingerprints, return_inverse=True)
    totals = _unpack_counts(responses.sort_by("shard"))[ngram_indices]
    return _build_responses(
        requests, totals, offsets, responses["n_seen"].to_numpy().sum()
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, n_seen: int
) -> pa.Table:
    """Build one response per request.

    Only the first row carries `n_seen`, a partial count of the distinct n-grams seen in training.
    """
    n_seen_per_row = np.append(n_seen, np.zeros(len(requests) - 1, np.int64))
    columns = {
        "block": requests["block"],
        "shard": requests["shard"],
        "n_seen": n_seen_per_row,
    }
    return pa.table(columns | {"counts": planes.compress(totals, offsets)})


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    train_tokens: int,
    n_words: int,
    smoothing: Smoothing,
) -> pa.Table:
    tokens, fingerprints, doc_offsets = _decode_block(block)
    responses = responses.sort_by("shard")
    ngram_orders = responses["n"].to_numpy()
    counts = [
        _unpack_counts(responses.filter(ngram_orders == n + 1))
        for n in range(smoothing.order)
    ]
    root_mass = train_tokens + n_words + 1
    automaton = BackoffAutomaton(tokens, fingerprints, counts, root_mass, smoothing)
    unigram_log_probs = np.log10((automaton.token_counts + 1) / root_mass)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": np.diff(doc_offsets),
            "n_known": row_sums(automaton.token_counts[tokens] > 0, doc_offsets),
            "train_tokens": np.full(len(doc_offsets) - 1, train_tokens),
            "base_score": row_sums(unigram_log_probs[tokens], doc_offsets, float),
            "score": row_sums(automaton.log_probabilities(tokens), doc_offsets, float),
        }
    )
