"""Select documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log
probability ratio of its n-grams. Taking the top weights after adding Gumbel noise samples without
replacement (Xie et al., 2023, "Data Selection for Language Models via Importance Resampling").

Log values are stored as fixed-point integers scaled by 1000, so sums are order-independent. The
texts are scanned twice, to count n-grams and to compute weights, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    when,
)

from equisift.errors import SettingsError
from equisift.llm.arrays import offsets_to_row_indices, text_slices
from equisift.llm.crc import crc32
from equisift.llm.frames import (
    ROW_KEY_TYPE,
    materialize,
    row_key,
    text_or_empty,
    semi_join_keys,
)
from equisift.llm.words import ALPHANUMERIC, WordBatch, split_words
from equisift.toolkit.ranking import add_global_row_number

# Caps the per-bucket counts collected to the driver and the broadcast log ratios at 8 MB each.
MAX_BUCKETS = 1 << 20

# N-grams are built for this many words at a time, regardless of text length.
WORDS_PER_BLOCK = 1 << 19

_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to `max_words` words into buckets using CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise SettingsError(
                f"n-grams need a word or more, and 1 to {MAX_BUCKETS} buckets"
            )

    def buckets(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram in the batch, in chunks."""
        word_text_indices = offsets_to_row_indices(words.bounds)
        word_buckets = crc32(words.vocabulary) % self.n_buckets
        for block_start in range(0, len(words.ids), WORDS_PER_BLOCK):
            starts = np.arange(
                block_start, min(block_start + WORDS_PER_BLOCK, len(words.ids))
            )
            text_indices = word_text_indices[starts]
            ngram_ids = words.ids[starts]
            ngram_vocab = words.vocabulary
            yield text_indices, word_buckets[ngram_ids]
            for n_words in range(1, self.max_words):
                in_bounds = starts + n_words < words.bounds[text_indices + 1]
                starts = starts[in_bounds]
                text_indices = text_indices[in_bounds]
                next_word_ids = words.ids[starts + n_words]
                ngram_ids, ngram_vocab = _extend_ngrams(
                    ngram_ids[in_bounds], ngram_vocab, next_word_ids, words.vocabulary
                )
                yield text_indices, (crc32(ngram_vocab) % self.n_buckets)[ngram_ids]

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across all texts. Each task emits only its totals."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_buckets, np.int64)
            for batch in text_slices(batches):
                for _, buckets in self.buckets(
                    split_words(batch["text"], ALPHANUMERIC)
                ):
                    totals += np.bincount(buckets, minlength=self.n_buckets)
            nonzero_buckets = np.flatnonzero(totals)
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": totals[nonzero_buckets]}
            )

        partial_counts = docs.select(text_or_empty()).mapInArrow(
            count_partition, "bucket long, n long"
        )
        bucket_totals = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
        return counts


def _extend_ngrams(
    ngram_ids: np.ndarray,
    ngram_vocab: pa.Array,
    next_word_ids: np.ndarray,
    vocabulary: pa.Array,
) -> tuple[np.ndarray, pa.Array]:
    """Append a word to each n-gram and return the new n-gram ids and their vocabulary."""
    encoded = pa.array(
        ngram_ids.astype(np.int64) << 32 | next_word_ids
    ).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    prefixes = ngram_vocab.take(distinct_pairs >> 32)
    last_words = vocabulary.take(distinct_pairs & 0xFFFFFFFF)
    return encoded.indices.to_numpy(), pc.binary_join_element_wise(
        prefixes, last_words, b" "
    )


@dataclass(frozen=True)
class TargetModel:
    """Importance model. `gains` holds each bucket's target-to-source log ratio, scaled by 1000."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> TargetModel:
        """Fit on the `text` of both corpora with add-one smoothing. An empty corpus is uniform."""
        source_counts = ngrams.count(docs) + 1
        target_counts = ngrams.count(target) + 1
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return cls(ngrams, np.floor(_LOG_RATIO_SCALE * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `n_words`, `n_features` and `weight` (floored mean log ratio)."""
        ngrams = self.ngrams
        log_ratios = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words = split_words(batch["text"], ALPHANUMERIC)
                n_features, log_ratio_sums = np.zeros((2, len(batch)), np.int64)
                for text_indices, buckets in ngrams.buckets(words):
                    n_features += np.bincount(text_indices, minlength=len(batch))
                    np.add.at(log_ratio_sums, text_indices, log_ratios.value[buckets])
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "n_words": np.diff(words.bounds),
                        "n_features": n_features,
                        "weight": log_ratio_sums // np.maximum(n_features, 1),
                    }
                )

        schema = f"key {ROW_KEY_TYPE}, n_words long, n_features long, weight long"
        return docs.select(row_key(), text_or_empty()).mapInArrow(
            compute_weights, schema
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Sample `percent` of the documents with at least `min_words` words, rounding down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise SettingsError("a draw takes 0 to 100 percent")

    def noise(self) -> Column:
        """Return Gumbel noise scaled by 1000, seeded by id so task retries are deterministic."""
        digest = sha2(concat_ws(":", lit(self.seed), "doc_id"), 256)
        uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return floor(-_LOG_RATIO_SCALE * ln(-ln(uniform)))


def rank_samples(
    docs: DataFrame, model: TargetModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `weigh` columns, `score` and `rank` (null if not sampled).

    Ranks start at 1 in descending score order. Ties are broken by ascending id, nulls last. Rows
    with the same id, including null, get the same noise; duplicate rows are counted and ranked
    separately. A text that is null or has no words gets weight 0, very long texts are processed in
    full, block by block, and empty input returns no rows. Only `doc_id` and `text` are read.
    """
    weights = model.weigh(docs).select("key.doc_id", "*")
    scored = materialize(
        weights.withColumn("score", col("weight") + config.noise()), "importance"
    )
    is_eligible = col("n_words") >= config.min_words
    sample_size = scored.filter(is_eligible).count() * config.percent // 100

    order = [desc("score"), asc_nulls_last("doc_id"), col("key.text_hash")]
    ranked = add_global_row_number(scored.filter(is_eligible), order, "rank")
    ranked = ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def resample(
    docs: DataFrame, model: TargetModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows selected by `rank_samples` and any duplicates of them, keeping all columns."""
    return semi_join_keys(
        docs, rank_samples(docs, model, config).filter(col("rank").isNotNull())
    )
