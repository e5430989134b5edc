"""A logistic regression classifier for document quality, using style features and marker words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, bool_and, broadcast, col, when

from equisift.llm.arrays import (
    offsets_to_row_indices,
    pack,
    row_sums,
    text_slices,
    translate,
    unpack,
)
from equisift.llm.frames import materialize, sample_by_id, text_or_empty
from equisift.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    byte_class,
    extend_fingerprints,
    split_words,
)

MAX_EXAMPLES = 20_000

# Number of feature-hashing slots for markers. All markers also feed shared aggregate features.
MARKER_SLOTS = 128

# Marker Bloom filter parameters. The false positive rate is 3 in 10 million at 100,000 entries.
_BLOOM_FILTER_BITS = 1 << 24
_BLOOM_FILTER_NUM_HASHES = 4

# A marker is a word or stem that occurs mostly in bad documents, to a statistically significant
# degree. Stems are prefixes of these byte lengths; a trailing space denotes a whole word.
_STEM_BYTES = (4, 5, 6, 7, 8, 32)
_MIN_MARKER_PURITY = 0.8

# The regression assigns little weight to false positive markers, so a few are harmless.
_EXPECTED_FALSE_MARKERS = 10

# Good texts may use a stem occasionally. It counts as frequent if repeated at this rate or higher.
_FREQUENT_TERM_RATE = 0.005

_STEM_COUNTS_SCHEMA = "word binary, dwells boolean, n_docs long, n_bad long"

_L2_PENALTY = 0.1

# Uppercase letters, digits, sentence punctuation, other symbols and line breaks.
_CHARACTER_CLASSES = tuple(
    map(
        byte_class,
        (rb"[A-Z]", rb"[0-9]", rb"[.,;:?]", rb"[!#$%&*+/<=>@\[-`{-~]", rb"\n"),
    )
)


@dataclass(frozen=True)
class MarkerBloomFilter:
    """A Bloom filter of marker stems, with its bit array stored in `pool`."""

    pool: np.ndarray = field(
        default_factory=lambda: np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    )

    def slots(self, stems: pa.Array) -> np.ndarray:
        """Return each stem's feature slot, or -1 if the stem is not in the filter."""
        stems = pc.dictionary_encode(stems)
        cell_indices, bit_masks = _bloom_filter_positions(stems.dictionary)
        is_nonempty = pc.binary_length(stems.dictionary).to_numpy() > 0
        is_member = is_nonempty & (self.pool[cell_indices] & bit_masks).all(axis=0)
        return np.where(is_member, cell_indices[0] % MARKER_SLOTS, -1)[
            stems.indices.to_numpy()
        ]


@dataclass(frozen=True)
class DocumentClassifier:
    """A linear model over style, aggregate marker, and per-slot presence and frequency features."""

    markers: MarkerBloomFilter
    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each text is good, or NaN for a text with no words."""
        words = split_words(texts, ALPHANUMERIC)
        scores = (
            _features(texts, words, self.markers).astype(float) @ self.weights
            + self.bias
        )
        return np.where(np.diff(words.bounds) > 0, scores, np.nan)


def train_classifier(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DocumentClassifier:
    """Train the classifier on at most `max_examples` labelled documents, sampled by id hash.

    `labels_df` has `doc_id` and a boolean `is_good`. Null labels are ignored, as are labels whose
    document is missing or has no words. Texts are deduplicated, and a text is bad if any of its
    labels is. Unless both classes are present, the model returns log odds of 0.

    Marker selection runs twice: on all examples, then on those the first model predicts as good.
    Few bad examples remain in the second pass, so words specific to a rare type of bad text become
    statistically significant.
    """
    sampled_labels_df = sample_by_id(
        labels_df.select("doc_id", "is_good").dropna(), max_examples
    )
    examples_df = materialize(
        docs_df.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels_df), "doc_id")
        .filter(col("text").rlike(r"[0-9A-Za-z\P{ASCII}]"))
        .groupBy("text")
        .agg(bool_and("is_good").alias("is_good")),
        "examples",
    )
    bad_fraction = _negative_label_fraction(examples_df)
    if not 0 < bad_fraction < 1:
        empty_text = pa.array([""])
        weights = (
            0 * _features(empty_text, split_words(empty_text), MarkerBloomFilter())[0]
        )
        return DocumentClassifier(MarkerBloomFilter(), weights, 0.0)

    model = _fit_classifier(
        examples_df,
        _select_marker_words(examples_df, bad_fraction, MarkerBloomFilter()),
    )
    predicted_good_df = materialize(
        examples_df.mapInArrow(
            partial(_filter_predicted_good, model), examples_df.schema
        ),
        "passed",
    )
    remaining_bad_fraction = _negative_label_fraction(predicted_good_df)
    if not 0 < remaining_bad_fraction < 1:
        return model
    markers = _select_marker_words(
        predicted_good_df, remaining_bad_fraction, model.markers
    )
    return (
        model
        if np.array_equal(markers.pool, model.markers.pool)
        else _fit_classifier(examples_df, markers)
    )


def _negative_label_fraction(examples_df: DataFrame) -> float:
    return examples_df.agg(avg((~col("is_good")).cast("int"))).first()[0] or 0.0


def _fit_classifier(
    examples_df: DataFrame, markers: MarkerBloomFilter
) -> DocumentClassifier:
    features_df = examples_df.mapInArrow(
        partial(_featurize_batches, markers), "is_good boolean, features binary"
    )
    table = features_df.toArrow().sort_by(
        [("features", "ascending"), ("is_good", "ascending")]
    )
    features = unpack(table["features"], np.float32)[0].reshape(len(table), -1)
    return DocumentClassifier(
        markers, *_fit_logistic(features, table["is_good"].to_numpy())
    )


def _filter_predicted_good(
    model: DocumentClassifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(model.log_odds(batch["text"]) >= 0)
        for batch in text_slices(batches)
    )


def _select_marker_words(
    examples_df: DataFrame, bad_fraction: float, existing_markers: MarkerBloomFilter
) -> MarkerBloomFilter:
    """Return a copy of the filter with new markers, selected by a Chernoff bound on purity."""
    counts_df = examples_df.mapInArrow(_count_document_frequencies, _STEM_COUNTS_SCHEMA)
    counts_df = (
        counts_df.groupBy("word", "dwells")
        .sum("n_docs", "n_bad")
        .toDF(*counts_df.columns)
    )
    counts_df = materialize(counts_df, "word-counts")
    n_docs, n_bad = col("n_docs"), col("n_bad")
    log_likelihood_ratio = sum(
        when(n > 0, n * F.log(n / n_docs / prior)).otherwise(0.0)
        for n, prior in ((n_bad, bad_fraction), (n_docs - n_bad, 1 - bad_fraction))
    )
    is_significant = log_likelihood_ratio > log(
        counts_df.count() / _EXPECTED_FALSE_MARKERS
    )
    markers_df = counts_df.filter(
        (n_bad >= max(_MIN_MARKER_PURITY, bad_fraction) * n_docs) & is_significant
    )
    cell_masks = markers_df.select("word").mapInArrow(
        _hash_stem_batches, "cell long, bits long"
    )
    cell_masks = cell_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bit_array = existing_markers.pool.copy()
    bit_array[cell_masks["cell"].to_numpy()] |= cell_masks["bits"].to_numpy()
    return MarkerBloomFilter(bit_array)


def _hash_stem_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_indices, bit_masks = _bloom_filter_positions(batch["word"])
        yield pa.record_batch({"cell": cell_indices.ravel(), "bits": bit_masks.ravel()})


def _bloom_filter_positions(stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit cell index and the bit mask for each hash function and stem."""
    hashes = map(xxhash.xxh3_64_intdigest, stems.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(hashes, np.uint64, len(stems)).view(np.int64)
    positions = (
        hashes + np.arange(_BLOOM_FILTER_NUM_HASHES)[:, None] * (hashes >> 32 | 1)
    ) & (_BLOOM_FILTER_BITS - 1)
    return positions >> 6, 1 << (positions & 63)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        is_bad = ~batch["is_good"].to_numpy(zero_copy_only=False)
        for stems in map(pc.dictionary_encode, _generate_stems(words.vocabulary)):
            doc_indices, stem_ids, term_counts = _count_term_frequencies(
                stems.indices.to_numpy()[words.ids], words.bounds
            )
            is_frequent = _is_frequent_term(
                term_counts, np.diff(words.bounds)[doc_indices]
            )
            for frequent_only, mask in ((False, term_counts > 0), (True, is_frequent)):
                unique_ids, inverse = np.unique(stem_ids[mask], return_inverse=True)
                counts = {
                    "word": stems.dictionary.take(unique_ids),
                    "dwells": np.full(len(unique_ids), frequent_only),
                    "n_docs": np.bincount(inverse),
                    "n_bad": np.bincount(
                        inverse[is_bad[doc_indices[mask]]], minlength=len(unique_ids)
                    ),
                }
                yield pa.record_batch(counts).filter(pc.not_equal(counts["word"], b""))


def _is_frequent_term(term_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return term_counts >= np.maximum(2, _FREQUENT_TERM_RATE * n_words)


def _generate_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield each word's stem per stem length; empty if a shorter stem covered the whole word."""
    terminated_words = pc.binary_join_element_wise(vocabulary, b"", b" ")
    for prev_length, length in pairwise((0, *_STEM_BYTES)):
        is_new = pc.greater(pc.binary_length(terminated_words), prev_length)
        yield pc.if_else(is_new, pc.binary_slice(terminated_words, 0, length), b"")


def _featurize_batches(
    markers: MarkerBloomFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        features = _features(
            batch["text"], split_words(batch["text"], ALPHANUMERIC), markers
        )
        packed_features = pack(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )
        yield pa.record_batch(
            {"is_good": batch["is_good"], "features": packed_features}
        )


def _count_term_frequencies(
    term_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term id and count of each distinct (document, term) pair."""
    pairs, term_counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, term_counts


def _features(
    texts: pa.Array, words: WordBatch, markers: MarkerBloomFilter
) -> np.ndarray:
    """Build one feature row per text, with values from about 0 to 1 (or 2 for markers)."""
    data, offsets = unpack(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    doc_indices, word_ids, term_counts = _count_term_frequencies(
        words.ids, words.bounds
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_indices, term_counts)
    ratios = [
        *(
            row_sums(translate(data, char_class), offsets, np.uint32) / n_bytes
            for char_class in _CHARACTER_CLASSES
        ),
        row_sums(word_lengths <= 3, words.bounds) / n_words,
        np.maximum(max_term_counts - 1, 0) / n_words,
    ]
    style_features = [
        *np.sqrt(ratios),
        _count_repeated_trigrams(words) / n_words,
        np.bincount(doc_indices, minlength=len(texts)) / n_words,
        np.log1p(row_sums(word_lengths, words.bounds) / n_words) / 3,
        n_words**-0.5,
    ]
    slot_counts = np.zeros((len(texts), MARKER_SLOTS), np.float32)
    is_marker = np.zeros(len(words.vocabulary), bool)
    for vocab_slots in map(markers.slots, _generate_stems(words.vocabulary)):
        slots = vocab_slots[word_ids]
        np.add.at(
            slot_counts,
            (doc_indices[slots >= 0], slots[slots >= 0]),
            term_counts[slots >= 0],
        )
        is_marker |= vocab_slots >= 0
    # Also aggregate across markers, so each benefits from the others' training examples.
    marker_counts = row_sums(is_marker[words.ids], words.bounds)
    aggregate_features = [
        _is_frequent_term(marker_counts, n_words),
        np.sqrt(marker_counts / n_words),
    ]
    columns = [
        np.column_stack([*style_features, *aggregate_features]),
        slot_counts > 0,
        _is_frequent_term(slot_counts, n_words[:, None]),
    ]
    return np.hstack(columns, dtype=np.float32)


def _count_repeated_trigrams(words: WordBatch) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram in the same text."""
    doc_indices = offsets_to_row_indices(words.bounds)
    ids = words.ids.astype(np.uint64)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = extend_fingerprints(
        extend_fingerprints(ids[starts], ids[starts + 1]), ids[starts + 2]
    )
    keys = np.sort(
        doc_indices[starts] << 40 | (trigrams >> np.uint64(24)).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.bounds) - 1
    )


def _fit_logistic(
    features: np.ndarray, is_good: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression to convergence, using Newton's method with step halving."""
    design = np.column_stack([features, np.ones(len(features))])
    signs = np.where(is_good, 1.0, -1.0)
    weights = np.zeros(design.shape[1])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (design @ coefs)).sum()
            + _L2_PENALTY * coefs @ coefs / 2
        )

    prev_loss = np.inf
    while loss(weights) < prev_loss:
        prev_loss = loss(weights)
        error_prob = np.exp(-np.logaddexp(0, signs * (design @ weights)))
        gradient = _L2_PENALTY * weights - design.T @ (signs * error_prob)
        hessian = (
            design.T * (error_prob * (1 - error_prob))
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
