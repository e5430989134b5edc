"""PII detection and redaction using regex patterns and a semi-Markov conditional random field.

The patterns match well-formed email and IP addresses, card numbers and international phone numbers.
The model covers what they miss: obfuscated addresses, national phone numbers, social security
numbers, credentials, names, street addresses and bank accounts. Every run of up to
`MAX_ENTITY_TOKENS` consecutive tokens is a candidate span. A candidate is pruned only if the fitted
weights prove that it cannot be part of the best segmentation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, regexp_extract

from equisift.llm.arrays import text_slices
from equisift.llm.frames import sample_by_id, text_or_empty
from equisift.llm.pii_examples import PII_KINDS, generate_labelled_sentences
from equisift.llm.pii_features import (
    CHECKSUM_TYPES,
    Tokens,
    checksum_feature,
    summary_features,
)
from equisift.llm.pii_patterns import Span, find_pattern_spans
from equisift.llm.pii_words import WORD_CLASSES
from equisift.llm.semi_crf import CandidateSegments, Segment, SemiCrf

MAX_ENTITY_TOKENS = 16

_NAME_PREFIX_WORDS = [
    word for name in ("title", "greeting", "given") for word in WORD_CLASSES[name]
]

# Passages serve as non-PII context in the training examples, so exclude any that may contain PII.
_PII_CONTEXT_PATTERN = re.compile(
    r"[0-9@]|[\[(]at[\])]|name is"
    r"|\b(?:mrs?|ms|dr|doctor|prof|professor|dot|password|secret|token|api_key|bearer)\b"
    rf"|\b(?:{'|'.join(_NAME_PREFIX_WORDS)})\.? (?-i:[A-Z])",
    re.ASCII | re.IGNORECASE,
)

# Small enough for the scores of one slice to fit in the CPU cache.
_SLICE_BYTES = 256 << 10

# Longer texts are tagged in overlapping chunks of this many characters.
STRETCH_CHARS = 256 << 10

# A span's features use four preceding and two following tokens, and a chunk may end mid-token.
_TOKENS_BEFORE = 4
_TOKENS_AHEAD = MAX_ENTITY_TOKENS + 3

# Well above the float32 rounding error in a sum of weights.
_ROUNDING_TOLERANCE = 1e-2

_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by": pa.string()}
    )
)

# (start token index, exclusive end token index, features)
_CandidateSpan = tuple[int, int, np.ndarray]


class PiiModel:
    """A PII tagger trained on labelled texts. Every span's kind must be in `PII_KINDS`."""

    def __init__(self, labelled_texts: Iterable[tuple[str, Sequence[Span]]]) -> None:
        labelled_texts = list(labelled_texts)
        tokens = Tokens([text for text, _ in labelled_texts])
        self._vocabulary = tokens.repeated_words()
        runs_by_text = [[] for _ in labelled_texts]
        bounds = tokens.bounds.tolist()
        for run in self._runs(tokens, prune=False):
            runs_by_text[tokens.text[run[0]]].append(run)
        examples = (
            (
                _build_lattice(runs, start, end),
                _spans_to_segments(tokens, start, end, spans),
            )
            for runs, (start, end), (_, spans) in zip(
                runs_by_text, pairwise(bounds), labelled_texts
            )
        )
        self._crf = SemiCrf(len(PII_KINDS), examples)

        features, weights = self._crf.feature_weights()
        self._features = pd.Index(np.array(features, np.uint64))
        self._weights = weights.astype(np.float32)
        self._needed = [
            self._needed_score(tokens, n + 1) for n in range(MAX_ENTITY_TOKENS)
        ]

    def tag(self, text: str) -> list[Span]:
        """Return the entities in the model's best segmentation, without pattern matching."""
        return self.tag_all([text])[0]

    def tag_all(self, texts: Sequence[str]) -> list[list[Span]]:
        """Tag a batch of texts. Equivalent to calling `tag` on each one, but much faster."""
        tokens = Tokens([text if len(text) <= STRETCH_CHARS else "" for text in texts])
        entities = [
            [] if len(text) <= STRETCH_CHARS else self._tag_long(text) for text in texts
        ]
        for start, end, runs in _group_overlapping_spans(
            self._runs(tokens, prune=True), tokens
        ):
            entities[tokens.text[start]] += self._decode(tokens, start, end, runs)
        return entities

    def spans(self, text: str) -> list[tuple[str, int, int, str]]:
        """Return all pattern matches, plus the model entities that they do not fully cover."""
        return _merge_pattern_matches(text, self.tag(text))

    def redact(self, text: str) -> str:
        """Replace each span with `[KIND]`. Overlapping spans are merged under the first's kind."""
        return _redact_text(text, self.tag(text))

    def _tag_long(self, text: str) -> list[Span]:
        """Tag a long text in overlapping chunks, with the same result as tagging it in one pass.

        Only groups of candidates that fit entirely in a chunk are decoded; the next chunk starts
        before the remaining ones. A chunk grows only if a single token or group fills it.
        """
        entities, offset, chunk_size, min_start = [], 0, STRETCH_CHARS, 0
        while True:
            tokens, is_last = Tokens(
                [text[offset : offset + chunk_size]]
            ), offset + chunk_size >= len(text)
            limit = resume_at = (
                math.inf if is_last else len(tokens.text) - _TOKENS_AHEAD
            )
            candidates = [
                run
                for run in self._runs(tokens, prune=True)
                if min_start <= run[0] < limit
            ]
            for start, end, runs in _group_overlapping_spans(candidates, tokens):
                if end >= limit:
                    resume_at = start
                    break
                entities += self._decode(tokens, start, end, runs, offset)
            if is_last:
                return entities
            if resume_at > _TOKENS_BEFORE:
                offset += int(tokens.start[resume_at - _TOKENS_BEFORE])
                chunk_size, min_start = STRETCH_CHARS, _TOKENS_BEFORE
            else:
                chunk_size, min_start = 2 * chunk_size, max(min_start, resume_at)

    def _decode(
        self,
        tokens: Tokens,
        start: int,
        end: int,
        runs: Sequence[_CandidateSpan],
        offset: int = 0,
    ) -> list[Span]:
        # Include the next token, which is outside any entity, so the transition to it is scored.
        end = min(end + 1, tokens.bounds[tokens.text[start] + 1])
        starts, ends = (
            (positions[start:end] + offset).tolist()
            for positions in (tokens.start, tokens.end)
        )
        segments = self._crf.best_entities(
            _build_lattice(runs, start, end), end - start
        )
        return [
            Span(PII_KINDS[label - 1], starts[i], ends[j - 1])
            for i, j, label in segments
        ]

    def _runs(self, tokens: Tokens, prune: bool) -> Iterator[_CandidateSpan]:
        """Yield candidate spans. With `prune`, skip those that cannot be in a best segmentation."""
        start_features, end_features = tokens.edge_features(self._vocabulary)
        if prune:
            boundary_scores = _BoundaryScores(
                self._score(start_features), self._score(end_features)
            )
        for length, summaries in tokens.summaries(MAX_ENTITY_TOKENS):
            uniques, codes = _factorize(summaries)
            content_features = summary_features(uniques, length)
            starts = np.arange(len(codes))
            if prune:
                margins = self._score(content_features) - self._needed[length - 1]
                starts = boundary_scores.hopeful_starts(margins, codes, length)
            starts = _filter_candidate_starts(tokens, starts, length)
            if not len(starts):
                continue
            boundary_features = [
                start_features[:, starts],
                end_features[:, starts + length - 1],
            ]
            detail_features = tokens.detail_features(starts, length)
            features = np.vstack(
                [
                    *boundary_features,
                    content_features[:, codes[starts]],
                    detail_features,
                ]
            )
            if prune:
                thresholds = (
                    self._crf.least_winning_scores(length) - _ROUNDING_TOLERANCE
                )
                is_viable = (self._score(features) >= thresholds).any(axis=1)
                starts = starts[is_viable]
                features = features[:, is_viable]
            yield from zip(starts.tolist(), (starts + length).tolist(), features.T)

    def _score(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights per label for each column of `features`."""
        scores = np.zeros((features.shape[1], self._weights.shape[1]), np.float32)
        uniques, codes = _factorize(features.ravel())
        weights = self._weights.take(self._features.get_indexer(uniques) + 1, axis=0)
        for row_codes in codes.reshape(features.shape):
            scores += weights.take(row_codes, axis=0)
        return scores

    def _needed_score(self, train_tokens: Tokens, length: int) -> np.ndarray:
        """Return the per-label pruning threshold for spans of this length, before detail features.

        A span scoring below it cannot be selected even with the highest-scoring detail features.
        Only detail features that occur in the training examples have nonzero weights.
        """
        starts = _filter_candidate_starts(
            train_tokens, np.arange(len(train_tokens.text) - length + 1), length
        )
        *detail_features, _ = train_tokens.detail_features(starts, length)
        detail_features.append(checksum_feature(np.array(CHECKSUM_TYPES)))
        max_detail_score = sum(
            self._score(row[None]).max(axis=0, initial=0) for row in detail_features
        )
        return (
            self._crf.least_winning_scores(length)
            - max_detail_score
            - _ROUNDING_TOLERANCE
        ).astype(np.float32)


class _BoundaryScores:
    """Each token's score contribution, per entity label, as the first or last token of a span."""

    def __init__(self, start_scores: np.ndarray, end_scores: np.ndarray) -> None:
        self._by_first = start_scores[:, 1:]
        self._by_last = end_scores[:, 1:]
        label_scores = np.array([self._by_first.T, self._by_last.T], order="C")
        mean_scores = label_scores.sum(axis=2, keepdims=True) / max(
            len(start_scores), 1
        )
        label_scores -= mean_scores
        self._usual, (self._first_gain, self._last_gain) = mean_scores.sum(
            axis=(0, 2)
        ), label_scores.max(1)

    def hopeful_starts(
        self, margins: np.ndarray, codes: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the span starts where `margins[codes]` plus boundary scores is >= 0 for any label.

        An upper bound from each token's maximum gain over the mean scores prunes most spans for
        all labels at once.
        """
        upper_bounds = (margins[:, 1:] + self._usual).max(axis=1).take(codes)
        upper_bounds += self._first_gain[: len(codes)]
        upper_bounds += self._last_gain[length - 1 :]
        starts = np.flatnonzero(upper_bounds >= -_ROUNDING_TOLERANCE)
        boundary_scores = self._by_first[starts] + self._by_last[starts + length - 1]
        return starts[(margins[codes[starts], 1:] + boundary_scores >= 0).any(axis=1)]


def train_pii_model(
    docs: DataFrame, n_sentences: int = 4_000, n_passages: int = 500
) -> PiiModel:
    """Train a model on `n_sentences` synthetic examples, with context from `n_passages` documents.

    Documents are sampled by hash. Each provides a short passage, dropped if it may contain PII.
    """
    passage = regexp_extract(text_or_empty(), r"(?:\S{1,20}\s){8,24}", 0).alias(
        "passage"
    )
    passages = sample_by_id(docs.select("doc_id", passage), n_passages).collect()
    contexts = [
        row.passage for row in passages if not _PII_CONTEXT_PATTERN.search(row.passage)
    ]
    return PiiModel(generate_labelled_sentences(contexts, n_sentences))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per document with its `doc_id` and detected PII `spans`.

    Each span has `kind`, `start`, `end` and `by` ("pattern" or "model"). Offsets are in code
    points, end-exclusive. Spans are sorted by kind and then start, and spans of different kinds
    may overlap. Null or empty texts have no spans; very long texts are tagged in full, chunk by
    chunk. IDs are passed through, so they may be null or duplicated. No shuffle is required, and
    empty input produces empty output.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long, by: string>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_pattern_matches(*tagged) for tagged in _tag_entities(texts, model)],
            _SPANS_TYPE,
        )

    return docs.select("doc_id", find_spans(_valid_utf8_text()).alias("spans"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in the `text` column with placeholders. Null texts stay null."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [_redact_text(*tagged) for tagged in _tag_entities(texts, model)]
        return pc.if_else(texts.is_null(), texts, pa.array(redacted, texts.type))

    return docs.withColumn("text", redact_texts(_valid_utf8_text()))


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _tag_entities(texts: pa.Array, model: PiiModel) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its predicted entities, treating nulls as empty strings."""
    for batch in text_slices(
        [pa.record_batch({"text": texts.fill_null("")})], _SLICE_BYTES
    ):
        batch_texts = batch["text"].to_pylist()
        yield from zip(batch_texts, model.tag_all(batch_texts))


def _merge_pattern_matches(
    text: str, entities: Sequence[Span]
) -> list[tuple[str, int, int, str]]:
    matches = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    model_spans = [span for span in entities if 0 in covered[span.start : span.end]]
    merged = [(*span, "pattern") for span in matches] + [
        (*span, "model") for span in model_spans
    ]
    return sorted(merged, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def _redact_text(text: str, entities: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        _merge_pattern_matches(text, entities), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the unique values and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _filter_candidate_starts(
    tokens: Tokens, starts: np.ndarray, length: int
) -> np.ndarray:
    """Keep the starts whose span of `length` tokens does not cross a text boundary."""
    return starts[tokens.text[starts] == tokens.text[starts + length - 1]]


def _group_overlapping_spans(
    runs: Iterable[_CandidateSpan], tokens: Tokens
) -> Iterator[tuple[int, int, list[_CandidateSpan]]]:
    """Yield (start token, end token, spans) per group of overlapping or adjacent spans in a text."""
    group, end = [], 0
    for run in sorted(runs, key=lambda run: run[0]):
        if group and (run[0] > end or tokens.text[run[0]] != tokens.text[end - 1]):
            yield group[0][0], end, group
            group = []
        group.append(run)
        end = max(end, run[1])
    if group:
        yield group[0][0], end, group


def _build_lattice(
    runs: Iterable[_CandidateSpan], start: int, end: int
) -> list[CandidateSegments]:
    """Group candidates by last token, shortest first, with token indices relative to `start`."""
    lattice = [CandidateSegments([], []) for _ in range(start, end)]
    for run_start, run_end, features in sorted(runs, key=lambda run: -run[0]):
        lattice[run_end - start - 1].starts.append(run_start - start)
        lattice[run_end - start - 1].features.append(features.tolist())
    return lattice


def _spans_to_segments(
    tokens: Tokens, start: int, end: int, spans: Sequence[Span]
) -> list[Segment]:
    segments = []
    starts = tokens.start[start:end]
    ends = tokens.end[start:end]
    for span in spans:
        if token_indices := np.flatnonzero(
            (starts < span.end) & (span.start < ends)
        ).tolist():
            segments.append(
                Segment(
                    token_indices[0],
                    token_indices[-1] + 1,
                    PII_KINDS.index(span.kind) + 1,
                )
            )
    return segments
