"""Vectorised tokenisation of text batches, and token span features encoded as 64-bit hashes.

A token is a sequence of letters and digits, or any other single non-whitespace character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from equisift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    row_sums,
)
from equisift.llm.pii_patterns import is_card_number, is_iban
from equisift.llm.pii_words import WORD_CLASSES

# Token forms (coarse word shapes). Each `_PUNCTUATION` character has its own, numbered after these.
_EDGE, _NUMBER, _MIXED, _LOWER, _CAPITAL, _AT, _DOT, _SYMBOL = range(8)
_PUNCTUATION = ".,:-_@+/=()[]<\"'"

# Span summary bit layout: one bit per token form, these two flags, then the gap and digit counts.
_LARGE_PART, _LINE_BREAK = 1 << 30, 1 << 31
_GAPS_SHIFT, _DIGITS_SHIFT = 32, 48
_LETTER_SHAPE_MASK = 1 << _MIXED | 1 << _LOWER | 1 << _CAPITAL

# Odd base of the polynomial hash that combines a feature's few small integer components.
_BASE = np.uint64(0x9E3779B97F4A7C15)

_ENCODING = "utf-32-le"
_SPELLED_OUT_SYMBOLS = pa.array([word.encode(_ENCODING) for word in ("at", "dot")])

# Class IDs start at 1. The last entry (index -1) maps words without a class to 0.
_WORD_CLASS_VOCABULARY = pa.array(
    [word.encode(_ENCODING) for words in WORD_CLASSES.values() for word in words]
)
_WORD_CLASS_IDS = np.array(
    [n for n, words in enumerate(WORD_CLASSES.values(), 1) for _ in words] + [0]
)

# Which checksum a span passes, if any.
CHECKSUM_TYPES = _NO_CHECK, _CARD_CHECK, _IBAN_CHECK = range(3)

# Initialised lazily. A `functools.cache` function would be pickled to the tasks by reference only.
_CHARACTER_TABLES: list[np.ndarray] = []


class Tokens:
    """A tokenised batch of texts, stored in flat arrays.

    Text `i` has the tokens `bounds[i]:bounds[i + 1]`. `start` and `end` hold each token's
    character offsets within its text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(["", *texts, ""]).encode(_ENCODING, "surrogatepass")
        code_points = np.frombuffer(joined, np.uint32)
        if not _CHARACTER_TABLES:
            _CHARACTER_TABLES[:] = _get_character_tables()
        form_table, lowercase_table = _CHARACTER_TABLES
        forms = form_table.take(code_points)
        in_token = forms != _EDGE
        in_word = in_token & (forms <= _CAPITAL)
        starts = np.flatnonzero(in_token[1:] & ~(in_word[1:] & in_word[:-1])) + 1
        lengths = (
            np.flatnonzero(in_token[:-1] & ~(in_word[1:] & in_word[:-1])) + 1 - starts
        )

        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(starts, text_offsets)
        self.text = offsets_to_row_indices(self.bounds)
        self.start = starts - text_offsets[self.text]
        self.end = self.start + lengths
        self._gap = ~in_token[starts - 1]
        self._opens_line = np.zeros(len(starts) + 1, bool)
        self._opens_line[
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        ] = True

        code_points, forms, token_offsets = (
            code_points[in_token],
            forms[in_token],
            lengths_to_offsets(lengths),
        )
        self.words = pack(lowercase_table.take(code_points), token_offsets)
        n_digits, n_capitals = (
            row_sums(forms == form, token_offsets) for form in (_NUMBER, _CAPITAL)
        )
        self._digits = code_points[forms == _NUMBER].tobytes().decode(_ENCODING)
        self._digit_bounds = lengths_to_offsets(n_digits)

        symbol_index = (
            pc.index_in(self.words, _SPELLED_OUT_SYMBOLS).fill_null(-1).to_numpy()
        )
        conditions = [n_digits == lengths, n_digits > 0, symbol_index >= 0]
        self._form = np.select(
            conditions, [_NUMBER, _MIXED, _AT + symbol_index], forms[token_offsets[:-1]]
        ).astype(int)
        three_digit_tokens = np.flatnonzero((self._form == _NUMBER) & (lengths == 3))
        values = (
            code_points[token_offsets[three_digit_tokens, None] + np.arange(3)]
            - ord("0")
        ) @ [100, 10, 1]
        self._is_large = np.zeros(len(starts), bool)
        self._is_large[three_digit_tokens] = values > 255
        length_bucket = np.select(
            conditions[:2], [np.minimum(lengths, 20), np.minimum(lengths // 8, 3)]
        )
        self._shape = self._form << 8 | length_bucket << 1 | self._is_large
        is_mixed_case = np.minimum(n_capitals, lengths - n_digits - n_capitals) > 2
        self._look = np.minimum(lengths // 6, 3) << 1 | is_mixed_case

    def repeated_words(self) -> pa.Array:
        """Return words that occur more than once. The rest serve as out-of-vocabulary examples."""
        words, counts = self.words.value_counts().flatten()
        return words.filter(pc.greater(counts, 1))

    def edge_features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the span-start and span-end feature matrices, each with one column per token."""
        form = _normalize_case_shapes(self._form)
        gap = self._gap
        shift = self._beside
        vocab_id = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy() + 2
        word = np.where((form >= _LOWER) & (form <= _DOT), vocab_id, 0)
        word_class = _WORD_CLASS_IDS[
            pc.index_in(self.words, _WORD_CLASS_VOCABULARY).fill_null(-1).to_numpy()
        ]
        prev_word = prev2_word = prev_class = np.zeros_like(word)
        for offset in range(-4, 0):
            neighbour = shift(word, offset)
            prev_word, prev2_word = np.where(neighbour, neighbour, prev_word), np.where(
                neighbour, prev_word, prev2_word
            )
            prev_class = np.where(neighbour, shift(word_class, offset), prev_class)

        class_and_form = word_class << 8 | self._form
        next_has_same_form = shift(self._form, 1) == self._form
        prev_form = shift(form, -1)
        next_form = shift(form, 1)
        next2_form = shift(form, 2)
        no_gap_after = shift(~gap, 1)
        next_word = shift(word, 1)
        ends_line = self._opens_line[1:]
        start_features = [
            _hash_feature("first", form, self._look),
            _hash_feature("opening", form, no_gap_after, next_form),
            _hash_feature("lead", prev_word),
            _hash_feature("lead and left", prev_word, prev_form),
            _hash_feature("lead and first", prev_word, prev_form, form),
            _hash_feature("lead and look", prev_word, self._look),
            _hash_feature("two words before", prev2_word, prev_word),
            _hash_feature("two forms before", shift(form, -2), prev_form),
            _hash_feature("left", prev_form, gap, shift(~gap, -1) & ~gap),
            _hash_feature("lead class", prev_class, prev_form >= _SYMBOL, self._form),
            _hash_feature("opening classes", class_and_form, shift(self._form, 1)),
            _hash_feature("second class", self._form, shift(class_and_form, 1)),
        ]
        end_features = [
            _hash_feature("last", form),
            _hash_feature("closing", prev_form, gap, form),
            _hash_feature("last word", np.where(self.end - self.start < 4, word, 0)),
            _hash_feature("next word", np.where(next_word, next_word, shift(word, 2))),
            _hash_feature(
                "right", no_gap_after, ends_line, shift(self._form, 1).clip(0, _SYMBOL)
            ),
            _hash_feature(
                "runs on", no_gap_after & shift(~gap, 2) & (next2_form < _SYMBOL)
            ),
            _hash_feature("last class", class_and_form),
            _hash_feature("goes on alike", self._form, next_has_same_form & ~ends_line),
        ]
        return np.array(start_features), np.array(end_features)

    def summaries(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each span length with a bit-packed summary of the span starting at each token.

        Summaries have low cardinality: many spans share the same value.
        """
        token_bits = 1 << self._form | self._is_large * _LARGE_PART
        continuation_bits = token_bits | self._opens_line[:-1] * _LINE_BREAK
        gaps = self._gap.astype(int) << _GAPS_SHIFT
        span_bits = token_bits
        for length in range(1, min(max_length, len(token_bits)) + 1):
            n_digits = self._digit_bounds[length:] - self._digit_bounds[:-length]
            yield length, span_bits | np.minimum(n_digits, 20) << _DIGITS_SHIFT
            span_bits = (span_bits[:-1] | continuation_bits[length:]) + gaps[length:]

    def detail_features(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the features that depend on token order, with one column per span."""
        token_indices = starts + np.arange(length)[:, None]
        gaps = (
            self._gap[token_indices[1:]].astype(int)
            + self._opens_line[token_indices[1:]]
        )
        forms = self._form[token_indices]
        features = [
            _hash_feature("shape", *self._shape[token_indices], *gaps),
            _hash_feature("form", *_normalize_case_shapes(forms), *gaps),
            _hash_feature(
                "digit groups",
                *np.where(forms == _NUMBER, self._shape[token_indices] >> 1, 0),
            ),
            checksum_feature(self._checks(starts, forms)),
        ]
        return np.array(features)

    def _checks(self, starts: np.ndarray, forms: np.ndarray) -> np.ndarray:
        """Return which of `CHECKSUM_TYPES` each span passes. `forms` has one column per span."""
        checksum_types = np.full(len(starts), _NO_CHECK)
        ends = starts + len(forms)
        digit_starts = self._digit_bounds[starts]
        digit_ends = self._digit_bounds[ends]
        for i in np.flatnonzero(
            (digit_ends - digit_starts >= 13) & (forms != _MIXED).all(axis=0)
        ):
            if is_card_number(self._digits[digit_starts[i] : digit_ends[i]]):
                checksum_types[i] = _CARD_CHECK
        for i in np.flatnonzero(
            (digit_ends - digit_starts >= 2) & (forms[0] == _MIXED)
        ):
            span_bytes = b"".join(self.words[starts[i] : ends[i]].to_pylist())
            if is_iban(span_bytes.decode(_ENCODING, "surrogatepass")):
                checksum_types[i] = _IBAN_CHECK
        return checksum_types

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` tokens ahead of each token, or zero if outside its text."""
        shifted = np.zeros_like(values)
        dst = slice(None, -abs(offset))
        src = slice(abs(offset), None)
        if offset < 0:
            dst, src = src, dst
        shifted[dst] = values[src] * (self.text[dst] == self.text[src])
        return shifted


def summary_features(summaries: np.ndarray, length: int) -> np.ndarray:
    """Return the features derived from span summaries, with one column per summary."""
    symbol_bits = (
        summaries
        & (1 << _GAPS_SHIFT) - 1
        & ~(_LETTER_SHAPE_MASK | 1 << _NUMBER | _LARGE_PART)
    )
    n_gaps = (summaries & (1 << _DIGITS_SHIFT) - 1) >> _GAPS_SHIFT
    has_letters = summaries & _LETTER_SHAPE_MASK > 0
    features = [
        _hash_feature("signs", symbol_bits),
        _hash_feature("case", summaries & _LETTER_SHAPE_MASK, symbol_bits > 0),
        _hash_feature("gaps", symbol_bits, n_gaps),
        _hash_feature(
            "length", symbol_bits, n_gaps > 0, np.full(len(symbol_bits), length)
        ),
        _hash_feature("digits", summaries >> _DIGITS_SHIFT, has_letters),
        _hash_feature("large part", summaries & _LARGE_PART, symbol_bits, n_gaps > 0),
        _hash_feature(
            "spelt signs", summaries & (1 << _AT | 1 << _DOT), has_letters, n_gaps > 0
        ),
        _hash_feature("line break", summaries & _LINE_BREAK),
    ]
    return np.array(features)


def checksum_feature(checksum_types: np.ndarray) -> np.ndarray:
    """Return the hashed feature for each of the given `CHECKSUM_TYPES` values."""
    return _hash_feature("checksum", checksum_types)


def _normalize_case_shapes(forms: np.ndarray) -> np.ndarray:
    return np.where(forms == _CAPITAL, _LOWER, forms)


def _hash_feature(name: str, *components: np.ndarray) -> np.ndarray:
    hashes = np.full(
        len(components[0]), xxhash.xxh3_64_intdigest(name.encode()), np.uint64
    )
    for component in components:
        hashes *= _BASE
        hashes += component.astype(np.int64, copy=False).view(np.uint64)
    return hashes


def _get_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to single-character token form and to lowercase."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_alphanumeric = np.char.isalnum(characters)
    is_capital = is_alphanumeric & np.char.isupper(characters)
    conditions = [np.char.isspace(characters), is_capital, is_alphanumeric]
    forms = np.select(conditions, [_EDGE, _CAPITAL, _LOWER], _SYMBOL).astype(np.uint8)
    forms[ord("0") : ord("9") + 1] = _NUMBER
    forms[list(map(ord, _PUNCTUATION))] = _SYMBOL + 1 + np.arange(len(_PUNCTUATION))
    code_points[is_capital] = [
        ord(capital.lower()[0]) for capital in characters[is_capital]
    ]
    return forms, code_points
