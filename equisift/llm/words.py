"""Split batches of texts into words and fingerprint word n-grams."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from equisift.llm.arrays import pack, translate, unpack


def byte_class(pattern: bytes) -> bytes:
    """Build a `translate` lookup table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Byte classes that define word characters. Both include all non-ASCII characters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOWERCASE_TABLE = bytes(range(256)).lower()


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`. Ids are only valid within one batch.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Hashes are stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold_case: bool = True
) -> WordBatch:
    """Split each text into maximal runs of `word_bytes`, lowercasing ASCII letters by default."""
    data, offsets = unpack(texts)
    in_word = translate(data, word_bytes, bool)
    prev_in_word = np.zeros(len(data) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_data = (
        translate(data[in_word], _LOWERCASE_TABLE) if fold_case else data[in_word]
    )
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    encoded = pack(word_data, word_offsets).dictionary_encode()
    id_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return WordBatch(encoded.indices.to_numpy(), id_offsets, encoded.dictionary)


def extend_fingerprints(runs: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Mix one more 64-bit value into each of the sequence fingerprints in `runs`."""
    # The multipliers come from the SplitMix64 generator.
    mixed = runs * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += next_values
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed
