"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two hash values per
permutation. These form a sample of size two without replacement, so the estimator remains unbiased
and has slightly lower variance than one based on two independent minima.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from equisift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from equisift.llm.words import extend_fingerprints, split_words

_PADDING_HASH = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """A batch of shingle sets, where set `i` is `ids[bounds[i]:bounds[i + 1]]`.

    Within a batch, two shingles share an id only if they have the same words. `hashes` maps each
    id to a hash that is stable across batches.
    """

    ids: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set `index` with each set in `other_indices`."""
        sizes = self.bounds[other_indices + 1] - self.bounds[other_indices]
        other_shingle_ids = self.ids[concat_ranges(self.bounds[other_indices], sizes)]
        is_shared = np.isin(
            other_shingle_ids,
            self.ids[self.bounds[index] : self.bounds[index + 1]],
            kind="table",
        )
        return row_sums(is_shared, lengths_to_offsets(sizes))

    def shareable(self) -> np.ndarray:
        """Count each set's shingles that occur in another set, an upper bound on its overlaps."""
        return row_sums(np.bincount(self.ids)[self.ids] > 1, self.bounds)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles. Shorter non-empty texts get one shingle."""
    words = split_words(texts)
    pad_id = len(words.vocabulary)
    n_words = np.diff(words.bounds)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded_ids = np.insert(words.ids, np.repeat(words.bounds[1:], padding), pad_id)
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)

    # Encode each shingle as a base-(pad_id + 1) integer, factorizing before it can overflow int64.
    codes = np.zeros(len(starts), np.int64)
    n_codes = 1
    for offset in range(width):
        codes = codes * (pad_id + 1) + padded_ids[starts + offset]
        n_codes = n_codes * (pad_id + 1)
        if offset == width - 1 or n_codes * (pad_id + 1) >= 1 << 63:
            codes, distinct_codes = pd.factorize(codes)
            n_codes = len(distinct_codes)

    start_by_code = np.empty(n_codes, np.int64)
    start_by_code[codes] = starts
    word_hashes = np.append(words.fingerprints(), _PADDING_HASH)[padded_ids]
    hashes = np.zeros(n_codes, np.uint64)
    for offset in range(width):
        hashes = extend_fingerprints(hashes, word_hashes[start_by_code + offset])

    text_shingle_pairs = np.sort(
        offsets_to_row_indices(lengths_to_offsets(n_shingles)) << 32 | codes
    )
    text_shingle_pairs = text_shingle_pairs[run_starts(text_shingle_pairs)]
    bounds = np.searchsorted(text_shingle_pairs >> 32, np.arange(len(texts) + 1))
    return ShingleSets(text_shingle_pairs & 0xFFFFFFFF, bounds, hashes)


def compute_signatures(
    sets: ShingleSets, n_permutations: int, seed: int = 0
) -> np.ndarray:
    """Return one row per set with its min and max under each permutation, or zeros if empty."""
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)[sets.ids]
    is_nonempty = np.diff(sets.bounds) > 0
    starts = sets.bounds[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), n_permutations, 2), np.uint32)
    permuted = np.empty_like(values)
    for perm_index in range(n_permutations):
        # The values are already hashed, so multiplying by an odd number is a sufficient permutation.
        multiplier = xxhash.xxh32_intdigest(f"{seed} {perm_index}".encode()) | 1
        np.multiply(values, np.uint32(multiplier), out=permuted)
        signatures[is_nonempty, perm_index, 0] = np.minimum.reduceat(permuted, starts)
        signatures[is_nonempty, perm_index, 1] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(len(is_nonempty), 2 * n_permutations)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row per signature with a 64-bit key for each LSH band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), bands.shape[:2])
    for position in range(bands.shape[2]):
        keys = extend_fingerprints(keys, bands[:, :, position])
    return keys.view(np.int64)
