"""Tokenize texts with a tokenizer file, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from array import array
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from equisift.errors import SettingsError
from equisift.llm.arrays import lengths_to_offsets, pack, translate, unpack
from equisift.llm.words import byte_class, extend_fingerprints

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# With 16-bit token ids, each slot takes 48 bytes, so the cache uses 72 MB per worker.
_CACHE_SLOTS = 1_500_000
_CACHE_KEY_BYTES = 24
_MAX_IDS_PER_CACHE_ENTRY = 11

_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64

# The control character used to delimit concatenated words, and its byte-level token.
_DIVIDER, _DIVIDER_TOKEN = b"\x01", "ā"

_SPACE = byte_class(rb"[\x20\x09-\x0D]")
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:;?]")

# Two-byte UTF-8 characters with these lead bytes are never whitespace.
_VISIBLE_LEAD_BYTE = byte_class(rb"[\xC3-\xDF]")

# An optional space followed by UTF-8 Latin or Cyrillic letters. The pre-tokenizer never splits it.
_WORD_PATTERN = r"\A ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9\xD0\xD1][\x80-\xBF])+\z"

# BPE options that make a word's token ids depend on more than the merge rules.
_SPECIAL_MERGE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SettingsError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(directory, name))


class TextEncoder:
    """Encode texts to the same ids as the `tokenizers` library, without adding special tokens.

    A byte-level tokenizer never merges across the start of whitespace or between a letter and
    punctuation. Texts are split at those points, and each distinct piece is encoded once. Other
    tokenizers receive whole texts. The cache is stored in a broadcast variable, so each worker
    reuses it across tasks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = spark.sparkContext.broadcast((tokenizer, []))
        self._cuts_are_safe = _is_plain_byte_level(json.loads(tokenizer_json))
        self.n_ids = max(tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        data, offsets = unpack(texts)
        if self._cuts_are_safe:
            is_split_point = _find_safe_split_points(data)
            is_split_point[offsets] = True
            split_points = np.flatnonzero(is_split_point)
            pieces = pack(data, split_points).dictionary_encode()
            encoded = self._recall_or_encode(pieces.dictionary)
            ids, piece_offsets = unpack(encoded.take(pieces.indices), np.uint32)
            id_offsets = piece_offsets[np.searchsorted(split_points, offsets)]
        else:
            ids, id_offsets = unpack(
                _encode(self._shared.value[0], pack(data, offsets)), np.uint32
            )
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _recall_or_encode(self, pieces: pa.Array) -> pa.Array:
        tokenizer, cache_holder = self._shared.value
        if not cache_holder:
            cache_holder.append(_PieceCache(self.n_ids))
        (cache,) = cache_holder
        is_hit, cached_ids = cache.recall(pieces)
        misses = np.flatnonzero(~is_hit)
        is_word = pc.match_substring_regex(pieces.take(misses), _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        indices = [np.flatnonzero(is_hit), misses[is_word], misses[~is_word]]
        encoded = [cached_ids]
        for batch, encode in zip(
            map(pieces.take, indices[1:]), (_encode_words, _encode)
        ):
            encoded.append(encode(tokenizer, batch))
            cache.remember(batch, encoded[-1])
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(indices), kind="stable")
        )


class _PieceCache:
    """Fixed-size, direct-mapped cache of token ids for short pieces. Collisions evict the old entry."""

    def __init__(self, n_ids: int) -> None:
        id_dtype = np.min_scalar_type(n_ids)
        slot_dtype = [
            ("key", "u8", _CACHE_KEY_BYTES // 8),
            ("n_ids", id_dtype),
            ("ids", id_dtype, _MAX_IDS_PER_CACHE_ENTRY),
        ]
        self._table = np.zeros(_CACHE_SLOTS, slot_dtype)

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for `pieces` and the packed token ids of the hits."""
        is_hit = pc.binary_length(pieces).to_numpy() < _CACHE_KEY_BYTES
        keys, slots = self._locate(pieces.filter(is_hit))
        entries = self._table.take(slots)
        is_hit[is_hit] = matches = (entries["key"] == keys).all(axis=1)
        ids = entries["ids"][
            _build_prefix_mask(entries["n_ids"] * matches, _MAX_IDS_PER_CACHE_ENTRY)
        ]
        return is_hit, pack(
            ids.astype(np.uint32), lengths_to_offsets(entries["n_ids"][matches])
        )

    def remember(self, pieces: pa.Array, encoded: pa.Array) -> None:
        """Cache each piece with its packed token ids, skipping those too large for a slot."""
        is_cacheable = pc.binary_length(pieces).to_numpy() < _CACHE_KEY_BYTES
        is_cacheable &= (
            np.diff(unpack(encoded, np.uint32)[1]) <= _MAX_IDS_PER_CACHE_ENTRY
        )
        ids, offsets = unpack(encoded.filter(is_cacheable), np.uint32)
        entries = np.zeros(len(offsets) - 1, self._table.dtype)
        entries["key"], slots = self._locate(pieces.filter(is_cacheable))
        entries["n_ids"] = np.diff(offsets)
        entries["ids"][
            _build_prefix_mask(entries["n_ids"], _MAX_IDS_PER_CACHE_ENTRY)
        ] = ids
        self._table.put(slots, entries)

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key (all its bytes plus its length) and slot index."""
        data, offsets = unpack(pieces)
        keys = np.zeros((len(pieces), _CACHE_KEY_BYTES), np.uint8)
        keys[:, -1] = np.diff(offsets)
        keys[_build_prefix_mask(keys[:, -1], _CACHE_KEY_BYTES)] = data
        keys = keys.view(np.uint64)
        hashes = reduce(extend_fingerprints, keys.T) >> np.uint64(32)
        return keys, hashes.view(np.int64) * len(self._table) >> 32


def _build_prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a 2D boolean mask that selects the first `lengths[i]` elements of row `i`."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _encode(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    encoded = []
    for start in range(0, len(pieces), _TEXTS_PER_CALL):
        batch = pieces.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False)
        texts = [piece.decode(errors="replace") for piece in batch]
        results = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        encoded += [array("I", result.ids).tobytes() for result in results]
    return pa.array(encoded, pa.binary())


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in concatenated batches, skipping the regex split that they do not need."""
    bpe_tokenizer = Tokenizer(tokenizer.model)
    bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    data, offsets = unpack(pc.binary_join_element_wise(words, b"", _DIVIDER))
    texts = pack(data, np.append(offsets[:-1:_WORDS_PER_TEXT], len(data)))
    ids, _ = unpack(_encode(bpe_tokenizer, texts), np.uint32)
    is_delimiter = ids == bpe_tokenizer.token_to_id(_DIVIDER_TOKEN)
    return pack(
        ids[~is_delimiter],
        np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words))),
    )


def _is_plain_byte_level(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not tokenizer_config.get("normalizer")
        and not any(map(_prevents_splitting, tokenizer_config.get("added_tokens", [])))
        and model.get("type", "BPE") == "BPE"
        and not any(map(model.get, _SPECIAL_MERGE_OPTIONS))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and sum(_DIVIDER_TOKEN in token for token in model["vocab"]) == 1
    )


def _prevents_splitting(added_token: dict) -> bool:
    """Return whether the added token could span a split point or match inside a word."""
    content = added_token["content"]
    return (
        any(added_token[option] for option in ("lstrip", "rstrip", "single_word"))
        or any(map(str.isspace, content))
        or any(content.encode().translate(_PUNCTUATION))
        or content.isalpha()
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking the offsets where a piece may start."""
    ends_visible_char = translate(data, _VISIBLE, bool).copy()
    ends_visible_char[1:] |= translate(data, _VISIBLE_LEAD_BYTE, bool)[:-1]
    is_letter = translate(data, _LETTER, bool)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = ends_visible_char[:-1] & translate(data, _SPACE, bool)[1:]
    # A single newline is never merged with the following word.
    is_split_point[1:-1] |= (
        is_split_point[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    )
    is_split_point[1:-1] |= is_letter[:-1] & translate(data, _PUNCTUATION, bool)[1:]
    return is_split_point
