"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A text that contains t of the n shingles must contain one of the first n - t + 1. Containment
requires all n, so a window's prefix is just its rarest shingle. The corpus is joined to these
prefixes. The shingle's offset in the window determines where the window would start, which prunes
documents that are too short and positions too close to a document boundary. The remaining
candidates are verified word by word.

The benchmark can be arbitrarily large. Each task only holds a fixed-size Bloom filter of its
shingles, which discards shingles that cannot match before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from equisift.errors import SettingsError
from equisift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    text_slices,
)
from equisift.llm.frames import (
    ROW_KEY_TYPE,
    materialize,
    row_key,
    text_or_empty,
    anti_join_keys,
)
from equisift.llm.words import ALPHANUMERIC, WordBatch, extend_fingerprints, split_words
from equisift.toolkit.skew import look_up

# 2 ** 26 bits take 8 MB and give a false positive rate of 1.5% per million benchmark shingles.
SIEVE_BITS = 26

_WINDOWS_SCHEMA = (
    "item_id string, window array<binary>, width int, shingles array<long>"
)
_PROBES_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_words long, probes array<struct<"
    "shingle: long, position: long, context_start: long, context: array<binary>>>"
)
_ITEM_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if benchmark windows cover at least `min_share` of its words.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    `shingle_words` only affects the selectivity of the join, never its result.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    shingle_words: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "min_share", Fraction(self.min_share).limit_denominator()
        )
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 <= self.min_share <= 1
        ):
            raise SettingsError(
                "windows and shingles need a word, and min_share is from 0 to 1"
            )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document: doc_id, n_words, n_hit, item_ids, spans and contaminated.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. `n_hit` counts the words covered by any matching
    window. `spans` are the merged matches, as word index ranges with an exclusive end.
    `item_ids` lists the items with a matching window, as sorted strings.

    A null or empty text has no words, whether it is a document or an item. Items that share an id
    are reported once; an item with a null id still matches but is not listed. Rows with null or
    duplicate document ids each get the result for their own text. An empty benchmark matches
    nothing, and an empty corpus returns no rows. Very long texts are searched without truncation.
    """
    overlap = _compute_overlap(docs, benchmark, rule)
    return overlap.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that `benchmark_overlap` flags as contaminated, keeping all columns."""
    contaminated = (
        _compute_overlap(docs, benchmark, rule).filter("contaminated").select("key")
    )
    return anti_join_keys(docs, materialize(contaminated, "contaminated"))


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty())
    items = benchmark.select(col("item_id").cast("string"), text_or_empty())
    windows = materialize(
        items.mapInArrow(partial(_extract_windows, rule), _WINDOWS_SCHEMA), "windows"
    )
    prefixes = materialize(_select_rarest_shingles(windows, texts), "prefixes")
    find_candidates = partial(
        _find_candidate_matches, _ShingleFilter(prefixes), rule.window_words
    )
    candidates = materialize(
        texts.mapInArrow(find_candidates, _PROBES_SCHEMA), "probes"
    )
    matches = materialize(_find_window_matches(candidates, prefixes), "occurrences")

    match_summary = _merge_match_spans(matches).join(
        _collect_matched_items(matches, windows), "key"
    )
    n_hit = coalesce("n_hit", lit(0))
    min_share = rule.min_share
    meets_threshold = (
        n_hit * min_share.denominator >= col("n_words") * min_share.numerator
    )
    return candidates.join(match_summary, "key", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct window with its rarest shingle and that shingle's `offset` in it."""
    exploded_shingles = posexplode("shingles").alias("offset", "shingle")
    shingles = windows.select("window", "width", exploded_shingles)
    count_shingles = partial(_count_shingles, _ShingleFilter(shingles))
    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, uses long")
    counts = materialize(
        counts.groupBy("shingle").agg(F.sum("uses").alias("uses")), "shingle-uses"
    )
    sort_key = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    return (
        look_up(shingles, counts, ["shingle"], spread_by=["window"], how="left")
        .groupBy("window", "width")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "width", "rarest.shingle", "rarest.offset")
    )


def _find_window_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return every occurrence of a benchmark window in a document."""
    probes = candidates.select("key", "n_words", inline("probes"))
    length = size("window")
    start = col("position") - col("offset")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidate_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), length
    )
    return (
        look_up(probes, prefixes, ["shingle"], spread_by=["key", "position"])
        .filter(when(in_bounds, candidate_words == col("window")))
        .select("key", "window", start.alias("start"), (start + length).alias("end"))
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("start", F.max(when(col("opens"), col("start"))).over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    window_items = materialize(windows.select("window", "item_id").distinct(), "items")
    hits = look_up(matches.select("key", "window"), window_items, ["window"], ["key"])
    return hits.groupBy("key").agg(sort_array(collect_set("item_id")).alias("item_ids"))


class _ShingleFilter:
    """Single-hash Bloom filter over a `shingle` column, plus the distinct `width` values."""

    def __init__(self, shingles: DataFrame) -> None:
        self._shift = 64 - SIEVE_BITS
        slots = shingles.select(
            shiftrightunsigned("shingle", self._shift).alias("slot")
        )
        nonzero_cells = (
            slots.groupBy(shiftright("slot", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << SIEVE_BITS - 6, np.int64)
        bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = shingles.sparkSession.sparkContext.broadcast(bitmap)
        (self._widths,) = shingles.agg(collect_set("width")).first()

    def matches(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of shingles that pass the filter, sorted by position."""
        word_hashes = words.fingerprints()[words.ids]
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for width in self._widths:
            shingles = _hash_shingles(word_hashes, width)
            slots = (shingles >> np.uint64(self._shift)).view(np.int64)
            positions.append(
                np.flatnonzero(self._cells.value[slots >> 6] >> (slots & 63) & 1)
            )
            hashes.append(shingles[positions[-1]])
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes).view(np.int64)
        order = np.argsort(positions, kind="stable")
        return positions[order], hashes[order]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` words at each position. Shingles that span texts never yield a match."""
    shingles = word_hashes
    for offset in range(1, width):
        shingles = extend_fingerprints(shingles[:-1], word_hashes[offset:])
    return shingles


def _slice_word_lists(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    flat_words = words.vocabulary.take(words.ids[concat_ranges(starts, lengths)])
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), flat_words)


def _extract_windows(
    rule: OverlapRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _ITEM_SLICE_BYTES):
        words = split_words(batch["text"], ALPHANUMERIC)
        word_hashes = words.fingerprints()[words.ids]
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, rule.window_words)
        widths = np.minimum(lengths, rule.shingle_words)
        for width in np.unique(widths[widths > 0]):
            n_windows = np.where(widths == width, n_words - lengths + 1, 0)
            item_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
            starts = concat_ranges(words.bounds[:-1], n_windows)
            n_shingles = lengths[item_indices] - width + 1
            shingles = _hash_shingles(word_hashes, width)[
                concat_ranges(starts, n_shingles)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "window": _slice_word_lists(words, starts, lengths[item_indices]),
                    "width": np.full(len(item_indices), width, np.int32),
                    "shingles": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_shingles), shingles
                    ),
                }
            )


def _count_shingles(
    shingle_filter: _ShingleFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        _, hashes = shingle_filter.matches(split_words(batch["text"], ALPHANUMERIC))
        shingles, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"shingle": shingles, "uses": counts})


def _find_candidate_matches(
    shingle_filter: _ShingleFilter, window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix shingles, with enough context to verify a window."""
    for batch in text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        positions, hashes = shingle_filter.matches(words)
        probe_bounds = np.searchsorted(positions, words.bounds)
        doc_indices = offsets_to_row_indices(probe_bounds)
        doc_start = words.bounds[doc_indices]
        start = np.maximum(positions - window_words + 1, doc_start)
        end = np.minimum(positions + window_words, words.bounds[doc_indices + 1])
        probes = pa.record_batch(
            {
                "shingle": hashes,
                "position": positions - doc_start,
                "context_start": start - doc_start,
                "context": _slice_word_lists(words, start, end - start),
            }
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": np.diff(words.bounds),
                "probes": pa.ListArray.from_arrays(
                    probe_bounds, probes.to_struct_array()
                ),
            }
        )
