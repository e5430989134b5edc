"""Finding the periodic runs in a batch of word sequences, inside a task.

Every word of a run that repeats its period r times occurs r times in it. So rarer words cut a text
into segments, in which more words turn rare, until nothing changes. Little of ordinary prose is
left by then, and only that is scanned, lag by lag. Both steps take about n log n time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from equisift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)

_LOW_32_BITS_MASK = (1 << 32) - 1
_REMOVED = -1

# Any odd multiplier serves: fingerprints only choose where words are compared.
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Run `i` covers `lengths[i]` words from `starts[i]`, and repeats every `periods[i]`."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def find_runs(
    ids: np.ndarray, bounds: np.ndarray, min_repeats: int, min_length: int
) -> Runs:
    """Every maximal run of the texts `ids[bounds[i]:bounds[i + 1]]`, by start and then period.

    A run has `min_length` words, and `min_repeats` (3 or more) times its smallest period, at least.
    """
    starts, ends = find_frequent_segments(ids, bounds, min_repeats, min_length)
    places = concat_ranges(starts, ends - starts)
    found = _LagScanner(
        ids[places], lengths_to_offsets(ends - starts), min_repeats, min_length
    ).all_runs()
    found = found._replace(starts=places[found.starts])
    order = np.lexsort((found.periods, found.starts))
    return Runs(*(values[order] for values in found))


def find_frequent_segments(
    ids: np.ndarray, bounds: np.ndarray, min_count: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest stretches in which every word occurs `min_count` times.

    All segments are split together, one level of the recursion per round. A piece with over half
    of its segment keeps the segment's number, and only words that left it are counted again. So a
    text that sheds a few words per round does not cost its whole length each time.
    """
    n_segments = len(bounds) - 1
    occurrences = _OccurrenceIndex(ids, offsets_to_row_indices(bounds), min_count)
    starts, ends = np.zeros((2, n_segments + 2 * len(ids)), np.int64)
    starts[:n_segments], ends[:n_segments] = bounds[:-1], bounds[1:]

    cuts = occurrences.all_rare()
    while len(cuts):
        cut_segments = occurrences.segments_at(cuts)
        split = cut_segments[firsts := run_starts(cut_segments)]
        parents = np.insert(cut_segments, firsts, split)
        piece_starts = np.insert(cuts + 1, firsts, starts[split])
        piece_ends = np.insert(cuts, np.append(firsts[1:], len(cuts)), ends[split])
        lengths = piece_ends - piece_starts

        survives = lengths >= min_length
        inherits = survives & (2 * lengths > ends[parents] - starts[parents])
        fresh = np.flatnonzero(survives & ~inherits)
        numbers = np.where(inherits, parents, _REMOVED)
        numbers[fresh] = n_segments + np.arange(len(fresh))
        n_segments += len(fresh)
        ends[split] = starts[split]
        starts[numbers[survives]] = piece_starts[survives]
        ends[numbers[survives]] = piece_ends[survives]

        leaves = ~inherits & (lengths > 0)
        moved = concat_ranges(piece_starts[leaves], lengths[leaves])
        occurrences.move(moved, np.repeat(numbers[leaves], lengths[leaves]))
        occurrences.move(cuts, _REMOVED)
        cuts = occurrences.rare_beside(np.append(moved, cuts))

    stable = np.flatnonzero(ends[:n_segments] > starts[:n_segments])
    return starts[stable], ends[stable]


class _OccurrenceIndex:
    """All places, sorted by word and tagged with word and segment, so that equal tags adjoin."""

    def __init__(self, ids: np.ndarray, segments: np.ndarray, min_count: int) -> None:
        by_word = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
        places = by_word & _LOW_32_BITS_MASK
        self._min_count = min_count
        self._places = np.pad(places, min_count)
        self._tags = np.pad(
            by_word - places + segments[places], min_count, constant_values=_REMOVED
        )
        self._slots = np.empty(len(ids), np.int64)
        self._slots[places] = min_count + np.arange(len(ids))

    def segments_at(self, places: np.ndarray) -> np.ndarray:
        return self._tags[self._slots[places]] & _LOW_32_BITS_MASK

    def move(self, places: np.ndarray, segments: np.ndarray | int) -> None:
        """Give places new segments. `_GONE` has all bits set, so it replaces the whole tag."""
        slots = self._slots[places]
        self._tags[slots] = self._tags[slots] & ~_LOW_32_BITS_MASK | segments

    def all_rare(self) -> np.ndarray:
        """The sorted places of the words that are too rare in their segments."""
        return self._rare(np.flatnonzero(self._tags != _REMOVED))

    def rare_beside(self, places: np.ndarray) -> np.ndarray:
        """Like `all_rare`, among these places and their words' previous and next occurrences."""
        slots = np.add.outer([-1, 0, 1], self._slots[places]).ravel()
        slots = np.sort(slots[self._tags[slots] != _REMOVED])
        return self._rare(slots[run_starts(slots)])

    def _rare(self, slots: np.ndarray) -> np.ndarray:
        own = self._tags[slots]
        steps = range(1 - self._min_count, self._min_count)
        counts = sum(self._tags[slots + step] == own for step in steps)
        return np.sort(self._places[slots[counts < self._min_count]])


class _LagScanner:
    """Compares the words of each segment with those a lag further on, for every possible lag.

    Cut into blocks of its period, a run has neighbouring blocks that are equal. Fingerprints find
    those at a cost of one step per block, and the words around them are then compared exactly.
    """

    def __init__(
        self, ids: np.ndarray, bounds: np.ndarray, min_repeats: int, min_length: int
    ):
        self._ids = ids
        self._starts = bounds[:-1]
        self._ends = bounds[1:]
        self._min_repeats = min_repeats
        self._min_length = min_length
        self._max_lags = np.diff(bounds) // min_repeats
        self._powers = np.cumprod(np.full(len(ids), _BASE))
        self._prefixes = np.append(
            np.uint64(0), np.cumsum(ids.astype(np.uint64) * self._powers)
        )
        self._run_ends = np.zeros(len(ids), np.int64)

    def all_runs(self) -> Runs:
        """Scan the lags 1, 2 to 3, 4 to 7 and so on: a period always before its multiples."""
        found, lowest = [np.zeros((3, 0), np.int64)], 1
        while lowest <= self._max_lags.max(initial=0):
            runs = self._compare(*self._windows(lowest))
            ends = np.repeat(runs.starts + runs.lengths, runs.lengths)
            np.maximum.at(
                self._run_ends, concat_ranges(runs.starts, runs.lengths), ends
            )
            found.append(runs)
            lowest *= 2
        return Runs(*np.concatenate(found, axis=1))

    def _windows(self, lowest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start, end and lag of each chain of repeated blocks, with a block to either side."""
        n_lags = np.clip(self._max_lags + 1 - lowest, 0, lowest)
        segments = offsets_to_row_indices(lengths_to_offsets(n_lags))
        lags = concat_ranges(lowest, n_lags)
        starts = self._starts[segments]
        ends = self._ends[segments]

        n_blocks = (ends - starts) // lags - 1
        trials = offsets_to_row_indices(lengths_to_offsets(n_blocks))
        blocks = starts[trials] + lags[trials] * concat_ranges(0, n_blocks)
        hits = np.flatnonzero(self._is_repeated(blocks, lags[trials]))

        chains = run_starts(hits - np.arange(len(hits)) + trials[hits])
        n_chained = np.diff(chains, append=len(hits))
        is_long = n_chained >= self._min_repeats - 2
        first = blocks[hits[chains[is_long]]]
        trial = trials[hits[chains[is_long]]]
        lag = lags[trial]
        end = np.minimum(first + (n_chained[is_long] + 1) * lag, ends[trial] - lag)
        return np.maximum(first - lag, starts[trial]), end, lag

    def _is_repeated(self, blocks: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Whether the next block seems equal, unless a run with a shorter period holds both.

        By the theorem of Fine and Wilf, the lag could not be the smallest period there.
        """
        before, between, after = (self._prefixes[blocks + n * lags] for n in range(3))
        seems_equal = (between - before) * self._powers[lags - 1] == after - between
        return seems_equal & (self._run_ends[blocks] < blocks + 2 * lags)

    def _compare(self, starts: np.ndarray, ends: np.ndarray, lags: np.ndarray) -> Runs:
        places = concat_ranges(starts, ends - starts)
        windows = offsets_to_row_indices(lengths_to_offsets(ends - starts))
        agrees = self._ids[places] == self._ids[places + lags[windows]]
        stretches = run_starts(2 * windows + agrees)
        periods = lags[windows[stretches]]
        lengths = np.diff(stretches, append=len(places)) + periods
        needed = np.maximum(self._min_length, self._min_repeats * periods)
        is_run = agrees[stretches] & (lengths >= needed)
        return Runs(places[stretches[is_run]], lengths[is_run], periods[is_run])
