"""Tests for periodic run detection against a brute-force search over every lag and position."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import groupby
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equisift import SettingsError
from equisift.llm import periodicity, queries
from equisift.llm.arrays import lengths_to_offsets
from equisift.llm.periodic_runs import (
    RepetitionConfig,
    collapse_runs,
    find_periodic_runs,
)
from equisift.llm.periodicity import find_runs, find_frequent_segments
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, read_sample_rows

# Repeat, truncate and concatenate sequences to produce nested and overlapping runs.
SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=5),
    lambda children: st.builds(
        lambda prefix, unit, repeats, offset: (prefix + (unit * repeats)[offset:])[
            :400
        ],
        children,
        children,
        st.integers(1, 7),
        st.integers(0, 3),
    ),
)


def reference_runs(words, min_repeats=4, min_words=6):
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for lag in range(1, len(ids) // min_repeats + 1):
        breaks = np.flatnonzero(np.r_[True, ids[lag:] != ids[:-lag], True])
        lengths = np.diff(breaks) - 1 + lag
        for n in np.flatnonzero(lengths >= max(min_words, min_repeats * lag)):
            runs.setdefault((int(breaks[n]), int(lengths[n])), lag)
    return sorted(
        ((*span, lag) for span, lag in runs.items()), key=lambda run: run[::2]
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    collapsed_text = " ".join(word for n, word in enumerate(words) if n not in dropped)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return (doc_id, len(runs), *top_run_fields, *digests)


def split_cased_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_segments(ids, start, end):
    if end - start < 6:
        return []
    counts = Counter(ids[start:end])
    if min(counts.values()) >= 4:
        return [(start, end)]
    groups = groupby(range(start, end), lambda position: counts[ids[position]] >= 4)
    spans = [list(positions) for is_frequent, positions in groups if is_frequent]
    return [
        segment
        for span in spans
        for segment in reference_segments(ids, span[0], span[-1] + 1)
    ]


def collect_runs(sequences, min_repeats=4, min_words=6):
    ids = np.concatenate([np.array(sequence, np.int32) for sequence in sequences])
    runs = find_runs(
        ids, lengths_to_offsets([len(seq) for seq in sequences]), min_repeats, min_words
    )
    return list(zip(*(values.tolist() for values in runs)))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=4), st.integers(3, 5), st.integers(1, 9)
)
def test_batched_runs_match_per_text_reference(sequences, min_repeats, min_words):
    expected = [
        (offset + start, length, period)
        for offset, sequence in zip(
            lengths_to_offsets([len(seq) for seq in sequences]), sequences
        )
        for start, length, period in reference_runs(sequence, min_repeats, min_words)
    ]
    assert collect_runs(sequences, min_repeats, min_words) == expected


def test_frequent_segments_match_recursive_reference():
    n_segments = 0
    for rng in map(Random, range(300)):
        ids = [n // 9 + rng.randrange(3) for n in range(rng.randrange(6, 200))]
        starts, ends = find_frequent_segments(
            np.array(ids), np.array([0, len(ids)]), 4, 6
        )
        assert sorted(zip(starts, ends)) == reference_segments(ids, 0, len(ids))
        n_segments += len(starts)
    assert n_segments > 20


def test_fingerprint_collisions_do_not_affect_results():
    with mock.patch.object(periodicity, "_BASE", np.uint64(1)):
        for rng in map(Random, range(100)):
            ids = rng.choices([0, 1], k=300)
            assert collect_runs([ids]) == reference_runs(ids)


def test_worst_case_inputs_stay_fast():
    assert collect_runs([np.zeros(1_000_000)]) == [(0, 1_000_000, 1)]
    assert collect_runs([np.arange(1_000_000) % 249_999]) == [(0, 1_000_000, 249_999)]
    separator_mask = np.arange(500_000) % 100_000 == 0
    inner_runs = [(start + 1, 99_999, 1) for start in range(0, 500_000, 100_000)]
    assert collect_runs([separator_mask]) == [(0, 500_000, 100_000), *inner_runs]
    # Each word occurs four times, so every split makes just one more word rare.
    assert collect_runs([np.add.outer(np.arange(10_000), np.arange(4)).ravel()]) == []


def test_collapse_runs_preserves_rest_of_row(spark):
    # Synthetic texts with repetition loops, as (input, expected) pairs.
    cases = [
        (" Intro.\n\nja  né ja né\tja né ja né ja\nEnd ", " Intro.\n\nja  né\nEnd "),
        ("a a a a a a b " * 4 + "c", "a b c"),
        ("no No no no no no", "no No no no no no"),
        ("go go go go go", "go go go go go"),
        ("go go go go go go", "go"),
        (None, None),
    ]
    input_rows, expected = (list(enumerate(texts)) for texts in zip(*cases))
    assert bag(collapse_runs(documents(spark, input_rows))) == bag(
        documents(spark, expected)
    )


def test_thresholds_are_configurable(spark):
    (row,) = find_periodic_runs(
        documents(spark, [(1, "x ho ho ho y")]), RepetitionConfig(3, 3)
    ).collect()
    assert (row.n_words, row.runs, row.collapsed) == (5, [(1, 3, 1)], "x ho y")
    with pytest.raises(SettingsError):
        RepetitionConfig(min_repeats=2)


def test_report_matches_reference_on_sample_data_and_edge_cases(spark, sample_dir):
    tied_row = (1, "a b " * 6 + "c " * 6)
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        tied_row,
    ]
    expected = Counter(
        reference_report(doc_id, split_cased_words(text)) for doc_id, text in rows
    )
    assert bag(queries.summarize_periodic_runs(documents(spark, rows))) == expected
    assert queries.summarize_periodic_runs(documents(spark, [])).count() == 0
