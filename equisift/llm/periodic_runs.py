"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

These are typical of degenerate model output, keyword stuffing and broken templates. Each text is
processed independently, so no shuffle is needed. See `periodicity` for the search algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, get, when

from equisift.errors import SettingsError
from equisift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    row_sums,
    text_slices,
    translate,
    unpack,
)
from equisift.llm.frames import text_or_empty
from equisift.llm.periodicity import Runs, find_runs
from equisift.llm.words import NOT_SPACE, split_words

_RUN_ANALYSIS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least `min_words` words and `min_repeats` of its smallest period."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3 or self.min_words < 1:
            raise SettingsError("a loop needs at least three repeats and one word")


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` and the `collapsed` text for each row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span, given as (`start`, `length`, `period`). Runs may overlap or nest, and are sorted
    by start, then period. Collapsing removes every word after the first period of any run, along
    with its preceding whitespace, and leaves the rest of the text unchanged.

    A null text is treated as empty and has no runs. Long texts are searched in full, for periods
    of any length, using linear memory. Duplicate rows and rows with null or duplicate ids each
    produce their own output row. Empty input produces empty output. Other columns are not read.
    """
    analyzed = docs.select(
        "doc_id", text_or_empty(), _run_analysis_column(config).alias("found")
    )
    collapsed = coalesce("found.collapsed", "text").alias("collapsed")
    return analyzed.select("doc_id", "found.n_words", "found.runs", collapsed)


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Collapse periodic runs in `text`, preserving all other columns. Null texts stay null."""
    return docs.withColumn(
        "text", coalesce(_run_analysis_column(config)["collapsed"], "text")
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats (compared exactly, first wins ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _run_analysis_column(config: RepetitionConfig) -> Column:
    """Build the run analysis column.

    `collapsed` is null for texts without runs, to avoid serializing them back from Python.
    """

    @arrow_udf(_RUN_ANALYSIS_SCHEMA)
    def analyze_texts(texts: pa.Array) -> pa.Array:
        batches = text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_analyze_runs(batch["text"], config) for batch in batches]
        )

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it in filters.
    return analyze_texts.asNondeterministic()(text_or_empty())


def _analyze_runs(texts: pa.Array, config: RepetitionConfig) -> pa.StructArray:
    words = split_words(texts, fold_case=False)
    runs = find_runs(words.ids, words.bounds, config.min_repeats, config.min_words)
    run_offsets = np.searchsorted(runs.starts, words.bounds)
    relative_runs = runs._replace(
        starts=runs.starts - words.bounds[offsets_to_row_indices(run_offsets)]
    )
    run_structs = pa.StructArray.from_arrays(
        list(relative_runs), ["start", "length", "period"]
    )
    fields = {
        "n_words": np.diff(words.bounds),
        "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), run_structs),
        "collapsed": pc.if_else(
            np.diff(run_offsets) > 0, _collapse_texts(texts, runs), None
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _collapse_texts(texts: pa.Array, runs: Runs) -> pa.Array:
    """Remove the bytes from the end of each run's first period to the end of its last word."""
    data, offsets = unpack(texts)
    is_word_byte = translate(data, NOT_SPACE, bool)
    continues_word = np.append(is_word_byte, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, word_ends[runs.starts + runs.periods - 1], 1)
    np.add.at(depth, word_ends[runs.starts + runs.lengths - 1], -1)
    keep_mask = np.cumsum(depth, out=depth)[:-1] == 0
    return pack(data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))).cast(
        pa.string()
    )
