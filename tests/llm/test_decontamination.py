"""Test benchmark overlap detection against a brute-force n-gram search."""

from collections import Counter, defaultdict
from random import Random
from unittest import mock

from equisift.llm import decontamination, queries
from equisift.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import as_if_large, assert_same_rows, make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RNG = Random(8)
ITEM_WORDS = [f"item{n}" for n in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[5:20]).upper()),
    (9, "école"),
    (3, "ko ko ko"),
    (4, "reused, id!"),
    (5, LONG_TEXT[-300:].partition(" ")[2]),
    (6, None),
    (7, "?!"),
    (None, "without an id"),
]
ROWS = [
    (1, " ".join(ITEM_WORDS[:13] + ["filler"] * 247)),
    (2, " ".join(["filler"] * 248 + ITEM_WORDS[:13])),
    (3, " ".join(ITEM_WORDS[:12])),
    (4, " ".join(ITEM_WORDS[12:24])),
    (5, "-".join(ITEM_WORDS[4:22]) + " gap " + ",\n".join(ITEM_WORDS[:14]).title()),
    (6, " ".join(reversed(ITEM_WORDS))),
    (7, " ".join(ITEM_WORDS[:13] * 2)),
    *((100 + n, generate_text(RNG, 60, 6)) for n in range(60)),
    *EDGE_CASE_ROWS,
]


def reference_contamination(text):
    ngram_index = defaultdict(set)
    words = split_words(text, WORD_PATTERN)
    matched = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item, WORD_PATTERN)
        for start in range(max(len(item) - 12, bool(item))):
            ngram_index[tuple(item[start : start + 13])].add(item_id)
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in ngram_index:
                matched.update(range(start, start + length))
                item_ids |= ngram_index[ngram] - {None}
    boundaries = sorted(matched ^ {position + 1 for position in matched})
    spans = tuple(zip(boundaries[::2], boundaries[1::2]))
    item_ids = tuple(sorted(map(str, item_ids)))
    return (
        len(words),
        len(matched),
        item_ids,
        spans,
        bool(matched) and 20 * len(matched) >= len(words),
    )


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def test_finds_all_matches_with_saturated_prefilter(spark):
    with as_if_large(spark), mock.patch.object(decontamination, "SIEVE_BITS", 8):
        result = benchmark_overlap(
            documents(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
    actual = [
        (*r[:3], tuple(r.item_ids), tuple(r.spans), r.contaminated) for r in result
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS
    )
    assert {r.doc_id for r in result if r.contaminated} & set(range(10)) == {1, 5, 7}


def test_keeps_clean_documents_unchanged(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert bag(clean_df, "doc_id", "text") == Counter(
        row for row in ROWS if not reference_contamination(row[1])[-1]
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            documents(spark, ROWS[:7]), make_benchmark_df(spark, [])
        ).count()
        == 7
    )
    assert (
        benchmark_overlap(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).toArrow(), expected
    )
