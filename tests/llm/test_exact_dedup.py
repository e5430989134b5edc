"""Test exact deduplication against a dict-based reference implementation."""

from collections import Counter, defaultdict
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import length

from equisift.llm import exact_dedup, queries
from equisift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, generate_text, run_sql
from tests.support import as_if_large, assert_same_rows

RNG = Random(1)
ROWS = [
    *(
        (n, "a third of all rows" if n % 3 == 0 else generate_text(RNG, 2, 12))
        for n in range(240)
    ),
    (300, "A third of all rows"),
    (301, "a third of all rows "),
    *EDGE_CASE_ROWS,
]


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return groups


def max_doc_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("digest", [sha256, lambda text: length(text) % 7])
def test_groups_by_exact_text_despite_hash_collisions(spark, digest):
    expected = Counter(
        (doc_id, max_doc_id(ids), len(ids), doc_id == max_doc_id(ids))
        for ids in group_ids_by_text().values()
        for doc_id in ids
    )
    with as_if_large(spark):
        assert (
            bag(find_exact_duplicates(documents(spark, ROWS), digest).drop("digest"))
            == expected
        )


def test_salts_groups_skewed_by_bytes_or_row_count(spark):
    texts = [
        *map(str, range(600)),
        *["short"] * 300,
        *["huge " * 20_000] * 3,
        "alone " * 20_000,
    ]
    docs = documents(spark, [*enumerate(texts)])
    combine_spy = mock.Mock(wraps=exact_dedup._combine)
    with mock.patch.object(exact_dedup, "_combine", combine_spy):
        groups = find_exact_duplicates(docs, lambda text: text.substr(1, 5))
    assert {digest for (digest,) in combine_spy.call_args.args[1].collect()} == {
        "short",
        "huge ",
    }
    duplicate_groups = groups.filter("kept AND group_size > 1")
    assert bag(duplicate_groups, "doc_id", "group_size") == Counter(
        [(899, 300), (902, 3)]
    )


def test_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter(
        (max_doc_id(ids), text, "mine") for text, ids in group_ids_by_text().items()
    )
    assert bag(deduplicated_df, "doc_id", "text", "key") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.EXACT_COPIES_SQL, sample_dir)
    assert_same_rows(queries.exact_copies(spark, sample_dir).toArrow(), expected)
