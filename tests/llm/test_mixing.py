"""Tests for source mixing against a reference that redistributes the budget iteratively."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from equisift.errors import SettingsError
from equisift.llm import queries
from equisift.llm.mixing import CorpusMix, MixConfig, prose_ratio
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import as_if_large

RNG = Random(3)
SOURCES = ["hot"] * 20 + ["B"] * 6 + ["b"] * 5 + ["A", "", "é", "～", "🙂", None, None]
ROWS = [
    (n, generate_text(RNG, RNG.randint(1, 30)), RNG.choice(SOURCES)) for n in range(900)
]


def reference_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {name: weights[name] for name in sizes if name not in capped}
        remaining = budget - sum(capped.values())
        shares = {
            name: uncapped[name] and remaining * uncapped[name] / sum(uncapped.values())
            for name in uncapped
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in uncapped
            if shares[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_mix(spark, rows, config, quality=None):
    return CorpusMix(documents(spark, rows, ", source string"), config, quality)


def assert_meets_targets(ledger, rows, weights, config):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for entry in ledger:
        by_source[entry.source].append(entry)
    assert Counter((e.doc_id, e.size) for e in ledger) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    targets = reference_allocation(
        sizes, weights, config.budget_share * sizes.total(), config.max_epochs
    )
    for source, entries in by_source.items():
        target, epochs = targets[source], targets[source] // max(sizes[source], 1)
        assert all(e.source_size == sizes[source] for e in entries)
        assert all(e.target == pytest.approx(target) for e in entries)
        assert all(
            epochs <= e.copies <= min(epochs + 1, config.max_epochs) for e in entries
        )
        assert (
            abs(sum(e.taken for e in entries) - target)
            <= max(e.size for e in entries) / 2
        )


def test_cycled_weights_meet_redistributed_targets(spark):
    config = MixConfig((5, 2, 1))
    rows = ROWS + [(*row, "odd") for row in EDGE_CASE_ROWS] + [(1000, None, "no words")]
    source_names = sorted({source for *_, source in rows} - {None}) + [None]
    with as_if_large(spark):
        mix = make_mix(spark, rows, config, prose_ratio())
        ledger = mix.ledger().collect()
        sampled = bag(mix.documents(), "doc_id", "draw", "`a.b`")
    assert_meets_targets(
        ledger, rows, dict(zip(source_names, cycle(config.weights))), config
    )
    assert sampled == Counter(
        (e.doc_id, "mine", "mine") for e in ledger for _ in range(e.copies)
    )


def test_named_weights_exclude_other_sources_and_are_deterministic(spark):
    config = MixConfig({"hot": 3, "A": 2, None: 0.25}, budget_share=0.5)
    ledger = make_mix(spark, ROWS, config).ledger().collect()
    assert_meets_targets(ledger, ROWS, defaultdict(float, config.weights), config)
    assert set(make_mix(spark, ROWS[::-1], config).ledger().collect()) == set(ledger)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [(n, "word", "only") for n in range(30_000)]
    quality = lit([1.0, 4.0, float("nan")])[(col("doc_id") % 3).cast("int")]
    sampled_df = make_mix(
        spark, rows, MixConfig((1,), budget_share=0.03), quality
    ).documents()
    tier_counts = Counter(row.doc_id % 3 for row in sampled_df.collect())
    assert tier_counts.total() == 900 and tier_counts[2] == 0
    assert 3.1 < tier_counts[1] / tier_counts[0] < 4.8


def test_empty_input_returns_no_rows(spark):
    assert make_mix(spark, [], MixConfig((1,))).ledger().count() == 0


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(SettingsError):
        MixConfig(weights)


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    weights = dict(zip(sorted({source for *_, source in rows}), cycle((5, 2, 1))))
    ledger = queries.source_mix(spark, sample_dir).collect()
    assert_meets_targets(
        ledger, rows, weights, MixConfig((5, 2, 1), budget_share=1.0, max_epochs=3)
    )
