"""The distributed automaton against the smoothing formula applied token by token."""

import math
import zlib
from collections import Counter
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from equisift.llm import lm_scoring, queries
from equisift.llm.automaton import Smoothing
from equisift.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)

END_TOKEN = None
RNG = Random(4)
ROWS = [
    (n, generate_text(RNG, RNG.randint(0, 200), 30).title()) for n in range(80)
] + EDGE_CASE_ROWS


class ReferenceModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for cut in range(len(history) + 1):
                    self.grams[history[cut:], token] += 1
                    self.histories[history[cut:]] += 1
        self.mass = (
            self.histories[()] + sum(not history for history, _ in self.grams) + 1
        )

    def events(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        reach = self.smoothing.order - 1
        return [
            (tokens[max(at - reach, 0) : at], tokens[at])
            for at in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.grams[(), token] + 1) / self.mass
        lower = self.probability(history[1:], token)
        seen = self.histories[history]
        if not seen:
            return lower
        successors = self.smoothing.scale * seen**self.smoothing.exponent
        return (self.grams[history, token] + successors * lower) / (seen + successors)

    def describe(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(self.grams[(), token] > 0 for _, token in events),
            self.histories[()],
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def assert_scores_match_reference(result, rows, is_held_out, smoothing):
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], smoothing
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.describe(text)) for doc_id, text in rows
    ]
    actual, expected = (
        sorted(side, key=lambda row: str(row[:3])) for side in (result, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    for column in (5, 6):
        assert [row[column] for row in actual] == pytest.approx(
            [row[column] for row in expected]
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_do_not_depend_on_blocks_or_shards(spark, order):
    smoothing = Smoothing(order)
    with mock.patch.multiple(lm_scoring, BLOCK_BYTES=3_000, TOKENS_PER_SHARD=9_000):
        result = score_documents(
            documents(spark, ROWS), col("doc_id") % 5 == 0, smoothing
        )
    assert_scores_match_reference(
        result.collect(),
        ROWS,
        lambda doc_id: doc_id is None or doc_id % 5 == 0,
        smoothing,
    )


def test_scores_are_the_same_when_regions_ask_for_their_blocks(spark):
    smoothing, rows = Smoothing(order=2), ROWS[:83]
    small = {"BLOCK_BYTES": 1_000, "TOKENS_PER_SHARD": 700, "ASKERS_PER_SHARD": 4}
    answering = mock.Mock(wraps=lm_scoring._answer)
    with mock.patch.multiple(lm_scoring, _answer=answering, **small):
        result = score_documents(
            documents(spark, rows), col("doc_id") % 5 == 0, smoothing
        )
    assert_scores_match_reference(
        result.collect(), rows, lambda n: n % 5 == 0, smoothing
    )
    assert answering.call_count == 2 * 3
    last_requests = answering.call_args.args[0]
    assert (
        max(
            n_askers for _, n_askers in last_requests.groupBy("shard").count().collect()
        )
        <= 4
    )


def test_no_shard_grows_with_a_corpus_of_a_hundred_terabytes():
    n_askers, n_tokens = 25_000_000, 15 * 10**12
    for n_regions, n_shards in lm_scoring._levels(n_askers, n_tokens):
        assert n_askers / n_regions <= lm_scoring.ASKERS_PER_SHARD
        assert n_tokens / n_regions / n_shards <= lm_scoring.TOKENS_PER_SHARD
        n_askers = n_regions
    assert n_askers == 1


def test_the_probabilities_after_any_history_add_up_to_one():
    model = ReferenceModel([text for _, text in ROWS[:40]], Smoothing())
    tokens = [token for history, token in model.grams if not history] + ["never seen"]
    for history in [*list(model.histories)[:200], ("never seen", "ko")]:
        assert sum(
            model.probability(history, token) for token in tokens
        ) == pytest.approx(1)


def test_held_out_text_scores_better_in_its_own_order(spark):
    phrases = [generate_text(RNG, 6) for _ in range(30)]
    rows = [(n, " ".join(RNG.choices(phrases, k=20))) for n in range(60)]
    rows.append((60, " ".join(reversed(rows[-1][1].split()))))
    result = score_documents(documents(spark, rows), col("doc_id") >= 59)
    natural, backwards = result.filter("held_out").orderBy("doc_id").collect()
    assert natural.base_score == pytest.approx(backwards.base_score)
    assert natural.score > natural.base_score > backwards.score


def test_without_training_all_scores_are_zero(spark):
    result = score_documents(
        documents(spark, ROWS[:3]), lit(True), Smoothing(order=2)
    ).collect()
    assert [row[3:] for row in result] == [(0, 0, 0.0, 0.0)] * 3


def test_no_rows_give_no_rows(spark):
    assert score_documents(documents(spark, []), lit(False)).count() == 0


def test_the_query_scores_the_sample_like_the_plain_model(spark, sample_dir):
    assert_scores_match_reference(
        queries.language_model_scores(spark, sample_dir).collect(),
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
        Smoothing(),
    )
