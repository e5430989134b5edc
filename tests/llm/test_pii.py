"""Tests for PII detection against reference regexes, enumerated segmentations and held-out text.

All addresses, numbers, names and credentials in this module are synthetic test data.
"""

import hashlib
import re
import tracemalloc
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest

from equisift.llm import pii, queries
from equisift.llm.pii import find_pii, redact_pii, train_pii_model
from equisift.llm.pii_examples import PII_KINDS, generate_labelled_sentences
from equisift.llm.pii_features import Tokens
from equisift.llm.pii_patterns import is_iban, find_pattern_spans
from equisift.llm.pii_words import WORD_CLASSES
from equisift.llm.semi_crf import OUTSIDE, CandidateSegments, Segment, SemiCrf
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.llm.unseen_personal_data import count_entity_matches
from tests.support import collect_by_key

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn = sum(d if i % 2 == 0 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits))
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_pii_model(queries.table(spark, sample_dir, "documents"))


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(10)
    fragments = [
        *"a@.-+ (é0",
        "1.",
        "25.",
        "256",
        "0007",
        "b.c",
        "x@y.z",
        "+44 ",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_pii_spans(text) for text in texts
    ]
    assert {
        span.kind for text in texts for span in find_pattern_spans(text)
    } == PATTERNS.keys()
    assert find_pattern_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


def enumerate_segmentations(end):
    """Yield every segmentation of `end` tokens, with two entity labels and up to two tokens per entity."""
    if not end:
        yield []
    for length, label in [(1, OUTSIDE), (1, 1), (1, 2), (2, 1), (2, 2)]:
        if (start := end - length) >= 0:
            yield from (
                [*prefix, Segment(start, end, label)]
                for prefix in enumerate_segmentations(start)
            )


def test_crf_decoding_and_gradient_match_enumeration():
    starts_by_end = [list(range(max(end - 2, 0), end)) for end in range(1, 6)]
    lattice = [
        CandidateSegments(starts, [[(s, end)] for s in starts])
        for end, starts in enumerate(starts_by_end, 1)
    ]
    crf = SemiCrf(2, [(lattice, [])], epochs=0)
    segmentations = list(enumerate_segmentations(5))
    transition_counts = np.zeros((len(segmentations), 3, 3))
    for i, segmentation in enumerate(segmentations):
        labels = [OUTSIDE] + [segment.label for segment in segmentation]
        np.add.at(transition_counts[i], (labels[:-1], labels[1:]), 1)

    for seed in range(10):
        rng = np.random.default_rng(seed)
        crf._weights[1:], crf._changes = rng.normal(size=(9, 3)), rng.normal(
            size=(3, 3)
        )
        span_scores = [
            sum(crf._weights[crf._rows[s[:2]], s.label] for s in path if s.label)
            for path in segmentations
        ]
        scores = span_scores + (transition_counts * crf._changes).sum(axis=(1, 2))
        assert crf.best_entities(lattice, 5) == [
            s for s in segmentations[scores.argmax()] if s.label
        ]
        example = crf._index(lattice, [])
        probabilities = np.exp(scores) / np.exp(scores).sum()
        expected = example.gold_changes - np.tensordot(
            probabilities, transition_counts, 1
        )
        np.testing.assert_allclose(crf._gradient(example)[1], expected, atol=1e-9)


def test_predicts_exact_boundaries_and_kinds_for_held_out_entities(model):
    sentences = list(
        generate_labelled_sentences([generate_text(Random(11), 500)], 1_000, seed=99)
    )
    gold = {(n, span) for n, (_, spans) in enumerate(sentences) for span in spans}
    predicted = {
        (n, span) for n, (text, _) in enumerate(sentences) for span in model.tag(text)
    }
    assert len(gold & predicted) > 0.95 * max(len(gold), len(predicted))


def test_meets_precision_and_recall_thresholds_on_handwritten_sentences(model):
    true_positives, gold, predicted = count_entity_matches(model)
    assert all(
        true_positives[kind] >= 0.5 * max(gold[kind], predicted[kind])
        for kind in gold | predicted
    )
    assert (
        true_positives.total() >= 0.7 * gold.total()
        and true_positives.total() >= 0.85 * predicted.total()
    )


def test_word_classes_are_disjoint_and_lowercase():
    words = [word for members in WORD_CLASSES.values() for word in members]
    assert len(words) == len(set(words)) and all(map(str.islower, words))


def test_iban_validation_fails_if_any_digit_changes():
    iban = "GB82 WEST 1234 5698 7654 32"
    assert is_iban(iban) and is_iban(iban.replace(" ", "").lower())
    for digit in re.finditer("[0-9]", iban):
        wrong_digit = (int(digit[0]) + 1) % 10
        assert not is_iban(f"{iban[: digit.start()]}{wrong_digit}{iban[digit.end() :]}")
    assert not any(
        map(is_iban, ["", "GB82", "GB82 WÉST 1234 5698 7654 32", "GB82" + "1" * 9_000])
    )


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("mail jo.roe@example.org today", "mail [EMAIL] today"),
        ("mail joroe [at] example [dot] org today", "mail [EMAIL] today"),
        ("🙂 ring (202) 555-0143 or +44 20 7946 0958.", "🙂 ring [PHONE] or [PHONE]."),
        ("ask Dr. Jane Roe about it", "ask Dr. [PERSON] about it"),
        ("the SSN 078-05-1120 is known", "the SSN [SSN] is known"),
        (
            'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" now',
            'set token = "[SECRET]" now',
        ),
        ("paid by 4111 1111 1111 1111 from 192.0.2.7", "paid by [CARD] from [IP]"),
        ("Jane Roe at 12 Elm Street", "[PERSON] at [ADDRESS]"),
        ("Dear John Smith, welcome", "Dear [PERSON], welcome"),
        ("pay into GB82 WEST 1234 5698 7654 32 today", "pay into [IBAN] today"),
        ("we watched Doctor Who, and Wall Street fell 300 points on Tuesday", None),
        ("order 4111111111111112 of 2024-03-09 cost $12.50 in version 3.10.2", None),
    ],
)
def test_redacts_pii_but_not_lookalikes(model, text, redacted):
    assert model.redact(text) == (redacted or text)


def test_detects_pii_without_digits_or_at_signs(spark, model):
    # The credentials, addresses and names are synthetic test data.
    cases = {
        'password = "correcthorsebattery"': 'password = "[SECRET]"',
        "api_key: QwErTyUiOpAsDfGhJkLz": "api_key: [SECRET]",
        "jane at example dot org": "[EMAIL]",
        "JANE [AT] EXAMPLE.ORG": "[EMAIL]",
        "Professor Jane Roe": "Professor [PERSON]",
        "DR. JANE ROE": "DR. [PERSON]",
        "the password was changed at noon": "the password was changed at noon",
    }
    padding = generate_text(Random(12), 100)
    cases |= {
        f"{padding} {a} {padding}": f"{padding} {b} {padding}" for a, b in cases.items()
    }
    redacted_df = redact_pii(documents(spark, enumerate(cases)), model)
    assert dict(redacted_df.select("doc_id", "text").collect()) == dict(
        enumerate(cases.values())
    )


def test_redacts_long_multi_word_entity(model):
    # The address is synthetic test data.
    assert (
        model.redact("mail jane [dot] roe [at] example [dot] org today")
        == "mail [EMAIL] today"
    )


def test_pruned_decoding_matches_full_lattice_decoding(model):
    sentences = [
        text
        for text, _ in generate_labelled_sentences(
            [generate_text(Random(13), 500)], 300, seed=7
        )
    ]
    texts = [
        "",
        " ",
        *sentences[:200],
        " ".join(sentences[200:]),
        "É 漢字 🙂 \0 ²_\xa0x",
    ]
    for text, predicted in zip(texts, model.tag_all(texts), strict=True):
        offsets = [match.span() for match in re.finditer(r"[^\W_]+|\S", text)]
        tokens = Tokens([text])
        assert list(zip(tokens.start, tokens.end)) == offsets
        lattice = pii._build_lattice(model._runs(tokens, prune=False), 0, len(offsets))
        entities = model._crf.best_entities(lattice, len(offsets))
        assert predicted == [
            (PII_KINDS[label - 1], offsets[a][0], offsets[b - 1][1])
            for a, b, label in entities
        ]


def test_edge_case_rows_pass_through_and_long_texts_are_fully_scanned(spark, model):
    long_text = "word " * 200_000 + "jo@example.org"
    rows = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT] + [
        (2, LONG_TEXT[:10_000])
    ]
    docs = documents(spark, [*rows, (1, long_text)])
    spans = find_pii(docs, model).selectExpr("doc_id", "inline(spans)").collect()
    assert spans == [(1, "email", 1_000_000, 1_000_014, "pattern")]
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert bag(redacted_df, "doc_id", "text") == Counter(
        [*rows, (1, long_text[:-14] + "[EMAIL]")]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_pii(docs, train_pii_model(docs, n_sentences=20)).count() == 0


def test_query_reports_all_pattern_matches_without_false_positives(spark, sample_dir):
    result = collect_by_key(queries.personal_data(spark, sample_dir), "doc_id")
    extra_counts = Counter()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        row, matches = result[doc_id], reference_pii_spans(text)
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        spans = set(filter(None, row.spans.split(",")))
        assert spans >= set(expected_spans)
        for kind, start, end in (
            span.split(":") for span in spans - set(expected_spans)
        ):
            contains_match = any(
                int(start) <= s and e <= int(end) for _, s, e in matches
            )
            # Two adjacent numbers fail validation as a single match, but each is valid on its own.
            is_valid_alone = kind in PATTERNS and is_valid(
                kind, text[int(start) : int(end)]
            )
            extra_counts[kind] += not (contains_match or is_valid_alone)
    assert (+extra_counts).keys() == {"secret"}


@pytest.mark.parametrize("stretch", [8, 300, 2_000])
def test_chunked_tagging_matches_whole_text_tagging(model, stretch):
    sentences = [
        text
        for text, _ in generate_labelled_sentences([generate_text(Random(6), 20)], 60)
    ]
    text = " ".join([*sentences[:30], "x" * 700, " " * 700, *sentences[30:]])
    expected = model.tag(text)
    with mock.patch.object(pii, "STRETCH_CHARS", stretch):
        assert model.tag(text) == expected and len(expected) > 20


def test_tags_very_long_text_in_bounded_memory(model):
    text = f"{generate_text(Random(7), 50_000)} My name is Jane Roe. " * 16
    tracemalloc.start()
    try:
        spans, (_, peak_bytes) = model.tag(text), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [text[start:end] for _, start, end in spans] == ["Jane Roe"] * 16
    assert len(text) > 3_000_000 and peak_bytes < 64 << 20
