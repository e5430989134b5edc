"""Tests for the compiled quality rules against Python and SQL references and sample labels."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from equisift import SettingsError
from equisift.llm import queries
from equisift.llm.quality_rules import (
    COUNT_DESCRIPTIONS,
    STOP_WORDS,
    QualityRule,
    RuleSet,
    apply_rules,
    drop_rule_violations,
    summarize_rule_failures,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, run_sql
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    collect_sorted,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def reference_counts(text, width=8):
    text = text or ""
    words = re.findall(f"[^{WHITESPACE}]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    ngram_counts = Counter(ngrams)
    stop_words = {
        form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(word in stop_words for word in words),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(width)
            }
        ),
        len(lines),
        len(lines) - len(set(lines)),
        sum(
            bool(re.match(f"[-*•‣◦▪][{WHITESPACE}]", line.lstrip(WHITESPACE)))
            for line in lines
        ),
        sum(line.rstrip(WHITESPACE).endswith(("...", "…")) for line in lines),
    )


def make_sentence(n_words, start=0):
    return " ".join(
        "the" if n % 5 == 0 else f"word{n}" for n in range(start, start + n_words)
    )


def random_text(rng):
    """Generate random text from a two-word vocabulary so that n-grams and lines repeat."""
    words = rng.sample(
        ["the", "FÜR", "Le", "a", "#$", "12", "漢🙂", "-", "so...", "x\xa0y"], 2
    )
    separators = [" "] * 6 + ["\n", "\n\n", "\r\n", "\t", " \x0b\x0c"]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(70))
    )


@pytest.mark.parametrize("width", [1, 3, 8])
def test_counts_match_python_reference(spark, width):
    rows = [*((n, random_text(Random(n))) for n in range(400)), *EDGE_CASE_ROWS]
    result = apply_rules(documents(spark, rows), RuleSet(window_words=width))
    expected = Counter(
        (doc_id, *reference_counts(text, width)) for doc_id, text in rows
    )
    assert bag(result, "doc_id", *COUNT_DESCRIPTIONS) == expected


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic texts that each violate exactly one rule.
    texts = {
        "too_short": make_sentence(19),
        "word_length": make_sentence(30) + " " + "long" * 100,
        "symbols": make_sentence(30) + " a#b#c#d#",
        "stop_words": make_sentence(60).replace("the", "tea"),
        "letterless": make_sentence(30) + "".join(f" {n}00" for n in range(20)),
        "repetitive": make_sentence(30) + " " + make_sentence(10),
        "duplicate_lines": make_sentence(30) + "\nclick" * 6,
        "bullets": "\n".join(f"• {make_sentence(5, 5 * n)}" for n in range(8)),
        "ellipses": make_sentence(30) + "...",
    }
    rows = [*enumerate(texts.values()), (99, make_sentence(20)), (100, "#")]
    result = apply_rules(documents(spark, rows))
    rows_by_id = collect_by_key(result, "doc_id")
    assert [rows_by_id[n].failed for n in range(len(texts))] == [
        [name] for name in texts
    ]
    assert [doc_id for doc_id, row in rows_by_id.items() if row.kept] == [99]
    report = collect_by_key(summarize_rule_failures(result), "rule")
    assert report["symbols"][1:] == (2, 1) and report["bullets"][1:] == (1, 1)


def test_thresholds_are_inclusive(spark):
    # In double precision, 0.07 * 100 is slightly above 7 and 0.29 * 100 is slightly below 29.
    rule_set = RuleSet(
        [QualityRule("symbols", "n_symbols", "n_words", at_least=0.07, at_most=0.29)]
    )
    docs = documents(spark, [(n, "# " * n + "a " * (100 - n)) for n in (6, 7, 29, 30)])
    result = apply_rules(docs, rule_set)
    assert result.columns == ["doc_id", "n_words", "n_symbols", "failed", "kept"]
    assert collect_sorted(result.filter("kept"), "doc_id") == [(7,), (29,)]


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    valid_rows = [
        (1, make_sentence(40)),
        (1, make_sentence(40)),
        (None, make_sentence(25)),
    ]
    assert bag(
        drop_rule_violations(documents(spark, valid_rows + EDGE_CASE_ROWS))
    ) == bag(documents(spark, valid_rows))
    empty_df = documents(spark, [])
    assert apply_rules(empty_df).count() == drop_rule_violations(empty_df).count() == 0


def test_counts_very_long_text_without_truncation(spark):
    text = f"{make_sentence(499_990)} {make_sentence(10)}"
    (row,) = apply_rules(documents(spark, [(1, text)])).collect()
    assert (row.n_words, row.n_repeat_words, row.kept) == (500_000, 20, True)


@pytest.mark.parametrize(
    "build",
    [
        lambda: QualityRule("unknown", "n_vowels", at_most=1),
        lambda: QualityRule("unbounded", "n_words"),
        lambda: QualityRule("crossed", "n_words", at_least=2, at_most=1),
        lambda: RuleSet([]),
        lambda: RuleSet([QualityRule("twice", "n_words", at_least=1)] * 2),
        lambda: RuleSet(window_words=0),
    ],
)
def test_rejects_invalid_rules_and_rule_sets(build):
    with pytest.raises(SettingsError):
        build()


def test_query_matches_sql_in_single_pass_without_python_udfs(spark, sample_dir):
    result = queries.rule_verdicts(spark, sample_dir)
    assert_same_rows(result.toArrow(), run_sql(queries.RULE_VERDICTS_SQL, sample_dir))
    plan = get_executed_plan(result)
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count("regexp_extract_all") == 1


def test_keeps_good_documents_and_drops_junk(spark, sample_dir):
    result = queries.rule_verdicts(spark, sample_dir).filter("n_words >= 20")
    labelled_df = result.join(queries.table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05
