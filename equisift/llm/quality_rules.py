"""Heuristic quality rules: a set of thresholds compiled into a single Spark expression.

Each rule bounds a text count or the ratio of two counts. The expression computes each referenced
count once and compares with integer arithmetic, so a text exactly at a threshold passes. It needs
no shuffle or Python worker, so it also works on streaming DataFrames.

The rule types follow Rae et al. (2021), "Scaling Language Models", appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from equisift.errors import SettingsError
from equisift.llm.columns import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    bind_once,
    word_array,
)
from equisift.llm.frames import text_or_empty

# The counts a rule can reference. Words are delimited by ASCII whitespace.
COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_stop_words": "stop words: in lower case, capitalised or in capitals",
    "n_letterless_words": "words without a letter of any script",
    "n_repeat_words": "words inside a window that the text holds twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end with an ellipsis",
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by have".split(),
    *"der die das und den von zu mit sich des auf für ist nicht ein eine".split(),
    *"le la les de du et un une que qui est pour dans par avec pas".split(),
    *"el los las del y en una se por con no su para es al".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that passes if `count`, divided by the count `per` if given, is within the bounds.

    Bounds are inclusive and interpreted as decimals. A 0/0 ratio passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.count not in COUNT_DESCRIPTIONS or self.per not in (
            None,
            *COUNT_DESCRIPTIONS,
        ):
            raise SettingsError(
                f"rule {self.name} may only refer to {', '.join(COUNT_DESCRIPTIONS)}"
            )
        bounds = [bound for bound in (self.at_least, self.at_most) if bound is not None]
        if not bounds or bounds != sorted(bounds):
            raise SettingsError(f"rule {self.name} needs a bound, or two in order")

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true if the `counts` struct violates this rule."""
        per_count = counts[self.per] if self.per else lit(1).cast("long")

        def scaled_difference(bound: float) -> Column:
            fraction = Fraction(bound).limit_denominator(10**6)
            return (
                counts[self.count] * fraction.denominator
                - per_count * fraction.numerator
            )

        too_low = (
            lit(False)
            if self.at_least is None
            else scaled_difference(self.at_least) < 0
        )
        too_high = (
            lit(False) if self.at_most is None else scaled_difference(self.at_most) > 0
        )
        return too_low | too_high


PROSE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("letterless", "n_letterless_words", per="n_words", at_most=0.3),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullets", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipses", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


@dataclass(frozen=True)
class RuleSet:
    """Quality rules, stop words, and the window size in words used to detect repetition."""

    rules: Sequence[QualityRule] = PROSE_RULES
    stop_words: Sequence[str] = STOP_WORDS
    window_words: int = 8

    def __post_init__(self) -> None:
        if not self.rules or len({rule.name for rule in self.rules}) != len(self.rules):
            raise SettingsError("a rule table needs rules with distinct names")
        if self.window_words < 1:
            raise SettingsError("a window needs at least one word")

    def compile(self, text: Column) -> Column:
        """Build a struct of the counts the rules use, plus `failed`, the names of violated rules."""

        def evaluate_rules(counts: Column) -> Column:
            violations = [
                when(rule.is_broken(counts), rule.name) for rule in self.rules
            ]
            return counts.withField("failed", array_compact(array(*violations)))

        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        )
        parts = struct(word_array(text).alias("words"), lines.alias("lines"))
        return bind_once(
            bind_once(parts, lambda p: self._counts(text, p["words"], p["lines"])),
            evaluate_rules,
        )

    def _counts(self, text: Column, words: Column, lines: Column) -> Column:
        stop_word_variants = {
            case(word)
            for word in self.stop_words
            for case in (str, str.title, str.upper)
        }

        def count_matching(items: Column, pattern: str) -> Column:
            return size(F.filter(items, lambda item: item.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_word_variants)))
            ),
            "n_letterless_words": size(words) - count_matching(words, r"\p{L}"),
            "n_repeat_words": _count_words_in_repeated_windows(
                words, self.window_words
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, rf"\A{WHITESPACE_PATTERN}*+[-*•‣◦▪]{WHITESPACE_PATTERN}"
            ),
            "n_ellipsis_lines": count_matching(
                lines, rf"(\.\.\.|…){WHITESPACE_PATTERN}*+\z"
            ),
        }
        used_names = {name for rule in self.rules for name in (rule.count, rule.per)}
        return struct(
            *[
                counts[name].cast("long").alias(name)
                for name in COUNT_DESCRIPTIONS
                if name in used_names
            ]
        )


def _count_words_in_repeated_windows(words: Column, window_size: int) -> Column:
    """Count the words covered by repeated windows (n-grams), found by sorting the windows.

    If all window hashes are distinct, there are no repeats and the sort is skipped.
    """
    starts = sequence(lit(0), size(words) - window_size)

    def window_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(window_size)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            neighbours = [
                get(sorted_windows, index + step)["window"] for step in (-1, 1)
            ]
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        # Count each window only up to the next one's start. `least` ignores the final null gap.
        gaps = transform(
            repeated_starts,
            lambda start, index: get(repeated_starts, index + 1) - start,
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(window_size))
        )

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window_at(start)).alias("window"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*window_at(start)))
    return (
        when(size(words) <= window_size, 0)
        .when(size(array_distinct(hashes)) > size(words) - window_size, 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(starts, build_entry)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )


def apply_rules(docs: DataFrame, rule_set: RuleSet = RuleSet()) -> DataFrame:
    """Evaluate the rules and return `doc_id`, the counts they use, `failed` and `kept` per row.

    Rows are evaluated independently, so duplicate rows and null or duplicate IDs each get a result,
    and empty input gives empty output. Null or blank text has zero counts. Long texts are not
    truncated: n words take O(n log n) time and O(n) memory. Other columns are not read.
    """
    evaluated_df = docs.select(
        "doc_id", rule_set.compile(text_or_empty()).alias("verdict")
    )
    return evaluated_df.select(
        "doc_id", "verdict.*", (size("verdict.failed") == 0).alias("kept")
    )


def drop_rule_violations(docs: DataFrame, rule_set: RuleSet = RuleSet()) -> DataFrame:
    """Return the rows that `apply_rules` marks as kept, with all columns regardless of name."""
    return docs.filter(size(rule_set.compile(text_or_empty())["failed"]) == 0)


def summarize_rule_failures(results_df: DataFrame) -> DataFrame:
    """Count the rows each violated rule rejects, in total and on its own, for threshold tuning."""
    return (
        results_df.select(
            explode("failed").alias("rule"), (size("failed") == 1).alias("alone")
        )
        .groupBy("rule")
        .agg(
            F.count("*").alias("n_rejected"),
            count_if("alone").alias("n_rejected_alone"),
        )
    )
