"""Column expressions for text processing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract_all, transform

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def word_array(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced.

    Spark does not eliminate common subexpressions inside lambda bodies, so an array referenced in
    one would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
