"""Synthetic corpora and helpers for the tests."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key SIZE shard digest node draw row kept block _salt a.b".split()
)

LONG_TEXT = " ".join(f"w{n * n % 7919}" for n in range(60_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "single"),
    (9005, "ÉCOLE École école joined 漢字 🙂 \x00 nul"),
    (9006, LONG_TEXT),
    (9007, "x" * 100_000),
    (9008, "this whole row is repeated"),
    (9008, "this whole row is repeated"),
    (9009, "one text under a reused id"),
    (9009, "quite another sentence"),
    (None, "a row without an id"),
    (-(2**63), "the smallest id there is"),
]


def generate_text(rng: Random, n_words: int, vocabulary: int = 400) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    syllables = "ba ko mi nu re sa ti vo le da".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text, `extra_schema` and conflicting columns."""
    docs = make_df(spark, "doc_id long, text string" + extra_schema, rows).repartition(
        3
    )
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def bag(result: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, optionally selecting only the given columns."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the `documents` and `benchmark` tables in a folder."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
