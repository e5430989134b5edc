"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from equisift.llm.chat import format_conversations
from equisift.llm.classifier import DocumentClassifier, train_classifier
from equisift.llm.columns import word_array
from equisift.llm.decontamination import benchmark_overlap
from equisift.llm.exact_dedup import find_exact_duplicates
from equisift.llm.frames import text_or_empty
from equisift.llm.importance import TargetModel, rank_samples
from equisift.llm.lm_scoring import score_documents
from equisift.llm.mixing import CorpusMix, MixConfig, prose_ratio
from equisift.llm.near_dedup import SimilarityConfig, find_near_duplicates
from equisift.llm.periodic_runs import find_periodic_runs, most_repeated_run
from equisift.llm.pii import find_pii, train_pii_model
from equisift.llm.pii_patterns import PATTERN_KINDS
from equisift.llm.quality import SiteColumns, compute_quality_scores
from equisift.llm.quality_rules import apply_rules
from equisift.llm.sharding import assign_shards
from equisift.llm.token_files import read_token_files, write_token_files
from equisift.llm.tokenizing import resolve_tokenizer_path
from equisift.toolkit.scratch import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
N_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# HTML markup to strip: scripts, styles, comments, tags and, for simplicity, entities.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|&#?\w++;"
)

# DuckDB SQL reference implementations that the tests compare the queries against.
EXACT_COPIES_SQL = Path(__file__).with_name("exact_copies.sql").read_text()
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text()
)
RULE_VERDICTS_SQL = (
    Path(__file__).with_name("rule_verdicts.sql").read_text(encoding="utf-8")
)
TARGET_DRAW_SQL = Path(__file__).with_name("target_draw.sql").read_text()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_default_classifier(docs: DataFrame, labels: DataFrame) -> DocumentClassifier:
    """Train a classifier whose positive class is high-quality, non-toxic documents."""
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return train_classifier(docs, labels.select("doc_id", is_good.alias("is_good")))


def document_site_columns() -> SiteColumns:
    """Use the source as the host and the language as the path, since documents have no URL."""
    return SiteColumns(host=col("source"), path=col("lang"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    return CorpusMix(
        table(spark, sf_dir, "documents"), DEFAULT_MIX_CONFIG, prose_ratio()
    ).ledger()


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(table(spark, sf_dir, "documents"), held_out)


def conversation_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format every conversation, as logged, as canonical JSON."""
    return format_conversations(table(spark, sf_dir, "conversations"), tools={})


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarize each stored document."""
    output_path = new_scratch_path(spark, "tokens")
    docs = table(spark, sf_dir, "documents")
    write_token_files(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), output_path, EOS_TOKEN_ID
    )
    stored_df = read_token_files(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that each document is fit for training, from its text and site."""
    docs = table(spark, sf_dir, "documents")
    classifier = train_default_classifier(docs, table(spark, sf_dir, "labels"))
    return compute_quality_scores(docs, classifier, document_site_columns())


def page_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that each web page is fit for training, from text, host and path."""
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels")
    classifier = train_default_classifier(docs, labels)
    text = trim(
        regexp_replace(regexp_replace("html", _MARKUP_PATTERN, " "), " {2,}", " ")
    )
    pages = table(spark, sf_dir, "pages").withColumns(
        {"doc_id": col("page_id"), "text": text}
    )
    scores = compute_quality_scores(pages, classifier, SiteColumns.of_url(col("url")))
    return scores.withColumnRenamed("doc_id", "page_id")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts that share 80% of word bigrams."""
    return find_near_duplicates(
        table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups = find_exact_duplicates(table(spark, sf_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so adding one would move every boundary and `grown_shard` is null.
    """
    docs = table(spark, sf_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a hash of the pattern matches, plus all spans."""
    docs = table(spark, sf_dir, "documents")
    pattern_matches = F.filter("spans", lambda span: span["by"] == "pattern")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_pii(docs, train_pii_model(docs)).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item IDs."""
    docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and rule results. `base_failed` flags short or repetitive text."""
    base_failed = arrays_overlap("failed", lit(["too_short", "repetitive"]))
    return apply_rules(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def target_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts and its rank in a 25% sample."""
    docs = table(spark, sf_dir, "documents")
    model = TargetModel.fit(docs, table(spark, sf_dir, "benchmark"))
    return rank_samples(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and hashes of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_periodic_runs(docs)
        .withColumn("strongest", most_repeated_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            expr("1000 * strongest.length div strongest.period").alias(
                "exponent_milli"
            ),
            sha2(concat_ws("", run_lines), 256).alias("runs_sha256"),
            sha2(concat_ws(" ", word_array(col("collapsed"))), 256).alias(
                "collapsed_sha256"
            ),
        )
    )
