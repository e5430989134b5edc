"""Document quality scoring with hierarchical empirical Bayes.

The classifier provides each document's evidence. Its prior is the mean score of the other
documents in its path, shrunk towards the mean of the host's other paths, which is in turn shrunk
towards the corpus mean. The shrinkage at each level is estimated from the corpus by nested ANOVA,
so sites have little influence when between-site variance is low or when they have few documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from equisift.llm.arrays import text_slices
from equisift.llm.classifier import DocumentClassifier
from equisift.llm.frames import (
    ROW_KEY_TYPE,
    materialize,
    row_key,
    text_or_empty,
    anti_join_keys,
)
from equisift.toolkit.skew import look_up

# Prior strength is a pseudo-count of documents: at least 1, and this value if sites do not vary.
_MAX_PRIOR_STRENGTH = 1e12
_PROBABILITY_EPSILON = 1e-9

_EVIDENCE_SCHEMA = f"key {ROW_KEY_TYPE}, host string, path string, evidence double"


class SiteColumns(NamedTuple):
    """Column expressions for a document's host and its path within that host."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> SiteColumns:
        """Extract the host (without `www.`) and the top-level directory from a URL."""
        host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
        return cls(
            host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
        )


class _Priors(NamedTuple):
    """The corpus mean quality and the prior strength (document pseudo-count) at each level."""

    mean: float
    host_strength: float
    path_strength: float


def compute_quality_scores(
    docs: DataFrame,
    classifier: DocumentClassifier,
    site: SiteColumns,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document: doc_id, quality, kept, text_quality, path_prior and host_prior.

    `quality` is the posterior probability that the document is good, and `kept` is true if it is
    at least `threshold`. `text_quality` is the classifier's score alone. Both priors exclude the
    document itself, so its evidence is not double-counted.

    Text that is null or has no words gets quality 0 and does not affect its site's priors. A null
    host or path is treated as empty. IDs are only passed through, and duplicate rows are each
    counted and get the same result. Long texts are not truncated. Empty input gives empty output.
    """
    return _compute_posteriors(docs, classifier, site).select(
        "key.doc_id",
        "quality",
        (col("quality") >= threshold).alias("kept"),
        "text_quality",
        "path_prior",
        "host_prior",
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    site: SiteColumns,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that `compute_quality_scores` marks as kept, with all their columns."""
    rejected_df = _compute_posteriors(docs, classifier, site).where(
        col("quality") < threshold
    )
    return anti_join_keys(docs, materialize(rejected_df.select("key"), "rejected"))


def _compute_posteriors(
    docs: DataFrame, classifier: DocumentClassifier, site: SiteColumns
) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            evidence = pa.array(classifier.log_odds(batch["text"]), from_pandas=True)
            yield batch.drop_columns("text").append_column("evidence", evidence)

    site_cols = [
        coalesce(c.cast("string"), lit("")).alias(name)
        for name, c in site._asdict().items()
    ]
    scored_df = docs.select(row_key(), *site_cols, text_or_empty()).mapInArrow(
        score_batches, _EVIDENCE_SCHEMA
    )
    scored_df = materialize(scored_df, "evidence").withColumn(
        "own", _sigmoid(col("evidence"))
    )
    path_stats = materialize(
        scored_df.groupBy("host", "path")
        .agg(count("own"), F.sum("own"), F.sum(col("own") ** 2))
        .toDF("host", "path", "n", "total", "squares")
        .where("n > 0"),
        "paths",
    )
    priors = _estimate_priors(path_stats)

    joined_df = look_up(
        scored_df,
        _add_host_priors(path_stats, priors),
        ["host", "path"],
        ["key"],
        "left",
    )
    leave_one_out = (col("total") - col("own"), col("n") - 1)
    path_prior = _shrink_to_prior(
        *leave_one_out, col("host_prior"), priors.path_strength
    )
    quality = _sigmoid(
        col("evidence") + (_logit(path_prior) - _logit(lit(priors.mean)))
    )
    joined_df = joined_df.withColumns({"quality": quality, "path_prior": path_prior})
    return joined_df.withColumnRenamed("own", "text_quality").fillna(
        0.0, ["quality", "text_quality"]
    )


def _estimate_priors(path_stats: DataFrame) -> _Priors:
    """Estimate the priors from method-of-moments variances between documents, paths and hosts."""
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("n_paths"),
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
        expr("sum(total * total / n) AS path_squares"),
        expr("sum(pow(n, 2)) AS n_squares"),
    )
    sums = host_stats.selectExpr(
        "count(*) AS n_hosts",
        *[f"sum({name}) AS {name}" for name in host_stats.columns[1:]],
        "sum(total * total / n) AS host_squares",
        "sum(pow(n, 2)) AS host_n_squares",
        "sum(n_squares / n) AS nesting",
    ).first()
    if not sums.n_hosts:
        return _Priors(0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH)

    def safe_ratio(numerator: float, denominator: float, default: float = 0.0) -> float:
        return (
            max(numerator, 0) / denominator
            if denominator > _PROBABILITY_EPSILON
            else default
        )

    n, mean = sums.n, sums.total / sums.n
    within_var = safe_ratio(
        sums.squares - sums.path_squares, n - sums.n_paths, mean * (1 - mean)
    )
    between_ss = sums.path_squares - sums.host_squares
    path_var = safe_ratio(
        between_ss - (sums.n_paths - sums.n_hosts) * within_var, n - sums.nesting
    )
    between_ss = (
        sums.host_squares - n * mean**2 - (sums.nesting - sums.n_squares / n) * path_var
    )
    host_var = safe_ratio(
        between_ss - (sums.n_hosts - 1) * within_var, n - sums.host_n_squares / n
    )
    strengths = (
        safe_ratio(within_var, between_var, _MAX_PRIOR_STRENGTH)
        for between_var in (host_var, path_var)
    )
    return _Priors(mean, *(max(strength, 1.0) for strength in strengths))


def _add_host_priors(path_stats: DataFrame, priors: _Priors) -> DataFrame:
    """Add to each path the posterior mean of its host, given the host's other paths."""
    # A path is a single sample from its host, so its weight saturates as its document count grows.
    weight = col("n") * priors.path_strength / (col("n") + priors.path_strength)
    path_stats = path_stats.withColumns(
        {"weight": weight, "vote": weight * col("total") / col("n")}
    )
    host_stats = (
        path_stats.groupBy("host")
        .sum("vote", "weight")
        .toDF("host", "votes", "weights")
    )
    leave_one_out = (col("votes") - col("vote"), col("weights") - col("weight"))
    prior = _shrink_to_prior(
        *leave_one_out, lit(priors.mean), priors.host_strength
    ).alias("host_prior")
    path_stats = look_up(
        path_stats, materialize(host_stats, "hosts"), ["host"], spread_by=["path"]
    )
    return materialize(
        path_stats.select("host", "path", "n", "total", prior), "path-priors"
    )


def _shrink_to_prior(
    total: Column, n: Column, prior: Column, strength: float
) -> Column:
    return prior + (total - n * prior) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))
