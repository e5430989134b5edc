"""Investment styles: clusters of stocks with similar factor exposures."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    sqrt,
    struct,
    when,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.numbers import clip
from equisift.toolkit.ranking import top_n_per_group
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200

# Price spikes produce extreme betas; clipping keeps these outliers from forming their own clusters.
MAX_ABS_BETA = 3.0


def cluster_styles(
    fits: DataFrame,
    config: ScreenConfig,
    n_styles: int = 8,
    min_obs: int = WEEKS_PER_YEAR,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the fitted tickers by running k-means on their clipped betas.

    Returns the assignments (each ticker's `style_id` and `distance` to its centroid) and the
    centroids. There are fewer than `n_styles` clusters only if there are fewer distinct points.
    """
    beta_cols = [f"beta_{name}" for name in config.factors]
    points = checkpoint(
        fits.filter(col("alpha").isNotNull() & (col("n_obs") >= min_obs)).select(
            "ticker",
            *[
                clip(beta, -MAX_ABS_BETA, MAX_ABS_BETA).alias(beta)
                for beta in beta_cols
            ],
        )
    )
    distinct_points = points.select(*beta_cols).distinct()
    if distinct_points.count() <= n_styles:
        styles = top_n_per_group(distinct_points, [], beta_cols, n_styles, "style_id")
        styles = styles.withColumn("style_id", col("style_id").cast("int"))
        return _compute_centroids_and_distances(
            points.join(styles, beta_cols), beta_cols
        )

    # K-means can leave clusters empty. Reseed each with the point farthest from its centroid.
    labelled, n_nonempty = _k_means(points, beta_cols, n_styles)
    for style_id in range(n_nonempty + 1, n_styles + 1):
        assignments, _ = _compute_centroids_and_distances(labelled, beta_cols)
        farthest = (
            assignments.orderBy(desc("distance"), "ticker").select(*beta_cols).first()
        )
        reassigned_id = when(array(*beta_cols) == lit(list(farthest)), style_id)
        labelled = labelled.withColumn("style_id", coalesce(reassigned_id, "style_id"))
    return _compute_centroids_and_distances(labelled, beta_cols)


def _compute_centroids_and_distances(
    labelled: DataFrame, beta_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    centroids = checkpoint(
        labelled.groupBy("style_id").agg(
            count("*").alias("n_stocks"), *[avg(beta).alias(beta) for beta in beta_cols]
        )
    )
    # Safe to broadcast: there are at most `n_styles` centroids.
    lookup = broadcast(centroids.select("style_id", struct(*beta_cols).alias("centre")))
    distance = sqrt(sum((col(beta) - col("centre")[beta]) ** 2 for beta in beta_cols))
    assignments = labelled.join(lookup, "style_id")
    return (
        assignments.select(
            "ticker", *beta_cols, "style_id", distance.alias("distance")
        ),
        centroids,
    )


def _k_means(
    points: DataFrame, beta_cols: list[str], n_styles: int
) -> tuple[DataFrame, int]:
    """Return the points with a consecutive, 1-based `style_id`, and the non-empty cluster count."""
    vectors = points.withColumn("features", array_to_vector(array(*beta_cols)))
    model = KMeans(k=n_styles, seed=0, maxIter=MAX_ITERATIONS).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The styles may not have settled after %d iterations", MAX_ITERATIONS
        )
    nonempty_ids = [
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    ]
    style_id = (
        array_position(lit(nonempty_ids), col("prediction"))
        .cast("int")
        .alias("style_id")
    )
    return model.transform(vectors).select(*points.columns, style_id), len(nonempty_ids)
