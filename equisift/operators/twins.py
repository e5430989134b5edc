"""Detection of highly correlated tickers, such as one share quoted under two names.

Correlation is the cosine similarity of centred return vectors, so random-hyperplane LSH (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002) hashes correlated series into
the same buckets. The exact correlation is then computed only for series that share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    pandas_udf,
    posexplode_outer,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    unhex,
)

from equisift.config import WEEKS_PER_YEAR, ScreenConfig
from equisift.functions.numbers import is_finite
from equisift.toolkit.scratch import checkpoint
from equisift.toolkit.skew import salted_join, tiled_join

# Candidate band widths in bits, and the sample sizes used to estimate their collision counts.
_CANDIDATE_BAND_BITS = range(8, 63, 3)
_SAMPLE_BANDS = 6
_SAMPLE_SERIES = 100_000


def find_correlated_pairs(
    returns: DataFrame,
    config: ScreenConfig,
    min_correlation: float = 0.99,
    n_weeks: int = WEEKS_PER_YEAR,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Find ticker pairs that reach `min_correlation` over the last `n_weeks` complete weeks.

    There are no false positives. A pair exactly at the threshold is missed with probability
    `false_negative_rate`, and more correlated pairs far less often. Series that are identical up
    to scale are deduplicated before the search.
    """
    ticker_vectors = checkpoint(_build_unit_vectors(returns, config, n_weeks))
    series = checkpoint(ticker_vectors.drop("ticker").dropDuplicates(["series"]))
    pairs = find_candidate_pairs(series, n_weeks, min_correlation, false_negative_rate)
    for side, other_side in ("ab", "ba"):
        pairs = salted_join(
            pairs,
            _suffix_columns(series, side),
            [f"series_{side}"],
            [f"series_{other_side}"],
        )

    dot_product = expr(
        " + ".join(f"vector_a[{i}] * vector_b[{i}]" for i in range(n_weeks))
    )
    correlation = least(dot_product, lit(1.0)).alias("correlation")
    correlated = pairs.select("series_a", "series_b", correlation)
    correlated = correlated.where(col("correlation") >= min_correlation)
    series_tickers = ticker_vectors.select("series", "ticker")
    duplicate_series = series_tickers.groupBy("series").count().where(col("count") > 1)
    matches = checkpoint(
        correlated.union(duplicate_series.select("series", "series", lit(1.0)))
    )

    with_ticker_a = checkpoint(
        tiled_join(matches, _suffix_columns(series_tickers, "a"), ["series_a"])
    )
    return (
        tiled_join(with_ticker_a, _suffix_columns(series_tickers, "b"), ["series_b"])
        .where(
            (col("series_a") != col("series_b")) | (col("ticker_a") < col("ticker_b"))
        )
        .select(
            least("ticker_a", "ticker_b").alias("ticker_a"),
            greatest("ticker_a", "ticker_b").alias("ticker_b"),
            "correlation",
        )
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in ("series", "vector", "ticker")}
    )


def find_candidate_pairs(
    series: DataFrame, n_weeks: int, min_correlation: float, false_negative_rate: float
) -> DataFrame:
    """Return the distinct (series_a, series_b) pairs whose unit `vector`s share an LSH bucket."""
    n_series = series.count()
    collisions = _estimate_collisions_per_band(series, n_series, n_weeks)
    n_bits, n_bands = choose_band_layout(
        n_series, collisions, min_correlation, false_negative_rate
    )
    buckets = checkpoint(_assign_lsh_buckets(series, n_weeks, n_bits, n_bands))
    pairs = tiled_join(
        _suffix_columns(buckets, "a"), _suffix_columns(buckets, "b"), ["band", "bucket"]
    )
    return checkpoint(
        pairs.where("series_a < series_b").select("series_a", "series_b").distinct()
    )


def choose_band_layout(
    n_series: int,
    collisions: Mapping[int, float],
    min_correlation: float,
    false_negative_rate: float,
) -> tuple[int, int]:
    """Return the bits per band and band count that meet the target recall with the fewest rows.

    `collisions` maps band width to the number of colliding pairs per band. The more correlated the
    stocks are, the wider the bands must be to keep that number close to the number of series.
    """
    bit_match_prob = 1 - math.acos(min_correlation) / math.pi

    def required_bands(n_bits: int) -> int:
        return math.ceil(
            math.log(
                false_negative_rate,
                max(1 - bit_match_prob**n_bits, false_negative_rate),
            )
        )

    n_bits = min(
        _CANDIDATE_BAND_BITS,
        key=lambda n: required_bands(n) * (n_series + collisions.get(n, 0)),
    )
    return n_bits, required_bands(n_bits)


def _estimate_collisions_per_band(
    series: DataFrame, n_series: int, n_weeks: int
) -> dict[int, float]:
    """Estimate collisions by band width from sampled bucket sizes. Affects cost, never recall."""
    fraction = min(_SAMPLE_SERIES / max(n_series, 1), 1.0)
    widest_buckets = _assign_lsh_buckets(
        series.sample(fraction, seed=0),
        n_weeks,
        _CANDIDATE_BAND_BITS[-1],
        _SAMPLE_BANDS,
    )
    bucket_sizes = (
        widest_buckets.withColumn("n_bits", explode(lit(list(_CANDIDATE_BAND_BITS))))
        .groupBy(
            "n_bits",
            "band",
            expr(f"shiftright(bucket, {_CANDIDATE_BAND_BITS[-1]} - n_bits)"),
        )
        .count()
    )
    n_pairs = F.sum(col("count") * (col("count") - 1)) / (
        2 * _SAMPLE_BANDS * fraction**2
    )
    return dict(bucket_sizes.groupBy("n_bits").agg(n_pairs).collect())


def _build_unit_vectors(
    returns: DataFrame, config: ScreenConfig, n_weeks: int
) -> DataFrame:
    """Centre and L2-normalise complete, non-constant return series. `series` hashes the vector."""
    first_day = config.run_date - timedelta(weeks=n_weeks)
    ticker_returns = (
        returns.where(col("week_end").between(first_day, config.last_day))
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("week_end", "ret")))["ret"].alias("rets"),
            avg("ret").alias("mean"),
            (stddev_pop("ret") * math.sqrt(n_weeks)).alias("length"),
        )
        .where((size("rets") == n_weeks) & (array_min("rets") < array_max("rets")))
        .where(is_finite("length"))
    )
    vector = transform("rets", lambda ret: (ret - col("mean")) / col("length"))
    # Round to 11 decimals to ignore floating-point noise between rescaled copies of a price series.
    digest = unhex(
        md5(transform(vector, lambda x: floor(x * 1e11 + 0.5)).cast("string"))
    )
    return ticker_returns.select(
        "ticker", digest.alias("series"), vector.alias("vector")
    )


def _assign_lsh_buckets(
    series: DataFrame, n_weeks: int, n_bits: int, n_bands: int
) -> DataFrame:
    hyperplanes = np.random.default_rng(0).standard_normal((n_weeks, n_bands * n_bits))
    bit_weights = 1 << np.arange(n_bits)

    @pandas_udf("array<long>")
    def compute_signatures(vectors: pd.Series) -> pd.Series:
        sign_bits = np.stack(vectors) @ hyperplanes > 0
        return pd.Series(list(sign_bits.reshape(-1, n_bands, n_bits) @ bit_weights))

    return series.select(
        "series", posexplode_outer(compute_signatures("vector")).alias("band", "bucket")
    )
