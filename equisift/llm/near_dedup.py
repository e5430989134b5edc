"""Near-duplicate detection using banded min-max hashing (LSH), verified on full shingle sets.

1. Compute a signature for each document and reduce exact duplicates to one representative.
2. Treat representatives as candidate pairs if they share an LSH bucket and their signatures match
   in roughly as many positions as the threshold requires. The connected components of these pairs
   are the candidate clusters.
3. Shuffle the text once, and only for documents in a candidate cluster. Verify pairs within each
   cluster on the full shingle sets. The connected components of the verified pairs are the
   near-duplicate groups.

Neither step enumerates all pairs in a bucket or cluster; see `components_within_groups`.

Dissimilar documents that share a long passage, such as site boilerplate, collide in the same
buckets. These hot buckets and clusters are split using their members' rarest shingles as sub-keys.
Length and positional filters prune most sub-buckets, and the rest go through steps 2 and 3 again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from equisift.errors import SettingsError
from equisift.llm.arrays import pack, text_slices, unpack
from equisift.llm.components import (
    LinkPredicate,
    components_within_groups,
    connected_components,
)
from equisift.llm.frames import (
    ROW_KEY_TYPE,
    materialize,
    apply_dedup_flags,
    row_key,
    text_or_empty,
)
from equisift.llm.minmax import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from equisift.toolkit.skew import broadcast_if_small, look_up

# A bucket or candidate cluster is hot if this many of its blocks lie outside its largest component.
CROWD_BLOCKS = 8

# Probability that the signature prefilter rejects a pair exactly at the similarity threshold.
_PREFILTER_FALSE_NEGATIVE_RATE = Fraction(1, 10**7)

_SIGNATURES_SCHEMA = f"key {ROW_KEY_TYPE}, digest binary, n_shingles long, sketch binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingles have Jaccard similarity >= `threshold`.

    With the default bands, the probability that a pair shares no band is 5 in ten million at a
    similarity of 0.8, and 1 in seven billion at 0.85. Lower thresholds need more or shorter bands.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_bands: int = 48
    permutations_per_band: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        sizes = (self.shingle_words, self.n_bands, self.permutations_per_band)
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def n_permutations(self) -> int:
        """The number of hash permutations, which is half the signature length."""
        return self.n_bands * self.permutations_per_band

    def least_agreement(self) -> int:
        """Return a high-probability lower bound on a linked pair's matching signature positions."""
        n, p = 2 * self.n_permutations, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, prob in enumerate(cdf) if prob > _PREFILTER_FALSE_NEGATIVE_RATE
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each document.

    `component_id` is the smallest id in the document's connected component, and the document with
    that id is kept. Words are split on ASCII whitespace, and only A to Z are lowercased.

    A text shorter than the shingle size has one shingle. A null text or one without words has no
    shingles and is never linked. A row with a null id is never linked and is always kept. Rows
    that share an id each get the component of their own text, so duplicate rows get the same
    result. Long texts are shingled without truncation. Empty input produces empty output.
    """
    return _flag_duplicates(docs, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns; see `find_near_duplicates`."""
    return apply_dedup_flags(docs, _flag_duplicates(docs, config))


def _flag_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty())
    hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
    signatures = materialize(
        hashed.mapInArrow(partial(_compute_sketches, config), _SIGNATURES_SCHEMA),
        "signatures",
    )

    doc_id = col("key.doc_id")
    can_link = doc_id.isNotNull() & (col("n_shingles") > 0)
    exact_dups = (
        signatures.filter(can_link).groupBy("digest").agg(F.min(doc_id), count("*"))
    )
    exact_dups = (
        exact_dups.toDF("digest", "original", "copies")
        .filter("copies > 1")
        .drop("copies")
    )
    signatures = look_up(
        signatures, materialize(exact_dups, "copies"), ["digest"], ["key"], "left"
    )
    signatures = signatures.withColumn(
        "node", when(can_link, coalesce("original", doc_id))
    )

    representatives = signatures.filter(doc_id == col("node"))
    sketches = representatives.select("node", col("sketch").alias("content"))
    node_texts = texts.select(doc_id.alias("node"), "text")
    find_components = partial(_link_within_buckets, sketches, node_texts, config)
    memberships = representatives.select(explode("buckets").alias("group"), "node")
    components, hot_buckets = find_components(memberships, CROWD_BLOCKS)
    if not hot_buckets.isEmpty():
        split_components, _ = find_components(
            _split_hot_buckets(hot_buckets, node_texts, config), inf
        )
        components = connected_components(components.union(split_components))

    component_id = coalesce("component", "node", doc_id)
    return look_up(
        signatures, components, ["node"], spread_by=["key"], how="left"
    ).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def _link_within_buckets(
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    memberships: DataFrame,
    crowd: float,
) -> tuple[DataFrame, DataFrame]:
    """Return near-duplicate components within buckets, and members of hot buckets and clusters."""
    min_matches = config.least_agreement()
    candidate_factory = partial(_make_candidate_predicate, min_matches)
    jaccard_factory = partial(_make_jaccard_predicate, config, min_matches)
    buckets = _filter_shared_buckets(memberships).join(sketches.distinct(), "node")
    candidate_clusters, hot_buckets = components_within_groups(
        buckets, candidate_factory, crowd
    )
    candidates = broadcast_if_small(candidate_clusters.toDF("node", "group"))
    candidate_texts = texts.toDF("node", "content").join(candidates, "node")
    components, hot_clusters = components_within_groups(
        candidate_texts, jaccard_factory, crowd
    )
    return components, hot_buckets.union(hot_clusters)


def _filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Drop singleton buckets and deduplicate buckets with identical members."""
    fingerprint = struct(F.min("node"), F.sum(xxhash64("node").cast("decimal(20, 0)")))
    shared_buckets = (
        memberships.groupBy("group")
        .agg(
            fingerprint.alias("roster"),
            (F.min("node") < F.max("node")).alias("is_shared"),
        )
        .filter("is_shared")
        .groupBy("roster")
        .agg(F.min("group").alias("group"))
    )
    shared_buckets = materialize(shared_buckets.select("group"), "buckets")
    return look_up(
        memberships, shared_buckets, ["group"], spread_by=["node"], how="left_semi"
    ).distinct()


def _split_hot_buckets(
    hot_buckets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split hot buckets so that any two linked members still share at least one sub-bucket."""
    hot_buckets = materialize(hot_buckets.toDF("crowd", "node").distinct(), "crowds")
    members = broadcast_if_small(
        materialize(hot_buckets.select("node").distinct(), "crowd-members")
    )
    sub_keys = _filter_shared_buckets(
        _seats_by_rare_shingles(texts.join(members, "node"), config)
    )
    return sub_keys.join(hot_buckets, "node").select(
        xxhash64("crowd", "group").alias("group"), "node"
    )


def _seats_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket texts by their rarest shingles (prefix filtering), so linked pairs share a bucket.

    Linked texts share at least a `threshold` fraction of each one's shingles. With shingles ranked
    by descending frequency, the rarest shared shingle therefore has a rank of at least
    `threshold * size` in both texts. The rank also gives an upper bound on their overlap, and
    hence on the other text's size, which is stored as `reach`
    (Xiao, Wang, Lin and Yu, 2008, "Efficient Similarity Joins for Near Duplicate Detection").
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.ListArray.from_arrays(
                sets.bounds, sets.hashes[sets.ids].view(np.int64)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    shingled = texts.mapInArrow(extract_shingles, "node long, shingles array<long>")
    shingled = materialize(
        shingled.withColumn("text_no", monotonically_increasing_id()), "shingles"
    )
    with_size = shingled.withColumn("size", size("shingles"))
    shingles = with_size.select(
        "node", "text_no", "size", explode("shingles").alias("group")
    )
    shingle_counts = materialize(
        shingles.groupBy("group").count().filter("count > 1"), "shingle-uses"
    )
    rank = row_number().over(
        Window.partitionBy("text_no").orderBy(desc("count"), "group")
    )
    ranked = look_up(
        shingles, shingle_counts, ["group"], spread_by=["node"]
    ).withColumn("rank", rank)
    numerator, denominator = config.threshold.as_integer_ratio()
    max_match_size = expr(
        f"rank * {numerator + denominator}L div {numerator}L - size"
    ).alias("reach")
    rarest = ranked.filter(f"rank * {denominator}L >= size * {numerator}L")
    return _apply_positional_filter(
        materialize(
            rarest.select("group", "node", "size", max_match_size), "rare-seats"
        )
    )


def _apply_positional_filter(memberships: DataFrame) -> DataFrame:
    """Keep memberships that could yield a link, using two aggregates per shingle and no self-join.

    In a linked pair, each text's `size` is at most the other's `reach`, so the smaller text has
    `size <= reach`. The `host_*` columns aggregate over such texts. Pages that share only
    boilerplate stay in a bucket only if they meet this condition or link to a page that does.
    """
    size_bounds = memberships.filter("size <= reach").groupBy("group")
    size_bounds = size_bounds.agg(
        F.min("size").alias("host_size"), F.max("reach").alias("host_reach")
    )
    with_bounds = look_up(
        memberships, materialize(size_bounds, "hosts"), ["group"], spread_by=["node"]
    )
    return with_bounds.filter("host_size <= reach AND size <= host_reach").select(
        "group", "node"
    )


def _compute_sketches(
    config: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = build_shingle_sets(batch["text"], config.shingle_words)
        signatures = compute_signatures(sets, config.n_permutations, config.seed)
        band_keys = compute_band_keys(signatures, config.n_bands)
        row_offsets = np.arange(len(batch) + 1)
        # One byte per value is enough to compare signatures; collisions only add false positives.
        sketches = (signatures >> 4).astype(np.uint8)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": batch["digest"],
                "n_shingles": np.diff(sets.bounds),
                "sketch": pack(sketches.ravel(), row_offsets * sketches.shape[1]),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * band_keys.shape[1], band_keys.ravel()
                ),
            }
        )


def _make_candidate_predicate(min_matches: int, sketches: pa.Array) -> LinkPredicate:
    return partial(
        _signatures_match, unpack(sketches)[0].reshape(len(sketches), -1), min_matches
    )


def _signatures_match(
    rows: np.ndarray, min_matches: int, one: int, others: np.ndarray
) -> np.ndarray:
    return (rows[others] == rows[one]).sum(axis=1, dtype=np.int32) >= min_matches


def _make_jaccard_predicate(
    config: SimilarityConfig, min_matches: int, texts: pa.Array
) -> LinkPredicate:
    sets = build_shingle_sets(texts, config.shingle_words)
    signatures = compute_signatures(sets, config.n_permutations, config.seed)
    sizes = np.diff(sets.bounds)
    max_overlap, (numerator, denominator) = (
        sets.shareable(),
        config.threshold.as_integer_ratio(),
    )

    def meets_threshold(
        overlap: np.ndarray, one: int, others: np.ndarray
    ) -> np.ndarray:
        union = sizes[one] + sizes[others] - overlap
        return (overlap * denominator >= union * numerator) & (overlap > 0)

    def is_linked(one: int, others: np.ndarray) -> np.ndarray:
        linked = meets_threshold(
            np.minimum(max_overlap[one], max_overlap[others]), one, others
        )
        if linked.any():
            linked[linked] = _signatures_match(
                signatures, min_matches, one, others[linked]
            )
            linked[linked] = meets_threshold(
                sets.overlaps(one, others[linked]), one, others[linked]
            )
        return linked

    return is_linked
