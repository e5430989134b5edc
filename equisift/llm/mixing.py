"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only Spark functions.

Each source first contributes as many full epochs as fit within its target. For the remainder, each
document gets an exponentially distributed sampling key with its quality as the rate. Documents are
selected in key order until their cumulative size reaches the remainder, which yields a weighted
sample without replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from equisift.errors import SettingsError
from equisift.llm.frames import materialize, row_key, text_or_empty
from equisift.llm.prefix_sums import PrefixSums
from equisift.toolkit.ranking import add_global_row_number
from equisift.toolkit.skew import look_up

MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a corpus mix.

    `weights` maps sources to weights, with `None` as the key for the null source; unlisted sources
    get weight 0. If it is a sequence, the weights are assigned cyclically to the sources in code
    point order, nulls last. The word budget is `budget_share` times the corpus word count. Each
    source is capped at `max_epochs` times its own word count, and any shortfall is redistributed
    to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.budget_share, self.max_epochs]
        if not weights or not all(0 <= value < inf for value in values):
            raise SettingsError(
                "a recipe needs weights, and finite amounts that are not negative"
            )


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_ratio() -> Column:
    """Return the fraction of letters and whitespace, as a quality weight for unscored text."""
    non_prose_count = regexp_count(text_or_empty(), lit(r"[^a-z\s\p{L}]"))
    return 1 - try_divide(non_prose_count, length(text_or_empty()))


class CorpusMix:
    """A weighted sample of a corpus with a `source` column, as specified by a `MixConfig`.

    `quality` is a column expression over the documents; those with a null, NaN or non-positive
    quality are sampled last. Sampling keys are derived from a hash of the id, text and seed, so
    results are deterministic regardless of partitioning. Sampling stops at the document boundary
    nearest to the target. Sources and documents both use a distributed sort, so any number of
    sources is supported, even when one of them holds most of the corpus.

    Null is treated as a regular source. Null or empty texts have no words and contribute nothing,
    and long texts are never truncated. Duplicate rows are all counted and, like any rows with tied
    keys, are selected or dropped together. If every source reaches its cap, the mix stays under
    budget. Empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, config: MixConfig, quality: Column | None = None
    ) -> None:
        self._docs = docs
        self._draw = _exponential_key(
            lit(1.0) if quality is None else quality, config.seed
        )
        self._drawn = materialize(
            docs.select(
                row_key(), _source_key(), word_count().alias("size"), self._draw
            ),
            "draws",
        )
        self._quotas = _add_sampling_cutoffs(
            self._drawn, _compute_source_targets(self._drawn, config)
        )

    def ledger(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken, source and copies for each document."""
        return self._with_copies(self._drawn).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            col("source.name").alias("source"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, once per sampled copy."""
        keyed_docs = self._docs.select(
            struct("*").alias("row"), _source_key(), self._draw
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed_docs).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
        joined = look_up(df, self._quotas, ["source"], spread_by=["draw"])
        return joined.withColumn("copies", col("epochs") + is_sampled.cast("long"))


def _source_key() -> Column:
    """Build a non-null join key from the source that sorts the null source last."""
    name = col("source").cast("string")
    return struct(name.isNull().alias("is_null"), name.alias("name")).alias("source")


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), row_key()), 12) + 0.5) / 2.0**52
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return (-log(uniform) / rate).alias("draw")


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        weight_array = lit([float(weight) for weight in config.weights])
        return weight_array[((col("rank") - 1) % len(config.weights)).cast("int")]
    by_name = {
        name: float(weight)
        for name, weight in config.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_name)).cast("array<string>"),
        lit(list(by_name.values())).cast("array<double>"),
    )
    null_weight = when(col("source.is_null"), float(config.weights.get(None, 0)))
    return coalesce(
        null_weight, try_element_at(weight_map, col("source.name")), lit(0.0)
    )


def _compute_source_targets(draws: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target size and its start offset in the concatenated corpus.

    Targets are allocated by water-filling: `min(cap, level * weight)`. If only the first k sources
    in saturation order were capped, the rest would get (budget - sum of those caps) / (remaining
    weight) per unit of weight. The actual level is the maximum over k, so no iterative
    redistribution is needed.
    """
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    saturation_point = coalesce(try_divide("source_size", "weight"), lit(inf)).alias(
        "fills_at"
    )
    sources = (
        add_global_row_number(sizes, ["source"], "rank")
        .withColumn("weight", _source_weight(config))
        .withColumn("place", struct(saturation_point, "rank"))
    )
    prefix_sums = PrefixSums(
        sources, "place", {"source_start": "source_size", "weight_before": "weight"}
    )
    sources = materialize(prefix_sums.apply(sources), "sources")

    budget = float(config.budget_share * prefix_sums.total("source_size"))
    remaining_budget = budget - config.max_epochs * col("source_start")
    remaining_weight = greatest(
        prefix_sums.total("weight") - col("weight_before"), "weight"
    )
    (level,) = (
        sources.filter("weight > 0")
        .agg(F.max(remaining_budget / remaining_weight))
        .first()
    )
    target = least(
        config.max_epochs * col("source_size"), (level or 0.0) * col("weight")
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.withColumns({"target": target, "epochs": epochs})


def _add_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the largest sampling key selected in each source's fractional epoch, or null if none."""
    remainder = col("target") - col("epochs") * col("source_size")
    quotas = targets.select(
        "source", "place", "source_start", remainder.alias("remainder")
    )
    candidates = look_up(draws, quotas, ["source"], spread_by=["draw"])
    candidates = candidates.withColumn("turn", struct("place", "draw", "key"))
    candidates = PrefixSums(candidates, "turn", {"start": "size"}).apply(candidates)
    midpoint = col("start") - col("source_start") + col("size") / 2
    cutoffs = (
        candidates.filter(midpoint < col("remainder"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    quotas = targets.select("source", "source_size", "target", "epochs")
    return materialize(quotas.join(cutoffs, "source", "left"), "quotas")
