"""Random forest regressor (Breiman, 2001) that predicts a fair P/E from operating metrics only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from equisift.errors import InputError
from equisift.operators.valuation import OPERATING_METRICS
from equisift.sources.versions import get_current_version, new_version
from equisift.toolkit import files
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.imputer import ExactMedianImputer
from equisift.toolkit.ranking import add_global_row_number
from equisift.toolkit.scratch import checkpoint

_ROWS_PER_TASK = 25_000
_MIN_TRAINING_TASKS = 2
_IMPUTED_PREFIX = "_filled_"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and feature columns for the random forest."""

    max_depth: int = 8
    min_leaf: int = 5
    n_trees: int = 100
    seed: int = 42
    features: tuple[str, ...] = OPERATING_METRICS

    def imputer(self) -> ExactMedianImputer:
        """Return the unfitted median imputer used as the first pipeline stage."""
        imputed_cols = [_IMPUTED_PREFIX + name for name in self.features]
        return ExactMedianImputer(
            inputCols=self.features, outputCols=imputed_cols, keyCol="ticker"
        )


@dataclass(frozen=True)
class PeForest:
    """A fitted pipeline that imputes and assembles features, then predicts and clips the P/E.

    The trees predict the offset from the minimum label. On small datasets a tree's bootstrap
    sample can be empty, making it predict zero; the offset keeps that within the label range.
    """

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        training_data: DataFrame,
        settings: ForestSettings = ForestSettings(),
        imputer: Transformer | None = None,
    ) -> PeForest:
        """Fit the model on `actual_pe`. The result does not depend on the input partitioning.

        Missing values are imputed with the training medians, unless `imputer` supplies a
        `settings.imputer()` already fitted on other data.
        """
        label = col("actual_pe")
        n_rows, min_pe, max_pe = training_data.agg(
            count("*"), F.min(label), F.max(label)
        ).first()
        if n_rows == 0:
            raise InputError(
                "no quote has the positive price and earnings that training needs"
            )
        # Bootstrap sampling is per partition, so partitioning must depend only on the data.
        n_tasks = max(_MIN_TRAINING_TASKS, math.ceil(n_rows / _ROWS_PER_TASK))
        rows = training_data.select(
            "ticker", *settings.features, (label - min_pe).alias("_label")
        )
        partitioned = rows.repartition(n_tasks, "ticker").sortWithinPartitions("ticker")
        imputer_stage = imputer.copy() if imputer else settings.imputer()
        return cls(
            Pipeline(
                stages=[
                    imputer_stage,
                    *_build_pipeline_stages(settings, min_pe, max_pe),
                ]
            ).fit(partitioned)
        )

    @property
    def features(self) -> list[str]:
        """The model's input columns, in feature vector order."""
        return [
            name.removeprefix(_IMPUTED_PREFIX)
            for name in self.pipeline.stages[1].getInputCols()
        ]

    @property
    def trees(self) -> RandomForestRegressionModel:
        """The fitted random forest stage."""
        return self.pipeline.stages[2]

    @cached_property
    def fill_values(self) -> dict[str, float]:
        """The imputation value for each feature."""
        null_cols = [lit(None).cast("double").alias(name) for name in self.features]
        null_features = (
            SparkSession.active().range(1, numPartitions=1).select(*null_cols)
        )
        imputed_row = self.pipeline.stages[0].transform(null_features).first()
        return {name: imputed_row[_IMPUTED_PREFIX + name] for name in self.features}

    def predict(self, quotes: DataFrame) -> DataFrame:
        """Add `predicted_pe`, which is never null and lies within the training label range."""
        if missing := [name for name in self.features if name not in quotes.columns]:
            raise InputError(
                f"the valuation model needs the feature {', '.join(missing)}"
            )
        return self.pipeline.transform(quotes)

    def save(self, spark: SparkSession, location: str) -> str:
        """Save the model as the current version at `location` and return the version's path.

        All stages are built into Spark, so `PipelineModel.load` can read it without this library.
        """
        with new_version(spark, location) as version:
            self.pipeline.save(version.path)
        return version.path

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> PeForest | None:
        """Load the current model version from `location`, or return None if there is none."""
        version = get_current_version(spark, location)
        if version is None:
            return None
        if not files.exists(spark, f"{version.path}/stages"):
            raise InputError(
                f"{version.path} holds no saved pipeline: train the model again"
            )
        return cls(PipelineModel.load(version.path))


def _build_pipeline_stages(
    settings: ForestSettings, min_pe: float, max_pe: float
) -> list[Estimator | Transformer]:
    imputed_cols = [_IMPUTED_PREFIX + name for name in settings.features]
    regressor = RandomForestRegressor(
        labelCol="_label",
        featuresCol="_features",
        predictionCol="_above_lowest",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        seed=settings.seed,
    )
    clipped_pe = f"least(double('{min_pe!r}') + greatest(_above_lowest, 0), double('{max_pe!r}'))"
    temp_cols = ", ".join([*imputed_cols, "_features", "_above_lowest"])
    output_sql = (
        f"SELECT * EXCEPT ({temp_cols}), {clipped_pe} AS predicted_pe FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=imputed_cols, outputCol="_features")
    return [assembler, regressor, SQLTransformer(statement=output_sql)]


def assign_folds(training_data: DataFrame, n_folds: int) -> DataFrame:
    """Add a 1-based `fold`, assigned round-robin in ticker hash order to balance fold sizes."""
    ranked = add_global_row_number(
        training_data, [xxhash64("ticker"), "ticker"], "fold"
    )
    return ranked.withColumn("fold", ((col("fold") - 1) % n_folds + 1).cast("int"))


def absolute_error(prediction: Column | float | None = None) -> Column:
    """Return the absolute error of a prediction (default `predicted_pe`) against `actual_pe`."""
    return F.abs(
        col("actual_pe") - (col("predicted_pe") if prediction is None else prediction)
    )


def predict_out_of_fold(
    training_data: DataFrame,
    imputer: Transformer,
    grid: Sequence[ForestSettings],
    n_folds: int = 3,
) -> DataFrame:
    """Return each ticker's out-of-fold P/E prediction for every hyperparameter set in `grid`."""
    with_folds = assign_folds(training_data, n_folds)
    if with_folds.count() < 2:
        raise InputError(
            "cross-validation needs two quotes with a positive price and earnings"
        )

    def predict_fold(settings: ForestSettings, fold: int) -> DataFrame:
        forest = PeForest.train(
            with_folds.filter(col("fold") != fold), settings, imputer
        )
        predictions = forest.predict(with_folds.filter(col("fold") == fold)).select(
            lit(settings.max_depth).alias("max_depth"),
            lit(settings.min_leaf).alias("min_leaf"),
            "ticker",
            "fold",
            "actual_pe",
            "predicted_pe",
        )
        return checkpoint(predictions)

    fold_jobs = [
        partial(predict_fold, settings, fold + 1)
        for settings in grid
        for fold in range(n_folds)
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(training_data.sparkSession, *fold_jobs)
    )


def explain_predictions(forest: PeForest, quotes: DataFrame) -> DataFrame:
    """Compute per-ticker feature contributions to the predicted P/E and global feature importance.

    Returns one row per ticker and `feature`. `contribution` is the exact Shapley value against a
    baseline with every feature set to its imputation value, whose prediction is `baseline_pe`. A
    ticker's contributions therefore sum to `predicted_pe - baseline_pe`. `overall_share` is the
    feature's share of all absolute contributions, and `split_share` is its share of the trees'
    variance reduction.
    """
    features = forest.features
    pe = col("predicted_pe")
    effects = [
        struct(
            lit(name).alias("feature"),
            max_by(name, "subset").alias("feature_value"),
            F.sum(pe * _shapley_weight(index, len(features))).alias("contribution"),
            lit(float(forest.trees.featureImportances[index])).alias("split_share"),
        )
        for index, name in enumerate(features)
    ]
    contributions = checkpoint(
        forest.predict(_expand_feature_subsets(quotes, forest.fill_values))
        .groupBy("ticker")
        .agg(
            max_by(pe, "subset").alias("predicted_pe"),
            min_by(pe, "subset").alias("baseline_pe"),
            array(*effects).alias("effects"),
        )
        .select("ticker", "predicted_pe", "baseline_pe", inline("effects"))
    )
    totals = dict(
        contributions.groupBy("feature").agg(F.sum(F.abs("contribution"))).collect()
    )
    totals_map = create_map(
        *[lit(x) for name in features for x in (name, totals.get(name, 0.0))]
    )
    share = try_divide(totals_map[col("feature")], lit(sum(totals.values())))
    return contributions.withColumn("overall_share", share)


def _in_subset(index: int) -> Column:
    return bit_get("subset", lit(index)) == 1


def _expand_feature_subsets(
    quotes: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Explode each ticker into one row per feature `subset` bitmask, imputing excluded features."""
    # The explode costs far more than the input size suggests, so Spark must not coalesce partitions.
    n_cores = quotes.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(quotes.count() / _ROWS_PER_TASK))
    masked_features = {
        name: coalesce(when(_in_subset(index), col(name)), lit(fill_value))
        for index, (name, fill_value) in enumerate(fill_values.items())
    }
    return (
        quotes.select("ticker", *fill_values)
        .repartition(n_tasks, "ticker")
        .withColumn("subset", explode(sequence(lit(0), lit(2 ** len(fill_values) - 1))))
        .withColumns(masked_features)
    )


def _shapley_weight(index: int, n_features: int) -> Column:
    """Return a subset's Shapley weight: positive if it includes the feature, otherwise negative."""
    weights = lit(
        [1 / (n_features * math.comb(n_features - 1, k)) for k in range(n_features)]
    )
    size = bit_count("subset")
    return when(_in_subset(index), get(weights, size - 1)).otherwise(
        -get(weights, size)
    )
