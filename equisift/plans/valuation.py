"""Jobs that train, tune and load the random forest valuation model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, when

from equisift.errors import EquisiftError
from equisift.operators import valuation
from equisift.operators.pe_forest import (
    ForestSettings,
    PeForest,
    absolute_error,
    assign_folds,
    predict_out_of_fold,
)
from equisift.sources.inputs import Inputs
from equisift.toolkit.concurrency import run_concurrently
from equisift.toolkit.scratch import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

TUNING_GRID = tuple(
    ForestSettings(depth, min_leaf) for depth in (4, 8) for min_leaf in (5, 20)
)


@dataclass(frozen=True)
class TrainingResult:
    """A trained forest, its predictions, and the holdout MAE of the forest and a mean baseline."""

    forest: PeForest
    predictions: DataFrame
    held_out_error: float | None
    baseline_error: float | None


def load_market(inputs: Inputs) -> DataFrame:
    """Load the latest quote for every ticker, in the universe or not, checkpointed for reuse."""
    return checkpoint(valuation.latest_quotes(inputs.read("valuation_inputs")))


def train_forest(
    market: DataFrame, location: str, settings: ForestSettings = ForestSettings()
) -> TrainingResult:
    """Train on the latest quotes of about 80% of tickers, evaluate on the rest and save the model."""
    is_held_out = col("held_out")
    labelled, imputer = run_concurrently(
        market.sparkSession,
        lambda: assign_folds(valuation.filter_profitable(market), HOLDOUT_MODULUS),
        lambda: settings.imputer().fit(market),
    )
    labelled = labelled.withColumn("held_out", col("fold") == HOLDOUT_MODULUS)
    train_df = labelled.filter(~is_held_out)
    forest = PeForest.train(train_df, settings, imputer)
    scored = forest.predict(labelled).select(
        "ticker", "actual_pe", "held_out", "predicted_pe"
    )
    _, predictions, mean_label = run_concurrently(
        market.sparkSession,
        lambda: forest.save(market.sparkSession, location),
        lambda: checkpoint(scored),
        lambda: train_df.agg(avg("actual_pe")).first()[0],
    )
    mae_exprs = [avg(absolute_error()), avg(absolute_error(mean_label))]
    holdout_mae, baseline_mae = predictions.filter(is_held_out).agg(*mae_exprs).first()
    log.info(
        "Held-out mean absolute P/E error: %s (guessing the mean: %s)",
        holdout_mae,
        baseline_mae,
    )
    return TrainingResult(forest, predictions, holdout_mae, baseline_mae)


def train_and_verify_forest(market: DataFrame, location: str) -> TrainingResult:
    """Run `train_forest`, then raise unless the reloaded model makes identical predictions."""
    result = train_forest(market, location)
    expected = result.forest.predict(market).withColumnRenamed(
        "predicted_pe", "expected_pe"
    )
    comparison = PeForest.load(market.sparkSession, location).predict(expected)
    if n_mismatches := comparison.filter(
        col("predicted_pe") != col("expected_pe")
    ).count():
        raise EquisiftError(
            f"the model saved at {location} differs on {n_mismatches} tickers"
        )
    return result


def load_or_train_forest(market: DataFrame, location: str) -> PeForest:
    """Load the forest saved at `location`, or train and save one if none exists."""
    forest = PeForest.load(market.sparkSession, location)
    if forest is None:
        log.info("There is no valuation model at %s: training one", location)
        forest = train_forest(market, location).forest
    return forest


def make_persisted_forest_model(location: str) -> valuation.ValuationModel:
    """Return a valuation model backed by `load_or_train_forest`."""
    return lambda market: load_or_train_forest(market, location).predict


def tune_forest(
    market: DataFrame, location: str, grid: Sequence[ForestSettings] = TUNING_GRID
) -> DataFrame:
    """Cross-validate the grid's depths and leaf sizes, then refit the best on all tickers and save.

    Returns the out-of-fold predictions with each setting's mean absolute error (`mae`) and an
    `is_best` flag. Ties are broken in favour of the more strongly regularised setting.
    """
    labelled = valuation.filter_profitable(market)
    imputer = grid[0].imputer().fit(market)
    predictions = predict_out_of_fold(labelled, imputer, grid)

    def matches_settings(settings: ForestSettings) -> Column:
        return (col("max_depth") == settings.max_depth) & (
            col("min_leaf") == settings.min_leaf
        )

    mae_df = predictions.agg(
        *[avg(when(matches_settings(s), absolute_error())) for s in grid]
    )
    mae_by_settings = dict(zip(grid, mae_df.first()))
    best = min(grid, key=lambda s: (mae_by_settings[s], s.max_depth, -s.min_leaf))
    log.info(
        "Best setting: %s, with a mean absolute P/E error of %s",
        best,
        mae_by_settings[best],
    )
    PeForest.train(labelled, best, imputer).save(market.sparkSession, location)

    mae = coalesce(
        *[
            when(matches_settings(settings), error)
            for settings, error in mae_by_settings.items()
        ]
    )
    return predictions.withColumns({"mae": mae, "is_best": matches_settings(best)})
