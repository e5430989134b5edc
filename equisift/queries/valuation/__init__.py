"""Queries on the valuation models, the second stage of the screen."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from equisift.operators import comparables, pe_forest, valuation
from equisift.plans.screen import Screen, write_valuations
from equisift.plans.valuation import (
    load_or_train_forest,
    make_persisted_forest_model,
    train_and_verify_forest,
    tune_forest,
)
from equisift.queries import query


@query
def valuation_features(run: Screen) -> DataFrame:
    """Return each ticker's latest quote and P/E, with missing metrics imputed using medians."""
    market = run.market
    return valuation.impute_metrics(market, valuation.compute_imputation_values(market))


@query
def peer_fair_value(run: Screen) -> DataFrame:
    """Compute each profitable ticker's fair price and upside at its sector's median P/E."""
    market = run.market
    stocks = valuation.filter_profitable(market).drop(*valuation.OPERATING_METRICS)
    predictions = valuation.sector_median_pe(market)(stocks).select(
        *stocks.columns, "predicted_pe"
    )
    return valuation.with_fair_value(predictions, run.config)


@query
def pe_forest_train(run: Screen) -> DataFrame:
    """Train a random forest and predict P/E for all profitable tickers, including the holdout."""
    market = run.market
    return train_and_verify_forest(market, run.scratch("model")).predictions


@query
def pe_forest_score(run: Screen) -> DataFrame:
    """Return the random forest's fair price and valuation result for each quoted candidate."""
    output_dir = run.scratch("valuation")
    run = replace(run, model=make_persisted_forest_model(f"{output_dir}/model"))
    return write_valuations(run, output_dir)


@query
def pe_forest_tuning(run: Screen) -> DataFrame:
    """Return cross-validated predictions and errors for four regularisation strengths."""
    return tune_forest(run.market, run.scratch("model"))


@query
def pe_feature_importance(run: Screen) -> DataFrame:
    """Measure each operating metric's effect on the predicted P/E, per ticker and overall."""
    market = run.market
    forest = load_or_train_forest(market, run.scratch("model"))
    return pe_forest.explain_predictions(forest, market)


@query
def comparable_companies(run: Screen) -> DataFrame:
    """Find each ticker's five most similar profitable sector peers, with their P/E ratios."""
    return comparables.find_comparable_companies(run.market)
