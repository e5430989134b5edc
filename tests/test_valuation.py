"""Tests for the valuation models: hand-computed peer medians and random forest holdout accuracy."""

import shutil
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from equisift import InputError, Inputs
from equisift.operators import valuation
from equisift.operators.pe_forest import (
    ForestSettings,
    PeForest,
    explain_predictions,
    predict_out_of_fold,
)
from equisift.operators.valuation import OPERATING_METRICS
from equisift.plans.screen import Screen, run_monthly_screen, write_valuations
from equisift.plans.valuation import (
    load_market,
    make_persisted_forest_model,
    train_and_verify_forest,
    train_forest,
    tune_forest,
)
from equisift.queries import CONFIG
from equisift.queries.catalog import load_query_sql
from equisift.toolkit.imputer import ExactMedianImputer
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    utc_timestamp,
    collect_by_key,
    double_columns_ddl,
    make_df,
    collect_sorted,
    run_sql,
)


@pytest.fixture(scope="module")
def market(spark, sample_dir):
    return load_market(Inputs(spark, sample_dir))


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def training(market, model_dir):
    return train_and_verify_forest(market, str(model_dir))


def build_latest_quotes(spark, quotes):
    rows = [
        (i, ticker, utc_timestamp(date(2025, 12, 1)), *rest)
        for i, (ticker, *rest) in enumerate(quotes)
    ]
    return valuation.latest_quotes(make_df(spark, "valuation_inputs", rows))


def test_stock_at_sector_median_is_not_undervalued(spark):
    market_df = build_latest_quotes(
        spark,
        [
            ("CHEAP", "Tea", None, 50.0, 10.0),
            ("MIDDLE", "Tea", None, 0.7, 0.07),
            ("DEAR", "Tea", None, 200.0, 10.0),
            ("LOSS", "Tea", None, 50.0, -1.0),
            ("EMPTIED", "Tea", None, 1.0, 1.0),
            ("EMPTIED", "", None, NAN, None),
        ],
    )
    valuations_df = valuation.with_fair_value(
        valuation.sector_median_pe(market_df)(market_df), CONFIG
    )
    assert collect_sorted(
        valuations_df, "ticker", "sector", "valuation_upside_pct", "undervalued"
    ) == [
        ("CHEAP", "Tea", pytest.approx(100), True),
        ("DEAR", "Tea", pytest.approx(-50), False),
        ("EMPTIED", "Unknown", None, False),
        ("LOSS", "Tea", None, False),
        ("MIDDLE", "Tea", 0.0, False),
    ]


def test_forest_beats_mean_baseline_on_holdout_set(training):
    predictions = training.predictions.toPandas()
    train = predictions[~predictions.held_out]
    holdout = predictions[predictions.held_out]
    assert 0.1 < len(holdout) / len(predictions) < 0.3
    assert predictions.predicted_pe.between(
        train.actual_pe.min(), train.actual_pe.max()
    ).all()
    model_mae = (holdout.predicted_pe - holdout.actual_pe).abs().mean()
    baseline_mae = (train.actual_pe.mean() - holdout.actual_pe).abs().mean()
    assert model_mae < 0.9 * baseline_mae
    assert (training.held_out_error, training.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_forest_is_independent_of_holdout_labels_and_partitioning(
    market, training, tmp_path
):
    holdout_tickers = [
        row.ticker for row in training.predictions.where("held_out").collect()
    ]
    corrupted_pe = col("actual_pe") * when(
        col("ticker").isin(holdout_tickers), 100
    ).otherwise(1)
    retrained = train_forest(
        market.withColumn("actual_pe", corrupted_pe).repartition(7), str(tmp_path)
    )
    columns = "ticker", "predicted_pe"
    assert dict(collect_sorted(retrained.predictions, *columns)) == dict(
        collect_sorted(training.predictions, *columns)
    )


def test_loaded_forest_reproduces_predictions_and_validates_features(
    spark, market, training, model_dir
):
    loaded_forest = PeForest.load(spark, str(model_dir))
    assert loaded_forest.fill_values == valuation.compute_imputation_values(market)
    predictions_df = loaded_forest.predict(valuation.filter_profitable(market))
    assert collect_sorted(predictions_df, "ticker", "predicted_pe") == collect_sorted(
        training.predictions, "ticker", "predicted_pe"
    )
    with pytest.raises(InputError, match="needs the feature debt"):
        loaded_forest.predict(market.drop("debt"))


def test_forest_trains_on_single_quote_and_rejects_empty_input(spark):
    market_df = build_latest_quotes(spark, [("ONLY", None, None, 120.0, 10.0)])
    settings = ForestSettings(n_trees=20)
    forest = PeForest.train(market_df, settings)
    assert set(forest.fill_values.values()) == {0.0}
    assert collect_sorted(forest.predict(market_df), "predicted_pe") == [(12.0,)]
    with pytest.raises(InputError):
        PeForest.train(market_df.limit(0), settings)
    with pytest.raises(InputError, match="needs two quotes"):
        predict_out_of_fold(market_df, forest.pipeline.stages[0], [settings])


def test_pipeline_model_load_reproduces_predictions(
    spark, market, training, model_dir, tmp_path
):
    ignore_commit_files = shutil.ignore_patterns("*_commit*")
    shutil.copytree(
        model_dir / "v0000000001", tmp_path / "copy", ignore=ignore_commit_files
    )
    pipeline = PipelineModel.load(f"{tmp_path}/copy")
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )
    predictions_df = pipeline.transform(market)
    assert predictions_df.columns == [*market.columns, "predicted_pe"]
    assert collect_sorted(predictions_df) == collect_sorted(
        training.forest.predict(market)
    )


def test_imputer_uses_exact_medians_after_save_and_load(spark, spread_out, tmp_path):
    values = [1.0, 2.0, 4.1, 1e-7, NAN, INF, -INF, None]
    df = make_df(spark, "id long, x double, y double", enumerate(values))
    imputer = ExactMedianImputer(
        inputCols=["x", "y"], outputCols=["full", "zero"], keyCol="id"
    )
    imputer.save(f"{tmp_path}/imputer")
    imputed_df = ExactMedianImputer.load(f"{tmp_path}/imputer").fit(df).transform(df)
    expected = [(i, value, 0.0) for i, value in enumerate(values[:4] + [1.5] * 4)]
    assert collect_sorted(imputed_df, "id", "full", "zero") == expected


def test_forest_features_are_configurable(market):
    settings = ForestSettings(max_depth=2, n_trees=3, features=("margin", "roce"))
    forest = PeForest.train(valuation.filter_profitable(market), settings)
    assert forest.features == ["margin", "roce"] and forest.trees.numFeatures == 2
    assert (
        forest.predict(market.drop("debt")).where("predicted_pe > 0").count()
        == market.count()
    )


@pytest.mark.parametrize("n_tickers", [1, 2, 19, 20])
def test_small_datasets_use_same_holdout_split_and_bootstrapping(
    spark, tmp_path, n_tickers
):
    quotes = [(f"T{i}", None, None, 100.0 + i, 1.0, float(i)) for i in range(n_tickers)]
    result = train_forest(
        build_latest_quotes(spark, quotes), str(tmp_path), ForestSettings(n_trees=10)
    )
    predictions = result.predictions.toPandas()
    train_labels = predictions.actual_pe[~predictions.held_out]
    assert (len(predictions), predictions.held_out.sum()) == (n_tickers, n_tickers // 5)
    assert result.forest.trees.getBootstrap()
    assert predictions.predicted_pe.between(
        train_labels.min(), train_labels.max()
    ).all()


def test_monthly_screen_publishes_undervalued_candidates_using_saved_forest(
    spark, sample_dir, training, model_dir, tmp_path
):
    screen = Screen(
        Inputs(spark, sample_dir), CONFIG, make_persisted_forest_model(str(model_dir))
    )
    valuations = collect_by_key(write_valuations(screen, str(tmp_path)))
    records_df = run_monthly_screen(screen, str(tmp_path / "snapshot")).records
    assert len(list(model_dir.iterdir())) == 1

    quoted_tickers = set(
        run_sql("SELECT ticker FROM valuation_inputs", sample_dir)["ticker"].to_pylist()
    )
    candidates = run_sql(load_query_sql("factor_screen"), sample_dir)[
        "ticker"
    ].to_pylist()
    assert set(valuations) == quoted_tickers.intersection(candidates)
    predictions = collect_by_key(training.predictions)
    for ticker, row in valuations.items():
        if row.actual_pe is None:
            assert row.predicted_pe > 0 and row[-3:] == (None, None, False)
        else:
            fair_price = predictions[ticker].predicted_pe * row.eps
            assert row[-3:-1] == pytest.approx(
                (fair_price, 100 * (fair_price / row.current_price - 1))
            )
            assert row.undervalued == (fair_price > row.current_price)

    undervalued_tickers = tuple(
        ticker for ticker, row in valuations.items() if row.undervalued
    )
    expected = run_sql(
        f"FROM ({load_query_sql('universe_enrichment')}) WHERE ticker IN {undervalued_tickers}",
        sample_dir,
    )
    assert_same_rows(records_df.select(expected.column_names).toArrow(), expected)


def test_tuning_flags_and_saves_hyperparameters_with_lowest_mae(
    spark, market, tmp_path
):
    cv_results = tune_forest(market, str(tmp_path)).toPandas()
    cv_results["error"] = (cv_results.predicted_pe - cv_results.actual_pe).abs()
    grid_scores = cv_results.groupby(["max_depth", "min_leaf"])[
        ["error", "mae", "is_best"]
    ].mean()
    assert list(grid_scores.index) == [(4, 5), (4, 20), (8, 5), (8, 20)]
    np.testing.assert_allclose(grid_scores.mae, grid_scores.error)
    assert list(grid_scores.is_best) == list(
        grid_scores.error == grid_scores.error.min()
    )
    assert (cv_results.groupby("ticker").fold.agg(["size", "nunique"]) == [4, 1]).all(
        axis=None
    )

    best = cv_results[cv_results.is_best]
    assert best.fold.value_counts(normalize=True)[[1, 2, 3]].min() >= 0.2
    baseline_pe = best.fold.map(lambda fold: best.actual_pe[best.fold != fold].mean())
    assert best.error.mean() < 0.9 * (baseline_pe - best.actual_pe).abs().mean()
    saved_model = PeForest.load(spark, str(tmp_path)).trees
    assert (
        saved_model.getMaxDepth(),
        saved_model.getMinInstancesPerNode(),
    ) == grid_scores.error.idxmin()


def test_feature_contributions_match_exact_shapley_values(spark, market, training):
    forest = training.forest
    explanations = explain_predictions(forest, market).toPandas()
    totals = explanations.groupby("ticker")[
        ["contribution", "overall_share", "split_share"]
    ].sum()
    pe_deltas = (
        (explanations.predicted_pe - explanations.baseline_pe)
        .groupby(explanations.ticker)
        .first()
    )
    assert len(totals) == market.count()
    np.testing.assert_allclose(totals.contribution, pe_deltas, atol=1e-9)
    np.testing.assert_allclose(totals[["overall_share", "split_share"]], 1)

    stock = explanations[explanations.ticker == pe_deltas.idxmax()].set_index("feature")
    feature_orders = list(permutations(OPERATING_METRICS))
    coalition_rows = [
        {**forest.fill_values, **stock.feature_value[list(order[:n])]}
        for order in feature_orders
        for n in range(6)
    ]
    schema = double_columns_ddl(OPERATING_METRICS)
    marginal_effects = np.diff(
        forest.predict(make_df(spark, schema, coalition_rows))
        .toPandas()
        .predicted_pe.values.reshape(-1, 6)
    )
    for feature in OPERATING_METRICS:
        assert stock.contribution[feature] == pytest.approx(
            marginal_effects[np.array(feature_orders) == feature].mean()
        )
