"""Spark ML estimators and model selection by cross-validation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit

from shelfcast.models.estimators import (
    BoostingRegressor,
    LeastSquaresRegressor,
)
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.selection import (
    EstimatorSpec,
    cross_validate,
    with_contiguous_folds,
)
from shelfcast.models.trees import random_fold
from shelfcast.plans.features import request_features
from shelfcast.plans.selection import model_selection_forecast
from shelfcast.plans.series import stack_years
from shelfcast.scope import BOOSTING_SCOPE
from tests.support import collect_sorted

DESIGN = FeatureSpec(["id"], ["a", "b", "c"], "label")
N_FOLDS = 3
ASSEMBLER_PARAMS = {"inputCols": DESIGN.features, "outputCol": "features"}


@pytest.fixture(scope="module")
def examples(spark):
    rng, n = np.random.default_rng(0), 1500
    a = rng.poisson(1, n)
    b = rng.normal(size=n)
    c = rng.integers(2, size=n)
    pdf = pd.DataFrame({"id": range(n), "a": a, "b": b, "c": c})
    df = spark.createDataFrame(
        pdf.assign(label=6 * (a > 1) + 3 * b * c + rng.normal(size=n))
    )
    folds_df = df.coalesce(2).withColumn("fold", random_fold(["id"], N_FOLDS))
    return VectorAssembler(**ASSEMBLER_PARAMS).transform(folds_df)


def fit_least_squares(features, labels):
    weights = np.linalg.lstsq(features - features.mean(axis=0), labels - labels.mean())[
        0
    ]
    return lambda x: labels.mean() + (x - features.mean(axis=0)) @ weights


def test_model_selection_can_select_lstm(spark, steady, no_sales):
    learners = ["lstm epochs=6 stepSize=0.01", "boosting numTrees=1 maxDepth=1"]
    forecast_df = model_selection_forecast(spark, steady, learners=learners, n_folds=2)
    assert forecast_df.first().learner == "lstm" and forecast_df.first().lstm_r2 > 0.3
    assert (
        model_selection_forecast(spark, no_sales, learners=learners[:1], n_folds=2)
        .first()
        .lstm_r2
        is None
    )


def test_cross_validation_supports_builtin_spark_ml_regressors(examples):
    learners = [
        EstimatorSpec.parse("LinearRegression regParam=5,0 solver=normal"),
        EstimatorSpec.parse("linear"),
    ]
    *unpenalized, penalized = cross_validate(examples, learners, col("fold"), N_FOLDS)
    assert unpenalized[0].scores.r2 == pytest.approx(unpenalized[1].scores.r2)
    assert penalized.description == "regParam=5 solver=normal"
    with pytest.raises(ValueError, match="numbered"):
        cross_validate(examples, learners, col("fold"), N_FOLDS - 1)


def test_pipeline_save_load_round_trip(examples, tmp_path):
    stages = [
        VectorAssembler(**ASSEMBLER_PARAMS),
        BoostingRegressor(
            numTrees=30, stepSize=0.3, levelCounts=[1], predictionCol="boosted"
        ),
        LeastSquaresRegressor(predictionCol="linear"),
    ]
    df = examples.drop("features")
    Pipeline(stages=stages).save(str(tmp_path / "unfitted"))
    fitted = Pipeline.load(str(tmp_path / "unfitted")).fit(df)
    fitted.save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    scored = collect_sorted(loaded.transform(df), "label", "boosted", "linear")
    assert scored == collect_sorted(fitted.transform(df), "label", "boosted", "linear")
    labels, boosted, linear = np.transpose(scored)
    assert np.std(labels - boosted) < 1.3 < 2 < np.std(labels - linear)


@pytest.mark.parametrize("n_rows", [1, 3, 400])
def test_least_squares_uses_minimum_norm_solution_when_rank_deficient(spark, n_rows):
    a, b, noise = np.random.default_rng(0).integers(9, size=(3, n_rows)).astype(float)
    features = np.column_stack([a, 2 * a, b + 1e6, 0 * a + 7, a - b])
    labels = 3 * a - b + noise
    train_df = spark.createDataFrame(
        zip(features.tolist(), labels.tolist()), ["features", "label"]
    )
    test_df = spark.range(1).select(lit([1.0, 0.0, 1e6, 2.0, 5.0]).alias("features"))
    actual = LeastSquaresRegressor().fit(train_df).transform(test_df).first()
    predict_unshifted = fit_least_squares(features - [0, 0, 1e6, 0, 0], labels)
    assert actual.prediction == pytest.approx(predict_unshifted([1, 0, 0, 2, 5]))


@pytest.mark.parametrize("n_rows, n_folds", [(3, 5), (23, 5), (12, 4)])
def test_folds_are_contiguous_with_remainder_in_first_folds(spark, n_rows, n_folds):
    folds_df = with_contiguous_folds(
        spark.range(n_rows).repartition(3), ["id"], n_folds
    )
    splits = np.array_split(np.arange(n_rows), n_folds)
    assert collect_sorted(folds_df, "id", "fold") == [
        (row, fold) for fold, rows in enumerate(splits) for row in rows
    ]


def test_model_selection_ranks_candidates_and_forecasts_with_refitted_best_model(
    spark, steady, tmp_path
):
    learners = [
        "linear",
        "forest numTrees=5 maxDepth=1,2",
        "boosting numTrees=2,4 maxDepth=1",
    ]
    forecast = model_selection_forecast(
        spark, steady, str(tmp_path), learners=learners, n_folds=4
    ).toPandas()
    train_pdf = (
        stack_years(spark, steady, scope=BOOSTING_SCOPE)
        .toPandas()
        .sort_values(["year", "shop_item"])
    )
    features = train_pdf.filter(regex="p0.|p10").to_numpy()
    labels = train_pdf.p11.to_numpy()
    r2 = []
    for test_idx in np.array_split(np.arange(len(train_pdf)), 4):
        predict = fit_least_squares(
            np.delete(features, test_idx, axis=0), np.delete(labels, test_idx)
        )
        r2.append(
            1
            - np.mean((predict(features[test_idx]) - labels[test_idx]) ** 2)
            / labels[test_idx].var()
        )

    candidates = pd.read_parquet(tmp_path / "model_selection_forecast/candidates")
    assert len(candidates) == 5 * 4 and candidates.mean_r2.is_monotonic_decreasing
    assert candidates.r2[:4].tolist() == pytest.approx(r2)
    best_r2 = candidates.groupby("learner").mean_r2.max()
    summary = [
        len(train_pdf),
        best_r2["linear"],
        best_r2["forest"],
        best_r2["boosting"],
        "linear",
        0,
        0,
    ]
    assert forecast.iloc[:, 1:-1].drop_duplicates().to_numpy().tolist() == [summary]
    requests = (
        request_features(spark, steady, scope=BOOSTING_SCOPE)
        .toPandas()
        .sort_values("id")
    )
    expected = fit_least_squares(features, labels)(
        requests.filter(regex="p0.|p10").to_numpy()
    ).clip(0, 20)
    assert np.allclose(forecast.sort_values("id").item_cnt_month, expected)


def test_empty_training_set_gives_null_scores_and_selects_simplest_model(
    spark, no_sales
):
    learners = ["forest numTrees=5", "boosting numTrees=9,3 maxDepth=3,2"]
    forecast_df = model_selection_forecast(spark, no_sales, learners=learners)
    assert collect_sorted(forecast_df) == [(7, 0, None, None, "boosting", 3, 2, 0)]
