"""Forecast model selection by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from shelfcast.functions.keys import SHOP_ITEM_YEAR_KEYS, series_key
from shelfcast.functions.numbers import clip_forecast
from shelfcast.models.selection import (
    Candidate,
    EstimatorSpec,
    cross_validate,
    with_contiguous_folds,
)
from shelfcast.models.trees import N_FOLDS
from shelfcast.plans.examples import SeasonalExamples
from shelfcast.plans.run import RunContext
from shelfcast.scope import BOOSTING_SCOPE, Scope
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.outputs import read_forecast, write_forecast
from shelfcast.sources.parquet import write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths

DEFAULT_ESTIMATOR_SPECS = (
    "linear",
    "forest numTrees=500 maxDepth=2,3",
    "boosting numTrees=200,400 maxDepth=2,3 stepSize=0.075",
)

_CANDIDATES_SCHEMA = (
    "rank int, learner string, setting string, mean_r2 double, fold int, r2 double"
)


def model_selection_forecast(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = BOOSTING_SCOPE,
    learners: Sequence[EstimatorSpec | str] = DEFAULT_ESTIMATOR_SPECS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate estimators on the seasonal examples, refit the best on all examples, and forecast with it.

    Folds are contiguous ranges of examples ordered by year and series. Returns each request's forecast,
    clipped to 0..20, with every estimator's best mean R-squared and the selected hyperparameters.
    Writes the ``candidates`` with their fold scores and ranks, the best ``model`` in Spark ML
    format, ``forecast`` and ``forecast.csv``.
    """
    run = RunContext(spark, data, scope)
    learners = [
        _keyed(EstimatorSpec.parse(spec) if isinstance(spec, str) else spec)
        for spec in learners
    ]

    def write(output_dir: SharedPath) -> None:
        seasonal = SeasonalExamples.of(run.history, scope)
        season = seasonal.season
        features = array_to_vector(array(seasonal.season.features))
        with_folds = with_contiguous_folds(
            season.past_years(seasonal.matrix), ["year", series_key()], n_folds
        )
        examples = with_folds.withColumns(
            {"features": features, "label": col(season.label)}
        )
        ranked = cross_validate(examples, learners, col("fold"), n_folds)
        write_table(_candidate_table(spark, ranked), output_dir / "candidates")

        best = ranked[0]
        best_r2 = {
            candidate.learner.name: candidate.scores.mean
            for candidate in reversed(ranked)
        }
        model = best.estimator.fit(examples)
        model.save(str(output_dir / "model"))
        scored = model.transform(
            seasonal.features_of(run.requests).withColumn("features", features)
        )
        max_depth, n_trees = best.shape
        forecast = scored.select(
            "id",
            lit(examples.count()).cast("long").alias("n_examples"),
            *(
                lit(best_r2[spec.name]).cast("double").alias(f"{spec.name}_r2")
                for spec in learners
            ),
            lit(best.learner.name).alias("learner"),
            lit(n_trees).alias("n_trees"),
            lit(max_depth).alias("max_depth"),
            clip_forecast(col("prediction")).alias("item_cnt_month"),
        )
        write_forecast(forecast, output_dir)

    output_dir = run.publish(
        output, "model_selection_forecast", write, learners=learners, n_folds=n_folds
    )
    return read_forecast(output_dir)


def _keyed(spec: EstimatorSpec) -> EstimatorSpec:
    """Seed random sampling by shop, item and year, where supported, so that model selection is reproducible."""
    estimator = spec.estimator
    params = (
        {estimator.getParam("keyCols"): SHOP_ITEM_YEAR_KEYS}
        if estimator.hasParam("keyCols")
        else None
    )
    return (
        EstimatorSpec(spec.name, estimator.copy(params), spec.grid) if params else spec
    )


def _candidate_table(spark: SparkSession, ranked: Sequence[Candidate]) -> DataFrame:
    rows = [
        (
            rank,
            candidate.learner.name,
            candidate.description,
            candidate.scores.mean,
            fold,
            r2,
        )
        for rank, candidate in enumerate(ranked, start=1)
        for fold, r2 in enumerate(candidate.scores.r2, start=1)
    ]
    return create_literal_df(spark, rows, _CANDIDATES_SCHEMA).coalesce(1)
