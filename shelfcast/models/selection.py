"""Model selection and hyperparameter tuning for any Spark ML regressor using cross-validation."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import Any

import numpy as np
from pyspark.ml import Estimator, regression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, var_pop, when

from shelfcast.models.estimators import (
    BoostingRegressor,
    ForestRegressor,
    GridRegressor,
    LeastSquaresRegressor,
    LstmRegressor,
    ParamMap,
)
from shelfcast.models.regressor import fit_concurrently
from shelfcast.models.search import FoldScores
from shelfcast.operators.numbering import with_row_number
from shelfcast.sources.scratch import materialize

ESTIMATORS = {
    "linear": LeastSquaresRegressor,
    "forest": ForestRegressor,
    "boosting": BoostingRegressor,
    "lstm": LstmRegressor,
}


@dataclass(frozen=True)
class EstimatorSpec:
    """An estimator and its parameter grid, using the ``features``, ``label`` and ``prediction`` columns.

    ``grid`` is keyed by parameter name or by ``Param`` object, as needed for the stages of a pipeline.
    """

    name: str
    estimator: Estimator
    grid: Mapping[Any, Sequence] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> EstimatorSpec:
        """Read ``forest numTrees=500 maxDepth=2,3``.

        The name is one of ``ESTIMATORS`` or a class of ``pyspark.ml.regression``.
        """
        name, *assignments = text.split()
        pairs = (assignment.split("=") for assignment in assignments)
        grid = {
            param: [_parse_value(value) for value in values.split(",")]
            for param, values in pairs
        }
        return cls(name, (ESTIMATORS.get(name) or getattr(regression, name))(), grid)

    def settings(self) -> list[ParamMap]:
        """Return a param map for every combination of values in the grid."""
        params = [
            self.estimator.getParam(key) if isinstance(key, str) else key
            for key in self.grid
        ]
        return [dict(zip(params, values)) for values in product(*self.grid.values())]

    def __repr__(self) -> str:
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        base_params = {
            param: self.estimator.getOrDefault(param) for param in explicit_params
        }
        combinations = [
            _params_by_name(base_params | param_map) for param_map in self.settings()
        ]
        return f"{self.name}: {type(self.estimator).__name__} {combinations}"


@dataclass(frozen=True)
class Candidate:
    """An estimator spec with one parameter combination and its cross-validation scores."""

    learner: EstimatorSpec
    setting: ParamMap
    scores: FoldScores

    @property
    def estimator(self) -> Estimator:
        """A copy of the estimator with this candidate's parameters applied."""
        return self.learner.estimator.copy(self.setting)

    @property
    def description(self) -> str:
        """The parameters formatted as text, such as ``maxDepth=2 numTrees=500``."""
        return " ".join(
            f"{name}={value}" for name, value in _params_by_name(self.setting).items()
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The maximum depth and number of trees, or ``(0, 0)`` if the estimator is not tree-based."""
        params = _params_by_name(self.estimator.extractParamMap())
        if "maxDepth" not in params:
            return 0, 0
        return params["maxDepth"], params.get("numTrees", params.get("maxIter", 1))


def cross_validate(
    examples: DataFrame, specs: Sequence[EstimatorSpec], fold: Column, n_folds: int
) -> list[Candidate]:
    """Cross-validate every estimator's grid on the same 0-based folds and return the candidates, best first.

    Candidates are ranked by mean R-squared across folds, with unscored ones last. Ties are broken by
    smaller depth, then fewer trees, then input order. Estimators are evaluated concurrently.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs two folds, got {n_folds}")
    total_ss = when(F.min("label") < F.max("label"), var_pop("label") * count("*"))
    total_ss_by_fold = dict(examples.groupBy(fold).agg(total_ss).take(n_folds + 1))
    if not set(total_ss_by_fold) <= set(range(n_folds)):
        raise ValueError(f"folds must be numbered from 0 to {n_folds - 1}")
    fold_total_ss = [total_ss_by_fold.get(fold_id) for fold_id in range(n_folds)]
    fit_fns = [
        partial(_compute_fold_errors, spec, examples, fold, n_folds) for spec in specs
    ]
    candidates = [
        Candidate(spec, param_map, FoldScores.of(fold_errors, fold_total_ss))
        for spec, grid_errors in zip(
            specs, fit_concurrently(examples.sparkSession, fit_fns)
        )
        for param_map, fold_errors in zip(spec.settings(), grid_errors)
    ]
    return sorted(
        candidates,
        key=lambda c: (c.scores.mean is None, -(c.scores.mean or 0), c.shape),
    )


def with_contiguous_folds(
    df: DataFrame, order_by: Sequence[Column | str], n_folds: int
) -> DataFrame:
    """Add a 0-based ``fold`` column of equal contiguous ranges. Earlier folds absorb any remainder."""
    numbered_df = with_row_number(df, order_by, "fold")
    fold_size, remainder = divmod(numbered_df.count(), n_folds)
    fold = expr(
        f"int(greatest(fold DIV {fold_size + 1}, (fold - {remainder}) DIV {max(fold_size, 1)}))"
    )
    return materialize(numbered_df.withColumn("fold", fold))


def _compute_fold_errors(
    learner: EstimatorSpec, examples: DataFrame, fold: Column, n_folds: int
) -> np.ndarray:
    if isinstance(learner.estimator, GridRegressor):
        return learner.estimator.fold_errors(
            examples, learner.settings(), fold, n_folds
        )

    def compute_holdout_error(param_map: ParamMap, holdout_fold: int) -> float:
        model = learner.estimator.fit(examples.filter(fold != holdout_fold), param_map)
        predictions_df = model.transform(examples.filter(fold == holdout_fold))
        return (
            predictions_df.agg(F.sum((col("label") - col("prediction")) ** 2)).first()[
                0
            ]
            or 0.0
        )

    fit_fns = [
        partial(compute_holdout_error, *args)
        for args in product(learner.settings(), range(n_folds))
    ]
    return np.reshape(fit_concurrently(examples.sparkSession, fit_fns), (-1, n_folds))


def _params_by_name(params: ParamMap) -> dict[str, Any]:
    return {
        param.name: params[param]
        for param in sorted(params, key=lambda param: param.name)
    }


def _parse_value(text: str) -> Any:
    with suppress(ValueError):
        return json.loads(text)
    return text
