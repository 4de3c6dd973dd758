"""Spark ML estimators that wrap the library's regressors for pipelines, tuning and persistence.

They accept a vector or array features column and are drop-in replacements for Spark ML's own regressors.
Linear and tree models score in the JVM. Each estimator also shares work across the fits of a parameter grid.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial
from itertools import product
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id, size
from pyspark.sql.types import ArrayType

from shelfcast.functions.keys import quoted
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.linear import LinearFit, compute_fold_factors
from shelfcast.models.lstm import Lstm, Sequences, sequences
from shelfcast.models.network import Network
from shelfcast.models.regressor import FeatureSpec, fit_concurrently, predict_column
from shelfcast.models.search import boosting_errors, forest_errors
from shelfcast.models.tree_table import TreeTable
from shelfcast.models.trees import BinnedExamples, BinningConfig, binned
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize

ParamMap = dict[Param, Any]
Grid = Sequence[ParamMap]

# Temporary column that holds each row's features as an array during scoring.
_FEATURE_VALUES_COL = "_feature_values"


class _ColumnParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Column params shared by an estimator and its model. Params are passed as keyword arguments."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self._defaults())
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set parameters by name."""
        return self._set(**params)

    def _defaults(self) -> dict[str, Any]:
        return {}

    def _feature_values(self, dataset: DataFrame) -> Column:
        features = col(quoted(self.getFeaturesCol()))
        is_array = isinstance(dataset.schema[self.getFeaturesCol()].dataType, ArrayType)
        return features.cast("array<double>") if is_array else vector_to_array(features)


class GridRegressor(_ColumnParams, Estimator):
    """Base class for regressors that share work across cross-validation fits."""

    @abstractmethod
    def fold_errors(
        self, dataset: DataFrame, grid: Grid, fold_col: Column, n_folds: int
    ) -> np.ndarray:
        """Return the held-out sum of squared errors for each param map and each zero-based fold."""

    def _examples(
        self, dataset: DataFrame, *extra_cols: Column
    ) -> tuple[DataFrame, list[str]]:
        """Return a DataFrame of ``label``, ``extra_cols`` and features named by index, plus the feature names."""
        label = col(quoted(self.getLabelCol())).cast("double").alias("label")
        df = dataset.select(
            self._feature_values(dataset).alias(_FEATURE_VALUES_COL), label, *extra_cols
        )
        indices = range((df.select(size(_FEATURE_VALUES_COL)).first() or [1])[0])
        wide_df = df.select(
            "*", *(col(_FEATURE_VALUES_COL)[i].alias(str(i)) for i in indices)
        )
        return wide_df.drop(_FEATURE_VALUES_COL), list(map(str, indices))


class _ScoringModel(_ColumnParams, Model):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = dataset.withColumn(
            _FEATURE_VALUES_COL, self._feature_values(dataset)
        )
        return features_df.withColumn(self.getPredictionCol(), self._prediction()).drop(
            _FEATURE_VALUES_COL
        )

    @abstractmethod
    def _prediction(self) -> Column: ...


class LeastSquaresModel(_ScoringModel):
    """Linear model that predicts ``intercept`` plus the dot product of the features and ``coefficients``."""

    intercept = Param(
        Params._dummy(), "intercept", "the constant", TypeConverters.toFloat
    )
    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "a weight per feature",
        TypeConverters.toListFloat,
    )

    def _prediction(self) -> Column:
        weights = enumerate(self.getOrDefault(self.coefficients))
        terms = (col(_FEATURE_VALUES_COL)[i] * weight for i, weight in weights)
        return sum(terms, lit(self.getOrDefault(self.intercept)))


class LeastSquaresRegressor(GridRegressor):
    """Least squares with an intercept. Uses the minimum-norm solution if features are collinear."""

    def fold_errors(
        self, dataset: DataFrame, grid: Grid, fold_col: Column, n_folds: int
    ) -> np.ndarray:
        """Evaluate all folds in one pass, deriving both the fits and their errors from per-fold R factors."""

        def compute_fold_error(factors: np.ndarray, held_out_fold: int) -> float:
            return LinearFit.solve(
                np.delete(factors, held_out_fold, axis=0)
            ).squared_error(factors[held_out_fold])

        grid_factors = (
            self.copy(param_map)._factors(dataset, fold_col, n_folds)
            for param_map in grid
        )
        return np.array(
            [
                [compute_fold_error(factors, fold) for fold in range(n_folds)]
                for factors in grid_factors
            ]
        )

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        fit = LinearFit.solve(self._factors(dataset, lit(0), 1))
        return self._copyValues(
            LeastSquaresModel(intercept=fit.intercept, coefficients=fit.weights)
        )

    def _factors(
        self, dataset: DataFrame, fold_col: Column, n_folds: int
    ) -> np.ndarray:
        return compute_fold_factors(
            *self._examples(dataset, fold_col.alias("fold")),
            "label",
            col("fold"),
            n_folds,
        )


class TreeEnsembleModel(_ScoringModel):
    """A fitted forest or boosted model, persisted as a table of nodes that reference features by index."""

    def __init__(self, trees: TreeTable = TreeTable([])) -> None:
        super().__init__()
        self.trees = trees

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the node table."""
        return _TreeEnsembleWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _TreeEnsembleReader(cls)

    def _prediction(self) -> Column:
        return self.trees.prediction(
            lambda feature_idx: f"{_FEATURE_VALUES_COL}[{int(feature_idx)}]"
        )


class _TreeEnsembleWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        write_table(
            self.instance.trees.to_table(spark), SharedPath(spark, path) / "nodes"
        )
        super().saveImpl(path)


class _TreeEnsembleReader(DefaultParamsReader):
    def load(self, path: str) -> TreeEnsembleModel:
        model = super().load(path)
        model.trees = TreeTable.from_table(
            read_table(SharedPath(self.sparkSession, path) / "nodes")
        )
        return model


class _SeededRegressor(GridRegressor, HasSeed):
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "columns that identify an example and seed its random draws; without any, its place does",
        TypeConverters.toListString,
    )

    def _keyed_examples(
        self, dataset: DataFrame, *extra_cols: Column
    ) -> tuple[DataFrame, FeatureSpec]:
        """Return the examples with their keys and ``extra_cols``, and a spec with all features numeric."""
        key_cols = [col(quoted(name)) for name in self.getOrDefault(self.keyCols)]
        keys = {
            f"key_{i}": key
            for i, key in enumerate(key_cols or [monotonically_increasing_id()])
        }
        df, feature_names = self._examples(
            dataset, *extra_cols, *(keys[name].alias(name) for name in keys)
        )
        # Generated row IDs can change when a task is retried, so materialize them.
        return df if key_cols else materialize(df), FeatureSpec(
            list(keys), feature_names, "label"
        )


class _TreeRegressor(_SeededRegressor):
    numTrees = Param(
        Params._dummy(),
        "numTrees",
        "how many trees are grown at most",
        TypeConverters.toInt,
    )
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "the levels of splits in a tree",
        TypeConverters.toInt,
    )
    maxBins = Param(
        Params._dummy(),
        "maxBins",
        "bins per feature in a pass, which change no split",
        TypeConverters.toInt,
    )
    levelCounts = Param(
        Params._dummy(),
        "levelCounts",
        "for each of the last features that is a level number, how many indicators it stands for",
        TypeConverters.toListInt,
    )
    _merges_equal_examples: bool

    def fold_errors(
        self, dataset: DataFrame, grid: Grid, fold_col: Column, n_folds: int
    ) -> np.ndarray:
        """Evaluate the grid, sharing blocks, passes and initial trees across param maps with the same input."""
        estimators = [self.copy(param_map) for param_map in grid]
        groups = defaultdict(list)
        for i, estimator in enumerate(estimators):
            input_params = (
                "featuresCol",
                "labelCol",
                "keyCols",
                "levelCounts",
                "maxBins",
                "seed",
            )
            groups[repr(list(map(estimator.getOrDefault, input_params)))].append(i)
        errors = np.zeros((len(grid), n_folds))
        for indices in groups.values():
            with estimators[indices[0]]._binned(dataset, fold_col, n_folds) as examples:
                scaled_errors = self._grid_errors(
                    examples, [estimators[i]._settings() for i in indices]
                )
                errors[indices] = scaled_errors * examples.scaler.spreads["label"] ** 2
        return errors

    def _defaults(self) -> dict[str, Any]:
        return {
            "maxDepth": 2,
            "maxBins": BinningConfig.max_bins,
            "keyCols": [],
            "levelCounts": [],
        }

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        with self._binned(dataset, lit(0), 1) as examples:
            regressor = examples.regressor(self._settings().fit(examples).ensemble())
        return self._copyValues(TreeEnsembleModel(TreeTable.of(regressor)))

    def _binned(
        self, dataset: DataFrame, fold_col: Column, n_folds: int
    ) -> AbstractContextManager[BinnedExamples]:
        df, spec = self._keyed_examples(dataset, fold_col.alias("fold"))
        feature_names = spec.features
        level_counts = self.getOrDefault(self.levelCounts)
        n_numeric = len(feature_names) - len(level_counts)
        spec = FeatureSpec(
            spec.keys,
            feature_names[:n_numeric],
            "label",
            dict(zip(feature_names[n_numeric:], level_counts)),
        )
        scaler = Scaler.standard(df, ["label"])
        binning = BinningConfig(self.getOrDefault(self.maxBins))
        sampling_kwargs = {
            "seed": self.getSeed(),
            "n_folds": n_folds,
            "fold": col("fold"),
        }
        return binned(
            df,
            spec,
            scaler,
            binning,
            merge_equal=self._merges_equal_examples,
            **sampling_kwargs,
        )

    def _shape(self) -> tuple[int, int]:
        return self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth)

    @abstractmethod
    def _settings(self) -> ForestConfig | BoostingConfig: ...

    @staticmethod
    @abstractmethod
    def _grid_errors(examples: BinnedExamples, configs: Sequence) -> np.ndarray: ...


class ForestRegressor(_TreeRegressor):
    """Random forest that averages ``numTrees`` bootstrapped trees, with exact splits over all features."""

    _grid_errors = staticmethod(forest_errors)
    _merges_equal_examples = False

    def _defaults(self) -> dict[str, Any]:
        return super()._defaults() | {
            "numTrees": ForestConfig.n_trees,
            "seed": ForestConfig.seed,
        }

    def _settings(self) -> ForestConfig:
        return ForestConfig(*self._shape(), self.getSeed())


class BoostingRegressor(_TreeRegressor, HasStepSize, HasTol):
    """Squared-error gradient boosting from the mean label, with exact splits and learning rate ``stepSize``."""

    patience = Param(
        Params._dummy(),
        "patience",
        "stop once the validation error has not fallen by tol in this many trees; 0 sets nothing aside",
        TypeConverters.toInt,
    )
    _grid_errors = staticmethod(boosting_errors)
    _merges_equal_examples = True

    def _defaults(self) -> dict[str, Any]:
        early_stopping = {
            "patience": 0,
            "tol": BoostingConfig.tolerance,
            "seed": BoostingConfig.seed,
        }
        return super()._defaults() | {"numTrees": 100, "stepSize": 0.1} | early_stopping

    def _settings(self) -> BoostingConfig:
        patience = self.getOrDefault(self.patience) or None
        return BoostingConfig(
            *self._shape(), self.getStepSize(), self.getSeed(), patience, self.getTol()
        )


class LstmModel(_ScoringModel):
    """A fitted LSTM. ``offsets`` and ``spreads`` min-max scale each time step; their last entries scale the label."""

    weights = Param(
        Params._dummy(),
        "weights",
        "all weights of the network",
        TypeConverters.toListFloat,
    )
    offsets = Param(
        Params._dummy(),
        "offsets",
        "the smallest training values",
        TypeConverters.toListFloat,
    )
    spreads = Param(
        Params._dummy(),
        "spreads",
        "the ranges of training values",
        TypeConverters.toListFloat,
    )

    def _prediction(self) -> Column:
        *step_scaling, (label_offset, label_spread) = zip(
            self.getOrDefault(self.offsets), self.getOrDefault(self.spreads)
        )
        scaled = array(
            *(
                (col(_FEATURE_VALUES_COL)[i] - offset) / spread
                for i, (offset, spread) in enumerate(step_scaling)
            )
        )
        return (
            predict_column(Network(np.array(self.getOrDefault(self.weights))), scaled)
            * label_spread
            + label_offset
        )


class LstmRegressor(_SeededRegressor, HasStepSize):
    """LSTM regressor that treats the features as the time steps of one series and scales them internally."""

    epochs = Param(
        Params._dummy(),
        "epochs",
        "how often every example is trained on",
        TypeConverters.toInt,
    )
    batchSize = Param(
        Params._dummy(),
        "batchSize",
        "the examples in a step of Adam",
        TypeConverters.toInt,
    )
    dropout = Param(
        Params._dummy(),
        "dropout",
        "the share of outputs left out",
        TypeConverters.toFloat,
    )
    syncSteps = Param(
        Params._dummy(),
        "syncSteps",
        "the most steps before replicas are averaged",
        TypeConverters.toInt,
    )

    def fold_errors(
        self, dataset: DataFrame, grid: Grid, fold_col: Column, n_folds: int
    ) -> np.ndarray:
        """Evaluate the grid, sharing one training run per fold across param maps that differ only in epochs."""
        estimators = [self.copy(param_map) for param_map in grid]
        groups = defaultdict(list)
        for i, estimator in enumerate(estimators):
            input_cols = map(
                estimator.getOrDefault, ("featuresCol", "labelCol", "keyCols")
            )
            groups[
                repr([*input_cols, replace(estimator._settings(), epochs=0)])
            ].append(i)
        runs = list(product(groups.values(), range(n_folds)))
        errors = np.zeros((len(grid), n_folds))

        def evaluate_run(indices: list[int], held_out_fold: int) -> list[float]:
            epoch_counts = [estimators[i]._settings().epochs for i in indices]
            return estimators[indices[0]]._errors_after(
                epoch_counts, dataset, fold_col == held_out_fold
            )

        results = fit_concurrently(
            dataset.sparkSession, [partial(evaluate_run, *run) for run in runs]
        )
        for run, run_errors in zip(runs, results):
            errors[run] = run_errors
        return errors

    def _defaults(self) -> dict[str, Any]:
        training_defaults = {
            "epochs": 30,
            "batchSize": Lstm.batch_size,
            "stepSize": Lstm.rate,
            "seed": Lstm.seed,
        }
        return training_defaults | {
            "dropout": Lstm.dropout,
            "syncSteps": Lstm.sync_steps,
            "keyCols": [],
        }

    def _fit(self, dataset: DataFrame) -> LstmModel:
        with self._sequences(dataset, lit(False)) as examples:
            weights = self._settings().fit(examples).weights
            scaler = examples.scaler
        scaler_params = {
            name: list(values.values()) for name, values in scaler.to_json().items()
        }
        return self._copyValues(LstmModel(weights=weights.tolist(), **scaler_params))

    def _errors_after(
        self, epoch_counts: Sequence[int], dataset: DataFrame, is_test: Column
    ) -> list[float]:
        """Return the sum of squared errors on the test set after each number of epochs in ``epoch_counts``."""
        lstm, errors = self._settings(), {}
        with self._sequences(dataset, is_test) as examples:
            state, n_test = lstm.start(), examples.n_examples - examples.n_training
            for n_epochs in sorted(set(epoch_counts)):
                while state.epoch < n_epochs:
                    state = lstm.run_epoch(examples, state)
                errors[n_epochs] = (
                    n_test * (examples.rmse(state.network)[1] or 0.0) ** 2
                )
        return [errors[n_epochs] for n_epochs in epoch_counts]

    def _sequences(
        self, dataset: DataFrame, is_test: Column
    ) -> AbstractContextManager[Sequences]:
        return sequences(*self._keyed_examples(dataset, is_test.alias("is_test")))

    def _settings(self) -> Lstm:
        *training_args, sync_steps = map(
            self.getOrDefault, ("epochs", "batchSize", "dropout", "syncSteps")
        )
        return Lstm(
            *training_args, self.getStepSize(), self.getSeed(), sync_steps=sync_steps
        )
