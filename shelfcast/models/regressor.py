"""Feature specifications, fitted regressors, and batch inference on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, concat

from shelfcast.models.blocks import as_matrix
from shelfcast.operators.scaling import Scaler

T = TypeVar("T")

MAX_CONCURRENT_FITS = 16


class Model(Protocol):
    """A fitted model of bounded size."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per example for a matrix of shape ``(n_features, n_examples)``."""


@dataclass(frozen=True)
class FeatureSpec:
    """The key, feature and label columns of a dataset.

    ``indicators`` maps each categorical column, holding 1-based level indices, to its cardinality.
    Such a column represents one binary feature per level. Trees split on a level directly, so the
    one-hot features are never materialized. They are not scaled either, since scaling cannot change
    a split on a binary feature.
    """

    keys: list[str]
    features: list[str]
    label: str
    indicators: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The columns to scale: the numeric features, followed by the label."""
        return [*self.features, self.label]

    def inputs(self, scaler: Scaler, input_type: str = "double") -> Column:
        """Build the array of scaled features and level indices used for both training and scoring."""
        arrays = [
            scaler.vector(self.features),
            *(array(name) for name in self.indicators),
        ]
        return concat(*arrays).cast(f"array<{input_type}>")


@dataclass(frozen=True)
class Regressor:
    """A fitted model with the feature spec and scaler it was trained with."""

    design: FeatureSpec
    scaler: Scaler
    model: Model

    def prediction(self) -> Column:
        """Return the prediction column, converted back to the label's original scale."""
        scaled_prediction = predict_column(self.model, self.design.inputs(self.scaler))
        return self.scaler.restored(scaled_prediction, self.design.label)


def predict_column(model: Model, inputs: Column) -> Column:
    """Apply a model to an array column of inputs using a vectorized Arrow UDF."""

    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(model.predict(as_matrix(vectors)), pa.float64())

    return predict(inputs)


def fit_concurrently(
    spark: SparkSession, fit_fns: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent fits in a thread pool, so executors stay busy between any one fit's jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn)) for fit_fn in fit_fns
        ]
        return [future.result() for future in futures]
