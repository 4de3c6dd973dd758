"""A Spark ML pipeline stage that encodes columns as sparse feature vectors.

It replaces ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``, whose models hold all categorical
levels in memory. Here the levels stay in lookup tables, which are fitted per fold during cross-validation.
"""

from __future__ import annotations

from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from shelfcast.operators.vectors import SparseEncoder
from shelfcast.sources.paths import SharedPath


class SparseVectorizerModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a sparse feature vector column. Levels not seen in training are encoded as all zeros."""

    def __init__(self, encoder: SparseEncoder | None = None) -> None:
        super().__init__()
        self.encoder = encoder

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the level lookup tables."""
        return _VectorizerModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved by ``write``."""
        return _VectorizerModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Downstream stages read the vector size from this metadata instead of fetching the first row.
        output_col = self.getOutputCol()
        metadata = {"ml_attr": {"num_attrs": self.encoder.size}}
        return self.encoder.encode(dataset, output_col).withMetadata(
            output_col, metadata
        )


class SparseVectorizer(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a ``SparseEncoder`` that outputs ``numberCols`` followed by one-hot encoded ``levelCols``."""

    numberCols = Param(
        Params._dummy(),
        "numberCols",
        "columns kept as numbers",
        TypeConverters.toListString,
    )
    levelCols = Param(
        Params._dummy(),
        "levelCols",
        "columns with indicators",
        TypeConverters.toListString,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(numberCols=[], levelCols=[], outputCol="features")
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set parameters by name."""
        return self._set(**params)

    def _fit(self, dataset: DataFrame) -> SparseVectorizerModel:
        prefixes = {name: f"{name}_" for name in self.getOrDefault(self.levelCols)}
        encoder = SparseEncoder.fit(
            dataset, self.getOrDefault(self.numberCols), prefixes
        )
        return self._copyValues(SparseVectorizerModel(encoder))


class _VectorizerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.encoder.save(SharedPath(self.sparkSession, path) / "encoder")
        super().saveImpl(path)


class _VectorizerModelReader(DefaultParamsReader):
    def load(self, path: str) -> SparseVectorizerModel:
        model = super().load(path)
        model.encoder = SparseEncoder.load(
            SharedPath(self.sparkSession, path) / "encoder"
        )
        return model
