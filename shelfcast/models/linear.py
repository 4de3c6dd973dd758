"""Least squares with an intercept, computed in one pass with tall-skinny QR (TSQR).

Each task reduces its partition to the triangular R factor of a QR decomposition, and factors are merged by
stacking and decomposing them again (Demmel et al., 2012). An R factor is sufficient to compute the squared
error of any linear fit on its examples, and avoids the precision loss of the normal equations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from shelfcast.models.blocks import as_matrix

# Singular values below this fraction of the feature matrix's norm are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one weight per feature."""

    intercept: float
    weights: list[float]

    @classmethod
    def solve(cls, factors: np.ndarray) -> LinearFit:
        """Solve least squares from R factors, returning the minimum-norm weights if rank-deficient."""
        r_factor = _qr_r_factor(*factors)
        if not r_factor[0, 0]:
            return cls(0.0, [0.0] * (len(r_factor) - 2))
        # The submatrix below the intercept row is the R factor of the centred data.
        u, singular_values, vt = np.linalg.svd(r_factor[1:, 1:-1], full_matrices=False)
        is_nonzero = singular_values > _RANK_TOLERANCE * np.linalg.norm(
            r_factor[:, 1:-1]
        )
        weights = vt[is_nonzero].T @ (
            u[:, is_nonzero].T @ r_factor[1:, -1] / singular_values[is_nonzero]
        )
        return cls(
            float((r_factor[0, -1] - r_factor[0, 1:-1] @ weights) / r_factor[0, 0]),
            weights.tolist(),
        )

    def squared_error(self, r_factor: np.ndarray) -> float:
        """Return the sum of squared errors on the examples summarized by ``r_factor``."""
        return float(np.square(r_factor @ [self.intercept, *self.weights, -1]).sum())


def compute_fold_factors(
    df: DataFrame,
    feature_cols: list[str],
    label_col: str,
    fold_col: Column,
    n_folds: int,
) -> np.ndarray:
    """Return the R factor of the ``[1, features, label]`` matrix for each zero-based fold."""
    zero_factors = np.zeros((n_folds, len(feature_cols) + 2, len(feature_cols) + 2))
    augmented_row = array(lit(1), *feature_cols, label_col).cast("array<double>")
    partials_df = df.select(
        fold_col.alias("fold"), augmented_row.alias("row")
    ).mapInArrow(partial(_factor_batches, zero_factors), "factors binary")
    factors_rdd = partials_df.rdd.map(
        lambda row: np.frombuffer(row.factors).reshape(zero_factors.shape)
    )
    return factors_rdd.treeAggregate(
        zero_factors, _merge_factors, _merge_factors, depth=4
    )


def _factor_batches(
    factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, folds = as_matrix(batch["row"]).T, batch["fold"].to_numpy()
        factors = _merge_factors(
            factors, [rows[folds == fold] for fold in range(len(factors))]
        )
    yield pa.record_batch({"factors": [factors.tobytes()]})


def _merge_factors(
    first: np.ndarray, second: np.ndarray | list[np.ndarray]
) -> np.ndarray:
    return np.array(list(map(_qr_r_factor, first, second)))


def _qr_r_factor(*parts: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")
