"""Least-squares polynomials of any degree, fitted to batches of gap-free series.

The monomial basis loses about one digit of precision per degree. These fits instead use polynomials that are
orthogonal over the months of a series, evaluated exactly with an integer recurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Errors within this tolerance are treated as tied, and the lower degree is preferred.
_ERROR_TOLERANCE = 1e-6
_FALLBACK_DEGREE = 2


def polynomial_forecasts(series: Column, degrees: Sequence[int]) -> Column:
    """Return an array of one-month-ahead polynomial forecasts, one per degree."""

    def compute_forecasts(fitter: _PolynomialFitter, values: np.ndarray) -> pa.Array:
        return _to_list_array(
            np.column_stack([fitter.curve(values, degree)[:, -1] for degree in degrees])
        )

    return _make_series_udf(compute_forecasts, "array<double>", degrees)(series)


def polynomial_curve(series: Column, degree: int) -> Column:
    """Return the fitted values for every month of the series, followed by the one-month-ahead forecast."""

    def compute_curve(fitter: _PolynomialFitter, values: np.ndarray) -> pa.Array:
        return _to_list_array(fitter.curve(values, degree))

    return _make_series_udf(compute_curve, "array<double>", [degree])(series)


def select_best_degree(series: Column, degrees: Sequence[int], n_trials: int) -> Column:
    """Return a struct of ``n_trials``, the best ``degree``, its ``trial_rmse`` and its ``item_cnt_month``.

    Each degree's forecast is the mean of the linear and polynomial forecasts, clipped below at 0. Degrees are
    backtested on the last ``n_trials`` months, excluding the series' first, each forecast from the months before it.
    """
    degrees = sorted(degrees)

    def search_degrees(fitter: _PolynomialFitter, values: np.ndarray) -> pa.Array:
        trial_months = range(max(values.shape[1] - n_trials, 1), values.shape[1])
        candidates = degrees if trial_months else [_FALLBACK_DEGREE]

        def blend_forecasts(cutoff: int) -> np.ndarray:
            linear_forecast, *poly_forecasts = (
                fitter.curve(values[:, :cutoff], degree)[:, -1]
                for degree in [1, *candidates]
            )
            return np.maximum((linear_forecast + poly_forecasts) / 2, 0)

        forecasts = blend_forecasts(values.shape[1])
        sse = sum(
            (
                (blend_forecasts(month) - values[:, month]) ** 2
                for month in trial_months
            ),
            np.zeros_like(forecasts),
        )
        rmse = np.sqrt(sse / max(len(trial_months), 1))
        best_idx = (rmse <= rmse.min(axis=0) + _ERROR_TOLERANCE).argmax(
            axis=0
        ), np.arange(len(values))
        fields = {
            "n_trials": np.full(len(values), len(trial_months), np.int32),
            "degree": np.array(candidates, np.int32)[best_idx[0]],
            "trial_rmse": (
                rmse[best_idx] if trial_months else pa.nulls(len(values), pa.float64())
            ),
            "item_cnt_month": forecasts[best_idx],
        }
        return pa.record_batch(fields).to_struct_array()

    return_type = "n_trials int, degree int, trial_rmse double, item_cnt_month double"
    return _make_series_udf(search_degrees, return_type, degrees)(series)


class _PolynomialFitter:
    """Fits batches of equal-length series, caching the weight matrices by length and degree."""

    def __init__(self) -> None:
        self._weights: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def curve(self, values: np.ndarray, degree: int) -> np.ndarray:
        """Return the fitted values at months 0 to ``n`` inclusive for each row of ``n`` months."""
        cache_key = values.shape[1], degree
        if cache_key not in self._weights:
            self._weights[cache_key] = (
                _orthogonal_fit if values.shape[1] > degree else _minimum_norm_fit
            )(*cache_key)
        projection, basis = self._weights[cache_key]
        # Weights can be very large, so subtract the first month's value to keep constant series exact.
        return (values - values[:, :1]) @ projection @ basis + values[:, :1]


def _orthogonal_fit(length: int, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection onto the discrete Chebyshev polynomials, and their basis extended by one month."""
    centred_months = np.array(
        [2 * month - length + 1 for month in range(length + 1)], object
    )
    prev_poly = 0 * centred_months
    curr_poly = centred_months**0
    basis = []
    for order in range(degree + 1):
        basis.append((curr_poly / abs(curr_poly[:-1]).max()).astype(float))
        numerator = (2 * order + 1) * centred_months * curr_poly - order * (
            length**2 - order**2
        ) * prev_poly
        prev_poly = curr_poly
        curr_poly = numerator // (order + 1)
    in_sample_basis = np.array(basis)[:, :-1]
    return in_sample_basis.T / (in_sample_basis**2).sum(axis=1), np.array(basis)


def _minimum_norm_fit(length: int, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return weight matrices that exactly interpolate a series of at most ``degree`` months."""
    forecast_weights = np.array(minimum_norm_weights(length, degree), float)
    return np.eye(length), np.column_stack([np.eye(length), forecast_weights])


def minimum_norm_weights(length: int, degree: int) -> list[Fraction]:
    """Return the weight of each month in the forecast for a series of ``length <= degree`` months.

    The polynomial's constant term is the first month's value. Its other coefficients are the
    minimum-norm solution for the later months, which is linear in their values and is computed
    here with exact rational arithmetic.
    """

    def polynomial_kernel(x: int, z: int) -> Fraction:
        return Fraction(sum((x * z) ** power for power in range(1, degree + 1)))

    augmented = np.array(
        [
            [polynomial_kernel(x, z) for z in range(1, length + 1)]
            for x in range(1, length)
        ]
    )
    for pivot in range(length - 1):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    later_month_weights = [row[-1] for row in augmented]
    return [Fraction(1) - sum(later_month_weights), *later_month_weights]


def _make_series_udf(
    compute: Callable[[_PolynomialFitter, np.ndarray], pa.Array],
    return_type: str,
    degrees: Sequence[int],
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that groups each batch's series by length and passes each group to ``compute`` as a matrix."""
    if min(degrees) < 0:
        raise ValueError(f"degree must not be negative, got {min(degrees)}")

    @arrow_udf(return_type)
    def fit_polynomials(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitter = _PolynomialFitter()
        for series in batches:
            lengths = pc.list_value_length(series).to_numpy()
            groups = [
                np.flatnonzero(lengths == length) for length in np.unique(lengths)
            ]
            matrices = (
                series.take(rows).flatten().to_numpy().reshape(len(rows), -1)
                for rows in groups
            )
            results = pa.concat_arrays([compute(fitter, values) for values in matrices])
            yield results.take(np.argsort(np.concatenate(groups)))

    return fit_polynomials


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )
