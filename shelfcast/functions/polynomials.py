"""Closed-form least-squares polynomial fits for monthly time series.

A series has ``n`` months, and a month's *age* ``t`` counts back from the last one. Because the
months are evenly spaced, a fit of degree ``d`` depends on the units ``y`` only through the
factorial *moments* ``m[i] = sum(t * (t - 1) * ... * (t - i + 1) * y)`` for ``i = 0..d``. Months
without sales contribute zero, so no gap filling is needed, and moments are additive across batches.

For integer units, forecasts are exact except for the final division as long as the sums stay
below 2 ** 53. Beyond that they lose just under one decimal digit of precision per degree, so
degrees above ``MAX_MOMENT_DEGREE`` are handled by ``shelfcast.models.polynomials``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb, factorial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from shelfcast.models.polynomials import minimum_norm_weights

MAX_MOMENT_DEGREE = 6


def moment_terms(age: Column, units: Column, degree: int) -> list[Column]:
    """Return a row's contribution to each moment up to ``degree``."""
    terms = [units]
    for order in range(degree):
        terms.append(terms[-1] * (age - order))
    return terms


def forecast_next_value(moments: Sequence[Column], n: Column, degree: int) -> Column:
    """Evaluate the fitted polynomial one month after the end of the series.

    The fit is underdetermined for a series of at most ``degree`` months. In that case, use the
    minimum-norm solution, which minimizes the sum of squares of the non-constant coefficients.
    """
    if not 0 <= degree <= MAX_MOMENT_DEGREE:
        raise ValueError(f"degree must lie in 0..{MAX_MOMENT_DEGREE}, got {degree}")
    numerator, denominator = lit(0.0), lit(1.0)
    for order in range(degree + 1):
        weight = (
            (degree + 1) * comb(degree, order) * comb(degree + 1 + order, order + 1)
        )
        numerator = numerator * (n - order) + moments[order] * float(
            (-1) ** order * weight
        )
        denominator = denominator * (n - order)
    short_series_forecasts = [
        when(n == length, _weighted_sum(moments, _short_series_weights(length, degree)))
        for length in range(1, degree + 1)
    ]
    return coalesce(*short_series_forecasts, try_divide(numerator, denominator))


def slope(moments: Sequence[Column], n: Column) -> Column:
    """Return the monthly slope of the linear fit, or 0 for a single-month series."""
    n = n.cast("double")
    return _divide_or_zero(6 * (n - 1) * moments[0] - 12 * moments[1], n * (n * n - 1))


def evaluate_linear_fit(moments: Sequence[Column], n: Column, index: Column) -> Column:
    """Evaluate the linear fit at month ``index``, where 0 is the first month of the series."""
    return moments[0] / n + slope(moments, n) * (index - (n - 1) / 2)


def evaluate_quadratic_fit(
    moments: Sequence[Column], n: Column, index: Column
) -> Column:
    """Evaluate the quadratic fit at month ``index`` of the series: the linear fit plus an orthogonal term."""
    n = n.cast("double")
    projection = (
        6 * moments[2] - 6 * (n - 2) * moments[1] + (n - 1) * (n - 2) * moments[0]
    )
    curvature = _divide_or_zero(30 * projection, n * (n * n - 1) * (n * n - 4))
    centred = index - (n - 1) / 2
    return evaluate_linear_fit(moments, n, index) + curvature * (
        centred * centred - (n * n - 1) / 12
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _weighted_sum(moments: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum((moment * weight for moment, weight in zip(moments, weights)), lit(0.0))


def _short_series_weights(length: int, degree: int) -> list[float]:
    """Return each moment's weight in the forecast for a series of ``length <= degree`` months."""
    weights_by_age = minimum_norm_weights(length, degree)[::-1]
    return [
        float(np.diff(weights_by_age, order)[0] / factorial(order))
        for order in range(length)
    ]
