"""Numeric expressions for missing values, clipping, error metrics and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

# Monthly unit forecasts are clipped to this range before they are published.
FORECAST_RANGE = (0.0, 20.0)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def clip_forecast(
    value: Column, bounds: tuple[float, float] = FORECAST_RANGE
) -> Column:
    """Clip a forecast to ``bounds``. Return null if it is null or NaN."""
    low, high = bounds
    return when(
        value.isNotNull() & ~isnan(value), least(floor_forecast(value, low), lit(high))
    )


def floor_forecast(value: Column, low: float = 0.0) -> Column:
    """Clip a forecast to a minimum of ``low``, with no upper bound. Null and NaN become ``low``."""
    return greatest(nanvl(value, lit(low)), lit(low))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows of a group that match ``condition``. Return 0 if none match."""
    return F.sum(when(condition, value).otherwise(0.0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error over the rows of a group where both values are non-null."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def powers(value: Column, degree: int) -> list[Column]:
    """Return the polynomial features ``1, x, ..., x ** degree`` of a value."""
    return [F.pow(value, exponent) for exponent in range(degree + 1)]


def hash_uniform(keys: Sequence[str], salt: str, seed: int = 0) -> Column:
    """Hash the row's keys, ``salt`` and ``seed`` to a uniform pseudorandom number in [0, 1).

    Unlike ``rand``, the result does not depend on row order or partitioning, so a retried task
    produces the same values. Different salts give independent values.
    """
    bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 11)
    return bits / float(2**53)


def hash_bucket(
    keys: Sequence[str], n_buckets: int, salt: str, seed: int = 0
) -> Column:
    """Assign a deterministic, uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return (hash_uniform(keys, salt, seed) * n_buckets).cast("int")
