"""Scale features and labels using statistics from the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop, when

from shelfcast.functions.keys import quoted


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(value - offset) / spread`` and provides the inverse transform.

    A column that is constant in the training set has a spread of 1. An empty training set
    yields the identity transform. Scaled values are never clipped.
    """

    offsets: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaler:
        """Return a scaler that leaves the columns unchanged."""
        return cls(dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0))

    @classmethod
    def standard(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a standard scaler using the mean and population standard deviation."""
        # Rounding error can give a constant column a tiny nonzero stddev, so compare min and max instead.
        stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
        return cls._fit(train_df, columns, avg("value"), stddev)

    @classmethod
    def min_max(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a min-max scaler using the minimum and range."""
        return cls._fit(
            train_df, columns, F.min("value"), F.max("value") - F.min("value")
        )

    @classmethod
    def _fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        offset_expr: Column,
        spread_expr: Column,
    ) -> Scaler:
        """Unpivot and aggregate by column index, which keeps the query plan small for wide tables."""
        values_df = train_df.selectExpr(
            f"posexplode(cast(array({', '.join(map(quoted, columns))}) AS array<double>)) AS (no, value)"
        )
        scaler = cls.identity(columns)
        for idx, fitted_offset, fitted_spread in (
            values_df.groupBy("no").agg(offset_expr, spread_expr).collect()
        ):
            scaler.offsets[columns[idx]] = fitted_offset or 0.0
            scaler.spreads[columns[idx]] = fitted_spread or 1.0
        return scaler

    def in_single_precision(self) -> Scaler:
        """Return a copy rounded to float32, dropping low-order digits that vary with summation order."""

        def round_to_float32(stats: dict[str, float]) -> dict[str, float]:
            return {name: float(np.float32(value)) for name, value in stats.items()}

        return Scaler(round_to_float32(self.offsets), round_to_float32(self.spreads))

    def without(self, columns: Sequence[str]) -> Scaler:
        """Return a copy that leaves ``columns`` unscaled."""
        identity_scaler = Scaler.identity(columns)
        return Scaler(
            self.offsets | identity_scaler.offsets,
            self.spreads | identity_scaler.spreads,
        )

    def scaled(self, col_name: str) -> Column:
        """Scale a column using the fitted statistics."""
        return expr(self._formula(col_name))

    def restored(self, scaled_col: Column, col_name: str) -> Column:
        """Inverse-transform a scaled value, such as a prediction, to the original units of ``col_name``."""
        return scaled_col * self.spreads[col_name] + self.offsets[col_name]

    def vector(self, columns: Sequence[str]) -> Column:
        """Assemble the scaled columns into an array, for use as a feature vector or time step sequence."""
        return expr(f"array({', '.join(map(self._formula, columns))})")

    def to_json(self) -> dict:
        """Return the statistics as a JSON-serializable dict. Deserialize with ``Scaler(**value)``."""
        return asdict(self)

    def _formula(self, col_name: str) -> str:
        return f"({quoted(col_name)} - {self.offsets[col_name]!r}D) / {self.spreads[col_name]!r}D"
