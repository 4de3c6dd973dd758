"""One-hot encoding of categorical attributes, fitted once and applied to any table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from shelfcast.functions.keys import column_names, quoted

# Default cardinality limit. An attribute with more levels is assumed to be an id or free text, and is rejected.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoding:
    """One 0/1 indicator column per level of an attribute.

    The first level in sort order is the reference level and gets no column. It is encoded as all
    zeros, as are nulls and levels not seen in training.
    """

    attribute: str
    prefix: str
    levels: list[str]

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        attribute: str,
        prefix: str,
        max_levels: int = MAX_LEVELS,
    ) -> OneHotEncoding:
        """Collect the levels from the training data, in code-point order."""
        distinct_values = training.select(attribute).dropna().distinct()
        levels = [
            row[0] for row in distinct_values.orderBy(attribute).take(max_levels + 1)
        ]
        if len(levels) > max_levels:
            raise ValueError(f"{attribute} has more than {max_levels} levels")
        return cls(attribute, prefix, levels[1:])

    @property
    def columns(self) -> list[str]:
        """The names of the indicator columns."""
        return column_names(self.prefix, self.levels)

    def level_number(self) -> Column:
        """Return the 1-based index of the active indicator, or 0 if none is active."""
        levels = lit(self.levels).cast("array<string>")
        return zeroifnull(array_position(levels, col(self.attribute))).cast("int")

    def position(self) -> Column:
        """Return the 0-based index of the active indicator, or null if none is active."""
        return nullifzero(self.level_number()) - 1

    def active(self) -> Column:
        """Return the prefixed level of the active indicator, or null if none is active."""
        level = col(self.attribute)
        return when(level.isin(self.levels), concat(lit(self.prefix), level))

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns, followed by the indicator columns."""
        indicator_exprs = [
            f"int(level_no = {i}) AS {quoted(name)}"
            for i, name in enumerate(self.columns, 1)
        ]
        return df.withColumn("level_no", self.level_number()).selectExpr(
            *map(quoted, keep), *indicator_exprs
        )

    def to_json(self) -> dict:
        """Return the encoding as a JSON-serializable dict; ``OneHotEncoding(**value)`` restores it."""
        return asdict(self)


def align_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Align a scoring table to the training schema: the ``keep`` columns, then ``columns`` in order.

    Missing columns and nulls in ``columns`` are filled with 0. All other columns are dropped.
    """
    existing_cols = set(df.columns)
    exprs = [
        f"coalesce({quoted(name)}, 0)" if name in existing_cols else "0"
        for name in columns
    ]
    aliased_exprs = [f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, columns)]
    return df.selectExpr(*map(quoted, keep), *aliased_exprs)
