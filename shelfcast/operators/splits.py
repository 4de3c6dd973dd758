"""Random and temporal train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from shelfcast.functions.numbers import hash_uniform

TEST_SHARE = 0.2
SPLIT_SEED = 123


def with_random_holdout(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of keys, regardless of row order or partitioning."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"the test share must lie in 0..1, got {test_fraction}")
    return df.withColumn("is_test", hash_uniform(keys, "holdout", seed) < test_fraction)


@dataclass(frozen=True)
class HoldoutConfig:
    """Random holdout settings: the test fraction (``share``) and the random ``seed``."""

    share: float = TEST_SHARE
    seed: int = SPLIT_SEED

    @classmethod
    def parse(cls, text: str) -> HoldoutConfig:
        """Parse a ``percent/seed`` string, such as ``20/123``."""
        percent, seed = text.split("/")
        return cls(float(percent) / 100, int(seed))

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the ``is_test`` flag using these settings."""
        return with_random_holdout(df, keys, self.share, self.seed)


def with_temporal_holdout(df: DataFrame, n_periods: int = 1) -> DataFrame:
    """Add ``period_no``, the 1-based dense rank of the month, and ``is_test`` for the last ``n_periods``.

    All series share the same cutoff, so every training month precedes every test month.
    """
    if n_periods < 1:
        raise ValueError(f"at least one period must be held out, got {n_periods}")
    periods = sorted(row.period for row in df.select("period").distinct().collect())
    period_no = array_position(lit(periods).cast("array<int>"), col("period")).cast(
        "int"
    )
    return df.withColumns(
        {"period_no": period_no, "is_test": period_no > len(periods) - n_periods}
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter(~col("is_test"))
