"""Broadcast and repartition DataFrames based on their estimated size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 16 << 20

# Spark's minimum file split size, and the smallest input that justifies a separate task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_SMALLEST_TASK_BYTES = 128 << 10

# This is roughly 500,000 sales rows on disk, which expand about 30x when grouped.
GROUPED_BYTES_PER_TASK = 2 << 20

# Spark estimates at least this size for a relation without statistics.
_UNKNOWN_SIZE_BYTES = 1 << 60


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size is at most ``max_bytes`` (default ``MAX_BROADCAST_BYTES``)."""
    return estimate_size_bytes(df) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; larger ones are left to a shuffle join."""
    return broadcast(df) if is_small(df, max_bytes) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if too few file splits would leave cores idle."""
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _SMALLEST_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 2 * (size_bytes // _SMALLEST_SPLIT_BYTES + 1)
        else df
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into partitions of bounded size before grouping or sorting by high-cardinality keys.

    Map-side aggregation saves little on such keys and holds a whole file split in memory. The DataFrame
    is returned unchanged if its input files are small or their size is unknown.
    """
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    if not 2 * GROUPED_BYTES_PER_TASK < size_bytes < _UNKNOWN_SIZE_BYTES:
        return df
    return df.repartition(math.ceil(size_bytes / GROUPED_BYTES_PER_TASK), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_files(df: DataFrame) -> int:
    """Count the input files without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
