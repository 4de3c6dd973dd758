"""Split a backlog into batches that can be applied and committed incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.numbers import hash_bucket
from shelfcast.sources.parquet import write_table
from shelfcast.sources.paths import SharedPath


def write_deliveries(
    df: DataFrame, path: SharedPath, n_batches: int
) -> list[DataFrame]:
    """Write the rows unchanged to ``n_batches`` hash partitions and return one DataFrame per batch."""
    if n_batches < 1:
        raise ValueError(f"at least one delivery is needed, got {n_batches}")
    bucketed_df = df.withColumn(
        "delivery", hash_bucket(df.columns, n_batches, "delivery")
    )
    written_df = write_table(bucketed_df, path, partition_by=["delivery"])
    return [
        written_df.filter(col("delivery") == i).drop("delivery")
        for i in range(n_batches)
    ]
