"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only each partition's minimum
    ID and row count are collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(F.min(output_col), count("*")).collect()
    )
    start_indices = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets_df = create_literal_df(
        df.sparkSession,
        [
            (part_id, start_idx - min_id)
            for (part_id, min_id, _), start_idx in zip(partition_stats, start_indices)
        ],
        "range_no int, shift bigint",
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets_df), "range_no")
    return joined_df.withColumn(output_col, col(output_col) + col("shift")).drop(
        "range_no", "shift"
    )
