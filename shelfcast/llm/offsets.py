"""Prefix-sum offsets over rows in pseudorandom order, without a global window.

The n rows are hashed into about sqrt(n) buckets. Offsets combine a running sum within each bucket
with a running sum over the bucket totals, so each window covers only about sqrt(n) rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.operators.joins import ROWS_PER_SALT, balanced_join
from shelfcast.operators.sizing import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

_EXPLODE_CHUNK_SIZE = 256


def assign_bucket(hash_key: Column, n_rows: int) -> Column:
    """Return the bucket index of ``hash_key`` for a table with ``n_rows`` rows."""
    return pmod(hash_key, lit(math.isqrt(n_rows) + 1))


def explode_range(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a 0-based ``index_col``, spreading large counts across tasks."""
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_EXPLODE_CHUNK_SIZE))
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        index_col, explode(chunk_starts)
    )
    indexes = sequence(
        index_col, least(count_col, col(index_col) + _EXPLODE_CHUNK_SIZE) - 1
    )
    return chunks_df.repartition(get_shuffle_partitions(df)).withColumn(
        index_col, explode(indexes)
    )


def with_duplicate_salt(df: DataFrame, row_id: Column | str) -> DataFrame:
    """Add a ``repeat`` salt column so that duplicate rows do not all hash to the same bucket.

    The salt is null unless more than ``ROWS_PER_SALT`` rows share the ``row_id``, and only those rows are
    shuffled. They are pre-aggregated map-side and then exploded again, so no single task receives them all.
    """
    keyed_df = df.withColumn("_id", struct(row_id))
    hot_keys_df = materialize(
        keyed_df.groupBy("_id")
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .select("_id")
    )
    null_salt = lit(None).cast("long")
    if hot_keys_df.isEmpty():
        return df.withColumn("repeat", null_salt)
    regular_df, skewed_df = (
        balanced_join(keyed_df, hot_keys_df, ["_id"], how)
        for how in ("left_anti", "left_semi")
    )
    salted_df = explode_range(
        skewed_df.groupBy(df.columns).agg(count("*").alias("_n_rows")),
        "_n_rows",
        "repeat",
    )
    return (
        regular_df.drop("_id")
        .withColumn("repeat", null_salt)
        .unionByName(salted_df.drop("_n_rows"))
    )


def exclusive_running_sum(
    size: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the sum of ``size`` over the preceding rows of the window partition."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size).over(window) - size


def compute_bucket_offsets(
    bucketed_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``size`` per bucket (``lane``) and return each bucket's start offset in its group as ``lane_start``."""
    totals_df = bucketed_df.groupBy(*group_cols, "lane").agg(
        F.sum("size").alias("size")
    )
    return totals_df.select(
        *group_cols,
        "lane",
        exclusive_running_sum(col("size"), group_cols, ["lane"]).alias("lane_start"),
    )


def with_offsets(
    df: DataFrame, hash_key: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``size`` per group. ``hash_key`` determines the row order."""
    bucketed_df = df.withColumn("lane", assign_bucket(hash_key, df.count()))
    bucket_cols = [*group_cols, "lane"]
    offset = col("lane_start") + exclusive_running_sum(
        col("size"), bucket_cols, [hash_key]
    )
    offsets_df = bucketed_df.join(
        compute_bucket_offsets(bucketed_df, group_cols), bucket_cols
    ).withColumn("offset", offset)
    return offsets_df.drop("lane", "lane_start")


def iter_broadcast_blocks(
    df: DataFrame, max_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Collect a DataFrame of string columns in blocks for broadcasting, yielding ``(block, is_last)``.

    A block exceeds ``max_bytes`` by less than one row. An empty DataFrame yields one empty block.
    """
    row_overhead = lit(8)
    sized_df = df.withColumn(
        "size", octet_length(concat_ws("", *df.columns)) + row_overhead
    )
    if (sized_df.agg(F.sum("size")).first()[0] or 0) <= max_bytes:
        yield df.toArrow(), True
        return
    offsets_df = with_offsets(sized_df, xxhash64(*df.columns))
    blocks_df = materialize(
        offsets_df.withColumn("block", expr(f"offset DIV {max_bytes}"))
    )
    block_ids = sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    )
    for block_id in block_ids:
        yield blocks_df.filter(col("block") == block_id).select(
            df.columns
        ).toArrow(), block_id == block_ids[-1]
