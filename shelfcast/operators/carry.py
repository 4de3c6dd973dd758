"""Skew-tolerant forward fill over raw rows, for series of any length.

Short series are filled with a single window. Skewed series use a segmented scan: they are range-partitioned
and filled in parallel, with each range seeded by an extra row holding the last values of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.functions.keys import SHOP_ITEM_KEYS, quoted
from shelfcast.operators.sizing import broadcast_if_small, get_shuffle_partitions
from shelfcast.sources.scratch import materialize

# Fraction of rows sampled to detect skewed series. Which series are detected never affects the result.
_PROBE_SHARE = 0.02


def forward_fill_skewed(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    keys: Sequence[str] = SHOP_ITEM_KEYS,
) -> DataFrame:
    """Replace nulls in ``columns``, of any type, with the last preceding non-null value in the series.

    Rows with a null key belong to no series and are left unchanged. Without keys, all rows form one series.
    Ties in ``order`` are broken by ``columns`` ascending, nulls last, so the result does not depend on
    partitioning or input order, and duplicate rows get equal values. ``df`` is scanned several times.
    """
    quoted_names = [quoted(name) for name in columns]
    order = [*order, *(_to_sortable(df, name).asc_nulls_last() for name in columns)]
    series_key = struct(lit(True).alias("_all"), *map(quoted, keys))
    has_key = forall(
        array(lit(True), *(isnotnull(quoted(key)) for key in keys)),
        lambda not_null: not_null,
    )
    keyed = df.withColumn("_series", series_key)

    def fill(subset: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        filled_cols = (
            when(has_key, last(name, True).over(running_window)).otherwise(col(name))
            for name in quoted_names
        )
        return subset.withColumns(dict(zip(columns, filled_cols)))

    skewed_keys = _find_skewed_series(keyed)
    series_window = Window.partitionBy("_series").orderBy(*order)
    if skewed_keys.isEmpty():
        return fill(keyed, series_window).drop("_series")
    unskewed, skewed = (
        keyed.join(broadcast_if_small(skewed_keys), "_series", how)
        for how in ("anti", "semi")
    )
    ranges = _partition_into_ranges(skewed, order)
    seeded = ranges.unionByName(
        _last_values_before_range(ranges, columns), allowMissingColumns=True
    )
    filled_ranges = fill(
        seeded, Window.partitionBy("_series", "_range").orderBy("_place")
    ).dropna(subset="_place")
    return (
        fill(unskewed, series_window)
        .unionByName(filled_ranges.drop("_range", "_place"))
        .drop("_series")
    )


def _to_sortable(df: DataFrame, name: str) -> Column:
    """Return the column, cast to string if its type is not orderable."""
    type_name = df.schema[name].dataType.simpleString()
    column = col(quoted(name))
    return (
        column.cast("string")
        if "map<" in type_name or "variant" in type_name
        else column
    )


def _find_skewed_series(keyed: DataFrame) -> DataFrame:
    """Find series larger than half an average shuffle partition, so at most twice as many as partitions."""
    sample_counts = materialize(
        keyed.select("_series").sample(_PROBE_SHARE, seed=0).groupBy("_series").count()
    )
    n_sampled = sample_counts.agg(F.sum("count")).first()[0] or 0
    is_skewed = col("count") > max(n_sampled / (2 * get_shuffle_partitions(keyed)), 1)
    return materialize(sample_counts.filter(is_skewed).select("_series"))


def _partition_into_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows, adding ``_range`` and an increasing ``_place``. Ties split by source partition."""
    with_partition_id = df.withColumn("_range", spark_partition_id())
    sort_cols = ["_series", *order]
    ranges = with_partition_id.repartitionByRange(
        get_shuffle_partitions(df), *sort_cols, "_range"
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(
        ranges.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    )


def _last_values_before_range(ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a seed row (no ``_place``) per series and range, with the last non-null values of earlier ranges."""
    preceding_window = (
        Window.partitionBy("_series")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def last_non_null(name: str) -> Column:
        return max_by(quoted(name), when(isnotnull(quoted(name)), col("_place"))).alias(
            name
        )

    last_values = ranges.groupBy("_series", "_range").agg(*map(last_non_null, columns))
    return last_values.withColumns(
        {name: last(quoted(name), True).over(preceding_window) for name in columns}
    )
