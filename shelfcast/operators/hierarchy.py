"""Top-down forecasts: fit a trend to each group's total and allocate it to the group's shop-item pairs.

A trend depends only on sums over its series, so a group's trend can be computed by adding up its pairs' sums.
Sales are therefore aggregated only once for all levels and target months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import sum_where
from shelfcast.months import Month
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.trends import moment_aggregates, moment_names, trend_units
from shelfcast.sources.scratch import materialize


def summarize_pairs(
    sales: DataFrame, targets: Sequence[Month], share_months: int = 12
) -> DataFrame:
    """Return one row per pair and ``target`` period. Except for ``actual``, only earlier sales are used.

    Each row has ``n_months``, the moments and a ``weight``: the pair's units in the ``share_months``
    before the target, floored at 0. The weight is null if the pair has no earlier sales at all.
    """
    period = col("period")
    units = col("item_cnt_day")

    def build_summary(target: Month) -> Column:
        recent_units = sum_where(
            period.between(target.period - share_months, target.period - 1), units
        )
        fields = {
            "target": lit(target.period),
            "weight": when(
                F.min(period) < target.period, greatest(recent_units, lit(0.0))
            ),
            "actual": sum_where(period == target.period, units),
            **moment_aggregates(target, "item_cnt_day"),
        }
        return struct(*(expr.alias(name) for name, expr in fields.items()))

    summarized = sales.groupBy(SHOP_ITEM_KEYS).agg(
        array(*map(build_summary, targets)).alias("summaries")
    )
    return summarized.select(*SHOP_ITEM_KEYS, inline("summaries"))


def allocate_top_down(
    pair_stats: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per level to materialized ``summarize_pairs`` output: the pair's share of its group's trend.

    Each level maps to its grouping columns, in which null is treated as a regular value. A group's
    total is allocated in proportion to the weights, or equally if all weights are 0.
    """
    allocated = pair_stats
    n_pairs = count("weight")
    total_weight = F.sum("weight")
    trend_aggregates = [
        F.max("n_months").alias("n_months"),
        *(F.sum(name).alias(name) for name in moment_names()),
    ]
    for level, columns in levels.items():
        group_key = {"group": struct("target", *columns)}
        totals = pair_stats.withColumns(group_key).groupBy("group")
        totals = totals.agg(
            *trend_aggregates,
            n_pairs.alias("n_pairs"),
            total_weight.alias("all_weight"),
        )
        totals = materialize(
            totals.select(
                "group", "n_pairs", "all_weight", trend_units().alias("total")
            )
        )
        joined = balanced_join(
            allocated.withColumns(group_key),
            totals,
            ["group"],
            probe=pair_stats.withColumns(group_key),
        )
        share = coalesce(
            try_divide("weight", "all_weight"), try_divide(lit(1), "n_pairs")
        )
        allocation = when(isnotnull("weight"), col("total") * share).otherwise(0.0)
        allocated = joined.select(*allocated.columns, allocation.alias(level))
    return allocated
