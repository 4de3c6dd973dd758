"""Sketch-based approximate statistics that use one scan and a shuffle of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from shelfcast.functions.dates import year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.terms import explode_terms
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.tables import DataPaths, Tables

# Each task emits one sketch per group, so capping partitions bounds the input to a group's final merge.
_MAX_SKETCHES = 10_000

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000

# Theta sketches retain 2 ** 14 hashes: exact up to that cardinality, with about 0.8% error above it.
_THETA_BITS = 14


def approx_sales_quantiles(
    spark: SparkSession,
    data: DataPaths,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of raw daily units and prices, for choosing the outlier threshold.

    Results are per shop, plus a rollup of all shops with a null ``shop_id``. Non-finite values
    are ignored. Each estimate is an observed value with a rank error below 0.05%.
    """
    quantiles = [level / 1000 for level in per_mille]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            percentile_approx(measure, quantiles, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in ("item_cnt_day", "item_price")
    ]
    return (
        Tables(spark, data)["daily_sales"]
        .filter(col("shop_id").isNotNull())
        .withColumns(
            {name: finite_or_null(col(name)) for name in ("item_cnt_day", "item_price")}
        )
        .coalesce(_MAX_SKETCHES)
        .rollup("shop_id")
        .agg(array(*summaries).alias("summaries"))
        .select("shop_id", inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("per_mille", lit(list(per_mille))[col("place")])
        .select("shop_id", "measure", "per_mille", "n_values", "estimate")
    )


def approx_active_series(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate distinct items and series with sales per month, per year and overall, to size the matrices.

    Yearly and overall counts are unions of the monthly sketches. A theta sketch retains the smallest
    hashes of its set, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {"n_items": col("item_id"), "n_series": xxhash64(*SHOP_ITEM_KEYS)}
    sales = RunContext(spark, data, scope).sales.coalesce(_MAX_SKETCHES)
    sketches_df = sales.groupBy("period").agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(expr, _THETA_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ),
    )
    month = year_month(col("period"))
    return (
        sketches_df.withColumn(
            "period", explode(array(month, month.substr(1, 4), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(theta_union_agg(name, _THETA_BITS).alias(name) for name in sketch_inputs),
        )
        .withColumns({name: theta_sketch_estimate(name) for name in sketch_inputs})
    )


def approx_frequent_terms(
    spark: SparkSession, data: DataPaths, *, share: float = 0.001
) -> DataFrame:
    """Find the terms that account for at least ``share`` of all term occurrences in item names.

    A Misra-Gries sketch avoids shuffling the full vocabulary. All terms at or above ``share`` are
    reported, and none below ``share / 2``. The count error is less than ``share / 4`` of the total.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    total = col("total_occurrences")
    return (
        explode_terms(Tables(spark, data)["products"], "item_name")
        .coalesce(_MAX_SKETCHES)
        .agg(
            F.expr(f"approx_top_k(term, {top_k}, {max_tracked})").alias("frequent"),
            count("*").alias("total_occurrences"),
        )
        .select(inline("frequent").alias("term", "estimate"), total)
        .filter(col("estimate") >= 0.75 * share * total)
    )
