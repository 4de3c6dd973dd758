"""Data quality checks to run on the inputs before relying on downstream results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import period_of
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import finite_or_null, is_finite
from shelfcast.operators.audit import (
    first_rejection_reason,
    with_validation_columns,
    item_rejection_rules,
    row_rejection_rules,
)
from shelfcast.operators.cleaning import has_shop_and_item_ids
from shelfcast.operators.sizing import repartition_by_size
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.schemas import CORE_INPUTS
from shelfcast.sources.tables import DataPaths, Tables


def table_profile(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return the row and column counts of each raw core input table."""
    tables = Tables(spark, data)

    def profile_table(table_name: str) -> DataFrame:
        raw_df = tables.as_delivered(table_name)
        return raw_df.agg(
            lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            lit(len(raw_df.columns)).alias("n_columns"),
        )

    return reduce(DataFrame.unionByName, map(profile_table, CORE_INPUTS))


def sales_quality_report(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the raw sales rows that fail each data quality check. A row can fail several checks."""
    run = RunContext(spark, data)
    raw_df = repartition_by_size(run["daily_sales"], [*SHOP_ITEM_KEYS, "sale_date"])
    deduplicated_df = raw_df.groupBy(raw_df.columns).agg(F.count("*").alias("copies"))
    row_count = col("copies")
    failure_counts = {
        name: when(condition, row_count)
        for name, condition in _quality_checks(scope).items()
    }
    failure_counts["repeated_row"] = row_count - 1
    counts_df = run.catalog.flag(
        with_validation_columns(deduplicated_df, run.shops)
    ).agg(
        F.sum(row_count).alias("all_rows"),
        *(
            coalesce(F.sum(count), lit(0)).alias(name)
            for name, count in failure_counts.items()
        ),
    )
    return counts_df.unpivot(
        "all_rows", list(failure_counts), "check_name", "n_rows"
    ).select("check_name", "n_rows", try_divide("n_rows", "all_rows").alias("share"))


def _quality_checks(scope: Scope) -> dict[str, Column]:
    period = period_of(col("parsed_date"))
    units = col("item_cnt_day")
    price = col("item_price")
    return {
        "bad_date": period.isNull(),
        "outside_history": ~period.between(
            scope.first_month.period, scope.last_month.period
        ),
        "block_mismatch": period - scope.first_month.period != col("date_block_num"),
        "missing_id": ~has_shop_and_item_ids(),
        "unknown_shop": col("shop_id").isNotNull() & ~col("shop_known"),
        "unknown_item": col("item_id").isNotNull() & ~col("item_known"),
        "missing_units": ~is_finite(units),
        "outlier": finite_or_null(units) >= scope.threshold,
        "return": finite_or_null(units) < 0,
        "missing_price": ~is_finite(price),
        "nonpositive_price": finite_or_null(price) <= 0,
    }


def cleaning_loss_audit(
    spark: SparkSession, data: DataPaths, *, thresholds: Sequence[int] = (300, 500)
) -> DataFrame:
    """Return row and unit totals by outlier threshold and cleaning outcome.

    Every raw row has exactly one outcome (``fate``) per threshold: a rejection reason or ``kept``.
    Outcomes with no rows are reported as zeros.
    """
    run = RunContext(spark, data)
    units = finite_or_null(col("item_cnt_day"))
    rules_by_column = {
        f"fault_{i}": row_rejection_rules(threshold)
        for i, threshold in enumerate(thresholds)
    }
    item_totals_df = (
        with_validation_columns(run["daily_sales"], run.shops)
        .groupBy(
            "item_id",
            *(
                first_rejection_reason(rules).alias(name)
                for name, rules in rules_by_column.items()
            ),
        )
        .agg(F.count("*").alias("n_rows"), F.sum(units).alias("units"))
    )
    fallback_outcome = coalesce(
        first_rejection_reason(item_rejection_rules()), lit("kept")
    )
    outcome_structs = [
        struct(
            lit(threshold).alias("threshold"),
            coalesce(name, fallback_outcome).alias("fate"),
        )
        for threshold, name in zip(thresholds, rules_by_column)
    ]
    outcomes_df = run.catalog.flag(item_totals_df).select(
        inline(array(*outcome_structs)), "n_rows", "units"
    )
    all_outcomes = [*rules_by_column["fault_0"], *item_rejection_rules(), "kept"]
    zeros_df = create_literal_df(
        spark, product(thresholds, all_outcomes, [0], [0.0]), outcomes_df.schema
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "units")]
    return outcomes_df.union(zeros_df).groupBy("threshold", "fate").agg(*sum_exprs)
