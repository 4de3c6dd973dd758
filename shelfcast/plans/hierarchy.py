"""Top-down forecasting: forecast aggregates, which are less noisy than single series, then disaggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import rmse
from shelfcast.months import Month
from shelfcast.operators.hierarchy import summarize_pairs, allocate_top_down
from shelfcast.operators.requests import join_features
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.outputs import report_rmse, write_forecast
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

# Grouping columns for each hierarchy level.
LEVELS = {
    "chain": [],
    "location": ["loc_name"],
    "shop": ["shop_id"],
    "major": ["major_category"],
    "category": ["item_category_id"],
    "item": ["item_id"],
}


def top_down_forecast(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    levels: Sequence[str] = ("chain", "location", "category", "item"),
    share_months: int = 12,
) -> DataFrame:
    """Forecast each request from the trend at each hierarchy level, and compare the levels.

    A group's blended trend is allocated to its known shop-item pairs in proportion to their units in
    the last ``share_months`` months; all other pairs get 0. Each level includes its RMSE from a backtest
    on the last observed month. Writes all levels to ``levels``, and the one with the lowest RMSE to
    ``forecast`` and ``forecast.csv``.
    """
    if not levels or set(levels) - set(LEVELS):
        raise ValueError(f"the levels are {list(LEVELS)}, got {levels}")
    run = RunContext(spark, data, scope)
    target_month = scope.target_month
    backtest_month = scope.last_month
    groupings = {level: LEVELS[level] for level in levels}

    def write(output_dir: SharedPath) -> None:
        pairs_df = run.segment(
            summarize_pairs(run.sales, [backtest_month, target_month], share_months)
        )
        allocated_df = allocate_top_down(
            materialize(pairs_df.drop("item_name", "item_category_name")), groupings
        )

        def get_forecasts(month: Month) -> DataFrame:
            month_df = allocated_df.filter(col("target") == month.period)
            return join_features(
                run.requests, month_df.select(*SHOP_ITEM_KEYS, "actual", *groupings)
            )

        rmse_exprs = (
            rmse(col("actual"), col(level)).alias(level) for level in groupings
        )
        report_rmse(
            rmse_by_level := get_forecasts(backtest_month)
            .agg(*rmse_exprs)
            .first()
            .asDict(),
            output_dir,
        )
        long_df = get_forecasts(target_month).unpivot(
            "id", list(groupings), "level", "item_cnt_month"
        )
        rmse_col = coalesce(
            *(
                when(col("level") == level, value)
                for level, value in rmse_by_level.items()
            )
        )
        columns = (
            "level",
            "id",
            "item_cnt_month",
            rmse_col.cast("double").alias(f"{backtest_month.name}_rmse"),
        )
        levels_df = write_table(long_df.select(*columns), output_dir / "levels")
        write_forecast(
            levels_df.filter(
                col("level")
                == min(rmse_by_level, key=lambda level: rmse_by_level[level] or 0)
            ),
            output_dir,
        )

    settings = {"levels": tuple(levels), "share_months": share_months}
    return read_table(
        run.publish(output, "top_down_forecast", write, **settings) / "levels"
    )
