"""Clean raw daily sales into typed rows ready for aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from shelfcast.functions.dates import parse_date, period_of
from shelfcast.functions.numbers import finite_or_null
from shelfcast.scope import Scope


def has_shop_and_item_ids() -> Column:
    """Return whether both ``shop_id`` and ``item_id`` are non-null."""
    return col("shop_id").isNotNull() & col("item_id").isNotNull()


def drop_outliers(sales: DataFrame, threshold: float) -> DataFrame:
    """Keep rows with finite units strictly below ``threshold``, including returns (negative units)."""
    units = col("item_cnt_day")
    return sales.filter((units < threshold) & (units > -math.inf))


def with_parsed_date(sales: DataFrame, output_col: str = "sale_date") -> DataFrame:
    """Parse the ``sale_date`` string into the date column ``output_col``.

    The optimizer inlines an ordinary expression into every filter that uses it. Passing the
    date through a single-row generator ensures it is parsed only once per row.
    """
    return sales.withColumn(output_col, explode(array(parse_date(col("sale_date")))))


def clean_sales(raw: DataFrame, threshold: float) -> DataFrame:
    """Keep rows with a valid date, both ids and units below ``threshold``.

    Parses ``sale_date``, adds its month index as ``period`` and replaces non-finite prices with
    null. Returns and duplicate rows are kept as ordinary sales. Supports streaming DataFrames.
    """
    dated = with_parsed_date(
        drop_outliers(raw, threshold).filter(has_shop_and_item_ids())
    )
    return dated.filter(col("sale_date").isNotNull()).withColumns(
        {
            "period": period_of(col("sale_date")),
            "item_price": finite_or_null(col("item_price")),
        }
    )


def sales_before_target(raw: DataFrame, scope: Scope) -> DataFrame:
    """Return cleaned sales for all months before the target month, with no lower bound."""
    return clean_sales(raw, scope.threshold).filter(
        col("period") < scope.target_month.period
    )


def sales_history(raw: DataFrame, scope: Scope) -> DataFrame:
    """Return cleaned sales from the scope's first month through the month before its target."""
    return sales_before_target(raw, scope).filter(
        col("period") >= scope.first_month.period
    )


def year_to_date_sales(raw: DataFrame, scope: Scope) -> DataFrame:
    """Return the sales history within the target month's year.

    Every valid date string ends with its year, so other years are filtered out before dates are parsed.
    """
    return sales_history(
        raw.filter(col("sale_date").endswith(f".{scope.target_month.year:04d}")), scope
    )


def filter_series(sales: DataFrame, shop_id: int, item_id: int) -> DataFrame:
    """Filter daily or monthly rows to one shop-item pair. The predicate is pushed down, even through a rollup."""
    return sales.filter((col("shop_id") == shop_id) & (col("item_id") == item_id))
