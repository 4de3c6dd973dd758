"""Gap filling for daily and monthly series.

Every window here runs over one row per day or month of a series, so its size is bounded by the
date range rather than the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.months import Month
from shelfcast.operators.joins import ROWS_PER_SALT, HotKeys
from shelfcast.operators.sizing import (
    is_small,
    repartition_by_size,
    repartition_if_small,
)
from shelfcast.sources.scratch import materialize


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: str,
    keys: Sequence[str] = SHOP_ITEM_KEYS,
) -> DataFrame:
    """Replace nulls with the series' last non-null value, assuming one row per key and ``order``.

    For raw rows, which can have ties and series of unbounded length, use ``carry.forward_fill_skewed``.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in columns}
    )


def daily_prices(sales: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS) -> DataFrame:
    """Return the effective price for each day with sales: the daily maximum, or else the last known price."""
    daily = _aggregate_daily(sales, keys, F.max("item_price").alias("item_price"))
    return forward_fill(daily, ["item_price"], "sale_date", keys)


def fill_daily_gaps(
    sales: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Add a row with 0 units for each day without sales between a series' first and last day.

    ``is_filled`` marks the added rows. Added rows and sales with a null price get the effective price.
    The daily price table is materialized once and reused for both.
    """
    date = col("sale_date")
    price = col("item_price")
    day_keys = [*keys, "sale_date"]
    aggregates = F.max(price).alias("in_force"), count_if(price.isNull()).alias(
        "n_unpriced"
    )
    daily = _aggregate_daily(sales, keys, *aggregates)
    gap_days = (
        datediff(lead(date).over(Window.partitionBy(*keys).orderBy(date)), date) - 1
    )
    daily = materialize(
        forward_fill(daily.withColumn("gap", gap_days), ["in_force"], "sale_date", keys)
    )
    gap_rows = (
        repartition_if_small(daily.filter(col("gap") > 0))
        .withColumn("step", explode(sequence(lit(1), "gap")))
        .withColumns(
            {
                "sale_date": date_add(date, "step"),
                "item_cnt_day": lit(0.0),
                "item_price": col("in_force"),
            }
        )
    )

    def select_output(df: DataFrame, is_filled: bool) -> DataFrame:
        return df.select(
            *keys, date, "item_cnt_day", price, lit(is_filled).alias("is_filled")
        )

    imputed = _impute_prices(
        sales.select(*day_keys, "item_cnt_day", price),
        materialize(daily.filter("n_unpriced > 0")),
        day_keys,
    )
    return select_output(imputed, False).union(select_output(gap_rows, True))


def _aggregate_daily(
    sales: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per series and day with sales, in size-bounded partitions for per-series windows."""
    day_keys = [*keys, "sale_date"]
    return repartition_by_size(
        repartition_by_size(sales, day_keys).groupBy(day_keys).agg(*aggregates), keys
    )


def _impute_prices(
    sales: DataFrame, daily: DataFrame, day_keys: list[str]
) -> DataFrame:
    """Fill null prices with the day's effective price (``in_force``). Rows with a price are never shuffled."""
    prices = daily.select(*day_keys, "in_force")
    imputed_price = coalesce("item_price", "in_force")
    if is_small(prices):
        return sales.join(broadcast(prices), day_keys, "left").withColumn(
            "item_price", imputed_price
        )
    hot_keys = HotKeys.counted(daily, day_keys, ceil(col("n_unpriced") / ROWS_PER_SALT))
    imputed = hot_keys.join(sales.filter(isnull("item_price")), prices).withColumn(
        "item_price", imputed_price
    )
    return sales.filter(isnotnull("item_price")).unionByName(imputed.drop("in_force"))


def fill_monthly_gaps(
    monthly: DataFrame, last_month: Month, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Fill in each series' missing months, from its first month through ``last_month``.

    Added months have 0 units and ``is_filled`` true, and later months are dropped. ``time_index`` is the
    0-based month index within a series. Other columns are forward-filled from the latest month with sales.
    """
    period, step = col("period"), col("step")
    series_window = Window.partitionBy(*keys).orderBy(period)
    spans = monthly.filter(period <= last_month.period).withColumns(
        {
            "time_index": period - first(period).over(series_window),
            "span": lead(period, default=last_month.period + 1).over(series_window)
            - period,
        }
    )
    exploded = spans.withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    return exploded.withColumns(
        {
            "period": period + step,
            "time_index": col("time_index") + step,
            "item_cnt_month": when(step == 0, col("item_cnt_month")).otherwise(0.0),
            "is_filled": step > 0,
        }
    ).drop("span", "step")


def series_arrays(
    monthly: DataFrame, last_month: Month, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Collect each series' units, from its first month through ``last_month``, into an array of length ``n_months``."""
    period = col("period")
    units_by_period = map_from_entries(collect_list(struct(period, "item_cnt_month")))
    periods = sequence("first_period", lit(last_month.period))
    series = transform(periods, lambda month: coalesce(col("units")[month], lit(0.0)))
    return (
        monthly.filter(period <= last_month.period)
        .groupBy(*keys)
        .agg(F.min(period).alias("first_period"), units_by_period.alias("units"))
        .select(*keys, size(periods).alias("n_months"), series.alias("series"))
    )
