"""Aggregate daily sales by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from shelfcast.functions.dates import period_columns
from shelfcast.functions.keys import SHOP_ITEM_KEYS, cast_keys_to_string

# A calendar month recorded under two block numbers produces one row per block number.
MONTHLY_KEYS = ["date_block_num", "period", *SHOP_ITEM_KEYS]
MONTHLY_SUMS = ["item_cnt_month", "price_sum", "n_prices"]


def monthly_units(sales: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS) -> DataFrame:
    """Sum units into ``item_cnt_month`` for each key and calendar month with sales."""
    return sales.groupBy(*keys, "period").agg(
        F.sum("item_cnt_day").alias("item_cnt_month")
    )


def monthly_sums(sales: DataFrame) -> DataFrame:
    """Compute additive monthly aggregates of units and prices, which support incremental updates."""
    return sales.groupBy(MONTHLY_KEYS).agg(
        F.sum("item_cnt_day").alias("item_cnt_month"),
        F.sum("item_price").alias("price_sum"),
        count("item_price").alias("n_prices"),
    )


def with_monthly_revenue(sums_df: DataFrame) -> DataFrame:
    """Replace the price aggregates with ``avg_price`` (an unweighted mean) and ``sales_month``.

    Monthly revenue is the mean price times the units, so it is not the sum of daily revenue.
    """
    avg_price = try_divide("price_sum", "n_prices")
    measures = {
        "avg_price": avg_price,
        "sales_month": avg_price * col("item_cnt_month"),
    }
    return sums_df.withColumns(measures).drop("price_sum", "n_prices")


def with_daily_revenue(sales: DataFrame) -> DataFrame:
    """Add ``sales_day`` as price times units, or null if the price is missing."""
    return sales.withColumn("sales_day", col("item_price") * col("item_cnt_day"))


def monthly_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate units, mean price and revenue by block number, calendar month, shop and item."""
    return with_monthly_revenue(monthly_sums(sales))


def with_output_labels(df: DataFrame) -> DataFrame:
    """Derive calendar columns from the period and cast IDs to strings to match the output schema."""
    return df.withColumns({**period_columns(col("period")), **cast_keys_to_string()})


def to_monthly_output(monthly_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project monthly rows to the monthly output schema, followed by ``extra_cols``."""
    date_cols = ["date_block_num", "year", "month", "year_month"]
    measure_cols = ["item_cnt_month", "avg_price", "sales_month"]
    return with_output_labels(monthly_df).select(
        *date_cols, *SHOP_ITEM_KEYS, *measure_cols, *extra_cols
    )
