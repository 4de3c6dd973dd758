"""Cold-start forecasts for shop-item pairs with no sales history, based on item or shop averages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from shelfcast.functions.dates import month_of
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.months import Month
from shelfcast.operators.joins import look_up, filter_by_keys
from shelfcast.operators.rollup import monthly_sums
from shelfcast.operators.trends import moment_aggregates, trend_units
from shelfcast.sources.scratch import materialize


class TrendModel(NamedTuple):
    """Lookup tables for scoring requests: a trend per shop-item pair and an average per item and per shop."""

    trends: DataFrame
    item_averages: DataFrame
    shop_averages: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, target: Month) -> TrendModel:
        """Fit all three tables in one pass over the sales before ``target``."""
        units = col("item_cnt_month")
        seasonal_units = when(month_of(col("period")) == target.month, units)
        aggregates = {
            **moment_aggregates(target, "item_cnt_month"),
            "units": F.sum(units),
            "n_rows": count(units),
            "seasonal_units": F.sum(seasonal_units),
            "n_seasonal_rows": count(seasonal_units),
        }
        monthly = monthly_sums(sales.filter(col("period") < target.period))
        pair_stats = materialize(
            monthly.groupBy(SHOP_ITEM_KEYS).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return cls(
            pair_stats.select(*SHOP_ITEM_KEYS, trend_units().alias("trend")),
            _mean_monthly_units(pair_stats, "item", target),
            _mean_monthly_units(pair_stats, "shop", target),
        )

    def narrowed(self, requests: DataFrame) -> TrendModel:
        """Filter the model to the requested keys, so that a small batch does not shuffle the full tables."""
        return TrendModel(
            *(
                filter_by_keys(
                    table,
                    requests,
                    [key for key in SHOP_ITEM_KEYS if key in table.columns],
                )
                for table in self
            )
        )

    def add_averages(self, requests: DataFrame) -> DataFrame:
        """Add the best available average as ``estimate``, and its name as ``source``.

        Item averages take precedence over shop averages, and the target's calendar month over all months.
        If neither the item nor the shop has sales, the source is ``none`` and the estimate is null.
        """
        return look_up(requests, self.item_averages, self.shop_averages).select(
            *requests.columns,
            _average_source().alias("source"),
            coalesce("item_estimate", "shop_estimate").alias("estimate"),
        )

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Forecast each request from its pair's trend, falling back to the item or shop average."""
        return look_up(
            requests, self.trends, self.item_averages, self.shop_averages
        ).select(
            *requests.columns,
            coalesce("trend", "item_estimate", "shop_estimate").alias("item_cnt_month"),
            when(col("trend").isNull(), _average_source())
            .otherwise("trend")
            .alias("source"),
        )


def _average_source() -> Column:
    return coalesce("item_source", "shop_source", lit("none"))


def _mean_monthly_units(pair_stats: DataFrame, level: str, target: Month) -> DataFrame:
    """Average the units of each item's or shop's monthly rows. Months without sales are excluded."""
    seasonal_mean = try_divide(F.sum("seasonal_units"), F.sum("n_seasonal_rows"))
    overall_mean = F.sum("units") / F.sum("n_rows")
    source = when(seasonal_mean.isNull(), level).otherwise(f"{level}_{target.name}")
    return pair_stats.groupBy(f"{level}_id").agg(
        source.alias(f"{level}_source"),
        coalesce(seasonal_mean, overall_mean).alias(f"{level}_estimate"),
    )


def with_history_flags(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``has_history``, ``shop_seen`` and ``item_seen``: whether the pair, shop and item have sales."""
    pairs = materialize(sales.select(SHOP_ITEM_KEYS).distinct())
    keys_by_flag = {
        "has_history": pairs,
        "shop_seen": pairs.select("shop_id").distinct(),
        "item_seen": pairs.select("item_id").distinct(),
    }
    flagged = look_up(
        requests,
        *(keys.withColumn(flag, lit(True)) for flag, keys in keys_by_flag.items()),
    )
    return flagged.select(
        *requests.columns, *(col(flag).isNotNull().alias(flag) for flag in keys_by_flag)
    )
