"""Incrementally update stored results with late-arriving and corrected sales from the feed.

Each job maintains ``KeyedTables`` in its output directory. Rerun it with the same output and
a new ``sales_feed`` to apply the next batch. Each batch is committed atomically, and a batch
with nothing newer than the stored records is a no-op.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, when, zeroifnull

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.operators.cleaning import clean_sales, sales_before_target
from shelfcast.operators.feed import (
    RECORD_KEY,
    STORED_RECORDS_SCHEMA,
    Corrections,
    period_partition_filter,
)
from shelfcast.operators.joins import (
    covering_range_filter,
    lookup_join,
    look_up,
    filter_by_keys,
)
from shelfcast.operators.rollup import (
    MONTHLY_KEYS,
    MONTHLY_SUMS,
    to_monthly_output,
    monthly_sums,
    monthly_units,
    with_monthly_revenue,
)
from shelfcast.operators.trends import moment_names, series_moments, trend_units
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.deliveries import write_deliveries
from shelfcast.sources.keyed_tables import KeyedTables
from shelfcast.sources.outputs import job_folder
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize, scratch_folder, short_lived_scratch
from shelfcast.sources.tables import DataPaths, Tables

_PAIR_MONTH_KEYS = [*SHOP_ITEM_KEYS, "period"]
_FEED_MONTHS_SCHEMA = (
    "shop_id bigint, item_id bigint, period int, item_cnt_month double"
)

# The request ID alone identifies a forecast. Shop and item lead the key so that forecasts are sorted by them.
TABLE_KEYS = {
    "records": RECORD_KEY,
    "monthly": MONTHLY_KEYS,
    "feed_months": _PAIR_MONTH_KEYS,
    "forecasts": [*SHOP_ITEM_KEYS, "id"],
}


def sales_feed_upsert(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    n_deliveries: int = 3,
) -> DataFrame:
    """Upsert the feed in ``n_deliveries`` batches and return the latest version of each record.

    The result is independent of how the feed is split and the order in which batches arrive.
    """
    store = KeyedTables(job_folder(spark, output, "sales_feed_upsert"), TABLE_KEYS)
    feed_df = Tables(spark, data)["sales_feed"]
    for batch_df in write_deliveries(
        feed_df, scratch_folder(spark) / "feed", n_deliveries
    ):
        with short_lived_scratch(spark):
            upsert_records(store, batch_df)
    return store.get("records", STORED_RECORDS_SCHEMA).drop("period")


def upsert_records(store: KeyedTables, batch_df: DataFrame) -> None:
    """Upsert the records in a batch that are newer than their stored versions."""
    if corrections := Corrections.find(
        store.get("records", STORED_RECORDS_SCHEMA), batch_df
    ):
        store.upsert(records=corrections.accepted)


def monthly_sales_merge(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Merge the feed into the monthly rollup of daily sales. The result matches a full rebuild.

    ``merge_action`` is ``inserted`` where only the feed contributes to a row, ``updated`` where
    both do and ``untouched`` where only the daily sales do.
    """
    ctx = RunContext(spark, data, scope)

    def write_initial_load(path: SharedPath) -> None:
        sums_df = monthly_sums(ctx.sales).select(
            *MONTHLY_KEYS, struct(MONTHLY_SUMS).alias("daily")
        )
        null_feed = lit(None).cast(sums_df.schema["daily"].dataType)
        KeyedTables(path, TABLE_KEYS).upsert(
            monthly=sums_df.withColumn("feed", null_feed)
        )

    store = KeyedTables(
        ctx.publish(output, "monthly_sales_merge", write_initial_load), TABLE_KEYS
    )
    merge_into_monthly(store, ctx["sales_feed"], scope.threshold)
    return read_merged_monthly(store)


def read_merged_monthly(store: KeyedTables) -> DataFrame:
    """Read the monthly table, combining the separately stored daily sales and feed aggregates."""
    merge_action = (
        when(col("daily").isNull() & col("feed").isNotNull(), "inserted")
        .when(col("feed").isNotNull(), "updated")
        .when(col("daily").isNotNull(), "untouched")
    )
    merged_df = store["monthly"].withColumns(
        {**_combine_source_sums(MONTHLY_SUMS), "merge_action": merge_action}
    )
    return to_monthly_output(
        with_monthly_revenue(merged_df.dropna(subset="merge_action")), "merge_action"
    )


def merge_into_monthly(
    store: KeyedTables, batch_df: DataFrame, threshold: float
) -> None:
    """Recompute the feed aggregates of the monthly rows affected by a batch, reading only their months."""
    if corrections := Corrections.find(
        store.get("records", STORED_RECORDS_SCHEMA), batch_df
    ):
        clean_fn = partial(clean_sales, threshold=threshold)
        restated_df = corrections.restate(clean_fn, monthly_sums, MONTHLY_KEYS)
        existing_df = store["monthly"].filter(period_partition_filter(restated_df))
        updates_df = lookup_join(restated_df, existing_df.drop("feed"), MONTHLY_KEYS)
        store.upsert(records=corrections.accepted, monthly=updates_df)


def trend_forecast_refresh(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return each request's trend forecast before (``old_forecast``) and after applying the feed.

    ``is_touched`` flags requests whose shop-item pair has a valid feed record. The moments of the
    daily sales are stored with the forecasts, so a refresh never rescans those sales.
    """
    ctx = RunContext(spark, data, scope)

    def write_initial_load(path: SharedPath) -> None:
        moments_df = look_up(
            ctx.requests, series_moments(ctx.sales, scope.target_month)
        )
        forecasts_df = moments_df.select(
            *ctx.requests.columns,
            trend_units().alias("old_forecast"),
            trend_units().alias("item_cnt_month"),
            lit(False).alias("is_touched"),
            struct("n_months", *moment_names()).alias("daily"),
        )
        partitioned_df = forecasts_df.repartitionByRange(*TABLE_KEYS["forecasts"])
        KeyedTables(path, TABLE_KEYS).upsert(forecasts=partitioned_df)

    store = KeyedTables(
        ctx.publish(output, "trend_forecast_refresh", write_initial_load), TABLE_KEYS
    )
    refresh_forecasts(store, ctx["sales_feed"], scope)
    return store["forecasts"].drop("daily")


def refresh_forecasts(store: KeyedTables, batch_df: DataFrame, scope: Scope) -> None:
    """Recompute forecasts for the shop-item pairs affected by a batch, using the feed's stored monthly units.

    The monthly units and forecasts are sorted by shop and item, so only the key ranges covering the
    batch's shops and items are read.
    """
    if corrections := Corrections.find(
        store.get("records", STORED_RECORDS_SCHEMA), batch_df
    ):
        clean_fn = partial(sales_before_target, scope=scope)
        restated_df = corrections.restate(
            clean_fn, monthly_units, _PAIR_MONTH_KEYS
        ).select(*_PAIR_MONTH_KEYS, "feed.*")
        range_filter = covering_range_filter(
            restated_df, "shop_id"
        ) & covering_range_filter(restated_df, "item_id")
        history_df = filter_by_keys(
            store.get("feed_months", _FEED_MONTHS_SCHEMA, range_filter),
            restated_df,
            SHOP_ITEM_KEYS,
        )
        monthly_df = (
            history_df.join(restated_df, _PAIR_MONTH_KEYS, "left_anti")
            .unionByName(restated_df)
            .dropna()
        )
        moments_df = series_moments(
            monthly_df, scope.target_month, units="item_cnt_month"
        )
        feed_moments_df = moments_df.select(
            *SHOP_ITEM_KEYS, struct("n_months", *moment_names()).alias("feed")
        )
        affected_df = materialize(
            restated_df.select(SHOP_ITEM_KEYS)
            .distinct()
            .join(feed_moments_df, SHOP_ITEM_KEYS, "left")
        )
        existing_df = store.get("forecasts", store["forecasts"].schema, range_filter)
        updates_df = (
            look_up(existing_df, affected_df, how="inner")
            .withColumns(_combine_source_sums(moment_names()))
            .withColumn("n_months", greatest("daily.n_months", "feed.n_months"))
            .withColumns(
                {"item_cnt_month": trend_units(), "is_touched": col("feed").isNotNull()}
            )
        )
        forecasts_df = updates_df.select(existing_df.columns)
        store.upsert(
            records=corrections.accepted,
            feed_months=restated_df,
            forecasts=forecasts_df,
        )


def _combine_source_sums(field_names: list[str]) -> dict[str, Column]:
    """Sum each field across the ``daily`` and ``feed`` structs, treating nulls as 0."""
    return {
        name: zeroifnull(f"daily.{name}") + zeroifnull(f"feed.{name}")
        for name in field_names
    }
