"""Incrementally update the daily, monthly and forecast tables as sales and requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, explode

from shelfcast.functions.dates import year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.operators.audit import accepted_sales, route_sales
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.cold_start import TrendModel
from shelfcast.operators.feed import RECORD_KEY, STORED_RECORDS_SCHEMA, Corrections
from shelfcast.operators.rollup import MONTHLY_KEYS, to_monthly_output, monthly_rollup
from shelfcast.operators.trends import series_moments, trend_units
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.keyed_tables import KeyedTables
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths
from shelfcast.streaming.runtime import (
    append_to_table,
    run_available_now,
    for_each_batch,
    read_stream,
    upsert_to_table,
)

N_BATCHES = 3

_ENRICHED_COLUMNS = [
    *[
        "sale_date",
        "year_month",
        *SHOP_ITEM_KEYS,
        "item_price",
        "item_cnt_day",
        "sales_day",
    ],
    *["loc_name", "item_category_name", "major_category"],
]
_SHOP_MONTH_KEYS = ["shop_id", "year_month"]
_SHOP_TOTALS_SCHEMA = (
    "shop_id bigint, year_month string, n_records bigint, units double"
)


def stream_enriched_sales(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Clean and enrich sales as they arrive.

    Each row is appended exactly once to ``sales`` with an ``outcome`` of accepted or rejected.
    Rejected rows include the ``reason`` and their ``raw`` values.
    """
    run = RunContext(spark, data, scope)
    folder = run.publish(output, "stream_enriched_sales")

    def route_batch(batch_df: DataFrame) -> DataFrame:
        return route_sales(
            batch_df, run.shops, run.catalog, scope.threshold, _ENRICHED_COLUMNS
        )

    raw_sales = read_stream(run, "daily_sales", folder, n_batches)
    return accepted_sales(
        append_to_table(
            folder, "sales", raw_sales, route_batch, partition_by=["outcome"]
        )
    )


def stream_monthly_sales(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert monthly aggregates as daily sales arrive, including late data."""
    run = RunContext(spark, data, scope)
    folder = run.publish(output, "stream_monthly_sales")
    sales = clean_sales(
        read_stream(run, "daily_sales", folder, n_batches), scope.threshold
    )
    return to_monthly_output(
        upsert_to_table(folder, "monthly", monthly_rollup(sales), MONTHLY_KEYS)
    )


def stream_location_week_totals(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain row counts and units per location over 7-day sliding windows ending on ``last_day``."""
    run = RunContext(spark, data, scope)
    folder = run.publish(output, "stream_location_week_totals")
    sales = clean_sales(
        read_stream(run, "daily_sales", folder, n_batches), scope.threshold
    )
    keys = ["loc_name", "last_day"]
    window_totals = (
        run.shops.locate(sales)
        .withColumn(
            "last_day", explode(array(*(date_add("sale_date", n) for n in range(7))))
        )
        .groupBy(keys)
        .agg(count("*").alias("n_rows"), F.sum("item_cnt_day").alias("units"))
    )
    return upsert_to_table(folder, "windows", window_totals, keys)


def stream_trend_forecast(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain each series' trend forecast. State is four numbers per series, regardless of its length."""
    run = RunContext(spark, data, scope)
    folder = run.publish(output, "stream_trend_forecast")
    sales = clean_sales(
        read_stream(run, "daily_sales", folder, n_batches), scope.threshold
    )
    moments = series_moments(sales, scope.target_month)
    forecasts = moments.select(
        *SHOP_ITEM_KEYS, "n_months", trend_units().alias("item_cnt_month")
    )
    return upsert_to_table(folder, "forecasts", forecasts, SHOP_ITEM_KEYS)


def stream_corrected_shop_totals(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain monthly shop totals from a feed with duplicates, corrections and shop or month changes.

    Each month affected by a batch is recomputed from its records, so even a very large bad value
    leaves no residual error once corrected. Records and totals are updated in a single commit, so
    replaying a batch after a restart is a no-op.
    """
    run = RunContext(spark, data, scope)
    folder = run.publish(output, "stream_corrected_shop_totals")
    store = KeyedTables(folder, {"records": RECORD_KEY, "totals": _SHOP_MONTH_KEYS})
    feed = read_stream(run, "sales_feed", folder, n_batches)
    run_available_now(
        folder,
        totals=for_each_batch(
            feed, lambda df, _: _apply_corrections(store, df, scope.threshold)
        ),
    )
    return store.get("totals", _SHOP_TOTALS_SCHEMA).filter(col("n_records") > 0)


def _apply_corrections(
    store: KeyedTables, batch_df: DataFrame, threshold: float
) -> None:
    def clean(records: DataFrame) -> DataFrame:
        return clean_sales(records, threshold).withColumn(
            "year_month", year_month(col("period"))
        )

    def aggregate(sales: DataFrame) -> DataFrame:
        return sales.groupBy(_SHOP_MONTH_KEYS).agg(
            count("*").alias("n_records"), F.sum("item_cnt_day").alias("units")
        )

    if corrections := Corrections.find(
        store.get("records", STORED_RECORDS_SCHEMA), batch_df
    ):
        totals = corrections.restate(clean, aggregate, _SHOP_MONTH_KEYS).select(
            *_SHOP_MONTH_KEYS, "feed.*"
        )
        store.upsert(records=corrections.accepted, totals=totals.fillna(0))


def stream_request_scoring(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Score forecast requests as they arrive, appending each result exactly once to ``answers``.

    The trends and cold-start averages are fitted and stored before the first request is read.
    """
    run = RunContext(spark, data, scope)

    def fit_and_save_model(folder: SharedPath) -> None:
        for name, table in (
            TrendModel.fit(run.sales, scope.target_month)._asdict().items()
        ):
            write_table(table, folder / name)

    folder = run.publish(output, "stream_request_scoring", fit_and_save_model)
    model = TrendModel(*(read_table(folder / name) for name in TrendModel._fields))
    requests = read_stream(run, "forecast_requests", folder, n_batches)
    return append_to_table(
        folder, "answers", requests, lambda df: model.narrowed(df).forecast(df)
    )
