"""Sales clustered by shop and item, for series lookups without a full table scan."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.operators.cleaning import drop_outliers
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.clustered import ClusteredTable
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths

_SALE_COLUMNS = [*SHOP_ITEM_KEYS, "sale_date", "item_price", "item_cnt_day"]
_ORDER = ["sale_date"]
_ALL_SALES = Scope(threshold=float("inf"))


def series_store(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    shop_id: int | None = None,
    item_id: int | None = None,
    deliveries: Sequence[str] = (),
) -> DataFrame:
    """Write daily sales clustered by shop and item, and return the rows for one pair or all requested pairs.

    A rerun with the same output reuses the store and reads only the buckets containing its pairs.
    Outliers are filtered on read, so the store supports any threshold. ``pair_drilldown`` and
    ``series_lookup`` can also read it.

    ``deliveries`` lists additional files or directories of daily sales to append. Appends are idempotent
    per path and persist across runs. Small batches are compacted together.
    """
    if (shop_id is None) != (item_id is None):
        raise ValueError("name both a shop and an item, or neither")
    run = RunContext(spark, data, _ALL_SALES)
    output_dir = run.publish(
        output,
        "series_store",
        lambda staging_dir: _append_sales(open_series_store(staging_dir), run),
    )
    store = open_series_store(output_dir)
    for path in deliveries:
        _append_sales(store, RunContext(spark, {"daily_sales": path}, _ALL_SALES))
    store.compact(_ORDER)
    matched_df = (
        store.many(run.requests) if shop_id is None else store.one(shop_id, item_id)
    )
    return drop_outliers(matched_df, scope.threshold).select(_SALE_COLUMNS)


def open_series_store(store_dir: SharedPath) -> ClusteredTable:
    """Open the clustered daily sales table in a directory written by ``series_store``."""
    return ClusteredTable(store_dir / "sales", SHOP_ITEM_KEYS)


def _append_sales(store: ClusteredTable, run: RunContext) -> None:
    """Append a run's sales, using a hash of the full path as the batch ID because file names often repeat."""
    batch_id = hashlib.sha256(run.path("daily_sales").uri.encode()).hexdigest()[:32]
    store.add(run.sales.select(*_SALE_COLUMNS, "period"), batch_id, _ORDER)
