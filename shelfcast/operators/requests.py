"""Generate forecast requests and join them to their features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.operators.joins import look_up
from shelfcast.operators.numbering import with_row_number
from shelfcast.operators.sizing import broadcast_if_small

REQUESTS_PER_TASK = 10_000_000


def join_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Join features to requests by shop and item. Unmatched requests get zeros and ``is_seen`` false."""
    feature_cols = [name for name in features.columns if name not in SHOP_ITEM_KEYS]
    joined_df = look_up(requests, features.withColumn("is_seen", lit(True)))
    filled_df = joined_df.fillna({"is_seen": False, **dict.fromkeys(feature_cols, 0)})
    return filled_df.select(*requests.columns, "is_seen", *feature_cols)


def generate_requests(sales: DataFrame) -> DataFrame:
    """Generate a request for every combination of shop and item in ``sales``, numbered by shop then item.

    IDs come from an evenly partitioned range, and the shop and item ranks are derived from each
    ID. This avoids sorting or counting the full Cartesian product.
    """
    keys_df = sales.unpivot([], SHOP_ITEM_KEYS, "kind", "key").distinct()
    ranked_df = with_row_number(keys_df, ["kind", "key"], "rank")
    key_counts = dict(ranked_df.groupBy("kind").count().collect())
    n_shops, n_items = (key_counts.get(key_col, 0) for key_col in SHOP_ITEM_KEYS)
    shops_df, items_df = (
        ranked_df.filter(col("kind") == key_col).selectExpr(
            f"key AS {key_col}", f"rank AS {key_col}_rank"
        )
        for key_col in SHOP_ITEM_KEYS
    )
    spark = sales.sparkSession
    n_requests = n_shops * n_items
    n_partitions = max(
        n_requests // REQUESTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    # Items sort before shops, so shop ranks are offset by the number of items.
    ids_df = spark.range(n_requests, numPartitions=n_partitions).selectExpr(
        "id",
        f"id % {n_items} AS item_id_rank",
        f"{n_items} + id div {n_items} AS shop_id_rank",
    )
    requests_df = ids_df.join(items_df, "item_id_rank").join(
        broadcast_if_small(shops_df), "shop_id_rank"
    )
    return requests_df.select("id", *SHOP_ITEM_KEYS)
