"""Time series keys and helpers for column names derived from data values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# A series is the sales history of one item in one shop.
SHOP_ITEM_KEYS = ["shop_id", "item_id"]
SHOP_ITEM_YEAR_KEYS = [*SHOP_ITEM_KEYS, "year"]


def series_key() -> Column:
    """Concatenate the shop and item ids into the composite key ``shop_item``, e.g. ``31_2045``."""
    shop, item = (col(key).cast("string") for key in SHOP_ITEM_KEYS)
    return concat(shop, lit("_"), item).alias("shop_item")


def cast_keys_to_string() -> dict[str, Column]:
    """Return the shop and item ids cast to strings, for use with ``withColumns``."""
    return {key: col(key).cast("string") for key in SHOP_ITEM_KEYS}


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it literally, even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_names(prefix: str, values: Iterable[str]) -> list[str]:
    """Build a unique column name for each value.

    Spark column names are case-insensitive, so ``#`` is appended to any name that would
    collide with an earlier one when case is ignored.
    """
    names: dict[str, str] = {}
    for value in values:
        name = prefix + value
        while name.upper().lower() in names:
            name += "#"
        names[name.upper().lower()] = name
    return list(names.values())
