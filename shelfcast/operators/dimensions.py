"""Shop and item dimensions, and their joins to sales.

Names are parsed once per shop or category, never per sale. Each dimension is joined separately
so that its size is known: small dimensions are broadcast, and larger ones use a shuffle join
with hot item keys salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.text import location_name, major_category
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.operators.terms import (
    TOP_TERMS,
    Vocabulary,
    drop_location_terms,
    top_terms,
)

ITEM_ATTRIBUTES = [
    "item_name",
    "item_category_id",
    "item_category_name",
    "major_category",
]


@dataclass(frozen=True)
class Shops:
    """The shop dimension, with attributes derived from the free-text shop names."""

    rows: DataFrame
    n_terms: int = TOP_TERMS

    @cached_property
    def locations(self) -> DataFrame:
        """``shop_id`` and ``loc_name``."""
        return self.rows.select(
            "shop_id", location_name(col("shop_name")).alias("loc_name")
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The shop-type vocabulary: the most frequent terms, with location names then removed."""
        frequent_terms = top_terms(self.rows, "shop_name", self.n_terms)
        return Vocabulary.collect(drop_location_terms(frequent_terms, self.rows))

    @property
    def term_columns(self) -> list[str]:
        """The names of the shop-type count columns."""
        return list(self.vocabulary.columns.values())

    @cached_property
    def attributes(self) -> DataFrame:
        """``shop_id``, ``loc_name``, the term counts and their summary ``shop_terms``."""
        return self.vocabulary.add_counts(self.rows, "shop_name").select(
            "shop_id",
            location_name(col("shop_name")).alias("loc_name"),
            *self.term_columns,
            self.vocabulary.summary().alias("shop_terms"),
        )

    def describe(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add all shop attributes. By default, rows with unknown shops are dropped."""
        return df.join(broadcast_if_small(self.attributes), "shop_id", how)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``loc_name``. Rows with unknown shops are dropped."""
        return df.join(broadcast_if_small(self.locations), "shop_id")

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Drop rows with unknown shops."""
        return df.join(broadcast_if_small(self.rows), "shop_id", "left_semi")

    def flag(self, df: DataFrame, describe: bool = False) -> DataFrame:
        """Add ``shop_known`` and, if ``describe`` is true, all shop attributes. Keeps all rows."""
        return _with_match_flag(
            df,
            self.attributes if describe else self.rows.select("shop_id"),
            "shop_id",
            "shop_known",
        )


@dataclass(frozen=True)
class Catalog:
    """The item and category dimensions. An item is known only if its category is also known."""

    products: DataFrame
    categories: DataFrame

    @property
    def items(self) -> DataFrame:
        """The known items with their name, category and major category."""
        return self._categorize(self.products).select("item_id", *ITEM_ATTRIBUTES)

    def describe(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add all item attributes to aggregated rows. By default, rows with unknown items are dropped."""
        return self._categorize(df.join(self.products, "item_id", how), how)

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Drop rows with unknown items."""
        known_items = self.products.join(
            broadcast_if_small(self.categories), "item_category_id", "left_semi"
        )
        return df.join(known_items, "item_id", "left_semi")

    def flag(self, df: DataFrame, describe: bool = False) -> DataFrame:
        """Add ``item_known``, ``category_known`` and, if ``describe`` is true, all item attributes.

        Keeps all rows. The joins tolerate skewed items, so the input may be unaggregated sales.
        """
        products = self.products if describe else self.products.drop("item_name")
        categories = (
            self._named_categories
            if describe
            else self.categories.select("item_category_id")
        )
        with_item_flag = _with_match_flag(df, products, "item_id", "item_known")
        return _with_match_flag(
            with_item_flag, categories, "item_category_id", "category_known"
        )

    @property
    def _named_categories(self) -> DataFrame:
        return self.categories.withColumn(
            "major_category", major_category(col("item_category_name"))
        )

    def _categorize(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return df.join(
            broadcast_if_small(self._named_categories), "item_category_id", how
        )


def _with_match_flag(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    joined = balanced_join(
        df, dimension.withColumn(flag_col, lit(True)), [join_key], "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())
