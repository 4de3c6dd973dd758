"""Feature builders shared by several jobs, keeping training and scoring features consistent."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.keys import SHOP_ITEM_KEYS, SHOP_ITEM_YEAR_KEYS
from shelfcast.models.regressor import FeatureSpec
from shelfcast.operators.encoding import MAX_LEVELS, OneHotEncoding
from shelfcast.operators.matrices import SeasonalWindow
from shelfcast.operators.requests import join_features
from shelfcast.operators.splits import HoldoutConfig
from shelfcast.plans.run import RunContext
from shelfcast.scope import Scope
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class AttributeFeatures:
    """Numeric shop and item IDs, shop term counts, and one-hot location and category features."""

    run: RunContext
    locations: OneHotEncoding
    categories: OneHotEncoding | None = None

    @classmethod
    def of_shops(
        cls, run: RunContext, train_df: DataFrame, max_levels: int = MAX_LEVELS
    ) -> AttributeFeatures:
        """Fit the location encoding on ``train_df``, omitting category features."""
        shops_df = run.shops.locate(train_df.select("shop_id").distinct())
        return cls(run, OneHotEncoding.fit(shops_df, "loc_name", "loc_", max_levels))

    @classmethod
    def of_pairs(
        cls, run: RunContext, train_df: DataFrame, max_levels: int = MAX_LEVELS
    ) -> AttributeFeatures:
        """Fit the location and category encodings on ``train_df``."""
        shops_df = run.shops.locate(train_df.select("shop_id").distinct())
        items_df = run.catalog.describe(train_df.select("item_id").distinct())
        location_encoding = OneHotEncoding.fit(
            shops_df, "loc_name", "loc_name_", max_levels
        )
        return cls(
            run,
            location_encoding,
            OneHotEncoding.fit(items_df, "item_category_name", "cat_", max_levels),
        )

    @property
    def columns(self) -> list[str]:
        """The numeric feature columns, in training order."""
        return [*SHOP_ITEM_KEYS, *self.run.shops.term_columns]

    @property
    def indicators(self) -> dict[str, int]:
        """The number of one-hot indicators for each category index column."""
        return {name: len(encoding.levels) for name, encoding in self._encoded.items()}

    @property
    def _encoded(self) -> dict[str, OneHotEncoding]:
        return {"loc_level": self.locations} | (
            {"cat_level": self.categories} if self.categories else {}
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Left join the features on the shop and item IDs, preserving every input row."""
        if self.categories:
            df = self.run.catalog.flag(df, describe=True)
        index_cols = {
            name: encoding.level_number() for name, encoding in self._encoded.items()
        }
        return self.run.shops.describe(df, "left").withColumns(index_cols)

    def shop_requests(self) -> DataFrame:
        """Return the requests for known shops, with their features and the target calendar ``month``."""
        requests_df = self.run.shops.keep_known(self.run.requests)
        return self.add_to(
            requests_df.withColumn("month", lit(self.run.scope.target_month.month))
        )


@dataclass(frozen=True)
class SeasonalExamples:
    """Training examples from each series' past years, and scoring features from its year to date."""

    season: SeasonalWindow
    matrix: DataFrame
    holdout: HoldoutConfig = HoldoutConfig()

    @classmethod
    def of(
        cls,
        history_df: DataFrame,
        scope: Scope,
        holdout: HoldoutConfig = HoldoutConfig(),
    ) -> SeasonalExamples:
        """Build examples for all series, materializing the matrix so sales are scanned only once."""
        return cls(
            SeasonalWindow(scope),
            materialize(SeasonalWindow(scope).matrix(history_df)),
            holdout,
        )

    @classmethod
    def of_known(
        cls, run: RunContext, holdout: HoldoutConfig = HoldoutConfig()
    ) -> SeasonalExamples:
        """Build examples for the series with a known shop, item and category."""
        season = SeasonalWindow(run.scope)
        return cls(
            season, materialize(run.keep_known(season.matrix(run.history))), holdout
        )

    @property
    def design(self) -> FeatureSpec:
        """The key, feature and label columns of ``split``."""
        return FeatureSpec(SHOP_ITEM_YEAR_KEYS, self.season.features, self.season.label)

    @cached_property
    def split(self) -> DataFrame:
        """All examples, with holdout rows flagged by ``is_test``."""
        return self.holdout.mark(
            self.season.past_years(self.matrix), SHOP_ITEM_YEAR_KEYS
        )

    def features_of(self, requests_df: DataFrame) -> DataFrame:
        """Join year-to-date features to the requests, zero-filling shop-item pairs with no sales."""
        return join_features(requests_df, self.season.current_year(self.matrix))
