"""The run context that gives jobs access to their inputs and publishes their outputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import clean_sales, sales_history
from shelfcast.operators.dimensions import Catalog, Shops
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.outputs import job_folder, publish
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.tables import DataPaths, Tables


class RunContext(Tables):
    """Input tables and scope for a single job run. Tables are loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, data: DataPaths, scope: Scope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, data)
        self.scope = scope

    def with_threshold(self, threshold: float) -> RunContext:
        """Return a copy with a different outlier threshold. Tables it loads are tracked as inputs of this run."""
        context = RunContext(
            self.spark, self._data, replace(self.scope, threshold=threshold)
        )
        context._opened = self._opened
        return context

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned daily sales for all dates."""
        return clean_sales(self["daily_sales"], self.scope.threshold)

    @cached_property
    def history(self) -> DataFrame:
        """Cleaned daily sales within the scope's history window."""
        return sales_history(self["daily_sales"], self.scope)

    @cached_property
    def requests(self) -> DataFrame:
        """The shop-item pairs to forecast."""
        return self["forecast_requests"]

    @cached_property
    def shops(self) -> Shops:
        """The shop dimension."""
        return Shops(self["shops"])

    @cached_property
    def catalog(self) -> Catalog:
        """The item dimension."""
        return Catalog(self["products"], self["item_categories"])

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Drop rows with an unknown shop, item or category."""
        return self.shops.keep_known(self.catalog.keep_known(df))

    def describe(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join all shop and item attributes. The default inner join drops rows with an unknown shop or item."""
        return self.shops.describe(self.catalog.describe(df, how), how)

    def segment(self, df: DataFrame) -> DataFrame:
        """Join the shop location and item attributes, dropping rows with an unknown shop or item."""
        return self.shops.locate(self.catalog.describe(df))

    def publish(
        self,
        output: str | None,
        job_name: str,
        write: Callable[[SharedPath], object] = lambda output_dir: None,
        **settings: object,
    ) -> SharedPath:
        """Return the job's output directory, calling ``write`` to populate it unless an identical run already did."""
        return publish(
            job_folder(self.spark, output, job_name),
            write,
            self,
            scope=self.scope,
            **settings,
        )
