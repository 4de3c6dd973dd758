"""Encode training examples and forecast requests as sparse feature vectors for Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, lit

from shelfcast.functions.keys import SHOP_ITEM_KEYS, SHOP_ITEM_YEAR_KEYS
from shelfcast.operators.joins import balanced_join
from shelfcast.operators.matrices import SeasonalWindow
from shelfcast.operators.vectors import SparseEncoder, vector_entries
from shelfcast.plans.run import RunContext
from shelfcast.scope import DEFAULT_SCOPE, Scope
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

# One-hot features are named prefix + level. Attributes not listed here use their own name as the prefix.
_SHORT_PREFIXES = {"item_category_name": "cat_", "item_id": "item_"}


def sparse_feature_vectors(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    attributes: Sequence[str] = ("loc_name", "item_category_name", "item_id"),
) -> DataFrame:
    """Build a sparse vector per known pair and past year, and per requested pair; return one row per entry.

    Each vector holds the year's monthly units before the target month, followed by a one-hot encoding of
    ``attributes``, which may be any shop or item columns. Levels are fitted on past years only, so requests
    never affect them. Requests have no label. An all-zero vector yields one row with a null position. Writes
    ``vectors``, with one row per pair and year, and ``encoder``, which ``SparseEncoder.load`` can read.
    """
    run = RunContext(spark, data, scope)
    season = SeasonalWindow(scope)
    target_year = scope.target_month.year
    prefixes = {name: _SHORT_PREFIXES.get(name, f"{name}_") for name in attributes}

    def write_outputs(folder: SharedPath) -> None:
        yearly_df = materialize(run.keep_known(season.active_years(run.history)))
        train_df = yearly_df.filter(col("year") < target_year).withColumnRenamed(
            season.label, "label"
        )
        pairs_df = run.requests.select(
            *SHOP_ITEM_KEYS, lit(target_year).alias("year")
        ).distinct()
        ytd_df = yearly_df.filter(col("year") == target_year).drop("year", season.label)
        combined_df = materialize(
            train_df.unionByName(
                pairs_df.join(ytd_df, SHOP_ITEM_KEYS, "left"), allowMissingColumns=True
            )
        )
        enriched_df = run.shops.flag(
            run.catalog.flag(combined_df, describe=True), describe=True
        )
        encoder = SparseEncoder.fit(
            enriched_df.filter(col("year") < target_year), season.features, prefixes
        )
        encoder.save(folder / "encoder")
        write_table(
            encoder.encode(enriched_df).select(
                *SHOP_ITEM_YEAR_KEYS, "label", "features"
            ),
            folder / "vectors",
        )

    folder = run.publish(
        output, "sparse_feature_vectors", write_outputs, attributes=tuple(attributes)
    )
    encoder = SparseEncoder.load(folder / "encoder")
    entries = inline_outer(vector_entries("features"))
    exploded_df = read_table(folder / "vectors").select(
        *SHOP_ITEM_YEAR_KEYS, "label", entries
    )
    with_names_df = balanced_join(
        exploded_df, encoder.feature_names(spark), ["position"], "left"
    )
    n_features = lit(encoder.size).alias("n_features")
    return with_names_df.select(
        *SHOP_ITEM_YEAR_KEYS, "label", n_features, "position", "feature", "value"
    )
