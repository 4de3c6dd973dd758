"""Train tree models, persist them as node tables, and use them to batch score forecast requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from shelfcast.functions.dates import month_of
from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import clip_forecast
from shelfcast.functions.text import location_name
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.regressor import FeatureSpec, Regressor, fit_concurrently
from shelfcast.models.tree_table import TreeTable
from shelfcast.models.trees import BinningConfig, binned
from shelfcast.operators.cleaning import year_to_date_sales
from shelfcast.operators.encoding import OneHotEncoding
from shelfcast.operators.matrices import SeasonalWindow
from shelfcast.operators.requests import join_features
from shelfcast.operators.scaling import Scaler
from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.operators.terms import Vocabulary
from shelfcast.plans.baselines import BASELINE_FOREST, ShopBaseline
from shelfcast.plans.boosted import SEASONAL_BOOSTING, fit_boosted
from shelfcast.plans.examples import SeasonalExamples
from shelfcast.plans.run import RunContext
from shelfcast.scope import BOOSTING_SCOPE, DEFAULT_SCOPE, Scope
from shelfcast.sources.outputs import (
    job_folder,
    latest_version,
    publish_version,
    read_forecast,
    write_forecast,
)
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths

SEASONAL_BOOSTED = "seasonal_boosted"
SHOP_FOREST = "shop_forest"


@dataclass(frozen=True)
class StoredModel:
    """A tree ensemble of a given ``kind``, with the fitted preprocessing state needed to build its features."""

    kind: str
    inputs: dict[str, Any]
    trees: TreeTable

    @classmethod
    def of(cls, kind: str, regressor: Regressor, **inputs: Any) -> StoredModel:
        """Create a model from a fitted regressor. Its scaling is folded into the node values."""
        features = [*regressor.design.features, *regressor.design.indicators]
        return cls(kind, {"features": features, **inputs}, TreeTable.of(regressor))

    @classmethod
    def load(cls, model_dir: SharedPath) -> StoredModel:
        """Load a specific model version, or the latest one if ``model_dir`` is a directory of versions."""
        version_dir = latest_version(model_dir)
        trees = TreeTable.from_table(read_table(version_dir / "nodes"))
        return cls(**(version_dir / "model.json").read_json(), trees=trees)

    def save(self, model_dir: SharedPath) -> None:
        """Write ``nodes`` and ``model.json``."""
        write_table(self.trees.to_table(model_dir.spark), model_dir / "nodes")
        (model_dir / "model.json").write_json(
            {"kind": self.kind, "inputs": self.inputs}
        )

    def forecast(self, run: RunContext) -> DataFrame:
        """Return ``predicted`` and ``item_cnt_month`` for every request, without refitting or Python UDFs."""
        predicted = when(col("is_described"), self.trees.prediction())
        scored = self._features(run).withColumn("predicted", predicted)
        units = (
            clip_forecast(scored.predicted)
            if self.kind == SEASONAL_BOOSTED
            else scored.predicted
        )
        return scored.select(
            "model", "id", *SHOP_ITEM_KEYS, "predicted", units.alias("item_cnt_month")
        )

    def effects(self, run: RunContext) -> DataFrame:
        """Return feature contributions, with one row per request and ``feature`` that the trees split on.

        The ``baseline`` and all ``effect`` values sum to ``predicted``. Requests that the model cannot score
        are omitted. A model without splits returns one row per scorable request, with a null feature.
        """
        split_features = sorted({node.feature for node in self.trees.nodes} - {None})
        effects = array(
            *(self.trees.effect_of(name).prediction() for name in split_features)
        ).cast("array<double>")
        scorable = (
            self._features(run).filter("is_described").withColumn("effects", effects)
        )
        exploded = scorable.select(
            "model",
            "id",
            *SHOP_ITEM_KEYS,
            posexplode_outer("effects").alias("no", "effect"),
        )
        feature = get(lit(split_features).cast("array<string>"), "no").alias("feature")
        baseline = lit(self.trees.baseline).alias("baseline")
        return exploded.select(
            "model", "id", *SHOP_ITEM_KEYS, baseline, feature, "effect"
        )

    def _features(self, run: RunContext) -> DataFrame:
        features_df = {
            SEASONAL_BOOSTED: self._from_year_so_far,
            SHOP_FOREST: self._from_shop,
        }[self.kind](run)
        return features_df.withColumn("model", lit(self.kind))

    def _from_year_so_far(self, run: RunContext) -> DataFrame:
        season = SeasonalWindow(replace(run.scope, threshold=self.inputs["threshold"]))
        sales = year_to_date_sales(run["daily_sales"], season.scope)
        if season.features != self.inputs["features"]:
            raise ValueError(
                f"the model was not trained to forecast {run.scope.target_month.name}"
            )
        features_df = join_features(
            run.requests, season.current_year(season.matrix(sales))
        )
        return features_df.withColumn("is_described", lit(True))

    def _from_shop(self, run: RunContext) -> DataFrame:
        with_term_counts = Vocabulary(self.inputs["terms"]).add_counts(
            run["shops"], "shop_name"
        )
        with_location = with_term_counts.withColumn(
            "loc_name", location_name(col("shop_name"))
        )
        shops = with_location.withColumn(
            "loc_level", OneHotEncoding(**self.inputs["locations"]).level_number()
        )
        requests = run.requests.withColumn("month", lit(run.scope.target_month.month))
        features_df = requests.join(broadcast_if_small(shops), "shop_id", "left")
        return features_df.withColumn("is_described", isnotnull("loc_level"))


def boosted_model_export(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = BOOSTING_SCOPE,
    boosting: BoostingConfig = SEASONAL_BOOSTING,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Fit the seasonal boosted model on all examples, save it, and return the saved node table.

    Tree 0 holds the mean label. Every other node holds the mean residual of its examples after shrinkage,
    in units sold. Each run with new inputs or settings adds a version; earlier versions remain readable.
    """
    nodes = read_table(
        store_seasonal_boosting(
            RunContext(spark, data, scope), output, boosting, binning
        )
        / "nodes"
    )
    return nodes.select(
        "tree_no", "node_no", "feature", "threshold", "n_examples", "node_value"
    )


def shop_forest_export(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    forest: ForestConfig = BASELINE_FOREST,
    binning: BinningConfig = BinningConfig(),
) -> DataFrame:
    """Fit the shop baseline forest, save it with its vocabulary and location encoding, and return its nodes.

    Each run with new inputs or settings adds a version; earlier versions remain readable.
    """
    return read_table(
        store_shop_forest(RunContext(spark, data, scope), output, forest, binning)
        / "nodes"
    )


def tree_batch_score(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    models: Sequence[str] = (),
) -> DataFrame:
    """Score every request with saved tree models, each using the outlier threshold it was trained with.

    ``models`` lists export job output directories or specific versions within them. If empty, both model
    types are trained and saved first. The seasonal model's forecast is clipped to 0..20. The shop forest's
    is unclipped, and is null for unknown shops. Writes ``forecast`` and ``forecast.csv`` per model.
    """
    run = RunContext(spark, data, scope)
    versions = _resolve_model_versions(spark, data, output, scope, models)

    def write(output_dir: SharedPath) -> None:
        for index, model in enumerate(map(StoredModel.load, versions), start=1):
            write_forecast(model.forecast(run), output_dir / f"{index}_{model.kind}")

    output_dir = run.publish(
        output,
        "tree_batch_score",
        write,
        models=[version.fingerprint() for version in versions],
    )
    return reduce(DataFrame.unionByName, map(read_forecast, output_dir.children()))


def forecast_explanations(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    models: Sequence[str] = (),
) -> DataFrame:
    """Explain the forecasts of saved tree models as feature contributions per request, in units sold.

    A prediction starts at the model's ``baseline``, approximately its mean training label, and each split on
    the decision path adjusts it. A feature's ``effect`` is the sum of its adjustments across all trees.
    The baseline and effects sum to ``predicted`` from ``tree_batch_score``, which takes the same ``models``
    argument. The shop forest returns no rows for unknown shops. Writes the ``effects`` table.
    """
    run = RunContext(spark, data, scope)
    versions = _resolve_model_versions(spark, data, output, scope, models)

    def write(output_dir: SharedPath) -> None:
        effects = (StoredModel.load(version).effects(run) for version in versions)
        write_table(reduce(DataFrame.union, effects), output_dir / "effects")

    fingerprints = [version.fingerprint() for version in versions]
    return read_table(
        run.publish(output, "forecast_explanations", write, models=fingerprints)
        / "effects"
    )


def demand_segments(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    max_depth: int = 3,
    binning: BinningConfig = BinningConfig(max_bins=256),
) -> DataFrame:
    """Segment monthly demand by price, item, shop and calendar month using a single exact regression tree.

    Each example is a shop-item month with a non-null price. Node ``k`` routes examples whose ``feature``
    is at most ``threshold`` to node ``2k`` and the rest to ``2k + 1``. Mean prices have high cardinality,
    and every distinct value is a candidate threshold.
    """
    units = F.sum("item_cnt_day").alias("item_cnt_month")
    price = F.round(avg("item_price"), 6)
    sales = RunContext(spark, data, scope).history
    monthly = (
        sales.groupBy(*SHOP_ITEM_KEYS, "period")
        .agg(units, price.alias("avg_price"))
        .dropna()
    )
    monthly = materialize(monthly.withColumn("month", month_of(col("period"))))
    feature_spec = FeatureSpec(
        [*SHOP_ITEM_KEYS, "period"],
        ["avg_price", "item_id", "month", "shop_id"],
        "item_cnt_month",
    )
    with binned(
        monthly, feature_spec, Scaler.identity(feature_spec.columns), binning
    ) as examples:
        tree = examples.regressor(
            ForestConfig(1, max_depth, bootstrap=False).fit(examples).ensemble()
        )
    nodes = TreeTable.of(tree).to_table(spark).filter("tree_no = 1")
    return nodes.selectExpr(
        "node_no", "feature", "threshold", "n_examples", "node_value AS mean_units"
    )


def store_seasonal_boosting(
    run: RunContext,
    output: str | None,
    boosting: BoostingConfig = SEASONAL_BOOSTING,
    binning: BinningConfig = BinningConfig(),
) -> SharedPath:
    """Return the path of this run's seasonal boosted model version, fitting and saving it if missing."""

    def write(version_dir: SharedPath) -> None:
        examples = SeasonalExamples.of(run.history, run.scope)
        regressor = fit_boosted(examples.split, examples.design, boosting, binning)
        StoredModel.of(SEASONAL_BOOSTED, regressor, threshold=run.scope.threshold).save(
            version_dir
        )

    model_dir = job_folder(run.spark, output, "boosted_model_export")
    return publish_version(model_dir, write, run, scope=run.scope, boosting=boosting)


def store_shop_forest(
    run: RunContext,
    output: str | None,
    forest: ForestConfig = BASELINE_FOREST,
    binning: BinningConfig = BinningConfig(),
) -> SharedPath:
    """Return the path of this run's shop baseline forest version, fitting and saving it if missing."""

    def write(version_dir: SharedPath) -> None:
        baseline = ShopBaseline(run, binning)
        with baseline.examples() as examples:
            regressor = examples.regressor(forest.fit(examples).ensemble())
        inputs = {
            "terms": run.shops.vocabulary.totals,
            "locations": baseline.attributes.locations.to_json(),
        }
        StoredModel.of(SHOP_FOREST, regressor, **inputs).save(version_dir)

    model_dir = job_folder(run.spark, output, "shop_forest_export")
    return publish_version(model_dir, write, run, scope=run.scope, forest=forest)


def _resolve_model_versions(
    spark: SparkSession,
    data: DataPaths,
    output: str | None,
    scope: Scope,
    models: Sequence[str],
) -> list[SharedPath]:
    """Resolve ``models`` to saved version paths. If it is empty, train and save both model types."""
    seasonal_scope = replace(scope, threshold=BOOSTING_SCOPE.threshold)
    export_tasks = [
        partial(
            store_seasonal_boosting, RunContext(spark, data, seasonal_scope), output
        ),
        partial(store_shop_forest, RunContext(spark, data, scope), output),
    ]
    return [
        latest_version(SharedPath(spark, path)) for path in models
    ] or fit_concurrently(spark, export_tasks)
