"""Stored tree models: node validation against the training data, and scoring from the saved files alone."""

import shutil
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import Month, Scope
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.tree_table import Node, TreeTable
from shelfcast.models.trees import binned
from shelfcast.operators.scaling import Scaler
from shelfcast.plans.features import request_features
from shelfcast.plans.run import RunContext
from shelfcast.plans.series import stack_years
from shelfcast.plans.stored_trees import (
    StoredModel,
    boosted_model_export,
    forecast_explanations,
    tree_batch_score,
)
from shelfcast.scope import BOOSTING_SCOPE
from shelfcast.sources.paths import SharedPath
from tests.inputs import stationary_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_physical_plan,
    crash_before_writing,
    collect_sorted,
    write_inputs,
)

EXPORTS = ("boosted_model_export", "shop_forest_export")


@pytest.fixture(scope="module")
def stored(spark, steady, tmp_path_factory):
    """Return the directory containing both exported models and a DataFrame of their predictions."""
    output = tmp_path_factory.mktemp("models")
    return output, tree_batch_score(spark, steady, str(output))


def test_stored_nodes_match_training_stats_and_maximize_split_gain(
    spark, steady, stored
):
    train_pdf = stack_years(spark, steady, scope=BOOSTING_SCOPE).toPandas()
    features, residuals = (
        train_pdf.filter(regex="p0.|p10"),
        train_pdf.p11.to_numpy().copy(),
    )
    candidate_splits = np.array(
        [column > value for _, column in features.items() for value in set(column)],
        float,
    )

    def compute_gains(split_masks, mask):
        n = split_masks @ mask
        s = split_masks @ (mask * (residuals - residuals[mask].mean()))
        return s**2 * mask.sum() / np.maximum(n * (mask.sum() - n), 1)

    nodes = (
        boosted_model_export(spark, steady, str(stored[0]))
        .toPandas()
        .sort_values("node_no")
    )
    assert set(nodes.tree_no) == set(range(401))
    for tree_no, tree in nodes.groupby("tree_no"):
        node_masks = {1: np.ones(len(train_pdf), bool)}
        predictions = np.zeros(len(train_pdf))
        for node in tree.itertuples():
            mask = node_masks.pop(node.node_no)
            assert node.n_examples == mask.sum() > 0
            learning_rate = 0.075 if tree_no else 1
            assert node.node_value == pytest.approx(
                learning_rate * residuals[mask].mean(), abs=1e-7
            )
            best_gain = (
                compute_gains(candidate_splits, mask).max()
                if tree_no and node.node_no < 4
                else 0
            )
            if np.isnan(node.threshold):
                predictions[mask], gain = node.node_value, 0
            else:
                right_mask = (features[node.feature] > node.threshold).to_numpy()
                node_masks |= {
                    2 * node.node_no: mask & ~right_mask,
                    2 * node.node_no + 1: mask & right_mask,
                }
                gain = compute_gains(right_mask.astype(float), mask)
            assert gain == pytest.approx(best_gain, abs=1e-6)
        assert not node_masks
        residuals -= predictions


def test_feature_effects_match_tree_traversal_and_sum_to_forecast(
    spark, steady, stored
):
    output, scored_df = stored
    effects_df = forecast_explanations(spark, steady, str(output))
    totals_df = effects_df.groupBy("model", "id").agg(
        (F.max("baseline") + F.sum("effect")).alias("predicted")
    )
    assert_same_rows(totals_df, scored_df.select(totals_df.columns).dropna())

    model = StoredModel.load(SharedPath(spark, str(output / EXPORTS[0])))
    nodes = {node[:2]: node for node in model.trees.nodes}
    expected = Counter()
    for request in request_features(spark, steady, scope=BOOSTING_SCOPE).collect():
        for node in (nodes[tree_no, 1] for tree_no in range(401)):
            while node.feature:
                child = nodes[
                    node.tree_no,
                    2 * node.node_no + (request[node.feature] > node.threshold),
                ]
                expected[request.id, node.feature] += child.node_value - node.node_value
                node = child
    actual = {
        (row.id, row.feature): row.effect
        for row in effects_df.collect()
        if row.model == model.kind
    }
    assert (
        actual == pytest.approx(dict.fromkeys(actual, 0) | expected, abs=1e-9)
        and len(expected) > 100
    )
    assert "Python" not in get_physical_plan(model.effects(RunContext(spark, steady)))


def test_separate_process_scores_new_requests_from_stored_models(
    spark, stored, tmp_path
):
    (output, scored_df), tables = stored, stationary_tables()
    # These synthetic shops would change the vocabulary and categorical levels if either were refitted.
    tables["shops"] += [
        (900 + i, f"Aville{i % 2} kiosk outlet depot stall") for i in range(20)
    ]
    tables["forecast_requests"] = [*tables["forecast_requests"][::7], (-1, 900, 100)]
    data = write_inputs(tmp_path / "in", **tables | {"products": []})
    model_dirs = [str(output / name) for name in EXPORTS]
    cli_args = [
        "tree_batch_score",
        "--data",
        data,
        "--output",
        str(tmp_path),
        "--master",
        "local[2]",
    ]
    command = [sys.executable, "-m", "shelfcast", *cli_args, "--models", *model_dirs]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1])
    actual_df = spark.read.parquet(f"{tmp_path}/tree_batch_score/*/forecast")
    assert_same_rows(
        actual_df.where("id >= 0"),
        scored_df.join(actual_df, "id", "left_semi").select(scored_df.columns),
    )
    assert actual_df.where("id < 0").dropna().count() == 2 and not list(
        tmp_path.glob("*_export")
    )


@pytest.mark.parametrize("export", EXPORTS)
def test_scoring_uses_no_python_udfs(spark, steady, stored, export):
    forecast_df = StoredModel.load(SharedPath(spark, str(stored[0] / export))).forecast(
        RunContext(spark, steady)
    )
    assert "Python" not in get_physical_plan(
        forecast_df
    ) and "Arrow" not in get_physical_plan(forecast_df)


def test_crash_during_export_preserves_previous_version(
    spark, steady, stored, tmp_path
):
    shutil.copytree(stored[0] / EXPORTS[0], tmp_path / EXPORTS[0])
    model_dir = SharedPath(spark, str(tmp_path / EXPORTS[0]))
    small_config = BoostingConfig(3, 1, 0.5)
    previous = StoredModel.load(model_dir)
    with crash_before_writing("model.json"), pytest.raises(SimulatedCrash):
        boosted_model_export(spark, steady, str(tmp_path), boosting=small_config)
    assert StoredModel.load(model_dir) == previous
    assert (
        boosted_model_export(
            spark, steady, str(tmp_path), boosting=small_config
        ).count()
        == 10
    )
    assert [
        len(StoredModel.load(path).trees.nodes)
        for path in (model_dir, model_dir / "000002")
    ] == [10, 10]
    assert StoredModel.load(model_dir / "000001") == previous
    with pytest.raises(ValueError, match="june"):
        previous.forecast(RunContext(spark, steady, Scope(target_month=Month(2015, 6))))


@pytest.mark.parametrize("learner", [BoostingConfig(30, 4, 0.3), ForestConfig(30, 4)])
def test_sql_expression_matches_numpy_scorer_with_categoricals_and_special_column_names(
    spark, learner
):
    df = spark.range(2000).selectExpr(
        "id",
        "sin(id) * 1e-9 AS `a.b``c`",
        "int(id % 5) AS level",
        "1000 + (id % 5 = 3)::INT + sin(id) AS y",
    )
    feature_spec = FeatureSpec(["id"], ["id", "a.b`c"], "y", {"level": 4})
    with binned(
        df.where("id % 3 > 0"), feature_spec, Scaler.standard(df, ["y"])
    ) as examples:
        fitted = examples.regressor(learner.fit(examples).ensemble())
    trees = TreeTable.from_table(TreeTable.of(fitted).to_table(spark))
    assert {node.level for node in trees.nodes} >= {None, 3}
    assert (
        df.agg(F.max(F.abs(trees.prediction() - fitted.prediction()))).first()[0] < 1e-9
    )


def test_tree_table_with_missing_node_is_rejected(spark):
    with pytest.raises(ValueError, match="whole trees"):
        TreeTable.from_table(
            TreeTable([Node(1, 1, 2, 0.0, "x", 0.5), Node(1, 2, 1, 0.0)]).to_table(
                spark
            )
        )


def test_empty_training_set_gives_no_nodes_and_zero_forecasts(
    spark, no_sales, tmp_path
):
    assert collect_sorted(
        tree_batch_score(spark, no_sales, str(tmp_path)), "predicted"
    ) == [(0,), (0,)]
    assert boosted_model_export(spark, no_sales, str(tmp_path)).isEmpty()
    effects_df = forecast_explanations(spark, no_sales, str(tmp_path))
    assert (
        collect_sorted(effects_df, "baseline", "feature", "effect")
        == [(0, None, None)] * 2
    )
