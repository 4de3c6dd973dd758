"""Test blocks, forests, boosting and cross-validation against local brute-force implementations."""

from itertools import pairwise
from operator import add, itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfcast.models import blocks, boosting, splits
from shelfcast.models.blocks import Blocks
from shelfcast.models.boosting import BoostingConfig, fit_boosted_models
from shelfcast.models.forest import ForestConfig
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.trees import BinningConfig, binned
from shelfcast.operators.scaling import Scaler

DESIGN = FeatureSpec(["id"], ["a", "b", "c", "constant"], "y")
IDENTITY_SCALER = Scaler.identity(DESIGN.columns)


@pytest.fixture(scope="module")
def table():
    rng, n = np.random.default_rng(0), 3000
    a = rng.poisson(1, n)
    b = rng.integers(-3, 9, n)
    c = rng.integers(2, size=n)
    y = 10 + 6 * (a > 1) + b * c / 2 + rng.normal(size=n)
    return pd.DataFrame({"id": range(n), "a": a, "b": b, "c": c, "constant": 1, "y": y})


@pytest.fixture(scope="module")
def examples(spark, table):
    with binned(
        spark.createDataFrame(table),
        DESIGN,
        IDENTITY_SCALER,
        BinningConfig(block_rows=(300, 1000)),
    ) as dataset:
        assert dataset.blocks.count == 8
        yield dataset


@pytest.fixture(scope="module")
def gathered(examples):
    """Collect the binned features, labels, fold IDs and validation mask from all blocks."""
    get_extras = itemgetter("fold", "is_validation")
    block_arrays = examples.blocks.reduce(
        lambda b: [(b.features, b.labels, *get_extras(b.extras))], add
    )
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*block_arrays)]


def predict_with_greedy_tree(features, labels, train_mask, depth):
    """Fit a tree on the ``train_mask`` rows by exhaustive split search and predict all rows."""

    def squared_error(mask):
        return labels[mask].var() * mask.sum()

    split_masks = [
        feature > (low + high) / 2
        for feature in features
        for low, high in pairwise(np.unique(feature[train_mask]))
    ]
    if depth == 0 or not split_masks:
        return np.full(len(labels), labels[train_mask].mean())
    right_mask = min(
        split_masks,
        key=lambda mask: squared_error(train_mask & mask)
        + squared_error(train_mask & ~mask),
    )
    return np.where(
        right_mask,
        *(
            predict_with_greedy_tree(features, labels, train_mask & mask, depth - 1)
            for mask in (right_mask, ~right_mask)
        ),
    )


def test_blocks_reduce_in_order_and_are_independent_of_input_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MANY_TASKS", 12)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)

    def collect_blocks(df):
        with Blocks.pack(
            df, ["id"], 24, features=array("id"), labels=col("id")
        ) as cached_blocks:
            return cached_blocks.reduce(
                lambda block: [(block.number, block.labels.tolist())], add
            )

    actual = collect_blocks(spark.range(1000))
    assert [block_id for block_id, _ in actual] == list(range(24))
    assert sorted(label for _, labels in actual for label in labels) == list(
        range(1000)
    )
    assert actual == collect_blocks(spark.range(1000).repartition(3))


def test_bins_resolve_frequent_and_tail_values(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 300, id, id % 3) AS x", "0 AS y")
    spec = FeatureSpec(["id"], ["x"], "y")
    with binned(
        df, spec, Scaler.identity(spec.columns), BinningConfig(max_bins=64)
    ) as dataset:
        (upper_bounds,) = dataset.bins.highs
    assert len(upper_bounds) <= 64 and dataset.bins.coarse == [0]
    assert upper_bounds[:3].tolist() == [0, 1, 2] and (upper_bounds > 100).sum() > 20


@pytest.mark.parametrize("learner", [BoostingConfig(1, 2, rate=1), ForestConfig(5, 2)])
def test_learns_single_item_signal_in_high_cardinality_feature(spark, learner):
    df = spark.range(60_000).selectExpr(
        "id", "id % 5000 AS item", "if(id % 5000 = 3217, 50, 0) AS y"
    )
    spec = FeatureSpec(["id"], ["item"], "y")
    with binned(df, spec, Scaler.standard(df, spec.columns)) as dataset:
        model = dataset.regressor(learner.fit(dataset).ensemble())
    assert df.agg(F.max(F.abs(model.prediction() - df.y))).first()[0] < 1e-6


def test_boosting_on_rare_predictive_features_is_independent_of_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 3)
    rare_feature_exprs = [f"int(id % 8000 = {i}) AS x{i}" for i in range(10)]
    df = spark.range(64_000).selectExpr(
        "id",
        *rare_feature_exprs,
        "if(id % 8000 < 10, 300 + id % 8000, 0) + sin(id) / 10 AS y",
    )
    spec = FeatureSpec(["id"], df.columns[1:-1], "y")
    fits = {}
    for block_size in (64_000, 1000):
        with binned(
            df,
            spec,
            Scaler.identity(spec.columns),
            BinningConfig(block_rows=(block_size, block_size)),
        ) as dataset:
            fits[dataset.blocks.count] = BoostingConfig(6, 3, rate=1).fit(dataset)
    assert fits[1].trees == fits[64].trees and np.array_equal(
        fits[1].values, fits[64].values
    )
    assert fits[64].ensemble().split_counts().all() and fits[64].training_mse[-1] < 0.01


def test_leaf_values_and_losses_are_computed_over_all_blocks(examples, gathered):
    binned_features, labels, _, is_validation = gathered
    fit = BoostingConfig(70, 3, rate=0.1, patience=100).fit(examples)
    assert (fit.n_training, fit.n_validation, len(fit.trees)) == (
        (~is_validation).sum(),
        is_validation.sum(),
        70,
    )
    residuals = labels - labels[~is_validation].mean()
    for tree, training_mse, validation_mse in zip(
        fit.trees, fit.training_mse, fit.validation_mse
    ):
        leaves = examples.bins.leaves(binned_features, tree)
        for leaf in np.unique(leaves[~is_validation]):
            residuals[leaves == leaf] -= (
                0.1 * residuals[(leaves == leaf) & ~is_validation].mean()
            )
        assert training_mse == pytest.approx(np.mean(residuals[~is_validation] ** 2))
        assert validation_mse == pytest.approx(np.mean(residuals[is_validation] ** 2))
    assert np.allclose(
        fit.ensemble().predict_binned(binned_features), labels - residuals
    )


def test_jointly_fitted_boosted_models_match_greedy_reference(examples, gathered):
    binned_features, labels, folds, _ = gathered
    config_fold_pairs = [
        (BoostingConfig(100, 2, 0.1), 1),
        (BoostingConfig(5, 3, 0.5), 0),
    ]
    for (config, fold), fit in zip(
        config_fold_pairs, fit_boosted_models(examples, config_fold_pairs)
    ):
        expected = np.full(len(labels), labels[folds != fold].mean())
        for _ in range(config.n_trees):
            expected += config.rate * predict_with_greedy_tree(
                binned_features, labels - expected, folds != fold, config.max_depth
            )
        assert np.allclose(fit.ensemble().predict_binned(binned_features), expected)


def test_training_logs_each_loss_and_cleans_up_residual_checkpoints(
    spark, examples, caplog, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with caplog.at_level("INFO", "shelfcast"):
        fit = BoostingConfig(5, 1, 0.5).fit(examples)
    assert [record.args[1:] for record in caplog.records] == list(
        enumerate(fit.training_mse, start=1)
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_refresh_saves_only_residuals_and_is_idempotent(examples, table, monkeypatch):
    baseline = BoostingConfig(5, 2, 0.5).fit(examples)
    save_extras = Blocks.save_extras
    sizes = []

    def save_twice(self, compute, folder_uri):
        save_extras(self, compute, folder_uri)
        filesystem, folder = FileSystem.from_uri(folder_uri)
        sizes.append(
            sum(file.size for file in filesystem.get_file_info(FileSelector(folder)))
        )
        save_extras(self, compute, folder_uri)

    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    monkeypatch.setattr(Blocks, "save_extras", save_twice)
    refreshed = BoostingConfig(5, 2, 0.5).fit(examples)
    assert (
        refreshed.trees == baseline.trees
        and refreshed.training_mse == baseline.training_mse
    )
    assert [size // len(table) for size in sizes] == [np.dtype(float).itemsize] * 2


def test_category_indices_act_as_one_hot_columns(spark):
    df = spark.range(400).selectExpr(
        "id", "0 AS x", "id % 4 AS level", "if(id % 4 = 2, 9, 1) AS y"
    )
    spec = FeatureSpec(["id"], ["x"], "y", indicators={"level": 3})
    with binned(df, spec, Scaler.standard(df, spec.columns)) as dataset:
        stump = dataset.regressor(BoostingConfig(1, 1, rate=1).fit(dataset).ensemble())
    assert df.agg(F.max(F.abs(stump.prediction() - df.y))).first()[0] < 1e-9


def test_boosting_stops_early_at_first_validation_plateau(examples):
    losses = BoostingConfig(400, 2, 0.3, patience=10).fit(examples).validation_mse
    plateau_iterations = [
        i
        for i in range(10, len(losses))
        if losses[i] + 0.0001 >= max(losses[i - 10 : i])
    ]
    assert plateau_iterations == [len(losses) - 1] and len(losses) < 400


def test_forest_without_bootstrap_matches_greedy_tree(examples, gathered, monkeypatch):
    monkeypatch.setattr(splits.Bins, "trees_per_pass", lambda *_: 1)
    binned_features, labels, folds, _ = gathered
    forest = ForestConfig(n_trees=2, max_depth=3, bootstrap=False).fit(
        examples, held_out_fold=2
    )
    for depth in (1, 2, 3):
        expected = predict_with_greedy_tree(binned_features, labels, folds != 2, depth)
        assert np.allclose(
            forest.ensemble(max_depth=depth).predict_binned(binned_features),
            expected,
            atol=1e-3,
        )


def test_bootstrap_root_means_match_sample_mean_and_standard_error(examples, table):
    root_means = ForestConfig(400, 1).fit(examples).means[:, 0]
    assert root_means.mean() == pytest.approx(table.y.mean(), abs=0.02)
    assert root_means.std() == pytest.approx(table.y.sem(), rel=0.15)


def test_spark_predictions_match_numpy_predictions(spark, examples, table):
    ensemble = ForestConfig(20, 2).fit(examples).ensemble()
    scored_df = spark.createDataFrame(table).select(
        "id", examples.regressor(ensemble).prediction()
    )
    actual = [prediction for _, prediction in sorted(scored_df.collect())]
    assert actual == ensemble.predict(table[DESIGN.features].to_numpy().T).tolist()
