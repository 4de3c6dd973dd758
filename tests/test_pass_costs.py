"""Compute and data transfer costs of a tree model's pass over the training examples."""

import pickle
from operator import add

import numpy as np
import pytest
from pyspark import RDD, TaskContext

from shelfcast.models import boosting
from shelfcast.models.blocks import Blocks
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.growth import RefinementQuery, FrontierQuery, GrowingTree
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.splits import Split, leaf_sums, leaves_of
from shelfcast.models.trees import BinningConfig, binned
from shelfcast.operators.scaling import Scaler

DESIGN = FeatureSpec(["id"], ["id", "shop", *(f"trait_{i}" for i in range(10))], "y")


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with ten features derived from the shop and a label that is a step function of id and shop."""
    trait_exprs = [f"id % 20 * {i + 1} % 7 AS trait_{i}" for i in range(10)]
    label_expr = "8 * int(id > 41234) + int(id % 20 > 16) AS y"
    return spark.range(64_000).selectExpr(
        "id", "id % 20 AS shop", *trait_exprs, label_expr
    )


@pytest.fixture(scope="module")
def examples(rows):
    with binned(
        rows, DESIGN, Scaler.identity(["y"]), BinningConfig(block_rows=(1000, 1000))
    ) as dataset:
        assert dataset.blocks.count == 64
        yield dataset


@pytest.fixture(scope="module")
def block(examples):
    return examples.blocks.reduce(lambda x: x, lambda first, _: first)


class UnweightedTargets:
    def used(self, block):
        return np.ones(len(block.labels), bool)

    def targets(self, block, rows, codes):
        return None, block.labels[rows]


def test_pass_sends_one_small_histogram_per_core_and_finds_exact_splits(
    spark, examples
):
    partition_ids = examples.blocks.reduce(
        lambda _: [TaskContext.get().partitionId()], add
    )
    assert len(partition_ids) == 64 and len(set(partition_ids)) <= max(
        spark.sparkContext.defaultParallelism, 2
    )
    assert (
        examples.bins.coarse == [0]
        and len(pickle.dumps(examples.bins.highs[0])) < 10_000
    )
    (tree,) = ForestConfig(1, 2, bootstrap=False).fit(examples).trees
    assert [split[:2] for split in tree] == [(0, 41234.5), (1, 16.5), (1, 16.5)]


def test_correlated_features_share_one_histogram_scan(examples, block, monkeypatch):
    bincount, input_sizes = np.bincount, []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args: input_sizes.append(len(x)) or bincount(x, *args),
    )
    FrontierQuery.of(examples.bins).answer(block, UnweightedTargets())
    assert sum(input_sizes) < len(DESIGN.features) * len(block.labels)


@pytest.mark.parametrize("last_id", [-1, 900, 50_000])
def test_bundled_histograms_match_per_feature_histograms(examples, block, last_id):
    bins = examples.bins
    tree = [Split(0, last_id), Split(1, 9.5), Split(0, 2 * last_id)]
    histograms = FrontierQuery.of(bins, tree, [np.array([[1, 0], [2, 0]])] * 2).answer(
        block, UnweightedTargets()
    )
    for leaf, histogram in zip((0, 2), histograms, strict=True):
        in_leaf = bins.leaves(block.features, tree) == leaf
        for feature, actual in enumerate(np.split(histogram, bins.firsts[1:], axis=1)):
            for power in range(2 + (feature in bins.coarse)):
                expected = np.bincount(
                    block.features[feature],
                    in_leaf * block.labels**power,
                    actual.shape[1],
                )
                assert np.array_equal(actual[power], expected)


def test_refinement_query_returns_only_non_empty_sub_bins(examples, block):
    tree = GrowingTree(examples.bins, 1)
    tree.take(tree.question.answer(block, UnweightedTargets()))
    assert isinstance(tree.question, RefinementQuery)
    (sub_bins,) = tree.question.answer(block, UnweightedTargets())
    assert sub_bins.sums[0].all() and len(pickle.dumps(sub_bins)) < 5000
    merged = sub_bins + sub_bins
    assert np.array_equal(merged.sums, 2 * sub_bins.sums) and np.array_equal(
        merged.lows, sub_bins.lows
    )


@pytest.mark.parametrize("depths", [[], [2] * 9, [1, 4, 4, 3, 9, 1, 8, 2]])
def test_batched_leaf_sums_match_per_tree_lookups(depths):
    rng = np.random.default_rng(0)
    features = rng.random((3, 500))
    expected = np.zeros(500)
    trees = []
    for depth in depths:
        tree = [Split(int(rng.integers(3)), rng.random()) for _ in range(2**depth - 1)]
        trees.append((tree, leaf_values := rng.integers(1000, size=2**depth) / 8))
        expected += leaf_values[leaves_of(features, tree)]
    assert np.array_equal(leaf_sums(features, trees), expected)


def test_boosting_computes_root_weights_only_once(examples, monkeypatch):
    original_reduce, root_weights = Blocks.reduce, []

    def spy_reduce(self, measure, combine):
        result = original_reduce(self, measure, combine)
        if getattr(measure, "func", None) is boosting._compute_root_stats:
            root_weights.append(result[1][0][0, : examples.bins.sizes[0]].sum())
        return result

    monkeypatch.setattr(Blocks, "reduce", spy_reduce)
    fit = BoostingConfig(2, 1, 0.5).fit(examples)
    assert root_weights == [64_000, 0, 0]
    assert [sizes.tolist() for sizes in fit.sizes] == [[64_000, 41_235, 22_765]] * 2


def test_scoring_traverses_identical_trees_once_over_contiguous_features(
    rows, examples, monkeypatch
):
    model = ForestConfig(3, 2, bootstrap=False).fit(examples).ensemble()
    pdf = rows.toPandas()
    traversals = []

    def spy_leaves_of(features, tree):
        traversals.append(all(row.flags.c_contiguous for row in features))
        return leaves_of(features, tree)

    # A class deserialized from a task result has its own copies of the functions it calls.
    monkeypatch.setitem(
        model.predict.__globals__["leaf_sums"].__globals__, "leaves_of", spy_leaves_of
    )
    predicted = model.predict(np.ascontiguousarray(pdf[DESIGN.features], float).T)
    assert np.allclose(predicted, pdf.y) and traversals == [True]


def test_tasks_with_many_blocks_persist_residuals_earlier(examples, monkeypatch):
    expected = BoostingConfig(3, 1, 0.5).fit(examples)
    save_extras = Blocks.save_extras
    saves = []
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 4)
    monkeypatch.setattr(examples.blocks, "per_task", 8)
    monkeypatch.setattr(
        Blocks, "save_extras", lambda *args: saves.append(save_extras(*args))
    )
    fit = BoostingConfig(3, 1, 0.5).fit(examples)
    assert (
        len(saves) == 1
        and fit.trees == expected.trees
        and np.array_equal(fit.values, expected.values)
    )


def test_reduce_over_many_blocks_collects_at_most_two_results(examples, monkeypatch):
    collect, sizes = RDD.collect, []
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: sizes.append(len(results := collect(rdd))) or results,
    )
    assert examples.blocks.reduce(
        lambda block: len(block.labels), add
    ) == 64_000 and sizes in ([1], [2])
