"""Tests that tree splits are optimal regardless of feature cardinality and binning."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models import splits
from shelfcast.models.blocks import Block
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.growth import RefinementQuery, GrowingTree
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.splits import NO_SPLIT, Bins, Split, gain_upper_bounds
from shelfcast.models.trees import BinningConfig, binned
from shelfcast.operators.scaling import Scaler


@dataclass
class WeightedTargets:
    weights: np.ndarray

    def used(self, block):
        return self.weights > 0

    def targets(self, block, rows, codes):
        return self.weights[rows], block.labels[rows]


def fit_exact_reference_tree(features, labels, weights, depth):
    """Fit a tree by exact greedy search, trying every midpoint between sorted feature values at each node."""
    tree, nodes = [], [np.flatnonzero(weights)]
    for node_index in range(2**depth - 1):
        rows = nodes[node_index]
        candidates = [(0, Split(-1, 0))]
        for feature, values in enumerate(features):
            order = rows[np.argsort(values[rows])]
            x = values[order]
            n = np.cumsum(weights[order])
            s = np.cumsum((weights * labels)[order])
            for i in np.flatnonzero(np.diff(x)):
                gain = (s[i] * n[-1] - s[-1] * n[i]) ** 2 / (
                    n[i] * (n[-1] - n[i]) * n[-1]
                )
                candidates.append((-gain, Split(feature, (x[i] + x[i + 1]) / 2)))
        loss, best = min(candidates)
        tree.append(best if loss else NO_SPLIT)
        goes_right = features[tree[-1].feature][rows] > tree[-1].value
        nodes += [rows[~goes_right], rows[goes_right]]
    return tree


def fit_binned_tree(features, labels, weights, depth, n_bins):
    """Fit a tree on coarse bins and return its splits and the queries it issued."""
    upper_edges = [
        np.unique(np.quantile(values, np.linspace(0, 1, n_bins), method="lower"))
        for values in features
    ]
    bins = Bins(upper_edges, coarse=range(len(features)))
    block = Block(0, bins.encode(features), labels, {})
    tree = GrowingTree(bins, depth)
    queries = []
    while tree.question:
        queries.append(tree.question)
        tree.take(tree.question.answer(block, WeightedTargets(weights)))
    return tree.splits, queries


@pytest.mark.parametrize("seed", range(24))
def test_coarse_binned_tree_matches_exact_search(seed, monkeypatch):
    monkeypatch.setattr(splits, "_PARTS_PER_NODE", [16, 64, 4096][seed % 3])
    rng, n = np.random.default_rng(seed), 1500
    features = np.array(
        [rng.normal(size=n), rng.integers(-200, 200, n), np.exp(rng.normal(0, 30, n))]
    )
    labels = [
        rng.integers(100, size=n),
        1000 * (np.arange(n) == 7),
        features[1] % 2,
        np.round(8 * rng.standard_cauchy(n)) + 20 * (features[0] > 0.3),
    ][seed // 6].astype(float)
    weights = rng.poisson(1, n).astype(float)
    tree, _ = fit_binned_tree(features, labels, weights, 3, n_bins=[2, 30][seed % 2])
    assert tree == fit_exact_reference_tree(features, labels, weights, 3)


@pytest.mark.parametrize("spread", [1, 0])
def test_floating_point_rounding_does_not_drop_splits(spread):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        weights = np.ones(600)
        features = rng.normal(size=(1, 600))
        labels = 0.1 + spread * rng.normal(size=600)
        tree, _ = fit_binned_tree(features, labels, weights, 2, n_bins=20)
        assert (
            tree == fit_exact_reference_tree(features, labels, weights, 2)
            if spread
            else len(tree) == 3
        )


def test_split_gain_within_range_never_exceeds_upper_bound():
    rng = np.random.default_rng(0)
    for _ in range(500):
        labels = rng.standard_cauchy(12)
        start, stop = np.sort(rng.choice(13, 2, replace=False))
        range_labels = labels[start:stop]
        range_stats = [
            0,
            0,
            1,
            start,
            labels[:start].sum(),
            len(range_labels),
            range_labels.sum(),
            range_labels @ range_labels,
        ]
        (bound,) = gain_upper_bounds(
            np.array([12, labels.sum()]), np.array(range_stats, float)[:, None]
        )
        for n_left in range(max(start, 1), min(stop, 11) + 1):
            gain = (
                12 * labels.var()
                - n_left * labels[:n_left].var()
                - (12 - n_left) * labels[n_left:].var()
            )
            assert gain <= bound * (1 + 1e-9) + 1e-9


def test_refinement_covers_few_ranges_and_skips_pure_nodes():
    rng, n = np.random.default_rng(0), 200_000
    features = rng.random((2, n))
    labels = np.round(50 * rng.normal(size=n)) + 30 * (features[0] > 0.6180339)
    (split,), (_, *refinements) = fit_binned_tree(
        features, labels, np.ones(n), 1, n_bins=1000
    )
    assert split.value == pytest.approx(0.618, abs=0.001)
    assert len(refinements) <= 3 and 0 < len(refinements[0].reopened[0].rows) < 20
    tree, queries = fit_binned_tree(
        features, np.full(n, 0.375), np.ones(n), 2, n_bins=1000
    )
    assert set(tree) == {NO_SPLIT} and not any(
        isinstance(query, RefinementQuery) for query in queries
    )


def test_default_binning_isolates_one_item_in_500k_regardless_of_block_size(spark):
    # Adjacent IDs of this magnitude are indistinguishable in single precision.
    df = spark.range(2**40, 2**40 + 500_000).selectExpr(
        "id", f"if(id = {2**40 + 321_987}, 100, 0) AS y"
    )
    feature_spec = FeatureSpec(["id"], ["id"], "y")
    fits = {}
    for binning in (BinningConfig(), BinningConfig(block_rows=(500_000, 500_000))):
        with binned(df, feature_spec, Scaler.standard(df, ["y"]), binning) as examples:
            fits[examples.blocks.count] = fit = BoostingConfig(1, 2, rate=1).fit(
                examples
            )
    assert fits[1].trees == fits[8].trees and np.array_equal(
        fits[1].values, fits[8].values
    )
    error = examples.regressor(fit.ensemble()).prediction() - df.y
    assert df.agg(F.max(F.abs(error))).first()[0] < 1e-6


def test_models_and_errors_are_independent_of_binning_and_block_size(spark):
    rng, n = np.random.default_rng(1), 4000
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "price": rng.gamma(2, size=n),
            "level": rng.integers(4, size=n),
        }
    )
    pdf["y"] = (
        np.sin(pdf.id / 300)
        + 1 / (1 + pdf.price)
        + (pdf.level == 2)
        + rng.normal(size=n)
    )
    df = spark.createDataFrame(pdf)
    feature_spec = FeatureSpec(["id"], ["id", "price"], "y", {"level": 3})
    models, errors = [], []
    for binning in (
        BinningConfig(),
        BinningConfig(max_bins=16, block_rows=(400, 1000)),
    ):
        with binned(df, feature_spec, Scaler.identity(["y"]), binning) as examples:
            boosted, forest = BoostingConfig(6, 2, 0.5).fit(examples, 2), ForestConfig(
                10, 3
            ).fit(examples)
        models.append((boosted.trees, forest.trees, forest.means.tolist()))
        errors.append(boosted.held_out_mse)
    assert examples.bins.coarse == [0, 1] and examples.blocks.count == 8
    assert models[0] == models[1] and errors[0] == pytest.approx(errors[1])
