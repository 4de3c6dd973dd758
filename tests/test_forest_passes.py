"""Tests for batching per-block histogram queries across the trees of a forest."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.models import forest
from shelfcast.models.blocks import Block
from shelfcast.models.bundles import bundle_features
from shelfcast.models.forest import ForestConfig
from shelfcast.models.growth import answer_each
from shelfcast.models.splits import Bins
from shelfcast.models.trees import BinnedExamples


def make_local_examples(n_labels, run_pass):
    """Build one block whose label is a step function of shop, month and item. Only item has coarse bins."""
    rng, n_rows = np.random.default_rng(0), 40_000
    features = shop, month, item = [
        rng.integers(cardinality, size=n_rows).astype(float)
        for cardinality in (8, 4, 6400)
    ]
    noise = rng.integers(n_labels, size=n_rows) / n_labels
    labels = 16 * (shop > 2) + 8 * (month > 0) + 4 * (item > 3333) + noise
    bins = Bins([np.arange(8.0), np.arange(4.0), np.arange(0.0, 6401, 100)], coarse=[2])
    codes = bins.encode(features)
    extras = {
        "fold": rng.integers(4, size=n_rows),
        "seed": rng.integers(-(2**63), 2**63, size=n_rows),
    }
    block = Block(
        0, codes, labels, extras, bundle_features(codes, bins.sizes, bins.coarse)
    )
    blocks = SimpleNamespace(reduce=lambda map_fn, _: run_pass(map_fn, block))
    return BinnedExamples(None, None, bins, blocks, 1 / n_labels, 3, False)


@pytest.mark.parametrize("n_labels", [1, 4, 2**16])
def test_batched_histograms_match_per_tree_histograms(n_labels):
    def run_and_compare(map_fn, block):
        batched_results = map_fn(block)
        for actual, expected in zip(
            batched_results, answer_each(*map_fn.args, block), strict=True
        ):
            assert not isinstance(actual[0], np.ndarray) or np.array_equal(
                actual, expected
            )
        return batched_results

    model = ForestConfig(4 * forest._MIN_EXAMPLES_PER_CELL + 1, 3).fit(
        make_local_examples(n_labels, run_and_compare), held_out_fold=2
    )
    assert {tree[0][:2] for tree in model.trees} == {(0, 2.5)}


def test_examples_are_not_aggregated_separately_per_tree(monkeypatch):
    examples = make_local_examples(2, lambda map_fn, block: map_fn(block))
    original_bincount = np.bincount
    input_sizes = []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: input_sizes.append(len(values))
        or original_bincount(values, *args),
    )
    model = ForestConfig(50, 1).fit(examples)
    assert sum(input_sizes) < model.sizes[:, 0].sum() / 2
