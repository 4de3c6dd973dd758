"""Test which histograms boosting recomputes from the blocks after each tree and which it caches."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.models import boosting
from shelfcast.models.blocks import Block
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.growth import FrontierQuery
from shelfcast.models.splits import Bins
from shelfcast.models.trees import BinnedExamples


def make_initial_fit(coarse_features=()):
    """Return an initial fit and its single weighted block, whose sparse features determine the label."""
    rng, size = np.random.default_rng(0), 20_000
    features = rng.integers(20, size=(4, size)) * (rng.random(size) < 0.05).astype(
        float
    )
    bins = Bins(
        [np.arange(0.0, 21, 4 if i in coarse_features else 1) for i in range(4)],
        coarse_features,
    )
    extras = {
        "fold": rng.integers(6, size=size),
        "is_validation": rng.random(size) < 0.1,
        "weight": rng.integers(1, 4, size=size).astype(float),
    }
    block = Block(0, bins.encode(features), features.sum(axis=0), extras)
    blocks = SimpleNamespace(reduce=lambda map_fn, _: map_fn(block))
    examples = BinnedExamples(None, None, bins, blocks, 2.0**-20, 5, True)
    return (
        boosting._init_fits(examples, [(BoostingConfig(12, 3, 0.3, patience=20), 2)])[
            0
        ],
        block,
    )


@pytest.mark.parametrize("coarse", [(), (1,), (0, 1, 2, 3)])
def test_incremental_root_histogram_matches_full_recompute(coarse):
    fit, block = make_initial_fit(coarse)
    while not fit.is_finished:
        boosting._add_trees([fit], 1, lambda map_fn, _: map_fn(block))
        assert np.array_equal(
            [fit.root], FrontierQuery.of(fit.model.bins).answer(block, fit.residuals)
        )


def test_root_updates_aggregate_only_examples_outside_largest_leaf(monkeypatch):
    (fit, block), original_bincount, input_sizes = make_initial_fit(), np.bincount, []
    boosting._add_trees([fit], 1, lambda map_fn, _: map_fn(block))
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args: input_sizes.append(len(x)) or original_bincount(x, *args),
    )
    boosting._add_trees([fit], 5, lambda map_fn, _: map_fn(block))
    assert max(input_sizes) < len(block.labels) / 10


def test_weights_for_repeatedly_prefetched_split_are_sent_once():
    (fit, block), block_results, n_cache_hits = make_initial_fit(), [], 0
    while not fit.is_finished:
        cached_splits = set(fit.ahead)
        boosting._add_trees(
            [fit],
            1,
            lambda map_fn, _: block_results.append(map_fn(block)) or block_results[-1],
        )
        for (split, cached_histogram), (sent_histogram,) in zip(
            fit.ahead.items(), block_results[-1][2:], strict=True
        ):
            child_queries = (
                FrontierQuery.of(fit.model.bins, [split], [[(left, 0), (1, 0)]])
                for left in (0, 2)
            )
            assert any(
                np.array_equal(cached_histogram, query.answer(block, fit.residuals))
                for query in child_queries
            )
            assert sent_histogram[0].any() == (split not in cached_splits)
            n_cache_hits += split in cached_splits
    assert n_cache_hits > 5
