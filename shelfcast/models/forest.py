"""Random forest regression with level-wise tree growth. Many trees share each pass over the examples.

The larger the dataset, the more trees choose identical splits. Such trees differ only in their bootstrap
weights, so they share the work of grouping equivalent examples.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.models.blocks import Block
from shelfcast.models.bundles import (
    FeatureBundle,
    RowSelector,
    accumulate_histograms,
    take,
)
from shelfcast.models.growth import (
    RefinementQuery,
    FrontierQuery,
    GrowingTree,
    grow_trees,
    compute_histogram_terms,
)
from shelfcast.models.splits import Bins, Features, Tree
from shelfcast.models.trees import TEST_FOLD, BinnedExamples, Ensemble

# Poisson bootstrap: drawing each example's weight from Poisson(1) lets blocks be resampled independently.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])

# Grouping examples into cells costs about as much as building histograms for this many trees.
_MIN_EXAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class FittedForest:
    """Fitted trees with each node's size and mean label, stored in level order so that they can be truncated."""

    bins: Bins
    trees: list[Tree]
    sizes: np.ndarray
    means: np.ndarray

    def ensemble(
        self, n_trees: int | None = None, max_depth: int | None = None
    ) -> Ensemble:
        """Return the average of the first ``n_trees``, truncated to ``max_depth``. Defaults to the full forest."""
        n_splits = len(self.trees[0]) if max_depth is None else 2**max_depth - 1
        trees = [tree[:n_splits] for tree in self.trees[:n_trees]]
        node_slice = np.s_[:n_trees, : 2 * n_splits + 1]
        return Ensemble(
            self.bins,
            0.0,
            trees,
            self.sizes[node_slice],
            self.means[node_slice] / len(trees),
        )


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a forest of regression trees that consider every feature at every split.

    Each tree trains on its own bootstrap sample or, if ``bootstrap`` is false, on every example once.
    """

    n_trees: int = 500
    max_depth: int = 2
    seed: int = 123
    bootstrap: bool = True

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth) < 1:
            raise ValueError(
                f"a forest needs at least one tree with one split, got {self}"
            )

    def fit(
        self, examples: BinnedExamples, held_out_fold: int = TEST_FOLD
    ) -> FittedForest:
        """Grow the trees on all training examples outside ``held_out_fold``."""
        if examples.are_merged:
            raise ValueError(
                "a forest draws every example by its own key, so it cannot use merged ones"
            )
        quantiles = np.arange(0.5, 2**16) / 2**16
        weight_lookup = np.searchsorted(
            _POISSON_CDF if self.bootstrap else [0, 1], quantiles
        ).astype(np.uint8)
        hash_multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.n_trees, dtype=np.uint64
            )
            | 1
        )
        batch_size = examples.bins.trees_per_pass(self.max_depth)
        trees = []
        totals = []
        for start in range(0, self.n_trees, batch_size):
            samples = [
                _BootstrapSample(held_out_fold, multiplier, weight_lookup)
                for multiplier in hash_multipliers[start:][:batch_size]
            ]
            batch = [GrowingTree(examples.bins, self.max_depth) for _ in samples]
            grow_trees(
                list(zip(batch, samples)),
                examples.blocks.reduce,
                _evaluate_forest_queries,
            )
            trees += [tree.splits for tree in batch]
            totals += [np.concatenate(tree.totals) for tree in batch]
        sizes, sums = np.moveaxis(totals, 2, 0)
        # A tree with an empty bootstrap sample falls back to the mean label across the other trees.
        global_mean = sums[:, 0].sum() / max(sizes[:, 0].sum(), 1)
        return FittedForest(
            examples.bins,
            trees,
            sizes,
            np.where(sizes, sums / np.maximum(sizes, 1), global_mean),
        )


@dataclass(frozen=True)
class _BootstrapSample:
    """One tree's bootstrap weights. They are derived from per-example seeds, so partitioning does not affect them."""

    held_out_fold: int
    factor: np.uint64
    uses_by_draw: np.ndarray

    def used(self, block: Block) -> np.ndarray:
        folds = block.extras["fold"]
        return (folds != self.held_out_fold) & (folds != TEST_FOLD)

    def targets(
        self, block: Block, rows: RowSelector, codes: Features
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.uses(take(block.extras["seed"], rows)), take(block.labels, rows)

    def uses(self, seeds: np.ndarray) -> np.ndarray:
        return self.uses_by_draw.take(
            (seeds.view(np.uint64) * self.factor >> 48).view(np.int64)
        )


class _ExampleCells(NamedTuple):
    """Examples grouped into cells by sibling leaf pair, label and bin combination within one bundle."""

    of_examples: np.ndarray
    bundle: FeatureBundle
    pairs: np.ndarray
    labels: np.ndarray


def _evaluate_forest_queries(
    questions: list[tuple[FrontierQuery | RefinementQuery, _BootstrapSample]],
    block: Block | None,
) -> list:
    """Evaluate a forest's queries on one block, sharing work across identical frontier queries."""
    query_groups = defaultdict(list)
    shared_results = {}
    for i, (query, _) in enumerate(questions):
        if block is not None and isinstance(query, FrontierQuery):
            query_groups[query.tree, query.is_asked.tobytes()].append(i)
    for indices in query_groups.values():
        if len(indices) >= _MIN_EXAMPLES_PER_CELL:
            queries, samples = zip(*(questions[i] for i in indices))
            shared_results.update(
                zip(indices, _evaluate_by_cell(queries[0], samples, block))
            )
    return [
        shared_results.get(i) or query.answer(block, sample)
        for i, (query, sample) in enumerate(questions)
    ]


def _evaluate_by_cell(
    query: FrontierQuery, samples: tuple[_BootstrapSample, ...], block: Block
) -> list[list]:
    """Return each sample's histograms, or an empty list if too few examples share a cell to save time.

    Bootstrap weights are small integers, so several trees' weights are bit-packed and summed in one int64.
    """
    leaves, is_selected = query.locate(block, samples[0])
    rows = np.flatnonzero(is_selected)
    cells_by_bundle = _cells(
        query.bundles_of(block), rows, leaves.take(rows) >> 1, block.labels.take(rows)
    )
    if 2 * sum(len(cells.labels) for cells in cells_by_bundle) >= len(rows) * len(
        cells_by_bundle
    ):
        return []
    max_cell_size = max(
        int(np.bincount(cells.of_examples).max()) for cells in cells_by_bundle
    )
    n_bits = (max_cell_size * len(_POISSON_CDF)).bit_length()
    seeds = block.extras["seed"].take(rows)
    n_packed = 63 // n_bits
    histograms = np.array([query.answer(None, sample) for sample in samples])
    for start in range(0, len(samples), n_packed):
        packed_weights = np.zeros(len(rows), np.int64)
        for sample in samples[start : start + n_packed]:
            packed_weights <<= n_bits
            packed_weights += sample.uses(seeds)
        for cell_ids, bundle, pair_ids, labels in cells_by_bundle:
            counts = np.zeros(len(labels), np.int64)
            np.add.at(counts, cell_ids, packed_weights)
            for tree_histograms in histograms[start : start + n_packed][::-1]:
                accumulate_histograms(
                    tree_histograms,
                    [bundle],
                    slice(None),
                    pair_ids,
                    compute_histogram_terms(counts & (2**n_bits - 1), labels),
                )
                counts >>= n_bits
    return list(map(list, histograms))


def _cells(
    bundles: list[FeatureBundle],
    rows: np.ndarray,
    pair_ids: np.ndarray,
    labels: np.ndarray,
) -> list[_ExampleCells]:
    """For each bundle, group ``rows`` into cells by sibling leaf pair, label and bin combination."""
    unique_labels = np.unique(labels)
    cells_by_bundle = []
    pair_label_keys = pair_ids.astype(int) * len(unique_labels) + np.searchsorted(
        unique_labels, labels
    )
    for bundle in bundles:
        n_combinations = bundle.columns.shape[1]
        cell_keys, cell_ids = np.unique(
            pair_label_keys * n_combinations + bundle.combinations.take(rows),
            return_inverse=True,
        )
        cell_pair_label_keys, combinations = np.divmod(cell_keys, n_combinations)
        cell_pair_ids, label_indices = np.divmod(
            cell_pair_label_keys, len(unique_labels)
        )
        cells_by_bundle.append(
            _ExampleCells(
                cell_ids,
                bundle._replace(combinations=combinations),
                cell_pair_ids,
                unique_labels[label_indices],
            )
        )
    return cells_by_bundle
