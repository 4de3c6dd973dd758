"""Level-wise tree growth over distributed blocks.

In each pass, every unfinished tree sends one query to all blocks, and the partial results are aggregated. A
level needs one histogram pass, plus refinement passes while a coarse feature could still hold a node's best split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np

from shelfcast.models.blocks import Block, add_each
from shelfcast.models.bundles import (
    FeatureBundle,
    RowSelector,
    accumulate_histograms,
    build_singleton_bundles,
    take,
)
from shelfcast.models.splits import (
    Bins,
    Features,
    SubBinStats,
    RefinementRanges,
    Split,
    SplitSearch,
    Tree,
    leaves_of,
)


class TreeSample(Protocol):
    """The training sample for one tree."""

    def used(self, block: Block) -> np.ndarray:
        """Return a mask of the block's examples in this sample. These may still have a weight of 0."""

    def targets(
        self, block: Block, rows: RowSelector, codes: Features
    ) -> tuple[np.ndarray | None, np.ndarray]:
        """Return the weights (``None`` if all are 1) and targets of ``rows``, given their feature ``codes``."""


def take_rows(codes: Features, rows: np.ndarray) -> list[np.ndarray]:
    """Select ``rows`` from each feature."""
    return [feature_codes.take(rows) for feature_codes in codes]


class _LazyRowSubset(dict):
    """A row subset keyed by feature. Trees read few features, so each is selected on first access."""

    def __init__(self, codes: Features, rows: RowSelector) -> None:
        self._codes, self._rows = codes, rows

    def __missing__(self, feature: int) -> np.ndarray:
        return self.setdefault(feature, take(self._codes[feature], self._rows))


@dataclass(frozen=True)
class FrontierQuery:
    """A query for the histogram of one leaf in each sibling pair, selected by ``is_asked``.

    If ``has_weights`` is set, the caller already has the weights and their histogram row is left at 0.
    """

    sizes: list[int]
    coarse: list[int]
    tree: Tree
    is_asked: np.ndarray
    has_weights: bool = False

    @classmethod
    def of(
        cls, bins: Bins, tree: Tree = (), children: Sequence[np.ndarray] = ()
    ) -> FrontierQuery:
        """Build a query for the lower-weight leaf of each pair in ``children``, the last level of ``tree``."""
        is_smaller_child = np.ravel(
            [(left < right, left >= right) for (left, _), (right, _) in children]
            or True
        )
        return cls(bins.sizes, bins.coarse, bins.encode_tree(tree), is_smaller_child)

    def locate(self, block: Block, sample: TreeSample) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's leaf index, and a mask of the sample's examples in the queried leaves."""
        leaves = leaves_of(block.features, self.tree)
        in_queried_leaf = reduce(
            np.logical_or,
            (leaves == leaf for leaf in np.flatnonzero(self.is_asked).tolist()),
        )
        return leaves, in_queried_leaf & sample.used(block)

    def bundles_of(self, block: Block) -> list[FeatureBundle]:
        """Return the block's feature bundles, defaulting to one bundle per feature."""
        bundles = block.bundles or build_singleton_bundles(
            block.features, self.sizes, self.coarse
        )
        return list(map(FeatureBundle._make, bundles))

    def answer(self, block: Block | None, sample: TreeSample) -> list[np.ndarray]:
        """Compute the histogram of each queried leaf."""
        n_pairs = (len(self.is_asked) + 1) // 2
        histograms = np.zeros((n_pairs, 2 + bool(self.coarse), sum(self.sizes)))
        if block is None:
            return list(histograms)
        leaves, is_selected = self.locate(block, sample)
        # When most rows are selected, zero-weighting the rest is faster than filtering them out.
        is_dense = 2 * np.count_nonzero(is_selected) > len(is_selected)
        rows = slice(None) if is_dense else np.flatnonzero(is_selected)
        weights, targets = sample.targets(
            block, rows, _LazyRowSubset(block.features, rows)
        )
        if is_dense and not is_selected.all():
            weights = is_selected if weights is None else weights * is_selected
        pair_ids = take(leaves, rows).astype(int) >> 1 if n_pairs > 1 else 0
        stat_slice = slice(int(self.has_weights), None)
        accumulate_histograms(
            histograms[:, stat_slice],
            self.bundles_of(block),
            rows,
            pair_ids,
            compute_histogram_terms(weights, targets)[stat_slice],
        )
        return list(histograms)


@dataclass(frozen=True)
class RefinementQuery:
    """A query for sub-bin statistics over the value ranges in ``reopened``, which is keyed by leaf."""

    tree: Tree
    reopened: dict[int, RefinementRanges]

    def answer(self, block: Block, sample: TreeSample) -> list[SubBinStats]:
        """Compute sub-bin statistics for each leaf, aggregating only the few examples inside its ranges."""
        in_sample = sample.used(block)
        leaves = leaves_of(block.features, self.tree)
        results = []
        for leaf, ranges in self.reopened.items():
            rows, sub_bins, values = ranges.locate(
                block.features, in_sample & (leaves == leaf)
            )
            weights, targets = sample.targets(
                block, rows, _LazyRowSubset(block.features, rows)
            )
            weights = np.ones(len(rows)) if weights is None else weights
            sub_bins, values, weights, targets = (
                arr[weights > 0] for arr in (sub_bins, values, weights, targets)
            )
            results.append(
                SubBinStats.of(
                    sub_bins, compute_histogram_terms(weights, targets), values, values
                )
            )
        return results


class GrowingTree:
    """Training state for one tree. ``totals[level]`` holds each node's total weight and target sum."""

    def __init__(self, bins: Bins, max_depth: int) -> None:
        self.splits: list[Split] = []
        self.totals: list[np.ndarray] = []
        self.question: FrontierQuery | RefinementQuery | None = FrontierQuery.of(bins)
        self._bins, self._max_depth = bins, max_depth
        self._histograms: list[np.ndarray] = []
        self._searches: list[SplitSearch] = []

    def take(self, result: list) -> None:
        """Apply the aggregated query result and set ``question`` to the next query, or ``None`` when finished."""
        if isinstance(self.question, RefinementQuery):
            for leaf, sub_bin_stats in zip(self.question.reopened, result):
                self._searches[leaf].refine(sub_bin_stats)
        else:
            self._histograms = [
                (
                    result[leaf // 2]
                    if is_queried
                    else self._histograms[leaf // 2] - result[leaf // 2]
                )
                for leaf, is_queried in enumerate(self.question.is_asked)
            ]
            self._searches = [
                SplitSearch(self._bins, histogram) for histogram in self._histograms
            ]
        ranges_by_leaf = {
            leaf: search.reopen()
            for leaf, search in enumerate(self._searches)
            if not search.is_settled
        }
        self.question = (
            RefinementQuery(self.question.tree, ranges_by_leaf)
            if ranges_by_leaf
            else self._add_level()
        )

    def _add_level(self) -> FrontierQuery | None:
        splits, children = zip(*(search.result() for search in self._searches))
        self.splits += splits
        self.totals = [
            *(self.totals or [self._searches[0].total[None]]),
            np.concatenate(children),
        ]
        return (
            FrontierQuery.of(self._bins, self.splits, children)
            if len(self.totals) <= self._max_depth
            else None
        )


def answer_each(
    questions: list[tuple[FrontierQuery | RefinementQuery, TreeSample]],
    block: Block | None,
) -> list[list]:
    """Evaluate each tree's query on one block, sequentially."""
    return [query.answer(block, sample) for query, sample in questions]


def grow_trees(
    trees: Sequence[tuple[GrowingTree, TreeSample]],
    run_pass: Callable,
    evaluate_queries: Callable = answer_each,
) -> None:
    """Grow each tree to completion on its sample. All trees share each pass, regardless of their current depth."""
    while pending := [(tree, sample) for tree, sample in trees if tree.question]:
        evaluate_block = partial(
            evaluate_queries, [(tree.question, sample) for tree, sample in pending]
        )
        for (tree, _), result in zip(
            pending, run_pass(evaluate_block, add_answers) or evaluate_block(None)
        ):
            tree.take(result)


def add_answers(first: list[list], second: list[list]) -> list[list]:
    """Merge two blocks' partial results for the same queries."""
    return list(map(add_each, first, second))


def compute_histogram_terms(
    weights: np.ndarray | None, targets: np.ndarray
) -> list[np.ndarray | None]:
    """Return each example's contribution to the total weight, weighted sum and weighted sum of squares."""
    weights = None if weights is None else weights.astype(float, copy=False)
    weighted_targets = targets if weights is None else weights * targets
    return [weights, weighted_targets, weighted_targets * targets]
