"""Exact best-split search for tree nodes, regardless of feature cardinality.

A low-cardinality feature has one bin per value, so a single histogram is enough. All other features use
*coarse* bins, each covering a range of values. A range's weight, sum and sum of squares give an upper bound
on the gain of any split inside it. Only ranges that could beat the current best split are refined into
sub-bins, until each holds a single value or is pruned (branch and bound).

A threshold is the midpoint between the node's nearest values on either side of the split. A tree therefore
depends only on its examples, not on the binning or on how the examples are partitioned into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Examples in columnar layout: one array of values or bin indices per feature.
Features = Sequence[np.ndarray]

# Trees are batched into one pass as long as their histograms stay below this size.
MAX_SUMS_BYTES = 32 << 20

# Total sub-bins per pass for a node's most promising ranges, and the minimum number per range.
_PARTS_PER_NODE, _MIN_PARTS = 4096, 16

# Sums of squares are inexact. This is their assumed relative rounding error.
_ROUNDING_TOLERANCE = 1e-11

# Plain sums are also rounded on very large datasets, so a gain within this factor of the best may be optimal.
_NEAR_TIE_FACTOR = 1 - 1e-7

# Row indices of a matrix with one column per range. ``_BEFORE`` holds the weight and sum of all lower values.
_FEATURE = 0
_LOW = 1
_HIGH = 2
_BEFORE = slice(3, 5)
_WEIGHT = 5
_OWN = slice(5, 7)
_SQUARES = 7


class Split(NamedTuple):
    """Routes an example right if its feature exceeds ``value`` or, for a categorical split, equals it."""

    feature: int
    value: float
    is_level: bool = False


NO_SPLIT = Split(0, math.inf)

# The splits of the internal nodes, in breadth-first order.
Tree = Sequence[Split]


def leaves_of(features: Features, tree: Tree) -> np.ndarray:
    """Return the leaf index of each example, with leaves numbered left to right."""
    nodes = np.zeros(len(features[0]), np.min_scalar_type(len(tree)))
    for depth in range(len(tree).bit_length()):
        goes_right = np.zeros(len(nodes), bool)
        for node, (feature, value, is_level) in enumerate(
            tree[2**depth - 1 : 2 ** (depth + 1) - 1]
        ):
            if value < math.inf:
                feature_values = features[feature]
                is_right = (
                    feature_values == value if is_level else feature_values > value
                )
                goes_right |= is_right & (nodes == node) if depth else is_right
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    return nodes


def leaf_sums(
    features: Features, trees: Iterable[tuple[Tree, np.ndarray]]
) -> np.ndarray:
    """Sum each example's leaf values across the given trees.

    The value lookup costs more than the traversal, so leaf indices of several trees are packed into one byte.
    """
    total = np.zeros(len(features[0]))
    packed_leaves = np.uint8(0)
    lookup = np.zeros(1)
    for tree, values in trees:
        leaves = leaves_of(features, tree)
        if 1 < len(lookup) <= 256 // len(values):
            packed_leaves = packed_leaves * len(values) + leaves
            lookup = np.add.outer(lookup, values).ravel()
        else:
            total += lookup.take(packed_leaves)
            packed_leaves, lookup = leaves, values
    total += lookup.take(packed_leaves)
    return total


class Bins:
    """The concatenated bins of all features: numeric bins first, then one bin per categorical level.

    ``upper_bounds`` gives the largest value in each bin of each numeric feature. ``coarse`` lists the features
    whose bins can hold multiple values. Level 0 means that no indicator is set, and is never split on.
    """

    def __init__(
        self,
        upper_bounds: Features,
        coarse: Sequence[int] = (),
        n_levels: Sequence[int] = (),
    ) -> None:
        self.highs = [*upper_bounds, *(np.arange(count + 1.0) for count in n_levels)]
        self.coarse = list(coarse)
        self.n_numbers = len(upper_bounds)
        self.sizes = [len(values) for values in self.highs]
        self.firsts = np.cumsum(self.sizes) - self.sizes
        feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        high = np.concatenate(self.highs)
        bin_idx = np.arange(len(high))
        first_bin = self.firsts[feature]
        is_numeric = feature < self.n_numbers
        self.is_range = np.isin(feature, self.coarse) & (bin_idx > first_bin)
        self.can_split = is_numeric | (bin_idx > first_bin)
        # For a split after each bin, the index of the first bin on the same side of the split.
        self.side_starts = np.where(is_numeric, first_bin, bin_idx)
        low = np.where(self.is_range, np.nextafter(np.roll(high, 1), np.inf), high)
        self.ranges = np.array([feature, low, high])

    def encode(self, features: Features) -> list[np.ndarray]:
        """Return the bin indices of each feature, followed by the raw values of the coarse features."""
        codes = [
            np.searchsorted(upper_bounds, values).astype(
                np.min_scalar_type(len(upper_bounds) - 1)
            )
            for upper_bounds, values in zip(self.highs, features)
        ]
        return codes + [features[feature].copy() for feature in self.coarse]

    def value_row(self, feature: int) -> int:
        """Return the row of ``encode``'s output that holds a coarse feature's raw values."""
        return len(self.sizes) + self.coarse.index(feature)

    def encode_tree(self, tree: Tree) -> Tree:
        """Convert a tree on raw feature values to the equivalent tree on encoded examples."""

        def encode_split(feature: int, value: float, is_level: bool) -> tuple:
            if feature in self.coarse:
                return self.value_row(feature), value, is_level
            code = int(np.searchsorted(self.highs[feature], value, "right")) - 1
            return feature, code if value < math.inf else value, is_level

        return tuple(encode_split(*split) for split in tree)

    def leaves(self, codes: Features, tree: Tree) -> np.ndarray:
        """Return the leaf index of each encoded example."""
        return leaves_of(codes, self.encode_tree(tree))

    def trees_per_pass(self, max_depth: int) -> int:
        """Return how many trees of the given depth can be grown in the same pass."""
        n_cells = sum(self.sizes) + 4 * _PARTS_PER_NODE * bool(self.coarse)
        return max(
            MAX_SUMS_BYTES // (8 * self.n_sums * n_cells * 2 ** max(max_depth - 2, 0)),
            1,
        )

    @property
    def n_sums(self) -> int:
        """The number of histogram rows: weights, sums and, if any bins are coarse, sums of squares."""
        return 2 + bool(self.coarse)


@dataclass(frozen=True)
class SubBinStats:
    """Statistics of non-empty sub-bins: their ids (``numbers``) in ascending order, and the weight, sum,
    sum of squares, and minimum and maximum feature value of each.
    """

    numbers: np.ndarray
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(
        cls,
        sub_bin_ids: np.ndarray,
        terms: Features,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> SubBinStats:
        """Aggregate the entries by sub-bin id."""
        unique_ids, inverse = np.unique(sub_bin_ids, return_inverse=True)
        mins = np.full(len(unique_ids), np.inf)
        maxs = np.full(len(unique_ids), -np.inf)
        np.minimum.at(mins, inverse, lows)
        np.maximum.at(maxs, inverse, highs)
        return cls(
            unique_ids,
            np.array([np.bincount(inverse, term) for term in terms], float),
            mins,
            maxs,
        )

    def __add__(self, other: SubBinStats) -> SubBinStats:
        field_pairs = zip(vars(self).values(), vars(other).values())
        return self.of(*(np.concatenate(pair, axis=-1) for pair in field_pairs))


@dataclass(frozen=True)
class RefinementRanges:
    """Value ranges to be refined into ``n_parts`` equal-width sub-bins each.

    Range ``i`` covers the values from ``lows[i]`` to ``highs[i]`` in row ``rows[i]`` of the encoded examples.
    It lies entirely within bin ``bins[i]`` of feature ``features[i]``.
    """

    rows: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    n_parts: int
    features: np.ndarray
    bins: np.ndarray

    def locate(self, codes: Features, node_mask: np.ndarray) -> list[np.ndarray]:
        """Return the example index, sub-bin id and value for each match of a node's example to a range."""
        matches = []
        for row in np.unique(self.rows).tolist():
            row_ranges = np.flatnonzero(self.rows == row)
            values = codes[row]
            bin_codes = codes[self.features[row_ranges[0]]]
            bins = self.bins[row_ranges]
            candidates = np.flatnonzero(
                node_mask & (bin_codes >= int(bins[0])) & (bin_codes <= int(bins[-1]))
            )
            candidates = candidates[
                (np.bincount(bins) > 0).take(bin_codes.take(candidates))
            ]
            range_ids = row_ranges[
                np.searchsorted(self.highs[row_ranges[:-1]], values[candidates])
            ]
            in_range = (values[candidates] >= self.lows[range_ids]) & (
                values[candidates] <= self.highs[range_ids]
            )
            example_ids = candidates[in_range]
            range_ids = range_ids[in_range]
            fractions = (values[example_ids] - self.lows[range_ids]) / (
                self.highs - self.lows
            )[range_ids]
            sub_bin_ids = range_ids * self.n_parts + (
                fractions * (self.n_parts - 1)
            ).astype(int)
            matches.append((example_ids, sub_bin_ids, values[example_ids]))
        return list(map(np.concatenate, zip(*matches)))


class SplitSearch:
    """Iterative search for one node's best split. Ties go to the first feature, then the lowest value."""

    def __init__(
        self, bins: Bins, histogram: np.ndarray, feature: int | None = None
    ) -> None:
        """Initialize the search from the node's histogram, optionally restricted to one feature."""
        self._bins = bins
        self.total, prefix_sums, gains = _bin_gains(bins, histogram)
        is_allowed = bins.can_split & (
            feature is None or bins.ranges[_FEATURE] == feature
        )
        is_best = gains >= _NEAR_TIE_FACTOR * gains.max(where=is_allowed, initial=0)
        adjacent_to_best = is_best | np.roll(is_best, 1)
        candidates = np.flatnonzero(
            (adjacent_to_best | bins.is_range) & is_allowed & (histogram[0] > 0)
        )
        self._narrow(
            np.vstack(
                [
                    bins.ranges[:, candidates],
                    prefix_sums[:, candidates],
                    histogram[:, candidates],
                ]
            )
        )

    @property
    def is_settled(self) -> bool:
        """Whether the search is complete, with no remaining range that could contain a better split."""
        return not len(self._opened)

    def reopen(self) -> RefinementRanges:
        """Return the ranges to refine in the next pass."""
        features, lows, highs = self._ranges[: _HIGH + 1, self._opened]
        features, bins = features.astype(int), np.zeros(len(features), int)
        for feature in np.unique(features):
            bins[features == feature] = np.searchsorted(
                self._bins.highs[feature], highs[features == feature]
            )
        rows = np.array(
            [self._bins.value_row(feature) for feature in features.tolist()]
        )
        return RefinementRanges(
            rows, lows, highs, _PARTS_PER_NODE // len(rows), features, bins
        )

    def refine(self, stats: SubBinStats) -> None:
        """Replace the ranges from ``reopen`` with their sub-bins, aggregated over all the node's examples."""
        n_sub_bins = _PARTS_PER_NODE // len(self._opened)
        parent_ids, offsets = np.divmod(stats.numbers, n_sub_bins)
        parents = self._ranges[:, self._opened[parent_ids]]
        sums = np.zeros((2, len(self._opened), n_sub_bins))
        sums[:, parent_ids, offsets] = stats.sums[:2]
        prefix_sums = (
            parents[_BEFORE]
            + np.cumsum(sums, axis=2)[:, parent_ids, offsets]
            - stats.sums[:2]
        )
        sub_ranges = np.vstack(
            [parents[_FEATURE], stats.lows, stats.highs, prefix_sums, stats.sums]
        )
        ranges = np.hstack([np.delete(self._ranges, self._opened, axis=1), sub_ranges])
        self._narrow(ranges[:, np.lexsort(ranges[[_LOW, _FEATURE]])])

    def result(self) -> tuple[Split, np.ndarray]:
        """Return the best split of a completed search, and the weight and sum of each child."""
        if not self._gains.any():
            return NO_SPLIT, np.array([self.total, [0, 0]])
        best = self._ranges[:, self._gains.argmax()]
        feature = int(best[_FEATURE])
        value = float(best[_HIGH])
        child_sums = best[_BEFORE] + best[_OWN]
        if feature >= self._bins.n_numbers:
            return Split(feature, value, True), np.array(
                [self.total - child_sums, child_sums]
            )
        is_next = (self._ranges[_FEATURE] == feature) & (
            self._ranges[_BEFORE][0] == child_sums[0]
        )
        next_value = float(self._ranges[_LOW, is_next].max(initial=value))
        mid = (value + next_value) / 2
        return Split(feature, mid if mid < next_value else value), np.array(
            [child_sums, self.total - child_sums]
        )

    def _narrow(self, ranges: np.ndarray) -> None:
        """Prune ranges that are not adjacent to the best split and cannot contain a better one."""
        gains = _gains(self.total, ranges[_BEFORE] + ranges[_OWN])
        bounds = gain_upper_bounds(self.total, ranges)
        is_candidate = (bounds >= _NEAR_TIE_FACTOR * gains.max(initial=0)) & (
            bounds > 0
        )
        self._ranges, self._gains = ranges[:, is_candidate], gains[is_candidate]
        refinable = np.flatnonzero(self._ranges[_LOW] < self._ranges[_HIGH])
        self._opened = np.sort(
            refinable[
                np.argsort(-bounds[is_candidate][refinable])[
                    : _PARTS_PER_NODE // _MIN_PARTS
                ]
            ]
        )


def find_candidate_splits(
    bins: Bins, histogram: np.ndarray, count: int
) -> dict[Split, np.ndarray]:
    """Return the best split and its child statistics for each of the top ``count`` non-coarse features."""
    best_gains = np.maximum.reduceat(_bin_gains(bins, histogram)[2], bins.firsts)
    ranked_features = [
        feature
        for feature in np.argsort(-best_gains).tolist()
        if feature not in bins.coarse
    ]
    return dict(
        SplitSearch(bins, histogram, feature).result()
        for feature in ranked_features[:count]
    )


def gain_upper_bounds(total: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return an upper bound on the gain of any split inside each range or at its edges.

    If all labels in a range were equal, the best split would be at an edge. Their variance bounds how far
    a partial sum can deviate (Cauchy-Schwarz), which raises the square root of the gain by at most ``slack``.
    """
    edge_gains = np.maximum(
        _gains(total, ranges[_BEFORE]), _gains(total, ranges[_BEFORE] + ranges[_OWN])
    )
    if len(ranges) <= _SQUARES:
        return edge_gains
    (left_weight, _), (weight, range_sum), sum_sq = (
        ranges[_BEFORE],
        ranges[_OWN],
        np.abs(ranges[_SQUARES]),
    )
    right_weight = total[0] - left_weight - weight
    sse = sum_sq - range_sum**2 / weight
    has_variance = (sse > _ROUNDING_TOLERANCE * sum_sq) & (ranges[_LOW] < ranges[_HIGH])
    denominator = np.sqrt((left_weight + weight) * (right_weight + weight)) + np.sqrt(
        left_weight * right_weight
    )
    slack = (
        np.sqrt(
            np.where(has_variance, sse + _ROUNDING_TOLERANCE * sum_sq, 0)
            * total[0]
            * weight
        )
        / denominator
    )
    return edge_gains + slack * (2 * np.sqrt(edge_gains) + slack)


def _bin_gains(
    bins: Bins, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node's weight and sum, their prefix sums before each bin, and each bin's split gain."""
    cumsum = np.cumulative_sum(histogram[:2], axis=1, include_initial=True)
    total = cumsum[:, bins.sizes[0]].copy()
    prefix_sums = cumsum[:, :-1] - cumsum.take(bins.side_starts, axis=1)
    return (
        total,
        prefix_sums,
        _gains(total, prefix_sums + histogram[:2]) * bins.can_split,
    )


def _gains(total: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the reduction in squared error from splitting off a child with the given weight and sum."""
    denominator = child[0] * (total[0] - child[0]) * total[0]
    return (child[1] * total[0] - total[1] * child[0]) ** 2 / np.where(
        denominator > 0, denominator, np.inf
    )
