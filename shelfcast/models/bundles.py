"""Feature bundling, to build histograms for many features in few scans of the examples.

Features are often correlated or sparse: a shop determines its location and type, and most months of a series
are 0. Such features are grouped into a bundle. Examples are aggregated once per combination of the bundle's
bins, and those few partial sums are then scattered into each feature's histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.models.splits import Features

# Row indices into a block, or a slice that selects all rows.
RowSelector = np.ndarray | slice

# A feature joins a bundle if that adds fewer partial sums to scatter than this fraction of the example count.
_BUNDLING_THRESHOLD = 0.15

# Upper bound on the number of possible bin combinations when evaluating a merge.
_MAX_COMBINATIONS = 1 << 22


class FeatureBundle(NamedTuple):
    """The bin combination ID of each example and, per feature, the histogram column of each combination."""

    combinations: np.ndarray
    columns: np.ndarray
    is_coarse: bool


def take(values: np.ndarray, rows: RowSelector) -> np.ndarray:
    """Select ``rows`` from ``values``, without copying if ``rows`` is a slice."""
    return values[rows] if isinstance(rows, slice) else values.take(rows)


def build_singleton_bundles(
    codes: Features, bin_counts: Sequence[int], coarse_features: Sequence[int]
) -> list[FeatureBundle]:
    """Return one bundle per feature."""
    columns = np.split(
        np.arange(sum(bin_counts), dtype=np.int32), np.cumsum(bin_counts)[:-1]
    )
    return [
        FeatureBundle(codes[feature], feature_cols[None], feature in coarse_features)
        for feature, feature_cols in enumerate(columns)
    ]


def bundle_features(
    codes: Features, bin_counts: Sequence[int], coarse_features: Sequence[int]
) -> list[FeatureBundle]:
    """Greedily add each feature to the bundle whose size increases least. Coarse features are not bundled."""
    bundles: list[FeatureBundle] = []
    for feature in build_singleton_bundles(codes, bin_counts, coarse_features):
        size_increases = [_bundle_size_increase(bundle, feature) for bundle in bundles]
        if min(size_increases, default=np.inf) < _BUNDLING_THRESHOLD * len(
            feature.combinations
        ):
            best_idx = int(np.argmin(size_increases))
            bundles[best_idx] = _joined(bundles[best_idx], feature)
        else:
            bundles.append(feature)
    return bundles


def accumulate_histograms(
    histograms: np.ndarray,
    bundles: Sequence[FeatureBundle],
    rows: RowSelector,
    node_ids: np.ndarray | int,
    terms: Sequence[np.ndarray | None],
) -> None:
    """Add the ``terms`` of ``rows`` to their nodes' histograms in place. Only coarse bins get the last term."""
    n_nodes, n_stats, n_bins = histograms.shape
    flat_indices, increments = [], []
    for combinations, columns, is_coarse in bundles:
        group_ids, n_combinations = (
            take(combinations, rows).astype(int),
            columns.shape[1],
        )
        bundle_terms = terms if is_coarse else terms[:-1]
        if len(group_ids) > n_nodes * n_combinations:
            group_ids = (
                group_ids + node_ids * n_combinations if n_nodes > 1 else group_ids
            )
            bundle_terms = [
                np.bincount(group_ids, term, n_nodes * n_combinations)
                for term in bundle_terms
            ]
            base_indices = columns[:, None] + np.arange(n_nodes)[:, None] * (
                n_stats * n_bins
            )
        else:
            base_indices = columns.take(group_ids, axis=1) + node_ids * (
                n_stats * n_bins
            )
        for stat_idx, term in enumerate(bundle_terms):
            flat_indices.append(base_indices.ravel() + stat_idx * n_bins)
            increments += [np.ones(len(group_ids)) if term is None else term] * len(
                columns
            )
    bin_sums = np.bincount(
        np.concatenate(flat_indices), np.concatenate(increments), histograms.size
    )
    histograms += bin_sums.reshape(histograms.shape)


def _encode_combinations(
    bundle: FeatureBundle, feature: FeatureBundle
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer key for each example's (combination, bin) pair, and a mask of the observed keys."""
    keys = bundle.combinations.astype(int) * feature.columns.size + feature.combinations
    is_observed = np.zeros(bundle.columns.shape[1] * feature.columns.size, bool)
    is_observed[keys] = True
    return keys, is_observed


def _bundle_size_increase(bundle: FeatureBundle, feature: FeatureBundle) -> float:
    n_features, n_combinations = bundle.columns.shape
    if (
        bundle.is_coarse
        or feature.is_coarse
        or n_combinations * feature.columns.size > _MAX_COMBINATIONS
    ):
        return np.inf
    return (
        np.count_nonzero(_encode_combinations(bundle, feature)[1]) * (n_features + 1)
        - bundle.columns.size
    )


def _joined(bundle: FeatureBundle, feature: FeatureBundle) -> FeatureBundle:
    keys, is_observed = _encode_combinations(bundle, feature)
    unique_keys = np.flatnonzero(is_observed)
    prev_combinations, bins = np.divmod(unique_keys, feature.columns.size)
    columns = np.vstack(
        [
            bundle.columns.take(prev_combinations, axis=1),
            feature.columns.take(bins, axis=1),
        ]
    )
    return FeatureBundle(
        np.searchsorted(unique_keys, keys).astype(np.min_scalar_type(len(unique_keys))),
        columns,
        False,
    )
