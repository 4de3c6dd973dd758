"""Shared components for random forests and boosting: cached binned examples and fitted ensembles."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shelfcast.functions.numbers import hash_bucket, hash_uniform
from shelfcast.models.blocks import Block, Blocks, choose_block_count
from shelfcast.models.bundles import bundle_features
from shelfcast.models.regressor import FeatureSpec, Regressor
from shelfcast.models.splits import NO_SPLIT, Bins, Features, Tree, leaf_sums
from shelfcast.operators.encoding import MAX_LEVELS
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.parquet import write_table
from shelfcast.sources.scratch import temporary_scratch_path

N_FOLDS = 5
VALIDATION_SHARE = 0.1

# The fold reserved for test examples, which are scored but must never be trained on.
TEST_FOLD = 0

_LABEL_BITS = 35

# Kept small because coarse bins only guide refinement, and every task sends all of them for every node.
_MAX_COARSE_BINS = 1024


@dataclass(frozen=True)
class BinningConfig:
    """Limits on task memory and result size. Neither ``max_bins`` nor ``block_rows`` affects the fitted trees.

    A feature with more than ``max_bins`` distinct values gets coarse bins, which makes each pass smaller but
    may require more passes. ``max_levels`` limits the cardinality of a location or category. ``block_rows``
    gives the target minimum and maximum number of examples per block.
    """

    max_bins: int = 8192
    max_levels: int = MAX_LEVELS
    block_rows: Sequence[int] = (20_000, 100_000)

    def __post_init__(self) -> None:
        if self.max_bins < 2:
            raise ValueError(f"a split needs two bins, got {self.max_bins}")


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble that predicts a constant plus one leaf value from each tree.

    ``sizes`` and ``values`` have one row per tree, listing its nodes in breadth-first order, leaves included.
    """

    bins: Bins
    constant: float
    trees: Sequence[Tree]
    sizes: Sequence[np.ndarray]
    values: Sequence[np.ndarray]

    def predict(self, features: Features) -> np.ndarray:
        """Return one prediction per example for a matrix of shape ``(n_features, n_examples)``."""
        return self.constant + leaf_sums(
            list(map(np.ascontiguousarray, features)), self._distinct_trees
        )

    def predict_binned(self, codes: Features) -> np.ndarray:
        """Like ``predict``, but for the encoded examples that the bins were computed from."""
        encoded_trees = [
            (self.bins.encode_tree(tree), values)
            for tree, values in self._distinct_trees
        ]
        return self.constant + leaf_sums(codes, encoded_trees)

    def split_counts(self) -> np.ndarray:
        """Count the splits on each feature across all trees."""
        features = [
            split.feature for tree in self.trees for split in tree if split != NO_SPLIT
        ]
        return np.bincount(np.array(features, int), minlength=len(self.bins.sizes))

    @cached_property
    def _distinct_trees(self) -> list[tuple[Tree, np.ndarray]]:
        """The trees deduplicated by their splits, with the leaf values of duplicates summed."""
        leaf_values = defaultdict(float)
        for tree, values in zip(self.trees, self.values):
            leaf_values[tuple(tree)] += values[len(tree) :]
        return list(leaf_values.items())


@dataclass(frozen=True)
class BinnedExamples:
    """Cached, binned examples that can be reused across tree fits.

    Each example has a cross-validation ``fold`` from 1 to ``n_folds``, an ``is_validation`` flag for early
    stopping, and a resampling ``seed`` hashed from its key. Labels are integer multiples of ``label_step``,
    so their sums are exact and do not depend on how the examples are partitioned into blocks.
    If ``are_merged`` is set, a row has no seed, and its ``weight`` counts the duplicates it represents.
    """

    design: FeatureSpec
    scaler: Scaler
    bins: Bins
    blocks: Blocks
    label_step: float
    n_folds: int
    are_merged: bool

    def regressor(self, ensemble: Ensemble) -> Regressor:
        """Wrap an ensemble fitted on these examples in a ``Regressor`` that can score DataFrames."""
        return Regressor(self.design, self.scaler, ensemble)


def get_sample_weights(block: Block) -> np.ndarray:
    """Return the number of examples that each row of a block represents."""
    return (
        block.extras["weight"]
        if "weight" in block.extras
        else np.ones(len(block.labels))
    )


def random_fold(keys: Sequence[str], n_folds: int = N_FOLDS, seed: int = 0) -> Column:
    """Assign each example a 0-based fold by hashing its key columns."""
    return hash_bucket(keys, n_folds, "fold", seed)


@contextmanager
def binned(
    training: DataFrame,
    design: FeatureSpec,
    scaler: Scaler,
    binning: BinningConfig = BinningConfig(),
    seed: int = 0,
    test: DataFrame | None = None,
    n_folds: int = N_FOLDS,
    fold: Column | None = None,
    validates: bool = True,
    merge_equal: bool = False,
) -> Iterator[BinnedExamples]:
    """Bin all training examples and cache them on the executors. All values must be finite.

    ``scaler`` is applied to the label only. Scaling a feature would shift its thresholds without changing any
    split, so thresholds stay in the original feature units, where ids up to 2 ** 53 remain distinct.

    ``seed`` controls the validation split, if ``validates`` is set, and the folds, unless ``fold`` supplies
    0-based fold ids. ``test`` examples are assigned to ``TEST_FOLD`` and affect only their own reported errors.

    With ``merge_equal``, examples that differ only in their keys are deduplicated into one weighted row before
    the shuffle. Most series have low sales and look alike, so each pass then reads far fewer rows. Boosting
    produces the same model from merged rows. Forests reject them, since they sample each example by its key.
    """
    # A last-digit difference can break a tie between two splits differently and change every later tree.
    scaler = scaler.in_single_precision().without(design.features)
    fold = random_fold(design.keys, n_folds, seed) if fold is None else fold
    df = training.withColumn("fold", fold + 1)
    if test is not None:
        df = df.unionByName(test.withColumn("fold", lit(TEST_FOLD)))
    columns = {
        "features": design.inputs(scaler),
        "labels": scaler.scaled(design.label),
        "fold": col("fold").cast("smallint"),
        "is_validation": (
            hash_uniform(design.keys, "validation", seed) < VALIDATION_SHARE
        )
        & validates,
    }
    with ExitStack() as stack:
        if merge_equal:
            counts_df = df.groupBy(
                [column.alias(name) for name, column in columns.items()]
            ).count()
            df = write_table(
                counts_df, stack.enter_context(temporary_scratch_path(df.sparkSession))
            )
            keys = list(columns)
            columns = {name: col(name) for name in keys} | {
                "weight": col("count").cast("double")
            }
        else:
            keys, columns = design.keys, columns | {"seed": xxhash64(*design.keys)}
        n_blocks = choose_block_count(df.count(), *binning.block_rows)
        with Blocks.pack(df, keys, n_blocks, any_order=True, **columns) as raw_blocks:
            bins, label_step = _find_bins(raw_blocks, design, binning.max_bins)
            encoded_blocks = stack.enter_context(
                raw_blocks.map(partial(_encode, bins, label_step))
            )
        yield BinnedExamples(
            design, scaler, bins, encoded_blocks, label_step, n_folds, merge_equal
        )


def quantize(values: np.ndarray, step: float) -> np.ndarray:
    """Round values to the nearest integer multiple of ``step``."""
    return np.round(values / step) * step


class _QuantileSketch(NamedTuple):
    """Sorted values, the weight from each one's predecessor up to it, and whether any values were dropped."""

    values: np.ndarray
    weights: np.ndarray
    is_thinned: bool = False


def _find_bins(
    raw_blocks: Blocks, design: FeatureSpec, max_bins: int
) -> tuple[Bins, float]:
    """Compute the bins of all features and the quantization step for labels."""
    n_numbers = len(design.features)
    sketches = raw_blocks.reduce(
        partial(_build_sketches, n_numbers, max_bins),
        partial(_merge_sketches, max_bins),
    )
    *feature_sketches, label_sketch = sketches or [
        _QuantileSketch(np.zeros(1), np.ones(1))
    ] * (n_numbers + 1)
    coarse = [
        feature for feature, sketch in enumerate(feature_sketches) if sketch.is_thinned
    ]
    bins = Bins(
        list(map(_bin_upper_bounds, feature_sketches)),
        coarse,
        list(design.indicators.values()),
    )
    return bins, math.ldexp(
        1, math.frexp(np.abs(label_sketch.values).max())[1] - _LABEL_BITS
    )


def _bin_upper_bounds(summary: _QuantileSketch) -> np.ndarray:
    """Choose bin upper bounds. Coarse bins are narrower in the tails, where an inner split could gain most."""
    if not summary.is_thinned or len(summary.values) <= _MAX_COARSE_BINS:
        return summary.values
    cum_weights = np.cumsum(summary.weights)
    quantiles = (1 - np.cos(np.linspace(0, np.pi, _MAX_COARSE_BINS))) / 2
    return np.union1d(
        summary.values[np.searchsorted(cum_weights, quantiles[:-1] * cum_weights[-1])],
        summary.values[-1],
    )


def _encode(bins: Bins, label_step: float, block: Block) -> Block:
    codes = bins.encode(block.features)
    labels = quantize(block.labels, label_step)
    bundles = list(map(tuple, bundle_features(codes, bins.sizes, bins.coarse)))
    return replace(block, features=codes, labels=labels, bundles=bundles)


def _build_sketches(
    n_numbers: int, max_bins: int, block: Block
) -> list[_QuantileSketch]:
    """Build a quantile sketch of the distinct values of each numeric feature and of the label.

    Unit sales are mostly 0, with a long tail that dominates the squared error. Weighting values by the
    logarithm of their count reserves bins for that tail, which plain quantiles would not.
    """
    columns = [*block.features[:n_numbers], block.labels]
    if not np.isfinite(columns).all():
        raise ValueError("features and labels must be finite")
    value_counts = (np.unique(values, return_counts=True) for values in columns)
    return [
        _compress_sketch(max_bins, _QuantileSketch(values, np.log1p(counts)))
        for values, counts in value_counts
    ]


def _merge_sketches(
    max_bins: int, first: list[_QuantileSketch], second: list[_QuantileSketch]
) -> list[_QuantileSketch]:
    return list(map(partial(_compress_sketch, max_bins), first, second))


def _compress_sketch(max_bins: int, *summaries: _QuantileSketch) -> _QuantileSketch:
    """Merge sketches into at most ``max_bins`` values evenly spaced by weight, including the min and max."""
    all_values, weights, compressed_flags = zip(*summaries)
    values, inverse = np.unique(np.concatenate(all_values), return_inverse=True)
    cum_weights = np.cumsum(np.bincount(inverse, np.concatenate(weights)))
    if exceeds_max_bins := len(values) > max_bins:
        sample_idx = np.unique(
            np.searchsorted(cum_weights, np.linspace(0, cum_weights[-1], max_bins))
        )
        values = values[sample_idx]
        cum_weights = cum_weights[sample_idx]
    return _QuantileSketch(
        values,
        np.diff(cum_weights, prepend=0),
        exceeds_max_bins or any(compressed_flags),
    )
