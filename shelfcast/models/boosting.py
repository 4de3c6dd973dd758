"""Gradient-boosted regression trees with squared error loss.

Every tree is grown from the current residuals of all training examples, with exact splits, so
the model is independent of how the examples are partitioned into blocks. Fits on the same examples
share passes. Each fit's residuals are checkpointed every few trees, separately from the features, so a
pass only applies the trees added since the last checkpoint. Duplicate examples always have equal
residuals, so they can be merged into one weighted row.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.blocks import Block, Blocks, ExtraColumns
from shelfcast.models.bundles import RowSelector, take
from shelfcast.models.growth import FrontierQuery, GrowingTree, add_answers, grow_trees
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.splits import (
    Bins,
    Features,
    Split,
    Tree,
    leaf_sums,
    leaves_of,
    find_candidate_splits,
)
from shelfcast.models.trees import (
    TEST_FOLD,
    BinnedExamples,
    BinningConfig,
    Ensemble,
    binned,
    quantize,
    get_sample_weights,
)
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.scratch import temporary_scratch_path

# Number of trees a single fit adds between residual checkpoints. Does not affect the trained model.
TREES_PER_REFRESH = 64

# More blocks per task amortize the fixed cost of a checkpoint sooner. Above this count, the cost is negligible.
_SUFFICIENT_BLOCK_COUNT = 8

# The root pass also computes child histograms for this many top splits from the previous root. If one of
# them is chosen, the pass for the next level is skipped. Does not affect the trained model.
LOOKAHEAD_SPLITS = 6

# At most one lookahead histogram is used, so cap their total number of bins to limit wasted work.
_MAX_LOOKAHEAD_BINS = 32_768

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingConfig:
    """Settings for boosting up to ``n_trees`` trees from the mean label, with learning rate ``rate``.

    Setting ``patience`` enables early stopping on a validation set sampled with ``seed``. Training stops
    once the validation error is not at least ``tolerance`` below any of the previous ``patience`` errors.
    """

    n_trees: int
    max_depth: int
    rate: float
    seed: int = 0
    patience: int | None = None
    tolerance: float = 0.0001

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth) < 1 or not 0 < self.rate <= 1:
            raise ValueError(
                f"boosting needs a tree with a split and a rate in (0, 1], got {self}"
            )
        if self.patience is not None and self.patience < 1:
            raise ValueError(f"patience must be at least 1, got {self.patience}")

    def prepare(
        self,
        training: DataFrame,
        feature_spec: FeatureSpec,
        scaler: Scaler,
        binning: BinningConfig = BinningConfig(),
        test: DataFrame | None = None,
    ) -> AbstractContextManager[BinnedExamples]:
        """Bin examples for a single fit. No folds are needed, so duplicate examples can be merged."""
        split_options = {
            "seed": self.seed,
            "n_folds": 1,
            "validates": self.patience is not None,
        }
        return binned(
            training,
            feature_spec,
            scaler,
            binning,
            test=test,
            merge_equal=True,
            **split_options,
        )

    def fit(
        self, examples: BinnedExamples, held_out_fold: int = TEST_FOLD
    ) -> BoostedTrees:
        """Fit a boosted model on all training examples outside ``held_out_fold``."""
        return fit_boosted_models(examples, [(self, held_out_fold)])[0]


@dataclass
class BoostedTrees:
    """The trees fitted so far, and the mean squared errors on the scaled label after each tree.

    An error is ``None`` if the corresponding set of examples is empty.
    """

    bins: Bins
    mean: float = 0.0
    n_training: int = 0
    n_validation: int = 0
    n_held_out: int = 0
    trees: list[Tree] = field(default_factory=list)
    sizes: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)
    training_mse: list[float] = field(default_factory=list)
    validation_mse: list[float | None] = field(default_factory=list)
    held_out_mse: list[float | None] = field(default_factory=list)

    def ensemble(self, n_trees: int | None = None) -> Ensemble:
        """Return an ensemble of the first ``n_trees`` trees, or of all trees by default."""
        first_n = slice(n_trees)
        return Ensemble(
            self.bins,
            self.mean,
            self.trees[first_n],
            self.sizes[first_n],
            self.values[first_n],
        )


def fit_boosted_models(
    examples: BinnedExamples, fit_specs: Sequence[tuple[BoostingConfig, int]]
) -> list[BoostedTrees]:
    """Fit one model per (config, held-out fold) pair, batching as many fits per pass as capacity allows."""
    fits = _init_fits(examples, fit_specs)
    group_size = examples.bins.trees_per_pass(max(fit.max_depth for fit in fits))
    groups = (
        fits[start : start + group_size] for start in range(0, len(fits), group_size)
    )
    return [model for group in groups for model in _fit_group(examples.blocks, group)]


def _fit_group(blocks: Blocks, group: list[_FitState]) -> list[BoostedTrees]:
    fits = {fit.residuals.name: fit for fit in group}
    current_blocks = blocks
    spark = SparkSession.active()
    with ExitStack() as stack:
        while active := [fit for fit in fits.values() if not fit.is_finished]:
            if any(fit.residuals.pending for fit in active):
                with stack.pop_all():
                    folder_uri = stack.enter_context(temporary_scratch_path(spark)).uri
                    compute_residuals = partial(
                        _compute_residuals, [fit.residuals for fit in active]
                    )
                    current_blocks.save_extras(compute_residuals, folder_uri)
                    current_blocks = stack.enter_context(blocks.with_extras(folder_uri))
                for fit in active:
                    fit.residuals = replace(fit.residuals, pending=())
            task_load = len(active) * min(
                blocks.per_task, max(_SUFFICIENT_BLOCK_COUNT / len(active), 1)
            )
            n_trees = math.ceil(TREES_PER_REFRESH / math.sqrt(task_load))
            for fit in current_blocks.run(partial(_add_trees, active, n_trees)):
                fits[fit.residuals.name] = fit
                losses = list(enumerate(fit.model.training_mse, start=1))
                for tree_number, loss in losses[-len(fit.residuals.pending) :]:
                    log.info(
                        "%s, tree %d: training MSE %.6g",
                        fit.residuals.name,
                        tree_number,
                        loss,
                    )
    return [fit.model for fit in fits.values()]


@dataclass(frozen=True)
class _ResidualSpec:
    """The per-fit state sent to tasks: which examples the fit uses and how to compute their residuals."""

    name: str
    held_out_fold: int
    validates: bool
    mean: float = 0.0
    pending: tuple[tuple[Tree, np.ndarray], ...] = ()

    def parts(self, block: Block) -> list[np.ndarray]:
        """Return boolean masks for the training, validation and held-out examples."""
        folds = block.extras["fold"]
        is_validation = block.extras["is_validation"] & self.validates
        in_training_folds = (folds != self.held_out_fold) & (folds != TEST_FOLD)
        return [
            in_training_folds & ~is_validation,
            in_training_folds & is_validation,
            folds == self.held_out_fold,
        ]

    def used(self, block: Block) -> np.ndarray:
        return self.parts(block)[0]

    def targets(
        self, block: Block, rows: RowSelector, codes: Features
    ) -> tuple[np.ndarray | None, np.ndarray]:
        weights = block.extras["weight"][rows] if "weight" in block.extras else None
        return weights, self.of(block, rows, codes)

    def of(self, block: Block, rows: RowSelector, codes: Features) -> np.ndarray:
        """Return the current residuals of ``rows``, whose binned features are ``codes``."""
        residuals = (
            block.extras[self.name][rows]
            if self.name in block.extras
            else block.labels[rows] - self.mean
        )
        return residuals - leaf_sums(codes, self.pending) if self.pending else residuals


@dataclass(frozen=True)
class _PrecomputedSample:
    """A sample of one block, computed once and reused by all queries in a pass."""

    is_used: np.ndarray
    values_of: Callable[[RowSelector], np.ndarray]

    def used(self, block: Block) -> np.ndarray:
        return self.is_used

    def targets(
        self, block: Block, rows: RowSelector, codes: Features
    ) -> tuple[np.ndarray | None, np.ndarray]:
        return (
            block.extras["weight"][rows] if "weight" in block.extras else None
        ), self.values_of(rows)


@dataclass(frozen=True)
class _RootDeltaQuery:
    """A query for the change in the root histogram caused by the latest tree, with leaf ``values``.

    Most examples fall in the ``largest`` leaf. The effect of shifting all residuals by that leaf's value can be
    derived from the weights, so only the other examples are aggregated. Updating sums of squares this way
    would accumulate rounding error, so histograms of coarse features are recomputed in full.
    """

    root: FrontierQuery
    tree: Tree
    values: np.ndarray
    largest: int

    def answer(self, block: Block, residuals: _PrecomputedSample) -> list[np.ndarray]:
        leaves = leaves_of(block.features, self.tree)
        deltas = self.values[self.largest] - self.values
        delta_sample = _PrecomputedSample(
            residuals.is_used & (leaves != self.largest),
            lambda rows: deltas[take(leaves, rows)],
        )
        (histogram,), bundles = self.root.answer(None, residuals), self.root.bundles_of(
            block
        )
        for is_coarse, sample in ((False, delta_sample), (True, residuals)):
            if selected_bundles := [
                bundle for bundle in bundles if bundle.is_coarse == is_coarse
            ]:
                histogram += self.root.answer(
                    replace(block, bundles=selected_bundles), sample
                )[0]
        return [histogram]

    def applied_to(self, before: np.ndarray, delta: np.ndarray) -> np.ndarray:
        is_coarse = np.isin(range(len(self.root.sizes)), self.root.coarse).repeat(
            self.root.sizes
        )
        shifted_sums = np.where(
            is_coarse, 0, before[1] - self.values[self.largest] * before[0]
        )
        return np.vstack([before[0], shifted_sums + delta[1], delta[2:]])


@dataclass
class _FitState:
    """The state of a fit in progress. ``root`` is the histogram of its current residuals, once computed.

    ``ahead`` holds the next level's lookahead histograms for candidate root splits.
    """

    n_trees: int
    max_depth: int
    rate: float
    patience: int | None
    tolerance: float
    label_step: float
    model: BoostedTrees
    residuals: _ResidualSpec
    root: np.ndarray | None = None
    ahead: dict[Split, list[np.ndarray]] = field(default_factory=dict)

    @property
    def is_finished(self) -> bool:
        model = self.model
        if model.n_validation and len(model.trees) > self.patience:
            *previous_errors, latest_error = model.validation_mse[-self.patience - 1 :]
            if latest_error + self.tolerance >= max(previous_errors):
                return True
        return len(model.trees) >= self.n_trees or not model.n_training

    def root_question(self) -> FrontierQuery | _RootDeltaQuery:
        """Build the root histogram query. All roots have the same examples, so weights are computed only once."""
        root_query = FrontierQuery.of(self.model.bins)
        if self.root is None:
            return root_query
        tree, values = self.residuals.pending[-1]
        largest_leaf = int(self.model.sizes[-1][len(tree) :].argmax())
        return _RootDeltaQuery(
            replace(root_query, has_weights=True), tree, values, largest_leaf
        )

    def likely_frontiers(self, count: int) -> dict[Split, FrontierQuery]:
        """Build lookahead queries. Weights under a split never change, so those from the last pass are reused."""
        count = min(count, _MAX_LOOKAHEAD_BINS // sum(self.model.bins.sizes))
        if self.root is None or self.max_depth == 1 or not count:
            return {}
        candidates = find_candidate_splits(self.model.bins, self.root, count)
        return {
            split: replace(
                FrontierQuery.of(self.model.bins, [split], [leaves]),
                has_weights=split in self.ahead,
            )
            for split, leaves in candidates.items()
        }

    def look_ahead(self, results: dict[Split, list[np.ndarray]]) -> None:
        self.ahead = {
            split: [
                (
                    np.vstack([self.ahead[split][0][0], histogram[1:]])
                    if split in self.ahead
                    else histogram
                )
            ]
            for split, (histogram,) in results.items()
        }

    def add(self, tree: GrowingTree) -> None:
        sizes, sums = np.concatenate(tree.totals).T
        values = quantize(self.rate * sums / np.maximum(sizes, 1), self.label_step)
        self.model.trees.append(tree.splits)
        self.model.sizes.append(sizes)
        self.model.values.append(values)
        pending_tree = (
            self.model.bins.encode_tree(tree.splits),
            values[len(tree.splits) :],
        )
        self.residuals = replace(
            self.residuals, pending=(*self.residuals.pending, pending_tree)
        )

    def record(self, squared_errors: np.ndarray) -> None:
        model = self.model
        sizes = model.n_training, model.n_validation, model.n_held_out
        training_mse, validation_mse, held_out_mse = (
            error / size if size else None
            for error, size in zip(squared_errors.tolist(), sizes)
        )
        # Training error cannot increase, so clamp any rise caused by floating-point rounding.
        model.training_mse.append(min([training_mse, *model.training_mse[-1:]]))
        model.validation_mse.append(validation_mse)
        model.held_out_mse.append(held_out_mse)


def _init_fits(
    examples: BinnedExamples, fit_specs: Sequence[tuple[BoostingConfig, int]]
) -> list[_FitState]:
    """Initialize each fit with its example counts and mean label."""
    residual_specs = [
        _ResidualSpec(f"fit {fit_number}", fold, config.patience is not None)
        for fit_number, (config, fold) in enumerate(fit_specs, start=1)
    ]

    def compute_totals(block: Block) -> np.ndarray:
        masks = np.array([spec.parts(block) for spec in residual_specs])
        weights = get_sample_weights(block)
        return np.column_stack(
            [masks @ weights, masks[:, 0] @ (weights * block.labels)]
        )

    totals = examples.blocks.reduce(compute_totals, np.add)
    fits = []
    for index, ((config, _), spec) in enumerate(zip(fit_specs, residual_specs)):
        *sizes, label_sum = np.zeros(4) if totals is None else totals[index]
        mean = float(quantize(label_sum / max(sizes[0], 1), examples.label_step))
        model = BoostedTrees(examples.bins, mean, *map(int, sizes))
        hyperparams = (
            config.n_trees,
            config.max_depth,
            config.rate,
            config.patience,
            config.tolerance,
        )
        fits.append(
            _FitState(
                *hyperparams, examples.label_step, model, replace(spec, mean=mean)
            )
        )
    return fits


def _add_trees(
    fits: list[_FitState], n_trees: int, run_pass: Callable
) -> list[_FitState]:
    """Add up to ``n_trees`` trees to each fit, growing one tree per fit in each iteration."""

    def update_root_stats(selected_fits: list[_FitState]) -> None:
        lookahead_queries = [
            fit.likely_frontiers(LOOKAHEAD_SPLITS // len(selected_fits))
            for fit in selected_fits
        ]
        queries = [
            (fit.residuals, [fit.root_question(), *frontiers.values()])
            for fit, frontiers in zip(selected_fits, lookahead_queries)
        ]
        results = iter(run_pass(partial(_compute_root_stats, queries), add_answers))
        for fit, frontiers, (_, (root_query, *_)) in zip(
            selected_fits, lookahead_queries, queries
        ):
            (squared_errors,), (root_histogram,) = next(results), next(results)
            fit.root = (
                root_histogram
                if fit.root is None
                else root_query.applied_to(fit.root, root_histogram)
            )
            fit.look_ahead(dict(zip(frontiers, results)))
            if fit.model.trees:
                fit.record(squared_errors)

    if new_fits := [fit for fit in fits if fit.root is None]:
        update_root_stats(new_fits)
    for _ in range(n_trees):
        growing = [
            (fit, GrowingTree(fit.model.bins, fit.max_depth))
            for fit in fits
            if not fit.is_finished
        ]
        if not growing:
            break
        for fit, tree in growing:
            tree.take([fit.root])
            if tree.splits and tree.splits[0] in fit.ahead:
                tree.take(fit.ahead[tree.splits[0]])
        grow_trees([(tree, fit.residuals) for fit, tree in growing], run_pass)
        for fit, tree in growing:
            fit.add(tree)
        update_root_stats([fit for fit, _ in growing])
    return fits


def _compute_root_stats(
    questions: list[tuple[_ResidualSpec, list]], block: Block
) -> list[list]:
    """Return each fit's training, validation and held-out squared errors, followed by its frontier histograms."""
    results, weights = [], get_sample_weights(block)
    for spec, frontiers in questions:
        masks = spec.parts(block)
        residuals = spec.of(block, slice(None), block.features)
        results.append([np.array(masks) @ (weights * residuals**2)])
        sample = _PrecomputedSample(masks[0], partial(take, residuals))
        results += [frontier.answer(block, sample) for frontier in frontiers]
    return results


def _compute_residuals(fits: list[_ResidualSpec], block: Block) -> ExtraColumns:
    return {spec.name: spec.of(block, slice(None), block.features) for spec in fits}
