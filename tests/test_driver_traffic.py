"""Tests for the volume of data sent to the driver during long training runs."""

from types import SimpleNamespace

import numpy as np
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.models import boosting
from shelfcast.models.blocks import Block, Blocks
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.splits import Bins
from shelfcast.models.trees import BinnedExamples


def test_reduce_switches_to_executor_aggregation_after_large_results_with_same_sums(
    spark, monkeypatch
):
    def compute_partial(block):
        return np.random.default_rng(block.number).normal(size=300_000)

    original_collect, result_counts = RDD.collect, []
    packed = Blocks.pack(
        spark.range(800), ["id"], 8, features=F.array("id"), labels=col("id")
    )
    with packed, packed.map(lambda block: block) as mapped:
        monkeypatch.setattr(
            RDD,
            "collect",
            lambda rdd: result_counts.append(len(results := original_collect(rdd)))
            or results,
        )
        sums = [
            blocks.reduce(compute_partial, np.add)
            for blocks in (packed, packed, packed, mapped)
        ]
    assert result_counts == [8, 8, 1, 1] and all(
        np.array_equal(total, sums[0]) for total in sums
    )


def train_high_cardinality_boosted_model():
    """Train on ten features with 8,000 values each; return the model and the number of bins sent per pass."""
    rng = np.random.default_rng(0)
    n_rows = 20_000
    bins_per_pass = []
    features = rng.integers(8000, size=(10, n_rows)) / 8
    bins = Bins([np.arange(8000) / 8] * 10)
    extras = {"fold": np.ones(n_rows), "is_validation": np.zeros(n_rows, bool)}
    block = Block(0, bins.encode(features), features.sum(axis=0), extras)

    def run_pass(map_fn, _):
        results = map_fn(block)
        bins_per_pass.append(
            sum(
                array.shape[1]
                for result in results
                for array in result
                if array.ndim == 2
            )
        )
        return results

    blocks = SimpleNamespace(reduce=lambda map_fn, _: map_fn(block))
    examples = BinnedExamples(None, None, bins, blocks, 2.0**-10, 1, False)
    (fit,) = boosting._add_trees(
        boosting._init_fits(examples, [(BoostingConfig(4, 2, 0.3), 0)]), 4, run_pass
    )
    return fit.model, bins_per_pass


def test_large_histograms_are_computed_lazily_without_changing_trees(monkeypatch):
    lazy_model, bins_per_pass = train_high_cardinality_boosted_model()
    assert max(bins_per_pass) == 80_000
    # Patch __globals__ because a class deserialized from a task has its own copy of the module's constants.
    monkeypatch.setitem(
        boosting._FitState.likely_frontiers.__globals__, "_MAX_LOOKAHEAD_BINS", 10**9
    )
    eager_model, bins_per_pass = train_high_cardinality_boosted_model()
    assert max(bins_per_pass) == 7 * 80_000
    assert lazy_model.trees == eager_model.trees and np.array_equal(
        lazy_model.values, eager_model.values
    )
