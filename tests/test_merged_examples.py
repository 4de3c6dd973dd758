"""Tests that merging duplicate examples into weighted rows does not change boosting results."""

from operator import add
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfcast.models import boosting
from shelfcast.models.boosting import BoostingConfig
from shelfcast.models.forest import ForestConfig
from shelfcast.models.regressor import FeatureSpec
from shelfcast.models.trees import BinningConfig, binned, get_sample_weights
from shelfcast.operators.scaling import Scaler

DESIGN = FeatureSpec(["id"], ["p01", "p02", "p03"], "p04")
IDENTITY_SCALER = Scaler.identity(DESIGN.columns)


@pytest.fixture(scope="module")
def table():
    """Return sales for slow-moving items, over a third of which have no sales."""
    rng = np.random.default_rng(0)
    units = rng.poisson(rng.gamma(0.3, 3, (6000, 1)), (6000, len(DESIGN.columns)))
    return pd.DataFrame(units, columns=DESIGN.columns).assign(id=range(len(units)))


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table)


def test_merges_duplicate_examples_and_leaves_no_temp_files(spark, table, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    with BoostingConfig(1, 1, 0.1).prepare(rows, DESIGN, IDENTITY_SCALER) as examples:
        weights = examples.blocks.reduce(
            lambda block: get_sample_weights(block).tolist(), add
        )
        with pytest.raises(ValueError, match="merged"):
            ForestConfig(1).fit(examples)
    assert sorted(weights) == sorted(table.value_counts(DESIGN.columns))
    assert max(weights) > len(table) / 3 and len(weights) < len(table) / 4
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


@pytest.mark.parametrize(
    "settings, binning",
    [
        (BoostingConfig(12, 3, 0.3), BinningConfig()),
        (BoostingConfig(60, 2, 0.5, seed=4, patience=2), BinningConfig()),
        (BoostingConfig(3, 2, 0.3), BinningConfig(max_bins=6, block_rows=(300, 1000))),
    ],
)
def test_merging_preserves_trees_and_error_metrics(
    rows, monkeypatch, settings, binning
):
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", settings.n_trees - 1)
    train_df = rows.where("id % 5 > 0")
    test_df = rows.where("id % 5 = 0")
    with binned(
        train_df, DESIGN, IDENTITY_SCALER, seed=settings.seed, test=test_df
    ) as examples:
        expected = settings.fit(examples)
    with settings.prepare(
        train_df, DESIGN, IDENTITY_SCALER, binning, test_df
    ) as examples:
        merged = settings.fit(examples)
        assert (
            (examples.blocks.count > 1)
            == bool(examples.bins.coarse)
            == (binning != BinningConfig())
        )
    assert (merged.mean, merged.trees) == (expected.mean, expected.trees)
    assert np.array_equal(
        [merged.sizes, merged.values], [expected.sizes, expected.values]
    )
    assert (merged.n_training + merged.n_validation, merged.n_held_out) == (4800, 1200)
    for metric in ("training_mse", "validation_mse", "held_out_mse"):
        assert getattr(merged, metric) == pytest.approx(getattr(expected, metric))
