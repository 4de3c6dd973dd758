"""Test the cache size and shuffle cost of packing rows into blocks."""

from operator import add

import numpy as np
from pyspark.sql import GroupedData
from pyspark.sql.functions import array, col

from shelfcast.models.blocks import Blocks
from tests.support import get_physical_plan


def pack(spark):
    features = array(
        *((col("id") % modulus).cast("double") for modulus in range(2, 12))
    )
    return Blocks.pack(
        spark.range(40_000), ["id"], 2, features=features, labels=col("id")
    )


def test_new_blocks_are_cached_compressed_and_round_trip_losslessly(spark):
    with pack(spark) as packed:
        blocks = packed.reduce(lambda block: [vars(block)], add)
        n_bytes = packed._pickled.map(len).sum()
    features, labels = (
        np.hstack([block[name] for block in blocks]) for name in ("features", "labels")
    )
    assert sorted(labels) == list(range(40_000)) and n_bytes < features.nbytes / 3
    assert np.array_equal(features, labels % np.arange(2, 12)[:, None])


def test_pack_shuffles_once_and_sorts_by_block_number_first(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow
    captured_dfs = []
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: captured_dfs.append(original_apply(*args)) or captured_dfs[0],
    )
    with pack(spark):
        plan = get_physical_plan(captured_dfs[0])
    assert "Sort [number" in plan and plan.count("Exchange") == 1
