"""Keep one representative per group of duplicate documents, without shuffling the unique texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.operators.joins import balanced_join
from shelfcast.operators.sizing import is_small
from shelfcast.sources.scratch import materialize

# Size, in 64-bit words, of the Bloom filter that flags candidate documents for removal.
_FILTER_WORDS = 1 << 21


def keep_representatives(
    docs: DataFrame, key: Column, duplicates: DataFrame
) -> DataFrame:
    """Deduplicate ``docs``, leaving all columns of the remaining rows unchanged.

    The ``own`` column of ``duplicates`` lists each ``key`` with at least one row to remove. All rows with
    that key are dropped, except that one is kept if the key is marked ``is_leader`` for its group.
    """
    rows = docs.select(key.alias("own"), struct("*").alias("row"))
    deduplicated = _anti_join_keys(rows, materialize(duplicates.select("own")))
    if not (leader_keys := duplicates.filter("is_leader").select("own")).isEmpty():
        leader_rows = balanced_join(
            rows, materialize(leader_keys), ["own"], "left_semi"
        )
        deduplicated = deduplicated.union(leader_rows.dropDuplicates(["own"]))
    return deduplicated.select("row.*")


def _anti_join_keys(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``excluded_keys`` on ``own``, shuffling as few rows as possible.

    If the keys are too large to broadcast, they are hashed into a Bloom filter of bounded size. Rows that
    miss the filter bypass the anti-join, so only possible matches are shuffled.
    """
    if is_small(excluded_keys):
        return rows.join(broadcast(excluded_keys), "own", "left_anti")
    word_index = pmod(xxhash64("own"), lit(_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(own) >>> {shift} & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = broadcast(
        excluded_keys.groupBy(word_index.alias("word")).agg(
            bit_or(bitmask).alias("marks")
        )
    )
    is_candidate = col("marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    probed = rows.withColumn("word", word_index).join(bloom_filter, "word", "left")
    unmatched, candidates = (
        probed.filter(cond).select(rows.columns)
        for cond in (~is_candidate, is_candidate)
    )
    return unmatched.union(
        balanced_join(candidates, excluded_keys, ["own"], "left_anti")
    )
