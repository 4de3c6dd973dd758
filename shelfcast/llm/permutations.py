"""Keyed pseudorandom permutations of 0 to n - 1, evaluated per index without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, pmod, when, xxhash64

from shelfcast.llm.arrays import splitmix64

_FEISTEL_STEPS, _SWAP_STEPS = 8, 32


def feistel_permute(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indexes`` to their positions in the permutation of ``size`` elements determined by ``key``.

    The Feistel network's domain is the smallest power of four that is at least ``size``. Out-of-range
    results are permuted again until they are in range (cycle-walking), in under four passes on average.
    """
    if len(indexes) and not 0 <= indexes.min() <= indexes.max() < size:
        raise ValueError(f"indexes must lie between 0 and {size - 1}")
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    half_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    positions = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & half_mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)


def swap_or_not_permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``size`` elements determined by ``key``.

    Each round pairs positions around a keyed pivot, and a keyed hash bit decides whether each pair is
    swapped (Hoang, Morris and Rogaway, 2012). The number of rounds is fixed for any size, so the
    permutation can be written as a SQL expression.
    """

    def apply_round(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - position, size)
        return when(
            xxhash64(key, round_index, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(lit(list(range(_SWAP_STEPS))), index.cast("long"), apply_round)
