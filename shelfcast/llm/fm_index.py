"""A word-level FM-index for one shard, using a wavelet tree and a sampled suffix array."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets, ranges

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6]
            & (_LOW_BIT_MASKS[positions & 63] + np.uint64(1))
        ) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree in matrix layout: each level stores the bits of all its nodes in one vector.

    Levels split on the least significant bit first, so the leaves are in sorted order. Descending
    from a position to a symbol's leaf therefore gives the count of all smaller symbols plus the
    symbol's rank at that position, which is the last-to-first (LF) mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping at ``positions`` for ``symbols``, which default to the symbols stored there."""
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols & (1 << level)
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A phrase search index over positive integers. Stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray, sample_every: int) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for each row of ``phrases``.

        Returns the indices of the matching rows, and the start and length of each one's suffix array range.
        """
        candidates = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            bounds = self._preceding.descend(bounds, symbols[candidates])
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return candidates, bounds[0], bounds[1] - bounds[0]

    def locate(self, first_suffixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Resolve suffix array ranges to text positions by LF-mapping each suffix back to a sampled one."""
        suffixes = ranges(first_suffixes, counts)
        positions = np.empty_like(suffixes)
        pending = np.arange(len(suffixes))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[suffixes]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffixes[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffixes = self._preceding.descend(suffixes[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique 0 sentinel.

    The first sort compares as many symbols as fit in one integer. Each later pass doubles the
    prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(62 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]

    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    positions = tied = np.arange(size, dtype=np.int32)
    while len(tied):
        order = np.argsort(keys, kind="quicksort" if len(tied) == size else "stable")
        tied, keys = tied[order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        groups = np.maximum.accumulate(positions * is_group_start)
        suffix_array[positions], ranks[tied] = tied, groups
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        tied = tied[is_tied]
        keys = groups[is_tied].astype(np.int64) * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
