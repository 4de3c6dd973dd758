"""Batched in-memory n-gram counting within a task, using a HAT-trie (Askitis and Sinha, 2007).

An n-gram is packed into one 64-bit key: its word ids from the highest bits down, padded with id 0. A few
trie nodes route keys by word id to hash containers, each small enough to fit in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Parallel arrays of keys and counts.
Entries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KeyLayout:
    """The bit layout for packing up to ``n_words`` word ids into one key."""

    n_words: int

    @property
    def n_ids(self) -> int:
        """The number of representable word ids, including the padding id."""
        return 1 << self._bits

    def shift(self, place: int) -> int:
        """Return the bit offset of the word id at zero-based position ``place``."""
        return self._bits * (self.n_words - 1 - place)

    def word(self, keys: np.ndarray, place: int) -> np.ndarray:
        """Extract the word id at position ``place`` from each key."""
        return (keys >> self.shift(place)) & (self.n_ids - 1)

    def unpack(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Unpack keys into one array of word ids per position."""
        return (self.word(keys, place) for place in range(self.n_words))

    def pack(self, ids: Iterable[np.ndarray]) -> np.ndarray:
        """Pack one array of word ids per position into keys, padding any remaining positions."""
        return sum(column << self.shift(place) for place, column in enumerate(ids))

    @property
    def _bits(self) -> int:
        return 63 // max(self.n_words, 2)


class Container:
    """A linear-probing hash table with a maximum load factor of 0.5. Key 0 marks an empty slot."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, room: int = 0) -> None:
        self._bits = (2 * (len(keys) + room) + 1).bit_length()
        self._keys, self._counts = np.zeros((2, 1 << self._bits), np.int64)
        self.size = self.total = 0
        self._insert(keys, counts)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Container:
        """Add counts for distinct keys. Returns this container, or a resized replacement."""
        needs_resize = 2 * (self.size + len(keys)) > len(self._keys)
        container = Container(*self.entries(), room=len(keys)) if needs_resize else self
        container._insert(keys, counts)
        return container

    def entries(self) -> Entries:
        """Return all keys and counts, in arbitrary order."""
        occupied = np.flatnonzero(self._keys)
        return self._keys[occupied], self._counts[occupied]

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.total += int(counts.sum())
        slots = (
            keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
        while len(keys):
            is_free = self._keys[slots] == 0
            # When several keys collide on an empty slot, one write wins and the others keep probing.
            self._keys[slots[is_free]] = keys[is_free]
            is_placed = self._keys[slots] == keys
            self._counts[slots[is_placed]] += counts[is_placed]
            self.size += int(np.count_nonzero(is_free & is_placed))
            pending = np.flatnonzero(~is_placed)
            keys = keys[pending]
            counts = counts[pending]
            slots = (slots[pending] + 1) % len(self._keys)


class HatTrie:
    """A trie node whose children each cover a range of the word ids at position ``place``.

    A container that exceeds ``burst_size`` is split by word id. If all its keys have the same id at
    this position, it bursts into a trie node for the next position.
    """

    def __init__(self, layout: KeyLayout, burst_size: int, place: int = 0) -> None:
        self._layout = layout
        self._burst_size = burst_size
        self._place = place
        self._first_ids = [0]
        self.children: list[HatTrie | Container] = [_empty_container()]

    @property
    def size(self) -> int:
        """The number of distinct n-grams stored."""
        return sum(child.size for child in self.children)

    @property
    def total(self) -> int:
        """The sum of all n-gram counts."""
        return sum(child.total for child in self.children)

    def entries(self) -> Entries:
        """Return all keys and counts, in arbitrary order."""
        return _collect_entries(self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> HatTrie:
        """Add counts for ``keys``, which must be distinct and sorted ascending."""
        bounds = [
            *np.searchsorted(self._layout.word(keys, self._place), self._first_ids),
            len(keys),
        ]
        for index in reversed(np.flatnonzero(np.diff(bounds)).tolist()):
            child_slice = slice(bounds[index], bounds[index + 1])
            child = self.children[index] = self.children[index].add(
                keys[child_slice], counts[child_slice]
            )
            if isinstance(child, Container) and child.size > self._burst_size:
                child_keys, child_counts = child.entries()
                order = np.argsort(child_keys)
                new_children = self._burst(
                    self._first_ids[index], child_keys[order], child_counts[order]
                )
                self._first_ids[index : index + 1], self.children[index : index + 1] = (
                    zip(*new_children)
                )
        return self

    def spill(self, keep: int = 0) -> Entries:
        """Evict whole subtrees until at most ``keep`` n-grams remain, and return the evicted entries.

        Subtrees with the lowest mean count are evicted first, since they benefit least from staying in memory.
        """
        remaining, evicted = self.size, []
        for index in np.argsort(
            [child.total / max(child.size, 1) for child in self.children]
        ):
            evicted.append(self.children[index])
            self.children[index] = _empty_container()
            if (remaining := remaining - evicted[-1].size) <= keep:
                break
        return _collect_entries(evicted)

    def _burst(
        self, first_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> list[tuple]:
        """Split sorted keys into new children, returned as (first word id, child) pairs."""
        if len(keys) <= self._burst_size:
            return [(first_id, Container(keys, counts))]
        ids = self._layout.word(keys, self._place)
        if ids[0] == ids[-1]:
            word_id = int(ids[0])
            node = HatTrie(self._layout, self._burst_size, self._place + 1).add(
                keys, counts
            )
            return [
                (first_id, _empty_container()),
                (word_id, node),
                (word_id + 1, _empty_container()),
            ]
        pivot_id = int(max(ids[len(ids) // 2], ids[0] + 1))
        split_index = np.searchsorted(ids, pivot_id)
        lower = self._burst(first_id, keys[:split_index], counts[:split_index])
        return lower + self._burst(pivot_id, keys[split_index:], counts[split_index:])


def _empty_container() -> Container:
    return Container(*np.zeros((2, 0), np.int64))


def _collect_entries(subtrees: Sequence[HatTrie | Container]) -> Entries:
    keys, counts = zip(*(subtree.entries() for subtree in subtrees))
    return np.concatenate(keys), np.concatenate(counts)
