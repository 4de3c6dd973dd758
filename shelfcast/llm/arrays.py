"""Helpers for processing Arrow batches as NumPy views, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective pseudorandom hash of 64-bit integers."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def iter_bounded_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield row slices of a string or list array, each covering at most ``max_size`` bytes or elements.

    An oversized value is never split and gets its own slice. An empty array yields one empty slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    start = 0
    while True:
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        if (start := stop) >= len(values):
            return


def map_slices(
    function: Callable[[pa.Array], pa.Array], values: pa.Array, max_size: int
) -> pa.Array:
    """Apply a row-wise function one slice at a time to bound its memory usage."""
    return pa.concat_arrays(
        [function(values[rows]) for rows in iter_bounded_slices(values, max_size)]
    )


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the texts, each followed by ``terminator``, and their offsets.

    Nulls are treated as empty strings.
    """
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (terminator, b"")
    )
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), suffix, separator, null_handling="replace"
    )
    offsets = sizes_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Each text in ``data`` is newline-terminated, and ``text_offsets`` holds their start offsets.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
        """Tokenize texts into maximal runs of word bytes. ``is_word_byte`` must exclude the newline byte."""
        data, text_offsets = flatten_to_bytes(texts, b"\n")
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, text_offsets, in_word, boundaries[::2], boundaries[1::2])

    @cached_property
    def first_words(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first_words)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an id per word and the vocabulary those ids index."""
        words = binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)
