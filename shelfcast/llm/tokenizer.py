"""Encode text as a binary column of token ids, using a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shelfcast.llm.arrays import (
    binary_array,
    build_byte_mask,
    flatten_to_bytes,
    map_slices,
    sizes_to_offsets,
)
from shelfcast.sources.paths import SharedPath

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization regex that byte-level BPE vocabularies use to split text before merging bytes.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# tiktoken can overflow the stack or be too slow on longer words, so those are encoded piece by piece.
_LONG_WORD_BYTES = 1 << 14
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer backed by a token-to-rank mapping. The id after the highest rank marks end-of-text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a vocabulary file of base64 tokens and ranks, defaulting to the one in ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        vocab_file = SharedPath(spark, path)
        if vocab_file.fingerprint()["bytes"] > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        entries = map(bytes.split, vocab_file.read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """Token id appended to every document."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """Smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the text's token ids followed by ``end_of_text``, as the raw bytes of a ``dtype`` array.

        Null is treated as empty, invalid UTF-8 is replaced with U+FFFD, and special-token strings are
        encoded as ordinary text. The ids match encoding the whole text at once, regardless of text or
        word length.
        """
        broadcast_ranks = spark.sparkContext.broadcast(self.ranks)
        end_of_text = self.end_of_text
        dtype = self.dtype

        @arrow_udf("binary")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(broadcast_ranks.value, end_of_text, dtype)
            for texts in batches:
                yield map_slices(encoder.encode, texts, _SLICE_BYTES)

        return tokenize(make_valid_utf8(text))


class _Encoder:
    """Batch encoder that encodes each distinct word once per slice, which accounts for most of the speedup.

    No pre-tokenized piece crosses the space before a word, so splitting there does not change the ids.
    """

    def __init__(
        self, ranks: dict[bytes, int], end_of_text: int, dtype: np.dtype
    ) -> None:
        self._bpe = tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._ranks = ranks
        self._end_of_text = end_of_text
        self._dtype = dtype
        self._token_sizes = np.zeros(end_of_text, np.int64)
        self._token_sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_to_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        token_stream = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_of_text
        )
        byte_offsets = (
            token_offsets + np.arange(len(token_offsets))
        ) * self._dtype.itemsize
        return binary_array(token_stream.view(np.uint8), byte_offsets).cast(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words that start at a word break are batched with the preceding words."""
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        continues_run = (
            np.isin(starts, _find_word_breaks(data))
            & (np.diff(offsets) > 1)
            & (starts > 0)
        )
        is_run_start = ~continues_run | is_long | np.roll(is_long, 1)
        runs = binary_array(data, offsets[np.append(is_run_start, True)]).cast(
            pa.large_string()
        )
        encoded = [
            (
                self._encode_long_word(run)
                if is_long_word
                else self._bpe.encode_ordinary(run)
            )
            for run, is_long_word in zip(runs.to_pylist(), is_long[is_run_start])
        ]
        ids = pc.list_flatten(
            pa.array(encoded, pa.large_list(pa.from_numpy_dtype(self._dtype)))
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids.to_numpy()]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_long_word(self, word: str) -> list[int]:
        @cache
        def encode_piece(piece: str) -> list[int]:
            is_long = len(piece) > _LONG_WORD_BYTES
            return (
                _byte_pair_encode(piece.encode(), self._ranks)
                if is_long
                else self._bpe.encode_ordinary(piece)
            )

        return [
            token
            for piece in regex.finditer(PRETOKENIZE_PATTERN, word)
            for token in encode_piece(piece[0])
        ]


def _byte_pair_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply byte-pair encoding in O(n log n), merging the lowest-rank adjacent pair first (leftmost on ties)."""
    size, heap = len(piece), []
    # Linked list of tokens by start offset: the token's end (0 if none starts there) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and ends[start] < size
            and (pair := piece[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, start + len(pair)))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if 0 < (middle := ends[start]) < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed to be followed by a non-whitespace character."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[_find_word_breaks(data)] = True
    return np.flatnonzero(is_boundary)
