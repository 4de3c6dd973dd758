"""Exact per-language counts of all short phrases (n-grams) in a corpus.

Each task counts phrases in HAT-tries. At its memory limit it spills whole subtrees to the shuffle, as
one sorted run per prefix partition, and the runs of each partition are then merged. Word IDs are
task-local and each run includes its own dictionary, so no vocabulary is joined or broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from shelfcast.functions.numbers import hash_uniform
from shelfcast.llm.arrays import (
    TokenizedTexts,
    binary_array,
    iter_bounded_slices,
    build_byte_mask,
    flatten_to_bytes,
    splitmix64,
)
from shelfcast.llm.hat_trie import Entries, HatTrie, KeyLayout
from shelfcast.operators.sizing import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# A phrase never crosses a phrase break. Word breaks separate the words within a phrase.
PHRASE_BREAKS = b".,;:!?\n\v\f\r"
WORD_BREAKS = b" \t"

# Fraction of texts sampled to detect hot prefixes, and the maximum number of hot prefixes sent to tasks.
_PROBE_SHARE, _MAX_CROWDED = 0.005, 65_536
_PARTITIONS_PER_TASK, _SLICE_BYTES = 4, 4 << 20

_IS_WORD_BYTE = ~build_byte_mask(PHRASE_BREAKS + WORD_BREAKS)
_IS_PHRASE_BREAK = build_byte_mask(PHRASE_BREAKS)
_WORD_TAIL_PATTERN = re.compile(b"[^" + re.escape(PHRASE_BREAKS + WORD_BREAKS) + b"]*")

# Maximum dictionary size per run (word indexes are uint16), and the number of phrases encoded per batch.
_RUN_WORDS, _PHRASES_AT_ONCE = 1 << 16, 1 << 16

_MERGED_SCHEMA = "lang string, phrase binary, n_words int, count long"


@dataclass(frozen=True)
class MemoryConfig:
    """Per-task memory limits. These settings do not affect the resulting counts.

    Text is read ``chunk_bytes`` at a time, regardless of document length. A trie container bursts above
    ``burst_size`` phrases and a task spills above ``max_phrases``. There is one prefix partition per
    ``partition_bytes`` of text.
    """

    chunk_bytes: int = 1 << 19
    burst_size: int = 1 << 15
    max_phrases: int = 1_000_000
    partition_bytes: int = 8 << 20


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions phrases by their shortest prefix whose hash is not a hot prefix (``crowded``).

    The subtree of a typical word stays in one partition, while that of a very frequent word or
    bigram is split by the next word to avoid skew.
    """

    count: int
    crowded: np.ndarray

    def of(self, ids: Iterator[np.ndarray], word_hashes: np.ndarray) -> np.ndarray:
        """Return the partition of each phrase, given one array of word IDs per position."""
        prefix_hashes = word_hashes[next(ids)]
        for column in ids:
            is_hot = pc.is_in(prefix_hashes, pa.array(self.crowded)).to_numpy(
                zero_copy_only=False
            )
            prefix_hashes[is_hot] = _extend_prefix_hashes(
                prefix_hashes[is_hot], word_hashes[column[is_hot]]
            )
        return prefix_hashes % self.count


def plan_partitions(
    texts_df: DataFrame, max_words: int, memory: MemoryConfig
) -> PrefixPartitioner:
    """Build a partitioner from one scan that measures total text size and samples for hot prefixes."""
    indexed_df = texts_df.withColumn("row", monotonically_increasing_id())
    sampled_text = when(hash_uniform(["row"], "prefixes") < _PROBE_SHARE, col("text"))
    partial_counts_df = indexed_df.select(
        octet_length("text").alias("size"), sampled_text.alias("text")
    ).mapInArrow(
        partial(_sample_prefix_counts, max_words, memory.chunk_bytes),
        "prefix long, n long",
    )
    # About a fifth of a partition's target word count, scaled by the sampling fraction.
    hot_threshold = max(memory.partition_bytes / 32 * _PROBE_SHARE, 2)
    prefix_counts_df = partial_counts_df.groupBy("prefix").agg(F.sum("n").alias("n"))
    hot_prefixes_df = prefix_counts_df.filter(
        isnull("prefix") | (col("n") >= hot_threshold)
    )
    hot_counts = dict(
        hot_prefixes_df.orderBy(desc("n")).limit(_MAX_CROWDED + 1).collect()
    )
    n_bytes = hot_counts.pop(None, None) or 1
    return PrefixPartitioner(
        math.ceil(n_bytes / memory.partition_bytes),
        np.array(list(hot_counts), np.int64),
    )


def count_phrases(
    docs_df: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    memory: MemoryConfig = MemoryConfig(),
) -> DataFrame:
    """Return each ``phrase`` of 1 to ``max_words`` words whose ``count`` per ``lang`` is at least ``min_count``.

    ASCII letters are lowercased, and a phrase is its ``n_words`` words joined by spaces. Overlapping
    occurrences are all counted. The counts of the empty-phrase rows sum to the language's total word count.

    A null language becomes ``und``, and null or empty text has no words. Text is never truncated,
    duplicate rows are each counted, other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= max_words <= 7:
        raise ValueError(f"a phrase has 1 to 7 words, got {max_words}")
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = docs_df.select(language.alias("lang"), col("text").cast("binary"))
    layout = KeyLayout(max_words)
    partitions = plan_partitions(texts_df, max_words, memory)
    payload_schema = ", ".join(
        f"{name} binary" for name in ["words", "counts", *_id_columns(layout)]
    )
    count_fn = partial(_count_partition_phrases, layout, partitions, memory)
    runs_df = texts_df.mapInArrow(
        count_fn, f"lang string, partition long, {payload_schema}"
    )
    n_tasks = max(
        get_shuffle_partitions(docs_df), partitions.count // _PARTITIONS_PER_TASK
    )
    assigned_df = runs_df.withColumn("task", (col("partition") % n_tasks).cast("int"))
    grouped = assigned_df.repartitionById(n_tasks, "task").groupBy(
        "task", "lang", "partition"
    )
    merged_df = grouped.applyInArrow(
        lambda runs: _merge_runs(runs, layout, min_count), _MERGED_SCHEMA
    )
    return merged_df.withColumn("phrase", col("phrase").cast("string"))


@dataclass(frozen=True)
class _Chunk:
    """Consecutive tokens, dictionary-encoded as indexes (``numbers``) into the distinct ``words``.

    The first ``n_seen`` tokens overlap the previous chunk.
    """

    words: list[bytes]
    numbers: np.ndarray
    pieces: np.ndarray
    n_seen: int

    def phrases(self, values: np.ndarray, n_words: int) -> list[np.ndarray]:
        """Look up per-word ``values`` for each new phrase of ``n_words``, returning one array per position."""
        ends = np.arange(max(self.n_seen, n_words - 1), len(self.numbers))
        starts = ends[self.pieces[ends] == self.pieces[ends - (n_words - 1)]] - (
            n_words - 1
        )
        return [values[self.numbers[starts + position]] for position in range(n_words)]


def _iter_chunks(texts: pa.Array, chunk_bytes: int, overlap: int) -> Iterator[_Chunk]:
    """Yield tokenized chunks of about ``chunk_bytes``, each starting with the preceding ``overlap`` words."""
    data, _ = flatten_to_bytes(texts, b"\n")
    start = stop = n_seen = 0
    while stop < len(data):
        stop = _WORD_TAIL_PATTERN.match(
            data.data, min(stop + chunk_bytes, len(data))
        ).end()
        lowercased = pa.array([data[start:stop].tobytes().lower()], pa.large_binary())
        tokens = TokenizedTexts.split(lowercased, _IS_WORD_BYTE)
        token_ids, dictionary = tokens.encode()
        is_break = np.frombuffer(
            tokens.data.tobytes().translate(_IS_PHRASE_BREAK.tobytes()), bool
        )
        segment_ids = np.searchsorted(np.flatnonzero(is_break), tokens.starts)
        yield _Chunk(
            dictionary.to_numpy(zero_copy_only=False).tolist(),
            token_ids,
            segment_ids,
            n_seen,
        )
        n_seen = min(overlap, len(token_ids))
        start = start + tokens.starts[-n_seen] if n_seen else stop


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64).view(np.int64)


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return splitmix64(prefix_hashes).view(np.int64) ^ word_hashes


def _sample_prefix_counts(
    max_words: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield prefix hash counts for the sampled texts, plus the byte size of all texts under a null prefix."""
    schema = pa.schema({"prefix": pa.int64(), "n": pa.int64()})
    for batch in batches:
        yield pa.record_batch(
            [[None], [pc.sum(batch["size"], min_count=0).as_py()]], schema
        )
        for chunk in _iter_chunks(
            batch["text"].drop_null(), chunk_bytes, max_words - 1
        ):
            word_hashes = _hash_words(chunk.words)
            for n_words in range(1, max_words):
                prefix_hashes, *remaining_columns = chunk.phrases(word_hashes, n_words)
                for column in remaining_columns:
                    prefix_hashes = _extend_prefix_hashes(prefix_hashes, column)
                yield pa.record_batch(
                    list(np.unique(prefix_hashes, return_counts=True)), schema
                )


def _count_partition_phrases(
    layout: KeyLayout,
    partitions: PrefixPartitioner,
    memory: MemoryConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count one task's phrases using a trie and a vocabulary per language, and yield the spilled runs."""
    tries = defaultdict(lambda: HatTrie(layout, memory.burst_size))
    vocabularies = defaultdict(lambda: {b"": 0})

    def spill(lang: str, keep: int = 0) -> Iterator[pa.RecordBatch]:
        if tries[lang].size:
            words = pa.array(vocabularies[lang], pa.binary())
            word_hashes = _hash_words(vocabularies[lang])
            spilled = _sort_for_spill(
                tries[lang].spill(keep),
                _rank_by_bytes(words),
                word_hashes,
                layout,
                partitions,
            )
            for start in range(0, len(spilled[0]), _PHRASES_AT_ONCE):
                yield _encode_runs(
                    lang,
                    words,
                    layout,
                    *(array[start:][:_PHRASES_AT_ONCE] for array in spilled),
                )
        if not tries[lang].size:
            del tries[lang], vocabularies[lang]

    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in iter_bounded_slices(input_batch["text"], _SLICE_BYTES)
    ):
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in _iter_chunks(
                texts, min(memory.chunk_bytes, layout.n_ids), layout.n_words - 1
            ):
                if len(vocabularies[lang]) + len(chunk.words) > layout.n_ids:
                    yield from spill(lang)
                vocabulary = vocabularies[lang]
                ids = np.array(
                    [
                        vocabulary.setdefault(word, len(vocabulary))
                        for word in chunk.words
                    ],
                    np.int64,
                )
                keys = [
                    layout.pack(chunk.phrases(ids, n + 1))
                    for n in range(layout.n_words)
                ]
                tries[lang].add(*np.unique(np.concatenate(keys), return_counts=True))
                while sum(map(len, vocabularies.values())) > memory.max_phrases // 2:
                    yield from spill(
                        max(
                            vocabularies,
                            key=lambda language: len(vocabularies[language]),
                        )
                    )
                while sum(trie.size for trie in tries.values()) > memory.max_phrases:
                    largest_lang = max(tries, key=lambda language: tries[language].size)
                    yield from spill(largest_lang, keep=tries[largest_lang].size // 4)
    for lang in list(tries):
        yield from spill(lang)


def _sort_for_spill(
    entries: Entries,
    word_ranks: np.ndarray,
    word_hashes: np.ndarray,
    layout: KeyLayout,
    partitions: PrefixPartitioner,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return partition IDs, keys and counts, sorted by partition and then by ``word_ranks``."""
    keys, counts = entries
    partition_ids = partitions.of(layout.unpack(keys), word_hashes).astype(
        np.min_scalar_type(partitions.count)
    )
    order = np.argsort(
        layout.pack(word_ranks[column] for column in layout.unpack(keys))
    )
    order = order[np.argsort(partition_ids[order], kind="stable")]
    return partition_ids[order], keys[order], counts[order]


def _encode_runs(
    lang: str,
    words: pa.Array,
    layout: KeyLayout,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Encode each run as one row: its word dictionary, its counts and the dictionary indexes per phrase position."""
    partition_positions = np.arange(len(keys)) - np.searchsorted(
        partition_ids, partition_ids
    )
    is_run_start = partition_positions % (_RUN_WORDS // layout.n_words) == 0
    run_ids = np.cumsum(is_run_start)[:, None] - 1
    offsets = np.flatnonzero(np.append(is_run_start, True))
    run_word_keys = run_ids * len(words) + np.column_stack(list(layout.unpack(keys)))
    encoded = pa.array(run_word_keys.ravel()).dictionary_encode()
    dict_run_ids, dict_word_ids = np.divmod(encoded.dictionary.to_numpy(), len(words))
    dict_offsets = np.searchsorted(dict_run_ids, np.arange(len(offsets))).astype(
        np.int32
    )
    local_ids = (
        encoded.indices.to_numpy().reshape(run_word_keys.shape) - dict_offsets[run_ids]
    ).T.astype(np.uint16, "C")
    run_words = pc.binary_join(
        pa.ListArray.from_arrays(dict_offsets, words.take(dict_word_ids)), b" "
    )
    binary_columns = [
        binary_array(values, offsets * values.itemsize).cast(pa.binary())
        for values in (counts, *local_ids)
    ]
    columns = [
        pa.repeat(lang, len(run_words)),
        partition_ids[is_run_start].astype(np.int64),
        run_words,
        *binary_columns,
    ]
    return pa.record_batch(
        columns, ["lang", "partition", "words", "counts", *_id_columns(layout)]
    )


def _id_columns(layout: KeyLayout) -> list[str]:
    return [f"ids_{position}" for position in range(layout.n_words)]


def _rank_by_bytes(words: pa.Array) -> np.ndarray:
    """Return the 0-based rank of each distinct word in byte order."""
    return pc.rank(words).to_numpy().astype(np.int64) - 1


def _merge_runs(runs: pa.Table, layout: KeyLayout, min_count: int) -> pa.Table:
    """Merge the runs of one language and partition, summing their counts. The first row holds the unigram total."""

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(runs[name].to_pylist()), dtype)

    run_words = pc.split_pattern(runs["words"].combine_chunks(), b" ")
    encoded = run_words.flatten().dictionary_encode()
    words = encoded.dictionary.sort()
    word_ranks = _rank_by_bytes(encoded.dictionary).astype(np.int32)[encoded.indices]
    dict_offsets = np.repeat(
        run_words.offsets.to_numpy()[:-1],
        pc.binary_length(runs["counts"]).to_numpy() // 8,
    )
    columns = [
        word_ranks[decode_column(name, np.uint16) + dict_offsets]
        for name in _id_columns(layout)
    ]
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        if (int(keys.max()) + 1) * len(words) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(words) + column
    # Each run is still sorted after remapping to the shared dictionary, so the stable sort only has to merge them.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    totals = np.add.reduceat(decode_column("counts", np.int64)[order], group_starts)
    first_rows = order[group_starts]
    is_word = (pc.binary_length(words).to_numpy() > 0).view(np.int8)
    n_words = sum(is_word[column] for column in columns)[first_rows]
    is_frequent = totals >= min_count
    padded = pc.binary_join_element_wise(
        *(words.take(column[first_rows[is_frequent]]) for column in columns), b" "
    )
    phrases = pc.replace_substring_regex(padded, " +$", "")
    return pa.table(
        {
            "lang": pa.repeat(runs["lang"][0], len(phrases) + 1),
            "phrase": pa.concat_arrays([pa.array([b""]), phrases]),
            "n_words": np.append(0, n_words[is_frequent]).astype(np.int32),
            "count": np.append(totals[n_words == 1].sum(), totals[is_frequent]),
        }
    )
