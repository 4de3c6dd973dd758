"""Benchmark decontamination by searching an FM-index of each training shard for benchmark n-grams.

Each task splits its documents into shards, indexes each shard and searches it for every benchmark
window, so the corpus is scanned once and never shuffled. The benchmark is split into size-bounded blocks.
The last block is broadcast; any others are written to shared storage and streamed for each shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, size, struct

from shelfcast.llm.arrays import (
    TokenizedTexts,
    build_byte_mask,
    map_slices,
    sizes_to_offsets,
    ranges,
)
from shelfcast.llm.fm_index import FmIndex
from shelfcast.llm.offsets import iter_broadcast_blocks
from shelfcast.llm.texts import replace_spans
from shelfcast.sources.scratch import scratch_folder

_IS_WORD_BYTE = build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)

# Document separator. The index reserves 0 as its sentinel, and all higher symbols are words.
_DOCUMENT_END = 1

_WINDOW_BATCH_SIZE = 1 << 17
_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Decontamination settings. Only ``window_words`` affects results; the rest trade memory for time."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    benchmark_block_bytes: int = 8 << 20
    sample_every: int = 16

    def __post_init__(self) -> None:
        if (
            min(
                self.window_words,
                self.shard_bytes,
                self.benchmark_block_bytes,
                self.sample_every,
            )
            < 1
        ):
            raise ValueError("all settings must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids`` (sorted
    strings) and ``spans``. Overlapping and adjacent matches are merged into one span, which has
    end-exclusive word and code point ranges.

    Null and empty texts have no words, in either input. Duplicate documents each produce a row,
    duplicate item ids are listed once, and an item with a null id can match but is not listed.
    An empty benchmark matches nothing, and empty ``docs`` return no rows. A document larger than
    ``shard_bytes`` becomes its own shard and is not split. Other columns are ignored.
    """
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span.end_word - span.first_word
    )
    matches = _match_benchmark(docs.select("doc_id", "text"), benchmark, settings)
    return matches.select(
        "row.doc_id", "n_words", n_hit.cast("long").alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows with no contaminated spans, with all columns unchanged."""
    return (
        _match_benchmark(docs, benchmark, settings)
        .filter(size("spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return all rows with contaminated spans removed from ``text``. Other columns are unchanged."""
    clean_text = replace_spans(col("row.text"), col("spans"), lambda _: lit(""))
    clean_row = col("row").withField("text", clean_text)
    return (
        _match_benchmark(docs, benchmark, settings)
        .select(clean_row.alias("row"))
        .select("row.*")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``n_words``, ``item_ids`` and ``spans``."""
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text")
    folder, block_uris = scratch_folder(spark), []
    for block, is_last in iter_broadcast_blocks(items, settings.benchmark_block_bytes):
        fields = _BenchmarkWindows.fields_of(block, settings.window_words)
        if not is_last:
            (path := folder / f"block-{len(block_uris)}").write_bytes(
                pickle.dumps(fields)
            )
            block_uris.append(path.uri)
    last_block = spark.sparkContext.broadcast(fields)

    def load_blocks() -> Iterator[_BenchmarkWindows]:
        for filesystem, block_path in map(FileSystem.from_uri, block_uris):
            with filesystem.open_input_stream(block_path) as file:
                yield _BenchmarkWindows(**pickle.loads(file.read()))
        yield _BenchmarkWindows(**last_block.value)

    @arrow_udf(f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}")
    def search_shards(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda shard: _match_shard(shard, load_blocks(), settings),
            texts,
            settings.shard_bytes,
        )

    # The UDF is deterministic, but marking it nondeterministic stops a downstream filter from re-evaluating it.
    findings = search_shards.asNondeterministic()("text").alias("findings")
    return docs.select(struct("*").alias("row"), findings).select("row", "findings.*")


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The windows of one benchmark block. Window ``i`` is ``words[starts[i]:][:lengths[i]]``, from ``items[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @staticmethod
    def fields_of(block: pa.Table, window_words: int) -> dict:
        """Build the fields as plain arrays, so an executor can deserialize them without this package."""
        tokens = TokenizedTexts.split(
            pc.ascii_lower(block["text"].combine_chunks()), _IS_WORD_BYTE
        )
        word_ids, vocabulary = tokens.encode()
        lengths = np.minimum(tokens.counts, window_words)
        n_windows = np.where(lengths > 0, tokens.counts - lengths + 1, 0)
        item_ids = pc.unique(block["item_id"]).sort()
        items = pc.index_in(block["item_id"], item_ids).to_numpy()
        return {
            "vocabulary": vocabulary,
            "words": word_ids,
            "starts": ranges(tokens.first_words[:-1], n_windows).astype(np.int32),
            "lengths": np.repeat(lengths, n_windows).astype(np.int32),
            "items": np.repeat(items, n_windows),
            "item_ids": item_ids,
        }

    def phrases(
        self, shard_vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length windows encoded as shard symbols, with their item indices.

        Windows containing a word outside the shard's vocabulary cannot match and are skipped.
        """
        word_ids = (
            pc.index_in(shard_vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        word_to_symbol = np.zeros(len(self.vocabulary), np.int32)
        word_to_symbol[word_ids[word_ids >= 0]] = (
            np.flatnonzero(word_ids >= 0) + _DOCUMENT_END + 1
        )
        symbols = word_to_symbol[self.words]
        n_missing_before = sizes_to_offsets(symbols == 0)
        is_candidate = (
            n_missing_before[self.starts + self.lengths]
            == n_missing_before[self.starts]
        )
        for length in np.unique(self.lengths[is_candidate]):
            candidates = np.flatnonzero(is_candidate & (self.lengths == length))
            for batch in np.split(
                candidates,
                range(_WINDOW_BATCH_SIZE, len(candidates), _WINDOW_BATCH_SIZE),
            ):
                yield symbols[self.starts[batch, None] + np.arange(length)], self.items[
                    batch
                ]


def _match_shard(
    texts: pa.Array,
    blocks: Iterable[_BenchmarkWindows],
    settings: DecontaminationConfig,
) -> pa.Array:
    tokens = TokenizedTexts.split(pc.ascii_lower(texts), _IS_WORD_BYTE)
    word_ids, vocabulary = tokens.encode()
    symbols = np.insert(
        word_ids + _DOCUMENT_END + 1, tokens.first_words[1:], _DOCUMENT_END
    )
    document_ends = tokens.first_words[1:] + np.arange(len(texts))
    index = FmIndex(symbols, settings.sample_every)

    coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
    block_matches = []
    for windows in blocks:
        pairs = np.empty(0, np.int64)
        for phrases, items in windows.phrases(vocabulary):
            matched, first_suffixes, counts = index.search(phrases)
            # Duplicate windows share a suffix range, so locate each range only once.
            first_suffixes, first_indices, ngram_ids = np.unique(
                first_suffixes, return_index=True, return_inverse=True
            )
            positions = index.locate(first_suffixes, counts[first_indices])
            documents = np.searchsorted(document_ends, positions)
            coverage_deltas[positions - documents] += 1
            coverage_deltas[positions - documents + phrases.shape[1]] -= 1
            pairs = np.union1d(
                pairs,
                _join_documents_to_items(
                    documents, counts[first_indices], ngram_ids, items[matched]
                ),
            )
        documents, items = _unpack_pairs(pairs)
        block_matches.append(
            pa.table({"document": documents, "item_id": windows.item_ids.take(items)})
        )

    grouped = (
        pa.concat_tables(block_matches)
        .drop_null()
        .group_by(["document", "item_id"], use_threads=False)
    )
    documents, items = grouped.aggregate([]).sort_by(
        [("document", "ascending"), ("item_id", "ascending")]
    )
    item_ids = _group_by_document(
        items.combine_chunks(), documents.to_numpy(), len(texts)
    )
    spans = _merge_hits_into_spans(tokens, np.cumsum(coverage_deltas[:-1]) > 0)
    return pa.StructArray.from_arrays(
        [tokens.counts, item_ids, spans], ["n_words", "item_ids", "spans"]
    )


def _join_documents_to_items(
    documents: np.ndarray, counts: np.ndarray, ngram_ids: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Join documents to benchmark items on n-gram id and return packed (document, item) pairs.

    ``documents`` has ``counts[k]`` entries for n-gram ``k``; ``ngram_ids`` and ``items`` have one per window.
    """
    doc_ngram_ids = np.repeat(np.arange(len(counts)), counts)
    doc_ngram_ids, documents = _unpack_pairs(
        np.unique(_pack_pairs(doc_ngram_ids, documents))
    )
    ngram_ids, items = _unpack_pairs(np.unique(_pack_pairs(ngram_ids, items)))
    low, high = np.searchsorted(doc_ngram_ids, [ngram_ids, ngram_ids + 1])
    return _pack_pairs(documents[ranges(low, high - low)], np.repeat(items, high - low))


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major.astype(np.int64) << 32 | minor


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << 32)


def _merge_hits_into_spans(tokens: TokenizedTexts, is_hit: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into maximal spans within each document."""
    hits = np.flatnonzero(is_hit)
    documents = np.searchsorted(tokens.first_words, hits, "right") - 1
    is_span_start = np.diff(hits + documents, prepend=-2) > 1
    first_hits = hits[is_span_start]
    last_hits = hits[np.roll(is_span_start, -1)]
    documents = documents[is_span_start]
    word_range = np.array([first_hits, last_hits + 1]) - tokens.first_words[documents]
    doc_starts, *span_bounds = tokens.code_points_before(
        np.array(
            [
                tokens.text_offsets[documents],
                tokens.starts[first_hits],
                tokens.ends[last_hits],
            ]
        )
    )
    fields = [
        values.astype(np.int32) for values in (*word_range, *(span_bounds - doc_starts))
    ]
    return _group_by_document(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), documents, len(tokens.counts)
    )


def _group_by_document(
    values: pa.Array, documents: np.ndarray, n_documents: int
) -> pa.Array:
    offsets = np.searchsorted(documents, np.arange(n_documents + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
