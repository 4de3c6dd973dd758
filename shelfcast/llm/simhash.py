"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance r match
on at least two of r + 2 bands, so each is assigned to one bucket per band pair and compared only
within those buckets. Buckets are split into shards of bounded size, each shard is indexed as a
BK-tree, and a bucket's trees are broadcast to its other shards. No match is missed, however
skewed the buckets are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfcast.llm.bk_tree import BkTree
from shelfcast.llm.components import (
    EDGES_PER_TASK,
    connected_components,
    find_local_components,
)
from shelfcast.llm.leaders import keep_representatives
from shelfcast.llm.texts import or_empty
from shelfcast.operators.joins import ROWS_PER_SALT, HotKeys, balanced_join
from shelfcast.operators.sizing import broadcast_if_small, get_shuffle_partitions
from shelfcast.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching parameters.

    ``shard_size`` and ``edges_per_task`` only limit task size and never affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_size: int = 1024
    edges_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 62:
            raise ValueError(
                "shingles need at least one word, and a distance lies between 0 and 62"
            )


def compute_fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are not deduplicated.
    A text shorter than ``shingle_words`` is a single shingle, and a null or blank text hashes to 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        word_lists = (
            text.as_py().lower().split() for text in texts.cast(pa.large_binary())
        )
        return pa.array(
            np.frombuffer(
                b"".join(_majority_bits(words, settings) for words in word_lists), "<i8"
            )
        )

    return fingerprint_udf(or_empty(text))


def find_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the connected component.

    There is one output row per input row, including duplicates, and other columns are ignored.
    Null and blank texts are matched like any other. ``component_id`` is null only if every id in
    the component is null. Long texts are never truncated, and empty input yields an empty result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", compute_fingerprint("text", settings).alias("fingerprint")
        )
    )
    return _with_representatives(fingerprints, col("doc_id"), settings).select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate component, preserving all columns.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text,
    and only one of any rows equal in both is kept. Texts without a duplicate are not shuffled.
    """
    doc_id = col("doc_id")
    row_key = struct(
        doc_id.isNull().alias("has_no_id"), doc_id, xxhash64("text").alias("digest")
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("own"),
            compute_fingerprint("text", settings).alias("fingerprint"),
        )
    )
    members = (
        _with_representatives(fingerprints, col("own"), settings)
        .groupBy("own", "leader")
        .count()
    )
    duplicates = materialize(members.filter("own <> leader OR count > 1"))
    return keep_representatives(
        docs, row_key, duplicates.selectExpr("own", "own = leader AS is_leader")
    )


def _majority_bits(words: list[bytes], settings: SimHashConfig) -> bytes:
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _with_representatives(
    fingerprints: DataFrame, row_key: Column, settings: SimHashConfig
) -> DataFrame:
    """Add ``leader``, the minimum ``row_key`` in the connected component of each row's fingerprint."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(row_key).alias("leader"), count("*").alias("n_copies")
        )
    )
    labels = connected_components(
        _build_similarity_edges(distinct.select("fingerprint"), settings),
        settings.edges_per_task,
    )
    labeled = materialize(
        distinct.join(labels.toDF("fingerprint", "label"), "fingerprint")
    )
    min_by_label = labeled.groupBy("label").agg(F.min("leader").alias("lowest"))
    min_by_fingerprint = HotKeys.of(labeled, ["label"]).join(
        labeled.select("fingerprint", "label"), min_by_label
    )
    representatives = distinct.join(min_by_fingerprint, "fingerprint", "left").select(
        "fingerprint", coalesce("lowest", "leader").alias("leader")
    )
    hot_keys = HotKeys.counted(
        distinct, ["fingerprint"], ceil(col("n_copies") / ROWS_PER_SALT)
    )
    return hot_keys.join(fingerprints, representatives)


def _build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    trees = materialize(_build_shard_trees(fingerprints, settings))
    # Each shard probes its own tree and those of earlier shards in its bucket. If the trees are too
    # large to broadcast, including the shard in the join key spreads a skewed bucket across keys.
    probed_shard = explode(sequence(lit(0), "shard")).alias("shard")
    probe_trees = trees.repartition(get_shuffle_partitions(trees))
    probes = probe_trees.select("bucket", probed_shard, col("tree").alias("host"))
    lookup_trees = broadcast_if_small(materialize(trees.filter("shard < n_shards - 1")))
    tree_pairs = probes.join(lookup_trees, ["bucket", "shard"], "left")
    tree_pairs = tree_pairs.select("host", coalesce("tree", "host").alias("tree"))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_pair in zip(batch["host"], batch["tree"]):
                probe_tree, lookup_tree = (
                    BkTree.from_bytes(value.as_py()) for value in serialized_pair
                )
                yield _find_spanning_edges(
                    lookup_tree, probe_tree.nodes, settings.max_distance
                )

    return tree_pairs.mapInArrow(search_trees, "a long, b long")


def _build_shard_trees(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return one row per ``bucket`` and ``shard``, with its serialized ``tree`` and the bucket's ``n_shards``."""
    n_bands = settings.max_distance + 2
    bands = [
        shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
        for low, high in (
            (64 * band // n_bands, 64 * (band + 1) // n_bands)
            for band in range(n_bands)
        )
    ]
    band_keys = [
        xxhash64(lit(i), *pair) for i, pair in enumerate(combinations(bands, 2))
    ]
    # Target half a shard per bucket on average, so only skewed buckets need a second shard.
    n_buckets = (
        math.ceil(2 * len(band_keys) * fingerprints.count() / settings.shard_size) or 1
    )
    buckets = array(*(pmod(key, lit(n_buckets)) for key in band_keys))
    bucketed = fingerprints.select(
        "fingerprint", explode(array_distinct(buckets)).alias("bucket")
    )
    shard_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / settings.shard_size).alias("n_shards")
    )
    bucketed = balanced_join(
        bucketed, materialize(shard_counts.filter("n_shards > 1")), ["bucket"], "left"
    )

    @arrow_udf("binary")
    def build_tree(shards: pa.Array) -> pa.Array:
        trees = (
            BkTree.build(shard.values.to_numpy().view(np.uint64)) for shard in shards
        )
        return pa.array([tree.to_bytes() for tree in trees], pa.binary())

    shard = pmod(xxhash64("fingerprint"), "n_shards").alias("shard")
    shards = bucketed.fillna({"n_shards": 1}).groupBy("bucket", "n_shards", shard)
    return shards.agg(build_tree(collect_list("fingerprint")).alias("tree"))


def _find_spanning_edges(
    tree: BkTree, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search ``tree`` for ``probes`` and reduce the matches to at most one outgoing edge per fingerprint."""
    src, dst = map(np.concatenate, zip(*tree.within(probes, radius)))
    nodes, endpoints = np.unique(
        np.append(src, dst).view(np.int64), return_inverse=True
    )
    roots = nodes[find_local_components(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
