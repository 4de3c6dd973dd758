"""Test dataset mixing: per-source targets, block packing, permutations and output texts."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, explode, isnull, lit, sequence

from shelfcast.llm.mixing import DatasetMix, MixConfig, cycling_weights, fixed_weights
from shelfcast.llm.permutations import swap_or_not_permute
from shelfcast.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    read_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted

SMALL_BLOCKS = MixConfig(block_words=16, shard_blocks=20)

# Each word encodes its document ID and position, so the output can be traced back to the input.
SOURCES = ["hot"] * 40 + ["B"] * 10 + ["a"] * 2 + ["é"] * 8 + [None] * 5 + [""]
TEXTS = [
    "\n".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 61))
    for doc_id in range(len(SOURCES))
]


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped := [
                name
                for name, weight in weights.items()
                if weight * scale > 3 * sizes[name]
            ]
        ):
            return targets | {
                name: float(weight * scale) for name, weight in weights.items()
            }
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_usage_matches_targets(usage, texts, sources):
    sizes, sampled_counts = Counter(), Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    assert Counter((row.source, row.size) for row in usage) == Counter(
        zip(sources, map(len, map(words_of, texts)))
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            int(row.target // max(row.source_size, 1)) * row.size
            <= row.taken
            <= 3 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def mix(spark):
    return DatasetMix.plan(
        documents(spark, TEXTS, source=SOURCES),
        cycling_weights([1, 2, 3]),
        SMALL_BLOCKS,
    )


def test_index_permutation_is_bijective_and_depends_on_key(spark):
    indexes_df = spark.range(1, 70).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted_cols = [
        swap_or_not_permute(col("col"), col("size"), lit(key)).alias(key)
        for key in ("one", "other")
    ]
    permuted_df = indexes_df.select("*", *permuted_cols)
    assert collect_sorted(permuted_df, "size", "one") == collect_sorted(indexes_df)
    assert (
        permuted_df.filter("one = other OR one = col").count()
        < 0.1 * indexes_df.count()
    )


def test_sources_meet_targets_when_excess_is_redistributed(mix):
    usage = mix.usage().collect()
    assert_usage_matches_targets(usage, TEXTS, SOURCES)
    assert len({row.source for row in usage if row.target == 3 * row.source_size}) >= 2


def test_shards_pack_fixed_length_blocks_with_varying_source_proportions(mix):
    blocks = mix.blocks().collect()
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    lengths = [len(words_of(" ".join(block.texts))) for block in blocks]
    assert max(lengths) == 16
    assert (
        max(
            Counter(
                block.source for block, length in zip(blocks, lengths) if length < 16
            ).values()
        )
        <= 3
    )
    assert all(
        SOURCES[doc_id] == block.source for block in blocks for doc_id in block.doc_ids
    )
    assert (
        len(
            set(
                Counter(
                    block.shard for block in blocks if block.source == "hot"
                ).values()
            )
        )
        > 2
    )


def test_documents_blocks_pieces_and_usage_are_consistent(mix):
    document_words = Counter(
        word for row in mix.documents().collect() for word in words_of(row.text)
    )
    block_words = Counter(
        word
        for block in mix.blocks().collect()
        for word in words_of(" ".join(block.texts))
    )
    words_by_epoch = defaultdict(list)
    for piece in mix.pieces().collect():
        words_by_epoch[piece.epoch] += words_of(TEXTS[piece.doc_id])[
            piece.first_word :
        ][: piece.n_words]
    assert all(len(words) == len(set(words)) for words in words_by_epoch.values())
    assert (
        document_words
        == block_words
        == sum(map(Counter, words_by_epoch.values()), Counter())
    )
    counts_by_doc_id = Counter(
        int(word.partition(":")[0]) for word in document_words.elements()
    )
    assert counts_by_doc_id == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )


def test_mix_does_not_depend_on_order_partitioning_or_broadcasts(
    spark, mix, without_broadcasts
):
    docs = with_conflicting_columns(mix.docs.orderBy(desc("text")).repartition(5))
    assert collect_sorted(
        DatasetMix.plan(docs, cycling_weights([1, 2, 3]), SMALL_BLOCKS).pieces()
    ) == collect_sorted(mix.pieces())


def test_edge_case_and_duplicate_rows_are_emitted_intact_once_per_epoch(spark):
    texts = [*edge_case_texts(), *["always the same"] * 600, "unweighted"]
    ids = [*range(9), None, *[1] * 600, 2]
    sources = [None] * 610 + ["other"]
    docs = with_conflicting_columns(documents(spark, texts, ids, source=sources))
    mix = DatasetMix.plan(
        docs, fixed_weights({None: 0.5}), MixConfig(share=5.0, max_epochs=2)
    )
    non_blank_df = docs.filter(isnull("source") & col("text").rlike(r"\S"))
    assert collect_sorted(mix.documents()) == collect_sorted(
        non_blank_df.union(non_blank_df)
    )
    assert [
        row.taken - 2 * row.size for row in mix.usage().orderBy("source").collect()
    ] == [0] * 610 + [-2]


def test_heavily_duplicated_row_is_distributed_across_source_offsets(spark):
    docs = documents(spark, ["one word"] * 3000, ids=[*range(2000), *[None] * 1000])
    packed = collect_sorted(
        DatasetMix.plan(docs, cycling_weights([1])).packed, "offset", "identity.doc_id"
    )
    assert [offset for offset, _ in packed] == list(range(0, 6000, 2))
    counts_by_decile = Counter(
        offset // 600 for offset, doc_id in packed if doc_id is None
    )
    assert counts_by_decile.total() == 1000 and max(counts_by_decile.values()) < 150


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_input_without_words_returns_empty_mix(spark, texts):
    mix = DatasetMix.plan(documents(spark, texts), cycling_weights([1]))
    assert collect_sorted(mix.usage(), "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(texts)
    assert mix.documents().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        DatasetMix.plan(documents(spark, ["a"]), fixed_weights({None: -1}))


def test_query_meets_source_targets(spark, sample):
    rows = read_rows(sample, "documents")
    assert_usage_matches_targets(
        source_mix(spark, sample).collect(),
        *([row[name] for row in rows] for name in ("text", "source")),
    )
