"""Test token shards: exact token IDs, permutation validity and write/read round trips."""

import random
import zlib
from collections import Counter
from contextlib import suppress
from dataclasses import replace

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import desc, lit

from shelfcast.llm import token_shards
from shelfcast.llm.permutations import feistel_permute
from shelfcast.llm.queries import training_shards
from shelfcast.llm.token_shards import (
    ShardingConfig,
    read_sequences,
    write_token_shards,
)
from shelfcast.llm.tokenizer import PRETOKENIZE_PATTERN, Tokenizer
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, crash_before_writing, collect_sorted

SMALL_SHARDS = ShardingConfig(sequence_length=64, shard_sequences=500)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def reference_encoding(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def decode_shards(shard_dir, index, tokenizer):
    """Invert the permutation, split the token stream on end-of-text IDs and decode each document."""
    sequences = list(read_sequences(str(shard_dir)))
    for column in ("slot", "sequence"):
        assert sorted(row[column] for row in index) == list(range(len(sequences)))
    stream = np.concatenate(
        [
            sequences[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda row: row.sequence)
        ]
    )
    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == tokenizer.end_of_text) + 1
    )
    assert not len(remainder)
    return reference_encoding(tokenizer).decode_batch(
        [ids[:-1].tolist() for ids in encoded_docs]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_feistel_is_a_permutation_at_any_size(size):
    assert sorted(feistel_permute(np.arange(size), size, "key")) == list(range(size))


def test_feistel_is_deterministic_per_key_and_decorrelates_neighbours():
    positions = feistel_permute(np.arange(5000), 5000, "one")
    assert (
        feistel_permute(np.arange(100, 200), 5000, "one") == positions[100:200]
    ).all()
    assert (feistel_permute(np.arange(5000), 5000, "other") == positions).sum() < 10
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    assert feistel_permute(np.array([10**15 - 1]), 10**15, "one")[0] < 10**15


@pytest.mark.parametrize("long_word_bytes", [1 << 14, 2])
def test_token_ids_match_full_text_reference_encoding(
    spark, tokenizer, monkeypatch, long_word_bytes
):
    monkeypatch.setattr("shelfcast.llm.tokenizer._LONG_WORD_BYTES", long_word_bytes)
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "'",
        "7",
        "é",
        "東",
        "…",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        ".",
    ]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments, k=size % 30)) for size in range(3000)
    ]
    texts += [
        "information\n" * 20_000,
        generate_text(5, 15_000).replace(" ", ""),
        "東京。" * 30_000,
    ]
    encoded_df = (
        documents(spark, texts)
        .coalesce(2)
        .select("doc_id", tokenizer.encode(spark, "text"))
    )
    expected = reference_encoding(tokenizer).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for _, ids in collect_sorted(encoded_df)
    ] == [[*ids, 50256] for ids in expected]


def test_edge_case_and_duplicate_documents_round_trip_exactly(
    spark, tokenizer, tmp_path
):
    texts = [*edge_case_texts(), "東" * 50_000, "twice", "twice"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, *range(10), 3, 3])
    )
    index = write_token_shards(
        docs, str(tmp_path / "out put"), tokenizer, SMALL_SHARDS
    ).collect()
    assert Counter(decode_shards(tmp_path / "out put", index, tokenizer)) == Counter(
        text or "" for text in texts
    )

    shards = [
        path.read_bytes() for path in sorted((tmp_path / "out put").glob("*.bin"))
    ]
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {500 * 128}
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:128]) == row.crc32
        for row in index
    )
    slots = feistel_permute(np.arange(len(index)), len(index), SMALL_SHARDS.key)
    assert all(row.slot == slots[row.sequence] for row in index)
    assert sum(row.n_tokens < 64 for row in index) <= 1
    assert {doc_id for row in index for doc_id in row.doc_ids} == {None, *range(10)}
    resumed = read_sequences(str(tmp_path / "out put"), first_slot=777)
    assert (
        b"".join(sequence.tobytes() for sequence in resumed)
        == b"".join(shards)[777 * 128 :]
    )


def test_shards_depend_on_key_but_not_partitioning_or_wave_count(
    spark, tokenizer, tmp_path, without_broadcasts
):
    docs = documents(spark, [generate_text(seed, seed) for seed in range(60)])
    config = ShardingConfig(32, 40)

    def write_and_read_shards(name, df, **overrides):
        write_token_shards(
            df, str(tmp_path / name), tokenizer, replace(config, **overrides)
        )
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    baseline = write_and_read_shards("first", docs)
    assert (
        write_and_read_shards(
            "again", docs.orderBy(desc("doc_id")).repartition(3), waves=1
        )
        == baseline
    )
    assert write_and_read_shards("rekeyed", docs, key="epoch-1", waves=1) != baseline


def test_heavily_duplicated_row_does_not_skew_buckets(
    spark, tokenizer, tmp_path, without_broadcasts
):
    texts = (
        [generate_text(seed, 2) for seed in range(2000)]
        + ["always the same"] * 1000
        + [None, "once"]
    )
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[*range(2000), *[None] * 1002])
    )
    bucket_sizes = Counter(
        collect_sorted(
            token_shards._tokenize_into_buckets(docs, tokenizer, "key"), "lane"
        )
    )
    assert max(bucket_sizes.values()) < 2 * len(texts) / len(bucket_sizes)
    index = write_token_shards(
        docs, str(tmp_path / "out"), tokenizer, SMALL_SHARDS
    ).collect()
    assert Counter(decode_shards(tmp_path / "out", index, tokenizer)) == Counter(
        text or "" for text in texts
    )


def test_shard_writes_are_idempotent_across_failures_and_retries(
    spark, tokenizer, tmp_path, monkeypatch
):
    original_write_shard = token_shards._write_shard

    def fail_then_write_twice(chunks, *args):
        chunks = list(chunks)
        with suppress(TypeError):
            original_write_shard([*chunks[:9], None], *args)
        original_write_shard(chunks, *args)
        return original_write_shard(chunks, *args)

    monkeypatch.setattr(token_shards, "_write_shard", fail_then_write_twice)
    texts = [generate_text(1, 500)]
    output_dir = tmp_path / "out"
    docs = documents(spark, texts).withColumn("doc_id", lit("a name"))
    index = write_token_shards(docs, str(output_dir), tokenizer, SMALL_SHARDS).collect()
    assert decode_shards(output_dir, index, tokenizer) == texts and index[
        0
    ].doc_ids == ["a name"]
    names = {path.name for path in output_dir.iterdir() if path.suffix != ".crc"}
    assert names == {"index", "manifest.json", "shard-0000000.bin"}


def test_large_vocabulary_uses_four_byte_token_ids(spark, tmp_path):
    large_vocab_tokenizer = Tokenizer(
        {bytes([byte]): 70_000 + byte for byte in range(256)}
    )
    write_token_shards(
        documents(spark, ["ab"]),
        str(tmp_path / "out"),
        large_vocab_tokenizer,
        ShardingConfig(4),
    )
    assert [ids.tolist() for ids in read_sequences(str(tmp_path / "out"))] == [
        [70_097, 70_098, 70_256, 70_256]
    ]


def test_empty_input_writes_no_shards_and_commit_is_atomic(spark, tokenizer, tmp_path):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "out")
    with crash_before_writing("manifest"), pytest.raises(SimulatedCrash):
        write_token_shards(empty_df, output_dir, tokenizer)
    assert not list(tmp_path.iterdir())
    assert write_token_shards(empty_df, output_dir, tokenizer).isEmpty()
    assert not list(read_sequences(output_dir))
    with pytest.raises(FileExistsError):
        write_token_shards(empty_df, output_dir, tokenizer)


def test_query_writes_every_document(spark, sample, tokenizer, tmp_path):
    index = training_shards(spark, sample, str(tmp_path)).collect()
    expected = Counter(row["text"] for row in read_rows(sample, "documents"))
    assert (
        Counter(decode_shards(tmp_path / "training_shards", index, tokenizer))
        == expected
    )
