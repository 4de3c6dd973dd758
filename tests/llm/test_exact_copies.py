"""Test exact deduplication and the text index against a dictionary-based reference."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lower, octet_length, shiftleft, shiftright

from shelfcast.llm import exact_copies
from shelfcast.llm.exact_copies import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_key,
)
from shelfcast.llm.extendible_hash import (
    ENTRY_SCHEMA,
    KEY_BITS,
    Bucket,
    KeyRangeWriter,
    PageStore,
)
from shelfcast.llm.queries import exact_copy_groups
from shelfcast.sources.paths import SharedPath
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, crash_before_writing, collect_sorted


def reference_groups(ids, texts):
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        groups[text or ""].append(doc_id)
    rows = []
    for text, members in groups.items():
        members.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [
            (doc_id, members[0], len(members), rank == 0, digest)
            for rank, doc_id in enumerate(members)
        ]
    return sorted(rows, key=repr)


def collect_groups(df):
    return sorted(map(tuple, df.collect()), key=repr)


def three_bit_key(text):
    return shiftleft(shiftright(hash_key(text), KEY_BITS - 3), KEY_BITS - 3)


def make_entries_table(keys, texts):
    return pa.table([keys, texts, range(len(keys)), [1] * len(keys)], ENTRY_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, str(tmp_path / "index"))


@pytest.mark.parametrize("key", [hash_key, three_bit_key, octet_length])
def test_groups_are_exact_despite_hash_collisions(
    spark, folder, key, without_broadcasts
):
    texts = [
        *edge_case_texts(),
        *edge_case_texts(),
        "One",
        "one ",
        "é",
        "é",
        *(generate_text(i % 70, 20) for i in range(200)),
    ]
    ids = [*range(-5, len(texts) - 5), 7, 7, 900, 900, None, None, None, *[901] * 3000]
    texts += [
        "tie",
        "other",
        "twice",
        "twice",
        "one",
        "no id",
        "no id",
        *["common"] * 3000,
    ]
    index = TextIndex(folder, key=key, bucket_bytes=1000, owner_bytes=100_000)
    docs = with_conflicting_columns(documents(spark, texts, ids)).repartition(3)
    assert collect_groups(find_exact_duplicates(docs, index)) == reference_groups(
        ids, texts
    )
    assert sorted(row.text for row in index.texts().collect()) == sorted(
        {text or "" for text in texts}
    )


def test_directory_doubles_until_no_bucket_overflows(tmp_path):
    keys = np.sort(
        np.random.default_rng(0).integers(2 ** (KEY_BITS - 1), 2**KEY_BITS, 500)
    )
    entries = make_entries_table(keys, [b"%100d" % key for key in keys])
    with PageStore(tmp_path.as_uri()) as page_store:
        writer = KeyRangeWriter(
            Bucket(2 ** (KEY_BITS - 1), 1), [], page_store, bucket_bytes=2000
        )
        for start in range(0, 500, 50):
            writer.insert(entries[start : start + 50])
        buckets = list(writer.finish())
    depth = max(bucket.depth for bucket in buckets)
    assert len(writer.directory) == 2 ** (depth - 1) > len(buckets) > 30
    assert all(
        writer.directory.count(bucket) == 2 ** (depth - bucket.depth)
        for bucket in buckets
    )
    with PageStore(tmp_path.as_uri()) as page_store:
        pages = [page_store.read(bucket) for bucket in buckets]
    assert all(
        bucket.own(page) == page and len(page) <= 20
        for bucket, page in zip(buckets, pages)
    )
    assert pa.concat_tables(pages) == entries


def test_duplicates_are_combined_map_side():
    entries = pa.concat_tables(
        make_entries_table([5, 5, 10 + i], [b"same", b"same", b"%d" % i])
        for i in range(9)
    )
    combined = pa.Table.from_batches(
        exact_copies._combine_local_duplicates(iter(entries.to_batches()))
    )
    assert sorted(combined["n_rows"].to_pylist()) == [1] * 9 + [18]


def test_adding_batches_is_idempotent_and_rewrites_only_affected_buckets(spark, folder):
    texts = [generate_text(i % 450, 20) for i in range(604)]
    index = TextIndex(folder, bucket_bytes=2000, owner_bytes=10_000)
    docs = documents(spark, texts)
    index.add(docs.filter("doc_id < 5"), "small").add(
        docs.filter("doc_id BETWEEN 5 AND 600"), "large"
    )
    buckets_before = set(collect_sorted(index.buckets()))
    last_batch = docs.filter("doc_id > 600")
    with crash_before_writing("last"), pytest.raises(SimulatedCrash):
        index.add(last_batch, "last")
    assert set(collect_sorted(index.buckets())) == buckets_before
    index.add(last_batch, "last").add(last_batch, "last")
    assert (
        len(buckets_before) > 40
        and 1 <= len(buckets_before - set(collect_sorted(index.buckets()))) <= 3
    )
    assert collect_groups(index.match(docs)) == reference_groups(range(604), texts)


def test_small_batch_reads_only_matching_buckets(spark, folder, tmp_path):
    texts = [
        *(generate_text(i, 20) for i in range(400)),
        generate_text(7, 20),
        "new",
        None,
    ]
    index = TextIndex(folder, bucket_bytes=2000, owner_bytes=10_000)
    docs = documents(spark, texts)
    small_batch = docs.filter("doc_id >= 400")
    batch_name = "crawl/2024-05: late"
    existing_files = {
        row.file
        for row in index.add(docs.filter("doc_id < 400"), "large").buckets().collect()
    }
    assert (
        len(
            existing_files
            & {
                row.file
                for row in index.add(small_batch, batch_name).buckets().collect()
            }
        )
        > 3
    )
    # Corrupt the first batch's files so that any task that reads them fails.
    for file in existing_files:
        (tmp_path / "index/pages" / file).write_bytes(b"damaged")
    expected = [row for row in reference_groups(range(403), texts) if row[0] >= 400]
    assert (
        collect_groups(find_exact_duplicates(small_batch, index, batch_name))
        == expected
    )


@pytest.mark.parametrize("key", [hash_key, three_bit_key, octet_length])
def test_lookup_compares_bytes_without_modifying_index(spark, folder, key):
    indexed_texts = [
        *edge_case_texts(),
        *(generate_text(i % 20, 20) for i in range(50)),
    ]
    texts = [
        *edge_case_texts(),
        "two",
        "y" * 200_000,
        *(generate_text(i % 30, 20) for i in range(60)),
    ]
    ids = [None, *(i % 30 for i in range(len(texts) - 1))]
    index = TextIndex(folder, key=key, bucket_bytes=1000)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    assert collect_sorted(index.look_up(docs), "keep_id", "group_size") == [
        (None, 0)
    ] * len(texts)
    buckets_before = collect_sorted(
        index.add(documents(spark, indexed_texts), "corpus").buckets()
    )
    expected = []
    for doc_id, text in zip(ids, texts):
        members = [
            i
            for i, indexed_text in enumerate(indexed_texts)
            if (indexed_text or "") == (text or "")
        ]
        expected.append((doc_id, max(members, default=None), len(members)))
    assert collect_groups(index.look_up(docs)) == sorted(expected, key=repr)
    assert (
        index.look_up(docs.limit(0)).isEmpty()
        and collect_sorted(index.buckets()) == buckets_before
    )


def test_normalizes_text_before_matching(spark, folder):
    index = TextIndex(folder, normalize=lower)
    result_df = find_exact_duplicates(documents(spark, ["A b", "a B", None, ""]), index)
    assert collect_groups(result_df) == reference_groups(
        range(4), ["a b", "a b", "", ""]
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark, without_broadcasts):
    texts = [
        *edge_case_texts(),
        "ONE",
        "tie",
        "other",
        "twice",
        "twice",
        "twice",
        "no id",
        "no id",
    ]
    ids = [*range(len(edge_case_texts()) + 1), 70, 70, 80, 90, 90, None, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    last_row_by_text = {
        (text or "").lower(): (doc_id, text, *rest)
        for doc_id, text, *rest in collect_sorted(docs)
    }
    deduped_df = drop_exact_duplicates(docs, normalize=lower)
    assert deduped_df.columns == docs.columns and collect_groups(deduped_df) == sorted(
        last_row_by_text.values(), key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
    result_df = find_exact_duplicates(documents(spark, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]


def test_query_matches_reference_and_sql(spark, sample):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_rows(sample, "documents"))
    )
    assert collect_groups(exact_copy_groups(spark, sample)) == reference_groups(
        ids, texts
    )
    assert_matches_sql(spark, exact_copy_groups, sample)
