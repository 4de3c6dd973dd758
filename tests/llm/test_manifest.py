"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from shelfcast.llm import interval_trees
from shelfcast.llm.manifest import DOCUMENT_FIELDS, Manifest
from shelfcast.llm.queries import dataset_manifest
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.paths import SharedPath
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    edge_case_texts,
    get_physical_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = (row[name] for name in DOCUMENT_FIELDS)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(digests, arity):
    """Return the root hash and each leaf's proof: its left and right sibling hashes at each level."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        groups = [
            digests[start : start + arity] for start in range(0, len(digests), arity)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        digests, positions = [sha256(*group) for group in groups], [
            position // arity for position in positions
        ]
    return digests[0], proofs


def reference_proofs(rows, arity=3):
    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity)
        for group in source_groups
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (
            row["doc_id"],
            row["source"],
            plain_leaf(row),
            subroot,
            root,
            leaf_proof + source_proof,
        )
        for group, (subroot, leaf_proofs), source_proof in zip(
            source_groups, trees, source_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def assert_proofs_match_reference(manifest, docs):
    actual = [
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_proofs(docs.collect(), manifest.arity), key=repr
    )


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {
        None: 4,
        "": 1,
        "a": 2,
        "B": 3,
        "～": 9,
        "😀": 10,
        "web": 82,
        **{f"s{i}": 1 for i in range(5)},
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [
        *edge_case_texts(),
        *(f"line\n{i}" for i in range(len(sources) - len(edge_case_texts()))),
    ]
    return documents(
        spark, texts, [i * 37 % 211 - 50 for i in range(len(texts))], source=sources
    )


@pytest.mark.parametrize("arity, band_nodes", [(3, 256), (3, 9), (2, 8)])
def test_proofs_match_reference(docs, arity, band_nodes, monkeypatch):
    monkeypatch.setattr(interval_trees, "_BAND_NODES", band_nodes)
    assert_proofs_match_reference(
        Manifest.build(with_conflicting_columns(docs).repartition(5), arity=arity), docs
    )


def test_saved_manifest_detects_changed_and_missing_documents(spark, docs, tmp_path):
    Manifest.build(docs).save(folder := SharedPath(spark, str(tmp_path / "manifest")))
    manifest = Manifest.load(folder)
    changed_df = docs.withColumn("lang", when(col("doc_id") % 5 == 0, "xx"))
    results = manifest.verify(changed_df.filter("doc_id % 7 <> 0")).collect()
    assert (
        len(results) == docs.count()
        and (folder / "manifest.json").read_json()["root"] == manifest.root()
    )
    leaves = {row.doc_id: plain_leaf(row) for row in changed_df.collect()}
    for row in results:
        digest = leaves[row.doc_id]
        for left, right in row.proof:
            digest = sha256(left, digest, right)
        assert row.folded_root == (digest if row.doc_id % 7 else None)
        assert row.verified == bool(row.doc_id % 5 and row.doc_id % 7)


def test_manifest_diff_matches_row_diff(spark, docs, without_broadcasts):
    edits = {
        "text": expr("if(source = 'web' AND doc_id % 5 = 0, NULL, text)"),
        "source": expr("if(source = 'a', 'moved', source)"),
    }
    duplicates_df = docs.filter("source IS NULL")
    null_id_df = documents(spark, ["new"], [None], source=["0"])
    updated_df = (
        docs.filter("NOT source <=> 's3'")
        .withColumns(edits)
        .union(duplicates_df)
        .union(null_id_df)
    )
    before = Counter(docs.collect())
    after = Counter(updated_df.collect())
    deleted, inserted = (
        {row.doc_id for row in rows} for rows in (before - after, after - before)
    )
    ids_by_change = {
        "added": inserted - deleted,
        "removed": deleted - inserted,
        "changed": deleted & inserted,
    }
    assert all(ids_by_change.values())

    old = Manifest.build(docs)
    new = Manifest.build(updated_df)
    expected = {
        (doc_id, change) for change, ids in ids_by_change.items() for doc_id in ids
    }
    assert Counter(collect_sorted(old.changes(new))) == Counter(expected)
    assert {row.source for row in old._leaves_outside(new).collect()} == {
        None,
        "a",
        "s3",
        "web",
    }
    assert old.changes(old).isEmpty()
    empty_df = documents(spark, [])
    assert (
        collect_sorted(Manifest.build(empty_df).changes(old), "change")
        == [("added",)] * docs.count()
    )
    with pytest.raises(ValueError, match="cannot be compared"):
        old.changes(Manifest.build(empty_df, fields=["text"]))


def test_incremental_update_matches_full_rebuild(spark, docs, without_broadcasts):
    moved_id, deleted_id, *_ = (
        row.doc_id for row in docs.filter("source IN ('s1', 's2')").collect()
    )
    ids = [moved_id, None, 900, 900]
    sources = ["web", "new", None, None]
    upserts_df = documents(
        spark, ["moved", None, "twice", "twice"], ids, source=sources
    )
    deletes_df = create_literal_df(
        spark, [(deleted_id,), (deleted_id,), (900,), (404,)], "doc_id int"
    )
    original = Manifest.build(
        docs.union(documents(spark, ["outdated"] * 2, [None] * 2)), arity=2
    )
    updated = original.updated(
        with_conflicting_columns(upserts_df), with_conflicting_columns(deletes_df)
    )
    assert_proofs_match_reference(
        updated,
        docs.filter(~col("doc_id").isin(moved_id, deleted_id)).union(upserts_df),
    )
    assert updated.updated(documents(spark, [])).root() == updated.root()


def test_proofs_for_selected_ids_need_only_path_siblings(spark, docs, monkeypatch):
    monkeypatch.setattr(interval_trees, "_BAND_NODES", 9)
    corpus = docs.union(
        documents(spark, ["a", "b", "b"], [None, 500, 500], source=["web"] * 3)
    )
    manifest = Manifest.build(corpus)
    expected = reference_proofs(corpus.collect())
    ids = [
        None,
        500,
        500,
        404,
        *{source: doc_id for doc_id, source, *_ in expected}.values(),
    ]
    ids_df = with_conflicting_columns(create_literal_df(spark, zip(ids), "doc_id long"))
    actual = [
        (*row[:-1], list(map(tuple, row.proof)))
        for row in manifest.proofs(ids_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (row for row in expected if row[0] in ids), key=repr
    )
    assert manifest.proofs(ids_df.limit(0)).isEmpty()
    first_leaf = manifest.documents.filter("payload.source = 'web' AND lo = 0")
    nodes = interval_trees.TreeShape(3, manifest.largest_source).around(
        manifest.documents, first_leaf
    )
    assert Counter(row.level for row in nodes.collect()) == {
        0: 3,
        1: 3,
        2: 3,
        3: 3,
        4: 2,
        5: 1,
    }


def test_leaves_include_null_ids_duplicate_ids_and_duplicate_rows(
    spark, without_broadcasts
):
    docs = documents(
        spark,
        ["b", "a", "a", None, "", *["same"] * 3000],
        [1, 1, None, None, 2, *[7] * 3000],
    )
    manifest = Manifest.build(docs)
    assert_proofs_match_reference(manifest, docs)
    assert collect_sorted(manifest.verify(docs).groupBy("verified").count()) == [
        (True, 3005)
    ]


def test_root_is_leaf_for_single_document_and_none_for_empty_corpus(spark):
    (row,) = (
        Manifest.build(single_doc := documents(spark, ["alone"]))
        .verify(single_doc)
        .collect()
    )
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []
    empty_manifest = Manifest.build(documents(spark, []))
    assert empty_manifest.root() is None and empty_manifest.verify(single_doc).isEmpty()


def test_skewed_source_is_distributed_across_partitions_without_python_udfs(
    spark, without_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id < 50, string(id), 'web') AS source"
    )
    proofs = Manifest.build(docs, fields=["doc_id"]).proofs()
    partition_sizes = [
        count for _, count in proofs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2 * 40_000 / 8
    assert not any(
        name in get_physical_plan(proofs)
        for name in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_query_matches_reference_and_sql(spark, sample):
    expected = [
        (doc_id, leaf, subroot, root, sha256(*(left + right for left, right in proof)))
        for doc_id, _, leaf, subroot, root, proof in reference_proofs(
            read_rows(sample, "documents")
        )
    ]
    assert collect_sorted(dataset_manifest(spark, sample)) == sorted(expected)
    assert_matches_sql(spark, dataset_manifest, sample)
