"""Merkle manifest of a corpus: a single root hash, plus a short inclusion proof for each document.

Each source has a Merkle tree over its documents, and a top-level tree combines their roots (*subroots*).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from shelfcast.functions.keys import quoted
from shelfcast.llm.interval_trees import (
    TreeShape,
    sha256_concat,
    compute_root_from_proof,
    is_root,
)
from shelfcast.operators.joins import HotKeys, balanced_join
from shelfcast.operators.numbering import with_row_number
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<bytes>:<value>`` (``-`` if null) to keep boundaries unambiguous."""
    values = (col(quoted(name)).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha256_concat(*(coalesce(value, lit("-")) for value in length_prefixed))


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return sha256_concat(
        array_join(transform(proof, lambda step: concat(step.before, step.after)), "")
    )


@dataclass(frozen=True)
class Manifest:
    """Node tables for the per-source trees (``documents``) and the top-level tree (``sources``).

    Leaves within a source are sorted by ``doc_id`` and sources by byte order, both with nulls first. Null
    counts as a separate source. Every ``arity`` consecutive nodes, including a final partial group, are
    hashed into a parent until one node remains. Rows with the same id are ordered by digest, and each
    duplicate row gets its own leaf. Null and empty texts hash differently, and texts are never truncated.
    Columns not in ``fields`` are ignored. An empty table has no root and no proofs.
    """

    documents: DataFrame
    sources: DataFrame
    fields: list[str]
    arity: int
    n_sources: int
    largest_source: int

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, arity: int = 3
    ) -> Manifest:
        """Build a manifest from ``docs``. Rows are hashed map-side, so only ids and digests are shuffled."""
        return cls._of_digests(
            _select_digests(docs, leaf_digest(fields)), fields, arity
        )

    @classmethod
    def _of_digests(
        cls, digests: DataFrame, fields: Sequence[str], arity: int
    ) -> Manifest:
        # A unique row id breaks ties, so even duplicates of a single row can be sorted across many tasks.
        hashed = materialize(digests.withColumn("row", monotonically_increasing_id()))
        ranked = with_row_number(hashed, ["source", "doc_id", "digest", "row"], "rank")
        source_ranges = ranked.groupBy("source").agg(
            F.min("rank").alias("first"), count("*").alias("n_leaves")
        )
        trees = materialize(with_row_number(source_ranges, ["first"], "tree"))
        n_sources, max_leaves = trees.agg(
            count("*"), zeroifnull(F.max("n_leaves"))
        ).first()

        joined = balanced_join(ranked, trees, ["source"])
        payload = struct("doc_id", "source.source", col("digest").alias("leaf"))
        leaves = _build_leaves(
            joined, col("tree"), col("n_leaves"), col("rank") - col("first"), payload
        )
        documents = _with_inner_nodes(leaves, TreeShape(arity, max_leaves))
        payload = struct("n_leaves", col("digest").alias("subroot"))
        subroots = _build_leaves(
            documents.filter(is_root()), lit(0), lit(n_sources), col("tree"), payload
        )
        sources = _with_inner_nodes(subroots, TreeShape(arity, n_sources))
        return cls(documents, sources, list(fields), arity, n_sources, max_leaves)

    @classmethod
    def load(cls, path: SharedPath) -> Manifest:
        """Load a manifest written by ``save``."""
        tables = read_table(path / "documents"), read_table(path / "sources")
        metadata = (path / "manifest.json").read_json()
        return cls(
            *tables,
            *(
                metadata[name]
                for name in ("fields", "arity", "n_sources", "largest_source")
            ),
        )

    def save(self, path: SharedPath) -> Manifest:
        """Store the manifest in a new folder, whole or not at all, with its root in ``manifest.json``."""
        with path.staged() as staging_dir:
            metadata = dict(vars(self), root=self.root())
            for name in ("documents", "sources"):
                write_table(metadata.pop(name), staging_dir / name)
            (staging_dir / "manifest.json").write_json(metadata)
        return Manifest.load(path)

    def root(self) -> str | None:
        """Return the Merkle root of the whole corpus."""
        return self.sources.filter(is_root()).agg(F.max("digest")).first()[0]

    def updated(self, docs: DataFrame, deletes: DataFrame | None = None) -> Manifest:
        """Apply upserts and deletes without rereading existing texts. The result equals a full rebuild.

        Rows in ``docs`` replace all existing rows with the same ``doc_id``, and existing rows with an id
        in ``deletes`` are removed. Ids are matched null-safely, and empty inputs are a no-op.
        """
        upserts = materialize(_select_digests(docs, leaf_digest(self.fields)))
        stale_ids = (
            upserts
            if deletes is None
            else upserts.select("doc_id").union(deletes[["doc_id"]])
        )
        unchanged = self._leaves_by_id(stale_ids, "left_anti").select("payload.*")
        return self._of_digests(
            _select_digests(unchanged, col("leaf")).union(upserts),
            self.fields,
            self.arity,
        )

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each document.

        A proof lists the concatenated sibling digests ``before`` and ``after`` the path from leaf to root.
        If ``doc_ids`` is given, only those ``doc_id`` values are returned and only the nodes along their
        paths are shuffled. Requested ids are deduplicated, and ids missing from the manifest are ignored.
        """
        if doc_ids is None:
            return self._proofs(self.documents)
        leaves = materialize(self._leaves_by_id(doc_ids, "left_semi"))
        nodes = TreeShape(self.arity, self.largest_source).around(
            self.documents, leaves
        )
        return self._proofs(materialize(nodes)).filter(isnotnull("leaf"))

    def verify(self, replica: DataFrame) -> DataFrame:
        """Verify a replica of the corpus, adding ``folded_root`` and ``verified`` to each row of ``proofs``.

        A document is verified if the replica row with its id, hashed and combined with the stored proof,
        reproduces the root. If several rows match, an unchanged one is preferred, then the one with the
        lowest digest. If none match, ``folded_root`` is null and verification fails.
        """
        binary_digest = unhex(leaf_digest(self.fields)).alias("found")
        replica_rows = materialize(
            replica.select(struct("doc_id").alias("id"), binary_digest)
        )
        is_ambiguous = (F.min("found") < F.max("found")).alias("is_ambiguous")
        digests_by_id = materialize(
            replica_rows.groupBy("id").agg(F.min("found").alias("found"), is_ambiguous)
        )
        leaves = self.documents.filter("level = 0").withColumn(
            "id", struct("payload.doc_id")
        )
        # Use a sort-merge join: both sides are about the same size, so neither is worth broadcasting.
        matched = HotKeys.of(leaves, ["id"]).join(
            leaves, digests_by_id.hint("merge"), "left"
        )
        actual_digest = lower(F.hex("found"))
        if not digests_by_id.filter("is_ambiguous").isEmpty():
            digests = replica_rows.select(
                actual_digest.alias("digest"), actual_digest.alias("unchanged")
            ).distinct()
            matched = HotKeys.of(leaves, ["digest"]).join(matched, digests, "left")
            actual_digest = coalesce("unchanged", actual_digest)
        payload = col("payload").withField("found", actual_digest)
        annotated_leaves = materialize(
            matched.withColumn("payload", payload).select(self.documents.columns)
        )
        inner_nodes = self.documents.filter("level > 0").drop("payload")
        nodes = annotated_leaves.unionByName(inner_nodes, allowMissingColumns=True)
        recomputed = (
            self._proofs(nodes)
            .withColumn("folded_root", compute_root_from_proof("found", "proof"))
            .drop("found")
        )
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def changes(self, newer: Manifest) -> DataFrame:
        """Diff against a newer manifest, returning each ``doc_id`` that differs and its ``change`` type.

        The type is ``added`` if the id only gained rows, ``removed`` if it only lost rows, else ``changed``.
        Duplicate rows are counted, and ids are matched null-safely. No text is read, and a source's leaves
        are compared only if its subroots differ.
        """
        if self.fields != newer.fields:
            raise ValueError(
                f"leaves of {self.fields} cannot be compared with leaves of {newer.fields}"
            )
        old_leaves = self._leaves_outside(newer).withColumn("gain", lit(-1))
        leaves = old_leaves.union(
            newer._leaves_outside(self).withColumn("gain", lit(1))
        )
        deltas = (
            leaves.groupBy("doc_id", "source", "leaf")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain <> 0")
        )
        change_type = (
            when(F.min("gain") > 0, "added")
            .when(F.max("gain") < 0, "removed")
            .otherwise("changed")
        )
        return deltas.groupBy("doc_id").agg(change_type.alias("change"))

    def _leaves_by_id(self, doc_ids: DataFrame, how: str) -> DataFrame:
        distinct_ids = materialize(
            doc_ids.select(struct("doc_id").alias("id")).distinct()
        )
        leaves = self.documents.filter("level = 0").withColumn(
            "id", struct("payload.doc_id")
        )
        return balanced_join(leaves, distinct_ids, ["id"], how).drop("id")

    def _leaves_outside(self, other: Manifest) -> DataFrame:
        """Return the leaves of sources that are missing from ``other`` or have a different subroot there."""
        trees = materialize(
            self._subroots()
            .join(other._subroots(), "subroot", "left_anti")
            .select("tree")
        )
        leaves = self.documents.filter("level = 0").select("tree", "payload")
        return balanced_join(leaves, trees, ["tree"], "left_semi").select("payload.*")

    def _subroots(self) -> DataFrame:
        source_names = self.documents.filter("level = 0 AND lo = 0").select(
            "tree", "payload.source"
        )
        digests = self.sources.filter("level = 0").select(
            col("lo").alias("tree"), "digest"
        )
        return source_names.join(digests, "tree").select(
            "tree", struct("source", "digest").alias("subroot")
        )

    def _proofs(self, documents: DataFrame) -> DataFrame:
        root_node = self.sources.filter(is_root()).select(
            "tree",
            "lo",
            "hi",
            array().cast(_PROOF_SCHEMA).alias("proof"),
            col("digest").alias("root"),
        )
        subroots = (
            TreeShape(self.arity, self.n_sources)
            .proofs(self.sources, root_node)
            .selectExpr(
                "lo AS tree",
                "0L AS lo",
                "payload.n_leaves AS hi",
                "proof",
                "payload.subroot",
                "root",
            )
        )
        paths = TreeShape(self.arity, self.largest_source).proofs(
            documents, materialize(subroots)
        )
        return paths.select("payload.*", "subroot", "root", "proof")


def _select_digests(df: DataFrame, digest: Column) -> DataFrame:
    return df.select(struct("source").alias("source"), "doc_id", digest.alias("digest"))


def _build_leaves(
    df: DataFrame, tree: Column, n_leaves: Column, rank: Column, payload: Column
) -> DataFrame:
    labels = {"tree": tree, "n_leaves": n_leaves, "lo": rank, "hi": rank + 1}
    columns = [value.cast("long").alias(name) for name, value in labels.items()]
    return materialize(
        df.select(*columns, lit(0).alias("level"), "digest", payload.alias("payload"))
    )


def _with_inner_nodes(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    return leaves.unionByName(shape.build(leaves), allowMissingColumns=True)
