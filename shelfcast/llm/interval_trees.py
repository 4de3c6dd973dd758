"""Merkle trees stored as a node table, where each node is labelled with the range of leaf ranks it covers.

The intervals ``[lo, hi)`` are nested: a node's ancestors are the nodes that contain it, and its siblings
cover the rest of its parent's interval, so no pointers are needed. Trees are built and traversed in bands
of a few levels, which bounds the rows per group and per join key regardless of tree size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfcast.operators.sizing import broadcast_if_small
from shelfcast.sources.scratch import materialize

NODE_COLUMNS = ["tree", "n_leaves", "level", "lo", "hi", "digest"]

# Maximum number of base-level nodes under one ancestor in a band. Determines the levels per band.
_BAND_NODES = 256


def sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated strings as lowercase hex."""
    return sha2(concat(*parts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its ``before`` and ``after`` siblings at each level."""
    return aggregate(
        proof, leaf, lambda acc, step: sha256_concat(step.before, acc, step.after)
    )


@dataclass(frozen=True)
class TreeShape:
    """Layout of trees with up to ``max_leaves`` leaves, where ``arity`` consecutive nodes share a parent."""

    arity: int
    max_leaves: int

    def __post_init__(self) -> None:
        if not 2 <= self.arity <= _BAND_NODES:
            raise ValueError(
                f"a node has 2 to {_BAND_NODES} children, got {self.arity}"
            )

    def build(self, leaves: DataFrame) -> DataFrame:
        """Build the inner nodes from materialized level-0 leaves that have the ``NODE_COLUMNS`` columns."""
        bands = [leaves.select(NODE_COLUMNS)]
        for base, top in self._bands:
            bands.append(
                materialize(
                    self._band_above(bands[-1].filter(col("level") == base), base, top)
                )
            )
        return reduce(DataFrame.unionByName, bands[1:], bands[0].limit(0))

    def proofs(self, nodes: DataFrame, roots: DataFrame) -> DataFrame:
        """Return each leaf in ``nodes`` with its ``proof``: the siblings of the leaf and of its ancestors.

        ``roots`` has one row per ``tree`` with ``lo``, ``hi`` and the rest of the ``proof`` above that root.
        Each leaf keeps its ``payload`` and inherits any extra columns from its root.
        """
        paths = roots
        inherited_cols = roots.drop("tree", "lo", "hi", "proof").columns
        for base, top in reversed(self._bands or [(0, 1)]):
            # For a shorter tree, use the root as the base node until traversal reaches the tree's own bands.
            is_base = (col("level") == base) | (is_root() & (col("level") < base))
            band_proofs = self._steps(nodes.filter(is_base), nodes, base, top)
            upper_proofs = paths.select(
                "tree",
                self._bucket(top),
                struct("lo", "hi", "proof").alias("above"),
                *inherited_cols,
            )
            proof = concat("proof", "above.proof").alias("proof")
            joined = band_proofs.join(upper_proofs, ["tree", "bucket"]).filter(
                _is_contained_in("above")
            )
            paths = joined.select("tree", "lo", "hi", "payload", proof, *inherited_cols)
            paths = materialize(paths) if base else paths
        return paths

    def around(self, nodes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Return the nodes needed to prove ``leaves``: the leaves, their ancestors and the siblings of both.

        Only the given leaves keep their ``payload``.
        """
        join_keys = ["tree", "level", "bucket"]
        parent_bucket = self._bucket("level + 1")
        levels = explode(
            sequence(lit(0), lit(_tree_height(self.arity, self.max_leaves)))
        )
        paths = materialize(
            leaves.withColumn("level", levels)
            .select("tree", "level", parent_bucket)
            .distinct()
        )
        proof_nodes = (
            nodes.select(*NODE_COLUMNS, parent_bucket)
            .join(broadcast_if_small(paths), join_keys, "left_semi")
            .select(NODE_COLUMNS)
        )
        other_nodes = proof_nodes.join(leaves, ["tree", "level", "lo"], "left_anti")
        return leaves.unionByName(other_nodes, allowMissingColumns=True)

    @property
    def _bands(self) -> list[tuple[int, int]]:
        """The ``(base, top)`` levels of each band, ordered from the leaves up."""
        height = _tree_height(self.arity, self.max_leaves)
        n_levels = _tree_height(self.arity, _BAND_NODES + 1) - 1
        return [
            (base, min(base + n_levels, height)) for base in range(0, height, n_levels)
        ]

    def _span(self, level: int | str) -> str:
        """Return a SQL expression for the number of leaves under a full node at ``level``."""
        spans = (
            f"{self.arity**exponent}L"
            for exponent in range(_tree_height(self.arity, self.max_leaves) + 2)
        )
        return f"array({', '.join(spans)})[{level}]"

    def _bucket(self, level: int | str) -> Column:
        """Return the bucket containing a node's ``lo``, with buckets as wide as a full node at ``level``."""
        return expr(f"lo DIV {self._span(level)} AS bucket")

    def _band_above(self, base_nodes: DataFrame, base: int, top: int) -> DataFrame:
        """Build the nodes at levels ``base + 1`` through ``top``, using one group per node at ``top``."""
        sorted_digests = sort_array(collect_list(struct("lo", "digest")))["digest"]
        groups = base_nodes.groupBy("tree", "n_leaves", self._bucket(top)).agg(
            sorted_digests.alias(f"level_{base}")
        )
        for level in range(base, top):
            groups = groups.withColumn(
                f"level_{level + 1}", self._parents(col(f"level_{level}"))
            )
        levels = [
            struct(lit(level).alias("level"), col(f"level_{level}").alias("digests"))
            for level in range(base + 1, top + 1)
        ]
        level_rows = groups.select("tree", "n_leaves", "bucket", inline(array(*levels)))
        valid_levels = level_rows.filter(f"{self._span('level - 1')} < n_leaves")
        exploded = valid_levels.select(
            "*", posexplode("digests").alias("place", "digest")
        )
        span = expr(self._span("level"))
        lo = col("bucket") * self.arity**top + col("place") * span
        return exploded.withColumns(
            {"lo": lo, "hi": least(lo + span, "n_leaves")}
        ).select(NODE_COLUMNS)

    def _parents(self, digests: Column) -> Column:
        def hash_children(start: Column) -> Column:
            return sha256_concat(array_join(F.slice(digests, start, self.arity), ""))

        return transform(
            sequence(lit(1), size(digests), lit(self.arity)), hash_children
        )

    def _steps(
        self, base_nodes: DataFrame, nodes: DataFrame, base: int, top: int
    ) -> DataFrame:
        """Return each base node with its partial ``proof`` within the band and its bucket at ``top``."""
        children = nodes.filter(col("level").between(base, top - 1) & ~is_root())
        parent_struct = struct(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            sort_array(collect_list(struct("lo", "hi", "digest"))).alias("children"),
        )
        at_parent_level = children.withColumn("level", col("level") + 1)
        parents = at_parent_level.groupBy("tree", "level", self._bucket("level")).agg(
            parent_struct.alias("ancestor")
        )
        levels = explode(sequence(lit(base + 1), lit(top))).alias("level")
        probes = base_nodes.select("tree", "lo", "hi", levels).select(
            "*", self._bucket("level")
        )
        ancestors = probes.join(parents, ["tree", "level", "bucket"])

        # Split each ancestor's children into the siblings before and after the child on the proof path.
        sides = {
            "before": F.filter(
                "ancestor.children", lambda child: child.hi <= col("lo")
            ),
            "after": F.filter("ancestor.children", lambda child: child.lo >= col("hi")),
        }
        siblings = struct(
            *(
                array_join(side["digest"], "").alias(name)
                for name, side in sides.items()
            )
        )
        steps = ancestors.filter(_is_contained_in("ancestor")).select(
            "tree",
            "lo",
            "hi",
            struct("level", siblings.alias("siblings")).alias("step"),
        )
        rows = steps.unionByName(
            base_nodes.select("tree", "lo", "hi", "payload"), allowMissingColumns=True
        )
        return (
            rows.select("*", self._bucket(top))
            .repartition("tree", "bucket")
            .groupBy("tree", "bucket", "lo", "hi")
            .agg(
                any_value("payload", True).alias("payload"),
                sort_array(collect_list("step"))["siblings"].alias("proof"),
            )
        )


def is_root() -> Column:
    """Return whether a node covers all leaves of its tree."""
    return col("hi") - col("lo") == col("n_leaves")


def _is_contained_in(outer: str) -> Column:
    return (col(f"{outer}.lo") <= col("lo")) & (col("hi") <= col(f"{outer}.hi"))


def _tree_height(arity: int, n_leaves: int) -> int:
    """Return the lowest level at which a single node covers ``n_leaves`` leaves."""
    return next(level for level in range(64) if arity**level >= n_leaves)
