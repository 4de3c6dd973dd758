"""Store fitted trees as a node table and score them with a native Spark SQL expression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast.functions.keys import quoted
from shelfcast.models.regressor import Regressor
from shelfcast.models.splits import NO_SPLIT
from shelfcast.sources.literals import create_literal_df

NODES_SCHEMA = (
    "tree_no int, node_no int, n_examples bigint, node_value double, "
    "feature string, threshold double, level int"
)

# Larger tables are rejected on read, since all nodes are compiled into a single expression.
MAX_NODES = 200_000


class Node(NamedTuple):
    """A tree node. The root is 1, node ``k`` has children ``2k`` and ``2k + 1``, and leaves have no ``feature``.

    An example goes to the right child if its feature exceeds ``threshold`` or equals ``level``.
    """

    tree_no: int
    node_no: int
    n_examples: int
    node_value: float
    feature: str | None = None
    threshold: float | None = None
    level: int | None = None


@dataclass(frozen=True)
class TreeTable:
    """A tree ensemble in the original feature and label units, so scoring needs no scaler.

    A prediction is the sum of the leaf values reached. Tree 0 is a single leaf holding the
    intercept, and a forest's values are already divided by its number of trees.
    """

    nodes: Sequence[Node]

    @classmethod
    def of(cls, regressor: Regressor) -> TreeTable:
        """Extract the reachable nodes of a forest or boosted model. Empty if it had no training examples."""
        model, spec = regressor.model, regressor.design
        feature_names = [*spec.features, *spec.indicators]
        label_scale = regressor.scaler.spreads[spec.label]

        def traverse(tree_idx: int, node_no: int) -> Iterator[Node]:
            tree = model.trees[tree_idx]
            node_idx = node_no - 1
            size = int(model.sizes[tree_idx][node_idx])
            value = float(model.values[tree_idx][node_idx] * label_scale)
            if node_idx >= len(tree) or tree[node_idx] == NO_SPLIT:
                yield Node(tree_idx + 1, node_no, size, value)
                return
            feature, split_value, is_level = tree[node_idx]
            condition = (
                {"level": int(split_value)} if is_level else {"threshold": split_value}
            )
            yield Node(
                tree_idx + 1, node_no, size, value, feature_names[feature], **condition
            )
            yield from traverse(tree_idx, 2 * node_no)
            yield from traverse(tree_idx, 2 * node_no + 1)

        nodes = [
            node
            for tree_idx in range(len(model.trees))
            for node in traverse(tree_idx, 1)
        ]
        n_examples = max((node.n_examples for node in nodes), default=0)
        intercept = Node(
            0,
            1,
            n_examples,
            model.constant * label_scale + regressor.scaler.offsets[spec.label],
        )
        return cls(sorted([intercept, *nodes]) if n_examples else [])

    @classmethod
    def from_table(cls, df: DataFrame) -> TreeTable:
        """Load a node table, raising ``ValueError`` on duplicate, orphaned or missing nodes."""
        nodes = [Node(*row) for row in df.select(*Node._fields).take(MAX_NODES + 1)]
        if len(nodes) > MAX_NODES:
            raise ValueError(f"a stored model may have {MAX_NODES} nodes")
        roots = {(node.tree_no, 1) for node in nodes}
        children = [
            (node.tree_no, 2 * node.node_no + side)
            for node in nodes
            if node.feature
            for side in (0, 1)
        ]
        if sorted(node[:2] for node in nodes) != sorted([*roots, *children]):
            raise ValueError("the nodes do not form whole trees")
        return cls(sorted(nodes))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-partition DataFrame with one row per node."""
        return create_literal_df(spark, self.nodes, NODES_SCHEMA).coalesce(1)

    def prediction(self, feature_sql: Callable[[str], str] = quoted) -> Column:
        """Return the prediction column, evaluated in the JVM. Null features go to the left child.

        By default, each feature is read from the column of the same name.
        """
        tree_exprs = [
            _tree_sql(tree, 1, feature_sql) for tree in self._distinct_trees()
        ]
        # Whole-stage code generation would put all trees into one method, too long for the JIT compiler.
        # A lambda disables it for this projection, so Spark compiles the trees as many short methods.
        zero_expr = "aggregate(array(0D), 0D, (total, term) -> total + term)"
        return expr(_balanced_sum_sql([zero_expr, *tree_exprs]))

    @property
    def baseline(self) -> float:
        """The prediction before any split is applied: the sum of the root values."""
        return sum((node.node_value for node in self.nodes if node.node_no == 1), 0.0)

    def effect_of(self, feature: str) -> TreeTable:
        """Return trees that compute one feature's contribution to the prediction, relative to ``baseline``.

        Each change in value from parent to child is attributed to the parent's split feature, so all
        contributions sum to the prediction minus ``baseline``. Subtrees that never use the feature are pruned.
        """

        def attribute_subtree(
            tree: Mapping[int, Node], node_no: int, contribution: float
        ) -> list[Node]:
            node, descendants = tree[node_no], []
            for child_no in (2 * node_no, 2 * node_no + 1) if node.feature else ():
                delta = (
                    tree[child_no].node_value - node.node_value
                    if node.feature == feature
                    else 0
                )
                descendants += attribute_subtree(tree, child_no, contribution + delta)
            if any(n.feature == feature for n in (node, *descendants)):
                return [node._replace(node_value=contribution), *descendants]
            return [Node(node.tree_no, node_no, node.n_examples, contribution)]

        return TreeTable(
            sorted(
                node
                for tree in self._distinct_trees()
                for node in attribute_subtree(tree, 1, 0.0)
            )
        )

    def _distinct_trees(self) -> list[dict[int, Node]]:
        """Merge trees with identical splits by summing their values. Each result is keyed by node number."""
        nodes_by_tree = defaultdict(list)
        trees_by_splits = defaultdict(dict)
        for node in self.nodes:
            nodes_by_tree[node.tree_no].append(node)
        for nodes in nodes_by_tree.values():
            merged_tree = trees_by_splits[
                tuple((n.node_no, n.feature, n.threshold, n.level) for n in nodes)
            ]
            for node in nodes:
                subtotal = (
                    merged_tree[node.node_no].node_value
                    if node.node_no in merged_tree
                    else 0
                )
                merged_tree[node.node_no] = node._replace(
                    node_value=subtotal + node.node_value
                )
        return list(trees_by_splits.values())


def _tree_sql(
    tree: Mapping[int, Node], node_no: int, feature_sql: Callable[[str], str]
) -> str:
    node = tree[node_no]
    if node.feature is None:
        return f"{node.node_value!r}D"
    condition = f"> {node.threshold!r}D" if node.level is None else f"= {node.level}"
    left_sql, right_sql = (
        _tree_sql(tree, 2 * node_no + side, feature_sql) for side in (0, 1)
    )
    return f"if({feature_sql(node.feature)} {condition}, {right_sql}, {left_sql})"


def _balanced_sum_sql(exprs: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression shallow."""
    mid = len(exprs) // 2
    return (
        f"({_balanced_sum_sql(exprs[:mid])} + {_balanced_sum_sql(exprs[mid:])})"
        if mid
        else exprs[0]
    )
