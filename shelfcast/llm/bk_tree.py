"""A Burkhard-Keller tree of 64-bit fingerprints, with vectorized level-by-level build and search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import ranges

_N_DISTANCES = 65
_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class BkTree:
    """A BK-tree that stores fingerprints in breadth-first order, starting with the root.

    ``edges[i]`` is the incoming edge of node ``i + 1``, encoded as ``65 * parent + distance to the
    parent``. Edges are sorted, so a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BkTree:
        """Build a tree from a non-empty array of unsigned fingerprints."""
        root, pending = np.split(np.unique(fingerprints), [1])
        nodes = root
        edges = np.empty(0, np.int64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _N_DISTANCES + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> BkTree:
        """Deserialize a tree from the output of ``to_bytes``."""
        values = np.frombuffer(serialized, "<u8")
        nodes, edges = np.split(values, [len(values) // 2 + 1])
        return cls(nodes, edges.astype(np.int64))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self.nodes.astype("<u8").tobytes() + self.edges.astype("<u8").tobytes()

    def within(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all (probe, node) pairs with a Hamming distance of at most ``radius``.

        By the triangle inequality, a probe at distance d from a node can only match in the
        subtrees keyed d - radius to d + radius, so all other subtrees are pruned.
        """
        child_counts = np.bincount(self.edges, minlength=len(self.nodes) * _N_DISTANCES)
        child_offsets = np.cumsum(np.append(1, child_counts), dtype=np.int32)
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            active_probes = probes[batch_start : batch_start + _PROBE_BATCH_SIZE]
            node_ids = np.zeros(len(active_probes), np.int64)
            while len(active_probes):
                distances = np.bitwise_count(
                    active_probes ^ self.nodes[node_ids]
                ).astype(np.int64)
                is_match = distances <= radius
                yield active_probes[is_match], self.nodes[node_ids[is_match]]
                low = child_offsets[
                    node_ids * _N_DISTANCES + np.maximum(distances - radius, 0)
                ]
                high = child_offsets[
                    node_ids * _N_DISTANCES
                    + np.minimum(distances + radius + 1, _N_DISTANCES)
                ]
                active_probes = np.repeat(active_probes, high - low)
                node_ids = ranges(low, high - low)
