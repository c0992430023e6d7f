"""Array-backed BK-trees (Burkhard and Keller, 1973) of 64-bit fingerprints, built and searched level by level."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

# Edges are encoded as parent * _EDGE_STRIDE + distance. The stride fits distances 0-64 plus a radius on either side.
_EDGE_STRIDE = 256
_VISITS_PER_BATCH = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per key, stored as parallel arrays with one entry per node, sorted by ``edges``.

    An edge encodes a node's parent and their Hamming distance, so children within a distance range are
    contiguous. Roots come first, sorted by key, and have a negative sentinel edge.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the forest by level. The first entry on each new edge becomes a node; the rest go into its subtree."""
        pending, edges = np.arange(len(keys)), keys
        nodes_by_level, node_edges, n_nodes = [], [], 0
        while len(pending):
            new_edges, first_indices, group_ids = np.unique(
                edges, return_index=True, return_inverse=True
            )
            nodes_by_level.append(pending[first_indices])
            node_edges.append(
                new_edges if n_nodes else np.full(len(first_indices), -_EDGE_STRIDE)
            )
            distances = hamming_distance(
                fingerprints[pending], fingerprints[nodes_by_level[-1]][group_ids]
            )
            edges = np.delete(
                (n_nodes + group_ids) * _EDGE_STRIDE + distances, first_indices
            )
            pending = np.delete(pending, first_indices)
            n_nodes += len(first_indices)
        nodes = np.concatenate(nodes_by_level)
        return cls(keys[nodes], fingerprints[nodes], np.concatenate(node_edges))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a forest written by ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i8").reshape(3, -1))

    def to_bytes(self) -> bytes:
        """Serialize the forest using 24 bytes per node."""
        return np.array(self, "<i8").tobytes()

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query indices, node indices) for all same-key matches within ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query's distance to the parent can lead
        to a match, so all other edges are pruned.
        """
        root_keys = self.keys[self.edges < 0]
        roots = np.searchsorted(root_keys, keys)
        queries_with_root = np.flatnonzero(root_keys.take(roots, mode="clip") == keys)
        pending = [(queries_with_root, roots[queries_with_root])]
        while pending:
            queries, nodes = pending.pop()
            distances = hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            yield queries[distances <= radius], nodes[distances <= radius]
            child_starts = np.searchsorted(
                self.edges, nodes * _EDGE_STRIDE + distances - radius
            )
            counts = (
                np.searchsorted(
                    self.edges, nodes * _EDGE_STRIDE + distances + radius, side="right"
                )
                - child_starts
            )
            queries = np.repeat(queries, counts)
            children = np.arange(len(queries)) + np.repeat(
                child_starts + counts - np.cumsum(counts), counts
            )
            for start in range(0, len(queries), _VISITS_PER_BATCH):
                pending.append(
                    (
                        queries[start : start + _VISITS_PER_BATCH],
                        children[start : start + _VISITS_PER_BATCH],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
