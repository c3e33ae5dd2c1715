"""Task-local connected components, used to combine edges map-side before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from dockscout.kernels.arrays import rebatch


def connected_components(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component, using hooking and pointer jumping."""
    root = np.arange(num_nodes)
    while (unmerged := root[source] != root[target]).any():
        source = root[source[unmerged]]
        target = root[target[unmerged]]
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while (root[root] != root).any():
            root = root[root]
    return root


def propose_leaders(
    batches: Iterator[pa.RecordBatch], seed: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Propose the lowest-hash node in each node's component as its leader, per batch of ``at_once`` edges.

    All tasks use the same hash function, so a node's best proposal hashes no higher than any of its neighbors.
    """
    for edges in rebatch(batches, at_once):
        endpoints = np.concatenate(
            [edges["source"].to_numpy(), edges["target"].to_numpy()]
        )
        hashes = pd.util.hash_array(
            pd.util.hash_array(endpoints) + np.uint64(seed)
        ).view(np.int64)
        hashes, first, node_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        leader = connected_components(*np.split(node_idx, 2), len(hashes))
        yield pa.record_batch(
            {
                "node": endpoints[first],
                "leader": endpoints[first[leader]],
                "lot": hashes[leader],
            }
        )
