"""BK-trees (Burkhard and Keller, 1973) of 64-bit fingerprints under the Hamming distance.

A node's children are keyed by their distance to it. By the triangle inequality, a query at distance
``d`` from a node has matches only under the edges from ``d - radius`` to ``d + radius``.

A tree is an array of nodes in breadth-first order, with siblings sorted by key. Bit ``k - 1`` of a
node's ``edges`` is set if it has a child at distance ``k``, so children are located by popcount.
"""

import numpy as np

from gridloom.llm.buffers import lengths_to_offsets, ranges

FINGERPRINT_BITS = 64
NODE_DTYPE = np.dtype([("fingerprint", "<u8"), ("edges", "<u8")])


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Build a tree level by level from one or more distinct fingerprints, as if inserted in order."""
    tree = np.zeros(len(fingerprints), NODE_DTYPE)
    tree["fingerprint"][0], pending = fingerprints[0], fingerprints[1:]
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        keys = np.bitwise_count(pending ^ tree["fingerprint"][parents]) - 1
        _, first, edge_ids = np.unique(
            parents * FINGERPRINT_BITS + keys, return_index=True, return_inverse=True
        )
        np.bitwise_or.at(tree["edges"], parents[first], np.uint64(1) << keys[first])
        n_inserted = len(tree) - len(pending)
        tree["fingerprint"][n_inserted : n_inserted + len(first)] = pending[first]
        pending = np.delete(pending, first)
        parents = np.delete(n_inserted + edge_ids, first)
    return tree


def search(
    tree: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and node indices of matches within ``radius``, and the number of nodes visited."""
    fingerprints = tree["fingerprint"].copy()
    edges = tree["edges"].copy()
    first_child = 1 + lengths_to_offsets(np.bitwise_count(edges))
    prefix_masks = np.array(
        [2**key - 1 for key in range(FINGERPRINT_BITS + 1)], np.uint64
    )
    below_range_masks = prefix_masks.take(
        np.arange(FINGERPRINT_BITS + 1) - radius - 1, mode="clip"
    )
    in_range_masks = (
        prefix_masks.take(np.arange(FINGERPRINT_BITS + 1) + radius, mode="clip")
        ^ below_range_masks
    )

    query_ids = np.arange(len(queries))
    nodes = np.zeros(len(queries), np.int64)
    matches = [np.empty((2, 0), np.int64)]
    n_visited = 0
    while len(nodes):
        distances = np.bitwise_count(queries[query_ids] ^ fingerprints[nodes])
        node_edges = edges[nodes]
        match_indices = np.flatnonzero(distances <= radius)
        matches.append(np.stack([query_ids[match_indices], nodes[match_indices]]))
        n_visited += len(nodes)
        starts = first_child[nodes] + np.bitwise_count(
            node_edges & below_range_masks[distances]
        )
        n_children_in_range = np.bitwise_count(node_edges & in_range_masks[distances])
        query_ids = query_ids.repeat(n_children_in_range)
        nodes = ranges(starts, n_children_in_range)
    return *np.hstack(matches), n_visited
