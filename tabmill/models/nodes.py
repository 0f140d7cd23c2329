"""Store and evaluate multiple decision trees as a single flat node array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LEAF = -1

# A row is routed to node ``left`` if its bin is at most ``bin``, and to ``left + 1`` otherwise.
FITTED_NODE_DTYPE = np.dtype(
    [
        ("tree", "<i4"),
        ("left", "<i4"),
        ("channel", "<i4"),
        ("depth", "<i2"),
        ("bin", "u1"),
        ("is_open", "?"),
        ("gain", "<f8"),
        ("value", "<f8"),
    ]
)
# ``place`` is a node's index among the nodes searched in the same pass.
NODE_DTYPE = np.dtype(
    [*FITTED_NODE_DTYPE.descr, ("seed", "<u8"), ("sums", "<f8", 3), ("place", "<i8")]
)

_BITS_PER_BATCH = 1 << 17
_COMPARISONS_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 14


def init_roots(tree_ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Create an open root node for each tree."""
    roots = np.zeros(len(tree_ids), NODE_DTYPE)
    roots["tree"], roots["seed"], roots["left"], roots["is_open"] = (
        tree_ids,
        seeds,
        LEAF,
        True,
    )
    return roots


def apply_splits(nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Record the node sums and append two open children for each split with positive gain."""
    valid_splits = splits[splits["gain"] > 0]
    parents = valid_splits["node"]
    children = init_roots(
        np.repeat(nodes["tree"][parents], 2), np.repeat(nodes["seed"][parents], 2)
    )
    children["depth"] = np.repeat(nodes["depth"][parents] + 1, 2)
    children["sums"][0::2] = valid_splits["left"]
    children["sums"][1::2] = valid_splits["sums"] - valid_splits["left"]

    updated = np.concatenate([nodes, children])
    updated["sums"][splits["node"]] = splits["sums"]
    updated["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    for field in ("channel", "bin", "gain"):
        updated[field][parents] = valid_splits[field]
    return updated


def to_fitted_nodes(nodes: np.ndarray) -> np.ndarray:
    """Drop the node fields that are only needed during training."""
    return nodes[list(FITTED_NODE_DTYPE.names)].astype(FITTED_NODE_DTYPE)


def select(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Filter nodes by a boolean mask. A node whose children are removed becomes a leaf."""
    new_index = np.append(np.where(mask, np.cumsum(mask) - 1, LEAF), LEAF)
    selected = np.compress(mask, nodes)
    selected["left"] = new_index[selected["left"]]
    return selected


def join(node_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays and offset their child indices."""
    sizes = np.array([len(nodes) for nodes in node_arrays], np.int32)
    combined = np.concatenate(node_arrays or [np.empty(0, FITTED_NODE_DTYPE)])
    combined["left"] += np.repeat(np.cumsum(sizes) - sizes, sizes) * (
        combined["left"] != LEAF
    )
    return combined


def _encode_split_conditions(nodes: np.ndarray) -> np.ndarray:
    return nodes["channel"] << 8 | nodes["bin"]


def internal_nodes_by_depth(nodes: np.ndarray) -> list[np.ndarray]:
    """Return the indices of internal nodes grouped by depth, starting at the roots."""
    internal = np.flatnonzero(nodes["left"] != LEAF)
    depths = nodes["depth"][internal]
    return [internal[depths == depth] for depth in np.unique(depths)]


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    words = np.zeros((len(flags), (flags.shape[1] + 63) // 64), np.uint64)
    words.view(np.uint8)[:, : (flags.shape[1] + 7) // 8] = np.packbits(flags, axis=1)
    return words


def unpack_bitmaps(bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    """Unpack bitmaps into a matrix of zeros and ones."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, count=num_rows)


def _evaluate_split_conditions(
    conditions: np.ndarray, binned: np.ndarray
) -> np.ndarray:
    """Return a bitmap of the rows routed right by each condition, evaluated in batches."""
    bitmaps = np.empty((len(conditions), (binned.shape[1] + 63) // 64), np.uint64)
    channels = conditions >> 8
    thresholds = conditions.astype(np.uint8)[:, None]
    batch_size = max(_COMPARISONS_PER_BATCH // max(binned.shape[1], 1), 1)
    for offset in range(0, len(conditions), batch_size):
        batch = slice(offset, offset + batch_size)
        bitmaps[batch] = _pack_bitmaps(binned[channels[batch]] > thresholds[batch])
    return bitmaps


def compute_node_memberships(
    nodes: np.ndarray, binned: np.ndarray, root_masks: np.ndarray | None = None
) -> np.ndarray:
    """Return a bitmap of the rows in each node. ``root_masks`` selects the rows for each root.

    A split routes 64 rows per word, which is faster than row-by-row traversal for small trees.
    """
    memberships = np.empty((len(nodes), (binned.shape[1] + 63) // 64), np.uint64)
    all_rows = np.ones((1, binned.shape[1]), bool)
    memberships[nodes["depth"] == 0] = _pack_bitmaps(
        all_rows if root_masks is None else root_masks
    )
    conditions, condition_idx = np.unique(
        _encode_split_conditions(nodes), return_inverse=True
    )
    goes_right = _evaluate_split_conditions(conditions, binned)
    batch_size = max(_WORDS_PER_BATCH // max(memberships.shape[1], 1), 1)
    for level in internal_nodes_by_depth(nodes):
        for parents in np.split(level, range(batch_size, len(level), batch_size)):
            parent_rows = memberships[parents]
            left = nodes["left"][parents]
            memberships[left + 1] = right_rows = (
                parent_rows & goes_right[condition_idx[parents]]
            )
            memberships[left] = parent_rows ^ right_rows
    return memberships


def add_up(
    nodes: np.ndarray, binned: np.ndarray, output_ids: np.ndarray, num_outputs: int
) -> np.ndarray:
    """Sum tree predictions into a (num_outputs, rows) matrix, grouped by per-node ``output_ids``.

    Each row's leaf index within a tree is reconstructed bit by bit from the leaf bitmaps.
    """
    num_rows = binned.shape[1]
    leaves = np.flatnonzero(nodes["left"] == LEAF)
    totals = np.zeros((num_outputs, num_rows))
    if not len(leaves):
        return totals
    leaves = leaves[np.argsort(nodes["tree"][leaves], kind="stable")]
    _, tree_starts, leaf_counts = np.unique(
        nodes["tree"][leaves], return_index=True, return_counts=True
    )
    memberships = compute_node_memberships(nodes, binned)
    values = nodes["value"][leaves].astype(float)
    leaf_ids = np.arange(1 << int(leaf_counts.max() - 1).bit_length())

    batch_size = max(_BITS_PER_BATCH // max(num_rows, 1), 1)
    for offset in range(0, len(tree_starts), batch_size):
        batch = tree_starts[offset : offset + batch_size]
        leaf_bitmaps = memberships[leaves.take(leaf_ids[:, None] + batch, mode="clip")]
        leaf_bitmaps[leaf_ids[:, None] >= leaf_counts[offset : offset + batch_size]] = 0
        row_leaf_ids = np.zeros(
            (len(batch), num_rows), np.min_scalar_type(leaf_ids[-1])
        )
        while half := len(leaf_bitmaps) // 2:
            row_leaf_ids += row_leaf_ids
            row_leaf_ids += unpack_bitmaps(
                np.bitwise_or.reduce(leaf_bitmaps[half:]), num_rows
            )
            leaf_bitmaps = leaf_bitmaps[:half] | leaf_bitmaps[half:]
        for start, output_id, leaf_idx in zip(
            batch.tolist(), output_ids[leaves[batch]].tolist(), row_leaf_ids
        ):
            totals[output_id] += values[start:].take(leaf_idx)
    return totals
