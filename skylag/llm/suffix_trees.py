"""Subtrees of a sparse suffix tree, stored as a suffix array and a longest common prefix (LCP) array.

An internal node is a run of adjacent leaves that share a prefix of words, so the run lists every occurrence of
that prefix. Because the tree is sparse (it holds only some of the suffixes), a node's repeat is extended to the
left, using the words that precede its leaves, until it is maximal (Khan, Bloom, Kruglyak and Singh, 2009).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Subtree:
    """Leaves sorted by path, and the depth at which each branches from the previous leaf (the LCP array)."""

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "Subtree":
        """Build a subtree from one row of word ids per leaf. Big-endian rows sort the same by byte as by word."""
        sort_keys = (
            np.ascontiguousarray(paths, ">u4").view(f"S{4 * paths.shape[1]}").ravel()
        )
        leaves = np.argsort(sort_keys, kind="stable")
        in_common_prefix = np.logical_and.accumulate(
            paths[leaves[1:]] == paths[leaves[:-1]], axis=1
        )
        return cls(leaves, np.concatenate([[-1], in_common_prefix.sum(axis=1)]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its highest ancestor that is at least ``depth`` words deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth) - 1
        return node_ids


def find_repeated_windows(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the positions in ``word_ids`` that start a window also found in a document with a smaller id.

    ``word_ids`` holds the 1-based word ids of concatenated passages, delimited by ``offsets``. Each passage holds one
    suffix, which starts at its entry in ``anchors``, and every window of the passage contains that position.
    """
    left_lengths = anchors - offsets[:-1]
    forward_tree = Subtree.of(
        _build_padded_paths(word_ids, anchors, 1, offsets[1:] - anchors)
    )
    backward_tree = Subtree.of(
        _build_padded_paths(word_ids, anchors - 1, -1, left_lengths)
    )
    is_repeat = np.zeros(len(word_ids), bool)
    for n_left in range(left_lengths.max() + 1):
        leaves = np.flatnonzero(
            (n_left <= left_lengths) & (anchors - n_left + window <= offsets[1:])
        )
        window_keys = (
            forward_tree.nodes_at(window - n_left)[leaves] * len(anchors)
            + backward_tree.nodes_at(n_left)[leaves]
        )
        group_ids = np.unique(window_keys, return_inverse=True)[1]
        min_doc_ids = np.full(len(leaves), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        is_repeat[anchors[leaves] - n_left] = doc_ids[leaves] > min_doc_ids[group_ids]
    return is_repeat


def _build_padded_paths(
    word_ids: np.ndarray, starts: np.ndarray, direction: int, lengths: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row of word ids per start position."""
    steps = np.arange(max(lengths.max(), 1))
    return word_ids.take(starts[:, None] + direction * steps, mode="clip") * (
        steps < lengths[:, None]
    )
