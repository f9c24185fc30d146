"""Multiway number partitioning by the differencing method of Karmarkar and Karp."""

from heapq import heapify, heappop, heappush

import numpy as np


def assign_balanced_windows(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Assign each item a zero-based index into ``n_windows`` windows so that their loads are nearly equal.

    Every item starts as its own partial partition. The two partitions with the largest spread
    between their heaviest and lightest window are merged, heaviest with lightest, until one is left.
    A partition is a heap of its non-empty windows, each stored as a load and a representative item.
    """
    parent = np.arange(len(lengths))
    partitions = [
        (-length, item, length, [(length, item)])
        for item, length in enumerate(lengths.tolist())
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, windows), (_, _, other_max_load, other_windows) = (
            heappop(partitions),
            heappop(partitions),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        n_empty, max_load = n_windows - len(windows), max(max_load, other_max_load)
        lightest = [heappop(windows) for _ in other_windows[n_empty:]]
        for window in other_windows[:n_empty]:
            heappush(windows, window)
        for (heavy_load, item), (light_load, root) in zip(
            other_windows[n_empty:], lightest
        ):
            parent[item] = root
            heappush(windows, (heavy_load + light_load, root))
            max_load = max(max_load, heavy_load + light_load)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, windows))
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return np.unique(parent, return_inverse=True)[1]


def assign_windows_by_capacity(
    lengths: np.ndarray, capacity: int, slack: float = 0.01
) -> np.ndarray:
    """Bin-pack items into few windows without exceeding ``capacity``, and return their zero-based window indices.

    The window count starts at its lower bound and increases whenever the capacity is exceeded.
    Windows filled to within a fraction ``slack`` of the capacity are closed, so each new
    attempt rebalances only the remaining items.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(
            f"An item of length {lengths.max()} cannot fit a window of {capacity}"
        )
    assignments = np.zeros(len(lengths), np.int64)
    n_closed = 0
    pending = np.arange(len(lengths))
    n_windows = max(1, -(-int(lengths.sum()) // capacity))
    while len(pending):
        window_ids = assign_balanced_windows(lengths[pending], n_windows)
        loads = np.bincount(window_ids, lengths[pending])
        excess = np.maximum(loads - capacity, 0).sum()
        is_closed = (loads <= capacity) & (
            (loads >= capacity * (1 - slack)) | (excess == 0)
        )
        is_packed = is_closed[window_ids]
        assignments[pending[is_packed]] = (
            n_closed + (np.cumsum(is_closed) - 1)[window_ids[is_packed]]
        )
        n_closed += int(is_closed.sum())
        pending = pending[~is_packed]
        n_windows += 1 + int(excess // (2 * capacity)) - int(is_closed.sum())
    return assignments
