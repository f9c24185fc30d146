"""Hamming distance search over fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into ``m`` parts. If the per-part thresholds sum to ``distance - m + 1``, two
fingerprints within ``distance`` are within the threshold in at least one part; a threshold of -1
skips that part. For each fingerprint, the search picks the thresholds expected to produce the fewest
candidates, probes the values within those thresholds, and verifies the resulting candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import (
    map_batches,
    ranges,
    runs,
    slice_by_weight,
    rebatch_by_group,
)
from skylag.llm.cells import compare_in_cells, slice_count
from skylag.llm.components import EDGE_SCHEMA, to_star_edges
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured
from skylag.sources.scratch import checkpoint_to_scratch

N_BITS = 64
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 50.0
_HISTOGRAM_BITS = 11
_ROWS_PER_STEP = 2048
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with histograms for estimating the number of candidates per probe.

    ``shares[k][value, d]`` is the fraction of fingerprints that differ from ``value`` in exactly ``d``
    bits of the part's ``k``-th bit chunk. Chunks are assumed to be independent.
    """

    bits: tuple[int, ...]
    shares: tuple[np.ndarray, ...]

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        values = np.zeros_like(fingerprints)
        for position, bit in enumerate(self.bits):
            values |= ((fingerprints >> bit) & 1) << position
        return values

    def costs(self, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Estimate the cost of thresholds -1, 0, 1 and so on for each value."""
        n_radii = self.shares[0].shape[1]
        distance_pmf = np.eye(1, n_radii).repeat(len(values), axis=0)
        for chunk_index, shares in enumerate(self.shares):
            chunk_pmf = shares[_extract_bit_chunk(values, chunk_index)]
            distance_pmf = np.stack(
                [
                    (distance_pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                    for d in range(n_radii)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), d) for d in range(n_radii)], float
        )
        return np.pad(
            np.cumsum(n_rows * distance_pmf + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_links(
    fingerprints: Measured,
    distance: int,
    n_parts: int | None = None,
    slice_rows: int = 256,
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must have a unique ``id`` and a unique ``fingerprint``. ``n_parts`` is derived from
    the row count by default; it affects only the cost, never the components.
    """
    if not 0 <= distance < N_BITS:
        raise ValueError(f"The distance must be from 0 to {N_BITS - 1}, not {distance}")
    df = fingerprints.rows
    n_rows = fingerprints.n_rows
    bit_groups = group_correlated_bits(
        _compute_bit_correlations(df), n_parts or _choose_num_parts(n_rows, distance)
    )
    parts = _build_parts_with_histograms(df, bit_groups, distance)
    schema = "bucket bigint, id bigint, fingerprint bigint, is_left boolean, is_right boolean"
    entries = checkpoint_to_scratch(
        map_batches(
            df,
            partial(_generate_index_and_probe_entries, parts, n_rows, distance),
            schema,
        )
    )
    slice_counts = {
        f"{side}_slices": slice_count(F.count_if(f"is_{side}"), slice_rows)
        for side in ("left", "right")
    }
    bucket_sizes = entries.groupBy("bucket").agg(
        *(count.alias(name) for name, count in slice_counts.items())
    )
    hot_buckets = bucket_sizes.where("left_slices > 1 OR right_slices > 1")
    sliced = (
        lookup_join(entries, hot_buckets, ["bucket"])
        .fillna(1, list(slice_counts))
        .where("left_slices > 0 AND right_slices > 0")
    )
    return compare_in_cells(
        sliced, partial(_verify_candidate_pairs, distance), EDGE_SCHEMA
    )


def group_correlated_bits(
    correlations: np.ndarray, n_parts: int
) -> list[tuple[int, ...]]:
    """Split the bits into equal-width parts, greedily adding the most correlated bits to each part.

    This concentrates the skew in a few parts, which the affected fingerprints can then skip.
    """
    abs_correlations = np.abs(correlations) - np.diag(np.abs(np.diag(correlations)))
    unassigned, groups = list(range(N_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        width = math.ceil(len(unassigned) / remaining_parts)
        group = [
            unassigned.pop(
                int(
                    abs_correlations[np.ix_(unassigned, unassigned)]
                    .max(axis=1)
                    .argmax()
                )
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Find each row's minimum-cost thresholds that sum to ``distance - parts + 1``, using dynamic programming.

    ``costs[part][row, t + 1]`` is the cost of threshold ``t``, so the total budget is ``distance + 1`` units.
    """
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        candidates = [
            part_costs[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(distance + 2)
        ]
        backpointers.append(
            np.stack([candidate.argmin(axis=1) for candidate in candidates], axis=1)
        )
        min_costs = np.stack(
            [candidate.min(axis=1) for candidate in candidates], axis=1
        )
    remaining = np.full(len(min_costs), distance + 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(len(min_costs)), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def _choose_num_parts(n_rows: int, distance: int) -> int:
    """Return the number of parts that minimises the cost for uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = [(distance + 1 + part) // n_parts for part in range(n_parts)]
        return sum(math.comb(width, d) for budget in budgets for d in range(budget)) * (
            _PROBE_COST + n_rows / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _extract_bit_chunk(values: np.ndarray, chunk_index: int) -> np.ndarray:
    return (values >> (chunk_index * _HISTOGRAM_BITS)) & ((1 << _HISTOGRAM_BITS) - 1)


def _sum_count_vectors(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the count vectors of length ``size`` that ``count_fn`` returns for each batch of fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"place": np.flatnonzero(total), "n": total[total != 0]})

    sums = (
        map_batches(df.select("fingerprint"), sum_partition, "place bigint, n bigint")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _compute_bit_correlations(df: DataFrame) -> np.ndarray:
    def count_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [
                (fingerprints[:, None] >> np.arange(N_BITS)) & 1,
                np.ones(len(fingerprints)),
            ]
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    sums = _sum_count_vectors(df, count_cooccurrences, (N_BITS + 1) ** 2).reshape(
        N_BITS + 1, -1
    )
    moments = sums / max(sums[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _build_parts_with_histograms(
    df: DataFrame, bit_groups: list[tuple[int, ...]], distance: int
) -> list[BitPartition]:
    n_chunks = math.ceil(len(bit_groups[0]) / _HISTOGRAM_BITS)
    n_values = 1 << _HISTOGRAM_BITS

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        values = [BitPartition(bits, ()).values(fingerprints) for bits in bit_groups]
        return np.concatenate(
            [
                np.bincount(
                    _extract_bit_chunk(part_values, chunk_index), minlength=n_values
                )
                for part_values in values
                for chunk_index in range(n_chunks)
            ]
        )

    counts = _sum_count_vectors(
        df, compute_histograms, len(bit_groups) * n_chunks * n_values
    ).reshape(len(bit_groups), n_chunks, n_values)
    shares = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    neighbours_by_distance = [
        np.arange(n_values)[:, None] ^ _bit_flip_masks(_HISTOGRAM_BITS, d)
        for d in range(distance + 1)
    ]
    return [
        BitPartition(
            bits,
            tuple(
                np.stack(
                    [
                        chunk_shares[neighbours].sum(axis=1)
                        for neighbours in neighbours_by_distance
                    ],
                    axis=1,
                )
                for chunk_shares in part_shares
            ),
        )
        for bits, part_shares in zip(bit_groups, shares)
    ]


@cache
def _bit_flip_masks(width: int, n_flipped: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), n_flipped)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _generate_index_and_probe_entries(
    parts: list[BitPartition],
    n_rows: int,
    distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint by its value in every part (right side) and emit probes within its thresholds (left)."""
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, _ROWS_PER_STEP):
            batch = input_batch.slice(start, _ROWS_PER_STEP)
            ids, fingerprints = batch["id"].to_numpy(), batch["fingerprint"].to_numpy()
            values = [part.values(fingerprints) for part in parts]
            thresholds = allocate_thresholds(
                [
                    part.costs(part_values, n_rows)
                    for part, part_values in zip(parts, values)
                ],
                distance,
            )
            for part_index, (part, part_values, part_thresholds) in enumerate(
                zip(parts, values, thresholds.T)
            ):
                for radius in range(max(part_thresholds.max(), 0) + 1):
                    masks = _bit_flip_masks(len(part.bits), radius)
                    row_indices = np.flatnonzero(
                        (part_thresholds >= radius) | (radius == 0)
                    ).repeat(len(masks))
                    yield pa.record_batch(
                        {
                            "bucket": (
                                part_values[row_indices]
                                ^ np.resize(masks, len(row_indices))
                            )
                            * len(parts)
                            + part_index,
                            "id": ids[row_indices],
                            "fingerprint": fingerprints[row_indices],
                            "is_left": part_thresholds[row_indices] >= radius,
                            "is_right": np.full(len(row_indices), radius == 0),
                        }
                    )


def _verify_candidate_pairs(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "cell"):
        ids = batch["id"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        is_left, is_right = (
            batch[side].to_numpy(zero_copy_only=False)
            for side in ("is_left", "is_right")
        )
        starts, lengths = runs(batch["cell"].to_numpy())
        n_right = np.add.reduceat(is_right.astype(np.int64), starts)
        probes = np.flatnonzero(is_left)
        right_starts = (starts + lengths - n_right).repeat(lengths)[probes]
        right_counts = n_right.repeat(lengths)[probes]
        nodes = parents = np.zeros(0, np.int64)
        for probe_slice in slice_by_weight(right_counts, _PAIRS_PER_STEP):
            probe_indices, right = ranges(
                right_starts[probe_slice], right_counts[probe_slice]
            )
            left = probes[probe_slice][probe_indices]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            nodes, parents = to_star_edges(
                np.append(nodes, ids[left[is_match]]),
                np.append(parents, ids[right[is_match]]),
            )
        yield pa.record_batch({"node": nodes, "parent": parents})
