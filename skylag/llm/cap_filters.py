"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their dot product exceeds the cap height. The
directions of a code are all sums of one codeword from each of three orthogonal subspaces, so millions
of them are described by a few hundred codewords, and the filters that a vector passes can be enumerated
without an exhaustive search.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from skylag.llm.batches import ranges

_N_BLOCKS = 3
# Shorter vectors are zero-padded, since narrow caps in low dimensions rarely contain both vectors of a pair.
_MIN_DIMENSION = 48
_MIN_CODEWORDS, _MAX_CODEWORDS = 4, 4096
_MAX_CODES = 96
_N_TRIAL_PAIRS = 4096
# Directions per code for each input vector; enough to make chance collisions rare.
_DIRECTIONS_PER_VECTOR = 32


@dataclass(frozen=True)
class CapFilters:
    """``n_codes`` independent product codes of ``n_codewords ** 3`` directions each, all generated from ``seed``."""

    dimension: int
    n_codewords: int
    height: float
    n_codes: int
    seed: int

    @classmethod
    def design(
        cls, dimension: int, n_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "CapFilters":
        """Build filters so that a pair with similarity ``cosine`` collides with probability ``recall``.

        More similar pairs collide more often. The height is set so that a vector passes one filter per code on
        average, and the number of codes is estimated from one code's collision rate on random pairs. If too
        many codes would be needed, the number of codewords is reduced.
        """
        dimension = max(dimension, _MIN_DIMENSION)
        target_codewords = math.ceil(
            (_DIRECTIONS_PER_VECTOR * n_vectors) ** (1 / _N_BLOCKS)
        )
        n_codewords = min(max(target_codewords, _MIN_CODEWORDS), _MAX_CODEWORDS)
        left, right = _sample_vector_pairs(dimension, cosine, seed)
        while True:
            trial = cls(
                dimension,
                n_codewords,
                _cap_height(dimension, n_codewords**-_N_BLOCKS),
                1,
                seed,
            )
            (left_rows, left_filters), (right_rows, right_filters) = trial.decode(
                left
            ), trial.decode(right)
            collisions = np.intersect1d(
                left_filters * _N_TRIAL_PAIRS + left_rows,
                right_filters * _N_TRIAL_PAIRS + right_rows,
            )
            collision_rate = (
                np.clip(
                    len(np.unique(collisions % _N_TRIAL_PAIRS)), 1, _N_TRIAL_PAIRS - 1
                )
                / _N_TRIAL_PAIRS
            )
            n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_rate))
            if n_codes <= _MAX_CODES or n_codewords == _MIN_CODEWORDS:
                return cls(dimension, n_codewords, trial.height, n_codes, seed)
            n_codewords = max(n_codewords * 3 // 4, _MIN_CODEWORDS)

    def codewords(self, code: int) -> np.ndarray:
        """Return an array indexed by (block, codeword, coordinate). One codeword per block sums to a unit vector."""
        return _generate_codewords(self.dimension, self.n_codewords, self.seed, code)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each vector passes, ordered by code."""
        columns = np.ascontiguousarray(unit_vectors.T, np.float32)
        matches = [self._decode_one(columns, code) for code in range(self.n_codes)]
        return np.concatenate([rows for rows, _ in matches]), np.concatenate(
            [filters for _, filters in matches]
        )

    def _decode_one(
        self, columns: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, pruning codeword prefixes whose best possible score is below the cap height.

        The vectors are passed as columns, so that maxima and comparisons run over contiguous memory.
        """
        scores = self.codewords(code)[:, :, : len(columns)] @ columns
        max_scores = scores.max(axis=1)
        slack = max_scores.sum(axis=0) - np.float32(self.height)
        rows = candidate_rows = np.flatnonzero(slack >= 0)
        filters = np.full(len(rows), code)
        remaining_slack = slack[rows]
        for block_scores, block_max in zip(scores, max_scores):
            is_feasible = (block_scores >= block_max - slack).T[candidate_rows]
            feasible_rows, feasible_words = np.divmod(
                np.flatnonzero(is_feasible), self.n_codewords
            )
            n_feasible = np.bincount(
                candidate_rows[feasible_rows], minlength=len(slack)
            )
            prefix_idx, feasible_idx = ranges(
                (np.cumsum(n_feasible) - n_feasible)[rows], n_feasible[rows]
            )
            rows = rows[prefix_idx]
            words = feasible_words[feasible_idx]
            remaining_slack = remaining_slack[prefix_idx] - (
                block_max[rows] - block_scores[words, rows]
            )
            keep = remaining_slack >= 0
            rows = rows[keep]
            filters = (filters[prefix_idx] * self.n_codewords + words)[keep]
            remaining_slack = remaining_slack[keep]
        return rows, filters


@lru_cache(maxsize=_MAX_CODES)
def _generate_codewords(
    dimension: int, n_codewords: int, seed: int, code: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, code])
    rotation, upper_triangular = np.linalg.qr(rng.normal(size=(dimension, dimension)))
    subspaces = np.array_split(
        rotation.T * np.sign(np.diag(upper_triangular))[:, None], _N_BLOCKS
    )
    blocks = [
        _l2_normalise(rng.normal(size=(n_codewords, len(basis)))) @ basis
        for basis in subspaces
    ]
    return (np.stack(blocks) / math.sqrt(_N_BLOCKS)).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_vector_pairs(
    dimension: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng([seed, 0, 1]).normal(
        size=(2, _N_TRIAL_PAIRS, dimension)
    )
    base = _l2_normalise(base)
    orthogonal = _l2_normalise(noise - base * (base * noise).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, 0, 100_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[
            np.searchsorted(cumulative_area, 2 * area_fraction * cumulative_area[-1])
        ]
    )
