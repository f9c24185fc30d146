"""Tests for hard negative mining on synthetic vectors, checked against a brute-force search with Python integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skylag.llm.hard_negatives import TopKHeaps, mine_hard_negatives
from skylag.llm.strassen import strassen_matmul
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, get_physical_plan


def reference_hard_negatives(rows, anchor_stride, scale=256):
    valid_rows = {
        vec_id: (label, [math.floor(scale * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triplets = []
    for anchor, (label, vector) in valid_rows.items():
        if anchor % anchor_stride:
            continue
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other_vector))
            for vec_id, (_, other_vector) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == label
        ][:5]:
            negatives = (
                vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] != label
            )
            hard_negatives = [
                vec_id
                for vec_id in negatives
                if 50 * scores[positive]
                <= 100 * scores[vec_id]
                <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    return vectors_df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "vector", "is_anchor", "rank")
        ),
    )


def collect_hard_negatives(spark, rows, anchor_stride, **options):
    return mine_hard_negatives(
        table(spark, rows), F.col("vec_id") % anchor_stride == 0, **options
    ).collect()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 23), min_size=3, max_size=3),
    st.integers(1, 5),
    st.sampled_from([3, 2**31, 2**63 - 1]),
)
def test_strassen_matches_numpy_matmul_including_overflow(dims, cutoff, max_value):
    rng = np.random.default_rng(dims)
    left = rng.integers(-max_value, max_value, dims[:2])
    right = rng.integers(-max_value, max_value, dims[1:])
    assert np.array_equal(strassen_matmul(left, right, cutoff), left @ right)


def test_heaps_keep_top_k_regardless_of_tile_order():
    rng = np.random.default_rng(0)
    scores = rng.integers(-3, 4, (6, 40))
    is_allowed = rng.random((6, 40)) < np.linspace(0, 1, 6)[:, None]
    heaps = TopKHeaps(6, 3)
    for start in (30, 0, 20, 10):
        heaps.offer(
            scores[:, start : start + 10],
            is_allowed[:, start : start + 10],
            np.arange(start, start + 10),
        )
    expected = [
        (heap, candidate, scores[heap, candidate])
        for heap in range(6)
        for candidate in sorted(
            np.flatnonzero(is_allowed[heap]),
            key=lambda candidate: -scores[heap, candidate],
        )[:3]
    ]
    assert sorted(map(tuple, heaps.entries().T)) == sorted(expected)


@pytest.mark.parametrize("block_values", [1 << 21, 1500])
def test_triplets_match_brute_force_search(spark, block_values):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.normal(0.03, 0.1, 70).tolist(), vec_id % 4)
        for vec_id in range(-20, 600)
    ]
    expected = reference_hard_negatives(rows, 9)
    assert len(expected) > 900
    assert_same_rows(
        collect_hard_negatives(spark, rows, 9, block_values=block_values), expected
    )


def test_handles_ties_duplicates_and_invalid_rows(spark, either_plan):
    rng = np.random.default_rng(2)
    rows = [
        *(
            (vec_id, (rng.integers(-1, 3, 3) / 256).tolist(), vec_id % 3)
            for vec_id in range(150)
        ),
        *((vec_id, [2 / 256, 1 / 256, 1 / 256], 1) for vec_id in range(150, 600)),
        *[(600, [1 / 256, 1 / 256, 0.0], 2)] * 2,
        (605, [], 0),
        (610, [0.0, 0.0, 0.0], 7),
        (611, [-0.001], 7),
        (615, [0.01] * 20_000, 0),
        (616, [0.01] * 9_000, 0),
        (617, [0.01] * 7_000, -1),
        (620, None, 0),
        (625, [1.0, None, 1.0], 0),
        (630, [1.0, math.nan, 1.0], 0),
        (635, [1.0, -math.inf, 1.0], 0),
        (640, [1.0, 1.0, 1.0], None),
        (None, [1.0, 1.0, 1.0], 0),
    ]
    result = collect_hard_negatives(spark, [*rows, (645, [1e30, 0.0, 0.0], 0)], 5)
    assert_same_rows(result, reference_hard_negatives(rows, 5))
    assert (615, 616, 1, 617, 36_000, 28_000) in map(tuple, result)


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = float(2**30)
    rows = [
        (0, [large_value, 1.0], 0),
        (1, [large_value, 3.0], 0),
        *((2 + n, [large_value / 2, float(n)], 1) for n in range(4)),
    ]
    result = collect_hard_negatives(spark, rows, 50, scale=1.0)
    assert_same_rows(result, reference_hard_negatives(rows, 50, scale=1))
    assert sorted(row.negative_id for row in result) == [4, 5]


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert (
        collect_hard_negatives(spark, [], 50)
        == collect_hard_negatives(
            spark, [(1, [1.0], 0), (2, [1.0], 0), (3, [0.7], 1)], 50
        )
        == []
    )


def test_plan_merges_heaps_before_shuffle_and_avoids_cross_join(spark):
    plan = get_physical_plan(
        mine_hard_negatives(table(spark, [(0, [1.0], 0)]), F.lit(True))
    )
    assert (
        "WindowGroupLimit" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )
