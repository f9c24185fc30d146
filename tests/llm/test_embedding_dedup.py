"""Tests for embedding deduplication, checked against the full cosine similarity matrix."""

import numpy as np
import pytest

from skylag.llm import cells, queries
from skylag.llm.cap_filters import CapFilters
from skylag.llm.embedding_dedup import find_similar_embeddings
from skylag.sources.tables import read_table, create_small_df
from tests.llm.corpus import collect_by_id, components

VECTORS_DDL = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (vectors * noise).sum(1, keepdims=True)
    )


def reference_dedup(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return {
        vec_id: (adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


def run_embedding_dedup(spark, rows, **options):
    df = create_small_df(spark, rows, VECTORS_DDL).selectExpr(
        "*", "1 AS id", "2 AS bucket", "3 AS n_links"
    )
    return collect_by_id(
        find_similar_embeddings(df, **options),
        "n_links",
        "component_id",
        "kept",
        key="vec_id",
    )


def test_list_decoding_matches_brute_force_filter_search():
    filters = CapFilters(dimension=48, n_codewords=7, height=0.25, n_codes=2, seed=1)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 48)))
    expected = set()
    for code in range(2):
        first, second, third = filters.codewords(code)
        directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 48)
        assert np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
        expected |= {
            (row, code * 7**3 + filter_index)
            for row, filter_index in zip(*np.nonzero(vectors @ directions.T >= 0.25))
        }
    assert set(zip(*filters.decode(vectors))) == expected and len(expected) > 1000


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:500], 0.9001, rng),
            make_vectors_at_cosine(base[500:], 0.8999, rng),
        ]
    )
    result = run_embedding_dedup(spark, list(enumerate(vectors.tolist())))
    assert (
        np.mean(
            [
                result[vec_id] == (1, vec_id - 1000, False)
                for vec_id in range(1000, 1500)
            ]
        )
        >= 0.95
    )
    assert all(result[vec_id] == (0, vec_id, True) for vec_id in range(1500, 2000))


def test_skewed_clusters_and_duplicates_are_counted_once_per_pair(spark, either_plan):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(60, 64)))
    cluster = make_vectors_at_cosine(base[:1].repeat(120, axis=0), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [base, cluster, cluster[:5], base[1:2].repeat(80, axis=0), 3 * base[2:4]]
        )
    )
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), slice_rows=32
    ) == reference_dedup(vectors)


def test_pair_in_both_small_and_large_cells_is_counted_once(spark):
    rng = np.random.default_rng(6)
    centres = l2_normalize(rng.normal(size=(9, 64))).repeat(
        [2, 3, 5, 9, 17, 30, 50, 80, 110], axis=0
    )
    vectors = make_vectors_at_cosine(
        centres, rng.uniform(0.92, 0.999, (len(centres), 1)), rng
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), recall=1 - 1e-7
    ) == reference_dedup(vectors)


def test_edges_between_dense_cluster_and_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 64)))
    centres = [centre, centre, make_vectors_at_cosine(centre, 0.93, rng)]
    vectors = np.vstack(
        [
            make_vectors_at_cosine(centroid.repeat(150, 0), cosine, rng)
            for centroid, cosine in zip(centres, (0.995, 0.95, 0.99))
        ]
    )
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), slice_rows=64, recall=1 - 1e-7
    ) == reference_dedup(vectors)


def test_shuffle_size_is_linear_in_near_duplicate_count(spark, monkeypatch):
    shuffle_row_counts = []
    original_map_batches = cells.map_batches
    rng = np.random.default_rng(4)
    monkeypatch.setattr(
        cells,
        "map_batches",
        lambda df, *args: shuffle_row_counts.append(df.count())
        or original_map_batches(df, *args),
    )
    base = l2_normalize(rng.normal(size=(500, 64)))
    for n_duplicates in (2000, 32_000):
        vectors = np.vstack(
            [
                base[1:],
                make_vectors_at_cosine(base[:1].repeat(n_duplicates, 0), 0.99, rng),
            ]
        )
        result = run_embedding_dedup(spark, list(enumerate(vectors.tolist())))
        assert all(
            result[vec_id][:2]
            == ((n_duplicates - 1, 499) if vec_id >= 499 else (0, vec_id))
            for vec_id in result
        )
        assert shuffle_row_counts[-1] < 10 * n_duplicates


def test_high_dimensional_vectors(spark):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(size=(20, 768)))
    vectors = np.vstack([base, make_vectors_at_cosine(base[:10], 0.98, rng)])
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist()))
    ) == reference_dedup(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_vector_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    expected = {vec_id: (0, vec_id, True) for vec_id in (*range(14), 22)} | {
        20: (1, 20, True),
        21: (1, 20, False),
    }
    assert (
        run_embedding_dedup(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
        == expected
    )
    assert run_embedding_dedup(spark, []) == {}
    with pytest.raises(ValueError):
        run_embedding_dedup(spark, [], min_cosine=1.5)


def test_query_matches_all_pairs_reference(spark, sample_dir):
    vectors = collect_by_id(
        read_table(spark, sample_dir, "embeddings"), "embedding", key="vec_id"
    )
    result = collect_by_id(
        queries.similar_embeddings(spark, sample_dir),
        "n_links",
        "component_id",
        "kept",
        key="vec_id",
    )
    assert result == reference_dedup(
        np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    )
