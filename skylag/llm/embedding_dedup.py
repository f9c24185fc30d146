"""Find near-duplicate embeddings by computing the exact cosine of vectors that share a spherical-cap filter.

A cluster of near-duplicates would skew every filter bucket it falls into. To avoid this, vectors close to the centroid
of a hot bucket are grouped into a *ball*, in which the triangle inequality guarantees that all pairs are linked. Those
links are counted from the ball's size, and its vectors are only sent to buckets that contain a vector outside the ball.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import (
    map_batches,
    ranges,
    runs,
    slice_by_weight,
    rebatch_by_group,
)
from skylag.llm.cap_filters import CapFilters
from skylag.llm.cells import compare_in_cells, slice_count
from skylag.llm.components import connected_components, to_star_edges
from skylag.llm.documents import deduplicate_by_key
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch
from skylag.sources.tables import create_small_df

_DECODE_BATCH_SIZE = 1024
_SMALL_CELL_ROWS = 16
_PAIRS_PER_STEP = 1 << 13
_VALUES_PER_STEP = 1 << 20
# Safety margin so that rounding errors cannot push a pair within a ball below the similarity threshold.
_BALL_MARGIN = 1e-9


def find_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    slice_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every ``embedding``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. There are
    no false positives. A pair at the threshold is found with probability ``recall``, a more similar pair with
    higher probability, and identical vectors are always found. ``component_id`` is the smallest id in the
    connected component, and that vector is kept.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and
    neither are vectors of different dimensions. Rows with a null id are ignored, rows are deduplicated by id
    (see :func:`deduplicate_by_key`), other columns are not read, and empty input gives an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_rows = rows.where(is_finite & F.exists("embedding", lambda value: value != 0))
    distinct_vectors = checkpoint_to_scratch(
        valid_rows.groupBy("embedding").agg(
            F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")
        )
    )

    matches = checkpoint_to_scratch(
        _compare_vectors(distinct_vectors, min_cosine, recall, slice_rows, seed)
    )
    components = connected_components(
        matches.where("parent IS NOT NULL")
    ).withColumnRenamed("node", "id")
    degrees = matches.groupBy(F.col("node").alias("id")).agg(
        F.sum("n_links").alias("n_links")
    )
    enriched = distinct_vectors.join(degrees, "id", "left").join(
        components, "id", "left"
    )
    linked = enriched.select(
        "embedding",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).where("n_links > 0")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return lookup_join(rows, linked, ["embedding"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _compare_vectors(
    distinct_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    slice_rows: int,
    seed: int,
) -> DataFrame:
    """Return partial link counts and spanning edges for the distinct vectors.

    Only ids are bucketed at first. Each embedding is then shuffled only to the buckets it shares with other
    vectors, along with the list of its earlier buckets, so that a pair is counted only in its first common bucket.
    """
    dimension_counts = distinct_vectors.groupBy(F.size("embedding")).count().collect()
    designs = {
        dim: CapFilters.design(dim, count, min_cosine, recall, seed)
        for dim, count in dimension_counts
    }
    assignments = checkpoint_to_scratch(
        map_batches(
            distinct_vectors.select("id", "embedding"),
            partial(_assign_filters, designs),
            "id bigint, bucket bigint",
        )
    )
    bucket_sizes = checkpoint_and_measure(
        assignments.groupBy("bucket").count().where("count > 1")
    )
    balls = _assign_balls(
        distinct_vectors,
        assignments,
        bucket_sizes.where(F.col("count") > slice_rows // 4),
        min_cosine,
    )
    with_balls = lookup_join(assignments, balls, ["id"])
    shared_filters = (
        lookup_join(
            with_balls,
            _plan_filter_layouts(with_balls, bucket_sizes, slice_rows),
            ["bucket"],
            "inner",
        )
        .groupBy("id", "ball")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("bucket", "core", "left_slices", "right_slices")
                )
            ).alias("filters")
        )
    )
    in_core = F.coalesce(F.col("ball") == F.col("filter.core"), F.lit(False))
    members = (
        distinct_vectors.join(shared_filters, "id")
        .select("*", F.posexplode("filters").alias("n_earlier", "filter"))
        .select(
            *(
                "id",
                "copies",
                "embedding",
                "filter.bucket",
                "filter.left_slices",
                "filter.right_slices",
            ),
            F.coalesce("ball", "id").alias("ball"),
            F.slice("filters.bucket", 1, F.col("n_earlier")).alias("earlier"),
            in_core.alias("in_core"),
            (~in_core).alias("is_left"),
            F.lit(True).alias("is_right"),
        )
    )
    matches = compare_in_cells(
        members,
        partial(_verify_candidates, min_cosine),
        "node bigint, parent bigint, n_links bigint",
    )
    return matches.union(balls.rows.select("id", F.nullif("ball", "id"), "n_links"))


def _assign_home_filters(hot_assignments: DataFrame) -> DataFrame:
    """Assign each vector a ``home`` bucket by plurality vote.

    Each vector votes for its largest bucket, then takes the most common vote among that bucket's members.
    This gives a cluster a single ``home`` even if no bucket contains the whole cluster.
    """
    votes = checkpoint_and_measure(
        hot_assignments.groupBy("id").agg(
            F.max_by("bucket", F.struct("count", "bucket")).alias("vote")
        )
    )
    vote_counts = (
        lookup_join(hot_assignments, votes, ["id"])
        .groupBy("bucket", "vote")
        .agg(F.count("*").alias("n_votes"))
    )
    winners = vote_counts.groupBy("bucket").agg(
        F.max_by("vote", F.struct("n_votes", "vote")).alias("home")
    )
    return lookup_join(
        votes.rows.withColumnRenamed("vote", "bucket"), winners, ["bucket"]
    ).select("id", "home")


def _assign_balls(
    distinct_vectors: DataFrame,
    assignments: DataFrame,
    hot_buckets: Measured,
    min_cosine: float,
) -> Measured:
    """Return ``id``, ``ball`` (the ball's smallest id) and the within-ball ``n_links`` for each vector in a ball.

    A vector belongs to the ball of its ``home`` bucket if its angle to the centroid of all vectors with that
    ``home`` is less than half the threshold angle.
    """
    if hot_buckets.rows.isEmpty():
        return Measured(
            create_small_df(
                distinct_vectors.sparkSession,
                [],
                "id bigint, ball bigint, n_links bigint",
            ),
            0,
            0,
        )
    candidates = checkpoint_to_scratch(
        lookup_join(
            distinct_vectors,
            _assign_home_filters(
                lookup_join(assignments, hot_buckets, ["bucket"], "inner")
            ),
            ["id"],
            "inner",
        )
    )
    candidates = candidates.withColumn(
        "unit", F.arrow_udf(_normalise_embeddings, "array<double>")("embedding")
    )
    components = candidates.select("home", F.posexplode("unit").alias("axis", "value"))
    means = components.groupBy("home", "axis").agg(F.avg("value").alias("value"))
    by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
    centroids = means.groupBy("home").agg(by_axis["value"].alias("centre"))
    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + _BALL_MARGIN
    is_near = _dot("unit", "centre") > min_centroid_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    ball_members = checkpoint_to_scratch(
        lookup_join(candidates, centroids, ["home"])
        .where(is_near)
        .select("id", "copies", "home")
    )
    totals = ball_members.groupBy("home").agg(
        F.min("id").alias("ball"), F.sum("copies").alias("n_vectors")
    )
    return checkpoint_and_measure(
        lookup_join(ball_members, totals, ["home"]).selectExpr(
            "id", "ball", "n_vectors - copies AS n_links"
        )
    )


def _plan_filter_layouts(
    assignments: DataFrame, bucket_sizes: Measured, slice_rows: int
) -> DataFrame:
    """Return the ``core`` (largest ball) and slice counts of each bucket that still has pairs to compare.

    Vectors outside the core are compared with all other vectors in the bucket.
    """
    ball_sizes = (
        assignments.dropna(subset="ball")
        .groupBy("bucket", "ball")
        .agg(F.count("*").alias("n_core"))
    )
    cores = ball_sizes.groupBy("bucket").agg(
        F.max(F.struct("n_core", F.col("ball").alias("core"))).alias("largest")
    )
    n_outside = F.col("count") - F.zeroifnull("largest.n_core")
    return (
        lookup_join(bucket_sizes.rows, cores, ["bucket"])
        .where(n_outside > 0)
        .select(
            "bucket",
            "largest.core",
            slice_count(n_outside, slice_rows).alias("left_slices"),
            slice_count(F.col("count"), slice_rows).alias("right_slices"),
        )
    )


def _dot(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _normalise_embeddings(embeddings: pa.Array) -> pa.Array:
    """L2-normalise vectors like :func:`_units`, but allow mixed dimensions."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    values = embeddings.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(lengths)
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1])).repeat(lengths)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _units(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise vectors of the same dimension without overflow or underflow."""
    vectors = (
        embeddings.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_filters(
    designs: dict[int, CapFilters], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for design_idx, (dim, filters) in enumerate(sorted(designs.items())):
            same_dim = batch.filter(
                pc.equal(pc.list_value_length(batch["embedding"]), dim)
            )
            for start in range(0, same_dim.num_rows, _DECODE_BATCH_SIZE):
                chunk = same_dim.slice(start, _DECODE_BATCH_SIZE)
                rows, filter_ids = filters.decode(_units(chunk["embedding"]))
                yield pa.record_batch(
                    {
                        "id": chunk["id"].to_numpy()[rows],
                        "bucket": filter_ids * len(designs) + design_idx,
                    }
                )


def _verify_candidates(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "cell"):
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            yield from _verify_cells(batch.filter(pc.equal(dims, dim)), min_cosine)


def _verify_cells(batch: pa.RecordBatch, min_cosine: float) -> Iterator[pa.RecordBatch]:
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    nodes = [ids[:0]]
    parents = [ids[:0]]
    for left, right in _CellBatch(batch, min_cosine).links():
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        node, parent = to_star_edges(ids[left], ids[right])
        nodes.append(node)
        parents.append(parent)
    node, parent = to_star_edges(np.concatenate(nodes), np.concatenate(parents))
    linked_rows = np.flatnonzero(n_links)
    yield pa.record_batch(
        {"node": node, "parent": parent, "n_links": np.zeros_like(node)}
    )
    yield pa.record_batch(
        {
            "node": ids[linked_rows],
            "parent": pa.nulls(len(linked_rows), pa.int64()),
            "n_links": n_links[linked_rows],
        }
    )


class _CellBatch:
    """A batch of complete cells whose vectors all have the same dimension.

    Most cells contain only two or three vectors, so comparisons are vectorised across all small cells.
    Only larger cells justify a separate matrix multiplication.
    """

    def __init__(self, batch: pa.RecordBatch, min_cosine: float):
        self._min_cosine = min_cosine
        self._units = _units(batch["embedding"])
        self._ids, self._ball, self._in_core, self._is_left, self._is_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "ball", "in_core", "is_left", "is_right")
        )
        self._starts, self._lengths = runs(batch["cell"].to_numpy())
        self._earlier = batch["earlier"].values.to_numpy()
        self._bounds = batch["earlier"].offsets.to_numpy()

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of links not already counted in a ball or an earlier filter."""
        is_small = self._lengths <= _SMALL_CELL_ROWS
        yield from self._small_links(is_small)
        for start, length in zip(self._starts[~is_small], self._lengths[~is_small]):
            yield self._large_links(np.arange(start, start + length))

    def _small_links(
        self, is_small: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        probes = np.flatnonzero(self._is_left & is_small.repeat(self._lengths))
        n_right = np.add.reduceat(self._is_right.astype(np.int64), self._starts).repeat(
            self._lengths
        )[probes]
        first_right = (self._starts + self._lengths).repeat(self._lengths)[
            probes
        ] - n_right
        for chunk in slice_by_weight(
            n_right, min(_PAIRS_PER_STEP, _VALUES_PER_STEP // self._units.shape[1] + 1)
        ):
            probe_idx, right = ranges(first_right[chunk], n_right[chunk])
            pairs = np.stack([probes[chunk][probe_idx], right])
            pairs = pairs[:, self._is_new_pair(*pairs)]
            left, right = pairs[
                :, np.einsum("ij,ij->i", *self._units[pairs]) >= self._min_cosine
            ]
            row_idx, filter_idx, n_filters = self._earlier_filters(
                np.append(left, right)
            )
            # A pair has already been counted if its two vectors share an earlier filter.
            keys = np.sort(
                np.tile(np.arange(len(left)), 2)[row_idx] * n_filters + filter_idx
            )
            seen_pairs = keys[1:][keys[1:] == keys[:-1]] // max(n_filters, 1)
            yield np.delete(left, seen_pairs), np.delete(right, seen_pairs)

    def _large_links(self, cell_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_left = self._is_left[cell_rows]
        is_right = self._is_right[cell_rows]
        left = cell_rows[is_left]
        right = cell_rows[is_right]
        linked = self._units[left] @ self._units[right].T >= self._min_cosine
        linked &= self._is_new_pair(left[:, None], right)
        if linked.any():
            row_idx, filter_idx, n_filters = self._earlier_filters(cell_rows)
            membership = np.zeros((len(cell_rows), n_filters), np.float32)
            membership[row_idx, filter_idx] = 1
            linked &= membership[is_left] @ membership[is_right].T == 0
        left_idx, right_idx = np.nonzero(linked)
        return left[left_idx], right[right_idx]

    def _is_new_pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_in_order = self._in_core[right] | (self._ids[left] < self._ids[right])
        return is_in_order & (self._ball[left] != self._ball[right])

    def _earlier_filters(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the index into ``rows`` and filter index of each earlier filter, and the distinct filter count."""
        row_idx, positions = ranges(
            self._bounds[rows], self._bounds[rows + 1] - self._bounds[rows]
        )
        filters, filter_idx = np.unique(self._earlier[positions], return_inverse=True)
        return row_idx, filter_idx, len(filters)
