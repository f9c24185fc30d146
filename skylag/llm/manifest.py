"""A Merkle manifest of a dataset: a single root digest, plus an inclusion proof for each row.

Each partition's leaves form a tree, and the partition roots (subroots) form a top-level tree. Each level is built
with a pivot: conditional aggregates place a parent's children in one column per slot. The parent is the hash of
all slots, and a child's siblings are the slots other than its own.

A proof is a string with one step per level, from the leaf up. Each step starts with ``/`` and contains the hex
digests of that level's slots, with ``*`` in place of the row's own node.

Trees are built bottom-up in tiles (subtrees) of about a thousand nodes, at one shuffle per tile layer regardless
of how many levels it spans. A billion rows therefore need three shuffles, each a thousandth the size of the
previous one. No group is larger than a tile, and full proofs are only assembled in the output of the final task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.operators.counting import with_running_totals
from skylag.operators.joins import shuffle_lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_COPIES_PER_CHUNK = 4096


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
    texts = (F.col(quoted(field)).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from only a leaf and its proof. The result is null if the leaf is null."""
    steps = F.array_remove(F.split(proof, "/"), "")
    return F.aggregate(
        steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256)
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated bottom-up and left to right."""
    return F.sha2(F.replace(F.replace(proof, F.lit("*")), F.lit("/")), 256)


@dataclass(frozen=True)
class _Tiling:
    """The tile layout for building trees of at most ``height`` levels."""

    fanout: int
    tile_levels: int
    height: int

    @classmethod
    def of(cls, n_nodes: int, fanout: int, tile_nodes: int) -> "_Tiling":
        tile_levels, height = (
            next(n_levels for n_levels in range(64) if fanout**n_levels >= n)
            for n in (tile_nodes, n_nodes)
        )
        return cls(fanout, max(tile_levels, 1), height)

    def tile_proofs(
        self, nodes: DataFrame, build_root_proofs: Callable[[Measured], DataFrame]
    ) -> DataFrame:
        """Return the ``proof`` of each bottom tile's root. ``build_root_proofs`` supplies those of the tree roots."""
        tiles = self._tiles(nodes)
        tile_roots = checkpoint_and_measure(
            tiles.select(
                "tree", "position", "digest", F.struct("tree", "position").alias("row")
            )
        )
        if self.height <= self.tile_levels:
            return build_root_proofs(tile_roots)
        upper_tiling = _Tiling(
            self.fanout, self.tile_levels, self.height - self.tile_levels
        )
        return upper_tiling.node_proofs(
            tile_roots.rows,
            upper_tiling.tile_proofs(tile_roots.rows, build_root_proofs),
        )

    def node_proofs(self, nodes: DataFrame, tile_proofs: DataFrame) -> DataFrame:
        """Return each node's ``row`` and ``proof``, along with the root columns of its tile."""
        root_cols = [
            name for name in tile_proofs.columns if name not in ("row", "proof")
        ]
        upper_proofs = tile_proofs.select("row.*", "proof", *root_cols).hint(
            "shuffle_hash"
        )
        tiles = self._tiles(nodes).join(upper_proofs, ["tree", "position"])
        members = tiles.select(
            F.explode_outer("members").alias("member"), "proof", *root_cols
        )
        return members.select(
            "member.row", F.concat("member.proof", "proof").alias("proof"), *root_cols
        )

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Return each tile's root node with its ``members``: the input nodes below it and their partial proofs.

        Each node carries the positions of its ancestors. Once a tile is sorted by those columns, every level is
        an aggregation over adjacent rows that needs no further shuffle or sort.
        """
        levels = range(min(self.height, self.tile_levels), -1, -1)
        position_cols = [f"position_{level}" for level in levels]
        position_exprs = (
            f"position div {self.fanout**level} AS {name}"
            for level, name in zip(levels, position_cols)
        )
        level_nodes = nodes.selectExpr(
            "tree",
            *position_exprs,
            "digest",
            "array(struct(row, '' AS proof)) AS members",
        )
        level_nodes = level_nodes.repartition("tree", position_cols[0])
        while len(position_cols) > 1:
            level_nodes = _build_parent_level(
                level_nodes, position_cols.pop(), position_cols, self.fanout
            )
        return level_nodes.withColumnRenamed(position_cols[0], "position")


@dataclass(frozen=True)
class Manifest:
    """The indexed leaves of a dataset and the Merkle trees built over them; see :func:`build_manifest`."""

    key: str
    fields: tuple[str, ...]
    leaves: DataFrame
    tile_proofs: DataFrame
    tiling: _Tiling

    def root(self) -> str | None:
        """Return the root digest to publish, or ``None`` for an empty dataset."""
        tile = self.tile_proofs.first()
        return tile.root if tile else None

    def proofs(self) -> DataFrame:
        """Return each row's key, partition, ``position`` within it, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._proved(self.leaves)

    def audit(self, df: DataFrame) -> DataFrame:
        """Return :meth:`proofs` plus a ``folded_root`` recomputed from each row in ``df`` and a ``verified`` flag.

        Rows are matched by a null-safe join on the key. A missing row has a null ``folded_root`` and is not verified.
        For duplicate keys, an unchanged row is preferred; otherwise the smallest leaf digest is used.
        """
        current_leaves = df.select(
            F.struct(quoted(self.key)).alias("key"),
            leaf_digest(self.fields).alias("leaf"),
        )
        current_leaves = checkpoint_to_scratch(current_leaves.distinct())
        joined = checkpoint_to_scratch(
            shuffle_lookup_join(
                self.leaves,
                current_leaves.withColumn("same", F.col("leaf")),
                ["key", "leaf"],
            )
        )
        joined = shuffle_lookup_join(
            joined,
            current_leaves.groupBy("key").agg(F.min("leaf").alias("other")),
            ["key"],
        )
        proofs = self._proved(
            joined.withColumn("folded_root", F.coalesce("same", "other")), "folded_root"
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("folded_root"), F.col("proof"))
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def _proved(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        proofs = self.tiling.node_proofs(
            _leaves_to_nodes(leaves, *passthrough_cols), self.tile_proofs
        )
        return proofs.select("row.*", "subroot", "root", "proof")


def build_manifest(
    df: DataFrame,
    key_col: str = "doc_id",
    partition_col: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 2,
    tile_nodes: int = 1024,
) -> Manifest:
    """Build a Merkle tree per partition, with one leaf per row in ``key_col`` order.

    At each level, every ``fanout`` adjacent nodes are replaced by the SHA-256 of their concatenated hex digests;
    the last group may be smaller, down to a single node. This repeats until only the partition's subroot remains.
    The subroots, in partition order, are combined into the root the same way. ``tile_nodes`` does not affect
    the result.

    Null partition values form their own partition, which sorts first, as do null keys. Rows with the same key are
    ordered by leaf digest, and each duplicate row gets its own leaf. Texts are hashed in full, and an empty string
    hashes differently from null. Other columns are not read. An empty table has no leaves and no root.
    """
    if fanout < 2:
        raise ValueError(f"A parent needs room for at least 2 children, not {fanout}")
    hashed = df.select(
        F.struct(quoted(partition_col)).alias("tree"),
        F.struct(quoted(key_col)).alias("key"),
        leaf_digest(fields).alias("leaf"),
    )
    leaf_counts = hashed.groupBy("tree", "key", "leaf").count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    ranked = with_running_totals(
        leaf_counts, ["tree"], ["key", "leaf"], "count", least_ranges=n_cores
    )
    leaves = checkpoint_and_measure(_explode_copies(ranked))
    tiling = _Tiling.of(leaves.n_rows, fanout, tile_nodes)
    tile_proofs = tiling.tile_proofs(
        _leaves_to_nodes(leaves.rows),
        partial(_build_subroot_proofs, fanout, tile_nodes),
    )
    return Manifest(key_col, tuple(fields), leaves.rows, tile_proofs, tiling)


def _explode_copies(ranked: DataFrame) -> DataFrame:
    """Explode each counted row into one ``position`` per copy, spreading large counts across tasks to avoid skew."""
    last_position = F.col("n_before") + F.col("count") - 1
    chunks = ranked.withColumn(
        "first",
        F.explode(F.sequence("n_before", last_position, F.lit(_COPIES_PER_CHUNK))),
    )
    positions = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_CHUNK - 1, last_position)
    )
    return chunks.repartition("leaf", "first").select(
        "tree", "key", "leaf", F.explode(positions).alias("position")
    )


def _leaves_to_nodes(leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
    row = F.struct("key.*", "tree.*", "position", "leaf", *passthrough_cols)
    return leaves.select(
        "tree", "position", F.col("leaf").alias("digest"), row.alias("row")
    )


def _build_subroot_proofs(
    fanout: int, tile_nodes: int, subroots: Measured
) -> DataFrame:
    """Build the subroots' proofs. The top-level tree is also tiled, because the partition count is unbounded."""
    ranked = with_running_totals(
        subroots.select("*", "0 AS whole"), ["whole"], ["tree"], F.lit(1)
    )
    nodes = checkpoint_to_scratch(
        ranked.selectExpr(
            "whole AS tree",
            "n_before AS position",
            "digest",
            "struct(row, digest) AS row",
        )
    )
    tiling = _Tiling.of(subroots.n_rows, fanout, tile_nodes)
    tile_proofs = tiling.tile_proofs(
        nodes, lambda root: root.rows.selectExpr("row", "'' AS proof", "digest AS root")
    )
    return tiling.node_proofs(nodes, tile_proofs).selectExpr(
        "row.row AS row", "proof", "row.digest AS subroot", "root"
    )


def _build_parent_level(
    children: DataFrame, position_col: str, ancestor_cols: Sequence[str], fanout: int
) -> DataFrame:
    """Pivot each sibling group into slots, hash them into a parent, and append a step to the members' proofs."""
    slots = range(fanout)
    pivot_exprs = (
        F.expr(
            f"first({name}) FILTER (WHERE {position_col} % {fanout} = {slot}) AS {name}_{slot}"
        )
        for name in ("digest", "members")
        for slot in slots
    )
    sibling_groups = children.groupBy("tree", *ancestor_cols).agg(*pivot_exprs)
    digest_cols = [f"digest_{slot}" for slot in slots]
    steps = (
        ", ".join([*digest_cols[:slot], "'*'", *digest_cols[slot + 1 :]])
        for slot in slots
    )
    member_exprs = (
        f"transform(coalesce(members_{slot}, array()), "
        f"member -> struct(member.row, concat_ws('', member.proof, '/', {step}) AS proof))"
        for slot, step in enumerate(steps)
    )
    # A node at position 0 with no sibling is already the root of a shorter tree, so pass it through unchanged.
    is_root = f"{ancestor_cols[-1]} = 0 AND digest_1 IS NULL"
    return sibling_groups.selectExpr(
        "tree",
        *ancestor_cols,
        f"if({is_root}, digest_0, sha2(concat_ws('', {', '.join(digest_cols)}), 256)) AS digest",
        f"if({is_root}, members_0, concat({', '.join(member_exprs)})) AS members",
    )
