"""Tests for Merkle manifests on synthetic documents, checked against a pure-Python reference tree."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from skylag.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from skylag.sources.tables import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMNS, prose
from tests.support import assert_same_rows, get_physical_plan

DOCUMENTS_DDL = "doc_id bigint, source string, lang string, n_chars bigint, text string"
EDGE_CASE_ROWS = [
    *((i, "web", "en", i, prose(i, 5)) for i in range(-3, 70)),
    *((100 + i, "book", "de", None, None) for i in range(8)),
    *[(7, "web", "en", 7, "a repeated row")] * 3,
    *[(None, None, None, None, None)] * 2,
    (None, "web", "en", 0, ""),
    (200, "", "", 1, "😀"),
    (201, "-", "😀", 2**63 - 1, "é" * 1_000_000),
    (202, "1:a", "￿", -1, "-"),
    (203, "web", None, 1, "x"),
]


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and each input node's sibling hashes, ordered from the lowest level up."""
    positions, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for proof, position in zip(siblings, positions):
            proof += [
                node
                for slot, node in enumerate(groups[position // fanout])
                if slot != position % fanout
            ]
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], siblings


def reference_manifest(rows, fanout=2):
    """Return ``(doc_id, leaf, subroot, root, proof digest)`` for each row. Rows must match ``DOCUMENTS_DDL``."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, partition)), fanout)
        for partition in partitions
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, sha256_hex(*leaf_proof, *subroot_proof))
        for partition, (subroot, leaf_proofs), subroot_proof in zip(
            partitions, trees, subroot_proofs
        )
        for row, leaf_proof in zip(partition, leaf_proofs)
    ]


def table(spark, rows):
    conflicting = {
        *CONFLICTING_COLUMNS,
        "tree",
        "leaf",
        "position",
        "digest",
        "proof",
        "root",
        "members",
    } - {"n_chars"}
    return create_small_df(spark, rows, DOCUMENTS_DDL).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting)
    )


def collect_digests(proofs_df):
    return proofs_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
    ).collect()


@pytest.mark.parametrize(("fanout", "tile_nodes"), [(2, 4), (3, 9), (16, 1)])
def test_roots_and_proofs_match_reference(spark, fanout, tile_nodes):
    proofs_df = build_manifest(
        table(spark, EDGE_CASE_ROWS), fanout=fanout, tile_nodes=tile_nodes
    ).proofs()
    assert_same_rows(
        collect_digests(proofs_df), reference_manifest(EDGE_CASE_ROWS, fanout)
    )
    assert proofs_df.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root")
    ).count() == len(EDGE_CASE_ROWS)


def test_handles_skewed_rows_and_many_partitions(spark, as_if_large):
    rows = [
        *[EDGE_CASE_ROWS[0]] * 9000,
        *EDGE_CASE_ROWS,
        *((300 + i, "web", f"l{i}", 1, "x") for i in range(90)),
    ]
    assert_same_rows(
        collect_digests(build_manifest(table(spark, rows), tile_nodes=128).proofs()),
        reference_manifest(rows),
    )


def test_audit_flags_only_changed_and_missing_rows(spark):
    edits = [
        (3, "web", "en", 3, "edited"),
        (5, "web", "fr", *EDGE_CASE_ROWS[8][3:]),
        (100, "book", "de", None, ""),
    ]
    changed = {row[0]: row for row in edits}
    current_rows = [
        *(changed.get(row[0], row) for row in EDGE_CASE_ROWS if row[0] != 9),
        (7, "web", "en", 0, "one more"),
    ]
    audit = (
        build_manifest(table(spark, EDGE_CASE_ROWS))
        .audit(table(spark, current_rows))
        .collect()
    )
    assert len(audit) == len(EDGE_CASE_ROWS)
    failed = {row.doc_id: row.folded_root for row in audit if not row.verified}
    assert failed.keys() == {3, 5, 9, 100} and failed[9] is None
    assert (
        failed[3]
        == reference_manifest(
            [changed[3] if row[0] == 3 else row for row in EDGE_CASE_ROWS]
        )[0][3]
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row = build_manifest(table(spark, EDGE_CASE_ROWS[:1]))
    empty = build_manifest(table(spark, []))
    (row,) = single_row.proofs().collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == single_row.root()
        == leaf_of(EDGE_CASE_ROWS[0])
        and row.proof == ""
    )
    assert (
        empty.root() is None and empty.audit(table(spark, EDGE_CASE_ROWS)).count() == 0
    )


def test_persisted_proofs_verify_rows_with_custom_schema(spark, tmp_path):
    parts_df = spark.range(50).selectExpr(
        "concat('p', id) AS name", "int(id % 3) AS shard", "id * 0.5 AS weight"
    )
    fields = ("name", "weight")
    build_manifest(parts_df, "name", "shard", fields, fanout=4).proofs().write.parquet(
        str(tmp_path / "manifest")
    )
    joined_df = parts_df.drop("shard").join(
        spark.read.parquet(str(tmp_path / "manifest")), "name"
    )
    assert (
        joined_df.where(
            compute_root_from_proof(leaf_digest(fields), F.col("proof"))
            == F.col("root")
        ).count()
        == 50
    )


def test_levels_within_tile_share_one_shuffle(spark):
    shallow_shuffles, deep_shuffles = (
        get_physical_plan(
            build_manifest(table(spark, EDGE_CASE_ROWS[:n_rows])).proofs()
        ).count("Exchange")
        for n_rows in (2, 64)
    )
    assert shallow_shuffles == deep_shuffles
