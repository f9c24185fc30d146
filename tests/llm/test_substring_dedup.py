"""Tests for substring deduplication, checked against a brute-force sliding-window reference and SQL."""

import numpy as np
import pytest

from skylag.llm import queries, queries_sql, substring_dedup
from skylag.llm.substring_dedup import remove_repeated_passages
from skylag.llm.suffix_trees import Subtree
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import assert_matches_sql


def reference_dedup(rows, window):
    first_doc_by_window, result = {}, {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        deduped_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result[doc_id] = (len(words), len(removed), deduped_text.decode())
    return result


def run_substring_dedup(docs, **options):
    return collect_by_id(
        remove_repeated_passages(docs, **options), "n_words", "n_removed", "text"
    )


@pytest.mark.parametrize(
    ("window", "group_words"), [(1, 30_000), (5, 12), (12, 30_000), (12, 40)]
)
def test_small_vocabulary_matches_reference_across_group_sizes(
    spark, window, group_words
):
    rows = [(i * 7 % 41 - 9, prose(i, i * 3, vocabulary=2)) for i in range(41)]
    rows += [(100, "w0 " * 600), (101, "w0 w1 " * 300), (102, "w0 " * 700)]
    assert run_substring_dedup(
        documents(spark, rows), window=window, group_words=group_words
    ) == reference_dedup(rows, window)


def test_nodes_group_leaves_by_common_prefix():
    paths = np.random.default_rng(0).choice([0, 1, 256, 70_000], (300, 5))
    tree = Subtree.of(paths)
    assert paths[tree.leaves].tolist() == sorted(paths.tolist())
    for depth in range(6):
        nodes = tree.nodes_at(depth)
        assert np.array_equal(
            nodes[:, None] == nodes,
            (paths[:, None, :depth] == paths[:, :depth]).all(axis=2),
        )


def test_extends_prefix_only_until_subtree_fits_group_size(spark):
    """Each key encodes one prefix per three hex digits and maps to the number of documents that contain it."""
    doc_counts = {
        0x001_001_001_1: 2,
        0x001_002_001_1: 2,
        0x002_001_001_1: 3,
        0x002_001_002_1: 2,
        0x002_002_001_1: 12,
        0x3: 1,
    }
    rows = [
        (doc_id, 1, key << 24)
        for key, n_documents in doc_counts.items()
        for doc_id in range(n_documents)
    ]
    suffixes_df = spark.createDataFrame(
        rows, "doc_id bigint, n_windows int, prefix bigint"
    )
    assignments = sorted(
        substring_dedup._assign_subtrees(
            suffixes_df, window=10, group_words=50
        ).collect()
    )
    subtrees = [row.subtree for row in assignments]
    assert [(subtrees.index(row.subtree), row.n_slices) for row in assignments] == [
        (0, 1),
        (0, 1),
        (2, 1),
        (2, 1),
        (4, 3),
    ]


def test_deduplicates_passage_shared_by_most_documents(spark, either_plan):
    passage = prose("shared", 70)
    rows = [(i, f"{prose(i, i % 9)} {passage}\n{prose(-i, 30)}") for i in range(1, 200)]
    rows += [
        (0, None),
        (-1, ""),
        (-2, " ".join(passage.split()[:49])),
        (300, passage.upper()),
        (301, "é é\t" * 60),
    ]
    assert run_substring_dedup(
        documents(spark, rows), group_words=800
    ) == reference_dedup(rows, 50)


def test_spans_are_maximal_and_ignore_within_document_repeats(spark):
    passage = prose(1, 60)
    long_text = prose(2, 300_000)
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"a b {passage} c {passage}"),
        (3, long_text),
        (4, f"x {long_text}"),
    ]
    spans_by_doc = collect_by_id(
        remove_repeated_passages(documents(spark, rows)), "spans"
    )
    assert {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in spans_by_doc.items()
    } == {
        1: [],
        2: [(2, 62), (63, 123)],
        3: [],
        4: [(1, 300_001)],
    }


def test_drops_null_ids_and_deduplicates_rows(spark):
    docs = documents(
        spark, [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c d")]
    )
    assert run_substring_dedup(docs, window=3) == {1: (3, 0, "a b c"), 2: (4, 3, "d")}
    assert run_substring_dedup(documents(spark, [])) == {}


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        sample_dir,
        queries_sql.REPEATED_PASSAGES,
    )
