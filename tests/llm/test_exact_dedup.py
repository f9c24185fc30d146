"""Tests for exact deduplication, checked against grouping by full text in Python and SQL."""

import re
from collections import defaultdict
from hashlib import sha256

from skylag.llm import queries, queries_sql
from skylag.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import assert_matches_sql, get_physical_plan


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    }


def test_small_block_size_matches_reference(spark, either_plan):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        " ",
        "abcd",
        "ab cd",
        "abc",
        "abcdabcd",
        "abcd abcd a",
        "é é",
        "éé  ",
        "\0",
    ]
    texts += ["a" * length for length in range(1, 20)] + [
        "abcdefgh",
        "efghabcd",
        "a\tbcdefgh",
    ]
    texts += [
        prose(1, 8),
        prose(1, 8) + "x",
        "x" + prose(1, 8),
        *["the same text"] * 300,
    ]
    rows = [(7 - i, text) for i, text in enumerate(texts)]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == reference_dedup(
        rows
    )


def test_long_texts_differing_in_last_character_are_not_duplicates(spark):
    long_text = prose(2, 10_000)
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text.replace(" ", "  ") + "a"),
    ]
    assert collect_by_id(
        find_exact_duplicates(documents(spark, rows), 16_384), "keep_id"
    ) == {1: 3, 2: 2, 3: 3}


def test_digest_covers_full_text_regardless_of_block_count(spark):
    rows = list(
        enumerate([None, "", " \t", "ab", "é é é", "abcd efgh ijk", "abcdefghijk"])
    )
    result_df = find_exact_duplicates(
        documents(spark, rows), block_bytes=4, with_digest=True
    )
    expected = {
        doc_id: sha256(b"".join((text or "").encode().split())).hexdigest()
        for doc_id, text in rows
    }
    assert collect_by_id(result_df, "text_sha256") == expected
    assert "regexp_replace" not in get_physical_plan(result_df)


def test_drops_null_ids_and_counts_duplicate_ids_once(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a "), (None, "b"), (3, "c"), (3, "d"), (4, "c")],
    )
    assert collect_by_id(find_exact_duplicates(docs_df), "keep_id", "group_size") == {
        1: (2, 2),
        2: (2, 2),
        3: (3, 1),
        4: (4, 1),
    }
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_id(
        deduplicated_df, "text"
    ) == {2: "a ", 3: "d", 4: "c"}


def test_empty_table(spark):
    result_df = find_exact_duplicates(documents(spark, []))
    assert result_df.count() == 0 and "Python" not in get_physical_plan(result_df)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_DUPLICATES,
    )
