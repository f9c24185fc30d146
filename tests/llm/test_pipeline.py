"""End-to-end tests for the corpus pipeline on sample data and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from skylag.sources.tables import read_table
from tests.llm.corpus import documents, prose


def test_each_stage_produces_expected_documents(spark, sample_dir, tmp_path):
    labeled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    base_text = max(
        (row.text for row in labeled_df.where("toxic = 0 AND quality = 1").collect()),
        key=len,
    )
    # Synthetic test rows: a toxic text, a duplicate, a near-duplicate and rows with missing values.
    test_rows = [
        (1, "you stupid idiot, you worthless loser"),
        (2, base_text),
        (3, base_text.replace(" ", "  ")),
        (4, f"{base_text} more"),
    ]
    test_rows += [
        (5, None),
        (6, ""),
        (7, "said twice"),
        (7, "said twice"),
        (None, "no id"),
        (8, prose(8, 50_000), None),
    ]
    docs = documents(
        spark,
        test_rows
        + [(doc_id, prose(doc_id, 40), "books") for doc_id in range(100, 130)],
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id
            for row in (
                docs.where("start = 0") if name == "packing" else docs
            ).collect()
        )
        assert name == "packing" or docs.columns == columns
    book_ids = set(range(100, 130))
    assert set(ids_by_stage["toxicity"]) == {2, 3, 4, 5, 6, 7, 8, None} | book_ids
    assert ids_by_stage["exact_dedup"] == Counter({3, 4, 5, 7, 8} | book_ids)
    assert ids_by_stage["simhash_dedup"] == Counter({3, 5, 7, 8} | book_ids)
    assert (
        all(ids_by_stage["mixing"][doc_id] == 3 for doc_id in book_ids)
        and ids_by_stage["packing"] == ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample_dir, name, stage):
    assert stage(spark, documents(spark, []), sample_dir).count() == 0


def test_packed_token_count_is_consistent_with_corpus_size(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    n_tokens, n_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    n_chars = (
        read_table(spark, sample_dir, "documents")
        .selectExpr("sum(length(text))")
        .first()[0]
    )
    assert (
        0.25 * n_chars < n_tokens < 0.45 * n_chars
        and n_tokens > 0.97 * 1024 * n_sequences
    )
