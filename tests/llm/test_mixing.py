"""Tests for source mixing, checked against hand-computed targets and sort-based reference thresholds."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from skylag.llm import queries
from skylag.llm.mixing import plan_mix, assign_round_robin_weights
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import get_physical_plan, records


def weights(spark, **by_source):
    return spark.createDataFrame(list(by_source.items()), "source string, weight int")


def test_round_robin_weights_follow_code_point_order_with_nulls_last(
    spark, either_plan
):
    sources = ["", "B", "a", "b", "é", "￿", "\U0001f600", None]
    docs = documents(
        spark, [(doc_id, "x", source) for doc_id, source in enumerate(sources * 2)]
    )
    assert collect_by_id(
        assign_round_robin_weights(docs, (1, 2, 3)), "weight", key="source"
    ) == dict(zip(sources, [1, 2, 3] * 3))


def test_redistributes_excess_until_targets_are_within_caps(spark):
    sizes = {"a": 1000, "b": 10, "c": 190, None: 0}
    rows = [
        (f"{source}", source)
        for source, n_words in sizes.items()
        for _ in range(n_words)
    ]
    docs = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)]
        + [(-1, None, None), (-2, " ", "a")],
    )
    mix = queries.build_corpus_mix(docs)
    report = records(mix.report())
    sampled_sizes = Counter()
    for row in report:
        sampled_sizes[row["source"]] += row["taken"]
    assert {row["source"]: row["target"] for row in report} == pytest.approx(
        {"a": 600, "b": 30, "c": 570, None: 0}
    )
    assert sampled_sizes == {"a": 600, "b": 30, "c": 570, None: 0}
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns and "Python" not in get_physical_plan(
        mixed_df
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row["doc_id"]: row["copies"] for row in report}
    )


def test_thresholds_match_sorted_reference_and_samples_are_nested(spark, either_plan):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "id % 17 + 1 AS tokens"
    )
    sorted_rows = docs.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    ).collect()
    previous_ids = set()
    for share in (0.1, 0.4):
        mix = plan_mix(
            docs, weights(spark, a=1, b=1), share, size=F.col("tokens"), top_up=False
        )
        budget = round(sum(row.tokens for row in sorted_rows) * share / 2)
        running_totals = Counter()
        expected = set()
        for row in sorted_rows:
            running_totals[row.source] += row.tokens
            expected |= {row.doc_id} if running_totals[row.source] <= budget else set()
        assert (
            {row.doc_id for row in mix.apply(docs).collect()} == expected > previous_ids
        )
        previous_ids = expected


def reference_top_up(rows, budget):
    """Select the longest prefix of hash-ordered rows within budget, plus the top-up that best closes the gap."""

    def split_at_budget(candidates, limit):
        n_fitting = sum(
            total <= limit for total in accumulate(row.tokens for row in candidates)
        )
        return (
            candidates[:n_fitting],
            candidates[n_fitting:],
            limit - sum(row.tokens for row in candidates[:n_fitting]),
        )

    selected, remaining, gap = split_at_budget(rows, budget)
    top_up_rows, overflow_rows, _ = split_at_budget(
        [row for row in remaining if row.tokens <= gap], gap
    )
    options = (top_up_rows, top_up_rows + overflow_rows[:1], remaining[:1])
    return selected + min(
        options, key=lambda option: abs(gap - sum(row.tokens for row in option))
    )


def test_top_up_matches_reference(spark):
    docs = spark.range(2400).selectExpr(
        "id AS doc_id", "concat('s', id % 40) AS source", "id * id % 97 + 1 AS tokens"
    )
    sorted_rows = docs.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    ).collect()
    sources = {row.source for row in sorted_rows}
    budget = round(sum(row.tokens for row in sorted_rows) * 0.3 / 40)
    samples = (
        reference_top_up([row for row in sorted_rows if row.source == source], budget)
        for source in sources
    )
    mix = plan_mix(
        docs, weights(spark, **dict.fromkeys(sources, 1)), 0.3, size=F.col("tokens")
    )
    assert {row.doc_id for row in mix.apply(docs).collect()} == {
        row.doc_id for sample in samples for row in sample
    }


def test_meets_target_despite_oversized_document_at_threshold(spark):
    docs = documents(
        spark,
        [
            (0, prose(0, 200_000)),
            *((doc_id, prose(doc_id, 10)) for doc_id in range(1, 1000)),
        ],
    )
    report = records(plan_mix(docs, weights(spark, web=1), share=0.04).report())
    assert sum(row["taken"] for row in report) == pytest.approx(
        report[0]["target"], abs=5
    )


def test_samples_duplicate_and_null_ids_together_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark,
        [
            (1, "x", "a"),
            (1, "x", "a"),
            (None, "x", "a"),
            (None, "x", "a"),
            (2, "x", "b"),
        ],
    )
    copies = Counter(
        (row.doc_id, row.copies)
        for row in plan_mix(docs, weights(spark, a=1), 0.4).report().collect()
    )
    assert copies in (
        {(1, 1): 2, (None, 0): 2, (2, 0): 1},
        {(1, 0): 2, (None, 1): 2, (2, 0): 1},
    )
    assert queries.build_corpus_mix(documents(spark, [])).report().count() == 0


def test_query_approximates_source_targets_and_is_deterministic(spark, sample_dir):
    report = (
        queries.source_mix(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("doc_id", ignore_index=True)
    )
    sources = report.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    assert (
        (sources.taken - sources.target).abs() < 0.03 * sources.target
    ).all() and report.copies.max() <= 3
    assert collect_by_id(queries.source_mix(spark, sample_dir), "taken") == dict(
        zip(report.doc_id, report.taken)
    )
