"""Test corpus helpers. All texts and labels are synthetic."""

import random

import pytest

from tests.support import LARGE_TABLE_SETTINGS, session_settings

DOCUMENTS_DDL = "doc_id bigint, text string, source string"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "bucket content copies count fingerprint hash id identity ids key kept length n_chars offset prefix row score "
    "size start value words"
).split()


def prose(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], DOCUMENTS_DDL
    ).coalesce(n_partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, *columns, key="doc_id"):
    """Collect the given columns into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    values_by_key = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


@pytest.fixture(params=["small_tables", "large_tables"])
def either_plan(request, spark):
    """Run each test twice: with default settings, then with no broadcasts, split groups and tiny Arrow batches."""
    stress_settings = {
        **LARGE_TABLE_SETTINGS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(
        spark, stress_settings if request.param == "large_tables" else {}
    ):
        yield
