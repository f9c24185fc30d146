"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

from importlib import import_module

import pytest

from tests.support import check_cases_in_parallel

DESCRIPTIVE_MODULES = (
    "preparation",
    "categories",
    "quality",
    "exploration",
    "features",
)
MODELLING_MODULES = ("selection", "regression", "validation", "runs")


def get_queries_with_sql(module_names):
    """Yield each query with its reference SQL, found under its upper-cased name in the sibling ``_sql`` module."""
    for module_name in module_names:
        query_module, sql_module = (
            import_module(f"skylag.plans.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(
    ("query", "sql"), list(get_queries_with_sql(DESCRIPTIVE_MODULES))
)
def test_descriptive_query_matches_reference_sql(spark, cases, extreme_dir, query, sql):
    check_cases_in_parallel(
        query, sql, {**cases, "extreme integers": (spark, extreme_dir)}
    )


@pytest.mark.parametrize(
    ("query", "sql"), list(get_queries_with_sql(MODELLING_MODULES))
)
def test_modelling_query_matches_reference_sql(cases, query, sql):
    check_cases_in_parallel(query, sql, cases)


def test_result_mismatch_raises_with_case_name(cases):
    with pytest.raises(AssertionError) as exc_info:
        check_cases_in_parallel(
            lambda session, _: session.range(1),
            "SELECT count(*) AS id FROM flights",
            cases,
        )
    assert exc_info.value.__notes__ == ["Case: sample"]
    assert all(
        session.conf.get("spark.sql.codegen.fallback") == "false"
        for session, _ in cases.values()
    )
