"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The SQL favours readability over performance and expects each table to be registered as a view of the same name.
"""

from collections.abc import Callable, Iterable

from skylag.schema import (
    CATEGORICAL_FEATURES,
    HHMM_COLUMNS,
    CORE_FEATURES,
    FLIGHT_COLUMNS,
    HEADER_NAMES,
    INTEGER_COLUMNS,
)

FLOWN_FLIGHTS = "(SELECT * FROM flights WHERE cancelled <> 1)"
FOLD = "CAST(((flight_id % 5) + 5) % 5 AS INTEGER)"
FLIGHT_DATE = "if(flight_year BETWEEN 1 AND 9999, TRY(make_date(flight_year, flight_month, day_of_month)), NULL)"
EXPECTED_HEADER_NAMES = str([name.upper() for name in HEADER_NAMES])


def format_each(
    names: Iterable[str], template: str | Callable[[str], str], separator: str = ", "
) -> str:
    """Render ``template`` for each name and join the results with ``separator``."""
    return separator.join(
        template(name) if callable(template) else template.format(name)
        for name in names
    )


def union_all(names: Iterable[str], template: str | Callable[[str], str]) -> str:
    return format_each(names, template, "\nUNION ALL\n")


def padded(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN repeat('0', 4 - length({column})) || {column} END"


def hour(column: str) -> str:
    return f"(CAST(substr({padded(column)}, 1, 2) AS INTEGER) % 24)"


def minute(column: str) -> str:
    return f"(CAST(substr({padded(column)}, 3) AS INTEGER) % 60)"


def local_time(column: str) -> str:
    return f"({FLIGHT_DATE} + to_minutes({hour(column)} * 60 + {minute(column)}))"


def ascii_upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def try_cast_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def cells(line: str) -> str:
    quoted_content = '(?:[^"]|"")*'
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("{quoted_content}"?[^,]*|[^,]*)', 1),
        lambda cell: CASE WHEN regexp_full_match(cell, '"{quoted_content}"?')
                          THEN replace(regexp_extract(cell, '^"({quoted_content})', 1), '""', '"') ELSE cell END)"""


def vocabulary(relation: str) -> str:
    """Build a subquery that indexes the values of the four categorical features of ``relation`` by frequency.

    Its columns are ``column_name``, ``category``, ``n_rows`` and ``category_index``.
    """
    counts = union_all(
        CATEGORICAL_FEATURES,
        f"SELECT '{{0}}' AS column_name, {{0}} AS category, count(*) AS n_rows "
        f"FROM {relation} WHERE {{0}} IS NOT NULL GROUP BY {{0}}",
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)"
    )
    return f"(SELECT *, CAST({frequency_rank} - 1 AS INTEGER) AS category_index FROM ({counts}))"


def vocabulary_joins(join_type: str = "JOIN") -> str:
    """Build one join from ``r`` to ``vocabulary`` per categorical feature, aliased as ``<column>_entry``."""
    template = f"{join_type} vocabulary {{0}}_entry ON {{0}}_entry.column_name = '{{0}}' AND {{0}}_entry.category = r.{{0}}"
    return format_each(CATEGORICAL_FEATURES, template, "\n")


def least_squares_weights(
    relation: str, features: tuple[str, ...] = CORE_FEATURES
) -> str:
    """Build a subquery that solves least squares by Gauss-Jordan elimination on the covariance matrix.

    It returns a single row with ``intercept`` and one ``w_<feature>`` column per feature.
    """
    n_features = len(features)
    variables = (*features, "arr_delay")
    matrix_indices = [(i, j) for i in range(n_features) for j in range(n_features + 1)]
    means = format_each(variables, "avg({0}) AS mean_{0}")
    covariances = ", ".join(
        f"covar_pop({variables[i]}, {variables[j]}) AS a{i}{j}"
        for i, j in matrix_indices
    )
    ctes = [f"step0 AS MATERIALIZED (SELECT {means}, {covariances} FROM {relation})"]
    for p in range(n_features):
        updated_entries = ", ".join(
            (
                f"a{p}{j} / a{p}{p} AS a{i}{j}"
                if i == p
                else f"a{i}{j} - a{i}{p} * a{p}{j} / a{p}{p} AS a{i}{j}"
            )
            for i, j in matrix_indices
        )
        ctes.append(
            f"step{p + 1} AS MATERIALIZED (SELECT * REPLACE ({updated_entries}) FROM step{p})"
        )
    mean_terms = " - ".join(
        f"a{i}{n_features} * mean_{feature}" for i, feature in enumerate(features)
    )
    weights = ", ".join(
        f"a{i}{n_features} AS w_{feature}" for i, feature in enumerate(features)
    )
    return f"(WITH {', '.join(ctes)} SELECT mean_arr_delay - {mean_terms} AS intercept, {weights} FROM step{n_features})"


CATEGORY_INDICES = format_each(
    CATEGORICAL_FEATURES, "{0}_entry.category_index AS {0}_index"
)

PREPARED_FLIGHTS = f"""(
    SELECT flight_id, day_of_week, unique_carrier, flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay,
           origin, dest, distance, taxi_out, cancelled,
           {format_each(HHMM_COLUMNS, lambda column: f"epoch({local_time(column)})::BIGINT::FLOAT AS {column}_timestamp")}
    FROM {FLOWN_FLIGHTS})"""

COMPLETE_FLIGHTS = f"""(
    SELECT *, {FOLD} AS fold FROM {FLOWN_FLIGHTS}
    WHERE arr_delay IS NOT NULL AND {format_each(CORE_FEATURES, "{} IS NOT NULL", " AND ")})"""
PREDICTION = "intercept + " + format_each(CORE_FEATURES, "w_{0} * {0}", " + ")

DATA_FILES = "(SELECT DISTINCT file_path FROM flight_lines WHERE regexp_full_match(file_path, '[^/_.][^/]*'))"
# Non-blank lines of the data files. `place` is the row number within each file, so place = 1 is the header.
CONTENT_LINES = f"""(
    SELECT file_path, line_id, {cells("line_text")} AS cells,
           row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS place
    FROM flight_lines
    WHERE file_path IN {DATA_FILES} AND trim(line_text) <> '')"""
HEADERS = f"""(
    SELECT file_path, list_transform(cells, lambda name: {ascii_upper("name")}) AS names
    FROM {CONTENT_LINES} WHERE place = 1)"""
HAS_INVALID_INTEGER = " OR ".join(
    f"(cells[{position}] NOT IN ('', 'NA') AND {try_cast_integer(f'cells[{position}]')} IS NULL)"
    for position, column in enumerate(FLIGHT_COLUMNS, 1)
    if column in INTEGER_COLUMNS
)
