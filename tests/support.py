"""Test helpers for building small datasets and comparing results."""

import math
import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from skylag import settings
from skylag.concurrency import run_concurrently
from skylag.schema import CORE_FEATURES, FLIGHT_COLUMNS, HEADER_NAMES, TABLE_SCHEMAS

HEADER = ",".join(HEADER_NAMES)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Force large-table query plans on small inputs: disable broadcast joins and split large groups across tasks.
LARGE_TABLE_SETTINGS = {
    settings.BROADCAST_BYTES_KEY: "0",
    settings.ROWS_PER_TASK_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# A typical, internally consistent flight record; tests override individual fields.
DEFAULT_FLIGHT = dict(
    zip(
        FLIGHT_COLUMNS,
        (
            2008,
            1,
            3,
            4,
            "930",
            "925",
            "1130",
            "1120",
            "AB",
            100,
            "N1AB",
            120,
            115,
            100,
            10,
            5,
            "AAA",
            "BBB",
            700,
        )
        + (5, 15, 0, None, 0, None, None, None, None, None),
        strict=True,
    )
)


def flight(flight_id, **overrides):
    return {"flight_id": flight_id, **DEFAULT_FLIGHT, **overrides}


def make_csv_line(**overrides):
    """Format a flight as a line of the source CSV files. Overrides may be arbitrary text."""
    return ",".join(
        "NA" if value is None else str(value)
        for value in {**DEFAULT_FLIGHT, **overrides}.values()
    )


def make_arrow_table(table_name, rows):
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(folder, **rows_by_table):
    """Write one Parquet file per table to the folder. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            os.path.join(folder, f"{name}.parquet"),
        )
    return str(folder)


def write_files(folder, lines_by_path):
    """Write text files from a mapping of relative path to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, lines in lines_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


@contextmanager
def session_settings(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def records(table):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(_normalize_rows(actual), _normalize_rows(expected))


def check_cases_in_parallel(query, sql, cases):
    """Compare the query with the reference SQL for each named (session, data directory) case.

    Cases run concurrently because a single small job leaves most cores idle.
    """

    def check_case(name, session, data_dir):
        try:
            assert_matches_sql(query(session, data_dir), data_dir, sql)
        except Exception as error:
            error.add_note(f"Case: {name}")
            raise

    sessions = [session for session, _ in cases.values()]
    run_concurrently(
        sessions[0], *(partial(check_case, name, *case) for name, case in cases.items())
    )


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that the rows are equal, ignoring row order and comparing floats within the tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df):
    """Return the column names of each shuffle exchange in the physical plan."""
    shuffle_columns = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(list(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_columns


def load_complete_cases(data_dir, features=CORE_FEATURES):
    """Load non-cancelled flights with a non-null label and features into pandas, adding a fold column."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("arr_delay", *features)
    )
    sql = f"SELECT *, ((flight_id % 5) + 5) % 5 AS fold FROM flights WHERE cancelled <> 1 AND {not_null_filter}"
    return run_sql(data_dir, sql).to_pandas()


def fit_reference_model(
    train_pdf, features=CORE_FEATURES, label="arr_delay", ridge=0.0
):
    """Fit least squares on the raw rows with NumPy and return a prediction function."""
    x = train_pdf[list(features)].to_numpy(float)
    y = train_pdf[label].to_numpy(float)
    mean = x.mean(axis=0)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.vstack(
        [(x - mean) / scale, math.sqrt(ridge * len(y)) * np.eye(len(features))]
    )
    weights = np.linalg.lstsq(
        design, np.append(y - y.mean(), np.zeros(len(features))), rcond=None
    )[0]
    return (
        lambda pdf: y.mean()
        + (pdf[list(features)].to_numpy(float) - mean) / scale @ weights
    )


def rmse(predictions, labels):
    return math.sqrt(
        np.mean((np.asarray(predictions, float) - np.asarray(labels, float)) ** 2)
    )


def _normalize_rows(table):
    """Return row tuples with timestamps cast to integers, since some are outside Python's datetime range."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    float_values = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return exact_values, [value is None for value in row], float_values


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b
