"""Header validation, parsing and malformed-line detection for flight CSV files, beyond the permissive read.

The audits take a *line table* with ``file_path``, ``line_id`` and ``line_text`` columns, such as
the one returned by :func:`skylag.sources.csv_folder.read_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.flights.preparation import flight_date
from skylag.functions.cells import (
    has_content,
    is_invalid_integer,
    nullify_missing_sql,
    split_cells,
    parse_integer_sql,
)
from skylag.functions.values import ascii_upper
from skylag.operators.joins import lookup_join
from skylag.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_FIELDS,
    HEADER_NAMES,
    INTEGER_COLUMNS,
    MISSING_TOKEN,
    STRING_COLUMNS,
)
from skylag.sources.csv_folder import is_data_file

N_CELLS = len(FLIGHT_COLUMNS)

_EXPECTED_NAMES_SQL = (
    "array(" + ", ".join(f"'{name.upper()}'" for name in HEADER_NAMES) + ")"
)
_IS_INTEGER_SQL = (
    "array("
    + ", ".join(str(column in INTEGER_COLUMNS) for column in FLIGHT_COLUMNS)
    + ")"
)
# Fast path: nearly every record matches this pattern, which proves it well-formed without splitting it into cells.
_PLAIN_NUMBER = f"(?:[+-]?[0-9]{{1,9}}+|{MISSING_TOKEN}|)"
_PLAIN_TEXT = '(?:"[^"]*+"|[^,"]*+)'
_SIMPLE_RECORD_PATTERN = ",".join(
    _PLAIN_NUMBER if column in INTEGER_COLUMNS else _PLAIN_TEXT
    for column in FLIGHT_COLUMNS
)


def build_header_report(lines: DataFrame) -> DataFrame:
    """Return ``n_records``, the header's ``n_missing`` and ``n_unknown`` name counts, and a ``verdict`` per data file."""
    nonblank_line_id = F.when(has_content(F.col("line_text")), F.col("line_id"))
    n_records = F.greatest(F.count(nonblank_line_id) - 1, F.lit(0)).alias("n_records")
    header = F.min_by("line_text", nonblank_line_id).alias("header")
    files = _filter_data_files(lines).groupBy("file_path").agg(n_records, header)
    return _with_header_status(files).select(
        "file_path", "n_records", "n_missing", "n_unknown", "verdict"
    )


def count_malformed_lines(lines: DataFrame) -> DataFrame:
    """Count the records per data file that the permissive read would pad, truncate or partly null out.

    The result also includes the line id of each file's first malformed record.
    """
    lines = _filter_data_files(lines).withColumn(
        "has_content", has_content(F.col("line_text"))
    )
    headers = (
        lines.where("has_content")
        .groupBy("file_path")
        .agg(F.min("line_id").alias("header_id"))
    )
    is_record = F.col("has_content") & (F.col("line_id") > F.col("header_id"))
    record_status = F.when(
        is_record, F.coalesce(_record_format_error(F.col("line_text")), F.lit("clean"))
    )
    classified = lookup_join(lines, headers, ["file_path"]).withColumn(
        "kind", record_status
    )
    kind = F.col("kind")
    return classified.groupBy("file_path").agg(
        F.count(kind).alias("n_records"),
        *(
            F.count_if(kind == name).alias(f"n_{name}")
            for name in ("short", "long", "bad_integer", "clean")
        ),
        F.min(F.when(kind != "clean", F.col("line_id"))).alias("first_bad_line_id"),
    )


def parse_by_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each record into ``file_path`` and the 29 flight columns, resolving columns by header name.

    If a name is duplicated, its first occurrence is used. Files with no recognised name are skipped.
    Empty and ``NA`` cells become null, as do columns missing from the header.
    """
    recognised_headers = _with_header_status(headers).where(
        F.col("n_missing") < N_CELLS
    )
    column_positions = recognised_headers.selectExpr(
        "file_path",
        f"{_column_positions_sql(INTEGER_COLUMNS)} AS number_places",
        f"{_column_positions_sql(STRING_COLUMNS)} AS text_places",
    )
    split_records = lookup_join(
        records, column_positions, ["file_path"], "inner"
    ).withColumn("cells", split_cells(F.col("line_text")))
    # Converting with two array transforms keeps the generated code small enough for the JVM to compile.
    converted = split_records.selectExpr(
        "file_path",
        f"transform(number_places, at -> {parse_integer_sql('get(cells, at)')}) AS numbers",
        f"transform(text_places, at -> {nullify_missing_sql('get(cells, at)')}) AS texts",
    )
    column_exprs = {
        column: f"numbers[{index}]" for index, column in enumerate(INTEGER_COLUMNS)
    }
    column_exprs |= {
        column: f"texts[{index}]" for index, column in enumerate(STRING_COLUMNS)
    }
    return converted.selectExpr(
        "file_path",
        *(f"{column_exprs[column]} AS {column}" for column in FLIGHT_COLUMNS),
    )


def validate_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each record with its raw text, its 29 columns parsed by position, and a ``reason`` if it is invalid.

    The reasons, in order of precedence, are ``header``, ``short``, ``long``, ``bad_integer`` and
    ``bad_date``; only ``bad_date`` leaves the columns populated. Empty and ``NA`` cells become null.
    """
    header_status = _with_header_status(headers).select(
        "file_path", (F.col("verdict") == "ok").alias("header_ok")
    )
    line = F.col("line_text")
    cast_exprs = (
        f"cast({nullify_missing_sql(f'get(cells, {index})')} AS {data_type}) AS {column}"
        for index, (column, _, data_type) in enumerate(FLIGHT_FIELDS)
    )
    return (
        lookup_join(records, header_status, ["file_path"])
        .withColumn(
            "reason",
            F.when(F.col("header_ok"), _record_format_error(line)).otherwise("header"),
        )
        .withColumn("cells", F.when(F.col("reason").isNull(), split_cells(line)))
        .selectExpr("file_path", "line_text", "reason", *cast_exprs)
        .withColumn(
            "reason", F.coalesce("reason", F.when(flight_date().isNull(), "bad_date"))
        )
    )


def _filter_data_files(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_file(F.col("file_path")))


def _with_header_status(headers: DataFrame) -> DataFrame:
    """Compare each ``header`` with the expected header, ignoring ASCII case."""
    names = F.col("names")
    expected = F.expr(_EXPECTED_NAMES_SQL)
    n_missing = F.col("n_missing")
    counts = {
        "n_missing": F.size(F.array_except(expected, names)),
        "n_unknown": F.size(
            F.filter(names, lambda name: ~F.array_contains(expected, name))
        ),
    }
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(n_missing == N_CELLS, "unrecognised")
        .when(n_missing > 0, "missing_columns")
        .when(F.size(names) > N_CELLS, "extra_columns")
        .when(names != expected, "reordered")
        .otherwise("ok")
    )
    cells = F.coalesce(
        split_cells(ascii_upper(F.col("header"))), F.array().cast("array<string>")
    )
    return (
        headers.withColumn("names", cells)
        .withColumns(counts)
        .withColumn("verdict", status)
    )


def _column_positions_sql(columns: Sequence[str]) -> str:
    """Build SQL for an array of each column's zero-based index in the header's ``names``, or -1 if it is missing."""
    header_names = (
        HEADER_NAMES[FLIGHT_COLUMNS.index(column)].upper() for column in columns
    )
    return (
        "array("
        + ", ".join(
            f"int(array_position(names, '{name}')) - 1" for name in header_names
        )
        + ")"
    )


def _record_format_error(line: Column) -> Column:
    """Return the record's format error, or null if it is well-formed."""
    cells = split_cells(line)
    invalid_flags = F.zip_with(
        cells,
        F.expr(_IS_INTEGER_SQL),
        lambda cell, is_integer: is_integer & is_invalid_integer(cell),
    )
    error = (
        F.when(F.size(cells) < N_CELLS, "short")
        .when(F.size(cells) > N_CELLS, "long")
        .when(F.array_contains(invalid_flags, True), "bad_integer")
    )
    return F.when(~line.rlike(rf"^{_SIMPLE_RECORD_PATTERN}\z"), error)
