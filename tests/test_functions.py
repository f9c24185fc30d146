"""Tests for time, date and CSV parsing expressions, using the standard library as the reference."""

import csv
import io
import re
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skylag.flights.preparation import with_timestamps
from skylag.functions.cells import split_cells
from skylag.functions.dates import try_make_date
from skylag.plans.preparation import clock_to_epoch
from skylag.sources.tables import read_table, create_small_df
from tests.support import (
    assert_same_rows,
    flight,
    records,
    run_sql,
    session_settings,
    write_tables,
)

MIDNIGHT = int(datetime(2008, 1, 3, tzinfo=UTC).timestamp())
# (HHMM string, minutes since midnight with overflow wrapped, minutes since midnight with overflow carried)
HHMM_CASES = [
    ("2003", 1203, 1203),
    ("930", 570, 570),
    ("0930", 570, 570),
    ("5", 5, 5),
    ("2400", 0, 1440),
    ("2530", 90, 1530),
    ("1275", 735, 795),
    ("12345", 765, None),
    *(
        (hhmm, None, None)
        for hhmm in (
            "",
            "NA",
            "9:30",
            " 930",
            "930\n",
            "-930",
            "٩٣٠",
            "1234567890",
            None,
        )
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hhmm_parsing_wraps_or_carries_overflow(spark, tmp_path, ansi):
    rows = [
        flight(flight_id, dep_time=hhmm)
        for flight_id, (hhmm, _, _) in enumerate(HHMM_CASES)
    ]
    flights = read_table(
        spark, write_tables(tmp_path, flights=rows), "flights"
    ).orderBy("flight_id")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        wrapped, carried = (
            [
                row["dep_time_timestamp"]
                for row in records(with_timestamps(flights, exact))
            ]
            for exact in (False, True)
        )
    assert wrapped == [
        None if minutes is None else np.float32(MIDNIGHT + 60 * minutes)
        for _, minutes, _ in HHMM_CASES
    ]
    assert carried == [
        None if minutes is None else MIDNIGHT + 60 * minutes
        for _, _, minutes in HHMM_CASES
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 10_000), st.integers(-1, 13), st.integers(-1, 32)),
        min_size=50,
        max_size=200,
    )
)
def test_try_make_date_follows_gregorian_calendar(spark, date_parts):
    def expected_date(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [*date_parts, (1900, 2, 29), (2000, 2, 29), (1582, 10, 10)]
    dates = create_small_df(spark, date_parts, "y int, m int, d int").select(
        try_make_date(F.col("y"), F.col("m"), F.col("d")).alias("date")
    )
    assert [row["date"] for row in records(dates)] == [
        expected_date(*ymd) for ymd in date_parts
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a1 ,"\\é', max_size=6), min_size=2, max_size=6),
        min_size=30,
        max_size=100,
    )
)
def test_split_cells_round_trips_quoted_csv(spark, rows):
    rows = [*rows, ['"' * 30_000, "x," * 30_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = create_small_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row["cells"]
        for row in records(lines.select(split_cells(F.col("line")).alias("cells")))
    ] == rows


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe", "UTC"])
def test_epoch_conversion_uses_offset_before_dst_transition(spark, messy_dir, zone):
    def expected_epoch(row, column):
        if not re.fullmatch("[0-9]{1,9}", row[column] or ""):
            return None
        digits = row[column].rjust(4, "0")
        try:
            day = datetime(
                row["flight_year"],
                row["flight_month"],
                row["day_of_month"],
                tzinfo=ZoneInfo(zone),
            )
        except (TypeError, ValueError):
            return None
        return int(
            day.replace(
                hour=int(digits[:2]) % 24, minute=int(digits[2:]) % 60
            ).timestamp()
        )

    expected = []
    for row in records(run_sql(messy_dir, "SELECT * FROM flights")):
        epochs = [
            expected_epoch(row, column)
            for column in ("dep_time", "crs_dep_time", "crs_arr_time")
        ]
        expected.append(
            (
                row["flight_id"],
                *epochs,
                None if epochs[0] is None else float(np.float32(epochs[0])),
            )
        )
    assert_same_rows(
        clock_to_epoch(spark, messy_dir, zone).collect(), expected, tolerance=0
    )


def test_nonexistent_and_ambiguous_local_times(spark, tmp_path):
    rows = [
        flight(1, flight_month=3, day_of_month=9, dep_time="230"),
        flight(2, flight_month=11, day_of_month=2, dep_time="130"),
    ]
    epochs = records(
        clock_to_epoch(spark, write_tables(tmp_path, flights=rows)).orderBy("flight_id")
    )
    assert [
        datetime.fromtimestamp(row["dep_epoch"], UTC).strftime("%H:%M")
        for row in epochs
    ] == ["07:30", "05:30"]
