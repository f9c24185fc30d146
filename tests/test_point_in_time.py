"""Tests for point-in-time features as of take-off, using synthetic messages."""

from datetime import datetime, timedelta

import pytest

from skylag.cli import main
from skylag.sources.tables import get_table_path
from tests.support import write_tables

NOON = datetime(2010, 3, 14, 12)
MICROSECOND_IN_MINUTES = 1 / 60_000_000


def at(minutes):
    return None if minutes is None else NOON + timedelta(minutes=minutes)


def takeoff(number, dest, off_minutes, sent_minutes=-600):
    return {
        "takeoff_id": number,
        "dest": dest,
        "off_at": at(off_minutes),
        "sent_at": at(sent_minutes),
    }


def make_landing(landing_id, takeoff_id, on_minutes, sent_minutes, delay):
    return {
        "landing_id": landing_id,
        "takeoff_id": takeoff_id,
        "on_at": at(on_minutes),
        "sent_at": at(sent_minutes),
        "arr_delay": delay,
    }


# Each case holds the sent_at of another flight's take-off, its landing reports as (on_at, sent_at, arr_delay),
# and the delay expected to be visible to a take-off at noon. Times are in minutes relative to noon.
CASES = {
    "start of the look-back": (-600, [(-180, -170, 5.0)], 5.0),
    "just before it": (-600, [(-180 - MICROSECOND_IN_MINUTES, -170, 5.0)], None),
    "down at take-off": (-600, [(0, -1, 5.0)], 5.0),
    "sent at take-off": (-600, [(-10, 0, 5.0)], None),
    "take-off sent too late": (0, [(-10, -9, 5.0)], None),
    "corrected in time": (
        -600,
        [(-30, -29, 5.0), (-30, -MICROSECOND_IN_MINUTES, 6.0)],
        6.0,
    ),
    "corrected too late": (-600, [(-30, -29, 5.0), (-30, 0, 6.0)], 5.0),
    "corrected out of the look-back": (-600, [(-30, -29, 5.0), (-500, -5, 6.0)], None),
    "corrected to no time": (-600, [(-30, -29, 5.0), (None, -5, 6.0)], None),
    "no correction without a delay": (
        -600,
        [(-30, -29, 5.0), (-30, -5, float("nan"))],
        5.0,
    ),
    "sent together": (-600, [(-30, -29, 5.0), (-30, -29, -6.0)], -6.0),
    "after a huge delay": (
        -600,
        [(-30, -29, 1.7e308), (-30, -20, 1e18), (-30, -5, 0.1)],
        0.1,
    ),
    "huge": (-600, [(-30, -29, 1.7e308)], 1.7e308),
    "tiny": (-600, [(-30, -29, 1e-300)], 1e-300),
}


def test_examples_command_applies_look_back_and_writes_plain_parquet(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skylag.cli.build_session", lambda: spark)
    takeoffs = [takeoff(1, "AAA", 0), takeoff(2, "AAA", -300), takeoff(3, "AAA", -300)]
    landings = [make_landing(1, 2, -9, -8, 4.0), make_landing(2, 3, -11, -8, 9.0)]
    data_dir = write_tables(tmp_path, takeoffs=takeoffs, landings=landings)
    input_args = [
        f"--{name}={get_table_path(data_dir, name)}"
        for name in ("takeoffs", "landings")
    ]
    main(
        [
            "examples",
            *input_args,
            "--output",
            str(tmp_path / "out"),
            "--look-back-minutes",
            "10",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "examples")).where(
        "takeoff_id = 1"
    ).first()[-2:] == (1, 4.0)
