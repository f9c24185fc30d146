"""Small synthetic test tables containing every data quality issue the code must handle.

Columns have low cardinality, so ties, duplicates and chains are common. The flights are deliberately
skewed: a third share one origin, aircraft and day, and half of those also share a departure minute.
"""

import random
from datetime import datetime, timedelta

from skylag.schema import (
    DELAY_CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    HEADER_NAMES,
    INTEGER_COLUMNS,
    WEATHER_COLUMNS,
)
from tests.support import HEADER, make_csv_line, flight

NAN, INFINITY = float("nan"), float("inf")
# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CODES = ["NA", "", "aaa", " AAA ", "ÄÄÄ", "ß", "￮", "\U0001f600"]
AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
TAIL_NUMBERS = [f"N{i}X" for i in range(12)]
EDGE_CASE_TAIL_NUMBERS = ["0", "NA", "n1x", "NX1", "N٣", "N" + "9" * 300]
EDGE_CASE_TIMES = [
    "NA",
    "",
    "0",
    "5",
    "0930",
    "2400",
    "2530",
    "1275",
    "12345",
    "999999999",
    "1234567890",
]
EDGE_CASE_TIMES += ["9:30", " 930", "930\n", "-930", "+930", "٩٣٠", "130", "230"]
DATES = [
    (2008, 1, 3),
    (2008, 1, 4),
    (2008, 1, 31),
    (2008, 2, 1),
    (2008, 2, 29),
    (2008, 3, 9),
    (2008, 11, 2),
    (2007, 12, 31),
]
INVALID_DATES = [
    (2008, 2, 30),
    (2007, 2, 29),
    (2008, 13, 1),
    (2008, 0, 1),
    (0, 1, 1),
    (10000, 1, 1),
    (2008, 1, -1),
]
INVALID_DATES += [(1, 1, 1), (9999, 12, 31), (1582, 10, 10), (1969, 12, 31)]


def tables(extreme_numbers):
    """Return all nine tables keyed by name. ``extreme_numbers`` injects the int32 minimum and maximum."""
    rng = random.Random(7)
    flights = _make_flights(rng, extreme_numbers)
    takeoffs = _make_takeoffs(rng, flights)
    return {
        "flights": flights,
        "flight_lines": _make_lines(),
        "flight_revisions": _make_revisions(rng, flights),
        "takeoffs": _add_duplicates(rng, takeoffs),
        "landings": _add_duplicates(rng, _make_landings(rng, takeoffs)),
        "weather_reports": _add_duplicates(rng, _make_weather(rng)),
        "planes": _add_duplicates(rng, _make_planes(rng)),
        "airports": _make_airports(),
        "carriers": [
            {"carrier_code": code, "carrier_name": name}
            for code, name in [
                ("AB", "Upper"),
                ("ab", "Lower"),
                ("CD", None),
                (" ef", "Spaced"),
                ("SS", "Not sharp s"),
            ]
        ],
    }


def make_csv_files():
    """Return the lines of each CSV file, keyed by relative path. The malformed lines are synthetic."""
    header_names = list(HEADER_NAMES)
    valid_lines = [
        make_csv_line(flight_num=i, arr_delay=i % 7 - 3, flight_month=1 + i % 3)
        for i in range(90)
    ]
    edge_case_numbers = [
        "12.5",
        '"1,204"',
        "n/a",
        " 7",
        "7 ",
        "+7",
        "007",
        "-0",
        "2147483648",
        "-2147483648",
        "",
        '"8"',
        "٧",
        "+",
        "1e3",
    ]
    malformed_lines = [make_csv_line(distance=number) for number in edge_case_numbers]
    malformed_lines += [
        make_csv_line() + ",",
        make_csv_line() + ",x,y",
        make_csv_line()[:30],
        "2008",
        ",",
        "x" * 25_000,
        "," * 25_000,
        HEADER,
    ]
    malformed_lines += [
        make_csv_line(tail_num='"N""1,"'),
        make_csv_line(tail_num='""'),
        make_csv_line(tail_num="N\\1"),
        make_csv_line(origin=" AAA "),
    ]
    malformed_lines += [
        make_csv_line(day_of_month=30, flight_month=2),
        make_csv_line(flight_year=None),
        '2008,1,3,4,"93',
        "#2008,1,3",
    ]
    return {
        "plain.csv": [HEADER, *valid_lines],
        "faulty.csv": [HEADER, valid_lines[0], "", "   ", *malformed_lines],
        "late start + 100%.txt": ["", "  ", HEADER.lower(), *valid_lines[:3]],
        "quoted [ü]": [
            ",".join(f'"{name}"' for name in header_names),
            make_csv_line(origin='"AAA"', dep_time='"930"'),
        ],
        "swapped.csv": [
            ",".join([header_names[1], header_names[0], *header_names[2:]]),
            make_csv_line(flight_year=5, flight_month=2008),
        ],
        "narrow.csv": ["Dest,year,Unknown,Year,", "BBB,2009,x,1999,y,z", "NA", ",12.5"],
        "wide.csv": [HEADER + ",Extra", make_csv_line() + ",1"],
        "spaced.csv": [HEADER.replace("Month,", "Month ,", 1), make_csv_line()],
        "semicolons.csv": [HEADER.replace(",", ";"), make_csv_line().replace(",", ";")],
        "headerless.csv": valid_lines[:4],
        "header_only.csv": [HEADER],
        "blank.csv": ["", " "],
        "empty.csv": [],
        "_hidden.csv": [HEADER, valid_lines[0]],
        "_batch=1.csv": [HEADER, valid_lines[0]],
        ".hidden": [HEADER, valid_lines[0]],
        "archive/old.csv": [HEADER, valid_lines[0]],
        "batch=old/old.csv": [HEADER, valid_lines[0]],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _inject_nulls(rng, row, keep):
    return {
        name: None if name not in keep and rng.random() < 0.02 else value
        for name, value in row.items()
    }


def _add_duplicates(rng, rows):
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _make_flights(rng, extreme_numbers):
    rows = []
    for i in range(1500):
        is_hot_key = i % 3 == 0
        year, month, day = (
            DATES[0]
            if is_hot_key
            else _maybe_edge_case(rng, rng.choice(DATES), INVALID_DATES)
        )
        minute = (
            600
            if i % 6 == 0
            else rng.choice([0, 10, 30, 1410, 1430, 1439, *range(480, 1200, 15)])
        )
        hhmm = str(minute // 60 * 100 + minute % 60)
        dep_delay = int(rng.expovariate(1 / 30)) - 8
        taxi_out = rng.randint(5, 30)
        distance = rng.randint(100, 2500)
        row = flight(
            7 * i - 2000,
            flight_year=year,
            flight_month=month,
            day_of_month=day,
            day_of_week=rng.randint(0, 7),
            dep_time=_maybe_edge_case(rng, hhmm, EDGE_CASE_TIMES),
            crs_dep_time=_maybe_edge_case(rng, hhmm, EDGE_CASE_TIMES),
            crs_arr_time=_maybe_edge_case(
                rng,
                str(rng.randint(0, 23) * 100 + rng.choice([0, 30])),
                EDGE_CASE_TIMES,
            ),
            unique_carrier=_maybe_edge_case(
                rng, rng.choice(["AB", "AB", "CD", "EF"]), EDGE_CASE_CODES
            ),
            flight_num=rng.randint(1, 9),
            tail_num=(
                TAIL_NUMBERS[0]
                if is_hot_key
                else _maybe_edge_case(
                    rng, rng.choice(TAIL_NUMBERS), EDGE_CASE_TAIL_NUMBERS
                )
            ),
            origin=(
                AIRPORTS[0]
                if is_hot_key
                else _maybe_edge_case(rng, rng.choice(AIRPORTS), EDGE_CASE_CODES)
            ),
            dest=_maybe_edge_case(
                rng, rng.choice([*AIRPORTS, "AAA", "AAA"]), EDGE_CASE_CODES
            ),
            crs_elapsed_time=_maybe_edge_case(
                rng, 30 + distance // 8 + rng.randint(-10, 10), [0, -25], 0.01
            ),
            distance=_maybe_edge_case(rng, distance, [0], 0.01),
            dep_delay=dep_delay,
            taxi_out=taxi_out,
            arr_delay=_maybe_edge_case(
                rng,
                dep_delay + taxi_out - 20 + rng.randint(-12, 12),
                [400, -200],
                0.005,
            ),
            cancelled=_maybe_edge_case(rng, 0, [1, 1, 2]),
            diverted=_maybe_edge_case(rng, 0, [1, 3]),
            **dict.fromkeys(DELAY_CAUSE_COLUMNS, rng.choice([0, 4])),
        )
        if extreme_numbers:
            row |= {
                name: rng.choice([2**31 - 1, -(2**31)])
                for name in INTEGER_COLUMNS
                if rng.random() < 0.03
            }
        rows.append(_inject_nulls(rng, row, keep=["flight_id"]))
    return rows + [{**rng.choice(rows), "flight_id": 2**40 + i} for i in range(60)]


def _make_lines():
    rows = [
        (path, line)
        for path, lines in make_csv_files().items()
        for line in [None, *lines]
    ]
    return [
        {"line_id": 10 * i, "file_path": path, "line_text": line}
        for i, (path, line) in enumerate(rows)
    ][::-1]


def _make_revisions(rng, flights):
    rows = []
    for i in range(300):
        change_type = _maybe_edge_case(
            rng, rng.choice(["upsert", "upsert", "delete"]), ["UPSERT", "hold", ""]
        )
        values = rng.choice(flights) if change_type != "delete" else {}
        candidate_ids = [rng.choice(flights[:80])["flight_id"], 10**15 + i % 9]
        target_id = flights[1]["flight_id"] if i % 3 == 0 else rng.choice(candidate_ids)
        row = {name: values.get(name) for name in FLIGHT_COLUMNS}
        row |= {
            "revision_id": i,
            "flight_id": target_id,
            "change_type": change_type,
            "filing_note": "x" * rng.randint(0, 50),
        }
        rows.append(
            _inject_nulls(
                rng,
                row | {"filed_at": datetime(2009, 3, 8, rng.randint(1, 3), 30)},
                keep=["revision_id"],
            )
        )
    return _add_duplicates(rng, rows)


def _make_takeoffs(rng, flights):
    rows = []
    for i in range(240):
        off_at = datetime(2010, 3, 13, 22) + timedelta(
            minutes=rng.choice([0, 15, 30, 120, 270, 285, 1560, 4400])
        )
        off_at += timedelta(microseconds=rng.choice([0, 0, -1]))
        send_delay = _maybe_edge_case(
            rng,
            timedelta(seconds=40),
            [timedelta(hours=6), timedelta(hours=6, seconds=1), timedelta(days=-1)],
            0.2,
        )
        row = {
            **rng.choice(flights),
            "takeoff_id": i - 20,
            "off_at": off_at,
            "sent_at": off_at + send_delay,
        }
        row["unique_carrier"] = _maybe_edge_case(rng, row["unique_carrier"], ["ZZ"])
        rows.append(_inject_nulls(rng, row, keep=["takeoff_id", "sent_at"]))
    return rows


def _make_landings(rng, takeoffs):
    rows = []
    for i in range(400):
        takeoff = takeoffs[2] if i % 3 == 0 else rng.choice(takeoffs)
        off_at = takeoff["off_at"] or takeoff["sent_at"]
        airborne_seconds = _maybe_edge_case(rng, 7200, [0, -1, 86_400, 86_401], 0.3)
        arr_delay = (takeoff["dep_delay"] or 0) + rng.uniform(-9, 9)
        row = {
            "landing_id": i - 30,
            "takeoff_id": _maybe_edge_case(rng, takeoff["takeoff_id"], [None, 10**9]),
            "on_at": off_at + timedelta(seconds=airborne_seconds),
            "sent_at": off_at + timedelta(hours=rng.choice([3, 4, 90])),
            "arr_delay": _maybe_edge_case(rng, arr_delay, [NAN, INFINITY, -INFINITY]),
            "diverted": rng.choice([0, 1]),
        }
        rows.append(_inject_nulls(rng, row, keep=["landing_id", "sent_at"]))
    return rows


def _make_weather(rng):
    rows = []
    for i in range(500):
        day = datetime(*rng.choice([*DATES[:2], *DATES, (1969, 12, 31)]))
        observed_at = day + timedelta(
            minutes=rng.choice([-60, -1, 130, 420, 600, 1259, *range(300, 1200, 90)])
        )
        observed_at += timedelta(
            microseconds=rng.choice([0, 0, -1, 1, -500_000, 20_000_000])
        )
        readings = {
            name: _maybe_edge_case(rng, rng.uniform(-5, 30), [NAN, INFINITY])
            for name in WEATHER_COLUMNS
        }
        row = {
            "report_id": i,
            "iata": _maybe_edge_case(rng, rng.choice(AIRPORTS), EDGE_CASE_CODES),
            "observed_at": observed_at,
        }
        rows.append(_inject_nulls(rng, row | readings, keep=["report_id"]))
    return rows


def _make_planes(rng):
    issue_dates = [
        "01/03/2008",
        "01/04/2008",
        "02/29/2008",
        "12/31/1999",
        "12/31/1999",
        "01/01/0001",
        "06/01/2030",
    ]
    edge_case_issue_dates = [
        "None",
        "02/30/2008",
        "1/3/2008",
        "13/01/2000",
        "01/01/0000",
        "01/03/2008 ",
        "",
    ]
    rows = [
        {
            "tail_num": rng.choice([*TAIL_NUMBERS[:9], "NA"]),
            "issue_date": _maybe_edge_case(
                rng, rng.choice(issue_dates), edge_case_issue_dates, 0.3
            ),
            "build_year": rng.choice(
                ["1999", "2008", "2009", "1899", "1900", "0000", "None", "99", None]
            ),
            "manufacturer": rng.choice(["Acme", "ACME", None, *EDGE_CASE_CODES[-2:]]),
            "engine_type": rng.choice(["Turbo-Fan", "Turbo-Prop", None]),
        }
        for _ in range(80)
    ]
    return [_inject_nulls(rng, row, keep=["tail_num"]) for row in rows]


def _make_airports():
    rows = [
        ("AAA", "S1", 40.0, -75.0, -300),
        ("aaa", "S2", 10.0, 10.0, 1440),
        ("BBB", "NA", -40.0, 105.0, 345),
        ("CCC", None, NAN, -90.0, 1441),
        (" ddd", "S4", 40.0, -75.0, None),
        ("NA", "S5", 89.9, INFINITY, -1440),
        ("äää", "S6", 0.0, 0.0, 0),
        ("", "S7", 21.3, -157.9, -600),
    ]
    return [
        dict(zip(("iata", "state_code", "latitude", "longitude", "utc_offset"), row))
        for row in rows
    ]
