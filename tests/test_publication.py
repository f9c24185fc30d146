"""Tests that published tables stay readable by plain Spark across reruns, failures and restarts.

All flight data is synthetic.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skylag.cli import main
from skylag.jobs import publication, revisions
from skylag.jobs.history import read_history
from skylag.operators.sieve import Sieve, key_hash
from skylag.sources.filesystem import FileSystem
from skylag.sources.partitions import PartitionedTable, overwrite_table
from skylag.sources.tables import get_table_path
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_same_rows,
    make_csv_line,
    flight,
    session_settings,
    write_files,
    write_tables,
)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_revision(revision_id, flight_id, day, change_type="upsert", **overrides):
    record = (
        flight(flight_id, **overrides)
        if change_type != "delete"
        else {"flight_id": flight_id}
    )
    return {
        **record,
        "revision_id": revision_id,
        "filed_at": datetime(2009, 1, day),
        "change_type": change_type,
    }


def collect_published(df):
    return df.select(
        "flight_month", "flight_num", "arr_delay", "flight_id", "file_path", "n_records"
    ).collect()


def inject_move_failure(monkeypatch, should_fail):
    """Patch ``FileSystem.move`` to raise once, on the first target for which ``should_fail`` returns true."""
    original_move = FileSystem.move

    def failing_move(fs, source, target):
        if should_fail(target):
            monkeypatch.undo()
            raise OSError("stopped")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", failing_move)


def test_each_run_publishes_exactly_the_current_flights(spark, tmp_path, monkeypatch):
    output = tmp_path / "out put"
    table_name = "flights_after_every_run"

    def publish_and_check(expected, **inputs):
        publication.publish_flights(spark, str(output), table_name, **inputs)
        assert_same_rows(collect_published(spark.read.parquet(str(output))), expected)
        assert_same_rows(collect_published(spark.table(table_name)), expected)

    history = [
        flight(1),
        flight(2, arr_delay=2),
        flight(3, flight_month=2),
        flight(4, origin=None),
    ]
    history = table(spark, "flights", [*history, flight(5, flight_month=6)])
    june_row = (6, 100, 10, 5, None, 1)
    publish_and_check(
        [(1, 100, 2, 2, None, 2), (2, 100, 10, 3, None, 1), june_row], history=history
    )
    assert (
        publication.read_quarantined_records(spark, str(output)).first().flight_id == 4
    )
    june_files = list(output.glob("*/flight_month=6/*"))

    lines = [make_csv_line(flight_num=7, arr_delay=delay) for delay in (3, 1, 2)]
    files = {
        "a.csv": [HEADER, make_csv_line(), lines[0], make_csv_line(day_of_month=32)],
        "b 1%.csv": [HEADER, *lines],
    }
    changes = [
        make_revision(1, 1, 5, arr_delay=77),
        make_revision(2, 3, 5, flight_month=3),
        make_revision(3, 4, 5, "delete"),
    ]
    changes = table(
        spark,
        "flight_revisions",
        [*changes, changes[0], make_revision(4, 1, 9, "hold")],
    )
    inputs = {
        "history": history,
        "filings": changes,
        "folder": write_files(tmp_path / "in", files),
    }
    inject_move_failure(
        monkeypatch,
        lambda target: target == f"{output}/flight_year=2008/flight_month=2",
    )
    with pytest.raises(OSError, match="stopped"):
        publication.publish_flights(spark, str(output), table_name, **inputs)
    current_rows = [
        (1, 100, 77, 1, None, 3),
        (1, 7, 2, None, "b 1%.csv", 4),
        (3, 100, 10, 3, None, 1),
        june_row,
    ]
    publish_and_check(current_rows, **inputs)
    assert len(list(output.glob("_work/ledger/batch=*"))) == 2

    late_changes = [
        make_revision(5, 1, 2, "delete"),
        make_revision(6, 4, 2),
        make_revision(7, 3, 5, "delete"),
    ]
    publish_and_check(
        [*current_rows[:2], june_row],
        filings=table(spark, "flight_revisions", late_changes),
    )
    assert list(output.glob("*/flight_month=6/*")) == june_files
    assert [
        row.reason
        for row in publication.read_quarantined_records(spark, str(output)).collect()
    ] == ["no_real_date"]
    assert [
        row.revision_id
        for row in publication.read_rejected_revisions(spark, str(output)).collect()
    ] == [4]
    assert read_history(spark, str(output)).count() == 3
    with pytest.raises(ValueError, match="does not lie in"):
        publication.publish_flights(spark, str(tmp_path / "elsewhere"), table_name)


def test_publish_command_creates_readable_table_from_empty_input(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("skylag.cli.build_session", lambda: spark)
    main(
        [
            "publish",
            "--table",
            get_table_path(empty_dir, "flights"),
            "--output",
            str(tmp_path),
            "--name",
            "no_flights",
        ]
    )
    assert (
        spark.table("no_flights").count() == 0
        and len(spark.read.parquet(str(tmp_path)).columns) == 32
    )


def test_merged_table_is_plain_parquet_without_deleted_records(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", flights=[flight(1), flight(2)])
    output = str(tmp_path / "merged")
    batches = [
        ([make_revision(1, 1, 5, "delete"), make_revision(2, 900, 5)], [2, 900]),
        ([make_revision(3, 1, 4), make_revision(4, 900, 6, "delete")], [2]),
        ([make_revision(5, 1, 6)], [1, 2]),
    ]
    for changes, expected_ids in batches:
        initial_df = spark.read.parquet(get_table_path(data_dir, "flights"))
        revisions.merge_revisions(
            table(spark, "flight_revisions", changes), output, initial_df
        )
        assert (
            sorted(
                row.flight_id
                for row in spark.read.parquet(f"{output}/flights").collect()
            )
            == expected_ids
        )


def test_next_writer_completes_write_interrupted_between_moves(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    PartitionedTable(spark, folder).replace_parts(spark.range(3), F.col("id"))
    inject_move_failure(monkeypatch, lambda target: target == f"{folder}/part=1")
    with pytest.raises(OSError, match="stopped"):
        PartitionedTable(spark, folder).replace_parts(
            spark.range(10, 12), F.col("id") - 10, {"run": 2}
        )
    assert PartitionedTable(spark, folder).recovered().notes() == {"run": 2}
    assert sorted(row.id for row in spark.read.parquet(folder).collect()) == [2, 10, 11]
    assert len(list(tmp_path.glob("_superseded/*/part=*"))) == 2


def test_overwrite_table_archives_previous_version(spark, tmp_path):
    for n_rows in (3, 0, 2):
        overwrite_table(spark.range(n_rows), str(tmp_path), "numbers")
        assert spark.read.parquet(str(tmp_path / "numbers")).count() == n_rows
    assert len(list(tmp_path.glob("_superseded/*"))) == 2


def test_only_duplicate_or_revised_records_are_aggregated(spark, tmp_path, monkeypatch):
    history = [
        flight(flight_id, flight_num=flight_id) for flight_id in range(1, 201)
    ] + [flight(201, flight_num=1)]
    changes = [
        make_revision(1, 2, 5, flight_num=900, flight_month=2),
        make_revision(2, 3, 5, "delete"),
    ]
    aggregated_rows = []
    original_deduplicate = publication._one_per_flight
    monkeypatch.setattr(
        publication,
        "_one_per_flight",
        lambda df: aggregated_rows.extend(df.collect()) or original_deduplicate(df),
    )
    inputs = table(spark, "flights", history), table(spark, "flight_revisions", changes)
    publication.publish_flights(spark, str(tmp_path), "mostly_settled_flights", *inputs)
    assert sorted(row.flight_id for row in aggregated_rows) == [1, 2, 201]
    unchanged_rows = [
        (1, flight_id, 10, flight_id, None, 1) for flight_id in range(4, 201)
    ]
    expected = [(1, 1, 10, 201, None, 2), (2, 900, 10, 2, None, 1), *unchanged_rows]
    assert_same_rows(collect_published(spark.read.parquet(str(tmp_path))), expected)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_caught"),
    [(0, 10_000), (64 * 200, 1_500), (64 << 20, 1_001)],
)
def test_membership_filter_has_no_false_negatives_at_any_size(
    spark, broadcast_bytes, most_caught
):
    with session_settings(spark, {"spark.skylag.broadcastBytes": str(broadcast_bytes)}):
        key_filter = Sieve.of(spark.range(1000), key_hash(["id"]))
    flagged_rows = key_filter.mark(
        spark.range(10_000), key_hash(["id"]), "is_caught"
    ).collect()
    matched_ids = {row.id for row in flagged_rows if row.is_caught}
    assert (
        len(flagged_rows) == 10_000
        and matched_ids >= set(range(1000))
        and len(matched_ids) <= most_caught
    )
