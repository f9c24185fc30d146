"""Tests for reading folders of CSV files from disk and publishing outputs."""

import bz2
import csv
import gzip
import os
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skylag.flights.files import build_header_report, count_malformed_lines
from skylag.flights.preparation import prepare
from skylag.jobs import ingest
from skylag.plans import quality_sql
from skylag.schema import FLIGHT_COLUMNS, HEADER_NAMES, INTEGER_COLUMNS
from skylag.sources.csv_folder import (
    resolve_data_files,
    list_files,
    read_flights,
    read_headers,
    read_lines,
)
from skylag.sources.filesystem import FileSystem
from skylag.sources.location import build_folder_uri
from skylag.sources.partitions import PartitionedTable, UnpartitionedTable
from skylag.sources.scratch import new_scratch_path
from skylag.sources.tables import load_table, union_sources
from skylag.sources.versions import VersionedFolder
from skylag.streaming.file_ingest import ingest_new_files, read_ingested_flights
from tests.messy_data import make_csv_files
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    get_physical_plan,
    session_settings,
    write_files,
    write_tables,
)

FILES = make_csv_files()
DATA_FILES = {
    path: lines
    for path, lines in FILES.items()
    if "/" not in path and path[0] not in "_."
}


def parse_lines(lines):
    """Return the header cells and a ``(text, cells)`` pair for each record, skipping blank lines."""
    parsed = [(line, next(csv.reader([line]))) for line in lines if line.strip()]
    return (parsed[0][1] if parsed else []), parsed[1:]


def cast_cells(cells, null_values):
    def cast_cell(column, cell):
        if column not in INTEGER_COLUMNS:
            return None if cell in null_values else cell
        return (
            int(cell)
            if re.fullmatch("[+-]?[0-9]+", cell) and -(2**31) <= int(cell) < 2**31
            else None
        )

    return tuple(map(cast_cell, FLIGHT_COLUMNS, [*cells, *[""] * len(FLIGHT_COLUMNS)]))


@pytest.fixture(params=["whole_files", "split_files"])
def folder(request, spark, tmp_path):
    """Yield a folder of messy CSV files with glob characters in its name, to be read whole or in many splits."""
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "100",
    }
    with session_settings(
        spark, split_settings if request.param == "split_files" else {}
    ):
        yield write_files(tmp_path / "in [2008] {a}", FILES)


def test_permissive_read_maps_columns_by_position_and_keeps_all_records(spark, folder):
    expected = [
        cast_cells(cells, [""])
        for lines in DATA_FILES.values()
        for _, cells in parse_lines(lines)[1]
    ]
    flights_df = read_flights(spark, build_folder_uri("local", folder))
    assert tuple(flights_df.columns) == FLIGHT_COLUMNS
    assert_same_rows(flights_df.collect(), expected)


def test_read_by_header_maps_columns_by_name(spark, folder):
    expected = []
    for path, lines in DATA_FILES.items():
        header, rows = parse_lines(lines)
        names = [name.lower() for name in header]
        positions = [
            names.index(name.lower()) if name.lower() in names else None
            for name in HEADER_NAMES
        ]
        for _, cells in rows if set(positions) != {None} else []:
            expected.append(
                (
                    path,
                    *cast_cells(
                        [dict(enumerate(cells)).get(i, "") for i in positions],
                        ["", "NA"],
                    ),
                )
            )
    assert_same_rows(ingest.read_by_header(spark, folder).collect(), expected)


def test_file_audits_report_source_line_numbers(spark, folder, tmp_path):
    rows = [
        {
            "file_path": path,
            "line_id": 10_000 * file_index + line_number,
            "line_text": line,
        }
        for file_index, (path, lines) in enumerate(FILES.items())
        for line_number, line in enumerate([None, *lines])
    ]
    tables_dir = write_tables(tmp_path / "tables", flight_lines=rows)
    lines_df = read_lines(spark, folder)
    report_sql = quality_sql.MALFORMED_LINE_REPORT
    line_number_sql = f"SELECT * REPLACE (first_bad_line_id % 10000 AS first_bad_line_id) FROM ({report_sql})"
    assert_matches_sql(
        build_header_report(lines_df), tables_dir, quality_sql.CHECK_FILE_HEADERS
    )
    assert_matches_sql(count_malformed_lines(lines_df), tables_dir, line_number_sql)


def test_ingest_loads_or_quarantines_every_record_and_is_idempotent(
    spark, folder, tmp_path
):
    output = str(tmp_path / "out")
    for _ in range(2):
        ingest.ingest_folder(spark, folder, output)
    loaded = ingest.read_loaded_flights(spark, output).collect()
    quarantined = ingest.read_quarantined_lines(spark, output).collect()

    reasons = {(row.file_path, row.line_text): row.reason for row in quarantined}
    all_records = [
        (path, text, cells)
        for path, lines in DATA_FILES.items()
        for text, cells in parse_lines(lines)[1]
    ]
    assert len(loaded) + len(quarantined) == len(all_records)
    assert_same_rows(
        loaded,
        [
            (path, *cast_cells(cells, ["", "NA"]))
            for path, text, cells in all_records
            if (path, text) not in reasons
        ],
    )
    assert (
        reasons["swapped.csv", make_csv_line(flight_year=5, flight_month=2008)]
        == "header"
    )
    assert reasons["faulty.csv", "2008"] == "short"
    assert reasons["faulty.csv", make_csv_line() + ","] == "long"
    assert (
        reasons["faulty.csv", make_csv_line(distance=" 7")]
        == reasons["faulty.csv", HEADER]
        == "bad_integer"
    )
    assert (
        reasons["faulty.csv", make_csv_line(day_of_month=30, flight_month=2)]
        == "bad_date"
    )
    assert {row.file_path for row in loaded} == {
        "plain.csv",
        "faulty.csv",
        "late start + 100%.txt",
        "quoted [ü]",
    }
    assert any(
        "flight_year=2008/flight_month=2" in path
        for path in ingest.read_loaded_flights(spark, output).inputFiles()
    )


def test_list_files_includes_hidden_and_empty_files_but_not_subfolders(spark, tmp_path):
    folder = write_files(tmp_path, FILES)
    expected = [
        (path, os.path.getsize(tmp_path / path), path[0] in "_.")
        for path in FILES
        if "/" not in path
    ]
    assert_same_rows(list_files(spark, folder).collect(), expected)


def test_reads_compressed_file_with_crlf_and_bom(spark, tmp_path):
    path = tmp_path / "2008.csv.bz2"
    path.write_bytes(
        bz2.compress(
            f"﻿{HEADER}\r\n{make_csv_line(late_aircraft_delay=4)}\r\n".encode()
        )
    )
    (row,) = read_flights(spark, str(path)).collect()
    assert (row.flight_year, row.late_aircraft_delay, row.cancellation_code) == (
        2008,
        4,
        "NA",
    )
    assert ingest.read_by_header(spark, str(tmp_path)).first().flight_year == 2008


def test_folder_without_data_files_returns_empty_df_with_schema(spark, tmp_path):
    flights_df = read_flights(
        spark, write_files(tmp_path, {"year=2008/a.csv": [HEADER, make_csv_line()]})
    )
    assert flights_df.count() == 0 and dict(flights_df.dtypes)["arr_delay"] == "int"


def test_prepare_uses_single_scan_without_python_udfs_or_shuffle(spark, tmp_path):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(
            prepare(read_flights(spark, write_files(tmp_path, FILES)))
        )
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Exchange|air_time|taxi_in", plan)


def test_build_folder_uri():
    assert build_folder_uri("LOCAL", "/data/in") == "file:///data/in"
    assert build_folder_uri("local", "s3a://bucket/in") == "s3a://bucket/in"
    assert (
        build_folder_uri("hdfs", "/data/in", "node:8020") == "hdfs://node:8020/data/in"
    )
    assert (
        build_folder_uri("HDFS", "data/in", "hdfs://node:8020/")
        == "hdfs://node:8020/data/in"
    )
    with pytest.raises(ValueError, match="Unknown source kind"):
        build_folder_uri("ftp", "/data/in")
    with pytest.raises(ValueError, match="server"):
        build_folder_uri("hdfs", "/data/in")


def test_reads_folder_on_remote_filesystem(spark, tmp_path):
    write_files(tmp_path / "in", FILES)
    # A ViewFs mount table gives Hadoop a file system with a host name, so the test needs no running server.
    with session_settings(
        spark, {"fs.viewfs.mounttable.cluster.link./data": tmp_path.as_uri()}
    ):
        remote_rows = read_flights(
            spark, build_folder_uri("hdfs", "/data/in", "viewfs://cluster")
        ).collect()
    assert_same_rows(remote_rows, read_flights(spark, str(tmp_path / "in")).collect())


def test_union_resolves_columns_by_position_and_keeps_duplicates(spark):
    spark.range(2).createOrReplaceTempView("two_numbers")
    union_df = union_sources(
        {"a": load_table(spark, "two_numbers"), "b": spark.range(1).toDF("other")},
        "source",
    )
    assert_same_rows(union_df.collect(), [("a", 0), ("a", 1), ("b", 0)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = UnpartitionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), notes={"run": 1})
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(9).where("id < 8 OR raise_error('stopped halfway') IS NULL"),
            notes={"run": 2},
        )
    assert (table.read().count(), table.notes()) == (3, {"run": 1})
    table.replace(table.read().where("id > 0"))
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 2


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).publish({}, os.makedirs)
    (previous_run_version,) = tmp_path.glob("version-*")
    writer = VersionedFolder(spark, str(tmp_path))
    for i in range(20):
        writer.publish({"number": i}, os.makedirs)
    assert writer.current().details == {"number": 19}
    assert previous_run_version.exists() and len(list(tmp_path.glob("version-*"))) < 10


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(
        checkpoint_dir.rstrip("/")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_blank_lines_and_special_file_names_cause_no_data_loss(spark, tmp_path):
    files = {
        "tab.csv": [HEADER, "2001", "\t", "2002"],
        "tab_header.csv": ["\t", "2003"],
        "late.csv": [*[""] * 3000, HEADER, "2004"],
        "a._COPYING_": [HEADER, "2005"],
        "plain.gz": [HEADER, "2006"],
    }
    folder = write_files(tmp_path / "in", files)
    output = str(tmp_path / "watched")
    (tmp_path / "in" / "real.gz").write_bytes(
        gzip.compress(f"{HEADER}\n2007\n".encode())
    )
    n_records = dict.fromkeys([*files, "real.gz"], 1) | {"tab.csv": 3}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert Counter(
            row.flight_year for row in read_flights(spark, folder).collect()
        ) == Counter([None, *range(2001, 2008)])
        assert dict(read_headers(spark, folder).collect()) == dict.fromkeys(
            n_records, HEADER
        ) | {"tab_header.csv": "\t"}
        assert (
            dict(
                build_header_report(read_lines(spark, folder))
                .select("file_path", "n_records")
                .collect()
            )
            == n_records
        )
        ingest_new_files(spark, folder, output)
    assert (
        dict(
            read_ingested_flights(spark, output).groupBy("file_path").count().collect()
        )
        == n_records
    )


def test_reads_line_with_any_number_of_extra_fields(spark, tmp_path):
    folder = write_files(tmp_path, {"wide.csv": [HEADER, "2008" + "," * 1_100_000]})
    assert [row.flight_year for row in read_flights(spark, folder).collect()] == [2008]


def test_file_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, {f"{i}.csv": [HEADER] for i in range(3000)} | {"old/a.csv": [HEADER]}
    )
    client_cls = type(spark._jvm._gateway_client)
    calls = []
    original_send = client_cls.send_command
    monkeypatch.setattr(
        client_cls,
        "send_command",
        lambda *args, **kwargs: calls.append(1) or original_send(*args, **kwargs),
    )
    assert (
        len(resolve_data_files(spark, folder)[1])
        == list_files(spark, folder).count()
        == 3000
    )
    assert len(calls) < 1000


def test_ingest_reruns_produce_single_plain_parquet_table(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.csv": [HEADER, make_csv_line()]})
    output = tmp_path / "out"
    for _ in range(2):
        ingest.ingest_folder(spark, folder, str(output))
    assert len(list(output.rglob("*.parquet"))) == 1
    write_files(tmp_path / "in", {"b.csv": [HEADER, make_csv_line(), "2008"]})
    ingest.ingest_folder(spark, folder, str(output))
    assert dict(
        spark.read.parquet(str(output)).groupBy("outcome").count().collect()
    ) == {"loaded": 2, "quarantined": 1}


def test_partition_overwrite_preserves_other_partitions_and_cleans_up_old_versions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path))
    assert table.read(schema="id bigint").collect() == []
    table.replace_parts(spark.range(4), F.col("id") % 2)
    for i in range(8):
        table.replace_parts(spark.range(2 * i, 2 * i + 1), F.col("id") % 2)
    assert (
        sorted(row.id for row in table.read().collect()) == [1, 3, 14]
        and table.read([1]).count() == 2
    )
    assert len(list(tmp_path.rglob("part=0"))) < 8


def test_hadoop_listing_is_parsed_from_single_string(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, {"a; b, {c}.csv": [HEADER], "empty": [], "sub/d.csv": []}
    )
    monkeypatch.setattr("skylag.sources.filesystem.is_mounted", lambda location: False)
    monkeypatch.setattr("py4j.java_collections.JavaArray.__getitem__", None)
    fs = FileSystem(spark, folder)
    assert sorted(entry[:2] for entry in fs.files(folder)) == [
        ("a; b, {c}.csv", len(HEADER) + 1),
        ("empty", 0),
    ]
    assert fs.subfolders(folder) == ["sub"]
