"""Tests for byte-range reads across file names, compression codecs and file counts. All file contents are synthetic."""

import bz2
import codecs
import gzip
import lzma
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.settings import DIRECT_SCHEMES_KEY
from skylag.sources import ranges
from skylag.sources.compression import BLOCK_FORMATS, open_decompressed
from skylag.sources.csv_folder import (
    list_files,
    read_flights,
    read_headers,
    read_lines,
    read_typed_records,
)
from skylag.sources.filesystem import FileSystem
from skylag.streaming.file_ingest import ingest_new_files, read_ingested_flights
from skylag.streaming.runner import TriggerConfig
from tests.messy_data import make_csv_files
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    session_settings,
    write_files,
)

COMPRESSORS = {
    "plain": bytes,
    "gzip": lambda data: gzip.compress(data[:50]) + gzip.compress(data[50:]),
    "zlib": zlib.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zstd": lambda data: pa.compress(data, "zstd", asbytes=True),
    "lz4": lambda data: pa.compress(data, "lz4", asbytes=True),
}
SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "100",
}
HADOOP_READ_SETTINGS = {DIRECT_SCHEMES_KEY: ""}
FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b" ",
    b"\t",
    b"a,b",
    "é".encode(),
    b"\xff",
    b"x" * 16_383,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=14).map(b"".join),
    st.booleans(),
    st.data(),
)
def test_ranges_covering_a_file_yield_each_line_exactly_once(text, has_bom, data):
    content = codecs.BOM_UTF8 * has_bom + text
    candidate_offsets = [
        i for i in range(len(content)) if content[max(i - 1, 0) : i + 2] != b"xxx"
    ]
    offsets = sorted(
        {
            0,
            len(content),
            *data.draw(st.lists(st.sampled_from(candidate_offsets), max_size=6)),
        }
    )
    non_blank = [line for line in text.splitlines() if line.strip(b" ")]
    for selection, expected in {
        "lines": text.splitlines(),
        "header": non_blank[:1],
        "records": non_blank[1:],
    }.items():
        splits = (
            ranges._read_selected_lines(pa.BufferReader(content), *bounds, selection)
            for bounds in zip(offsets, offsets[1:])
        )
        assert [
            line
            for split in splits
            for _, lines in split
            for line in lines.view(pa.binary()).to_pylist()
        ] == expected


@pytest.mark.parametrize(
    "options",
    [SMALL_BLOCK_SETTINGS, HADOOP_READ_SETTINGS],
    ids=["ranges", "fetched_by_spark"],
)
def test_range_reader_matches_spark_reader_on_messy_files(
    spark, tmp_path, monkeypatch, options
):
    folder = write_files(tmp_path / "in [2008]", make_csv_files())
    readers = (read_flights, read_headers, read_lines)
    expected = [read(spark, folder).collect() for read in readers]
    monkeypatch.setattr("skylag.sources.lines.spark_can_open", lambda name: False)
    with session_settings(spark, options):
        for read, expected_rows in zip(readers, expected):
            assert_same_rows(read(spark, folder).collect(), expected_rows)


@pytest.mark.parametrize(
    ("options", "codecs_used", "extensions"),
    [
        ({}, COMPRESSORS, [".csv", ".gz", ".bz2", ".zst", ".lz4", ".deflate"]),
        (HADOOP_READ_SETTINGS, COMPRESSORS, ["", ".snappy"]),
        (SMALL_BLOCK_SETTINGS, ["plain", "gzip"], [".csv", ".gz", ".bz2"]),
    ],
    ids=["small", "fetched_by_spark", "large"],
)
def test_codec_is_detected_from_content_regardless_of_extension(
    spark, tmp_path, options, codecs_used, extensions
):
    years = [i * 7919 % 100_003 for i in range(2000)]
    text = "\n".join([HEADER, *map(str, years)]).encode()
    for codec in codecs_used:
        for extension in extensions:
            (tmp_path / f"{codec}{extension}").write_bytes(COMPRESSORS[codec](text))
    with session_settings(spark, options):
        totals_df = (
            read_typed_records(spark, str(tmp_path))
            .groupBy("file_path")
            .agg({"flight_year": "sum", "*": "count"})
        )
        actual = {
            row.file_path: (row["count(1)"], row["sum(flight_year)"])
            for row in totals_df.collect()
        }
    assert actual == {
        path.name: (len(years), sum(years)) for path in tmp_path.iterdir()
    }


def test_both_readers_support_block_formats_written_by_spark(spark, tmp_path):
    """The input spans many blocks, and one line is long enough to split its block into several chunks."""
    folder, years = tmp_path / "in", range(1, 3000)
    lines_df = spark.range(3000, numPartitions=1).selectExpr(
        "concat(id, ',', repeat('x', if(id = 9, 700000, 300)))"
    )
    for codec in ("snappy", "lz4"):
        lines_df.write.mode("append").text(str(folder), compression=codec)
    for path in list(folder.glob("part-*")):
        (folder / f"copy:{path.suffix}").write_bytes(path.read_bytes())
        with pytest.raises((EOFError, OSError)):
            open_decompressed(
                pa.BufferReader(path.read_bytes()[:-9]), BLOCK_FORMATS[path.suffix]
            ).read()
    assert Counter(
        row.flight_year for row in read_flights(spark, str(folder)).collect()
    ) == dict.fromkeys(years, 4)


@pytest.mark.parametrize(
    "options", [{}, HADOOP_READ_SETTINGS], ids=["ranges", "fetched_by_spark"]
)
def test_files_with_special_names_are_read_listed_and_ingested_in_place(
    spark, tmp_path, monkeypatch, options
):
    names = [
        "f-10:00.csv",
        "a._COPYING_",
        "b:c._COPYING_",
        "100% [x] {y}.csv",
        "plain.gz",
    ]
    files = {name: [HEADER, make_csv_line()] for name in [*names, ".c.crc"]}
    folder = write_files(tmp_path / "in", files)
    output = str(tmp_path / "watched")
    records_df = read_typed_records(spark, folder)
    assert sorted(row.file_path for row in records_df.collect()) == sorted(names)
    assert all("/in/" in path for path in records_df.inputFiles())
    assert read_flights(spark, f"{folder}/{names[0]}").count() == 1
    listing_df = list_files(spark, folder)
    assert {row.file_path for row in listing_df.collect()} == set(
        files
    ) and listing_df.rdd.getNumPartitions() > 1

    listed_paths = []
    original_list_files = FileSystem.files
    monkeypatch.setattr(
        FileSystem,
        "files",
        lambda fs, path: listed_paths.append(path) or original_list_files(fs, path),
    )
    with session_settings(
        spark, options | {"spark.sql.files.maxPartitionBytes": "100"}
    ):
        ingest_new_files(spark, folder, output, TriggerConfig(files_per_batch=2))
    assert sorted(
        row.file_path for row in read_ingested_flights(spark, output).collect()
    ) == sorted(names)
    assert listed_paths == [folder]


def test_remote_files_are_opened_directly_only_if_spark_cannot_read_them(
    spark, tmp_path
):
    write_files(
        tmp_path / "in",
        {
            "a._COPYING_": [HEADER, "2001"],
            "plain.gz": [HEADER, "2002"],
            "b": [HEADER, "2003"],
        },
    )
    with session_settings(
        spark,
        HADOOP_READ_SETTINGS
        | {"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()},
    ):
        flights = read_flights(spark, "viewfs://store/data/in").collect()
    assert sorted(row.flight_year for row in flights) == [2001, 2002, 2003]


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path):
    folder = write_files(
        tmp_path, {f"{i}.csv": ["", HEADER, str(i), HEADER] for i in range(5000)}
    )
    flights = (
        read_flights(spark, folder)
        .selectExpr("flight_year", "spark_partition_id() AS task")
        .toArrow()
    )
    assert Counter(flights["flight_year"].to_pylist()) == Counter(
        [*range(5000), *[None] * 5000]
    )
    assert 1 < len(flights["task"].unique()) <= 5000 / 25
