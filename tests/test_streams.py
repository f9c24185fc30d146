"""Test that streaming jobs match the batch results regardless of arrival order and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skylag.jobs.scoring import save_file_model, save_live_model
from skylag.plans import runs_sql
from skylag.sources.csv_folder import read_flights
from skylag.sources.tables import read_table
from skylag.streaming import (
    file_ingest,
    origin_windows,
    prediction_error,
    recent_scoring,
    refit,
    scoring,
)
from skylag.streaming.runner import TriggerConfig
from tests.messy_data import make_csv_files
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_files,
)

N_BATCHES = 2


@pytest.fixture(scope="module")
def model(spark, messy_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    save_live_model(read_table(spark, messy_dir, "flights"), model_dir)
    return model_dir


@pytest.fixture
def in_lots(messy_dir, tmp_path):
    """Run a job after each batch of shuffled messages, replaying the first batch to simulate crash recovery."""

    def run(job):
        takeoffs_dir, landings_dir, output_dir = (
            tmp_path / name for name in ("takeoffs", "landings", "output")
        )
        for batch_idx in range(N_BATCHES):
            for input_dir in (takeoffs_dir, landings_dir):
                messages = pq.read_table(
                    os.path.join(messy_dir, f"{input_dir.name}.parquet")
                )
                shuffled_indices = random.Random(input_dir.name).sample(
                    range(len(messages)), len(messages)
                )
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    messages.take(shuffled_indices[batch_idx::N_BATCHES]),
                    input_dir / f"{batch_idx}.parquet",
                )
            job(str(takeoffs_dir), str(landings_dir), str(output_dir))
            if batch_idx == 0:
                delete_first_commit(output_dir)
        return str(output_dir)

    return run


def delete_first_commit(output_dir):
    """Clear the checkpoint commit log to simulate a crash after the first batch is written but before it commits."""
    for path in (output_dir / "checkpoint" / "commits").iterdir():
        path.unlink()


def test_scoring(spark, messy_dir, model, in_lots):
    output_dir = in_lots(
        lambda takeoffs_dir, _, output_dir: scoring.score_takeoffs(
            spark, takeoffs_dir, model, output_dir
        )
    )
    assert_matches_sql(
        scoring.read_takeoff_predictions(spark, output_dir),
        messy_dir,
        runs_sql.STREAM_SCORE_TAKEOFFS,
    )
    assert any(
        Path(output_dir).rglob("*.changelog")
    ), "the seen ids should be kept in RocksDB"


def test_origin_windows(spark, messy_dir, in_lots):
    output_dir = in_lots(
        lambda takeoffs_dir, _, output_dir: origin_windows.track_origin_windows(
            spark, takeoffs_dir, output_dir
        )
    )
    assert_matches_sql(
        origin_windows.read_origin_windows(spark, output_dir),
        messy_dir,
        runs_sql.STREAM_ORIGIN_DELAY_WINDOWS,
    )


def test_prediction_error(spark, messy_dir, model, in_lots):
    output_dir = in_lots(
        lambda takeoffs_dir, landings_dir, output_dir: prediction_error.track_prediction_error(
            spark, takeoffs_dir, landings_dir, model, output_dir
        )
    )
    assert_matches_sql(
        prediction_error.read_prediction_errors(spark, output_dir),
        messy_dir,
        runs_sql.STREAM_PREDICTION_ERROR,
    )


def test_refit(spark, messy_dir, in_lots):
    output_dir = in_lots(
        lambda takeoffs_dir, landings_dir, output_dir: refit.refit_continuously(
            spark, takeoffs_dir, landings_dir, output_dir
        )
    )
    assert_matches_sql(
        refit.read_latest_coefficients(spark, output_dir),
        messy_dir,
        runs_sql.STREAM_REFIT_MODEL,
    )
    assert [
        path.name
        for path in Path(output_dir, "checkpoint", "state").iterdir()
        if path.name.isdigit()
    ] == ["0"]


def test_ingests_each_file_exactly_once_regardless_of_mtime(spark, tmp_path):
    files = list(make_csv_files().items())
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "output"
    file_ingest.ingest_new_files(
        spark, write_files(input_dir, dict(files[::2])), str(output_dir)
    )
    delete_first_commit(output_dir)
    file_ingest.ingest_new_files(spark, str(input_dir), str(output_dir))
    write_files(input_dir, dict(files[1::2]))
    for path, _ in files[1::2]:
        os.utime(input_dir / path, (10**9, 10**9))
    for _ in range(2):
        file_ingest.ingest_new_files(spark, str(input_dir), str(output_dir))

    ingested_df = file_ingest.read_ingested_flights(spark, str(output_dir))
    assert_same_rows(
        ingested_df.drop("file_path").collect(),
        read_flights(spark, str(input_dir)).collect(),
    )
    row_counts = {
        row.file_path: row.n_rows
        for row in file_ingest.compute_file_totals(ingested_df).collect()
    }
    assert row_counts["late start + 100%.txt"] == 3 and row_counts["plain.csv"] == 90


def test_load_streaming_model_rejects_categorical_features(spark, messy_dir, tmp_path):
    save_file_model(read_table(spark, messy_dir, "flights"), str(tmp_path))
    with pytest.raises(ValueError, match="categorical"):
        scoring.load_streaming_model(spark, str(tmp_path))


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def takeoff(number, day, **overrides):
    event_time = datetime(2010, 1, day, 12)
    defaults = {
        "origin": "AAA",
        "dep_delay": 5,
        "taxi_out": 9,
        "distance": 700,
        "crs_elapsed_time": 100,
    }
    return {
        "takeoff_id": number,
        "off_at": event_time,
        "sent_at": event_time,
        **defaults,
        **overrides,
    }


def test_batch_rewrites_only_affected_day_partitions_after_restart(
    spark, model, tmp_path
):
    takeoffs_dir, landings_dir, windows_dir, errors_dir = (
        tmp_path / name for name in ("takeoffs", "landings", "windows", "errors")
    )
    takeoffs_dir.mkdir()
    landings_dir.mkdir()
    mtimes = {}
    for batch_idx, days in enumerate([(1, 5, 9), (5,)]):
        pq.write_table(
            make_arrow_table(
                "takeoffs", [takeoff(10 * batch_idx + day, day) for day in days]
            ),
            takeoffs_dir / f"{batch_idx}.parquet",
        )
        origin_windows.track_origin_windows(spark, str(takeoffs_dir), str(windows_dir))
        prediction_error.track_prediction_error(
            spark, str(takeoffs_dir), str(landings_dir), model, str(errors_dir)
        )
        mtimes[batch_idx] = get_parquet_mtimes(windows_dir) | get_parquet_mtimes(
            errors_dir
        )
    assert {path.parent.name for path, _ in mtimes[0].items() - mtimes[1].items()} == {
        "part=14614"
    }
    assert {path.name for path in mtimes[0]} <= {path.name for path in mtimes[1]}
    assert [
        spark.read.parquet(str(output_dir / "table")).count()
        for output_dir in (windows_dir, errors_dir)
    ] == [6, 3]
    assert {path.parent.name for path in mtimes[1].keys() - mtimes[0].keys()} == {
        "part=14614"
    }
    assert (
        sorted(
            row.n_takeoffs
            for row in origin_windows.read_origin_windows(
                spark, str(windows_dir)
            ).collect()
        )
        == [1] * 4 + [2] * 2
    )
    assert sorted(
        row.n_scored
        for row in prediction_error.read_prediction_errors(
            spark, str(errors_dir)
        ).collect()
    ) == [1, 1, 2]


def test_deduplicates_within_delay_limit_and_evicts_expired_state(
    spark, model, tmp_path
):
    def make_delivery(number, takeoff_id, day, delay_hours, **overrides):
        message = takeoff(takeoff_id, day, **overrides)
        return {
            "delivery_id": number,
            "received_at": message["sent_at"] + timedelta(hours=delay_hours),
            **message,
        }

    batches = [
        [
            make_delivery(2, 1, 1, 0),
            make_delivery(1, 1, 1, 0, taxi_out=None),
            make_delivery(3, 2, 1, -1),
            make_delivery(4, 3, 3, 0),
        ],
        [
            make_delivery(5, 1, 1, 48),
            make_delivery(6, 2, 1, 48),
            make_delivery(7, 1, 1, 49),
            make_delivery(8, 1, 1, 49),
        ],
        [make_delivery(9, 3, 3, 48), make_delivery(10, 3, 9, 0)],
    ]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for batch_idx, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("takeoff_deliveries", batch),
            input_dir / f"{batch_idx}.parquet",
        )
        recent_scoring.score_deliveries(spark, str(input_dir), model, str(output_dir))
        if batch_idx == 0:
            delete_first_commit(output_dir)
    predictions = recent_scoring.read_delivery_predictions(
        spark, str(output_dir)
    ).collect()
    assert sorted(row.delivery_id for row in predictions if row.in_limit) == [
        1,
        4,
        6,
        10,
    ]
    assert sorted(row.delivery_id for row in predictions if not row.in_limit) == [
        3,
        7,
        8,
    ]
    assert all(row.prediction is not None for row in predictions)
    assert recent_scoring.read_dedup_state(spark, str(output_dir)).collect() == [
        (3, datetime(2010, 1, 9, 12))
    ]


def test_takeoff_is_not_rescored_after_model_update(spark, messy_dir, tmp_path):
    input_dir = tmp_path / "in"
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for batch_idx in (1, 2):
        flights_df = read_table(spark, messy_dir, "flights")
        save_live_model(
            flights_df.withColumn("arr_delay", flights_df.arr_delay + 100 * batch_idx),
            model_dir,
        )
        pq.write_table(
            make_arrow_table(
                "takeoffs", [takeoff(n, 1) for n in range(3 * batch_idx)] * 2
            ),
            input_dir / f"{batch_idx}.parquet",
        )
        scoring.score_takeoffs(spark, str(input_dir), model_dir, output_dir)
    predictions = sorted(scoring.read_takeoff_predictions(spark, output_dir).collect())
    assert [row.takeoff_id for row in predictions] == list(range(6))
    assert predictions[3].prediction == pytest.approx(predictions[0].prediction + 100)


def test_recent_scoring_is_independent_of_batch_size_and_rejects_out_of_order_deliveries(
    spark, model, tmp_path
):
    rng, deliveries = random.Random(5), []
    for i in range(600):
        message = takeoff(
            rng.randrange(40), rng.randint(1, 9), taxi_out=rng.choice([None, 9, 20])
        )
        message["sent_at"] = message["sent_at"].replace(
            year=rng.choice([2010] * 9 + [2, 1969, 9999])
        )
        delay = timedelta(hours=rng.choice([-1, 0, 0, 24, 47, 48, 48, 49]))
        deliveries.append(
            {"delivery_id": i, "received_at": message["sent_at"] + delay, **message}
        )
    deliveries.sort(key=lambda row: (row["received_at"], row["delivery_id"]))
    first_id_by_key, input_dir = {}, tmp_path / "in"
    for row in deliveries:
        in_limit = (
            timedelta(0) <= row["received_at"] - row["sent_at"] <= timedelta(hours=48)
        )
        first_id_by_key.setdefault(
            (row["takeoff_id"], row["sent_at"]) if in_limit else row["delivery_id"],
            row["delivery_id"],
        )
    input_dir.mkdir()
    for i in range(4):
        pq.write_table(
            make_arrow_table("takeoff_deliveries", deliveries[150 * i :][:150]),
            input_dir / f"{i}.parquet",
        )
        os.utime(input_dir / f"{i}.parquet", (10**9 + i,) * 2)

    results = []
    for name, trigger_config in (
        ("whole", TriggerConfig()),
        ("by_file", TriggerConfig(bytes_per_batch=1)),
    ):
        output_dir = str(tmp_path / name)
        recent_scoring.score_deliveries(
            spark, str(input_dir), model, output_dir, pace=trigger_config
        )
        results.append(
            recent_scoring.read_delivery_predictions(spark, output_dir).collect()
        )
    assert_same_rows(*results)
    assert sorted(row.delivery_id for row in results[0]) == sorted(
        first_id_by_key.values()
    )

    pq.write_table(
        make_arrow_table(
            "takeoff_deliveries", [{**deliveries[100], "delivery_id": 999}]
        ),
        input_dir / "late.parquet",
    )
    with pytest.raises(Exception, match="Delivery 999 was received before"):
        recent_scoring.score_deliveries(spark, str(input_dir), model, output_dir)


def test_small_batch_of_sparse_ids_does_not_rewrite_refit_history(spark, tmp_path):
    takeoffs_dir, landings_dir, output_dir = (
        tmp_path / name for name in ("takeoffs", "landings", "output")
    )
    batches = [(range(300), [299, 400]), ([400], [0, 150, 299])]
    mtimes = []
    for batch_idx, (departed, landed) in enumerate(batches):
        landing_rows = [
            {
                "landing_id": 1000 * batch_idx + n,
                "takeoff_id": n << 40,
                "arr_delay": 2.0 * n,
            }
            for n in landed
        ]
        for input_dir, rows in (
            (takeoffs_dir, [takeoff(n << 40, 1, dep_delay=n) for n in departed]),
            (landings_dir, landing_rows),
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(input_dir.name, rows),
                input_dir / f"{batch_idx}.parquet",
            )
        refit.refit_continuously(
            spark, str(takeoffs_dir), str(landings_dir), str(output_dir)
        )
        mtimes.append(get_parquet_mtimes(output_dir / "messages"))
    assert mtimes[0].items() <= mtimes[1].items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes[1].keys() - mtimes[0].keys()
        )
        == 4
    )
    coefficient_rows = (
        spark.read.parquet(str(output_dir / "table"))
        .where("term = 'dep_delay'")
        .collect()
    )
    assert [(row.coefficient, row.n_examples) for row in coefficient_rows] == [
        (pytest.approx(2), 5)
    ]
