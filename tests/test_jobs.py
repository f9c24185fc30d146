"""End-to-end tests for the batch jobs."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skylag import settings
from skylag.cli import main
from skylag.jobs import arrival_delay, enriched, promotion, revisions, scoring
from skylag.models.recipe import RegressionModel, TrainingDataError
from skylag.models.selection import correlation_p_value
from skylag.operators.skew import HotGroups
from skylag.plans import regression, runs_sql
from skylag.schema import FLIGHT_COLUMNS, LEAKAGE_COLUMNS
from skylag.sources.partitions import UnpartitionedTable
from skylag.sources.tables import read_table, get_table_path
from skylag.streaming.file_ingest import ingest_new_files
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    fit_reference_model,
    make_csv_line,
    flight,
    get_physical_plan,
    records,
    rmse,
    session_settings,
    write_files,
    write_tables,
)


@pytest.fixture(params=["sample", "messy", "messy_as_if_large"])
def filled_dir(request):
    if request.param.endswith("_as_if_large"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param.removesuffix("_as_if_large") + "_dir")


def expected_report(pdf, is_test, features, label, selection_pdf):
    """Compute the expected job report from rows that are already numerically encoded."""
    correlations = (
        selection_pdf[features]
        .astype(float)
        .corrwith(selection_pdf[label].astype(float))
        .dropna()
    )
    selected = sorted(
        name
        for name, r in correlations.items()
        if correlation_p_value(r, len(selection_pdf) - 2) < 0.05
    )
    train, test = pdf[~is_test], pdf[is_test]
    test_rmse = rmse(fit_reference_model(train, selected, label)(test), test[label])
    return (
        ",".join(selected),
        len(pdf),
        len(train),
        len(test),
        test_rmse,
        float(1 - test_rmse**2 / test[label].var(ddof=0)),
    )


def frequency_index(values, train_values):
    ranking = sorted(
        train_values.value_counts().items(), key=lambda item: (-item[1], item[0])
    )
    return values.map(
        {value: index for index, (value, _) in enumerate(ranking)}
    ).fillna(len(ranking))


def make_varied_flights(n=200):
    rng = np.random.default_rng(2)
    delays = rng.integers(-5, 90, n).tolist()
    return [
        flight(i, dep_delay=delay, arr_delay=delay + i % 3)
        for i, delay in enumerate(delays, 1)
    ]


def test_recipe_fits_custom_table_with_missing_values(spark, tmp_path):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "key": np.arange(-300, 300),
            "size": rng.normal(size=600),
            "noise": rng.normal(size=600),
        }
    )
    pdf["kind"] = rng.choice(np.array(["a", "a", "A", "b", None], dtype=object), 600)
    pdf["price"] = 5 * pdf["size"] + 4 * (pdf.kind == "a") + rng.normal(size=600)
    pdf.loc[::11, "size"], pdf.loc[::13, "size"], pdf.loc[::17, "price"] = (
        math.nan,
        math.inf,
        -math.inf,
    )
    pq.write_table(
        pa.table({name: pdf[name].tolist() for name in pdf}), tmp_path / "sales.parquet"
    )
    report = regression.regression_on_other_table(
        spark, str(tmp_path), "sales", "price", ("size", "noise"), ("kind",), "key"
    )

    pdf = pdf.replace([math.inf, -math.inf], math.nan).dropna(subset="price")
    encoded_pdf = pdf.assign(
        size=pdf["size"].fillna(pdf["size"].mean()),
        kind=frequency_index(pdf.kind, pdf.kind),
    )
    pdf = encoded_pdf[pdf.kind.notna()]
    assert_same_rows(
        report.collect(),
        [
            expected_report(
                pdf, pdf.key % 5 == 0, ["size", "noise", "kind"], "price", pdf
            )
        ],
    )


def test_train_from_folder_ignores_leakage_columns_and_can_reject_invalid_times(
    spark, tmp_path
):
    rows = [
        {column: row[column] for column in FLIGHT_COLUMNS}
        for row in make_varied_flights()
    ]
    leaky_lines = [
        make_csv_line(**row | dict.fromkeys(LEAKAGE_COLUMNS, row["arr_delay"]))
        for row in rows
    ]
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": [
                HEADER,
                *leaky_lines,
                make_csv_line(dep_time="NA"),
                make_csv_line(dep_time="NA", cancelled=1),
            ]
        },
    )
    result = arrival_delay.train_from_folder(spark, "local", input_dir)
    assert result.selected == ["dep_delay"] and result.train.n + result.test.n == 201
    assert result.model.linear.r2(result.test) > 0.99
    with pytest.raises(TrainingDataError, match="'dep_time_timestamp': 1"):
        arrival_delay.require_valid_clocks(result)
    with pytest.raises(ValueError, match="Unknown source kind"):
        arrival_delay.train_from_folder(spark, "tape", input_dir)


def test_saved_model_handles_missing_values_and_unseen_categories(spark, tmp_path):
    history = make_varied_flights()
    model_dir = str(tmp_path / "model")
    data_dir = write_tables(tmp_path / "history", flights=history)
    scoring.save_file_model(read_table(spark, data_dir, "flights"), model_dir)
    lines = [
        make_csv_line(flight_num=1, dep_delay=30),
        make_csv_line(flight_num=2, dep_delay=None, origin="NEW", unique_carrier=""),
    ]
    input_dir = write_files(
        tmp_path / "new", {"a.csv": [HEADER, *lines, make_csv_line(cancelled=1)]}
    )
    predictions = dict(
        scoring.score_folder(spark, model_dir, input_dir, str(tmp_path / "out"))
        .select("flight_num", "prediction")
        .collect()
    )

    pdf = pd.DataFrame(history)
    expected = fit_reference_model(pdf, ["dep_delay"])(
        pd.DataFrame({"dep_delay": [30, pdf.dep_delay.mean()]})
    )
    assert predictions == pytest.approx(dict(zip((1, 2), expected)))


def test_merge_revisions_handles_duplicates_and_out_of_order_batches(
    spark, messy_dir, tmp_path
):
    revisions_df = read_table(spark, messy_dir, "flight_revisions")
    output_dir = str(tmp_path)
    revisions.merge_revisions(
        revisions_df.where("revision_id >= 150"),
        output_dir,
        read_table(spark, messy_dir, "flights"),
    )
    revisions.merge_revisions(revisions_df.where("revision_id < 200"), output_dir)
    assert_matches_sql(
        revisions.current_flights(spark, output_dir),
        messy_dir,
        runs_sql.MERGE_FLIGHT_REVISIONS,
    )
    is_valid = "flight_id IS NOT NULL AND filed_at IS NOT NULL AND change_type IN ('upsert', 'delete')"
    rejected_sql = f"SELECT DISTINCT revision_id FROM flight_revisions WHERE ({is_valid}) IS NOT true"
    assert_matches_sql(
        revisions.rejected_revisions(spark, output_dir).select("revision_id"),
        messy_dir,
        rejected_sql,
    )


def test_enriched_features_find_hot_keys_without_running_a_join(
    spark, sample_dir, monkeypatch
):
    flights = read_table(spark, sample_dir, "flights")
    sources = enriched.EnrichmentSources(
        *(
            read_table(spark, sample_dir, name)
            for name in enriched.EnrichmentSources._fields
        )
    )
    expected = enriched.build_feature_table(flights, sources, ["flight_id"]).collect()
    captured_plans, original_find = [], HotGroups.find
    monkeypatch.setattr(
        HotGroups,
        "find",
        lambda df, keys: captured_plans.append(get_physical_plan(df))
        or original_find(df, keys),
    )
    # Only the lookup tables fit under the broadcast threshold, as on a cluster.
    with session_settings(
        spark, {settings.BROADCAST_BYTES_KEY: "100000", settings.ROWS_PER_TASK_KEY: "5"}
    ):
        assert_same_rows(
            enriched.build_feature_table(flights, sources, ["flight_id"]).collect(),
            expected,
        )
    assert len(captured_plans) == 3 and not any(
        "Exchange" in plan for plan in captured_plans
    )


def test_holdout_labels_do_not_leak_into_enriched_model(spark, messy_dir, tmp_path):
    flights = read_table(spark, messy_dir, "flights")
    sources = enriched.EnrichmentSources(
        *(
            read_table(spark, messy_dir, name)
            for name in enriched.EnrichmentSources._fields
        )
    )
    shifted_df = flights.selectExpr(
        "* EXCEPT (arr_delay)", "arr_delay + if(flight_id % 5 = 0, 500, 0) AS arr_delay"
    )
    weights = []
    for name, df in (("plain", flights), ("shifted", shifted_df)):
        enriched.train_enriched(df, sources, str(tmp_path / name))
        weights.append(
            enriched.EnrichedModel.load(spark, str(tmp_path / name)).linear.weights
        )
    assert weights[0] == pytest.approx(weights[1], abs=1e-7)


def test_command_line(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("skylag.cli.build_session", lambda: spark)
    data_dir = write_tables(tmp_path / "tables", flights=make_varied_flights())
    main(["train", "--table", get_table_path(data_dir, "flights"), "--leak-free"])
    assert "|dep_delay|200" in capsys.readouterr().out
    main(
        [
            "query",
            "arrival_delay_histogram",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "bins"),
        ]
    )
    assert (
        sum(
            row["n_flights"]
            for row in records(UnpartitionedTable(spark, str(tmp_path / "bins")).read())
        )
        == 200
    )
    with pytest.raises(SystemExit, match="1"):
        main(["train", "--folder", write_files(tmp_path / "nothing", {})])
    assert "no rows to train on" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "fit",
                "--folder",
                str(tmp_path / "absent"),
                "--model",
                str(tmp_path / "model"),
            ]
        )
    assert "no folder or file" in capsys.readouterr().err


def test_revision_batch_rewrites_only_affected_id_ranges(spark, tmp_path):
    delete_revision = {
        "revision_id": 1,
        "flight_id": 7,
        "filed_at": datetime(2009, 1, 1),
        "change_type": "delete",
    }
    data_dir = write_tables(
        tmp_path / "tables",
        flights=make_varied_flights(),
        flight_revisions=[delete_revision],
    )
    revisions_df = read_table(spark, data_dir, "flight_revisions")
    output_dir = str(tmp_path / "merged")
    with session_settings(spark, {settings.ROWS_PER_TASK_KEY: "1"}):
        revisions.merge_revisions(
            revisions_df.limit(0), output_dir, read_table(spark, data_dir, "flights")
        )
    files_before = set(revisions.current_flights(spark, output_dir).inputFiles())
    revisions.merge_revisions(revisions_df, output_dir)
    merged_df = revisions.current_flights(spark, output_dir)
    assert (
        merged_df.count() == 199
        and len(files_before) == 4
        and len(files_before & set(merged_df.inputFiles())) == 3
    )


def test_validation_fold_labels_do_not_leak_into_training(spark, tmp_path):
    """Flights with the same flight number share a random label and a fold, so only leakage could predict the label."""
    noise = np.random.default_rng(3).normal(0, 30, 100)
    flights = [
        flight(i, flight_num=i % 100, arr_delay=int(noise[i % 100]))
        for i in range(2000)
    ]
    data_dir = write_tables(tmp_path, flights=flights)
    sources = enriched.EnrichmentSources(
        *(
            read_table(spark, data_dir, name)
            for name in enriched.EnrichmentSources._fields
        )
    )
    result = enriched.tune_enriched(
        read_table(spark, data_dir, "flights"), sources, F.col("flight_id") % 5
    )
    assert result.cv_rmse > 0.9 * noise.std()


@pytest.mark.parametrize(
    ("filed_shift", "tested_shift", "winner"),
    [(20, 20, "candidate"), (20, 0, "current")],
)
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, filed_shift, tested_shift, winner
):
    data_dir = write_tables(
        tmp_path / "tables",
        flights=[flight(n, dep_delay=n, arr_delay=n) for n in range(50)],
    )
    history = read_table(spark, data_dir, "flights")
    model_dir = str(tmp_path / "model")
    scoring.save_live_model(history, model_dir)
    lines = [
        make_csv_line(flight_year=None, dep_delay=n, arr_delay=n + filed_shift)
        for n in range(50)
    ]
    lines += [
        make_csv_line(flight_year=2009, dep_delay=n, arr_delay=n + tested_shift)
        for n in range(10)
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": [HEADER, *lines]})
    report = promotion.retrain_and_promote(
        history, input_dir, promotion.is_in_period((2009, 1), (2009, 3)), model_dir
    )
    expected = [("current", 50, 10, float(tested_shift)), ("candidate", 100, 10, 10.0)]
    assert_same_rows(
        report.collect(),
        [(*row, row[-1], row[0] == winner) for row in expected],
        tolerance=1e-6,
    )
    assert RegressionModel.load(spark, model_dir).linear.intercept == pytest.approx(
        10 * (winner == "candidate"), abs=1e-6
    )
