"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skylag.flights import point_in_time
from skylag.flights.files import build_header_report, count_malformed_lines
from skylag.flights.pipeline import build_delay_pipeline
from skylag.jobs import (
    arrival_delay,
    ingest,
    promotion,
    publication,
    recipe_search,
    revisions,
    scoring,
)
from skylag.jobs.history import read_history
from skylag.plans.catalog import named_queries
from skylag.session import build_session
from skylag.sources.csv_folder import list_files, read_flights, read_lines
from skylag.sources.filesystem import join_path
from skylag.sources.location import HDFS, LOCAL, build_folder_uri
from skylag.sources.partitions import UnpartitionedTable, overwrite_table
from skylag.sources.tables import load_table
from skylag.sources.versions import VersionedFolder
from skylag.streaming import (
    file_ingest,
    origin_windows,
    prediction_error,
    recent_scoring,
    refit,
)
from skylag.streaming import scoring as live_scoring
from skylag.streaming.runner import TriggerConfig

Arguments = argparse.Namespace

_PATH_ARG_HELP = {
    "folder": "folder of flight CSV files",
    "table": "flight table: a catalog name, a Parquet path, or the output of ingest, merge, publish or watch",
    "revisions": "table of filings: a Parquet path or a catalog name",
    "takeoffs": "folder of take-off messages",
    "deliveries": "folder of logged deliveries of take-off messages",
    "landings": "folder of landing messages",
    "model": "folder of the saved model",
    "output": "folder for the job's results",
    "data": "folder of Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        result = args.run(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"skylag: {error}\n")
    if result is not None:
        result.show(args.rows, truncate=False)


def _train(spark: SparkSession, given: Arguments) -> DataFrame:
    """Select features, fit the linear model and report its test RMSE and R-squared."""
    if given.table:
        training = arrival_delay.train_from_table(spark, given.table, given.leak_free)
    else:
        training = arrival_delay.train_from_folder(
            spark, given.source, given.folder, given.server, given.leak_free
        )
    if given.strict_clocks:
        arrival_delay.require_valid_clocks(training)
    return (
        arrival_delay.write_report(spark, training, given.output)
        if given.output
        else training.report(spark)
    )


def _tune(spark: SparkSession, given: Arguments) -> DataFrame:
    """Cross-validate the recipe over feature selection thresholds and save the best model as an MLlib pipeline."""
    preprocessor, regression = build_delay_pipeline(given.leak_free).getStages()
    prepared = preprocessor.transform(read_history(spark, given.table))
    model, report = recipe_search.tune_threshold(
        regression, prepared, given.split_key, given.thresholds
    )
    if given.model:
        VersionedFolder(spark, given.model).publish(
            {}, PipelineModel([preprocessor, model]).save
        )
    return report


def _fit(spark: SparkSession, given: Arguments) -> None:
    """Fit a model on the whole history and save it."""
    save_model = scoring.save_live_model if given.live else scoring.save_file_model
    save_model(
        (
            read_history(spark, given.table)
            if given.table
            else read_flights(spark, _folder(given))
        ),
        given.model,
    )


def _score(spark: SparkSession, given: Arguments) -> DataFrame:
    """Score the flights in a folder with a saved model."""
    return scoring.score_folder(spark, given.model, _folder(given), given.output)


def _promote(spark: SparkSession, given: Arguments) -> DataFrame:
    """Retrain with a folder's records and promote the new model if it beats the live model on the test months."""
    is_test = promotion.is_in_period(given.test_from, given.test_to)
    return promotion.retrain_and_promote(
        read_history(spark, given.table), _folder(given), is_test, given.model
    )


def _list(spark: SparkSession, given: Arguments) -> DataFrame:
    """List the files of a folder with their sizes."""
    return list_files(spark, _folder(given)).orderBy("file_path")


def _audit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Check the header and count the malformed lines of every file in a folder."""
    lines = read_lines(spark, _folder(given))
    return (
        build_header_report(lines)
        .drop("n_records")
        .join(count_malformed_lines(lines), "file_path")
        .orderBy("file_path")
    )


def _ingest(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load a folder's valid records into a partitioned table and quarantine the rest."""
    ingest.ingest_folder(spark, _folder(given), given.output)
    return ingest.compute_monthly_totals(
        ingest.read_loaded_flights(spark, given.output)
    ).orderBy("flight_year", "flight_month")


def _merge(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge revisions into the flight table."""
    initial = read_history(spark, given.table) if given.table else None
    revisions.merge_revisions(load_table(spark, given.revisions), given.output, initial)
    return revisions.rejected_revisions(spark, given.output).groupBy("reason").count()


def _publish(spark: SparkSession, given: Arguments) -> DataFrame:
    """Consolidate the history, revisions and CSV files into a plain table with one record per flight."""
    history = read_history(spark, given.table) if given.table else None
    revisions_df = load_table(spark, given.revisions) if given.revisions else None
    publication.publish_flights(
        spark,
        given.output,
        given.name,
        history,
        revisions_df,
        given.folder and _folder(given),
    )
    return (
        spark.table(given.name)
        .groupBy("flight_year", "flight_month")
        .count()
        .orderBy("flight_year", "flight_month")
    )


def _examples(spark: SparkSession, given: Arguments) -> DataFrame:
    """Build a labelled training table from live messages, with point-in-time features as of each take-off."""
    messages = load_table(spark, given.takeoffs), load_table(spark, given.landings)
    examples = point_in_time.build_training_table(
        *messages, timedelta(minutes=given.look_back_minutes)
    )
    overwrite_table(examples, given.output, "examples")
    return load_table(spark, join_path(given.output, "examples"))


def _watch(spark: SparkSession, given: Arguments) -> DataFrame:
    """Append each newly arriving file of a folder to a table, exactly once."""
    file_ingest.ingest_new_files(
        spark, _folder(given), given.output, TriggerConfig(given.every)
    )
    return file_ingest.compute_file_totals(
        file_ingest.read_ingested_flights(spark, given.output)
    ).orderBy("file_path")


def _live_score(spark: SparkSession, given: Arguments) -> DataFrame:
    """Score every live take-off."""
    live_scoring.score_takeoffs(
        spark, given.takeoffs, given.model, given.output, TriggerConfig(given.every)
    )
    return live_scoring.read_takeoff_predictions(spark, given.output)


def _live_score_recent(spark: SparkSession, given: Arguments) -> DataFrame:
    """Score every delivered take-off, dropping only the duplicates that arrive within a time limit."""
    dedup_window = timedelta(hours=given.limit_hours)
    trigger = TriggerConfig(given.every)
    recent_scoring.score_deliveries(
        spark, given.deliveries, given.model, given.output, dedup_window, trigger
    )
    return recent_scoring.read_delivery_predictions(spark, given.output)


def _live_windows(spark: SparkSession, given: Arguments) -> DataFrame:
    """Track delay and taxi metrics per airport over sliding windows."""
    origin_windows.track_origin_windows(
        spark, given.takeoffs, given.output, TriggerConfig(given.every)
    )
    return origin_windows.read_origin_windows(spark, given.output)


def _live_errors(spark: SparkSession, given: Arguments) -> DataFrame:
    """Track the live model's daily error per carrier."""
    trigger = TriggerConfig(given.every)
    prediction_error.track_prediction_error(
        spark, given.takeoffs, given.landings, given.model, given.output, trigger
    )
    return prediction_error.read_prediction_errors(spark, given.output)


def _live_refit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Keep the linear model up to date as landings come in."""
    refit.refit_continuously(
        spark, given.takeoffs, given.landings, given.output, TriggerConfig(given.every)
    )
    return refit.read_latest_coefficients(spark, given.output)


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a named query on a folder of tables."""
    result = named_queries()[given.name](spark, given.data)
    if not given.output:
        return result
    table = UnpartitionedTable(spark, given.output)
    table.replace(result)
    return table.read()


def _folder(given: Arguments) -> str:
    return build_folder_uri(given.source, given.folder, given.server)


def _parse_year_month(text: str) -> tuple[int, int]:
    year, month = map(int, text.split("-"))
    return year, month


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skylag", description="Predict the arrival delay of flights."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *paths: str,
        optional: Sequence[str] = (),
        is_stream: bool = False,
    ):
        """Add a subcommand. The ``history`` path expands to mutually exclusive ``--folder`` and ``--table`` options."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in (*paths, *optional):
            if path == "history":
                input_group = subparser.add_mutually_exclusive_group(required=True)
                input_group.add_argument("--folder", help=_PATH_ARG_HELP["folder"])
                input_group.add_argument("--table", help=_PATH_ARG_HELP["table"])
            else:
                subparser.add_argument(
                    f"--{path}", required=path in paths, help=_PATH_ARG_HELP[path]
                )
        if {"folder", "history"} & {*paths, *optional}:
            subparser.add_argument(
                "--source",
                type=str.lower,
                choices=(LOCAL, HDFS),
                default=LOCAL,
                help="kind of folder",
            )
            subparser.add_argument("--server", help="host:port of the HDFS server")
        if is_stream:
            subparser.add_argument(
                "--every", help="keep running, at an interval such as '1 minute'"
            )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows of the result to print"
        )
        return subparser

    train = add_command("train", _train, "history", optional=["output"])
    train.add_argument(
        "--leak-free",
        action="store_true",
        help="fill no label and learn from the training side only",
    )
    train.add_argument(
        "--strict-clocks",
        action="store_true",
        help="fail on unreadable dates and clocks",
    )
    tune = add_command("tune", _tune, "table", optional=["model"])
    tune.add_argument(
        "--thresholds",
        type=float,
        nargs="+",
        default=recipe_search.DEFAULT_THRESHOLDS,
        help="p-values to try",
    )
    tune.add_argument(
        "--split-key",
        default="flight_id",
        help="integer column whose remainders by 5 are the folds",
    )
    tune.add_argument(
        "--leak-free", action="store_true", help="tune the leak-free recipe"
    )
    add_command("fit", _fit, "history", "model").add_argument(
        "--live", action="store_true", help="fit for live messages"
    )
    add_command("score", _score, "model", "folder", "output")
    promote = add_command("promote", _promote, "table", "folder", "model")
    for bound in ("from", "to"):
        promote.add_argument(
            f"--test-{bound}",
            type=_parse_year_month,
            required=True,
            help="a month such as 2009-10",
        )
    add_command("list", _list, "folder")
    add_command("audit", _audit, "folder")
    add_command("ingest", _ingest, "folder", "output")
    add_command("merge", _merge, "revisions", "output", optional=["table"])
    publish = add_command(
        "publish", _publish, "output", optional=["table", "revisions", "folder"]
    )
    publish.add_argument(
        "--name", default="current_flights", help="name of the table in the catalog"
    )
    examples = add_command("examples", _examples, "takeoffs", "landings", "output")
    examples.add_argument(
        "--look-back-minutes", type=float, default=180, help="how long a landing counts"
    )
    add_command("watch", _watch, "folder", "output", is_stream=True)
    add_command(
        "live-score", _live_score, "takeoffs", "model", "output", is_stream=True
    )
    score_recent = add_command(
        "live-score-recent",
        _live_score_recent,
        "deliveries",
        "model",
        "output",
        is_stream=True,
    )
    score_recent.add_argument(
        "--limit-hours",
        type=float,
        default=48,
        help="how long after sending a copy is suppressed",
    )
    add_command("live-windows", _live_windows, "takeoffs", "output", is_stream=True)
    add_command(
        "live-errors",
        _live_errors,
        "takeoffs",
        "landings",
        "model",
        "output",
        is_stream=True,
    )
    add_command(
        "live-refit", _live_refit, "takeoffs", "landings", "output", is_stream=True
    )
    add_command("query", _query, "data", optional=["output"]).add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser
