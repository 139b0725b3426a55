"""Run the library's jobs from the command line: `python -m skytab <job> ...`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import CLASSES, KEY, TARGET
from skytab.jobs.classify import ClassificationSettings, classify_exports
from skytab.jobs.dashboard import build_dashboard
from skytab.jobs.ingest import ingest
from skytab.jobs.prepare import PreparationSettings
from skytab.jobs.report import evaluate_and_report
from skytab.jobs.scoring import COMBINATIONS, TrainedJob
from skytab.jobs.training import GRIDS
from skytab.learning.learners import LEARNERS
from skytab.learning.network_training import Schedule
from skytab.learning.networks import ARCHITECTURES
from skytab.learning.store import ModelStore
from skytab.learning.validation import SCORINGS
from skytab.plans import all_queries
from skytab.session import build_session
from skytab.sources import files
from skytab.sources.exports import Layout, read_lines, write_exports
from skytab.sources.results import publish
from skytab.sources.synthetic import generate_synthetic_catalog
from skytab.streaming.arrivals import Arrivals
from skytab.streaming.jobs import (
    ClassificationStream,
    FeatureStream,
    MetricsStream,
    QualityStream,
)

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame]

_STREAMS = {
    "features": FeatureStream,
    "quality": QualityStream,
    "metrics": MetricsStream,
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "Input table")
    return spark.read.parquet(path)


def _build_layout(options: argparse.Namespace) -> Layout:
    """The usual catalog's columns, unless a schema is named: then nothing is assumed but what the options say."""
    if options.schema is None:
        return Layout(
            ids=options.ids or Layout.ids,
            key=options.key or Layout.key,
            target=options.target,
        )
    return Layout(
        None if options.schema == "infer" else options.schema,
        options.ids,
        options.key,
        options.target,
    )


def _sample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write an invented catalog as CSV, to try the other jobs on."""
    catalog = generate_synthetic_catalog(spark, options.rows)
    write_exports(catalog, options.output)
    return catalog


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn CSV exports into a typed table, setting unreadable lines aside."""
    lines = read_lines(spark, options.input)
    with publish(spark, options.output) as run:
        return ingest(lines, run, _build_layout(options))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the table behind each dashboard view of CSV exports."""
    lines = read_lines(spark, options.input)
    with publish(spark, options.output) as run:
        return build_dashboard(lines, run, _build_layout(options))


def _classify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, save and rank classifiers on CSV exports."""
    settings = ClassificationSettings(
        preparation=PreparationSettings(
            scaling=options.scaling,
            selection=options.selection,
            feature_count=options.features,
            test_share=options.test_share,
            fit_on_train=options.fit_on_train,
            layout=_build_layout(options),
            classes=options.classes,
        ),
        models=options.models,
        folds=options.folds,
        grid=options.grid,
        scoring=options.scoring,
        knn_points=options.knn_points or None,
        networks=options.networks,
        schedule=Schedule(
            options.epochs,
            dropout=options.dropout,
            batch_rows=options.batch_rows,
            replica_rows=options.replica_rows,
        ),
    )
    return classify_exports(spark, options.input, options.output, settings).orderBy(
        "position"
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Classify a Parquet table with the models that `classify` saved."""
    rows = _read_parquet(spark, options.input)
    trained = TrainedJob.open(spark, options.trained)
    with publish(spark, options.output) as run:
        return trained.classify(
            rows, options.keep, run, options.models, options.combine
        )


def _score_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Classify CSV exports with the models that `classify` saved."""
    trained = TrainedJob.open(spark, options.trained)
    return trained.classify_lines(
        read_lines(spark, options.input),
        options.output,
        options.models,
        options.combine,
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank models by a Parquet table of their predictions and write the report."""
    predictions = _read_parquet(spark, options.input)
    with publish(spark, options.output) as run:
        return evaluate_and_report(predictions, run).orderBy("position")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a data folder and write its result."""
    files.require_path(spark, options.input, "Data folder")
    with publish(spark, options.output) as run:
        return run.write_table(
            options.name, all_queries()[options.name](spark, options.input)
        )


def _build_stream_source(spark: SparkSession, options: argparse.Namespace) -> Arrivals:
    return Arrivals(spark, options.input, options.bytes_per_batch, options.interval)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table of features, daily quality or model metrics current as Parquet files arrive."""
    return _STREAMS[options.table](
        _build_stream_source(spark, options), options.output
    ).run()


def _stream_classes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep each object's latest class current as detections arrive."""
    store = ModelStore(spark, options.store)
    return ClassificationStream(
        _build_stream_source(spark, options), options.output, store, options.model
    ).run()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytab", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(command: CommandHandler, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = jobs.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        return options

    job(_sample, "output").add_argument("--rows", type=int, default=1000)
    job(_evaluate, "input", "output")
    classify = job(_classify, "input", "output")
    for options in (
        job(_ingest, "input", "output"),
        job(_dashboard, "input", "output"),
        classify,
    ):
        options.add_argument(
            "--schema",
            help='such as "id bigint, g double", or "infer"; default: the usual catalog',
        )
        options.add_argument(
            "--ids",
            nargs="+",
            default=(),
            help="columns that are never filled, trimmed or features",
        )
        options.add_argument("--key", help="reject the lines that lack this column")
        options.add_argument("--target", default=TARGET)

    queries = all_queries()
    query = job(_query, "input", "output")
    query.add_argument("--name", required=True, choices=queries, metavar="QUERY")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )

    usual = ClassificationSettings()
    classify.add_argument("--classes", nargs="+", default=CLASSES)
    classify.add_argument("--models", nargs="*", choices=LEARNERS, default=usual.models)
    classify.add_argument(
        "--networks", nargs="*", choices=ARCHITECTURES, default=usual.networks
    )
    classify.add_argument(
        "--grid", choices=GRIDS, default=usual.grid, help="how many settings to search"
    )
    classify.add_argument(
        "--scoring",
        choices=SCORINGS,
        default=usual.scoring,
        help="what tuning maximises",
    )
    classify.add_argument(
        "--knn-points",
        type=int,
        default=usual.knn_points,
        help="rows that knn keeps; 0 for all",
    )
    classify.add_argument("--batch-rows", type=int, default=usual.schedule.batch_rows)
    classify.add_argument(
        "--replica-rows", type=int, default=usual.schedule.replica_rows
    )
    classify.add_argument("--folds", type=int, default=usual.folds)
    classify.add_argument("--epochs", type=int, default=usual.schedule.epochs)
    classify.add_argument("--dropout", type=float, default=usual.schedule.dropout)
    classify.add_argument(
        "--scaling", choices=["standard", "minmax"], default=usual.preparation.scaling
    )
    classify.add_argument(
        "--selection",
        choices=["mutual_info", "f_test"],
        default=usual.preparation.selection,
    )
    classify.add_argument(
        "--features", type=int, default=usual.preparation.feature_count
    )
    classify.add_argument(
        "--test-share", type=float, default=usual.preparation.test_share
    )
    classify.add_argument(
        "--fit-on-train",
        action="store_true",
        help="scale and select by training rows only",
    )

    score = job(_score, "input", "output")
    for options in (score, job(_score_exports, "input", "output")):
        options.add_argument(
            "--trained", required=True, help="the output folder of `classify`"
        )
        options.add_argument("--models", nargs="+", help="default: all saved models")
        options.add_argument("--combine", choices=COMBINATIONS, default="vote")
    score.add_argument(
        "--keep", nargs="+", default=[KEY], help="columns to carry into the predictions"
    )

    stream = job(_stream, "input", "output")
    stream_classes = job(_stream_classes, "input", "output")
    stream.add_argument("--table", required=True, choices=_STREAMS)
    stream_classes.add_argument(
        "--store", required=True, help="a folder of saved models"
    )
    stream_classes.add_argument("--model", required=True)
    for options in (stream, stream_classes):
        options.add_argument(
            "--bytes-per-batch", type=int, default=Arrivals.bytes_per_batch
        )
        options.add_argument(
            "--interval", help='such as "1 minute"; default: stop when no file is left'
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skytab").setLevel(logging.INFO)
    try:
        options.command(build_session(), options).show()
    except (FileNotFoundError, LookupError, ValueError) as error:
        print(f"skytab: {error}", file=sys.stderr)
        return 1
    return 0
