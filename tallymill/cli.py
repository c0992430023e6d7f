"""The command line: one subcommand per job, and one that runs any named query."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.backbones import Backbone, OnnxNetwork, PatchFilters
from tallymill.operators.classifier import SoftmaxHead
from tallymill.operators.minibatches import BatchSchedule
from tallymill.operators.training import Schedule
from tallymill.plans.catalog import named_queries
from tallymill.plans.drones.dashboard import DRONE_REPORTS, run_dashboard
from tallymill.plans.images.classification import (
    BACKBONE_FILTERS,
    run_classifier_training,
)
from tallymill.plans.logistics.batch import run_report_batch
from tallymill.plans.logistics.tables import PERSONNEL, UNITS
from tallymill.plans.news.headlines import NEWS_PAGES, run_extraction
from tallymill.plans.phones.explore import run_exploration
from tallymill.plans.phones.price_model import run_price_model
from tallymill.plans.phones.uploads import (
    DEFAULT_TARGET,
    explore_uploads,
    load_uploads,
    train_on_uploads,
)
from tallymill.plans.students.registry import STUDENTS, StudentRegistry, run_registry
from tallymill.plans.students.requests import STUDENT_REQUESTS
from tallymill.session import build_session
from tallymill.sources.encodings import DEFAULT_ENCODINGS
from tallymill.sources.folders import log_new_files, stream_files
from tallymill.sources.parquet import ALL_FILES, write_parquet
from tallymill.streaming.distinct_specs import DistinctSpecsStream
from tallymill.streaming.drone_totals import DroneTotalsStream
from tallymill.streaming.image_labels import ImageLabelStream
from tallymill.streaming.job import StreamJob
from tallymill.streaming.latest_headlines import LatestHeadlinesStream
from tallymill.streaming.student_registry import StudentRegistryStream
from tallymill.streaming.unit_headcount import UnitHeadcountStream

_FILES_HELP = "a folder of files, or a *.parquet table that holds them"
_CUSTOM_REPORT_HELP = (
    "a further report over logistics_units and logistics_personnel; may be repeated"
)
_BACKBONE_HELP = "the frozen model: an *.onnx file, or a Parquet table of patch filters"
_ENCODINGS_HELP = "each file is read in the first of these that fits it"

_POLL_INTERVAL_SECONDS = 30


def _logistics_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the unit and personnel CSV files and write the twenty standing reports."""
    return run_report_batch(
        spark, args.units, args.personnel, args.out, dict(args.report)
    )


def _explore_phones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, clean and summarise phone specification files."""
    return run_exploration(spark, args.files, args.out, args.encodings)


def _model_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and test a linear model of the launch price on phone specification files."""
    return run_price_model(spark, args.files, args.out, args.encodings)


def _load_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files of any size and with any columns into a table of cells."""
    return load_uploads(spark, args.files, args.out, args.encodings)


def _explore_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explore specification files with whichever price columns they have."""
    return explore_uploads(spark, args.files, args.out, args.encodings)


def _model_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and test a linear model of any price column on the files' other columns."""
    return train_on_uploads(spark, args.files, args.out, args.encodings, args.target)


def _extract_news(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the titles and headlines of stored news pages as CSV."""
    return run_extraction(spark, args.fetches, args.out)


def _drone_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Total the usage reports per series by year and by quarter."""
    return run_dashboard(spark, args.reports, args.out)


def _apply_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a log of add and delete requests to the student registry."""
    return run_registry(spark, args.requests, args.out, args.students)


def _train_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train an image classifier on a frozen model and save that of the best epoch."""
    backbone = _load_backbone(spark, args.backbone)
    schedule = (
        BatchSchedule(args.epochs, args.batch_size)
        if args.batch_size
        else Schedule(args.epochs)
    )
    return run_classifier_training(spark, args.images, backbone, args.out, schedule)


def _stream_headcounts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep every unit's headcount current from arriving personnel records."""
    job = UnitHeadcountStream(spark, args.out, UNITS.scan(spark, args.units))
    return _run_stream(
        job, PERSONNEL.stream(spark, args.personnel, args.files_per_batch), args
    )


def _stream_specs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table of distinct specification records from arriving files."""
    return _run_file_stream(
        DistinctSpecsStream(spark, args.out), args.files, "file_name", args
    )


def _stream_headlines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep each page's current headlines from arriving fetches."""
    fetches = NEWS_PAGES.stream(spark, args.fetches, args.files_per_batch)
    return _run_stream(LatestHeadlinesStream(spark, args.out), fetches, args)


def _stream_drone_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the quarterly totals current from arriving usage reports."""
    reports = DRONE_REPORTS.stream(spark, args.reports, args.files_per_batch)
    return _run_stream(DroneTotalsStream(spark, args.out), reports, args)


def _stream_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the student registry current from arriving requests."""
    registry = StudentRegistry(spark, args.out)
    if args.students:
        registry.seed(STUDENTS.scan(spark, args.students))
    requests = STUDENT_REQUESTS.stream(
        spark, args.requests, args.files_per_batch or ALL_FILES
    )
    return _run_stream(StudentRegistryStream(registry), requests, args)


def _stream_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label arriving images with a saved classifier."""
    backbone = _load_backbone(spark, args.backbone)
    head = SoftmaxHead.load(spark, args.model)
    return _run_file_stream(
        ImageLabelStream(spark, args.out, backbone, head),
        args.images,
        "file_path",
        args,
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query and write its result as Parquet."""
    return write_parquet(
        named_queries()[args.name](spark, args.tables), f"{args.out}/{args.name}"
    )


def _load_backbone(spark: SparkSession, path: str) -> Backbone:
    if path.endswith(".onnx"):
        return OnnxNetwork.from_file(spark, path)
    return PatchFilters.from_table(BACKBONE_FILTERS.scan(spark, path))


def _run_stream(
    job: StreamJob,
    stream: DataFrame,
    args: Namespace,
    meanwhile: Callable = lambda: None,
) -> DataFrame:
    query = job.start(stream, args.every)
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        if args.every:
            meanwhile()
    return job.current()


def _run_file_stream(
    job: StreamJob, path: str, name_column: str, args: Namespace
) -> DataFrame:
    log_dir = f"{args.out}/arrivals"
    files = stream_files(job.spark, path, name_column, args.files_per_batch, log_dir)
    return _run_stream(
        job,
        files,
        args,
        lambda: log_new_files(job.spark, path, log_dir, args.files_per_batch),
    )


def build_parser() -> ArgumentParser:
    """Each subcommand takes its name and help from the function that runs it."""
    parser = ArgumentParser(
        prog="tallymill", description="Reports, statistics and models on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def job(run, **inputs: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option, meaning in {
            **inputs,
            "out": "the folder for everything the job writes",
        }.items():
            command.add_argument(
                f"--{option}", required=True, metavar="PATH", help=meaning
            )
        command.set_defaults(run=run)
        return command

    def stream(run, **inputs: str) -> ArgumentParser:
        command = job(run, **inputs)
        command.add_argument(
            "--every", metavar="INTERVAL", help='keep running, such as "1 minute" apart'
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="the most to take up at once",
        )
        return command

    def csv_job(run) -> ArgumentParser:
        command = job(run, files=_FILES_HELP)
        command.add_argument(
            "--encodings",
            nargs="+",
            default=DEFAULT_ENCODINGS,
            metavar="NAME",
            help=_ENCODINGS_HELP,
        )
        return command

    batch = job(
        _logistics_reports, units="the units as CSV", personnel="the personnel as CSV"
    )
    batch.add_argument(
        "--report",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help=_CUSTOM_REPORT_HELP,
    )
    for run in (_explore_phones, _model_prices, _load_uploads, _explore_uploads):
        csv_job(run)
    csv_job(_model_uploads).add_argument(
        "--target", default=DEFAULT_TARGET, metavar="HEADER", help="the price column"
    )
    job(_extract_news, fetches="the fetches as Parquet")
    job(_drone_dashboard, reports="the usage reports as Parquet")
    training = job(_train_classifier, images=_FILES_HELP, backbone=_BACKBONE_HELP)
    training.add_argument("--epochs", type=int, default=Schedule.epochs)
    training.add_argument(
        "--batch-size",
        type=int,
        metavar="N",
        help="update after every N images, not once an epoch",
    )
    for kind, run in ((job, _apply_requests), (stream, _stream_requests)):
        registry = kind(run, requests="the requests as Parquet")
        registry.add_argument(
            "--students",
            metavar="PATH",
            help="what a new registry starts from, as Parquet",
        )
    stream(
        _stream_headcounts,
        units="the units as Parquet",
        personnel="the personnel as Parquet",
    )
    stream(_stream_specs, files=_FILES_HELP)
    stream(_stream_headlines, fetches="the fetches as Parquet")
    stream(_stream_drone_totals, reports="the usage reports as Parquet")
    stream(
        _stream_labels,
        images=_FILES_HELP,
        backbone=_BACKBONE_HELP,
        model="the saved classifier",
    )
    query = job(_query, tables="the folder that holds <table>.parquet for each table")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see list-queries"
    )
    commands.add_parser(
        "list-queries", help="List the named queries and what each returns."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the start of its result. The status is 1 if a load or report failed."""
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = args.run(build_session(), args)
    result.show(25, truncate=60)
    has_failures = (
        "error_text" in result.columns
        and not result.dropna(subset="error_text").isEmpty()
    )
    return int(has_failures)
