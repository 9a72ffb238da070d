"""Command-line interface to list jobs, run a job, or classify any labelled CSV."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyclass.jobs import (
    bayes,
    classifiers,
    cleaning,
    corrections,
    features,
    forecasts,
    locations,
    next_day,
    profiles,
    trees,
    tuning,
    uploads,
)
from skyclass.operators.profiling import PREVIEW_ROWS
from skyclass.settings import BATCH_SETTINGS, default_settings
from skyclass.sources.csv_files import read_csv
from skyclass.sources.workspace import Output
from skyclass.streaming import ingest, learning, monitoring
from skyclass.streaming.runner import Pace

JOB_MODULES = (
    uploads,
    profiles,
    cleaning,
    features,
    bayes,
    trees,
    tuning,
    classifiers,
    locations,
    next_day,
    forecasts,
    corrections,
    ingest,
    monitoring,
    learning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that require only a session and a data directory, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            ):
                required_params = [
                    p.name
                    for p in inspect.signature(job).parameters.values()
                    if p.default is p.empty
                ]
                if len(required_params) == 2 and required_params[0] == "spark":
                    jobs[name] = job
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyclass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run one job over the weather tables"
    )
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run_parser.add_argument(
        "source", help="the folder of the tables; the CSV jobs also take a CSV path"
    )
    run_parser.add_argument(
        "--output", help="the folder for results; a stream resumes from it"
    )
    run_parser.add_argument(
        "--interval",
        help="keep a stream running, with a batch at this interval, such as '1 minute'",
    )

    classify_parser = subparsers.add_parser(
        "classify", help="compare the classifiers on well-formed CSV files of any width"
    )
    classify_parser.add_argument(
        "path", help="a CSV file, folder or glob; the last column is the class"
    )
    classify_parser.add_argument("--output", help="the folder for previews and reports")
    classify_parser.add_argument(
        "--schema",
        help="the columns in DDL, which spares the scan that infers their types",
    )
    classify_parser.add_argument(
        "--csv",
        nargs=2,
        action="append",
        default=[],
        help="a reader option, such as: nullValue NA",
    )
    classify_parser.add_argument(
        "--date",
        default="date",
        help="the column to reduce to its month; '' if there is none",
    )
    classify_parser.add_argument("--key", help="a unique row id, which is no feature")
    classify_parser.add_argument(
        "--fit-on",
        choices=["all", "train"],
        default="all",
        help="the rows that fix the scaling",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    if args.interval and "pace" not in parameters:
        raise SystemExit(f"{args.job} is no stream, so it takes no --interval")
    optional_kwargs = {"output_dir": args.output, "pace": Pace(interval=args.interval)}
    result = job(
        spark,
        args.source,
        **{
            name: value for name, value in optional_kwargs.items() if name in parameters
        },
    )
    if args.output and "output_dir" not in parameters:
        result = Output.open(spark, args.output, args.job).table("result", result)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("skyclass").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("skyclass").getOrCreate()
    with default_settings(spark, BATCH_SETTINGS):
        if args.command == "run":
            result = _run_job(spark, args)
        else:
            df = read_csv(spark, args.path, args.schema, **dict(args.csv))
            result = classifiers.classify_table(
                df, args.output, args.date, args.key, args.fit_on
            )
        result.show(PREVIEW_ROWS)
