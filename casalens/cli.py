"""Command-line interface: `python -m casalens`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casalens.plans.analysis import Design
from casalens.plans.study import run_study
from casalens.pricing.boosted import Boosting
from casalens.session import build_session
from casalens.sources.editions import get_current_snapshot
from casalens.sources.jobs import load_export, load_support
from casalens.sources.store import Store
from casalens.sources.tables import SourceError

PACKAGES = (
    "sources",
    "quality",
    "cleaning",
    "market",
    "pricing",
    "segments",
    "feed",
    "streaming",
    "plans",
)


def jobs(packages: Sequence[str] = PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in `packages` that accept a `source` directory, keyed by name."""
    modules = [
        importlib.import_module(f"casalens.{package}.jobs") for package in packages
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and _accepts_parameter(job, "source")
    }


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _build_boosting_config(options: argparse.Namespace) -> Boosting:
    return Boosting(
        trees=options.trees,
        depth=options.depth,
        step_size=options.step_size,
        tolerance=options.tolerance,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    optional_kwargs = {
        "output": options.output,
        "boosting": _build_boosting_config(options),
    }
    result = job(
        spark,
        options.source,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if _accepts_parameter(job, name)
        },
    )
    if options.output and not _accepts_parameter(job, "output"):
        return Store(spark, options.output).write(options.job, result)
    return result


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    config = Design(city=options.city, boosting=_build_boosting_config(options))
    run_study(spark, options.listings, options.support, options.output, config)
    return get_current_snapshot(spark, options.output).read("written_files")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.support:
        load_support(spark, options.support, options.output, declared=False)
    load_export(spark, options.export, options.output, options.numbered)
    return Store(spark, options.output).read("load_report")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casalens", description="Property-listing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--trees",
        type=int,
        default=Boosting.trees,
        help="most trees of a boosted model",
    )
    model_parser.add_argument(
        "--depth", type=int, default=Boosting.depth, help="depth of each tree"
    )
    model_parser.add_argument(
        "--step-size",
        type=float,
        default=Boosting.step_size,
        help="weight of each further tree",
    )
    model_parser.add_argument(
        "--tolerance",
        type=float,
        default=Boosting.tolerance,
        help="gain at which boosting stops",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[model_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--source", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the results; without it nothing is kept"
    )
    run_parser.set_defaults(action=_run)

    study_parser = subparsers.add_parser(
        "study",
        parents=[model_parser],
        help="run the whole study on two Parquet sources",
    )
    study_parser.add_argument(
        "--listings", required=True, help="path of the main export"
    )
    study_parser.add_argument(
        "--support", required=True, help="path of the second source"
    )
    study_parser.add_argument("--output", required=True, help="folder for the results")
    study_parser.add_argument(
        "--city", default=Design.city, help="the city whose zones are ranked"
    )
    study_parser.set_defaults(action=_study)

    load_parser = subparsers.add_parser(
        "load", help="convert CSV files into a source folder"
    )
    load_parser.add_argument(
        "--export",
        required=True,
        nargs="+",
        help="places to look for the export, in order",
    )
    load_parser.add_argument(
        "--numbered", action="store_true", help="the files start with a row_no column"
    )
    load_parser.add_argument("--support", help="CSV file of the second source")
    load_parser.add_argument(
        "--output", required=True, help="the source folder to fill"
    )
    load_parser.set_defaults(action=_load)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv` (default: the command-line arguments) and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casalens").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options).show(
            options.show, truncate=120
        )
    except SourceError as error:
        raise SystemExit(f"casalens: {error}") from None
