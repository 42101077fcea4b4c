"""Run any job from the command line: ``tastemill JOB DATA_DIR --out OUT_DIR --set name=value``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tastemill.plans import (
    baselines,
    catalog,
    content,
    deployment,
    experiments,
    factors,
    files,
    ingestion,
    intake,
    lifecycle,
    metrics,
    neighbourhoods,
    preparation,
    reports,
    serving,
    similarity,
    splits,
    streams,
)
from tastemill.session import build_session
from tastemill.sources.scratch import clear_staged
from tastemill.sources.warehouse import Warehouse

_JOB_MODULES = (
    ingestion,
    streams,
    files,
    catalog,
    preparation,
    similarity,
    neighbourhoods,
    factors,
    content,
    baselines,
    lifecycle,
    deployment,
    intake,
    serving,
    splits,
    metrics,
    experiments,
    reports,
)


def discover_jobs(
    areas: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in areas
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is JSON, a timestamp (``now`` or ISO 8601, default UTC) or a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value: {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        pass
    try:
        timestamp = (
            datetime.now(UTC) if value == "now" else datetime.fromisoformat(value)
        )
    except ValueError:
        return name, value
    return name, timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Recommendation analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("`", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--out",
            required=True,
            help="the warehouse folder that tables are written to",
        )
        command.add_argument(
            "--set",
            type=parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        command.add_argument(
            "--save", metavar="TABLE", help="also save the job's result as this table"
        )
        command.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from the given modules, then clean up its intermediate results."""
    jobs = discover_jobs(areas)
    args = _build_parser(jobs).parse_args(argv)
    job, settings = jobs[args.job], dict(args.set)
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = args.out
    elif not args.show:
        args.save = args.save or args.job
    spark = build_session(f"tastemill {args.job}")
    try:
        result = job(spark, args.data_dir, **settings)
        if args.save:
            result = Warehouse(spark, args.out).table(args.save).replace(result)
        if args.show:
            result.show(args.show)
    finally:
        clear_staged(spark)
