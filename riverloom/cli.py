"""Command-line interface: ``python -m riverloom JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riverloom.plans import (
    confluences,
    feature_store,
    hydrologic_units,
    learning,
    lookups,
    outlines,
    overlays,
    quality,
    routing,
    segment_lists,
    single,
    stored_outlines,
    study_areas,
    summaries,
    traversal,
)
from riverloom.runtime import build_session
from riverloom.streaming import jobs as streams

_MODULES = (
    traversal,
    confluences,
    routing,
    lookups,
    summaries,
    segment_lists,
    overlays,
    study_areas,
    outlines,
    stored_outlines,
    single,
    hydrologic_units,
    feature_store,
    quality,
    learning,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)

# Argument parser for each type annotation. Lists are comma-separated.
_PARSERS = {
    "int": int,
    "float": float,
    "bool": lambda text: bool(("false", "true").index(text.lower())),
    "Sequence[int]": lambda text: [int(number) for number in text.split(",")],
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="riverloom", description="Runs one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = _PARSERS.get(parameter.annotation.removesuffix(" | None"), str)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    required=option == "--out-dir",
                )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; by default some rows are printed",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    result_dir = arguments.pop("result")
    result = job(build_session(), **arguments)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
