"""Run one of the batch jobs from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from uncapped import plans
from uncapped.operators.cleaning import CleaningRules
from uncapped.session import build_session

# Job parameters exposed as CLI options, mapped to their type and help text.
OPTIONS = {
    "output_root": (str, "the lake to write to"),
    "map_dir": (str, "the folder of the two map tables"),
    "reference_dir": (
        str,
        "the folder or lake with the known outlets and distributors",
    ),
    "model_root": (str, "the lake that holds the saved model"),
    "radius_m": (int, "the catchment radius in projected metres"),
    "clusters": (int, "the number of geographic clusters"),
    "rank_error": (float, "the allowed rank error, as a share of the rows"),
    "quantiles": (
        lambda text: tuple(map(float, text.split(","))),
        "the band edges, such as 0.25,0.5,0.75",
    ),
    "year": (int, "the year whose January is predicted"),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs by name: public functions in ``uncapped.plans`` whose first parameter is ``spark``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            takes_session = list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]
            if (
                takes_session
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="uncapped", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("folder", help="the folder of the job's input")
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option in (
            option for option in inspect.signature(job).parameters if option in OPTIONS
        ):
            arg_type, help_text = OPTIONS[option]
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, help=help_text, required=option == "output_root"
            )
        if "rules" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--holiday-format",
                help="the Spark datetime pattern of the holiday dates",
            )
            subparser.add_argument(
                "--strict-labels",
                action="store_true",
                help="reject unknown outlet types and sizes",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job, and show or save its result."""
    args = build_parser().parse_args(argv)
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }
    if rule_overrides := {
        name: value
        for name in ("holiday_format", "strict_labels")
        if (value := vars(args).get(name))
    }:
        job_kwargs["rules"] = CleaningRules(**rule_overrides)
    result_df = discover_jobs()[args.job](
        build_session(args.master), args.folder, **job_kwargs
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
