"""Command-line interface: `python -m fadeline <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fadeline.plans.registry import jobs
from fadeline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="fadeline", description="Battery test data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result; else some rows are shown"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fadeline").setLevel(logging.INFO)
    job = jobs()[options.pop("job")]
    save_path = options.pop("save")
    result = job(build_session(options.pop("master")), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output":
            parser.add_argument(
                flag, help="default: a new folder under spark.checkpoint.dir"
            )
        else:
            kwargs = (
                {"nargs": "+"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
