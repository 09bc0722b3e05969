"""Command-line interface. Arguments are generated from each job's signature, and help text from its docstring."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from firmatlas import jobs as registry_jobs
from firmatlas.session import build_session
from firmatlas.sinks.tables import write_table


def main(argv: Sequence[str] | None = None, jobs: ModuleType = registry_jobs) -> None:
    """Run one of the jobs that a module lists in ``__all__``."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    master = options.pop("master")
    show_rows = options.pop("show")
    job = getattr(jobs, job_name)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmatlas").setLevel(logging.INFO)

    job_writes_output = "out" in inspect.signature(job).parameters
    output_dir = options["out"] if job_writes_output else options.pop("out")
    try:
        result_df = job(build_session(master), **options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"{job_name}: {exc}") from exc
    if output_dir and not job_writes_output:
        result_df = write_table(result_df, f"{output_dir}/{job_name}")
    if show_rows or not output_dir:
        result_df.show(show_rows or 10)


def _build_parser(jobs: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=jobs.__package__, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="N",
            help="print N rows; 10 if there is no output folder",
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    if all(parameter.name != "out" for parameter in parameters):
        parser.add_argument(
            "--out", help="folder in which to store the result as a Parquet table"
        )
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        type_hints = [parameter.annotation, *typing.get_args(parameter.annotation)]
        param_types = {typing.get_origin(hint) or hint for hint in type_hints}
        if parameter.default is parameter.empty:
            arg_options = {"required": True}
        else:
            arg_options = {"default": parameter.default, "help": "default: %(default)s"}
        if bool in param_types:
            arg_options["action"] = argparse.BooleanOptionalAction
        elif param_types & {Sequence, Iterable}:
            arg_options["nargs"] = "+"
        else:
            arg_options["type"] = next(
                arg_type for arg_type in (int, float, str) if arg_type in param_types
            )
        parser.add_argument(flag, **arg_options)
