"""Run a job from the command line: `python -m loadbay JOB ARGUMENTS`.

CLI arguments are generated from each job's signature, and help text from its docstring. Parameters
without a default become positional arguments.
"""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import loadbay
from loadbay import plans, streaming
from loadbay.operators.scratch import write_and_read
from loadbay.plans.intake.duplicates import digest_path
from loadbay.plans.intake.widths import check_file_tokens, check_folder
from loadbay.plans.loading.batch import close_open_batch, load_folder
from loadbay.plans.loading.reload import reload_warehouse
from loadbay.plans.loading.stage import stage_files
from loadbay.plans.logs.consolidate import consolidate_files
from loadbay.plans.logs.fetch import capture_logs
from loadbay.plans.snapshots.diff import diff_files
from loadbay.plans.warehouse.handover import hand_over_warehouse
from loadbay.plans.warehouse.migration import migrate_database
from loadbay.plans.warehouse.purge import purge_warehouse
from loadbay.plans.warehouse.rollback import rollback_warehouse
from loadbay.session import build_session
from loadbay.sinks.database import Connection
from loadbay.sinks.stored import read_stored_table
from loadbay.sources.capture import capture_folders
from loadbay.streaming.arrivals import watch_folder

Job = Callable[..., DataFrame]

FILE_JOBS = (
    load_folder,
    watch_folder,
    close_open_batch,
    stage_files,
    reload_warehouse,
    rollback_warehouse,
    hand_over_warehouse,
    purge_warehouse,
    check_folder,
    check_file_tokens,
    digest_path,
    diff_files,
    migrate_database,
    consolidate_files,
    capture_logs,
    capture_folders,
    read_stored_table,
)


def _connection(path: str) -> Connection:
    try:
        return Connection.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} holds no valid settings: {error}"
        ) from error


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Connection: _connection,
}


def get_table_jobs() -> list[Job]:
    """Discover jobs that run on Parquet staging tables: functions taking (spark, data_dir)."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a job parameter, skipping types that can't be parsed from a string."""
    arg_type = parameter.annotation
    option = "--" + parameter.name.replace("_", "-")
    nargs = "+" if get_origin(arg_type) is Sequence else None
    if nargs or isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif arg_type in _PARSERS and parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=_PARSERS[arg_type], nargs=nargs)
    elif arg_type in _PARSERS:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option,
            type=_PARSERS[arg_type],
            nargs=nargs,
            default=parameter.default,
            help=help_text,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="loadbay", description=loadbay.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*FILE_JOBS, *get_table_jobs()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        common.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
        common.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print the first rows of its result. Return exit code 1 on invalid input."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    args = vars(build_parser().parse_args(argv))
    job, master, save_path, num_rows = (
        args.pop(key) for key in ("job", "master", "save", "show")
    )
    try:
        result_df = job(build_session(master), **args)
        if save_path:
            result_df = write_and_read(result_df, save_path)
        result_df.show(num_rows, truncate=100)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    return 0
