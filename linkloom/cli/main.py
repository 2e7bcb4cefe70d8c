"""Run a job on a bucket, or a query on a folder of tables. The exit status is 1 if a run failed.

Pass @FILE to read arguments from a file, one per line.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from linkloom.cli.jobs import COMMANDS
from linkloom.operators.deliveries import STAGING_PREFIX
from linkloom.plans.nightly import NightlyJob
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.edge_store import MAX_DETACH_FILES, TARGET_FILE_BYTES
from linkloom.sources.staging import PART_SUFFIX_PATTERN

MEBIBYTE = 1024 * 1024
# Parameters injected by the CLI. All others are exposed as options.
INJECTED_PARAMETERS = ("job", "spark", "data_dir")
CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name not in INJECTED_PARAMETERS
    ]


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        parameter_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        # A hard-coded date is never a sensible default for user data, so require an explicit value.
        required = parameter.default is parameter.empty or isinstance(
            parameter.default, date
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=CONVERTERS.get(parameter_type, parameter_type),
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default in (None, "")
                else "default: %(default)s"
            ),
        )


def _get_command_kwargs(options: Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(options.function)
    }


def _run_job(options: Namespace) -> int | None:
    job = NightlyJob.at(
        build_session(),
        options.root,
        staging=options.staging,
        destination=options.destination,
        audit=options.audit,
        archive=options.archive,
        quarantine=options.quarantine,
        target_file_bytes=options.target_file_mb * MEBIBYTE,
        max_detach_files=options.max_detach_files,
        part_suffix=PART_SUFFIX_PATTERN if options.join_parts else "",
    )
    return options.function(job, **_get_command_kwargs(options))


def _run_query(options: Namespace) -> None:
    result_df = options.function(
        build_session(), options.tables, **_get_command_kwargs(options)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _build_bucket_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("root", help="the bucket or folder that the vendor delivers to")
    parser.add_argument(
        "--staging", default=STAGING_PREFIX, help="where files wait, below the root"
    )
    parser.add_argument(
        "--destination", default="sor/", help="the store, absolute or below the root"
    )
    parser.add_argument(
        "--audit", default="audit/", help="the audit trail, absolute or below the root"
    )
    parser.add_argument(
        "--archive",
        default="archive/",
        help="where consumed and replaced files are kept",
    )
    parser.add_argument(
        "--quarantine",
        help="leave out false nodes, and keep the rows without a real one here",
    )
    parser.add_argument(
        "--target-file-mb",
        type=int,
        default=TARGET_FILE_BYTES // MEBIBYTE,
        help="size of store files",
    )
    parser.add_argument(
        "--max-detach-files",
        type=int,
        default=MAX_DETACH_FILES,
        help="per date; 0 for no limit",
    )
    parser.add_argument(
        "--join-parts",
        action="store_true",
        help="take NAME.part-00000 and so on as the file NAME",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linkloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        job_parser = subparsers.add_parser(
            name,
            parents=[_build_bucket_parser()],
            help=help_text,
            description=help_text,
        )
        _add_options(job_parser, function)
        job_parser.set_defaults(run=_run_job, function=function)

    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    query_command = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_command.add_subparsers(required=True, metavar="name")
    for name, function in all_queries().items():
        query_parser = query_subparsers.add_parser(name, description=function.__doc__)
        query_parser.add_argument("tables", help="the folder of Parquet tables")
        query_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; default: show its first rows",
        )
        _add_options(query_parser, function)
        query_parser.set_defaults(run=_run_query, function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    return options.run(options) or 0
