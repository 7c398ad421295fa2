"""Command-line interface: ``python -m ledgerlight JOB DATA_DIR [options]``.

Each job's options are generated from its keyword-only parameters, so the two always stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from ledgerlight.jobs import JOBS, WAREHOUSE_JOBS
from ledgerlight.session import build_session
from ledgerlight.sources.landing import LATEST, PREVIOUS

OPTION_HELP = {
    "warehouse": "folder of the stored tables; without it, a new one is made in scratch space",
    "snapshot": f"a snapshot folder's name, '{LATEST}' or '{PREVIOUS}'",
    "include": "take only the files whose name contains one of these texts",
    "skip": "leave out the files whose name starts with one of these regular expressions",
    "resume": "leave alone the tables that already hold this snapshot",
    "with_lookups": "afterwards, prepare the loaded tables for lookups by key",
    "keep": "how many versions of each table to keep",
    "requests": "a Parquet table whose filing_id and filer_id values are all to be answered",
    "page_rows": "cut each list into pages of this many values",
    "open_snapshots": "of the snapshots seen before, look for late files only in this many of the newest",
    "files_per_batch": "the most input files to take in one batch",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
}


def get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for an option of the given type."""
    if type_hint is bool:
        return {"action": "store_true"}
    item_type = (get_args(type_hint) or [type_hint])[0]
    kwargs = {"type": date.fromisoformat if item_type is date else item_type}
    return {**kwargs, "nargs": "*"} if get_origin(type_hint) is Sequence else kwargs


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="folder of the landed files or input tables; may be a warehouse",
        )
        hints = get_type_hints(job)
        for option in get_job_options(job):
            default_suffix = " (default: %(default)s)" if option.default else ""
            flag = f"--{option.name.replace('_', '-')}"
            help_text = OPTION_HELP.get(option.name, "") + default_suffix
            subparser.add_argument(
                flag,
                default=option.default,
                help=help_text,
                **_argparse_kwargs(hints[option.name]),
            )

        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--output",
            help="write the result to this new folder instead of printing it",
        )
        result_group.add_argument(
            "--format",
            help="any Spark output format, such as csv, json or jdbc (default: parquet)",
        )
        result_group.add_argument(
            "--option",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        result_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        spark_group = subparser.add_argument_group("Spark")
        spark_group.add_argument("--master")
        spark_group.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS | WAREHOUSE_JOBS,
    program: str = "ledgerlight",
) -> None:
    args = build_parser(jobs, program).parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.output or args.format:
        result_df.write.format(args.format or "parquet").options(
            **dict(args.option)
        ).save(args.output)
    else:
        result_df.show(args.show, truncate=60)
