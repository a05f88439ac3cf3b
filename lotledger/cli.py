"""Command-line interface. Exits with status 0 if the command succeeds and 1 if it fails."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from lotledger.catalog import jobs
from lotledger.plans.daily import DailyReport
from lotledger.plans.staging import control_figures, stage
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import build_session
from lotledger.sources.database import LedgerDatabase
from lotledger.sources.snapshots import Baseline

logger = logging.getLogger("lotledger")

_OPTION_PARSERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    str | None: str,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except Exception:
        logger.exception("The command failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotledger", description="Vendor settlement reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    daily = subparsers.add_parser(
        "daily", help="report what is new since the last successful run"
    )
    _add_source_arguments(daily)
    daily.add_argument(
        "--routes",
        help="folder that holds report_routes.parquet; default: the source folder",
    )
    daily.add_argument(
        "--stage",
        action="store_true",
        help="copy a source folder first, as is done for a database",
    )
    daily.add_argument(
        "--state", required=True, help="folder for the baseline and the run log"
    )
    daily.add_argument(
        "--output", required=True, help="folder for the reports and the outbox"
    )
    daily.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    daily.add_argument("--lookback-days", type=int, default=DEFAULT_RULES.lookback_days)
    daily.add_argument(
        "--strict",
        action="store_true",
        help="stop on unreadable dates, empty amounts or no route",
    )
    daily.add_argument(
        "--require-baseline",
        action="store_true",
        help="stop if there is no earlier run",
    )
    daily.set_defaults(command=_run_daily)

    staging = subparsers.add_parser(
        "stage", help="copy the ledger as one consistent reading, with control figures"
    )
    _add_source_arguments(staging)
    staging.add_argument(
        "--location", required=True, help="folder for the staged copies"
    )
    staging.set_defaults(command=_stage_ledger)

    adopt = subparsers.add_parser(
        "adopt", help="make an existing CSV snapshot the baseline"
    )
    adopt.add_argument("snapshot", help="CSV file or folder with the report's header")
    adopt.add_argument("--state", required=True, help="the daily job's state folder")
    adopt.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day of the snapshot",
    )
    adopt.set_defaults(command=_adopt_baseline)

    run = subparsers.add_parser("run", help="run any job that 'jobs' lists")
    run.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    run.add_argument(
        "--source", required=True, help="folder of the ledger's Parquet tables"
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs and their options").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--source", help="folder of the ledger's Parquet tables")
    group.add_argument(
        "--database",
        type=Path,
        help="JSON file with the database's url, properties and relations",
    )


def _resolve_source(arguments: argparse.Namespace) -> str | LedgerDatabase:
    """Return the source directory or database. A config file keeps the database password off the command line."""
    return arguments.source or LedgerDatabase(
        **json.loads(arguments.database.read_text("utf-8"))
    )


def _stage_ledger(arguments: argparse.Namespace) -> None:
    staged_copy = stage(build_session(), _resolve_source(arguments), arguments.location)
    logger.info("Staged %s", staged_copy.folder)
    control_figures(staged_copy).show(truncate=False)


def _run_daily(arguments: argparse.Namespace) -> None:
    rules = ReportRules(lookback_days=arguments.lookback_days)
    job = DailyReport(
        build_session(),
        _resolve_source(arguments),
        arguments.state,
        arguments.output,
        rules,
        routes=arguments.routes,
        staged=arguments.stage,
    )
    outbox = job.run(
        arguments.as_of,
        strict=arguments.strict,
        require_baseline=arguments.require_baseline,
        on_step=lambda step: logger.info("Wrote %s", step),
    )
    logger.info("Committed %s", job.outputs())
    outbox.select("route_key", "routed", "detail_rows", "bank_transfer").orderBy(
        "route_key"
    ).show(100)


def _adopt_baseline(arguments: argparse.Namespace) -> None:
    Baseline(build_session(), f"{arguments.state}/baseline").adopt(
        arguments.snapshot, arguments.as_of
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    option_parsers = _get_option_parsers(job)
    options = {}
    for name, _, value in (setting.partition("=") for setting in arguments.set):
        if name not in option_parsers:
            raise ValueError(
                f"{arguments.job} has no option {name!r}; it has {', '.join(option_parsers) or 'none'}"
            )
        options[name] = option_parsers[name](value)
    result = job(build_session(), arguments.source, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(
            f"{name}({', '.join(_get_option_parsers(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _get_option_parsers(
    job: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    type_hints = typing.get_type_hints(job)
    option_names = inspect.getfullargspec(job).kwonlyargs
    return {
        name: _OPTION_PARSERS[type_hints[name]]
        for name in option_names
        if type_hints[name] in _OPTION_PARSERS
    }
