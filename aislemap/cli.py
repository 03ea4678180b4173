"""The command line: list the jobs, run one, or list the folders that tables no longer use."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from aislemap import plans
from aislemap.functions.days import to_date
from aislemap.functions.log_fields import LogRules
from aislemap.operators.grading import GRADERS
from aislemap.operators.scoring import STANDARD_OPTIONS, ScoringOptions
from aislemap.session import build_session
from aislemap.sources.scratch import scratch_scope
from aislemap.sources.tables import DatedTable, Table
from aislemap.sources.warehouse import Warehouse
from aislemap.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function that takes ``spark, data_dir`` first."""
    names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = [*map(importlib.import_module, names), streaming_jobs]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested command."""
    jobs = find_jobs()
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislemap").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "retired":
        for folder in Warehouse(build_session(), args.out).retired_folders():
            print(folder)
    else:
        _run_job(
            jobs[args.job], _parse_job_arguments(jobs[args.job], args, parser), args
        )


def _run_job(job: Job, job_kwargs: dict, args: argparse.Namespace) -> None:
    spark = build_session(f"aislemap {args.job}")
    if args.dictionary:
        job_kwargs["dictionary"] = DatedTable(spark, args.dictionary).read()
    if args.lexicon:
        job_kwargs["lexicon"] = Table(spark, args.lexicon).read()
    with scratch_scope():
        result = job(spark, args.data, **job_kwargs)
        if args.save_as:
            Warehouse(spark, args.out).table(args.save_as).replace(result)
        else:
            result.show(truncate=60)


def _parse_job_arguments(
    job: Job, args: argparse.Namespace, parser: argparse.ArgumentParser
) -> dict:
    job_params = inspect.signature(job).parameters
    if "day" in job_params and args.day is None:
        parser.error(f"{args.job} needs --day")
    if args.out is None and ("out_dir" in job_params or args.save_as):
        parser.error(f"{args.job} needs --out")
    options = ScoringOptions(
        args.numeric_versions, args.null_safe_visitors, not args.newest_entry
    )
    cli_values = {
        "day": args.day,
        "out_dir": args.out if "out_dir" in job_params else None,
        "options": None if options == STANDARD_OPTIONS else options,
        "require_inputs": args.require_inputs or None,
        "dictionary": args.dictionary,
        "delivery_dir": args.delivery,
        "rules": args.rules,
        "grader": args.grader,
        "lexicon": args.lexicon,
        "database": args.database,
    }
    job_kwargs = {
        name: value for name, value in cli_values.items() if value is not None
    }
    for name in job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} takes no {name}")
    return job_kwargs


def _day(text: str) -> int:
    try:
        to_date(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text} is not a day written as yyyyMMdd"
        ) from error
    return int(text)


def _rules(path: str) -> LogRules:
    return LogRules.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislemap", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(jobs), metavar="job")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--day", type=_day, help="the business day, as yyyyMMdd")
    run.add_argument("--out", help="the folder of the stored tables")
    run.add_argument(
        "--save-as", metavar="TABLE", help="store the result instead of showing it"
    )
    run.add_argument(
        "--dictionary", metavar="PATH", help="score with this stored query dictionary"
    )
    run.add_argument(
        "--delivery", metavar="PATH", help="the outside segmenter's text files"
    )
    run.add_argument(
        "--rules", type=_rules, metavar="FILE", help="the shop's log rules, as JSON"
    )
    run.add_argument(
        "--grader", choices=GRADERS, help="how published categories are graded"
    )
    run.add_argument(
        "--lexicon", metavar="PATH", help="cut texts into this lexicon's words"
    )
    run.add_argument(
        "--database", help="name the stored tables in this database of the catalogue"
    )
    flags = {
        "--require-inputs": "stop the daily run if an input lacks the day",
        "--numeric-versions": "compare app versions as numbers",
        "--null-safe-visitors": "tell visitors with a missing device field apart",
        "--newest-entry": "count only a keyword's newest dictionary entry",
    }
    for flag, help_text in flags.items():
        run.add_argument(flag, action="store_true", help=help_text)

    retired = subparsers.add_parser(
        "retired", help="list the folders that no table uses any more"
    )
    retired.add_argument("--out", required=True, help="the folder of the stored tables")
    return parser
