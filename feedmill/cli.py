"""Command-line interface: ``python -m feedmill publish | onboard | audit | run | jobs``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedmill.dictionary import Subject
from feedmill.errors import FeedError
from feedmill.operators.onboarding import onboard
from feedmill.operators.projection import DEFAULT_RULES, CastPolicy, Rules
from feedmill.operators.publishing import publish_current
from feedmill.operators.quarantine import publish_clean_rows
from feedmill.operators.resumable import ResumableRun
from feedmill.operators.snapshot_audit import audit_snapshots
from feedmill.plans.catalog import JOBS
from feedmill.session import start_session
from feedmill.sources.loader_zone import LoaderZone
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import POINTER_FILE, FolderZone
from feedmill.sources.tables import read_dictionary
from feedmill.workspace import scratch_scope

logger = logging.getLogger("feedmill")

_MAX_DISPLAY_ROWS = 100

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None) -> int:
    app = _CommandLineApp("feedmill")
    _add_feed_commands(app)
    _add_job_commands(app, JOBS)
    return _execute(app.parser.parse_args(argv))


def run_jobs(name: str, jobs: Jobs, argv: Sequence[str] | None = None) -> int:
    """Run a CLI with only the ``run`` and ``jobs`` commands for custom ``(spark, data_dir)`` jobs."""
    app = _CommandLineApp(name)
    _add_job_commands(app, jobs)
    return _execute(app.parser.parse_args(argv))


def _execute(options: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.command(options)
    except FeedError as error:
        logger.error("refused: %s", error)
        return 1
    return 0


class _PublishContext(NamedTuple):
    raw: FolderZone
    subjects: list[Subject]
    product: ProductZone
    rules: Rules


def _build_publish_context(options: argparse.Namespace) -> _PublishContext:
    spark = start_session()
    dictionary = read_dictionary(spark, options.dictionary)
    table_names = dict.fromkeys(options.table or dictionary.subject_names)
    subjects = [dictionary.subject(name) for name in table_names]
    if options.corrected_types:
        subjects = [subject.corrected() for subject in subjects]
    if options.loader_folders:
        product = LoaderZone(spark, options.product, folders=options.loader_folders)
    else:
        product = ProductZone(spark, options.product)
    rules = Rules(
        consumer_id=options.consumer_id,
        address_id=options.address_id,
        household_id=options.household_id,
        channel=options.channel,
        cast_policy=CastPolicy(options.cast_policy),
        allow_missing_sources=options.allow_missing_sources,
    )
    raw = FolderZone(spark, options.raw, options.pointer_file)
    return _PublishContext(raw, subjects, product, rules)


def _publish(options: argparse.Namespace) -> None:
    raw, subjects, product, rules = _build_publish_context(options)
    if options.run_id:
        ResumableRun(product, options.run_id).publish(
            raw, subjects, options.load_time, rules
        )
    elif options.quarantine:
        publish_clean_rows(raw, subjects, product, options.load_time, rules)
    else:
        publish_current(raw, subjects, product, options.load_time, rules)


def _onboard(options: argparse.Namespace) -> None:
    raw, subjects, product, rules = _build_publish_context(options)
    onboard_args = options.allowed_loss, options.delivery
    _write_or_show(
        onboard(raw, subjects, product, options.load_time, rules, *onboard_args),
        options,
    )


def _audit(options: argparse.Namespace) -> None:
    _write_or_show(audit_snapshots(*_build_publish_context(options)), options)


def _run(jobs: Jobs, options: argparse.Namespace) -> None:
    job = jobs[options.job]
    load_time = options.load_time
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    run_context = {
        "output_dir": options.output,
        "load_time": load_time,
        "today": load_time.date(),
        "this_year": load_time.year,
    }
    job_kwargs = {
        name: value for name, value in run_context.items() if name in defaults
    }
    job_kwargs |= dict(_parse_parameter(text, defaults) for text in options.set)
    _write_or_show(job(start_session(), options.data, **job_kwargs), options)


def _parse_parameter(text: str, defaults: Mapping[str, object]) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the parameter's default."""
    name, _, value = text.partition("=")
    if name not in defaults:
        raise FeedError(f"the job has no parameter {name!r}; it has {list(defaults)}")
    param_type = type(defaults[name])
    parsers = {datetime: _parse_timestamp, date: date.fromisoformat, type(None): str}
    try:
        return name, parsers.get(param_type, param_type)(value)
    except ValueError as error:
        raise FeedError(f"{value!r} is no value for {name}") from error


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _list_jobs(jobs: Jobs, options: argparse.Namespace) -> None:
    for name, job in jobs.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


class _CommandLineApp:
    def __init__(self, name: str):
        self.parser = argparse.ArgumentParser(prog=name)
        self._commands = self.parser.add_subparsers(required=True)

    def command(
        self,
        name: str,
        handler: Callable,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = self._commands.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser


def _add_feed_commands(app: _CommandLineApp) -> None:
    add_command = app.command
    zone_parser = _build_zone_parser()
    time_parser = _build_time_parser()
    result_parser = _build_result_parser()

    publish_parser = add_command(
        "publish",
        _publish,
        "publish tables from the current delivery",
        zone_parser,
        time_parser,
    )
    add_arg = publish_parser.add_mutually_exclusive_group().add_argument
    add_arg(
        "--run-id",
        help="keep a journal, so that a launch with this id finishes a stopped run",
    )
    add_arg(
        "--quarantine",
        action="store_true",
        help="set rows aside that would lose a value",
    )

    help_text = "gate, quarantine and store every announced delivery, and publish the newest good one"
    add_arg = add_command(
        "onboard", _onboard, help_text, zone_parser, time_parser, result_parser
    ).add_argument
    add_arg(
        "--allowed-loss",
        type=float,
        default=0.01,
        help="share of cells; default: %(default)s",
    )
    add_arg(
        "--delivery", action="append", help="write only this delivery; may be repeated"
    )

    add_command(
        "audit",
        _audit,
        "compare published tables with the current delivery",
        zone_parser,
        result_parser,
    )


def _add_job_commands(app: _CommandLineApp, jobs: Jobs) -> None:
    add_command = app.command
    parents = (_build_time_parser(), _build_result_parser())
    add_arg = add_command(
        "run", partial(_run, jobs), "run a ready-made job", *parents
    ).add_argument
    add_arg("job", choices=jobs, metavar="job", help="a name that 'jobs' lists")
    add_arg("--data", required=True, help="folder or URI with the input tables")
    add_arg("--output", help="where the job keeps the tables that it writes, if any")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's parameter",
    )

    add_command("jobs", partial(_list_jobs, jobs), "list the ready-made jobs")


def _build_time_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--load-time",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="ISO time, UTC if it has no zone; default: now",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--result", help="new Parquet folder for the result; default: show it"
    )
    return parser


def _build_zone_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--raw",
        required=True,
        help="folder or URI with the deliveries and the pointer file",
    )
    add_arg(
        "--product", required=True, help="folder or URI that gets one folder per table"
    )
    add_arg(
        "--dictionary", required=True, help="the table definitions, as Parquet or .csv"
    )
    table_group = parser.add_mutually_exclusive_group(required=True)
    table_group.add_argument(
        "--table", action="append", help="exact table name; may be repeated"
    )
    table_group.add_argument(
        "--all", action="store_true", help="every table in the dictionary"
    )
    add_arg(
        "--loader-folders",
        "--direct",
        nargs="?",
        const="{table}",
        metavar="PATH",
        help="keep part-*.csv files in <product>/PATH, with {table} or {TABLE} for the name",
    )
    add_arg(
        "--corrected-types",
        action="store_true",
        help="use the dictionary's corrected types",
    )
    add_arg(
        "--cast-policy",
        choices=[policy.value for policy in CastPolicy],
        default=DEFAULT_RULES.cast_policy.value,
        help="whether a value that doesn't fit becomes null, fails the job or wraps around",
    )
    add_arg(
        "--allow-missing-sources",
        action="store_true",
        help="publish missing columns as null",
    )
    add_arg("--pointer-file", default=POINTER_FILE, help="default: %(default)s")
    add_arg(
        "--consumer-id", default=DEFAULT_RULES.consumer_id, help="default: %(default)s"
    )
    add_arg(
        "--address-id", default=DEFAULT_RULES.address_id, help="default: %(default)s"
    )
    add_arg("--household-id", help="default: the address id")
    add_arg("--channel", default=DEFAULT_RULES.channel, help="default: %(default)s")
    return parser
