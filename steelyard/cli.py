"""Command-line interface: `python -m steelyard COMMAND --source LOCATION --target LOCATION`.

A location is a folder of Parquet tables, or `db:NAME` for the database configured in the Spark
session under `spark.steelyard.database.NAME`.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from steelyard.functions.clock import Period
from steelyard.jobs import (
    audit_trail,
    backfill,
    corrections,
    history,
    register,
    runner,
    service,
    tare_board,
)
from steelyard.paths import HadoopPath
from steelyard.plans import get_named_queries
from steelyard.session import build_session
from steelyard.sinks import Target, TargetError
from steelyard.sinks.database import DatabaseTarget
from steelyard.sinks.folder import FolderTarget
from steelyard.sources import Source, RoutingSource
from steelyard.sources.database import (
    Database,
    DatabaseSource,
    DatabaseNotConfiguredError,
)
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import LIVE_EXPORT, SourceError
from steelyard.streaming.catalog import STREAMS
from steelyard.workspace import work_scope

log = logging.getLogger("steelyard")

DATABASE_PREFIX = "db:"

# Jobs that take a source, a target and optionally a run time or period. Each is a subcommand.
MAINTENANCE_COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "catch-up": backfill.catch_up,
    "backfill-agreement": backfill.backfill_agreement,
    "backfill-mode-share": backfill.backfill_mode_share,
    "backfill-code-missing": backfill.backfill_code_missing,
    "backfill-sketches": backfill.backfill_element_sketches,
    "replay-tare": tare_board.replay_tare_polls,
    "compact-tare": tare_board.compact_tare_board,
    "extract": history.extract_day,
    "land": history.land_weighings,
    "ingest-lines": history.ingest_weighing_lines,
    "merge-changes": corrections.merge_changes,
    "restate-mode-share": corrections.restate_mode_share,
    "restate-agreement": corrections.restate_agreement,
    "register": register.register_carcasses,
    "audit-trail": audit_trail.keep_audit_trail,
    "exposed-items": service.list_exposed_items,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success and 1 if a load failed or was incomplete."""
    options = _build_parser().parse_args(argv)
    with _configure_logging(options):
        spark = build_session(f"steelyard {options.command}", dict(options.conf))
        try:
            with work_scope(spark):
                return options.handler(spark, options)
        except (SourceError, TargetError, DatabaseNotConfiguredError) as error:
            log.error("%s", error)
        except Exception:
            log.exception("%s failed", options.command)
    return 1


@contextmanager
def _configure_logging(options: argparse.Namespace) -> Iterator[None]:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if options.log_dir:
        options.log_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{date.today()}_{options.command}.log"
        handlers.append(logging.FileHandler(options.log_dir / filename))
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> int:
    source = _create_source(spark, options.source)
    if options.live_source:
        source = RoutingSource(
            source, {LIVE_EXPORT.name: _create_source(spark, options.live_source)}
        )
    target = _create_target(spark, options.target)
    outcomes = runner.run_jobs(source, target, options.run_time, options.jobs)
    outcomes.show(truncate=100)
    return 0 if outcomes.filter("error != ''").isEmpty() else 1


def _handle_maintenance(spark: SparkSession, options: argparse.Namespace) -> int:
    source = _create_source(spark, options.source)
    target = _create_target(spark, options.target)
    MAINTENANCE_COMMANDS[options.command](
        source, target, **_get_time_options(options)
    ).show()
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    source = FolderSource(spark, options.source)
    target = FolderTarget(spark, options.target)
    stream = STREAMS[options.name].start(
        source, target, options.every, options.files_per_batch
    )
    stream.awaitTermination()
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.output and HadoopPath(spark, options.output).exists():
        raise TargetError(f"{options.output} exists already")
    result = get_named_queries()[options.name](
        spark, options.source, **_get_time_options(options)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=100)
    return 0


def _get_time_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in ("run_time", "period")
        if name in options
    }


def _create_source(spark: SparkSession, location: str) -> Source:
    database = _resolve_database(spark, location)
    return (
        DatabaseSource(spark, database) if database else FolderSource(spark, location)
    )


def _create_target(spark: SparkSession, location: str) -> Target:
    database = _resolve_database(spark, location)
    return (
        DatabaseTarget(spark, database) if database else FolderTarget(spark, location)
    )


def _resolve_database(spark: SparkSession, location: str) -> Database | None:
    if not location.startswith(DATABASE_PREFIX):
        return None
    return Database.from_settings(spark, location.removeprefix(DATABASE_PREFIX))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="steelyard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    run_parser = _add_command(commands, "run", runner.run_jobs, _handle_run)
    run_parser.add_argument(
        "--jobs", nargs="+", choices=runner.JOBS, default=list(runner.JOBS)
    )
    run_parser.add_argument(
        "--live-source", help="the place of live_export, if it is not --source"
    )

    for name, job in MAINTENANCE_COMMANDS.items():
        _add_command(commands, name, job, _handle_maintenance)

    stream_parser = commands.add_parser(
        "stream", help="Keep a table current while files arrive."
    )
    subparsers = stream_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, stream_spec in STREAMS.items():
        stream = _add_command(subparsers, name, stream_spec.job, _stream)
        stream.add_argument(
            "--every", help="such as '1 minute'; default: stop when caught up"
        )
        stream.add_argument("--files-per-batch", type=_count)

    query_parser = commands.add_parser(
        "query", help="Show or save the result of a named query."
    )
    subparsers = query_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in get_named_queries().items():
        query = _add_command(subparsers, name, function, _query)
        query.add_argument(
            "--output", type=_parse_folder, help="a new folder for the whole result"
        )
        query.add_argument(
            "--rows", type=_count, default=50, help="the rows to show otherwise"
        )
    return parser


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with help from the docstring of `function` and options from its signature."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(handler=handler)
    annotations = inspect.get_annotations(function)
    for param, base_type in (("source", Source), ("target", Target)):
        if annotations.get(param) is base_type:
            command.add_argument(
                f"--{param}", required=True, help="a folder or db:NAME"
            )
        elif param == "source" or param in annotations:
            command.add_argument(
                f"--{param}", required=True, type=_parse_folder, help="a folder"
            )
    if "run_time" in annotations:
        command.add_argument(
            "--run-time",
            type=_parse_timestamp,
            default=datetime.now().replace(microsecond=0),
            help="plant clock time, such as '2021-04-15 12:00'; default: now",
        )
    if "period" in annotations:
        command.add_argument(
            "--period",
            type=_parse_period,
            help="such as 2021-04-01..2021-04-07; default: all dates",
        )
    command.add_argument(
        "--log-dir", type=Path, help="also log to one file per date and command"
    )
    command.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    return command


def _parse_folder(text: str) -> str:
    if text.startswith(DATABASE_PREFIX):
        raise argparse.ArgumentTypeError("this command needs a folder here")
    return text


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a whole number that is not negative")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError("give the plant's clock time, without a zone")
    return timestamp


def _parse_period(text: str) -> Period:
    first, _, last = text.partition("..")
    try:
        period = Period.of_days(
            date.fromisoformat(first), date.fromisoformat(last or first)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if period.end <= period.start:
        raise argparse.ArgumentTypeError("the period ends before it starts")
    return period


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
