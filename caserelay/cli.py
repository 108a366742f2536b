"""Command-line interface to run a job or a single sync cycle against files or the database."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from caserelay.catalog import all_jobs
from caserelay.functions.times import as_utc, utc_now
from caserelay.plans.cycles.database import sync_database
from caserelay.session import build_session
from caserelay.sources.database import Database
from caserelay.streaming.runner import Cadence
from caserelay.streaming.sending import consume_outbox
from caserelay.sync.delivery import MIN_ATTEMPT_TIME, SHIFT_TIME, Sender
from caserelay.sync.dispatcher import BATCH_SIZE
from caserelay.sync.endpoints import Endpoint, HttpEndpoint
from caserelay.sync.service import DISPATCHER, WORKER, run_service
from caserelay.workspace import Workspace

# A database cycle sends a snapshot taken at claim time, so a case updated later must remain due.
CLAIMED_AT_COLUMN = "claimed_at"


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` pair."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ValueError("expected NAME=VALUE")
    return name, value


def properties_file(path: str) -> dict[str, str]:
    """Read ``NAME=VALUE`` properties from a file, keeping passwords off the command line."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(assignment(line) for line in lines if line and not line.startswith("#"))


# Parsers for ``--set NAME=VALUE`` values, keyed by the job parameter's type annotation.
SETTING_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    int | None: int,
    bool: lambda text: ["false", "true"].index(text) == 1,
    Sequence[str]: lambda text: text.split(","),
    datetime: lambda text: as_utc(datetime.fromisoformat(text)),
    timedelta: seconds,
    timedelta | None: seconds,
    Endpoint | None: HttpEndpoint,
    Sender | None: lambda url: Sender(HttpEndpoint(url)),
    Cadence: lambda text: Cadence(follow=True, interval=seconds(text)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "run":
        try:
            arguments.settings = parse_settings(
                all_jobs()[arguments.job], arguments.set
            )
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.carry_out(arguments)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="caserelay", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], summary: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary)
        command_parser.set_defaults(carry_out=handler)
        return command_parser

    add_command("list", _list_jobs, "list the jobs")
    run = add_command("run", _run_job, "run one job")
    dispatcher = add_command(DISPATCHER, _run_dispatcher, "queue and claim due cases")
    worker = add_command(WORKER, _run_worker, "send what the dispatcher has queued")
    database = add_command(
        "database", _run_on_database, "claim and send the database's due cases"
    )

    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a setting"
    )
    run.add_argument(
        "--output", help="a new folder for the result; otherwise its start is shown"
    )
    worker.add_argument(
        "--follow", type=seconds, help="keep looking, every so many seconds"
    )
    _add_database_options(database)

    for subparser in (run, dispatcher, worker):
        subparser.add_argument(
            "--data", required=True, help="the folder of the source tables"
        )
        subparser.add_argument(
            "--work", required=subparser is not run, help="the store's folder"
        )
    for subparser in (dispatcher, database):
        subparser.add_argument(
            "--batch-size", type=int, default=BATCH_SIZE, help="0 for no limit"
        )
    for subparser in (worker, database):
        _add_sender_options(subparser)
    return parser


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into job kwargs. ``now`` defaults to the current UTC time."""
    parsers = {
        name: SETTING_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in SETTING_PARSERS
    }
    settings = {"now": utc_now()} if "now" in parsers else {}
    for name, text in map(assignment, assignments):
        if name not in parsers:
            valid_names = ", ".join(parsers) or "none"
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; its settings: {valid_names}"
            )
        settings[name] = parsers[name](text)
    return settings


def _add_sender_options(parser: ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option("--endpoint", required=True, type=HttpEndpoint, help="the SOAP address")
    add_option("--workers", type=int, default=1, help="calls under way at any time")
    add_option("--min-seconds", type=seconds, default=MIN_ATTEMPT_TIME, help="per call")
    add_option(
        "--commit-every",
        type=int,
        default=SHIFT_TIME,
        help="calls per worker; 0 for all",
    )
    add_option("--verbatim", action="store_true", help="do not escape markup in values")


def _add_database_options(parser: ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option("--url", required=True, help="the JDBC address")
    add_option(
        "--properties",
        type=properties_file,
        default={},
        help="a file of JDBC properties",
    )
    add_option(
        "--connections", type=int, default=Database.connections, help="per table"
    )
    add_option(
        "--key-type", default=Database.key_type, help="the SQL type of a case's id"
    )
    add_option(
        "--column",
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=THEIRS",
        help="the database's name for a column",
    )
    add_option("--work", help="a folder that keeps each cycle's copy and outcomes")


def _list_jobs(_: Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Namespace) -> None:
    job = all_jobs()[arguments.job]
    result_df = job(
        build_session(), arguments.data, arguments.work, **arguments.settings
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_dispatcher(arguments: Namespace) -> None:
    workspace = _get_validated_workspace(arguments)
    queued_count = run_service(
        DISPATCHER, workspace, batch_size=arguments.batch_size or None
    )
    print(f"{queued_count} messages queued")


def _run_worker(arguments: Namespace) -> None:
    workspace = _get_validated_workspace(arguments)
    sender = _build_sender(arguments)
    if arguments.follow:
        consume_outbox(
            workspace, sender, Cadence(follow=True, interval=arguments.follow)
        )
    else:
        print(f"{run_service(WORKER, workspace, sender=sender)} messages handled")


def _run_on_database(arguments: Namespace) -> None:
    database = Database(
        build_session(),
        arguments.url,
        arguments.properties,
        arguments.connections,
        dict(arguments.column),
        arguments.key_type,
    )
    outcomes_df = sync_database(
        database,
        _build_sender(arguments),
        utc_now(),
        arguments.batch_size or None,
        arguments.work,
        CLAIMED_AT_COLUMN,
    )
    print(f"{outcomes_df.count()} cases sent")


def _get_validated_workspace(arguments: Namespace) -> Workspace:
    workspace = Workspace(build_session(), arguments.data, arguments.work)
    # A column missing from the source files would be read as null and sent as an empty value.
    for table_name in ("voc_master", "voc_mapping", "voc_tracking"):
        workspace.source.verify(table_name)
    return workspace


def _build_sender(arguments: Namespace) -> Sender:
    return Sender(
        arguments.endpoint,
        arguments.min_seconds,
        arguments.workers,
        escape=not arguments.verbatim,
        commit_every=arguments.commit_every or None,
    )
