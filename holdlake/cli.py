"""CLI entry point: argument parsing and exit codes for schedulers."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from holdlake import commands
from holdlake.errors import HoldlakeError
from holdlake.registry import describe_queries, option_name, discover_queries
from holdlake.scratch import new_scratch_path, scratch_scope
from holdlake.session import build_session

log = logging.getLogger("holdlake")

EXIT_REFUSED = 2
EXIT_FAILED = 3

_FLAG = {"action": "store_true"}
_ARGUMENTS = {
    "lake": {"help": "the lake's folder"},
    "data": {"help": "the folder of input tables; a lake's folder supplies its store"},
    "source": {"help": "the folder in which the live system leaves its files"},
    "out": {"help": "the folder to write to"},
    "table": {"help": "a Parquet table with the store's twelve columns"},
    "dump": {"help": "a text file, or a folder of them"},
    "statement": {
        "help": "Spark SQL over hold_history, checkouts, catalog_copies and others"
    },
    "feeds": {"help": "the folder with the subfolders holds, checkouts and lines"},
    "day": {"type": int, "help": "yyyymmdd"},
    "milestone": {"help": "yyyymmdd or yyyy-mm-dd"},
    "period": {"help": "yyyymmdd,yyyymmdd"},
    "live_table": {"choices": commands.LIVE_TABLES},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of those below",
    },
    "--period": {"help": "the days to cover: yyyymmdd,yyyymmdd"},
    "--run-day": {"help": "the day to take for today"},
    "--milestone": {"help": "the last batch date that a purge removes"},
    "--purged-through": {"help": "the milestone of the last purge"},
    "--built-through": {"help": "the last batch date of a summary's first build"},
    "--first-test-batch": {"help": "the first batch date that a model is judged on"},
    "--last-known-day": {"help": "the last day that a forecast learns from"},
    "--first-year": {"type": int, "help": "the first year to cover"},
    "--last-year": {"type": int, "help": "the last year to cover"},
    "--analyses": {
        **_FLAG,
        "help": "write hold share, turnover and waits instead of the reports",
    },
    "--every": {
        "help": "keep running, say every '10 minutes'; else stop once caught up"
    },
    "--save": {"help": "a new folder for the whole result, as Parquet"},
    "--replace": {**_FLAG, "help": "empty an existing store"},
    "--yes": {**_FLAG, "help": "confirm the purge"},
    "--full-codes": {
        **_FLAG,
        "help": "never clip this lake's codes; later jobs remember it",
    },
    "--whole-end-day": {
        **_FLAG,
        "help": "count the last day beyond its first midnight",
    },
}
_COMMANDS = {
    "create": (commands.create, "lake", "--replace", "--full-codes"),
    "insert": (commands.insert, "lake", "table"),
    "import": (commands.import_dump, "lake", "dump"),
    "extract": (commands.extract_day, "data", "day", "out"),
    "fetch": (commands.fetch, "lake", "source"),
    "load": (commands.load_landed, "lake", "--full-codes"),
    "nightly": (commands.run_nightly, "lake", "source", "--full-codes"),
    "watch": (commands.watch, "lake", "--every", "--full-codes"),
    "archive": (commands.archive_landed, "lake"),
    "unpack": (commands.unpack, "lake", "out"),
    "rebuild": (commands.rebuild, "lake"),
    "repair": (commands.repair, "lake", "milestone"),
    "purge": (commands.purge_batches, "lake", "milestone", "--yes"),
    "undo-purges": (commands.undo_purges, "lake"),
    "cluster": (commands.cluster, "lake", "out"),
    "recover-codes": (commands.recover_codes, "data", "out"),
    "dump": (commands.dump, "lake", "out"),
    "status": (commands.status, "lake"),
    "holds-report": (commands.holds_report, "data", "period", "out"),
    "checkouts-report": (
        commands.checkouts_report,
        "data",
        "period",
        "out",
        "--whole-end-day",
    ),
    "requests": (commands.answer_requests, "data", "out", "--analyses"),
    "follow": (
        commands.follow,
        "live_table",
        "data",
        "feeds",
        "out",
        "--period",
        "--every",
    ),
    "query": (
        commands.query,
        "name",
        "data",
        "--save",
        *map(option_name, commands.QUERY_OPTIONS),
    ),
    "sql": (commands.sql, "data", "statement", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="holdlake",
        description="Load, keep and report on a library system's hold history.",
        epilog="Exit status: 0 done, 1 files or requests need mending, 2 refused, 3 failed",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=describe_queries() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a session if ``spark`` is not given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        session = spark or build_session(args.local)
        with scratch_scope(session):
            if spark is None:
                session.sparkContext.setCheckpointDir(
                    new_scratch_path(session, "checkpoints")
                )
            return args.command(session, args) or 0
    except (HoldlakeError, AnalysisException) as exc:
        print(f"holdlake: {exc}", file=sys.stderr)
        return EXIT_REFUSED
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would read as "files need repair".
        log.exception("the job failed; it is safe to run it again")
        return EXIT_FAILED
