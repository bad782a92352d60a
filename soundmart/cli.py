"""Command-line interface. Each subcommand's arguments are derived from a function signature in `soundmart.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from soundmart import commands, registry
from soundmart.defaults import REPORT_END, REPORT_START
from soundmart.session import build_session
from soundmart.tables import SNAPSHOT_TABLES

COMMANDS = (
    commands.generate,
    commands.attach,
    commands.ingest,
    commands.stage,
    commands.upsert,
    commands.replay,
    commands.load_star,
    commands.load_plays,
    commands.merge_plays,
    commands.merge_emails,
    commands.refresh_dimensions,
    commands.merge_payments,
    commands.publish_reports,
    commands.top_tracks,
    commands.audit,
    commands.erase,
    commands.refresh,
    commands.export,
    commands.changes,
    commands.extract,
    commands.stream,
    commands.query,
    commands.sql,
    commands.show,
    commands.compact,
)

MAX_DISPLAY_ROWS = 50

_POSITIONALS = {
    "name": {
        "choices": registry.QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
    "table": {
        "choices": [*registry.TABLES, *registry.CHANGELOGS],
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a query in Spark SQL"},
    "job": {
        "choices": commands.STREAMS,
        "help": "the feed to follow and the tables to keep",
    },
}
_OPTIONS = {
    "delivery": {
        "required": True,
        "help": "folder of CSV files, each named after its table",
    },
    "since": {"required": True, "help": "folder of an earlier CSV export"},
    "snapshot": {
        "required": True,
        "help": "folder with a <table>.parquet file or folder for each table",
    },
    "source": {"required": True, "help": "store, snapshot or JDBC URL to read"},
    "target": {
        "required": True,
        "help": "store to write; insert-only loads also take a JDBC URL",
    },
    "output": {"required": True, "help": "folder to write"},
    "warehouse": {
        "required": True,
        "help": "folder of the operational, star and reports stores",
    },
    "calls": {"required": True, "help": "Parquet file or folder of routine calls"},
    "users": {
        "required": True,
        "help": "Parquet file or folder with the column userid",
    },
    "batch": {"required": True, "help": "Parquet file or folder of the new rows"},
    "as_of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD (default: today)",
    },
    "start": {
        "type": date.fromisoformat,
        "default": REPORT_START,
        "help": "top tracks from (default: %(default)s)",
    },
    "end": {
        "type": date.fromisoformat,
        "default": REPORT_END,
        "help": "top tracks up to (default: %(default)s)",
    },
    "limit": {
        "type": int,
        "default": 10,
        "help": "number of tracks (default: %(default)s)",
    },
    "strict": {
        "action": "store_true",
        "help": "fail a table's load if any of its records is refused",
    },
    "by_name": {
        "action": "store_true",
        "help": "bind fields by the files' headers rather than by position",
    },
    "tables": {
        "nargs": "+",
        "choices": registry.TABLES,
        "metavar": "TABLE",
        "default": [table.name for table in SNAPSHOT_TABLES],
        "help": "default: %(default)s",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "save_to": {
        "help": "new folder for the whole result as Parquet, instead of printing its first rows"
    },
    "scale": {
        "type": float,
        "default": 1.0,
        "help": "hundreds of users (default: %(default)s)",
    },
    "seed": {
        "type": int,
        "default": 0,
        "help": "the same seed gives the same rows (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "soundmart", description="A Spark warehouse for a music-streaming service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        if command is commands.query:
            subparser.epilog, subparser.formatter_class = (
                _format_query_list(),
                argparse.RawDescriptionHelpFormatter,
            )
        for name in list(inspect.signature(command).parameters)[1:]:
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            else:
                subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its report. Exceptions propagate, so failures exit with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("soundmart").setLevel(logging.INFO)
    report = args.pop("command")(spark or build_session(), **args)
    if report is not None:
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in registry.QUERIES.items()
    )
