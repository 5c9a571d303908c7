"""Command-line interface: run a query, publish or load tables, or stream from an inbox."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from topcut.catalog import QUERIES, QUERIES_BY_SUBJECT
from topcut.plans.breakdowns.circuits import publish_circuit_reports
from topcut.plans.dashboard.finishes import publish_finishes
from topcut.plans.dashboard.refresh import publish_dashboard
from topcut.plans.loading.corrections import merge_corrections
from topcut.plans.loading.deck_ids import upsert_decks
from topcut.plans.loading.history import publish_history
from topcut.plans.loading.incremental import catch_up
from topcut.plans.loading.nightly import refresh_all
from topcut.plans.loading.refined import load_sheets
from topcut.plans.loading.sheets import validate_sheets
from topcut.session import build_session
from topcut.sources.outputs import OutputFolder
from topcut.sources.tables import Source
from topcut.streaming.careers import follow_qualifiers, follow_runs
from topcut.streaming.landing import follow_corrections, follow_finishes
from topcut.streaming.performance import follow_report, follow_weeks

PUBLISHERS = {
    "dashboard": publish_dashboard,
    "finishes": publish_finishes,
    "circuits": publish_circuit_reports,
    "validation": validate_sheets,
    "tallies": catch_up,
    "history": publish_history,
}
LOADERS = {
    "sheets": load_sheets,
    "decks": upsert_decks,
    "corrections": merge_corrections,
    "nightly": refresh_all,
}
INGEST_STREAMS = {"results": follow_finishes, "corrections": follow_corrections}
AGGREGATE_STREAMS = {
    "report": follow_report,
    "weeks": follow_weeks,
    "qualifiers": follow_qualifiers,
    "runs": follow_runs,
}

FOLDER_HELP = {
    "source": "folder of source tables, or the output of a load",
    "output": "folder of published tables",
    "inbox": "folder in which Parquet files arrive",
    "to": "folder to create for the result",
}


def _list(_: argparse.Namespace) -> None:
    """List the queries and what each returns."""
    for subject, queries in QUERIES_BY_SUBJECT.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:32}{inspect.getdoc(query)}")


def _show(options: argparse.Namespace) -> None:
    """Run a query and print its first rows."""
    QUERIES[options.name](build_session(), options.source).show(
        options.rows, truncate=48
    )


def _export(options: argparse.Namespace) -> None:
    """Run a query and write all its rows as Parquet, CSV or JSON."""
    writer = QUERIES[options.name](build_session(), options.source).write
    if options.format == "csv":
        writer = writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(options.to, format=options.format)


def _publish(options: argparse.Namespace) -> None:
    """Refresh the dashboard or other tables derived from the source."""
    _print_tables(
        PUBLISHERS[options.name](build_session(), options.source, options.output)
    )


def _load(options: argparse.Namespace) -> None:
    """Publish a copy of the source with sheets, new decks, corrections or all of them loaded."""
    loader = LOADERS[options.name]
    _print_tables(loader(build_session(), options.source, options.output, options.feed))


def _land(options: argparse.Namespace) -> None:
    """Incrementally ingest and deduplicate finishes or corrections from an inbox."""
    output = OutputFolder(build_session(), options.output)
    INGEST_STREAMS[options.name](options.inbox, output)
    _print_tables(output)


def _follow(options: argparse.Namespace) -> None:
    """Update deck aggregates with results that have arrived in an inbox since the last run."""
    output = OutputFolder(build_session(), options.output)
    AGGREGATE_STREAMS[options.name](
        options.inbox, output, Source(output.spark, options.source).decks
    )
    _print_tables(output)


def _read(options: argparse.Namespace) -> None:
    """Print the first rows of a published table, or list the tables."""
    output = OutputFolder(build_session(), options.output)
    if options.table:
        output.read(options.table).show(options.rows, truncate=48)
    else:
        _print_tables(output)


def _locate(options: argparse.Namespace) -> None:
    """Print the current Parquet folders of a published table, for other tools to read."""
    for folder in OutputFolder(build_session(), options.output).locate(options.table):
        print(folder)


def _superseded(options: argparse.Namespace) -> None:
    """List the output subfolders that are no longer referenced by any published table."""
    for folder in OutputFolder(build_session(), options.output).superseded():
        print(folder)


def _print_tables(output: OutputFolder) -> None:
    print(f"Tables in {output.path}: {', '.join(output.tables()) or 'none'}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="topcut", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=FOLDER_HELP[folder]
            )
        return subparser

    add_command("list", _list)
    show = add_command("show", _show, "source")
    export = add_command("export", _export, "source", "to")
    export.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    for query_parser in (show, export):
        query_parser.add_argument(
            "name", choices=QUERIES, metavar="query", help="see: topcut list"
        )

    add_command("publish", _publish, "source", "output").add_argument(
        "name", choices=PUBLISHERS
    )
    load = add_command("load", _load, "source", "output")
    load.add_argument("name", choices=LOADERS)
    load.add_argument(
        "--feed", metavar="DIR", help="folder of the new rows, if not the source"
    )
    add_command("land", _land, "inbox", "output").add_argument(
        "name", choices=INGEST_STREAMS
    )
    add_command("follow", _follow, "inbox", "source", "output").add_argument(
        "name", choices=AGGREGATE_STREAMS
    )

    read = add_command("read", _read, "output")
    read.add_argument("table", nargs="?")
    for preview_parser in (show, read):
        preview_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    add_command("locate", _locate, "output").add_argument("table")
    add_command("superseded", _superseded, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. A missing table or column prints a one-line error and returns exit code 1."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        options.run(options)
    except (FileNotFoundError, KeyError) as error:
        print(f"topcut: {error.args[0]}", file=sys.stderr)
        return 1
    return 0
