"""Argument definitions for the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from triplake import queries
from triplake.cli import commands
from triplake.functions.clock import is_month
from triplake.operators.marts import MARTS
from triplake.rulesets import ANOMALY_RULESET, COMPLETENESS_RULESET, RULESETS
from triplake.schemas import ALL_MONTHS, YELLOW, ZONE_LOOKUP
from triplake.sources.tables import APPEND, LOAD_MODES
from triplake.sources.web import LiveSite

AddArgument = Callable[..., object]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected subcommand's handler as ``run``."""
    parser = ArgumentParser(
        prog="triplake", description="Fill and maintain a lake of taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[AddArgument], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser

    add_command("setup", commands.setup, _add_lake_options, _add_source_options)

    add = add_command(
        "ingest-trips",
        commands.ingest_trips,
        _add_lake_options,
        _add_web_options,
        _add_report_options,
    ).add_argument
    add("--page-url", required=True)
    add("--trip-type", default=YELLOW)
    add("--year", required=True)
    add("--month", help="two digits (default: the whole year)")

    add = add_command(
        "ingest-zones",
        commands.ingest_zones,
        _add_lake_options,
        _add_web_options,
        _add_report_options,
    ).add_argument
    add("--lookup-url", required=True)
    add("--archive-url", required=True)
    add("--shape-prefix", default="shapefiles")

    add_command("problems", commands.problems, _add_lake_options, _add_report_options)
    add_command(
        "load-zones", commands.load_zones, _add_lake_options, _add_source_options
    )

    add = add_command(
        "trusted",
        commands.load_month,
        _add_lake_options,
        _add_source_options,
        _add_zone_options,
        _add_table_options,
        _add_mode_option,
    ).add_argument
    add("--month", type=_parse_month, required=True, help="YYYY-MM")

    add = add_command(
        "backfill",
        commands.backfill,
        _add_lake_options,
        _add_source_options,
        _add_zone_options,
        _add_table_options,
    ).add_argument
    add("--through", type=_parse_month, help="the last month to load in this run")
    add("--months-per-commit", type=int, default=12)

    add = add_command(
        "deliver",
        commands.deliver,
        _add_lake_options,
        _add_table_options,
        _add_month_option,
        _add_mode_option,
    ).add_argument
    add("--marts", default=",".join(MARTS), help="comma-separated (default: all three)")

    add = add_command(
        "build-year",
        commands.build_year,
        _add_lake_options,
        _add_web_options,
        _add_zone_options,
        _add_report_options,
    ).add_argument
    add("--page-urls", nargs="+", required=True)
    add("--year", required=True)

    add = add_command(
        "quality",
        commands.quality,
        _add_lake_options,
        _add_table_options,
        _add_month_option,
        _add_report_options,
    ).add_argument
    add(
        "--rulesets",
        nargs="+",
        choices=RULESETS,
        default=[COMPLETENESS_RULESET.name, ANOMALY_RULESET.name],
    )

    add_command(
        "quarantine",
        commands.quarantine,
        _add_lake_options,
        _add_table_options,
        _add_month_option,
    )
    add_command(
        "compact",
        commands.compact,
        _add_lake_options,
        _add_table_options,
        _add_month_option,
        _add_report_options,
    )

    add = add_command(
        "stream", commands.stream, _add_lake_options, _add_zone_options
    ).add_argument
    add("job", choices=commands.STREAMS)
    add("--feed", required=True, help="the folder in which files arrive")
    add(
        "--checkpoints",
        required=True,
        help="the shared folder in which progress is saved",
    )
    add(
        "--interval",
        help="such as '1 minute' (default: work off what has arrived and stop)",
    )
    add("--max-bytes-per-batch", type=int)

    add = add_command(
        "profile",
        commands.profile,
        _add_lake_options,
        _add_source_options,
        _add_report_options,
    ).add_argument
    add("--trip-type", default=YELLOW)
    add(
        "--months",
        type=_parse_month,
        nargs="+",
        help="YYYY-MM (default: all that have landed)",
    )

    add = add_command(
        "sql", commands.sql, _add_lake_options, _add_source_options, _add_report_options
    ).add_argument
    add("text")
    _add_key_value_option(
        add, "--input", "a table for the query, such as trips=yellow_tripdata"
    )
    _add_key_value_option(add, "--argument", "a text value for the query")

    _add_query_parsers(add_command("query", commands.query))
    return parser


def _add_query_parsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="query", metavar="NAME", required=True)
    for name, query in queries.discover_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        add = subparsers.add_parser(
            name, help=summary, description=query.__doc__
        ).add_argument
        add("--data-dir", required=True, help="the folder of input tables")
        _add_report_options(add)


def _add_lake_options(add: AddArgument) -> None:
    add("--lake", required=True, help="the folder that holds the three layers")
    add(
        "--name",
        default="trips",
        help="the stem of the database names (default: %(default)s)",
    )
    add("--prefix", help="the publisher's folder in the raw layer (default: the name)")
    for layer in commands.LAYERS:
        add(f"--{layer}-folder", help=f"keep the {layer} layer here instead")
        add(f"--{layer}-database", help=f"another name for the {layer} database")


def _add_web_options(add: AddArgument) -> None:
    _add_key_value_option(add, "--header", "a request header, such as User-Agent=...")
    add(
        "--attempts",
        type=int,
        default=LiveSite.attempts,
        help="how often to try a request",
    )
    add(
        "--schemes",
        nargs="+",
        default=LiveSite.schemes,
        help="the kinds of URL to follow",
    )


def _add_source_options(add: AddArgument) -> None:
    add(
        "--source-folder",
        help="the landed files (default: their folder below the prefix)",
    )


def _add_table_options(add: AddArgument) -> None:
    add("--trip-type", choices=commands.FIELD_MAPPINGS, default=YELLOW)
    add("--table", help="the trusted table (default: the trip type)")


def _add_zone_options(add: AddArgument) -> None:
    add("--zone-table", default=ZONE_LOOKUP, help="a trusted table, or database.table")


def _add_month_option(add: AddArgument) -> None:
    def parse_month_or_all(text: str) -> str:
        return text if text == ALL_MONTHS else _parse_month(text)

    add(
        "--month",
        type=parse_month_or_all,
        default=ALL_MONTHS,
        help="YYYY-MM (default: %(default)s, for all months)",
    )


def _add_mode_option(add: AddArgument) -> None:
    add(
        "--mode",
        choices=LOAD_MODES,
        default=APPEND,
        help="what a rerun does (default: %(default)s)",
    )


def _add_report_options(add: AddArgument) -> None:
    add("--output", help="write the whole result to this new folder as Parquet")
    add("--show", type=int, default=100, help="otherwise, how many rows of it to print")


def _add_key_value_option(add: AddArgument, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not (name and separator):
            raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
        return name, value

    add(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_month(text: str) -> str:
    if not is_month(text):
        raise ArgumentTypeError(f"expected YYYY-MM, got {text!r}")
    return text
