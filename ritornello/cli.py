"""Command-line interface: one subcommand per built-in query, with an option for each keyword-only parameter."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ritornello.queries import (
    audits,
    billing,
    churn,
    cohorts,
    loads,
    models,
    risk,
    streams,
    terms,
    usage,
)
from ritornello.session import build_session

Query = Callable[..., DataFrame]


def discover_commands(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = discover_commands(
    loads, audits, terms, billing, cohorts, churn, risk, usage, models, streams
)


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = COMMANDS
) -> None:
    """Run a subcommand. Exit with a one-line error message on invalid options or missing input."""
    args = build_parser(queries).parse_args(argv)
    query = queries[args.command]
    try:
        kwargs = build_query_kwargs(query, args)
        result_df = query(build_session(args.master), args.data_dir, **kwargs)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"ritornello {args.command}: error: {error}") from error
    if args.export:
        result_df.write.save(args.export, format=args.format, header=True)
    else:
        result_df.show(args.show, truncate=False)


def build_parser(queries: Mapping[str, Query] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ritornello", description="Subscription analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print (default: 40)",
        )
        subparser.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json", "orc"], default="parquet"
        )
        for param in _get_keyword_params(query):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def build_query_kwargs(query: Query, args: argparse.Namespace) -> dict[str, object]:
    """Build the query's keyword arguments. Dataclasses such as `Segment` are assembled from their per-field options."""

    def resolve_value(param: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(param.default):
            return getattr(args, param.name)
        fields = {
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(param.default)
        }
        return dataclasses.replace(param.default, **fields)

    return {param.name: resolve_value(param) for param in _get_keyword_params(query)}


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def _get_keyword_params(query: Query) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": iso_date if value_type is date else value_type,
            "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
