"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from keelbook.catalog import BUSINESS, Catalog
from keelbook.errors import KeelbookError
from keelbook.jobs import (
    archives,
    billing,
    customers,
    databases,
    deployments,
    documents,
    exports,
    fleet,
    history,
    hours,
    imports,
    inserts,
    intake,
    integrity,
    loans,
    merges,
    models,
    profiles,
    streams,
    upkeep,
    views,
)
from keelbook.session import get_session
from keelbook.sources.jdbc import JdbcDatabase

SYNC_MODULES = (
    exports,
    intake,
    merges,
    imports,
    deployments,
    inserts,
    archives,
    integrity,
    history,
    databases,
    upkeep,
)
REPORT_MODULES = (
    fleet,
    hours,
    billing,
    loans,
    customers,
    documents,
    profiles,
    models,
    streams,
    views,
)
MODULES = (*SYNC_MODULES, *REPORT_MODULES)
MAX_DISPLAY_ROWS = 30

OPTION_HELP = {
    "source": "a folder of Parquet tables",
    "out": "a new output folder, or that of a run to resume",
    "folder": "a folder of snapshot files to read instead of the source's file table",
    "file_table": "the source's table that has one row per snapshot file",
    "condition": "SQL that chooses rows of the start table",
    "snapshot": "the number of the snapshot in the file table",
    "current": "the number of the snapshot that holds the present state",
    "file_filter": "wildcards that a file's name must fit",
    "pattern": "a regular expression that finds the groups 'schema' and 'table' in a path",
    "recursive": "look into subfolders",
    "name_pattern": "the name of a table's data set",
    "write_empty": "write an empty array for an empty table, so that an import empties its target",
    "add_missing": "insert the rows that only the snapshot has",
    "cleanup": "delete the rows that the snapshot lacks",
    "refuse_orphans": "publish nothing if a foreign key to or from a changed table lacks a parent",
    "refuse_repeated_keys": "publish nothing if a changed table repeats a unique key",
    "reuse_ids": "number from the highest id present, not from the highest that the table ever held",
    "arrived_before": "take only the files that were written before this moment",
    "compare": "'loose' overlooks case, trailing spaces and changes to or from null",
    "merge_key": "match rows on these columns instead of the declared key",
    "update_columns": "compare and overwrite only these columns",
    "catalog": "table declarations, as show-catalog prints them",
    "url": "the JDBC URL",
    "properties": "connection properties, such as user and password",
    "connections": "the most connections to open per table",
    "saturday_projects": "the projects whose weeks start on Saturday",
    "aligned": "let their Saturdays open the next week",
    "after": "count only the car costs after this moment",
    "score_from": "learn from the rows before this date and score the others",
}

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Catalog: lambda path: Catalog.from_json(Path(path).read_text("utf-8")),
    Mapping: lambda path: json.loads(Path(path).read_text("utf-8")),
}


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions in `modules` that return a DataFrame."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_") and get_type_hints(job)["return"] is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelbook", description="Run a Keelbook job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    if databases in modules:
        show_parser = subparsers.add_parser(
            "show-catalog",
            help="Print table declarations in the form that --catalog reads.",
        )
        show_parser.add_argument(
            "--url", help="describe this JDBC database instead of the built-in tables"
        )
        show_parser.add_argument(
            "--properties", type=_CONVERTERS[Mapping], metavar="JSON_FILE"
        )
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(job_parser, parameter, type_hints[parameter.name])
        job_parser.add_argument(
            "--result",
            help="write the returned rows to this new Parquet folder instead of showing some",
        )
        job_parser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> int:
    """Run the requested command from the job `modules` and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    command = options.pop("command")
    if command == "show-catalog":
        catalog = (
            Catalog(JdbcDatabase(get_session(), **options).tables())
            if options["url"]
            else BUSINESS
        )
        print(catalog.to_json())
        return 0
    result_path = options.pop("result")
    spark = get_session(options.pop("master"))
    try:
        result_df = discover_jobs(modules)[command](spark, **options)
    except KeelbookError as error:
        print(f"keelbook {command}: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    if get_origin(type_hint) is UnionType:
        (type_hint,) = set(get_args(type_hint)) - {NoneType}
    arg_type = get_origin(type_hint) or type_hint
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif arg_type is Literal:
        kwargs = {"choices": get_args(type_hint)}
    elif arg_type is Sequence:
        kwargs = {"nargs": "*", "type": get_args(type_hint)[0]}
    else:
        kwargs = {
            "type": _CONVERTERS.get(arg_type, arg_type),
            "metavar": "JSON_FILE" if arg_type in (Catalog, Mapping) else None,
        }

    required = parameter.default is inspect.Parameter.empty
    show_default = (
        not required and arg_type is not Catalog and parameter.default not in (None, ())
    )
    help_parts = [
        OPTION_HELP.get(parameter.name),
        f"(default: {parameter.default})" if show_default else None,
    ]
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=" ".join(filter(None, help_parts)),
        **kwargs,
    )
