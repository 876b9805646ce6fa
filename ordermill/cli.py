"""The command line: ``python -m ordermill --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.plans.batch_run import (
    LOAD_MODES,
    StageFailed,
    run_batch,
    run_to_database,
)
from ordermill.plans.erasure import erase_customers
from ordermill.plans.views import VIEWS, publish_views, read_view
from ordermill.session import build_session
from ordermill.sinks.database import Database
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.manifest import read_manifest, read_source

_PACKAGES = (
    "sources",
    "cleaning",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = (import_module(f"ordermill.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), arguments.target, arguments.prefix)


def _build_database(arguments: argparse.Namespace) -> Database:
    return Database(_get_session(), arguments.url, connections=arguments.connections)


def _setup(arguments: argparse.Namespace) -> None:
    """Create the layers and landing tables where they are absent."""
    _build_warehouse(arguments).set_up()


def _run(arguments: argparse.Namespace) -> None:
    """Read, clean and load a manifest's files, then publish the views."""
    manifest = read_manifest(arguments.manifest)
    warehouse = _build_warehouse(arguments)
    if arguments.url:
        database = _build_database(arguments)
        run_to_database(
            manifest, database, warehouse, arguments.batch, arguments.skip_existing
        )
    else:
        run_batch(manifest, warehouse, arguments.batch, arguments.mode)


def _publish(arguments: argparse.Namespace) -> None:
    """Create or replace the views."""
    publish_views(_build_warehouse(arguments))


def _show(arguments: argparse.Namespace) -> None:
    """Print the first rows of a view."""
    warehouse = _build_warehouse(arguments)
    publish_views(warehouse)
    read_view(warehouse, arguments.view).show(truncate=False)


def _export(arguments: argparse.Namespace) -> None:
    """Append the landing tables to a relational database, and publish the views there."""
    warehouse = _build_warehouse(arguments)
    landed = {table.name: warehouse.landing(table).read() for table in warehouse.tables}
    _build_database(arguments).load(landed, arguments.skip_existing)
    _build_database(arguments).publish_views()


def _erase(arguments: argparse.Namespace) -> None:
    """Remove customers with their orders, and print the outdated folders left to delete."""
    requests = read_source(
        _get_session(), arguments.requests, StructType().add("email", "string")
    )
    for folder in erase_customers(_build_warehouse(arguments), requests):
        print(folder)


def _list(arguments: argparse.Namespace) -> None:
    """Name every query and say what it does."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run one query on a dataset folder."""
    query = discover_queries()[arguments.name]
    options = {"target": arguments.target} if arguments.target else {}
    if options and "target" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} writes nothing but its result; leave out --target"
        )
    result = query(_get_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill")
    commands = parser.add_subparsers(dest="command", required=True)
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, help="folder of the warehouse")
    target.add_argument("--prefix", default="", help="prefix for its catalog layers")
    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument("--connections", type=int, default=Database.connections)
    jdbc.add_argument(
        "--skip-existing", action="store_true", help="skip keys the database has"
    )

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(action=action)
        return added

    command(_setup, target)
    run = command(_run, target, jdbc)
    run.add_argument(
        "--manifest", required=True, help="JSON or YAML file that names the sources"
    )
    kind = run.add_mutually_exclusive_group()
    kind.add_argument(
        "--mode", choices=LOAD_MODES, default="quarantine", help="conflict handling"
    )
    kind.add_argument(
        "--url", help="JDBC URL of a database to load instead of the landing folder"
    )
    run.add_argument(
        "--batch", help="name of this batch; give it again to finish a stopped run"
    )
    command(_publish, target)
    command(_show, target).add_argument("view", choices=VIEWS)
    export = command(_export, target, jdbc)
    export.add_argument(
        "--url", required=True, help="JDBC URL of a PostgreSQL or Derby database"
    )
    erase = command(_erase, target)
    erase.add_argument(
        "--requests", required=True, help="CSV or JSON Lines file of emails"
    )
    command(_list)
    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder with the dataset's Parquet tables"
    )
    query.add_argument(
        "--output", help="new folder for the result; without it, print some rows"
    )
    query.add_argument(
        "--target", help="new folder for the query's tables, rejects and reports"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except StageFailed:
        return 1
    return 0
