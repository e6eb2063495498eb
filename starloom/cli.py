"""Command-line interface. See `python -m starloom --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest import csv_drops, json_landing
from starloom.maintenance import erasure, facts, incremental
from starloom.plans import deliveries, junction, snowflake, star
from starloom.plans.loading import Mode
from starloom.quality import integrity
from starloom.session import build_session
from starloom.sources.extracts import RetailFiles, ShopFiles
from starloom.sources.lines import (
    FILE_ORDER,
    read_feed_lines,
    read_lines,
    read_whole_files,
)
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse

_QUERY_PACKAGES = (
    "plans",
    "ingest",
    "maintenance",
    "quality",
    "reports",
    "mining",
    "learning",
)
_FOREIGN_KEYS = {
    "star": star.LINKS,
    "snowflake": snowflake.LINKS,
    "junction": junction.FOREIGN_KEYS,
}
_APPEND_HANDLERS = {
    "star": deliveries.append_to_star,
    "snowflake": deliveries.append_to_snowflake,
}


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = [
        import_module(f"starloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate results."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    with scratch_scope():
        options.run(spark, options)


def _migrate_star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate the retail CSV exports into a star schema."""
    star.migrate(
        _build_retail_files(options),
        _build_warehouse(spark, options),
        options.mode,
        trial_rows=options.trial_rows,
        by_month=options.by_month,
    )


def _migrate_snowflake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate the retail CSV exports into a snowflake schema."""
    warehouse = _build_warehouse(spark, options)
    snowflake.migrate(
        _build_retail_files(options), warehouse, options.mode, by_month=options.by_month
    )


def _migrate_junction(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate the shop's JSON exports into header and junction fact tables."""
    paths = options.products, options.carts, options.users
    files = ShopFiles(*paths, options.detect_schema, options.time_format)
    warehouse = _build_warehouse(spark, options)
    junction.migrate(
        files, warehouse, options.mode, keep_unmasked=options.keep_unmasked
    )


def _append_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append whole CSV files with varying headers and column order, rejecting invalid files."""
    warehouse = _build_warehouse(spark, options)
    files = read_whole_files(
        spark, {feed: getattr(options, feed) for feed in deliveries.STAGING}
    )
    _APPEND_HANDLERS[options.model](files, warehouse)
    warehouse.read(deliveries.REFUSED).show(truncate=False)


def _erase_inactive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mask the PII of inactive customers in a star schema."""
    for folder in erasure.erase_inactive(
        _build_warehouse(spark, options), options.days
    ).earlier_copies:
        print(f"Delete this folder, which still holds erased values: {folder}")


def _append_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append incremental transaction CSVs to a snowflake schema, quarantining invalid lines."""
    warehouse = _build_warehouse(spark, options)
    lines = read_lines(spark, options.files)
    incremental.append_transactions(
        warehouse, csv_drops.ingest(warehouse, lines), FILE_ORDER
    )


def _restate_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert corrected transaction CSVs into a star schema, quarantining invalid lines."""
    warehouse = _build_warehouse(spark, options)
    lines = read_lines(spark, options.files)
    months = facts.upsert_transactions(
        warehouse, csv_drops.ingest(warehouse, lines), FILE_ORDER
    )
    months.orderBy("month_start").show(100)


def _land_json(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a feed's JSON objects into its raw table, quarantining invalid lines."""
    lines = read_feed_lines(spark, options.feed, options.files)
    json_landing.account(
        json_landing.land(_build_warehouse(spark, options), lines)
    ).show()


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the key integrity of an existing warehouse and fail on any violation."""
    integrity.verify(
        _build_warehouse(spark, options), _FOREIGN_KEYS[options.model]
    ).show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet extracts."""
    result = queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.location)


def _build_retail_files(options: argparse.Namespace) -> RetailFiles:
    return RetailFiles(
        options.customers,
        options.products,
        options.transactions,
        multiline=not options.single_line,
        missing=tuple(options.missing),
        time_format=options.time_format,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--database", required=True, help="the warehouse's name in the catalog"
    )
    warehouse_parser.add_argument(
        "--location", required=True, help="the folder that holds its files"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    load_parser.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.CREATE
    )
    load_parser.add_argument("--products", required=True)

    retail_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    retail_parser.add_argument("--customers", required=True)
    retail_parser.add_argument("--transactions", required=True)
    retail_parser.add_argument(
        "--by-month", action="store_true", help="partition the fact by month"
    )
    retail_parser.add_argument(
        "--time-format", help="a Spark datetime pattern, if times aren't ISO text"
    )
    retail_parser.add_argument(
        "--missing", nargs="*", default=(), help="values that stand for null"
    )
    retail_parser.add_argument(
        "--single-line",
        action="store_true",
        help="split files; no value holds a line break",
    )

    batch_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    batch_parser.add_argument("--files", required=True)

    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.split("=", 1),
        metavar="NAME=VALUE",
        help="a Spark setting that overrides the library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    star_parser = add_command("migrate-star", _migrate_star, retail_parser)
    star_parser.add_argument("--trial-rows", type=int, nargs="?", const=star.TRIAL_ROWS)
    add_command("migrate-snowflake", _migrate_snowflake, retail_parser)
    junction_parser = add_command("migrate-junction", _migrate_junction, load_parser)
    junction_parser.add_argument("--carts", required=True)
    junction_parser.add_argument("--users", required=True)
    junction_parser.add_argument("--keep-unmasked", action="store_true")
    junction_parser.add_argument(
        "--detect-schema", action="store_true", help="keep undeclared fields"
    )
    junction_parser.add_argument(
        "--time-format", help="a Spark datetime pattern for the carts' dates"
    )
    append_parser = add_command("append-delivery", _append_delivery, warehouse_parser)
    append_parser.add_argument("model", choices=list(_APPEND_HANDLERS))
    for feed in deliveries.STAGING:
        append_parser.add_argument(f"--{feed}", required=True)
    add_command("erase-inactive", _erase_inactive, warehouse_parser).add_argument(
        "--days", type=int, default=365
    )
    add_command("append-transactions", _append_transactions, batch_parser)
    add_command("restate-transactions", _restate_transactions, batch_parser)
    landing_parser = add_command("land-json", _land_json, batch_parser)
    landing_parser.add_argument("--feed", required=True, choices=list(json_landing.RAW))
    add_command("verify", _verify, warehouse_parser).add_argument(
        "model", choices=list(_FOREIGN_KEYS)
    )
    query_parser = add_command("query", _query)
    query_names = sorted(queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it, rows are shown"
    )
    return parser
