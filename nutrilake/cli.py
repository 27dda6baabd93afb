"""Load, group and inspect child-nutrition visit records with Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from nutrilake.catalog import QUERIES
from nutrilake.plans.compaction import run_compaction
from nutrilake.plans.documents import sync_collections
from nutrilake.plans.grouping import build_grouping_report, run_grouping
from nutrilake.plans.load import REPORT_COLUMNS, read_load_report, run_load
from nutrilake.plans.migration import run_migration
from nutrilake.plans.refresh import run_refresh
from nutrilake.plans.withdrawal import RETIROS, run_withdrawal
from nutrilake.reports.release import publish_protected_counts
from nutrilake.session import build_session
from nutrilake.sources.csv_files import read_csv_folder
from nutrilake.sources.landing import Landing, read_landing, write_landing
from nutrilake.sources.mongodb import MongoDatabase
from nutrilake.sources.store import Store, read_store
from nutrilake.sources.workbooks import read_workbook_folder
from nutrilake.streaming.cases import update_child_status, update_monthly_cases
from nutrilake.streaming.groups import update_group_counts
from nutrilake.streaming.load import load_arrivals

INPUT_READERS = {
    "xlsx": read_workbook_folder,
    "csv": read_csv_folder,
    "tables": read_landing,
}
MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
    "--input": {
        "required": True,
        "help": "folder with the landed files or landing tables",
    },
    "--format": {
        "choices": INPUT_READERS,
        "default": "xlsx",
        "help": "what the input folder holds (default: xlsx)",
    },
    "--pattern": {
        "help": "names of the files to load (default: *.csv for csv, otherwise *.xlsx)"
    },
    "--store": {"required": True, "help": "folder of the store"},
    "--steps": {
        "type": int,
        "default": 1,
        "help": "publish the files in this many parts (default: 1)",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the files that the previous load finished",
    },
    "--result": {"required": True, "help": "folder in which the result is published"},
    "--page-size": {
        "type": int,
        "help": "publish the lists in pages of this many entries, as mediciones_paginadas",
    },
    "--files": {
        "required": True,
        "nargs": "+",
        "type": int,
        "metavar": "ID",
        "help": "archivo_id of each file",
    },
    "--min-children": {
        "type": int,
        "default": 10,
        "help": "fewest children in a released cell (default: 10)",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which the input appears as Parquet files",
    },
    "--database": {"required": True, "help": "name of the MongoDB database"},
    "--data": {"required": True, "help": "folder of the landing tables and the store"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
}
FILE_OPTIONS = ("--input", "--format", "--pattern")
LOAD_OPTIONS = (*FILE_OPTIONS, "--store", "--steps", "--resume")


def _read_input(spark: SparkSession, args: Namespace) -> Landing:
    reader_kwargs = {"pattern": args.pattern} if args.pattern else {}
    return INPUT_READERS[args.format](spark, args.input, **reader_kwargs)


def land(spark: SparkSession, args: Namespace) -> None:
    """Parse a folder of files into the landing tables that the queries read."""
    write_landing(_read_input(spark, args), args.data)


def load(spark: SparkSession, args: Namespace) -> None:
    """Validate and clean the landed files and merge them into the store."""
    load_result = run_load(
        _read_input(spark, args), Store(spark, args.store), args.steps, args.resume
    )
    read_load_report(load_result).orderBy("ruta").select(
        *REPORT_COLUMNS, "detail"
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def group(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the grouped result from the store and report on it."""
    build_grouping_report(
        run_grouping(
            read_store(spark, args.store), Store(spark, args.result), args.page_size
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Load, then group."""
    load(spark, args)
    group(spark, args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild only the groups that have changed since the last result."""
    build_grouping_report(
        run_refresh(read_store(spark, args.store), Store(spark, args.result))
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate measurements by key."""
    deduplicated_df = run_compaction(Store(spark, args.store))
    deduplicated_df.selectExpr("count(*) AS kept", "sum(copies - 1) AS removed").show()


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back incorrectly delivered files from the store."""
    file_ids_df = spark.createDataFrame(zip(args.files), "archivo_id bigint")
    changes_df = run_withdrawal(
        _read_input(spark, args), Store(spark, args.store), file_ids_df
    ).read(RETIROS)
    changes_df.groupBy("tabla", "outcome").count().orderBy("tabla", "outcome").show(
        MAX_DISPLAY_ROWS
    )


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Create a store from the legacy loader's JSON collections."""
    run_migration(args.input, Store(spark, args.store))


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish counts for external use, pooling cells with too few children."""
    publish_protected_counts(spark, args.store, args.result, args.min_children)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load the files referenced by new archivos rows in the inbox."""
    load_arrivals(args.inbox, args.input, Store(spark, args.store))


def cases(spark: SparkSession, args: Namespace) -> None:
    """Update child statuses and monthly cases from new atenciones rows in the inbox."""
    update_child_status(args.inbox, Store(spark, f"{args.result}/children"))
    update_monthly_cases(args.inbox, Store(spark, f"{args.result}/months"))


def counts(spark: SparkSession, args: Namespace) -> None:
    """Update group counts from new mediciones rows in the inbox."""
    update_group_counts(
        args.inbox, read_store(spark, args.store), Store(spark, args.result)
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Load and group with a MongoDB database as the store."""
    sync_collections(
        _read_input(spark, args), MongoDatabase(spark, args.database), args.page_size
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in queries."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    land: (*FILE_OPTIONS, "--data"),
    load: LOAD_OPTIONS,
    group: ("--store", "--result", "--page-size"),
    run: (*LOAD_OPTIONS, "--result", "--page-size"),
    refresh: ("--store", "--result"),
    compact: ("--store",),
    withdraw: (*FILE_OPTIONS, "--store", "--files"),
    migrate: ("--input", "--store"),
    release: ("--store", "--result", "--min-children"),
    stream: ("--inbox", "--input", "--store"),
    cases: ("--inbox", "--result"),
    counts: ("--inbox", "--store", "--result"),
    sync: (*FILE_OPTIONS, "--database", "--page-size"),
    query: ("name", "--data", "--output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nutrilake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("nutrilake").setLevel(logging.INFO)
    args.action(build_session(), args)
