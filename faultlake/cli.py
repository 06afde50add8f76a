"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from faultlake.functions.times import ALL_DAYS, DateRange
from faultlake.jobs import compaction, daily, maintenance, silver
from faultlake.jobs.dimensions import insert_new_members, upsert_members
from faultlake.named_reports import REPORTS
from faultlake.schemas import RECORD_FIELDS, ddl
from faultlake.session import build_session
from faultlake.sources import json_lines
from faultlake.sources.records import read_records, read_upload
from faultlake.streaming.ingest import load_incrementally
from faultlake.streaming.runner import run_available_now, read_landing_stream
from faultlake.tables.lakehouse import Lakehouse


def _init(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Create the tables that are missing."""


def _seed(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Add the new names of a Parquet feed to a dimension, and optionally update columns of the known ones."""
    dimension = lake.roles[options.dimension]
    feed = lake.spark.read.parquet(options.feed)
    if options.update:
        upsert_members(dimension, feed, dimension.spec.key, options.update, options.now)
    else:
        insert_new_members(dimension, feed, options.now)


def _load(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run the daily load on Parquet records; without arrival fields, their order in the files counts."""
    if "arrival_seq" in lake.spark.read.parquet(options.records).columns:
        records = read_records(lake.spark, options.records)
    else:
        records = read_upload(lake.spark, options.records, received_at=options.now)
    daily.run_daily_load(
        records, lake, options.now, refuse_unknown_ids=options.refuse_unknown_ids
    )


def _load_json(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run the daily load on JSON-lines files in landing_date=YYYY-MM-DD folders."""
    records = json_lines.read_landed_records(
        lake.spark, options.folder, options.day or ALL_DAYS
    )
    daily.run_daily_load(
        records, lake, options.now, refuse_unknown_ids=options.refuse_unknown_ids
    )


def _load_new(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Load the Parquet files that have landed since the last call."""
    records = read_landing_stream(
        lake.spark, options.folder, ddl(RECORD_FIELDS), options.batch_bytes
    )
    run_available_now(
        load_incrementally(records, lake, clock=lambda: options.now), options.checkpoint
    )


def _backfill(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Re-process a range of start dates from bronze."""
    daily.backfill(lake, DateRange(options.first, options.last), options.now)


def _catch_up(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Finish every load that stopped half-way."""
    daily.catch_up(lake, options.now)


def _repair_names(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Name the silver runs whose application or scenario has become known since they were staged."""
    silver.repair_names(lake.silver, *lake.dimensions())


def _compact(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Merge the small files that loads leave in bronze."""
    compaction.compact_bronze(lake)


def _report(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Show a report."""
    return REPORTS[options.name](lake, options.now.date())


def _sql(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Answer a query over the tables, with :name markers for its values."""
    return lake.sql(options.text, dict(options.bind))


def _execute(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run a statement that creates or fills a table of your own, with :name markers for its values."""
    lake.execute(options.text, dict(options.bind))


def _export(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Write the stored runs as JSON lines, one folder per start date."""
    json_lines.export_runs(lake.bronze.read(), options.folder)


def _reset(lake: Lakehouse, _: argparse.Namespace) -> DataFrame:
    """Empty bronze, silver and gold, and keep the dimensions."""
    return maintenance.truncate_fact_tables(lake)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultlake", description=__doc__)
    parser.add_argument("location", help="folder of the lakehouse")
    parser.add_argument(
        "--namespace",
        help="catalog database of the tables (default: derived from the location)",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="load and reporting time",
    )
    parser.add_argument(
        "--output",
        help="write a result to this new Parquet folder instead of showing its start",
    )
    parser.set_defaults(id_buckets=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.strip("_").replace("_", "-"), help=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for path in paths:
            sub.add_argument(path)
        return sub

    init = command(_init)
    init.add_argument(
        "--id-buckets",
        type=int,
        help="buckets of bronze, for good (default: one per shuffle partition)",
    )

    seed = command(_seed)
    seed.add_argument("dimension", choices=["applications", "scenarios"])
    seed.add_argument("feed")
    seed.add_argument(
        "--update",
        nargs="+",
        metavar="COLUMN",
        help="upsert these columns and ignore the others",
    )

    load = command(_load, "records")
    load_json = command(_load_json, "folder")
    load_json.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="landing day (default: all)",
    )
    for sub in (load, load_json):
        sub.add_argument(
            "--refuse-unknown-ids",
            action="store_true",
            help="fail on an unknown application or scenario",
        )
    load_new = command(_load_new, "folder", "checkpoint")
    load_new.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in pieces of about this size",
    )

    backfill = command(_backfill)
    for end in ("first", "last"):
        backfill.add_argument(end, type=date.fromisoformat)
    for handler in (_catch_up, _repair_names, _compact):
        command(handler)

    command(_report).add_argument("name", choices=REPORTS)
    for sub in (command(_sql, "text"), command(_execute, "text")):
        sub.add_argument(
            "--bind", nargs=2, metavar=("NAME", "VALUE"), action="append", default=[]
        )
    command(_export, "folder")
    command(_reset).add_argument(
        "--yes", action="store_true", required=True, help="confirm the loss of all runs"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.handler(
        Lakehouse(spark, options.location, options.namespace, options.id_buckets),
        options,
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=60)
