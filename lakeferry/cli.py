"""Command-line interface: python -m lakeferry COMMAND."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.contracts import CONTRACT_SUFFIX, Contract, parse_contract
from lakeferry.errors import LakeError
from lakeferry.jobs import JOBS
from lakeferry.plans.analytics.adhoc import run_adhoc_sql
from lakeferry.plans.bronze.rewrite import compact, refile
from lakeferry.plans.bronze.traceable import audit_landing
from lakeferry.plans.ingestion.bulk_load import load_whole_files, load_with_repairs
from lakeferry.plans.ingestion.dataset import Ingestion
from lakeferry.plans.ingestion.service import ingest_contracts
from lakeferry.plans.ingestion.validation import build_contract_validation_report
from lakeferry.plans.silver.typed import build_silver
from lakeferry.plans.topics.inspection import peek
from lakeferry.session import build_session
from lakeferry.sources.catalog import LiveSources, Sources, StoredSources
from lakeferry.sources.text_files import (
    read_file_lines,
    read_objects,
    with_line_numbers,
)
from lakeferry.storage.files import Folder
from lakeferry.storage.lake import Lake, connect_bucket
from lakeferry.storage.state import state_file_name
from lakeferry.streaming.runner import run_until_idle

log = logging.getLogger("lakeferry")

Arguments = argparse.Namespace


def ingest_command(spark: SparkSession, args: Arguments) -> int:
    """Run ingestion for every contract in a directory. A failing contract does not affect the others."""
    lakes: dict[str, Lake] = {}

    def ingestion_factory(contract: Contract) -> Ingestion:
        root = args.lake or connect_bucket(spark, contract)
        return Ingestion(
            contract, lakes.setdefault(root, Lake(spark, root)), args.kafka
        )

    report_df = ingest_contracts(
        spark,
        _read_text_files(spark, args.contracts, f"*{CONTRACT_SUFFIX}"),
        _create_sources(spark, args),
        ingestion_factory,
        (
            _read_text_files(spark, args.state, state_file_name("*"))
            if args.state
            else None
        ),
        _register_stop_signals() if args.follow else None,
    )
    report_df.show(report_df.count(), truncate=False)
    return 0 if report_df.filter("status != 'done'").isEmpty() else 1


def validate_command(spark: SparkSession, args: Arguments) -> int:
    """Validate the contracts in a directory and report all invalid settings, without ingesting any data."""
    report_df = build_contract_validation_report(
        spark,
        _read_text_files(spark, args.contracts, f"*{CONTRACT_SUFFIX}"),
        _create_sources(spark, args),
    )
    report_df.show(report_df.count(), truncate=False)
    return (
        0
        if not report_df.isEmpty() and report_df.filter("message != ''").isEmpty()
        else 1
    )


def land_command(spark: SparkSession, args: Arguments) -> None:
    """Stream an externally produced topic into the bronze layer until the contract's idle timeout expires."""
    ingestion = _create_ingestion(spark, args)
    run_until_idle(
        ingestion.landing(), ingestion.contract.idle_seconds, _register_stop_signals()
    )
    ingestion.land()


def peek_command(spark: SparkSession, args: Arguments) -> None:
    """Show the first messages of a contract's topic."""
    preview_df = peek(_create_ingestion(spark, args).topic.read(), args.rows)
    preview_df.orderBy("message_no").show(args.rows, truncate=False, vertical=True)


def audit_command(spark: SparkSession, args: Arguments) -> int:
    """Reconcile a dataset's bronze objects and commits with its topic: counts, offset gaps and lag."""
    ingestion = _create_ingestion(spark, args)
    report_df = audit_landing(ingestion.topic.read(), ingestion.landed)
    _write_or_show(report_df, args)
    return 0 if report_df.filter("NOT drained").isEmpty() else 1


def locate_command(spark: SparkSession, args: Arguments) -> None:
    """Print the directory that contains a dataset's current bronze data."""
    ingestion = _create_ingestion(spark, args)
    print(ingestion.lake.bronze.location(ingestion.contract.prefix))


def reset_command(spark: SparkSession, args: Arguments) -> None:
    """Reset a dataset's bronze data, messages and watermark so that the next run does a full reload."""
    ingestion = _create_ingestion(spark, args)
    for folder in ingestion.lake.bronze.reset(ingestion.contract.prefix):
        print(f"superseded: {folder}")


def compact_command(spark: SparkSession, args: Arguments) -> None:
    """Compact a dataset's small files, or repartition it by event date. Its ingestion must not be running."""
    ingestion = _create_ingestion(spark, args)
    contract = ingestion.contract
    lake = ingestion.lake
    if args.refile and contract.event_time is None:
        raise LakeError(f"{contract.entity} has no timestamp watermark to refile by")
    # Finish any batch left by an interrupted run first, or replaying it would write its objects again.
    ingestion.land()
    lines_df = lake.bronze.numbered_lines(contract.prefix)
    _write_or_show(
        (
            refile(lines_df, lake, contract)
            if args.refile
            else compact(lines_df, lake, contract.prefix)
        ),
        args,
    )


def adopt_command(spark: SparkSession, args: Arguments) -> None:
    """Import a legacy loader's data under a contract's prefix into the lake, before the contract's first run."""
    ingestion = _create_ingestion(spark, args)
    prefix = ingestion.contract.prefix
    lake = ingestion.lake
    if not lake.bronze.lines(prefix).isEmpty():
        raise LakeError(f"the lake already has lines under {prefix}")
    legacy_df = read_objects(spark, Folder(spark, args.earlier_root) / prefix, prefix)
    _write_or_show(compact(with_line_numbers(legacy_df), lake, prefix), args)


def silver_command(spark: SparkSession, args: Arguments) -> None:
    """Apply the contract schema to a dataset's bronze records and build a silver table deduplicated by key."""
    ingestion = _create_ingestion(spark, args)
    contract = ingestion.contract
    lake = ingestion.lake
    _write_or_show(
        build_silver(lake.bronze.numbered_lines(contract.prefix), lake, contract), args
    )


def load_csv_command(spark: SparkSession, args: Arguments) -> None:
    """Load point-of-sale CSV exports into a typed table."""
    loader = load_with_repairs if args.repair else load_whole_files
    _write_or_show(
        loader(read_file_lines(spark, args.pattern), Lake(spark, args.lake)), args
    )


def compact_table_command(spark: SparkSession, args: Arguments) -> None:
    """Compact a table into one directory, dropping superseded rows. There must be no concurrent writers."""
    Lake(spark, args.lake).table(args.table).compact()


def sql_command(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the tables in a data directory and against lake tables, exposed as LAYER_NAME."""
    _write_or_show(run_adhoc_sql(spark, args.text, args.data, args.lake), args)


def run_command(spark: SparkSession, args: Arguments) -> None:
    """Run one job on a data directory."""
    job = JOBS[args.job]
    accepts_lake_dir = "lake_dir" in inspect.signature(job).parameters
    _write_or_show(
        job(spark, args.data, args.lake) if accepts_lake_dir else job(spark, args.data),
        args,
    )


ARGUMENT_SPECS = {
    "contracts": dict(help="folder of *.yaml data contracts"),
    "contract": dict(help="a data contract file"),
    "earlier_root": dict(help="root of the earlier loader's bucket or folder"),
    "pattern": dict(help="path or glob pattern of the files"),
    "table": dict(help="a table of the lake, as LAYER/NAME"),
    "text": dict(help="a Spark SQL statement"),
    "job": dict(
        choices=sorted(JOBS),
        metavar="job",
        help="one of the names that the jobs command lists",
    ),
    "--lake": dict(
        help="root of the lake; where a contract is given, its bucket by default"
    ),
    "--data": dict(help="folder of NAME.parquet tables"),
    "--state": dict(
        help="folder of an earlier loader's ENTITY_load_state.json files to continue from"
    ),
    "--kafka": dict(
        action="store_true",
        help="use the contract's brokers instead of a topic inside the lake",
    ),
    "--follow": dict(
        action="store_true", help="keep polling incremental tables until they go quiet"
    ),
    "--refile": dict(
        action="store_true", help="move each line to the folder of its own date"
    ),
    "--repair": dict(
        action="store_true",
        help="repair local formats, and reject single lines rather than files",
    ),
    "--rows": dict(type=int, default=10, help="how many rows to show"),
    "--output": dict(
        help="write the whole result to this new Parquet folder instead of showing it"
    ),
}

# Maps each command to its handler and arguments; a trailing '!' marks a required option.
COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], int | None], str]] = {
    "ingest": (ingest_command, "contracts --lake --data --state --kafka --follow"),
    "validate": (validate_command, "contracts --data"),
    "land": (land_command, "contract --lake --kafka"),
    "peek": (peek_command, "contract --lake --kafka --rows"),
    "audit": (audit_command, "contract --lake --kafka --rows --output"),
    "locate": (locate_command, "contract --lake"),
    "reset": (reset_command, "contract --lake"),
    "adopt": (adopt_command, "contract earlier_root --lake --rows --output"),
    "compact": (compact_command, "contract --lake --kafka --refile --rows --output"),
    "silver": (silver_command, "contract --lake --rows --output"),
    "load-csv": (load_csv_command, "pattern --lake! --repair --rows --output"),
    "compact-table": (compact_table_command, "table --lake!"),
    "sql": (sql_command, "text --data --lake --rows --output"),
    "run": (run_command, "job --data! --lake --rows --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeferry", description="Contract-driven ingestion into a data lake."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or this machine",
    )
    parser.set_defaults(kafka=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the jobs.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            flag = argument.rstrip("!")
            subparser.add_argument(
                flag,
                **ARGUMENT_SPECS[flag],
                **({"required": True} if flag != argument else {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        return handler(build_session(args.master), args) or 0
    except LakeError as error:
        log.error("%s", error)
        return 2


def _read_text_files(spark: SparkSession, path: str, pattern: str) -> dict[str, str]:
    folder = Folder(spark, path)
    return {name: folder.read_text(name) for name in folder.names(pattern)}


def _create_sources(spark: SparkSession, args: Arguments) -> Sources:
    return StoredSources(spark, args.data) if args.data else LiveSources(spark)


def _create_ingestion(spark: SparkSession, args: Arguments) -> Ingestion:
    parent_dir, _, file_name = args.contract.rpartition("/")
    folder = Folder(spark, parent_dir or ".")
    if not folder.exists(file_name):
        raise LakeError(f"there is no contract {args.contract}")
    contract = parse_contract(folder.read_text(file_name))
    return Ingestion(
        contract, Lake(spark, args.lake or connect_bucket(spark, contract)), args.kafka
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _register_stop_signals() -> threading.Event:
    """Return an event that is set on SIGINT or SIGTERM, so a service can finish its batch before shutting down."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event
