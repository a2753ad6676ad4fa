"""Run ingestion for a folder of data contracts, isolating failures per contract."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from lakeferry.contracts import (
    CONTRACT_SUFFIX,
    SECTIONS,
    Contract,
    find_validation_errors,
    parse_contract,
)
from lakeferry.errors import ContractError, LakeError
from lakeferry.plans.ingestion.dataset import Ingestion, column_drift
from lakeferry.plans.ingestion.polling import poll_until_idle, wall_clock_schedule
from lakeferry.sources.catalog import Sources, StoredSources
from lakeferry.sources.literals import literal, create_local_dataframe
from lakeferry.sources.tables import read_settings_files
from lakeferry.storage.lake import Lake

log = logging.getLogger(__name__)

# A contract with one of these validation errors is skipped. Any other error fails its dataset or has no effect.
SKIPPABLE_PROBLEMS = {
    "yaml",
    *SECTIONS,
    "prefix",
    "source_type",
    "mode",
    "watermark_type",
    "data_format",
}

_MAX_CONCURRENT_DATASETS = 16


class IngestionOutcome(NamedTuple):
    file_name: str
    status: str
    rows_landed: int
    message: str


def validate_contracts(
    contract_files: Mapping[str, str],
) -> tuple[dict[str, Contract], list[IngestionOutcome]]:
    """Return the valid contracts by file name, and a 'skipped' or 'failed' outcome for each rejected contract."""
    valid_contracts, rejected = {}, []
    for name in sorted(
        name for name in contract_files if name.endswith(CONTRACT_SUFFIX)
    ):
        errors = find_validation_errors(contract_files[name])
        if reasons := [
            reason
            for setting, reason in errors.items()
            if setting in SKIPPABLE_PROBLEMS
        ]:
            rejected.append(IngestionOutcome(name, "skipped", 0, "; ".join(reasons)))
            continue
        try:
            valid_contracts[name] = parse_contract(contract_files[name])
        except ContractError as error:
            rejected.append(IngestionOutcome(name, "failed", 0, str(error)))
    for outcome in rejected:
        log.warning("%s %s: %s", outcome.file_name, outcome.status, outcome.message)
    return valid_contracts, rejected


def ingest_contracts(
    spark: SparkSession,
    contract_files: Mapping[str, str],
    sources: Sources,
    ingestion_factory: Callable[[Contract], Ingestion],
    state_files: Mapping[str, str] | None = None,
    stop_event: threading.Event | None = None,
) -> DataFrame:
    """Validate all contracts, then ingest their datasets concurrently.

    Each dataset runs once. With a `stop_event`, incremental tables are instead polled at their
    flush interval until they become idle or the event is set. Returns one row per contract with its
    status: 'skipped' (invalid), 'failed' or 'done'. Raises ContractError if no contract is valid.
    """
    valid_contracts, outcomes = validate_contracts(contract_files)
    if not valid_contracts:
        raise ContractError("no usable data contract was found")

    def ingest(name: str) -> IngestionOutcome:
        try:
            ingestion = ingestion_factory(valid_contracts[name])
            ingestion.adopt_state(state_files or {})
            row_count = _run_ingestion(ingestion, sources, stop_event)
        except Exception as error:
            log.error("%s failed: %s", name, error)
            return IngestionOutcome(
                name, "failed", 0, str(error).partition("\n\tat ")[0]
            )
        return IngestionOutcome(
            name, "done", row_count, f"landed under {valid_contracts[name].prefix}"
        )

    # Polling blocks its thread, so polling mode needs one thread per dataset.
    with ThreadPoolExecutor(
        _MAX_CONCURRENT_DATASETS if stop_event is None else len(valid_contracts)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(ingest), name)
            for name in valid_contracts
        ]
    outcomes += [future.result() for future in futures]
    return create_local_dataframe(
        spark,
        sorted(outcomes),
        "file_name string, status string, rows_landed bigint, message string",
    )


def ingest_all_contracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run every contract in a data folder's contract_files against the tables and files in that data folder."""
    lake = Lake(spark, lake_dir)
    return ingest_contracts(
        spark,
        read_settings_files(spark, data_dir, "contract_files"),
        StoredSources(spark, data_dir),
        lambda contract: Ingestion(contract, lake),
        read_settings_files(spark, data_dir, "state_files"),
    )


def get_backlog(
    ingestion: Ingestion, sources: Sources, state_files: Mapping[str, str]
) -> DataFrame:
    """Return a one-row summary of what a table contract's next run would extract. Nothing is written."""
    contract = ingestion.contract
    watermark = ingestion.preview_mark(state_files)
    table = sources.table(contract, None)
    drift = column_drift(table, contract)
    if watermark is None:
        is_pending, is_unreachable, watermarks = (
            lit(True),
            lit(False),
            (lit(None), lit(None)),
        )
    else:
        watermark_col = col(contract.watermark.column)
        is_pending = watermark_col > literal(watermark)
        is_unreachable = watermark_col.isNull()
        watermarks = literal(watermark), greatest(
            F.max(watermark_col), literal(watermark)
        )
    return table.agg(
        lit(contract.entity).alias("entity_name"),
        count("*").alias("source_rows"),
        count_if(is_pending).alias("pending_rows"),
        count_if(is_unreachable).alias("unreachable_rows"),
        *(
            value.cast("string").alias(name)
            for name, value in zip(("mark", "next_mark"), watermarks)
        ),
        lit(",".join(drift.undeclared)).alias("undeclared_columns"),
        lit(",".join(drift.missing)).alias("missing_columns"),
    )


def ingestion_backlog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Dry-run all table contracts, reporting pending rows, null-watermark rows, the next watermark and schema drift.

    If a contract's table or state can't be read, only `entity_name` and `problem` are populated.
    """
    lake = Lake(spark, lake_dir)
    sources = StoredSources(spark, data_dir)
    valid_contracts, _ = validate_contracts(
        read_settings_files(spark, data_dir, "contract_files")
    )
    state_files = read_settings_files(spark, data_dir, "state_files")
    reports, errors = [], []
    for contract in (
        contract
        for contract in valid_contracts.values()
        if contract.source_type == "rdbms"
    ):
        try:
            reports.append(get_backlog(Ingestion(contract, lake), sources, state_files))
        except (LakeError, AnalysisException) as error:
            errors.append((contract.entity, str(error)))
    reports.append(
        create_local_dataframe(spark, errors, "entity_name string, problem string")
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def _run_ingestion(
    ingestion: Ingestion, sources: Sources, stop_event: threading.Event | None
) -> int:
    contract = ingestion.contract
    if stop_event is None or contract.watermark is None:
        return ingestion.run(sources)
    schedule = wall_clock_schedule(contract.flush_seconds, stop_event)
    run = poll_until_idle(
        ingestion,
        lambda _, watermark: sources.table(contract, watermark),
        schedule,
        contract.idle_seconds,
    )
    return sum(poll.rows_landed for poll in run.polls)
