"""Jobs that ingest source data into the bronze layer."""

from lakeferry.plans.ingestion.bulk_load import csv_bulk_load, csv_repair_and_load
from lakeferry.plans.ingestion.files import crm_json_file_ingest, csv_file_ingest
from lakeferry.plans.ingestion.polling import (
    continuous_ingestion_service,
    transactions_polling_ingest,
)
from lakeferry.plans.ingestion.repair import dataset_reset_reload, late_rows_backfill
from lakeferry.plans.ingestion.service import ingest_all_contracts, ingestion_backlog
from lakeferry.plans.ingestion.validation import contract_validation_report

__all__ = [
    "continuous_ingestion_service",
    "contract_validation_report",
    "crm_json_file_ingest",
    "csv_bulk_load",
    "csv_file_ingest",
    "csv_repair_and_load",
    "dataset_reset_reload",
    "ingest_all_contracts",
    "ingestion_backlog",
    "late_rows_backfill",
    "transactions_polling_ingest",
]
