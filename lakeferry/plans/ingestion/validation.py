"""Validate data contracts before they are deployed. Nothing is ingested, and no state is read or written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeferry.contracts import CONTRACT_SUFFIX, find_validation_errors, parse_contract
from lakeferry.errors import ContractError
from lakeferry.sources.catalog import Sources, StoredSources
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import read_settings_files


def build_contract_validation_report(
    spark: SparkSession, contract_files: Mapping[str, str], sources: Sources
) -> DataFrame:
    """Return one row per contract, with its invalid setting names in `problems` and the error details in `message`.

    `message` is also set when all settings are valid but the contract fails to parse for another reason.
    """
    rows = []
    for name in sorted(
        name for name in contract_files if name.endswith(CONTRACT_SUFFIX)
    ):
        errors = dict(
            sorted(
                find_validation_errors(contract_files[name], sources.has_files).items()
            )
        )
        rows.append(
            (
                name,
                ",".join(errors),
                "; ".join(errors.values())
                or _get_other_error_message(contract_files[name]),
            )
        )
    return create_local_dataframe(
        spark, rows, "file_name string, problems string, message string"
    )


def contract_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid settings of every contract in a data folder, including missing source files."""
    contract_files = read_settings_files(spark, data_dir, "contract_files")
    return build_contract_validation_report(
        spark, contract_files, StoredSources(spark, data_dir)
    )


def _get_other_error_message(contract_text: str) -> str:
    try:
        parse_contract(contract_text)
    except ContractError as error:
        return str(error)
    return ""
