"""Read tables from a data directory, where each table is a Parquet file or directory named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.contracts import Contract, parse_contract
from lakeferry.errors import ContractError
from lakeferry.session import configure

MESSAGE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, broker_ts timestamp_ntz"

# The columns that jobs rely on. Explicit schemas avoid schema inference and are required for streaming reads.
SCHEMAS = {
    "retail_transactions": (
        "invoiceno string, stockcode string, description string, quantity int, invoicedate timestamp_ntz,"
        " unitprice decimal(10,4), customerid string, country string, loaded_at timestamp_ntz"
    ),
    "customer_demographics": (
        "record_no bigint, customer_id string, name string, age int, city string, occupation string,"
        " email string, contact_number string, exported_at timestamp_ntz"
    ),
    "export_lines": "file_name string, line_no bigint, line string",
    "crm_files": "file_path string, modified_at timestamp_ntz, content string",
    "topic_messages": MESSAGE_SCHEMA,
    "bronze_lines": "object_path string, line_no bigint, line string, landed_at timestamp_ntz",
    "consumer_commits": (
        "group_id string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp_ntz"
    ),
    "contract_files": "file_name string, content string",
    "state_files": "file_name string, content string",
}

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
NO_AGE_LIMIT = "36500d"

# Maximum input bytes per micro-batch. Limits how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_table_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table, inferring the schema from its files."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files in place, oldest first.

    If `batch_bytes` is None, all pending files form a single micro-batch, for jobs that must sort their input first.
    """
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # File streams accept a directory or glob but not a single file; the braces turn the name into a glob.
    return reader.option("maxFileAge", NO_AGE_LIMIT).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_settings_files(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, str]:
    """Collect `contract_files` or `state_files` (one small file per dataset) into a dict of file name to content."""
    return dict(read_table(spark, data_dir, name).collect())


def read_contract(spark: SparkSession, data_dir: str, file_name: str) -> Contract:
    """Read and validate a contract from the `contract_files` table."""
    files = read_settings_files(spark, data_dir, "contract_files")
    if file_name not in files:
        raise ContractError(f"there is no contract {file_name}")
    return parse_contract(files[file_name])
