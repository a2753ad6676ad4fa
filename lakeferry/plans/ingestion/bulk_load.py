"""Load CSV exports into the typed source table, mapping columns by position."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    size,
    struct,
    when,
)

from lakeferry.functions.csv_fields import unquoted_or_null
from lakeferry.functions.text import month_first_to_time, to_decimal, to_type
from lakeferry.operators.reuse import cached, with_computed
from lakeferry.shop import SALES, pos_delimiter
from lakeferry.sources.csv_files import (
    with_raw_fields,
    without_blank_lines,
    without_first_lines,
)
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake

# The source table's column types in file order, and the maximum length of each string column.
SOURCE_TYPES = {field.name: field.spark_type for field in SALES.fields} | {
    "customerid": "string"
}
SOURCE_WIDTHS = {
    "invoiceno": 20,
    "stockcode": 20,
    "description": 255,
    "customerid": 20,
    "country": 100,
}

# Fallback parsers for the locale-specific formats that some POS terminals write.
POS_REPAIRS = {
    "invoicedate": month_first_to_time,
    "unitprice": lambda text: to_decimal(
        replace(text, lit("£")), SOURCE_TYPES["unitprice"]
    ),
}


def parse_typed_records(
    lines: DataFrame,
    delimiter: Column,
    types: Mapping[str, str],
    widths: Mapping[str, int] | None = None,
    repairs: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse every line as a data record, adding a typed column for each entry in `types` by position.

    `reason` holds the first validation error and is null for valid records. A field that fails to parse
    is retried with its fallback parser in `repairs`, and `repaired` flags records where a fallback succeeded.
    """
    widths, repairs = widths or {}, repairs or {}
    raw_cols = {name: col(f"_text_{name}") for name in types}
    raw_records = with_computed(
        with_raw_fields(lines, delimiter),
        {
            f"_text_{name}": unquoted_or_null(get("fields", position))
            for position, name in enumerate(types)
        },
    )
    typed = with_computed(
        raw_records,
        {
            name: to_type(raw_cols[name], types[name], time_separator=" ")
            for name in types
        },
    )
    is_repaired = lit(False)
    for name, repair in repairs.items():
        typed = with_computed(
            typed, {f"_repair_{name}": when(isnull(name), repair(raw_cols[name]))}
        )
        typed = typed.withColumn(name, coalesce(name, f"_repair_{name}"))
        is_repaired |= isnotnull(f"_repair_{name}")

    reason = (
        when(~is_valid_utf8("line"), "not_utf8")
        .when(isnull("fields"), "broken_quoting")
        .when(size("fields") != len(types), "field_count")
    )
    for name in types:
        if name in widths:
            reason = reason.when(length(name) > widths[name], f"long_{name}")
        elif types[name] != "string":
            reason = reason.when(
                raw_cols[name].isNotNull() & isnull(name), f"bad_{name}"
            )
    return typed.select(
        *lines.columns, *types, is_repaired.alias("repaired"), reason.alias("reason")
    )


def load_whole_files(lines: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the source table with fully valid files; quarantine the first invalid line of each rejected file."""
    records = parse_typed_records(
        without_first_lines(lines), lit(","), SOURCE_TYPES, widths=SOURCE_WIDTHS
    )
    with cached(_nullify_valid_raw_lines(records)) as validated:
        errors_by_file = validated.filter("reason IS NOT NULL").groupBy("file_name")
        first_errors = errors_by_file.agg(
            F.min(struct("line_no", "reason", "line")).alias("first")
        )
        rejected_files = lake.store(
            "quarantine/refused_exports", first_errors.select("file_name", "first.*")
        )
        accepted = validated.filter("reason IS NULL").join(
            rejected_files.select("file_name"), "file_name", "left_anti"
        )
        return lake.store("source/transactions", accepted.select(*SOURCE_TYPES))


def load_with_repairs(lines: DataFrame, lake: Lake) -> DataFrame:
    """Store valid and repaired records, and quarantine invalid records individually."""
    data_lines = without_blank_lines(without_first_lines(lines))
    records = parse_typed_records(
        data_lines, pos_delimiter(), SOURCE_TYPES, repairs=POS_REPAIRS
    )
    with cached(_nullify_valid_raw_lines(records)) as validated:
        rejected = validated.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )
        lake.store("quarantine/export_lines", rejected)
        return lake.store(
            "source/repaired_exports",
            validated.filter("reason IS NULL").drop("line", "reason"),
        )


def csv_bulk_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recreate the typed source table from the POS exports, like a database bulk copy."""
    return load_whole_files(
        read_table(spark, data_dir, "export_lines"), Lake(spark, lake_dir)
    )


def csv_repair_and_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the POS exports after repairing month-first timestamps and prices with a pound sign."""
    return load_with_repairs(
        read_table(spark, data_dir, "export_lines"), Lake(spark, lake_dir)
    )


def _nullify_valid_raw_lines(records: DataFrame) -> DataFrame:
    return records.withColumn("line", when(isnotnull("reason"), col("line")))
