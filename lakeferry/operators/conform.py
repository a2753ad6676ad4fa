"""Parse JSON records into typed columns and validate them against a data contract."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    try_variant_get,
    when,
)

from lakeferry.contracts import Contract
from lakeferry.functions.json_values import (
    JSON_FIELDS_COLUMN,
    exceeds_parser_limits,
    has_long_fraction,
    is_missing,
    is_json_object,
    json_integer_or_digits,
    json_typed,
    get_json_field,
    variant_struct_schema,
    with_parsed_json,
    with_json_fields,
)
from lakeferry.functions.text import try_decode_utf8
from lakeferry.operators.reuse import materialize, with_computed

FieldReaders = Mapping[str, Callable[[Column], Column]]


def with_contract_fields(
    df: DataFrame, text: Column, contract: Contract, readers: FieldReaders | None = None
) -> DataFrame:
    """Add the raw fields of a JSON object and a typed column for each contract field.

    Values that don't match the declared type become null. `readers` overrides parsing for individual fields.
    """
    readers = readers or {}
    typed_columns = {
        f.name: (
            readers[f.name](get_json_field(f.name))
            if f.name in readers
            else json_typed(get_json_field(f.name), f.spark_type)
        )
        for f in contract.fields
    }
    return with_computed(with_json_fields(df, text, contract.columns), typed_columns)


def with_event_time(df: DataFrame, text: Column, field_name: str) -> DataFrame:
    """Add `event_time` from `field_name`; null unless `text` is a JSON object with an ISO timestamp in that field."""
    parsed = with_json_fields(df, text, [field_name])
    return parsed.withColumn(
        "event_time", json_typed(get_json_field(field_name), "timestamp_ntz")
    ).drop(JSON_FIELDS_COLUMN)


def has_required_fields(contract: Contract) -> Column:
    """Return a predicate that is true when all of the contract's required columns are non-null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in contract.required) or "true"
    )


def drop_optional_fields(contract: Contract) -> Contract:
    """Return a copy of the contract with only its required fields."""
    return replace(
        contract,
        fields=tuple(
            field for field in contract.fields if field.name in contract.required
        ),
    )


def lenient_readers(contract: Contract) -> FieldReaders:
    """Return readers that also accept digit strings for optional integers, since sources often store IDs as text."""
    optional_integers = (
        f.name
        for f in contract.fields
        if f.spark_type == "int" and f.name not in contract.required
    )
    return dict.fromkeys(optional_integers, json_integer_or_digits)


def split_by_contract(
    df: DataFrame,
    payload_column: str,
    contract: Contract,
    readers: FieldReaders | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate JSON payloads against the contract and return (accepted, rejected); each row is in exactly one.

    Accepted rows have typed fields in place of the payload. Rejected rows keep their original columns,
    plus `reason` and `field_name`. Both outputs share a single parsing pass.
    An optional field never causes a rejection.
    """
    readers = {**lenient_readers(contract), **(readers or {})}
    typed = with_contract_fields(
        df, try_decode_utf8(col(payload_column)), contract, readers
    ).drop(JSON_FIELDS_COLUMN)
    flagged = typed.withColumn("_accepted", has_required_fields(contract))
    validated = materialize(
        flagged.withColumn(
            payload_column, expr(f"if(_accepted, NULL, {payload_column})")
        )
    )
    rejected = _with_rejection_reason(
        validated.filter("NOT _accepted"), payload_column, contract
    )
    return validated.filter("_accepted").drop(
        "_accepted", payload_column
    ), rejected.select(*df.columns, "reason", "field_name")


def _with_rejection_reason(
    rejected: DataFrame, payload_column: str, contract: Contract
) -> DataFrame:
    """Add the `reason` and `field_name` of each payload's first contract violation.

    Payloads are parsed again here so that valid records don't incur the cost of diagnostics. The
    reason 'parser_limit' marks records that may be valid but exceed the limits of Spark's parser.
    """
    text = try_decode_utf8(col(payload_column))
    raw_fields = try_variant_get(
        "_value", "$", variant_struct_schema(contract.required)
    )
    parsed = with_computed(
        with_parsed_json(rejected, "_value", text), {JSON_FIELDS_COLUMN: raw_fields}
    )
    missing_field = coalesce(
        *(when(is_missing(get_json_field(name)), name) for name in contract.required)
    )
    invalid_field = coalesce(*(when(isnull(name), name) for name in contract.required))
    decimal_fields = [
        field.name
        for field in contract.fields
        if field.spark_type.startswith("decimal")
    ]
    reason = (
        when(isnull(payload_column) | (length(payload_column) == 0), "no_value")
        .when(text.isNull(), "not_utf8")
        .when(
            isnull("_value"),
            when(exceeds_parser_limits(text), "parser_limit").otherwise("not_json"),
        )
        .when(~is_json_object(), "not_object")
        .when(missing_field.isNotNull(), "missing_field")
        .when(
            has_long_fraction(
                text, when(invalid_field.isin(decimal_fields), invalid_field)
            ),
            "parser_limit",
        )
        .otherwise("bad_type")
    )
    field_name = when(is_json_object(), coalesce(missing_field, invalid_field))
    return parsed.withColumns({"reason": reason, "field_name": field_name})
