"""Strict parsing of JSON whose fields may have any type.

Fields are stored as variants, so the number 7 and the string "7" remain distinct until one of the
typed accessors below converts them. Every accessor returns null for a value it does not accept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_variant_null,
    isnotnull,
    length,
    lit,
    lower,
    regexp_like,
    schema_of_variant,
    substring_index,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lakeferry.functions.text import to_decimal, to_integer, to_type
from lakeferry.operators.reuse import with_computed

JSON_FIELDS_COLUMN = "_members"


def wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in the JSON array [TEXT,[CHECKSUM]], where the checksum is a hash of the text.

    Spark's JSON parsers stop after one value and ignore trailing content. The checksum is in the
    array's second element only if the text was exactly one value.
    """
    return concat(lit("["), text, lit(",["), text_checksum(text), lit("]]"))


def text_checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str = "variant"
) -> DataFrame:
    """Parse `text` once into `output_col`, which is null unless the text is one RFC 8259 value matching `schema`."""
    parsed_df = with_computed(df, {"_sealed": try_parse_json(wrap_with_checksum(text))})
    is_single_value = try_variant_get("_sealed", "$[1][0]", "string") == text_checksum(
        text
    )
    return with_computed(
        parsed_df,
        {output_col: when(is_single_value, try_variant_get("_sealed", "$[0]", schema))},
    ).drop("_sealed")


def exceeds_parser_limits(text: Column) -> Column:
    """Check heuristically whether the text exceeds Spark's JSON parser limits on number length, nesting or size."""
    open_bracket_count = length(text) - length(translate(text, "[{", ""))
    is_deeply_nested = (open_bracket_count >= 1000) & text.rlike(r"(?:[\]}]\s*+){900}")
    return (
        text.rlike(r"[:,\[]\s*-?[0-9.]{1001}")
        | is_deeply_nested
        | (length(text) > 20_000_000)
    )


def has_long_fraction(text: Column, field_name: Column) -> Column:
    """Check whether the field is a small unquoted number with too many fractional digits to parse exactly."""
    return regexp_like(
        text,
        concat(
            lit(r'"\Q'), field_name, lit(r'\E"\s*:\s*-?[0-9]{1,6}\.[0-9]{33,}\s*[,}]')
        ),
    )


def variant_struct_schema(names: Iterable[str]) -> str:
    """Build a struct schema with one variant field per name. Only JSON objects can be cast to it."""
    return (
        "struct<"
        + ",".join(f"`{name.replace('`', '``')}`:variant" for name in names)
        + ">"
    )


def with_json_fields(df: DataFrame, text: Column, names: Iterable[str]) -> DataFrame:
    """Add JSON_FIELDS_COLUMN, a struct of the named fields as variants. It is null unless `text` is a JSON object."""
    return with_parsed_json(df, JSON_FIELDS_COLUMN, text, variant_struct_schema(names))


def get_json_field(name: str) -> Column:
    """Return a field extracted by `with_json_fields`."""
    return col(JSON_FIELDS_COLUMN)[name]


def is_json_object() -> Column:
    """Check whether the text parsed by `with_json_fields` is a JSON object."""
    return isnotnull(JSON_FIELDS_COLUMN)


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_kind(value: Column) -> Column:
    """Return the JSON type name: 'array', 'boolean', 'null', 'number', 'object' or 'string'."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(variant_type.isin("string", "object", "array", "boolean"), variant_type)
        .when(is_variant_null(value), "null")
        .when(value.isNotNull(), "number")
    )


def _variant_to_string(value: Column, *allowed_types: str) -> Column:
    return when(schema_of_variant(value).isin(*allowed_types), value.cast("string"))


def json_string(value: Column) -> Column:
    """Extract a JSON string unchanged."""
    return _variant_to_string(value, "STRING")


def json_integer(value: Column) -> Column:
    """Extract a 32-bit JSON integer. Values such as 12.0 and "12" are rejected."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_integer_or_digits(value: Column, signed: bool = False) -> Column:
    """Extract a 32-bit integer from a JSON integer or a string of digits."""
    return coalesce(json_integer(value), to_integer(json_string(value), signed))


def json_identifier(value: Column) -> Column:
    """Extract an identifier: a JSON string unchanged, or a JSON integer cast to string."""
    large_integer_types = [f"DECIMAL({precision},0)" for precision in range(19, 39)]
    return _variant_to_string(value, "STRING", "BIGINT", *large_integer_types)


def json_typed(value: Column, spark_type: str) -> Column:
    """Deserialize a message field as `spark_type`. Decimals may be quoted or unquoted."""
    if spark_type == "int":
        return json_integer(value)
    if spark_type.startswith("decimal"):
        # Numbers in scientific notation are stored as doubles and are not accepted as plain decimals.
        return when(
            schema_of_variant(value) != "DOUBLE",
            to_decimal(value.cast("string"), spark_type),
        )
    return to_type(json_string(value), spark_type)
