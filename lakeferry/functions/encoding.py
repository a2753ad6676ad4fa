"""Serialize rows as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    create_map,
    lit,
    struct,
    to_date,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.text import to_iso_string, decode_utf8_or_hex

EVENT_DATE_HEADER = "event_date"


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as a compact JSON object, preserving field order and null values."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"})


def serialize_value(value: Column, data_type: DataType) -> Column:
    """Serialize a message value: timestamps as ISO 8601, decimals as strings with scale, binary as UTF-8 or hex."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return to_iso_string(value)
    if isinstance(data_type, DecimalType):
        return value.try_cast("string")
    if isinstance(data_type, BinaryType):
        return decode_utf8_or_hex(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: serialize_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, map_value: serialize_value(map_value, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = (
            serialize_value(value[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def encode_messages(
    df: DataFrame, key_cols: Sequence[str], event_time_col: str | None = None
) -> DataFrame:
    """Encode each row as `msg_key` and `msg_value`. Key columns missing from `df` are null in the key.

    The date of `event_time_col` is also added to `headers`, so the bronze sink need not parse the payload again.
    """
    value_fields = {
        f.name: serialize_value(df[f"`{f.name}`"], f.dataType) for f in df.schema
    }
    key_fields = {
        name: value_fields.get(name, lit(None).cast("string")) for name in key_cols
    }
    columns = [
        to_json_object(key_fields).alias("msg_key"),
        to_json_object(value_fields).alias("msg_value"),
    ]
    if event_time_col in value_fields:
        columns.append(
            create_map(
                lit(EVENT_DATE_HEADER), to_date(event_time_col).cast("string")
            ).alias("headers")
        )
    return df.select(*columns)
