"""Split and edit valid JSON as raw text.

Spark's JSON functions reserialize every value, which rounds long numbers and changes escapes. These
functions preserve values byte for byte and only strip whitespace outside strings.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from lakeferry.session import register_module_by_value

register_module_by_value(__name__)

_ESCAPE = re.compile(rb"\\.")


def split_top_level(text: bytes) -> list[bytes]:
    """Split a valid JSON array into its elements, or a valid JSON object into its key-value pairs."""
    byte_values = np.frombuffer(_ESCAPE.sub(b"__", text), np.uint8)
    outside_string = ~np.logical_xor.accumulate(byte_values == ord('"'))
    keep_mask = ~outside_string | (byte_values > ord(" "))
    minified = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    unquoted = np.where(outside_string, byte_values, 0)[keep_mask]

    delimiter_idx = np.flatnonzero(np.isin(unquoted, list(b"[]{},")))
    depths = np.cumsum(
        np.isin(unquoted[delimiter_idx], list(b"[{")).astype(int)
        - np.isin(unquoted[delimiter_idx], list(b"]}"))
    )
    boundaries = [
        0,
        *delimiter_idx[(unquoted[delimiter_idx] == ord(",")) & (depths == 1)].tolist(),
        len(minified) - 1,
    ]
    return [
        minified[start + 1 : end]
        for start, end in pairwise(boundaries)
        if end > start + 1
    ]


def split_json_array(json_array: Column) -> Column:
    """Split a valid JSON array into one single-line JSON string per element. Return null for null input."""

    def split_arrays(arrays: pa.Array) -> pa.Array:
        elements = [
            None if text is None else split_top_level(text)
            for text in arrays.to_pylist()
        ]
        return pa.array(elements, pa.list_(pa.string()))

    return arrow_udf(split_arrays, "array<string>")(json_array.cast("binary"))


def nullify_json_field(json_col: str, field_name: str) -> Column:
    """Set every top-level field named `field_name` to null in a column of valid JSON objects."""

    def nullify_if_match(field: bytes) -> str:
        text = field.decode()
        key, key_end = json.JSONDecoder().raw_decode(text)
        return f"{text[:key_end]}:null" if key == field_name else text

    def nullify_in_batch(records: pa.Array) -> pa.Array:
        object_bodies = (
            ",".join(map(nullify_if_match, split_top_level(text)))
            for text in records.to_pylist()
        )
        return pa.array(["{" + text + "}" for text in object_bodies], pa.string())

    return arrow_udf(nullify_in_batch, "string")(col(json_col).cast("binary"))
