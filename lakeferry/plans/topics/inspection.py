"""Inspect topic messages. These operations are read-only and don't advance consumer offsets."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    pandas_udf,
    row_number,
    substring,
    when,
)

from lakeferry.functions.json_values import with_parsed_json
from lakeferry.functions.text import decode_utf8_or_hex, try_decode_utf8
from lakeferry.session import register_module_by_value
from lakeferry.sources.tables import read_table

register_module_by_value(__name__)

# Peek limits: messages per topic and preview characters per message.
PEEK_MESSAGES = 10
PREVIEW_CHARACTERS = 500

_JSON_TOKEN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"|\{\s*\}|\[\s*\]|[{}\[\],:]|[^\s"{}\[\],:]+'
)


def indented(json_text: str) -> str:
    """Pretty-print valid JSON with a two-space indent. Only whitespace changes; numbers and escapes are preserved."""
    parts, depth = [], 0
    for token in _JSON_TOKEN.findall(json_text):
        depth += (token in ("{", "[")) - (token in ("}", "]"))
        newline = "\n" + "  " * depth
        if token in ("{", "[", ","):
            parts.append(token + newline)
        elif token in ("}", "]"):
            parts.append(newline + token)
        else:
            parts.append(": " if token == ":" else token)
    return "".join(parts)


def _pretty_print_json(texts: pd.Series) -> pd.Series:
    return texts.map(indented, na_action="ignore")


def _limit_per_topic(messages: DataFrame, limit: int) -> DataFrame:
    # Spark pushes the rank filter down as a limit in each scan task, which avoids a full sort of any topic.
    rank = row_number().over(
        Window.partitionBy("topic").orderBy("partition_id", "msg_offset")
    )
    return messages.withColumn("message_no", rank).where(col("message_no") <= limit)


def filter_to_topic_heads(messages: DataFrame, limit: int) -> DataFrame:
    """Filter a stored log to the first `limit` messages of each topic, using predicate pushdown.

    Finding the offset bounds reads only topics, partitions and offsets, so most keys and values are never read.
    """
    max_offsets = (
        _limit_per_topic(messages, limit)
        .groupBy("topic", "partition_id")
        .max("msg_offset")
        .collect()
    )
    predicates = (
        (col("topic") == topic)
        & (col("partition_id") == partition)
        & (col("msg_offset") <= max_offset)
        for topic, partition, max_offset in max_offsets
    )
    return messages.where(reduce(or_, predicates, lit(False)))


def peek(messages: DataFrame, limit: int = PEEK_MESSAGES) -> DataFrame:
    """Return the first `limit` messages of each topic, by partition and offset, with a readable key and preview."""
    first_messages = _limit_per_topic(messages, limit)
    key, value = col("msg_key"), col("msg_value")
    is_json = isnotnull("parsed")
    value_text = coalesce(
        pandas_udf(_pretty_print_json, "string")(when(is_json, try_decode_utf8(value))),
        decode_utf8_or_hex(value),
    )
    return with_parsed_json(first_messages, "parsed", try_decode_utf8(value)).select(
        "topic",
        "message_no",
        "partition_id",
        "msg_offset",
        when(length(key) > 0, decode_utf8_or_hex(key))
        .otherwise("N/A")
        .alias("key_text"),
        is_json.alias("is_json"),
        length(value).cast("bigint").alias("value_bytes"),
        concat(substring(value_text, 1, PREVIEW_CHARACTERS), lit("...")).alias(
            "preview"
        ),
    )


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first ten messages of each topic."""
    return peek(
        filter_to_topic_heads(
            read_table(spark, data_dir, "topic_messages"), PEEK_MESSAGES
        )
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode keys and values as UTF-8, falling back to hex; `key_form` and `value_form` give the format used."""
    decoded_columns = []
    for part in ("key", "value"):
        payload = col(f"msg_{part}")
        payload_format = when(try_decode_utf8(payload).isNotNull(), "text").when(
            payload.isNotNull(), "hex"
        )
        decoded_columns += [
            decode_utf8_or_hex(payload).alias(f"{part}_text"),
            payload_format.alias(f"{part}_form"),
        ]
    return messages.select("topic", "partition_id", "msg_offset", *decoded_columns)


def binary_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every message's binary key and value for JSON output."""
    return decode_payloads(read_table(spark, data_dir, "topic_messages"))
