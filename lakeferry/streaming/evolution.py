"""Schema evolution: add a typed column for each new JSON field without rewriting existing rows.

Each (field path, type) pair becomes one column. Field names may contain any character or differ only
in case, so columns get sanitized, numbered names and store their path and type as metadata.
"""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    inline,
    is_variant_null,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.contracts import Contract
from lakeferry.errors import SourceError
from lakeferry.functions.json_values import json_typed, with_parsed_json
from lakeferry.functions.text import try_decode_utf8
from lakeferry.operators.conform import lenient_readers
from lakeferry.operators.reuse import materialize, with_computed
from lakeferry.shop import BROKER_DATASETS, filter_by_topic
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import stream_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table
from lakeferry.streaming.replay import NO_SPLIT, Parts
from lakeferry.streaming.runner import is_new_batch

_POSITION_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "msg_offset"]
_CHANGE_SCHEMA = "column_name string, member_path string, column_type string"
_CELL_TYPE = "struct<member_path:string,column_type:string,text_value:string,double_value:double,array_length:int>"

# Nesting levels flattened per pass. Passes repeat until no nested objects remain.
_LEVELS_PER_PASS = 3


def get_wide_table(lake: Lake, contract: Contract) -> Table:
    return lake.table(f"silver/{contract.entity}_wide")


def append_with_schema_evolution(
    messages_df: DataFrame,
    lake: Lake,
    contract: Contract,
    splitter: Parts = NO_SPLIT,
    max_columns: int = 5000,
) -> DataStreamWriter:
    """Return a writer that appends each JSON object message to the contract's wide table exactly once.

    Other messages are quarantined, and every new column is logged. A batch that would take the total of added
    columns above `max_columns` (e.g. when a producer puts data in field names) raises SourceError and commits nothing.
    """
    table = get_wide_table(lake, contract)
    changes_table = lake.table(f"audit/{contract.entity}_schema_changes")
    quarantine = lake.table(f"quarantine/{contract.entity}_non_objects")

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not is_new_batch(table, batch_no):
            return
        parsed_df = _with_leaf_fields(batch_df, contract)
        existing_cols = get_added_columns(table)
        batch_fields_df = (
            parsed_df.selectExpr("inline(_leaves)")
            .select("path", _infer_column_type(col("value")))
            .distinct()
        )
        new_fields = sorted(
            set(map(tuple, batch_fields_df.take(max_columns + 1)))
            - set(existing_cols.values())
        )
        if len(existing_cols) + len(new_fields) > max_columns:
            raise SourceError(
                f"the messages of {contract.topic} have over {max_columns} undeclared members"
            )
        new_cols = {
            _build_column_name(index, path): (path, dtype)
            for index, (path, dtype) in enumerate(new_fields, len(existing_cols) + 1)
        }

        if is_new_batch(quarantine, batch_no):
            quarantine.append(
                parsed_df.filter("_other IS NOT NULL").select("_other.*"),
                batch_no=batch_no,
            )
        if new_cols and is_new_batch(changes_table, batch_no):
            changes_df = create_local_dataframe(
                lake.spark,
                [(name, *field) for name, field in new_cols.items()],
                _CHANGE_SCHEMA,
            )
            changes_table.append(
                changes_df.selectExpr("*", f"{batch_no}L AS batch_no").coalesce(1),
                batch_no=batch_no,
            )
        typed_cols = (
            _extract_typed_column(name, path, dtype)
            for name, (path, dtype) in (existing_cols | new_cols).items()
        )
        valid_df = with_computed(
            parsed_df.filter("_other IS NULL"),
            {"_by_path": map_from_entries("_leaves")},
        )
        table.append(
            valid_df.select(*_POSITION_COLUMNS, *contract.columns, *typed_cols),
            batch_no=batch_no,
        )

    return splitter.writer(
        filter_by_topic(messages_df, contract),
        lake.checkpoint(f"silver/{contract.entity}_wide"),
        append_batch,
    )


def get_added_columns(table: Table) -> dict[str, tuple[str, str]]:
    """Return the field path and type of each column added by schema evolution, keyed by column name."""
    fields = table.read().schema if table.exists() else []
    return {
        f.name: (f.metadata["path"], f.metadata["type"])
        for f in fields
        if "path" in f.metadata
    }


def unpivot_added_columns(table: Table) -> DataFrame:
    """Unpivot the added columns into one row per non-null value, represented as text, a double or an array length."""

    def build_cell(name: str, path: str, dtype: str) -> Column:
        value, null_value = col(name), lit(None)
        text_value = (
            null_value if dtype in ("double", "array") else value.cast("string")
        )
        value_cols = (
            text_value,
            value if dtype == "double" else null_value,
            size(value) if dtype == "array" else null_value,
        )
        return when(
            value.isNotNull(),
            struct(lit(path), lit(dtype), *value_cols).cast(_CELL_TYPE),
        )

    cells = array(
        *(build_cell(name, *field) for name, field in get_added_columns(table).items())
    ).cast(f"array<{_CELL_TYPE}>")
    return table.read().select(*_POSITION_COLUMNS, inline(array_compact(cells)))


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topics into tables that add columns for undeclared fields, and return those columns unpivoted."""
    lake = Lake(spark, lake_dir)
    splitter = Parts(2)
    contracts = BROKER_DATASETS.values()
    messages_df = stream_table(spark, data_dir, "topic_messages")
    splitter.replay(
        [
            append_with_schema_evolution(messages_df, lake, contract, splitter)
            for contract in contracts
        ]
    )
    return reduce(
        DataFrame.union,
        (
            unpivot_added_columns(get_wide_table(lake, contract))
            for contract in contracts
        ),
    )


def _with_leaf_fields(messages_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse typed contract fields and flatten undeclared fields into `_leaves`.

    Messages that aren't JSON objects are preserved in `_other`.
    """
    members = col("_members")
    readers = lenient_readers(contract)
    contract_cols = (
        readers.get(f.name, partial(json_typed, spark_type=f.spark_type))(
            members[f.name]
        ).alias(f.name)
        for f in contract.fields
    )
    undeclared = map_filter(members, lambda name, _: ~name.isin(contract.columns))
    df = with_parsed_json(
        messages_df,
        "_members",
        try_decode_utf8(col("msg_value")),
        "map<string,variant>",
    ).select(
        *_POSITION_COLUMNS,
        *contract_cols,
        when(members.isNull(), struct(*messages_df.columns)).alias("_other"),
        _members_with_paths(lit(""), undeclared).alias("_leaves"),
    )
    while True:
        leaves = col("_leaves")
        for _ in range(_LEVELS_PER_PASS):
            leaves = flatten(
                transform(
                    leaves, lambda leaf: coalesce(_expand_object(leaf), array(leaf))
                )
            )
        df = materialize(df.withColumn("_leaves", leaves))
        if df.filter(
            exists("_leaves", lambda leaf: _expand_object(leaf).isNotNull())
        ).isEmpty():
            return df


def _expand_object(leaf: Column) -> Column:
    """Return the members of a JSON object with their paths, or null if the value isn't an object."""
    return _members_with_paths(
        leaf["path"], try_variant_get(leaf["value"], "$", "map<string,variant>")
    )


def _members_with_paths(parent_path: Column, members: Column) -> Column:
    """Return the JSON Pointer (RFC 6901) and value of each non-null member."""

    def build_leaf(entry: Column) -> Column:
        escaped_key = replace(
            replace(entry["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
        )
        return struct(
            concat(parent_path, lit("/"), escaped_key).alias("path"),
            entry["value"].alias("value"),
        )

    return transform(
        map_entries(map_filter(members, lambda _, value: ~is_variant_null(value))),
        build_leaf,
    )


def _infer_column_type(value: Column) -> Column:
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    return when(
        variant_type.isin("string", "boolean", "bigint", "array"), variant_type
    ).otherwise("double")


def _build_column_name(index: int, path: str) -> str:
    return f"added_{index}" + re.sub(r"[^a-z0-9]+", "_", path.lower())[:60]


def _extract_typed_column(name: str, path: str, dtype: str) -> Column:
    value = col("_by_path")[path]
    typed_value = try_variant_get(
        value, "$", "array<variant>" if dtype == "array" else dtype
    )
    return when(_infer_column_type(value) == dtype, typed_value).alias(
        name, metadata={"path": path, "type": dtype}
    )
