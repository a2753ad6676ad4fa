"""Data contracts that define a dataset's schema, source and destination."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

import yaml

from lakeferry.errors import ContractError

WatermarkValue = datetime | int

CONTRACT_SUFFIX = ".yaml"

# Required contract sections, and the allowed values of enumerated settings (case-insensitive).
SECTIONS = ("producer", "dataset", "kafka_config", "s3_landing_config")
ALLOWED_VALUES = {
    "source_type": ("rdbms", "flat_file"),
    "db_type": ("postgresql",),
    "mode": ("full", "watermark"),
    "watermark_type": ("timestamp", "integer", "na"),
    "data_format": ("json", "jsonl"),
}

# Maps contract field types to Spark types. Spark's default `decimal` has scale 0 and would drop the fraction.
FIELD_TYPES = {
    "string": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "decimal": "decimal(38,18)",
    "bytes": "binary",
}


@dataclass(frozen=True)
class Field:
    name: str
    declared_type: str
    nullable: bool = True

    @property
    def spark_type(self) -> str:
        """The field's Spark type. Raises ContractError if the declared type is unsupported."""
        normalized_type = self.declared_type.lower().replace(" ", "")
        if re.fullmatch(r"decimal\(\d+,\d+\)", normalized_type):
            return normalized_type
        if normalized_type not in FIELD_TYPES:
            raise ContractError(
                f"field {self.name} has the unknown type {self.declared_type!r}"
            )
        return FIELD_TYPES[normalized_type]


@dataclass(frozen=True)
class Watermark:
    """The monotonically increasing column used to extract a table incrementally."""

    column: str
    kind: str
    initial: str

    def parse(self, value: object) -> WatermarkValue:
        """Parse a watermark as its declared type, without type inference. Raises ValueError on a mismatch."""
        if self.kind == "integer" and re.fullmatch(r"[+-]?[0-9]+", str(value)):
            return int(value)
        if self.kind == "timestamp" and isinstance(value, str):
            timestamp = datetime.fromisoformat(value)
            return (
                timestamp.astimezone(timezone.utc).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        raise ValueError(f"{value!r} is no watermark of type {self.kind}")


@dataclass(frozen=True)
class Contract:
    """A validated contract. `watermark` is None for datasets that get a full load on every run.

    `ordered` publishes rows in watermark order, at the cost of a sort, and
    `all_columns` also publishes columns that are not declared in the schema.
    """

    entity: str
    source_type: str
    fields: tuple[Field, ...]
    primary_keys: tuple[str, ...]
    topic: str
    prefix: str
    watermark: Watermark | None = None
    ordered: bool = False
    all_columns: bool = False
    fetch_size: int = 10_000
    flush_count: int = 1_000
    flush_seconds: int = 30
    idle_seconds: int = 180
    brokers: str | None = None
    source: Mapping[str, Any] = field(default_factory=dict, repr=False)
    store: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        """Names of non-nullable fields, in contract order. Primary keys are always non-nullable."""
        return [
            f.name for f in self.fields if not f.nullable or f.name in self.primary_keys
        ]

    @property
    def event_time(self) -> str | None:
        """The event-time column used for date partitioning, or None if records are partitioned by load date."""
        if self.watermark is None or self.watermark.kind != "timestamp":
            return None
        return next(
            (
                name
                for name in self.columns
                if name.lower() == self.watermark.column.lower()
            ),
            None,
        )


def find_validation_errors(
    text: str, has_files: Callable[[str], bool] = lambda pattern: True
) -> dict[str, str]:
    """Validate all settings of a contract and return the error messages keyed by setting name.

    Settings in a missing section are skipped. `has_files` checks whether a source's glob pattern matches any file.
    """
    errors: dict[str, str] = {}

    def validate(name: str, parse_fn: Callable, *args: object) -> Any:
        try:
            return parse_fn(*args)
        except ContractError as error:
            errors[name] = str(error)

    if (config := validate("yaml", _load, text)) is None:
        return errors
    producer, dataset, kafka_config, store = (
        validate(name, _setting, config, name, dict) for name in SECTIONS
    )
    if producer is not None:
        source_type = validate("source_type", _choice, producer, "source_type")
        source = producer.get("source_config")
        if source_type == "rdbms":
            validate("db_type", _choice, source, "db_type")
        pattern = (
            validate("file_path", _setting, source, "file_path", str)
            if source_type == "flat_file"
            else None
        )
        if pattern is not None and not has_files(pattern):
            errors["file_path"] = f"no file matches {pattern}"
    if dataset is not None:
        load_config = dataset.get("incremental_load")
        if isinstance(load_config, dict) and "mode" in load_config:
            validate("mode", _choice, load_config, "mode")
        validate("watermark_type", _choice, load_config, "watermark_type")
        validate("entity_name", _setting, dataset, "entity_name", str)
        validate("primary_keys", _setting, dataset, "primary_keys", list)
        validate("fields", _setting, dataset.get("data_schema"), "fields", list)
    if kafka_config is not None:
        validate("topic", _setting, kafka_config, "topic", str)
    if store is not None:
        validate("data_format", _choice, store, "data_format")
        validate("prefix", _prefix, store)
    return errors


def parse_contract(text: str) -> Contract:
    """Parse a YAML contract. Raises ContractError on the first error that would prevent ingestion."""
    config = _load(text)
    producer, dataset, kafka_config, store = (
        _setting(config, name, dict) for name in SECTIONS
    )

    source_type = _choice(producer, "source_type")
    source = _setting(producer, "source_config", dict)
    if source_type == "flat_file":
        _setting(source, "file_path", str)
    if ".." in _prefix(store).split("/"):
        raise ContractError("prefix must name a folder inside the lake")
    if len(_setting(source, "delimiter", str, ",")) != 1:
        raise ContractError("delimiter must be one character")
    _choice(store, "data_format")
    load_config = _setting(dataset, "incremental_load", dict)
    schema = _setting(dataset, "data_schema", dict)
    return Contract(
        entity=_name(dataset, "entity_name"),
        source_type=source_type,
        fields=tuple(_parse_field(entry) for entry in _setting(schema, "fields", list)),
        primary_keys=tuple(map(str, _setting(dataset, "primary_keys", list, []))),
        topic=_name(kafka_config, "topic"),
        prefix=_prefix(store),
        watermark=_parse_watermark(load_config) if source_type == "rdbms" else None,
        ordered=_setting(load_config, "ordered", bool, False),
        all_columns=_setting(schema, "all_columns", bool, False),
        fetch_size=_setting(dataset, "fetch_size", int, Contract.fetch_size),
        flush_count=_setting(store, "flush_message_count", int, Contract.flush_count),
        flush_seconds=_setting(
            store, "flush_interval_seconds", int, Contract.flush_seconds
        ),
        idle_seconds=_setting(
            store, "ingestion_timeout_seconds", int, Contract.idle_seconds
        ),
        brokers=kafka_config.get("bootstrap_servers"),
        source=source,
        store=store,
    )


def resolve_secret(value: object) -> str:
    """Expand ${NAME} placeholders from environment variables, to keep credentials out of contracts."""
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], str(value))
    except KeyError as error:
        raise ContractError(
            f"environment variable {error.args[0]} is not set"
        ) from None


def _load(text: str) -> dict:
    try:
        config = yaml.safe_load(text)
    except (yaml.YAMLError, ValueError, RecursionError) as error:
        # The parser's full message quotes the offending line, which may contain a password.
        raise ContractError(
            f"unreadable YAML: {getattr(error, 'problem', 'bad value')}"
        ) from None
    if not isinstance(config, dict):
        raise ContractError("the contract is no YAML mapping")
    return config


def _setting(section: object, name: str, expected: type, default: Any = None) -> Any:
    value = section.get(name) if isinstance(section, dict) else None
    if value is None and default is None:
        raise ContractError(f"{name} is missing")
    if expected is int and isinstance(value, str) and value.isdecimal():
        return int(value)
    if value is not None and not isinstance(value, expected):
        raise ContractError(f"{name} must be of type {expected.__name__}")
    return default if value is None else value


def _choice(section: object, name: str, default: str | None = None) -> str:
    value = _setting(section, name, str, default)
    if value.lower() not in ALLOWED_VALUES[name]:
        raise ContractError(
            f"{name} is {value!r}; allowed are {', '.join(ALLOWED_VALUES[name])}"
        )
    return value.lower()


def _name(section: dict, name: str) -> str:
    """Read a table or topic name. It is interpolated into SQL and paths, so only simple identifiers are allowed."""
    value = _setting(section, name, str)
    if not re.fullmatch(r"\w+([.-]\w+)*", value):
        raise ContractError(f"{name} {value!r} is not a plain name")
    return value


def _prefix(store: dict) -> str:
    prefix = _setting(store, "prefix", str)
    if not prefix.endswith("/"):
        raise ContractError(f"prefix {prefix!r} must end with '/'")
    return prefix


def _parse_field(entry: object) -> Field:
    return Field(
        _setting(entry, "name", str),
        _setting(entry, "type", str),
        _setting(entry, "nullable", bool, True),
    )


def _parse_watermark(load_config: dict) -> Watermark | None:
    if _choice(load_config, "mode", default="watermark") == "full":
        _choice(load_config, "watermark_type", default="na")
        return None
    watermark_type = _choice(load_config, "watermark_type")
    initial_value = _setting(load_config, "initial_watermark_value", object, "")
    return Watermark(
        _setting(load_config, "watermark_column", str),
        watermark_type,
        str(initial_value),
    )
