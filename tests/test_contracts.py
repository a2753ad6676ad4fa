"""Tests for contract parsing and validation. All malformed and malicious inputs are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
import yaml

from lakeferry.contracts import (
    SECTIONS,
    Field,
    Watermark,
    find_validation_errors,
    parse_contract,
    resolve_secret,
)
from lakeferry.errors import ContractError
from tests.odd_shop import make_watermark_config, make_contract_yaml

ITEMS_CONTRACT_YAML = make_contract_yaml(
    "items",
    {"id": "integer", "name": "string", "updated_at": "timestamp"},
    ["id"],
    load=make_watermark_config("updated_at", "timestamp", "2023-01-01 00:00:00"),
    required=("updated_at",),
)


def test_parses_columns_keys_and_defaults():
    contract = parse_contract(ITEMS_CONTRACT_YAML)
    assert contract.columns == ["id", "name", "updated_at"]
    assert contract.required == ["id", "updated_at"]
    assert (contract.event_time, contract.fetch_size, contract.idle_seconds) == (
        "updated_at",
        2,
        180,
    )


def test_allowed_values_are_case_insensitive():
    uppercase_yaml = ITEMS_CONTRACT_YAML.replace("rdbms", "RDBMS").replace(
        "watermark_type: timestamp", "watermark_type: TIMESTAMP"
    )
    assert (
        parse_contract(uppercase_yaml).watermark
        == parse_contract(ITEMS_CONTRACT_YAML).watermark
    )


@pytest.mark.parametrize(
    "old, new",
    [
        ("rdbms", "rest api"),
        ("rdbms", "flat_file"),
        ("watermark_type: timestamp", "watermark_type: date"),
        ("watermark_type: timestamp", "mode: delta"),
        ("jsonl", "avro"),
        ("bronze/items/", "bronze/items"),
        ("bronze/items/", "../items/"),
        ("entity_name: items", "entity_name: items; DROP TABLE items"),
        ("fetch_size: 2", "fetch_size: many"),
        ("fetch_size: 2", "fetch_size: ["),
        (ITEMS_CONTRACT_YAML, ""),
        (ITEMS_CONTRACT_YAML, "- a list"),
    ],
)
def test_invalid_contract_is_rejected(old, new):
    with pytest.raises(ContractError):
        parse_contract(ITEMS_CONTRACT_YAML.replace(old, new))


@pytest.mark.parametrize("section", SECTIONS)
def test_every_section_is_required(section):
    document = {
        name: content
        for name, content in yaml.safe_load(ITEMS_CONTRACT_YAML).items()
        if name != section
    }
    with pytest.raises(ContractError, match=section):
        parse_contract(yaml.safe_dump(document))


def test_validation_reports_all_invalid_settings():
    assert (
        find_validation_errors(ITEMS_CONTRACT_YAML.replace("postgresql", "PostgreSQL"))
        == {}
    )
    invalid_yaml = (
        ITEMS_CONTRACT_YAML.replace("postgresql", "oracle")
        .replace("jsonl", "' json'")
        .replace("kafka_config", "kafka")
    )
    invalid_yaml = invalid_yaml.replace("entity_name: items", "entity_name: 7").replace(
        "watermark_type: timestamp", "mode: null"
    )
    assert (
        ",".join(sorted(find_validation_errors(invalid_yaml)))
        == "data_format,db_type,entity_name,kafka_config,mode,watermark_type"
    )
    assert set(find_validation_errors("- a list")) == {"yaml"} and set(
        find_validation_errors("{}")
    ) == set(SECTIONS)


def test_decimal_types_preserve_scale_and_unknown_types_are_rejected():
    assert Field("price", "decimal").spark_type == "decimal(38,18)"
    assert Field("price", "Decimal(10, 4)").spark_type == "decimal(10,4)"
    with pytest.raises(ContractError, match="unknown type"):
        _ = Field("price", "money").spark_type


def test_watermarks_are_parsed_as_their_declared_type():
    id_watermark = Watermark("id", "integer", "0")
    time_watermark = Watermark("at", "timestamp", "2023-01-01")
    assert id_watermark.parse("20230101") == id_watermark.parse(20230101) == 20230101
    noon = datetime(2023, 1, 1, 12)
    assert (
        time_watermark.parse("2023-01-01T12:00:00.000000")
        == time_watermark.parse("2023-01-01T13:00+01:00")
        == noon
    )
    for watermark, value in [
        (id_watermark, "7.5"),
        (id_watermark, True),
        (id_watermark, None),
        (time_watermark, 20230101),
        (time_watermark, "soon"),
    ]:
        with pytest.raises(ValueError):
            watermark.parse(value)


def test_secrets_resolve_from_environment_and_do_not_leak(monkeypatch):
    # Dummy password for this test only.
    monkeypatch.setenv("SHOP_PASSWORD", "plum-kettle")
    assert resolve_secret("${SHOP_PASSWORD}") == "plum-kettle"
    with pytest.raises(ContractError, match="SHOP_UNSET"):
        resolve_secret("${SHOP_UNSET}")
    assert "plum-kettle" not in repr(
        parse_contract(
            ITEMS_CONTRACT_YAML.replace("port: 5432", "password: plum-kettle")
        )
    )
    with pytest.raises(ContractError) as error:
        parse_contract(
            ITEMS_CONTRACT_YAML.replace("port: 5432", 'password: "plum-kettle" [')
        )
    assert "plum-kettle" not in str(error.value)


@pytest.mark.parametrize(
    "path",
    sorted(Path(__file__).parents[1].glob("examples/*.yaml")),
    ids=lambda path: path.name,
)
def test_example_contracts_are_valid(path):
    assert all(field.spark_type for field in parse_contract(path.read_text()).fields)
