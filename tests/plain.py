"""Pure Python reference implementations of the parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.odd_shop import CRM_FIELDS

REQUIRED = ("invoiceno", "stockcode", "quantity", "invoicedate", "unitprice")
INVALID = object()


class RawJsonFloat:
    """The original text of a JSON number with a fraction or exponent."""

    def __init__(self, text: str):
        self.text = text


def decode_utf8(payload: bytes | None) -> str | None:
    try:
        return None if payload is None else payload.decode()
    except UnicodeDecodeError:
        return None


def parse(payload: bytes | str | None) -> object:
    text = payload if isinstance(payload, str) else decode_utf8(payload)
    try:
        return (
            INVALID
            if text is None
            else json.loads(text, parse_float=RawJsonFloat, parse_constant=int)
        )
    except ValueError:
        return INVALID


def parse_record(payload: bytes | str | None) -> dict | None:
    value = parse(payload)
    return value if isinstance(value, dict) else None


def kind(value: object) -> str:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def integer(value: object, text_pattern: str | None = None) -> int | None:
    if text_pattern and isinstance(value, str) and re.fullmatch(text_pattern, value):
        value = int(value)
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def signed_integer(value: object) -> int | None:
    return integer(value, "[+-]?[0-9]+")


def time(value: object, separator: str = "T") -> datetime | None:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,6}})?"
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(pattern, string(value) or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_month_first_time(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%m/%d/%Y %I:%M %p")
    except ValueError:
        return None


def price(value: object) -> Decimal | None:
    text = value.text if isinstance(value, RawJsonFloat) else str(value)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) or abs(
        Decimal(text)
    ) >= Decimal("999999.99995"):
        return None
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def event_time(payload: bytes | str | None) -> datetime | None:
    return time((parse_record(payload) or {}).get("invoicedate"))


def format_date_partition(timestamp: datetime) -> str:
    return (
        f"year={timestamp.year:04d}/month={timestamp.month:02d}/day={timestamp.day:02d}"
    )


SALE_READERS = {
    "invoiceno": string,
    "stockcode": string,
    "description": string,
    "quantity": integer,
    "invoicedate": time,
    "unitprice": price,
    "customerid": lambda value: integer(value, "[0-9]+"),
    "country": string,
}


def parse_sale(payload: bytes | str | None) -> dict | None:
    """Parse a payload into a typed sale, or return None if a required field is missing or invalid."""
    record = parse_record(payload) or {}
    sale = {name: parser(record.get(name)) for name, parser in SALE_READERS.items()}
    return sale if all(sale[name] is not None for name in REQUIRED) else None


def parse_customer_attributes(record: dict, age_pattern: str | None = None) -> tuple:
    """Return a customer's typed attributes, excluding the ID."""
    names = list(CRM_FIELDS)[1:]
    return tuple(
        integer(record.get(n), age_pattern) if n == "age" else string(record.get(n))
        for n in names
    )


def parse_csv_fields(line: str, delimiter: str) -> list[str | None] | None:
    """Split a CSV line into fields, with None for unquoted empty fields. Return None if the quoting is malformed."""
    fields, text, state = [], "", "start"
    for character in line.removesuffix("\r") + delimiter:
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == delimiter:
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif character == '"' and state != "plain":
            state, text = "quoted", text + '"' * (state == "closed")
        elif character == '"' or state == "closed":
            return None
        else:
            state, text = "plain", text + character
    return None if state == "quoted" else fields
