"""Generate a small retail dataset in which nearly every row covers an edge case.

All people, addresses and malformed payloads are synthetic test data. Values are sampled from
short lists so that ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import yaml

EDGE_CASE_DATASET = "odd_shop"

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
BYTES = pa.binary()

SCHEMAS = {
    "retail_transactions": dict(
        invoiceno=TEXT,
        stockcode=TEXT,
        description=TEXT,
        quantity=INT,
        invoicedate=TIME,
        unitprice=pa.decimal128(10, 4),
        customerid=TEXT,
        country=TEXT,
        loaded_at=TIME,
    ),
    "customer_demographics": dict(
        record_no=LONG,
        customer_id=TEXT,
        name=TEXT,
        age=INT,
        city=TEXT,
        occupation=TEXT,
        email=TEXT,
        contact_number=TEXT,
        exported_at=TIME,
    ),
    "export_lines": dict(file_name=TEXT, line_no=LONG, line=TEXT),
    "crm_files": dict(file_path=TEXT, modified_at=TIME, content=TEXT),
    "topic_messages": dict(
        topic=TEXT,
        partition_id=LONG,
        msg_offset=LONG,
        msg_key=BYTES,
        msg_value=BYTES,
        broker_ts=TIME,
    ),
    "bronze_lines": dict(object_path=TEXT, line_no=LONG, line=TEXT, landed_at=TIME),
    "consumer_commits": dict(
        group_id=TEXT,
        topic=TEXT,
        partition_id=LONG,
        next_offset=LONG,
        committed_at=TIME,
    ),
    "contract_files": dict(file_name=TEXT, content=TEXT),
    "state_files": dict(file_name=TEXT, content=TEXT),
    "events": dict(
        event_id=LONG,
        ts=TIME,
        user_id=LONG,
        event_type=TEXT,
        value=pa.float64(),
        props=TEXT,
    ),
}

SALES_PREFIX = "bronze/shop/transactions/"
CRM_PREFIX = "bronze/crm/customer_demographics/"
SALES_FIELDS = dict(
    invoiceno="string",
    stockcode="string",
    description="string",
    quantity="integer",
    invoicedate="timestamp",
    unitprice="decimal",
    customerid="integer",
    country="string",
)
CRM_FIELDS = dict(
    customer_id="string",
    name="string",
    age="integer",
    city="string",
    occupation="string",
    email="string",
    contact_number="string",
)

SAVED_WATERMARK = datetime(2024, 10, 15, 12)
TICK = timedelta(microseconds=1)

DAYS = [
    datetime(1970, 1, 1),
    datetime(2009, 12, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 4, 1),
    datetime(2023, 10, 1),
    datetime(2023, 11, 27),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 6, 1),
    SAVED_WATERMARK - timedelta(days=30),
    datetime(2024, 10, 1),
    datetime(2024, 10, 8),
    SAVED_WATERMARK,
    datetime(2024, 10, 29),
    datetime(2024, 11, 25),
    datetime(2024, 12, 1),
    datetime(2024, 12, 2),
    datetime(2024, 12, 30),
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    TICK,
    -TICK,
    timedelta(seconds=30),
    timedelta(minutes=61, milliseconds=500),
]
DELAYS = (
    [timedelta(0)] * 4
    + [timedelta(seconds=29), timedelta(hours=-3)]
    + [timedelta(days=n) for n in (1, 7, 70)]
)
CUSTOMERS = (
    ["70001"] * 6
    + [str(n) for n in range(100, 112)]
    + [None, None, "", "GUEST", " 101", "102.0", " .0", "9"]
)
PRODUCTS = (
    ["A1"] * 5
    + [f"P{n}" for n in range(8)]
    + [None, "a1", " A1 ", "", " ", "É7", "\U0001f33f", "\uff21"]
)
TEXTS = [
    "MUG",
    "MUG",
    " MUG ",
    "mug",
    "",
    None,
    'SAY "HI", L\\R',
    "TAB\tBELL\x07",
    "TWO\nLINES",
    "É \U0001f33f \u2028",
]
COUNTRIES = ["Norvalia"] * 4 + ["norvalia", "Norvalia ", "Kålmark", "", None]

# Raw JSON values randomly substituted for valid field values.
EDGE_CASE_JSON_VALUES = (
    'null true [] {} [1,"a"] {"a":{"b":null}} "" "12" "+12" "-3" "007" "12.0" 12.0 12 -0 1e2 2.5 0.00005 2147483647'
    ' 2147483648 -2147483648 "2147483648" 99999999999999999999 "£3.50" "3." ".5" "1e2" "999999.99994" "999999.99995"'
    ' "12\\n" "\\u0031" "١٢" "2024-02-30T10:00:00" "2024-10-01T24:00:00" "2024-10-01T10:00:60" "2024-10-01"'
    ' "2024-10-01T10:00:00Z" "2024-10-01T10:00:00.5" "2024-10-01T10:00:00.1234567" "0001-01-01T00:00:00"'
    ' "0000-01-01T00:00:00" "2024-10-01T10:00:00."'
).split() + ['" 12"', '"2024-10-01 10:00:00"']
NON_OBJECT_PAYLOADS = [
    *'42 null "text" [] [{"a":1}] ping {"a":NaN} {"a":1,} {"a":01} {"a":1}] {"a":1},[2] {"a":1}{"a":2} {"a"'.split(),
    "{'invoiceno': 'x'}",
    '{"a":"raw\ttab"}',
    '{"a":1} // note',
    "",
    " ",
]


def make_contract_yaml(
    entity: str,
    fields: dict[str, str],
    primary_keys: list[str],
    source: dict | None = None,
    load: dict | None = None,
    topic: str | None = None,
    required: tuple[str, ...] = (),
    **landing_config: object,
) -> str:
    """Build a YAML data contract: flat-file if `source` has a file_path, and full-load unless `load` is given."""
    source = source or {
        "db_type": "postgresql",
        "host": "db.invalid",
        "port": 5432,
        "database": "shop",
    }
    schema_fields = [
        {"name": name, "type": data_type, "nullable": name not in required}
        for name, data_type in fields.items()
    ]
    contract = {
        "producer": {
            "source_type": "flat_file" if "file_path" in source else "rdbms",
            "source_config": source,
        },
        "dataset": {
            "entity_name": entity,
            "primary_keys": primary_keys,
            "fetch_size": 2,
            "incremental_load": load or {"mode": "full", "watermark_type": "NA"},
            "data_schema": {"fields": schema_fields},
        },
        "kafka_config": {
            "bootstrap_servers": "broker.invalid:9092",
            "topic": topic or f"raw_{entity}",
        },
        "s3_landing_config": {
            "prefix": f"bronze/{entity}/",
            "data_format": "jsonl",
            **landing_config,
        },
    }
    return yaml.safe_dump(contract)


def make_watermark_config(column: str, watermark_type: str, initial_value: str) -> dict:
    return {
        "watermark_column": column,
        "watermark_type": watermark_type,
        "initial_watermark_value": initial_value,
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    sales = _generate_sales(rng)
    crm = _generate_crm(rng)
    customers = [row[1:] for row in crm]
    messages = _generate_messages(rng, sales, customers)
    tables = {
        "retail_transactions": sales,
        "customer_demographics": crm,
        "export_lines": _generate_export_lines(rng),
        "crm_files": _generate_crm_files(rng, customers),
        "topic_messages": messages,
        "bronze_lines": _generate_bronze_lines(rng, sales, customers),
        "consumer_commits": _commits(rng, messages),
        "contract_files": _generate_contract_files(),
        "state_files": [
            (
                "retail_transactions_load_state.json",
                json.dumps({"last_watermark_value": SAVED_WATERMARK.isoformat()}),
            ),
            ("events_load_state.json", '{"last_watermark_value": "9"}'),
            ("consumer_commits_load_state.json", '{"last_watermark_value": "7'),
        ],
        "events": [
            (
                event_id,
                rng.choice([None, _generate_timestamp(rng)]),
                rng.choice([None, 3]),
                "view",
                0.5,
                rng.choice(TEXTS),
            )
            for event_id in [1, 9, 9, 10, 10, 11, 100, 2**40]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + rng.choice(TIME_OFFSETS)


def _generate_sales(rng: Random) -> list[tuple]:
    quantities = [1, 1, 1, 2, 2, 3, 12, 12, -1, -2, -30, 0, None]
    prices = [
        Decimal(text)
        for text in ("2.55", "2.55", "3.1", "3.1", "0.0001", "0", "-120", "7.25")
    ] + [None]
    rows = []
    for i in range(90):
        invoice_no = rng.choice([str(i)] * 9 + [None, "1", "", "C7"])
        event_time = _generate_timestamp(rng)
        customer_id = rng.choice(CUSTOMERS)
        country = rng.choice(COUNTRIES)
        for _ in range(rng.choice([1, 2, 4, 6, 14])):
            loaded_at = (
                max(event_time, DAYS[2])
                + rng.choice(DELAYS)
                + rng.choice(TIME_OFFSETS[:6])
            )
            invoice_date = None if rng.random() < 0.04 else event_time
            line_item = (
                rng.choice(PRODUCTS),
                rng.choice(TEXTS),
                rng.choice(quantities),
                invoice_date,
                rng.choice(prices),
            )
            rows.append(
                (
                    invoice_no,
                    *line_item,
                    customer_id,
                    rng.choice([country] * 9 + [None]),
                    loaded_at,
                )
            )
    for quantity in (2**31 - 1, -(2**31)):
        rows.append(
            (
                "HUGE",
                "P1",
                "MUG",
                quantity,
                DAYS[7],
                Decimal("999999.9999"),
                "100",
                "Quorra",
                DAYS[7],
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_crm(rng: Random) -> list[tuple]:
    emails = [None, "", "none", "A@x.test", " a@x.test "] + [
        f"u{n}@x.test" for n in range(150)
    ]
    phone_numbers = [None, "0", "123456", "(999) 123-4567", "9991234567"] + [
        f"+999 555 {n:04d}" for n in range(150)
    ]
    customer_ids = sorted(
        set(CUSTOMERS) - {None, "GUEST", " 101", "102.0", " .0", "9"}
    ) + [None, "103 ", "200", "201", "202"]

    def generate_profile() -> list:
        age = rng.choice([None, -1, 0, 1, 9, 10, 39, 120, 121])
        city_and_occupation = rng.choice(["Bay", "Cross", None]), rng.choice(
            ["Nurse", "", None]
        )
        return [
            rng.choice(TEXTS),
            age,
            *city_and_occupation,
            rng.choice(emails),
            rng.choice(phone_numbers),
        ]

    profiles = {customer_id: generate_profile() for customer_id in customer_ids}
    rows = []
    profiles["200"][4:], profiles["201"][4:], profiles["202"][5] = (
        (emails[3], "0"),
        (emails[4], phone_numbers[3]),
        phone_numbers[4],
    )
    for exported_at in (DAYS[3], DAYS[4], DAYS[7], DAYS[9], SAVED_WATERMARK):
        for customer_id in rng.sample(customer_ids, len(customer_ids) - 3) + rng.sample(
            customer_ids, 3
        ):
            if rng.random() < 0.4:
                field_index = rng.randrange(6)
                profiles[customer_id][field_index] = generate_profile()[field_index]
            rows.append((customer_id, *profiles[customer_id], exported_at))
    rows.append((None, *generate_profile(), DAYS[5]))
    return [
        (record_no, *row)
        for record_no, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]


def _generate_json_record(rng: Random, field_names: list[str], row: tuple) -> str:
    if rng.random() < 0.12:
        return rng.choice(NON_OBJECT_PAYLOADS)

    def serialize(value: object) -> str:
        serializable = value.isoformat() if isinstance(value, datetime) else value
        return json.dumps(serializable, default=str, ensure_ascii=rng.random() < 0.5)

    fields = [(name, serialize(value)) for name, value in zip(field_names, row)]
    field_index = rng.randrange(len(field_names))
    mutation_draw = rng.random()
    if mutation_draw < 0.4:
        fields[field_index] = (
            field_names[field_index],
            rng.choice(EDGE_CASE_JSON_VALUES),
        )
    elif mutation_draw < 0.45:
        del fields[field_index]
    elif mutation_draw < 0.5:
        fields[field_index] = (field_names[field_index].title(), fields[field_index][1])
    elif mutation_draw < 0.6:
        fields.insert(
            field_index,
            (
                rng.choice([*field_names, "promo", ""]),
                rng.choice(EDGE_CASE_JSON_VALUES),
            ),
        )
    return rng.choice(["{%s}", " { %s } "]) % ", ".join(
        f'"{name}": {value}' for name, value in fields
    )


def _generate_messages(
    rng: Random, sales: list[tuple], crm: list[tuple]
) -> list[tuple]:
    time_steps = [
        timedelta(seconds=n)
        for n in (0, 0, 0, 1, 4, 5, 10, 29, 30, 60, 180, 900, -40, -4000)
    ]
    time_steps += [timedelta(seconds=180) - TICK]
    partitions = [
        ("raw_transactions", 0, 0, 330, SALES_FIELDS, sales, 2),
        ("raw_transactions", 1, 2**32 - 40, 330, SALES_FIELDS, sales, 2),
        ("raw_transactions", 5, 17, 1, SALES_FIELDS, sales, 2),
        ("raw_customer_demographics", 0, 0, 120, CRM_FIELDS, crm, 1),
        ("raw_customer_demographics", 1, 0, 120, CRM_FIELDS, crm, 1),
        ("audit.log", 0, 65_500, 6, SALES_FIELDS, sales, 2),
    ]
    rows = []
    for (
        topic,
        partition,
        offset,
        count,
        fields,
        source_rows,
        key_field_count,
    ) in partitions:
        current_ts = datetime(2024, 10, 1)
        sent_messages = []
        for i in range(count):
            row = rng.choice(source_rows)
            key = json.dumps(dict(zip(list(fields)[:key_field_count], row))).encode()
            key = rng.choice(
                [key] * 25 + [None, b"", b"\xff\xfe", b"17", b'{"customer_id": 7}']
            )
            value = _generate_json_record(rng, list(fields), row).encode()
            corrupt_values = [
                None,
                None,
                value + b"\xa3",
                b"\xc0\xaf",
                b"\xed\xa0\x80",
                value + b"\r",
            ]
            value = rng.choice(
                [value] * 60
                + corrupt_values
                + [value.replace(b', "', b',\n"'), b'["%s"]' % (b"x" * 900)]
            )
            in_burst = 40 <= i < 100
            current_ts += timedelta(0) if in_burst else rng.choice(time_steps)
            broker_ts = current_ts
            if sent_messages and rng.random() < 0.1:
                key, value, original_ts = rng.choice(sent_messages)
                broker_ts = (
                    current_ts
                    if i < count - 25
                    else original_ts
                    + timedelta(days=14)
                    + rng.choice(TIME_OFFSETS[3:6])
                )
            sent_messages.append((key, value, broker_ts))
            rows.append((topic, partition, offset, key, value, broker_ts))
            offset += rng.choice([1] * 30 + [2, 2, 70_000, 2**21])
    return rows


def _commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("s3_ingestion_group", "raw_transactions", 5, 900, DAYS[9]),
        ("idle", "gone", 0, 1, DAYS[9]),
    ]
    for group_id in ("s3_ingestion_group", "audit_reader"):
        candidates = [
            row
            for row in messages
            if (row[0], row[1]) != ("raw_customer_demographics", 1)
        ]
        for topic, partition, offset, *_ in rng.sample(candidates, 14):
            rows.append(
                (
                    group_id,
                    topic,
                    partition,
                    offset + rng.randrange(2),
                    rng.choice(DAYS[9:12]),
                )
            )
    return rows + rows[:5]


def _generate_bronze_lines(
    rng: Random, sales: list[tuple], crm: list[tuple]
) -> list[tuple]:
    paths = [
        f"{SALES_PREFIX}manual/fix 1+1%.jsonl",
        f"{SALES_PREFIX}1-0-5-9-x.jsonl",
        "top.jsonl",
        "_odd/a:b/../x",
    ]
    paths += [
        f"{SALES_PREFIX[:-1]}_old/year=2024/1-0-0-9-.jsonl",
        f"{CRM_PREFIX}year=2024/1-0-9-3-backwards.jsonl",
    ]
    for i in range(60):
        start_offset = rng.choice([0, 2**32]) + rng.randrange(0, 60, 5)
        file_prefix = f"20241001000000-{rng.choice(['0', '1', '01'])}-{start_offset}-{start_offset + rng.choice([0, 4, 4, 9, 20])}"
        date_partition = rng.choice(DAYS[9:12]).strftime("year=%Y/month=%m/day=%d")
        paths.append(
            f"{rng.choice([SALES_PREFIX, SALES_PREFIX, CRM_PREFIX])}{date_partition}/{file_prefix}-{i}.jsonl"
        )
    rows = []
    for path in paths:
        fields, source_rows = (
            (CRM_FIELDS, crm) if path.startswith(CRM_PREFIX) else (SALES_FIELDS, sales)
        )
        landed_at = rng.choice(DAYS[9:12])
        for line_no in range(1, rng.choice([2, 5, 24])):
            rows.append(
                (
                    path,
                    line_no,
                    _generate_json_record(rng, list(fields), rng.choice(source_rows)),
                    landed_at,
                )
            )
    return rows + [(f"{SALES_PREFIX}manual/returns.jsonl", 1, "a\rb\r", DAYS[9])]


def _generate_crm_files(rng: Random, crm: list[tuple]) -> list[tuple]:
    def generate_json_array() -> str:
        payloads = (
            _generate_json_record(rng, list(CRM_FIELDS), row)
            for row in rng.sample(crm, 8)
        )
        elements = [
            payload for payload in payloads if payload not in NON_OBJECT_PAYLOADS
        ] + ['{"customer_id": "300"}', "{}"]
        elements += rng.sample(
            [
                "null",
                "7",
                '"{\\"customer_id\\": \\"1\\"}"',
                '[{"customer_id": "1"}]',
                '""',
            ],
            2,
        )
        return (
            "\n["
            + rng.choice([",", ",\r\n  "]).join(rng.sample(elements, len(elements)))
            + "] "
        )

    contents = [generate_json_array() for _ in range(8)] + [
        generate_json_array()[:-9],
        generate_json_array() + "x",
        generate_json_array() + "]",
        "[1,]",
        "[{'a':1}]",
    ]
    contents += [
        "",
        "[]",
        "null",
        '"[]"',
        '{"customer_id": "1"}',
        '[{"a":NaN}]',
        "[1],[2]",
    ]
    rows = [
        (f"crm/drop {n}.json", rng.choice(DAYS[-4:]), content)
        for n, content in enumerate(contents)
    ]
    return rows + [
        (f"crm/other{suffix}", DAYS[-1], generate_json_array())
        for suffix in (".jsonl", ".json.bak", ".JSON")
    ]


def _generate_export_lines(rng: Random) -> list[tuple]:
    valid_values = [
        ["1", '""', "", " 2 ", "x" * 20],
        ["A1", '"A;1"'],
        ["MUG", '"MUG, 9"""', '""""', "L\\R", "\U0001f33f" * 255, ""],
        ["1", "-2", "+3", '"4"', "", "2147483647"],
        ["2024-02-29 08:09:00", "2024-10-01 00:00:00.5", ""],
        ["2.55", "0.00005", "-1", "999999.99994", ""],
        ["70001", "", '""'],
        ["Norvalia", '"Tessaly, Upper"', ""],
    ]
    edge_case_values = [
        ["x" * 21],
        ['A"1', '"A"1', ' "A1"'],
        ['"CUT OFF', "x" * 256],
        ["two", '""', " 1", "1.0", "2147483648"],
        [
            "1/31/2023 8:09 AM",
            "12/1/2024 12:00 AM",
            "2/4/2024 12:30 PM",
            "02/04/2024 03:15 PM",
            "2/30/2024 1:00 PM",
        ]
        + [
            "1/1/2024 13:00 PM",
            "1/1/2024 0:10 AM",
            "2023-02-29 00:00:00",
            "2024-10-01T00:00:00",
            '""',
        ],
        ["£3.09", "£-1£", "£", '"3,5"', "1e2", "999999.99995", '""'],
        ["9" * 21],
        ["x" * 101],
    ]
    columns = list(SALES_FIELDS)
    headers = [
        columns,
        columns,
        [*columns, "till"],
        [n.upper() for n in columns],
        ['"country"', *columns[1:]],
        columns[:3] + [""],
    ]
    rows = []
    for i in range(36):
        file_name = f"exports/till_{i}" + {0: "_eu.csv", 1: "_eu.csv", 2: ".txt"}.get(
            i % 12, ".csv"
        )
        delimiter, line_ending = (
            ";" if file_name.endswith("_eu.csv") else ","
        ), rng.choice(["", "\r"])
        lines = [[]] * (i == 3) + [rng.choice(headers)]
        for _ in range(rng.choice([0, 3, 12, 25])):
            fields = [rng.choice(choices) for choices in valid_values]
            if i % 3 != 2 and rng.random() < 0.5:
                field_index = rng.choice([*range(8), 4, 4, 5])
                fields[field_index] = rng.choice(edge_case_values[field_index])
            malformed_rows = (
                [fields[:5], [*fields, "T1", ""], [], columns] if i % 3 == 0 else []
            )
            lines.append(rng.choice([fields] * 12 + malformed_rows))
        rows += [
            (file_name, 2 * line_no + 3, delimiter.join(line) + line_ending)
            for line_no, line in enumerate(lines)
        ]
    return rows


def _generate_contract_files() -> list[tuple]:
    sales_keys = ["invoiceno", "stockcode"]
    crm_keys = ["customer_id"]
    sales_contract = make_contract_yaml(
        "retail_transactions",
        SALES_FIELDS,
        sales_keys,
        load=make_watermark_config("invoicedate", "timestamp", "2009-12-01 00:00:00"),
        topic="raw_transactions",
        required=("quantity", "invoicedate", "unitprice"),
        prefix=SALES_PREFIX,
        flush_message_count=20,
    )
    id_watermark = make_watermark_config("event_id", "INTEGER", "0")
    offset_watermark = make_watermark_config("next_offset", "integer", "0")
    events_contract = make_contract_yaml(
        "events", {"event_id": "integer"}, ["event_id"], load=id_watermark
    )
    files = {
        "retail_transactions.yaml": sales_contract,
        "customer_demographics.yaml": make_contract_yaml(
            "customer_demographics",
            CRM_FIELDS | {"tier": "Integer"},
            crm_keys,
            {"file_path": "crm/*.json"},
        ),
        "tills.yaml": make_contract_yaml(
            "tills",
            SALES_FIELDS,
            sales_keys,
            {"file_path": "exports/*_eu.csv", "delimiter": ";"},
        ),
        "events.yaml": events_contract.replace("rdbms", "RDBMS"),
        "corrupt_state.yaml": make_contract_yaml(
            "consumer_commits", {"topic": "string"}, ["topic"], load=offset_watermark
        ),
        "no_column.yaml": make_contract_yaml(
            "state_files", {"owner": "string"}, ["owner"]
        ),
        "no_table.yaml": make_contract_yaml(
            "cards", {"card_no": "string"}, ["card_no"]
        ),
        "no_file.yaml": make_contract_yaml(
            "archive", CRM_FIELDS, crm_keys, {"file_path": "crm_/*.json"}
        ),
        "no_reader.yaml": make_contract_yaml(
            "lines", CRM_FIELDS, crm_keys, {"file_path": "crm/*.jsonl"}
        ),
        "unreadable.yaml": events_contract + "  - [",
        "bad_format.yaml": events_contract.replace("jsonl", "avro"),
        "ignored.yml": events_contract,
    }
    return list(files.items())
