"""Row-by-row reference implementations of jobs that are hard to express in SQL, each named after its job."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from itertools import permutations
from math import ceil

import yaml

from tests import plain
from tests.compare import read_stored_rows
from tests.odd_shop import CRM_FIELDS, CRM_PREFIX, SALES_FIELDS, SALES_PREFIX

EXPECTED: dict[str, Callable[[str], Iterable[tuple]]] = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def messages(data: str, topic: str | None = None) -> list:
    topic_messages = (
        m for m in read_stored_rows(data, "topic_messages") if topic in (None, m.topic)
    )
    return sorted(topic_messages, key=lambda m: (m.msg_offset, m.partition_id))


def partitions(data: str) -> dict:
    return group_by(messages(data), lambda m: (m.topic, m.partition_id))


def landed(data: str, prefix: str) -> list:
    bronze_rows = (
        row
        for row in read_stored_rows(data, "bronze_lines")
        if row.object_path.startswith(prefix)
    )
    return sorted(
        bronze_rows, key=lambda row: (row.landed_at, row.object_path, row.line_no)
    )


def iter_pos_exports(data: str) -> Iterator[tuple]:
    sorted_rows = sorted(
        read_stored_rows(data, "export_lines"), key=lambda row: row.line_no
    )
    for file_name, lines in group_by(sorted_rows, lambda row: row.file_name).items():
        yield file_name, ";" if file_name.endswith("_eu.csv") else ",", lines


def get_latest_customers(data: str) -> dict:
    sorted_rows = sorted(
        read_stored_rows(data, "customer_demographics"),
        key=lambda row: (row.exported_at, row.record_no),
    )
    return {row.customer_id: row for row in sorted_rows if row.customer_id is not None}


def iter_file_drop_objects(data: str) -> Iterator[tuple]:
    for file in sorted(
        read_stored_rows(data, "crm_files"),
        key=lambda file: (file.modified_at, file.file_path),
    ):
        elements = plain.parse(file.content)
        if file.file_path.endswith(".json") and isinstance(elements, list):
            yield from (
                (file.file_path, i, item)
                for i, item in enumerate(elements)
                if isinstance(item, dict)
            )


def get_baskets(data: str) -> list[set]:
    sales = read_stored_rows(data, "retail_transactions")
    valid_sales = (
        row
        for row in sales
        if None not in (row.invoiceno, row.stockcode) and (row.quantity or 0) > 0
    )
    return [
        {row.stockcode for row in lines}
        for lines in group_by(valid_sales, lambda row: row.invoiceno).values()
    ]


def is_one_line(value: bytes | None) -> bool:
    return re.fullmatch(r"[^\r\n]+", plain.decode_utf8(value) or "") is not None


def parse_export_fields(fields: list | None, repair: bool) -> tuple | None:
    if fields is None or len(fields) != 8:
        return None
    quantity, invoice_date, price = fields[3:6]
    parsed = (
        plain.signed_integer(quantity),
        plain.time(invoice_date, " ")
        or (plain.parse_month_first_time(invoice_date or "") if repair else None),
        plain.price((price or "").replace("£", "") if repair else price),
    )
    if any(
        text is not None and value is None for text, value in zip(fields[3:6], parsed)
    ):
        return None
    return (*fields[:3], *parsed, *fields[6:])


@expected
def all_columns_publish(data):
    def to_json(record: dict) -> str:
        def serialize_value(value):
            return value.isoformat() if isinstance(value, datetime) else f"{value:.4f}"

        return json.dumps(
            record, separators=(",", ":"), ensure_ascii=False, default=serialize_value
        )

    for row in read_stored_rows(data, "retail_transactions"):
        if row.invoicedate and row.invoicedate > datetime(2009, 12, 1):
            yield to_json(
                {"invoiceno": row.invoiceno, "stockcode": row.stockcode}
            ), to_json(vars(row)), "loaded_at"


@expected
def csv_bulk_load(data):
    max_lengths = {0: 20, 1: 20, 2: 255, 6: 20, 7: 100}
    for _, _, lines in iter_pos_exports(data):
        rows = [
            parse_export_fields(plain.parse_csv_fields(row.line, ","), repair=False)
            for row in lines[1:]
        ]
        if all(
            row
            and all(
                len(row[i] or "") <= max_length for i, max_length in max_lengths.items()
            )
            for row in rows
        ):
            yield from rows


@expected
def csv_repair_and_load(data):
    for file_name, delimiter, lines in iter_pos_exports(data):
        for row in lines[1:]:
            fields = plain.parse_csv_fields(row.line, delimiter)
            if parsed := parse_export_fields(fields, repair=True):
                yield file_name, row.line_no, *parsed, "/" in (
                    fields[4] or ""
                ) or "£" in (fields[5] or "")


@expected
def csv_file_ingest(data):
    for file_name, delimiter, lines in iter_pos_exports(data):
        parsed_lines = [
            (row.line_no, plain.parse_csv_fields(row.line, delimiter))
            for row in lines
            if row.line not in ("", "\r")
        ]
        for line_no, fields in parsed_lines[1:]:
            if fields is not None and file_name.endswith(".csv"):
                header = parsed_lines[0][1]
                values = dict(
                    zip(
                        header, [field or "" for field in fields] + [None] * len(header)
                    )
                )
                yield file_name, line_no, *map(values.get, SALES_FIELDS), len(
                    header
                ), max(len(fields) - len(header), 0)


@expected
def crm_json_file_ingest(data):
    for path, position, record in iter_file_drop_objects(data):
        yield path, position, plain.string(
            record.get("customer_id")
        ), *plain.parse_customer_attributes(record), len(record)


@expected
def late_rows_backfill(data):
    state_files = {
        row.file_name: row.content for row in read_stored_rows(data, "state_files")
    }
    watermark = datetime.fromisoformat(
        json.loads(state_files["retail_transactions_load_state.json"])[
            "last_watermark_value"
        ]
    )
    records = (plain.parse_record(row.line) or {} for row in landed(data, SALES_PREFIX))
    bronze_keys = {
        (plain.string(record.get("invoiceno")), plain.string(record.get("stockcode")))
        for record in records
    }
    return {
        tuple(getattr(row, name) for name in SALES_FIELDS)
        for row in read_stored_rows(data, "retail_transactions")
        if None not in (row.invoiceno, row.stockcode, row.invoicedate)
        and watermark - timedelta(days=30) < row.invoicedate <= watermark
        and (row.invoiceno, row.stockcode) not in bronze_keys
    }


@expected
def flush_manifest(data):
    for (topic, partition), partition_messages in partitions(data).items():
        batch_size = 1000 if topic == "raw_transactions" else 50
        for start in range(0, len(partition_messages), batch_size):
            batch = partition_messages[start : start + batch_size]
            first_offset = batch[0].msg_offset
            last_offset = batch[-1].msg_offset
            ts = plain.event_time(batch[-1].msg_value) or batch[-1].broker_ts
            path = f"{plain.format_date_partition(ts)}/{ts.year:04d}{ts:%m%d%H%M%S}-{partition}-{first_offset}-{last_offset}.jsonl"
            yield topic, partition, start // batch_size, len(
                batch
            ), first_offset, last_offset, ts, path


@expected
def ingestion_latency(data):
    dated_messages = (
        m for m in messages(data, "raw_transactions") if plain.event_time(m.msg_value)
    )
    for day, daily_messages in group_by(
        dated_messages, lambda m: m.broker_ts.date()
    ).items():
        latencies_us = sorted(
            (m.broker_ts - plain.event_time(m.msg_value)) // timedelta(microseconds=1)
            for m in daily_messages
        )
        percentiles = (
            latencies_us[ceil(len(latencies_us) * percent / 100) - 1]
            for percent in (50, 95, 99)
        )
        yield day, len(latencies_us), *percentiles, latencies_us[-1], sum(
            latency > 3_600_000_000 for latency in latencies_us
        )


@expected
def message_key_audit(data):
    key_fields = {
        "raw_transactions": ("invoiceno", "stockcode"),
        "raw_customer_demographics": ("customer_id",),
    }

    def serialize_key(record: dict, topic: str) -> str:
        return json.dumps(
            [record.get(name) for name in key_fields[topic]], default=vars
        )

    for (topic, partition), partition_messages in partitions(data).items():
        parsed = [
            (m.msg_key, plain.parse_record(m.msg_key), plain.parse_record(m.msg_value))
            for m in partition_messages
        ]
        records = [
            (raw_key, key, value) for raw_key, key, value in parsed if value is not None
        ]
        if records and topic in key_fields:
            n_missing_keys = sum(not raw_key for raw_key, _, _ in records)
            n_unparseable_keys = (
                sum(key is None for _, key, _ in records) - n_missing_keys
            )
            keyed_records = [
                (key, value) for _, key, value in records if key is not None
            ]
            n_mismatched_keys = sum(
                serialize_key(key, topic) != serialize_key(value, topic)
                for key, value in keyed_records
            )
            yield topic, partition, len(
                records
            ), n_missing_keys, n_unparseable_keys, n_mismatched_keys


@expected
def bronze_contract_cast(data):
    parsers = plain.SALE_READERS | {
        "quantity": plain.signed_integer,
        "customerid": plain.signed_integer,
    }
    for row in landed(data, SALES_PREFIX):
        if (record := plain.parse_record(row.line)) is not None:
            parsed = {name: parse(record.get(name)) for name, parse in parsers.items()}
            failed_fields = (
                name
                for name in parsers
                if parsed[name] is None and record.get(name) is not None
            )
            yield row.object_path, row.line_no, *parsed.values(), ",".join(
                failed_fields
            )


@expected
def bronze_refile_by_event_date(data):
    def get_partition_paths(row) -> tuple:
        source = row.object_path[len(SALES_PREFIX) : row.object_path.rindex("/") + 1]
        event_time = plain.event_time(row.line)
        return source, (
            plain.format_date_partition(event_time) + "/" if event_time else source
        )

    for (source, target), lines in group_by(
        landed(data, SALES_PREFIX), get_partition_paths
    ).items():
        yield source, target, len(lines), len(
            {row.object_path for row in lines}
        ), source != target


@expected
def source_bronze_reconciliation(data):
    source = Counter(
        tuple(vars(row)[name] for name in plain.REQUIRED)
        for row in read_stored_rows(data, "retail_transactions")
    )
    sales = filter(
        None, (plain.parse_sale(row.line) for row in landed(data, SALES_PREFIX))
    )
    bronze = Counter(tuple(sale[name] for name in plain.REQUIRED) for sale in sales)
    counters = (source, bronze, source & bronze, source - bronze, bronze - source)
    complete_records = (record for record in source | bronze if None not in record)
    for day, daily_records in group_by(
        complete_records, lambda record: record[3].date()
    ).items():
        yield day, *(
            sum(counter[record] for record in daily_records) for counter in counters
        )


@expected
def contract_conformance_report(data):
    contracts = {
        row.file_name: row.content for row in read_stored_rows(data, "contract_files")
    }
    for entity in ("retail_transactions", "customer_demographics"):
        dataset, table = yaml.safe_load(contracts[f"{entity}.yaml"])[
            "dataset"
        ], read_stored_rows(data, entity)
        for field in dataset["data_schema"]["fields"]:
            values = [getattr(row, field["name"], None) for row in table]
            is_required = (
                not field.get("nullable", True)
                or field["name"] in dataset["primary_keys"]
            )
            n_nulls, strings = values.count(None), [
                value for value in values if isinstance(value, str)
            ]
            n_type_errors = (
                sum(plain.signed_integer(text) is None for text in strings)
                if field["type"] == "integer"
                else 0
            )
            violations = (n_nulls * is_required, n_type_errors)
            yield entity, field["name"], field["type"], len(
                table
            ), n_nulls, *violations, not any(violations)


@expected
def message_quarantine(data):
    def get_validation_error(value: bytes | None) -> tuple | None:
        parsed = plain.parse(value)
        if not value:
            return "no_value", None
        if plain.decode_utf8(value) is None:
            return "not_utf8", None
        if not isinstance(parsed, dict):
            return "not_json" if parsed is plain.INVALID else "not_object", None
        errors = [
            ("missing_field", name)
            for name in plain.REQUIRED
            if parsed.get(name) is None
        ]
        errors += [
            ("bad_type", name)
            for name in plain.REQUIRED
            if plain.SALE_READERS[name](parsed.get(name)) is None
        ]
        return errors[0] if errors else None

    for m in messages(data, "raw_transactions"):
        if error := get_validation_error(m.msg_value):
            yield m.partition_id, m.msg_offset, *error


@expected
def schema_drift_report(data):
    for topic, topic_messages in group_by(messages(data), lambda m: m.topic).items():
        schema = {
            "raw_transactions": SALES_FIELDS,
            "raw_customer_demographics": CRM_FIELDS,
        }.get(topic, {})
        records = [
            (record, m.broker_ts)
            for m in topic_messages
            if (record := plain.parse_record(m.msg_value)) is not None
        ]
        for name in {name for record, _ in records for name in record | schema}:
            timestamps = [ts for record, ts in records if name in record]
            json_types = ",".join(
                sorted(
                    {
                        plain.kind(record[name])
                        for record, _ in records
                        if name in record
                    }
                )
            )
            time_range = min(timestamps, default=None), max(timestamps, default=None)
            yield topic, name, name in schema, len(timestamps), len(records) - len(
                timestamps
            ), json_types, *time_range


@expected
def silver_transactions(data):
    sales = filter(
        None, (plain.parse_sale(row.line) for row in landed(data, SALES_PREFIX))
    )
    for versions in group_by(
        sales, lambda sale: (sale["invoiceno"], sale["stockcode"])
    ).values():
        yield *versions[-1].values(), len(versions)


@expected
def silver_customers(data):
    records = (plain.parse_record(row.line) or {} for row in landed(data, CRM_PREFIX))
    by_id = group_by(
        records,
        lambda record: (plain.string(record.get("customer_id")) or "").strip(" "),
    )
    return [
        (key, *plain.parse_customer_attributes(versions[-1], "[0-9]+"), len(versions))
        for key, versions in by_id.items()
        if key
    ]


@expected
def crm_file_upsert(data):
    existing = {
        key: tuple(vars(row)[name] for name in list(CRM_FIELDS)[1:])
        for key, row in get_latest_customers(data).items()
    }
    incoming = {
        plain.string(record.get("customer_id")): plain.parse_customer_attributes(record)
        for _, _, record in iter_file_drop_objects(data)
    }
    for key in (existing.keys() | incoming.keys()) - {None}:
        if key in incoming:
            yield key, *incoming[key], (
                "inserted"
                if key not in existing
                else "unchanged" if existing[key] == incoming[key] else "updated"
            )
        else:
            yield key, *existing[key], "kept"


@expected
def customer_identity_clusters(data):
    clusters, customer_by_contact = {}, {}
    for row in read_stored_rows(data, "customer_demographics"):
        if row.customer_id is None:
            continue
        clusters.setdefault(row.customer_id, {row.customer_id})
        email = (row.email or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row.contact_number or "")
        for contact in [email] * ("@" in email) + [phone] * (len(phone) >= 7):
            merged = (
                clusters[customer_by_contact.setdefault(contact, row.customer_id)]
                | clusters[row.customer_id]
            )
            clusters.update(dict.fromkeys(merged, merged))
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]


@expected
def topic_to_gold(data):
    sales = filter(
        None,
        (plain.parse_sale(m.msg_value) for m in messages(data, "raw_transactions")),
    )
    silver = {(sale["invoiceno"], sale["stockcode"]): sale for sale in sales}.values()
    for key, lines in group_by(
        silver, lambda sale: (sale["invoicedate"].date(), sale["country"])
    ).items():
        units = sum(s["quantity"] for s in lines)
        revenue = sum(s["quantity"] * s["unitprice"] for s in lines)
        yield *key, len(lines), len(
            {sale["invoiceno"] for sale in lines}
        ), units, revenue


@expected
def frequent_product_sets(data):
    all_baskets = get_baskets(data)

    def extend_itemset(
        itemset: list[str], supporting_baskets: list[set]
    ) -> Iterator[tuple]:
        counts = Counter(
            item
            for basket in supporting_baskets
            for item in basket
            if not itemset or item > itemset[-1]
        )
        for item, count in counts.items():
            if count >= 5 and count * 100 >= len(all_baskets):
                yield "|".join([*itemset, item]), len(itemset) + 1, count, count / len(
                    all_baskets
                )
                yield from extend_itemset(
                    [*itemset, item],
                    [basket for basket in supporting_baskets if item in basket],
                )

    return extend_itemset([], all_baskets)


@expected
def product_copurchase_rank(data):
    graph = defaultdict(dict)
    for (src, dst), n_baskets in Counter(
        pair for basket in get_baskets(data) for pair in permutations(basket, 2)
    ).items():
        if n_baskets >= 2:
            graph[src][dst] = n_baskets
    weighted_degrees = {
        product: sum(weights.values()) for product, weights in graph.items()
    }
    ranks = {product: 1 / len(graph) for product in graph}
    for _ in range(20):
        ranks = {
            product: 0.15 / len(graph)
            + 0.85
            * sum(
                ranks[n] * weight / weighted_degrees[n] for n, weight in weights.items()
            )
            for product, weights in graph.items()
        }
    return [
        (product, len(graph[product]), weighted_degrees[product], ranks[product])
        for product in graph
    ]


@expected
def topic_to_bronze_stream(data):
    def get_partition_key(m) -> tuple:
        return m.topic, plain.format_date_partition(
            plain.event_time(m.msg_value) or m.broker_ts
        )

    for key, group in group_by(
        (m for m in messages(data) if is_one_line(m.msg_value)), get_partition_key
    ).items():
        n_missing_event_time = sum(plain.event_time(m.msg_value) is None for m in group)
        yield *key, len(group), sum(
            len(m.msg_value) + 1 for m in group
        ), n_missing_event_time


@expected
def stream_customer_upsert(data):
    latest_by_key = {}
    for m in messages(data, "raw_customer_demographics"):
        key = plain.string((plain.parse_record(m.msg_key) or {}).get("customer_id"))
        if key is not None and (
            m.msg_value is None or plain.parse_record(m.msg_value) is not None
        ):
            latest_by_key[key] = m
    return [
        (
            k,
            *plain.parse_customer_attributes(plain.parse_record(m.msg_value)),
            m.msg_offset,
        )
        for k, m in latest_by_key.items()
        if m.msg_value
    ]


@expected
def stream_file_arrivals(data):
    for file in read_stored_rows(data, "crm_files"):
        parsed = plain.parse(file.content)
        if not file.file_path.endswith(".json"):
            yield file.file_path, "unsupported", 0, 0, 0
        elif not isinstance(parsed, list):
            yield file.file_path, (
                "malformed" if parsed is plain.INVALID else "not_array"
            ), 0, 0, 0
        else:
            records = [item for item in parsed if isinstance(item, dict)]
            n_missing_keys = sum(
                record.get("customer_id") is None for record in records
            )
            yield file.file_path, "ingested", len(records), len(parsed) - len(
                records
            ), n_missing_keys


def simulate_flushes(
    offset_timestamps: Iterable[tuple], batch_size: int, interval
) -> Iterator[tuple]:
    """Replay one partition's (offset, timestamp) pairs in order and yield a summary of each flushed batch."""
    buffer, arrival_ts, deadline = [], None, None
    for offset, ts in offset_timestamps:
        arrival_ts = ts if arrival_ts is None else max(arrival_ts, ts)
        deadline = arrival_ts + interval if deadline is None else deadline
        if buffer and arrival_ts >= deadline:
            yield buffer[0], buffer[-1], len(buffer), deadline, "time"
            buffer, deadline = [], deadline + interval
        buffer.append(offset)
        if len(buffer) == batch_size or arrival_ts >= deadline:
            yield buffer[0], buffer[-1], len(buffer), arrival_ts, (
                "count" if len(buffer) == batch_size else "time"
            )
            buffer, deadline = [], arrival_ts + interval
    if buffer:
        yield buffer[0], buffer[-1], len(buffer), None, "end"


@expected
def stream_flush_by_count_or_time(data):
    for (topic, partition), partition_messages in partitions(data).items():
        batch_size, seconds = (1000, 30) if topic == "raw_transactions" else (50, 5)
        offset_timestamps = ((m.msg_offset, m.broker_ts) for m in partition_messages)
        yield from (
            (topic, partition, *batch)
            for batch in simulate_flushes(
                offset_timestamps, batch_size, timedelta(seconds=seconds)
            )
        )


@expected
def stream_quality_monitor(data):
    windows = defaultdict(list)
    for m in messages(data):
        last_window_start = m.broker_ts.replace(
            minute=m.broker_ts.minute // 15 * 15, second=0, microsecond=0
        )
        flags = (
            m.msg_value is None,
            m.msg_value is not None and plain.parse_record(m.msg_value) is None,
            not m.msg_key,
        )
        for n_slides in range(4):
            windows[
                m.topic, last_window_start - timedelta(minutes=15 * n_slides)
            ].append(flags)
    for key, flags in windows.items():
        n_tombstones, n_malformed, n_missing_keys = map(sum, zip(*flags))
        yield *key, len(
            flags
        ), n_tombstones, n_malformed, n_missing_keys, n_malformed * 100 > len(flags)


@expected
def stream_sales_enrichment(data):
    customers = get_latest_customers(data)
    for m in messages(data, "raw_transactions"):
        if (record := plain.parse_record(m.msg_value)) is not None:
            raw_id = record.get("customerid")
            join_key = str(raw_id) if type(raw_id) is int else plain.string(raw_id)
            demographics = (
                getattr(customers.get(join_key), name, None)
                for name in ("age", "city", "occupation")
            )
            sale_key = plain.string(record.get("invoiceno")), plain.string(
                record.get("stockcode")
            )
            yield m.partition_id, m.msg_offset, *sale_key, join_key, join_key in customers, *demographics


@expected
def stream_schema_evolution(data):
    def flatten(path, value):
        if isinstance(value, dict):
            for name, child in value.items():
                yield from flatten(
                    f"{path}/{name.replace('~', '~0').replace('/', '~1')}", child
                )
        elif isinstance(value, list):
            yield path, "array", None, None, len(value)
        elif isinstance(value, (str, bool)):
            yield path, plain.kind(value), (
                value if isinstance(value, str) else json.dumps(value)
            ), None, None
        elif isinstance(value, int) and -(2**63) <= value < 2**63:
            yield path, "bigint", str(value), None, None
        elif value is not None:
            yield path, "double", None, float(getattr(value, "text", value)), None

    for topic, schema in (
        ("raw_transactions", SALES_FIELDS),
        ("raw_customer_demographics", CRM_FIELDS),
    ):
        for m in messages(data, topic):
            extra_fields = {
                name: value
                for name, value in (plain.parse_record(m.msg_value) or {}).items()
                if name not in schema
            }
            yield from (
                (topic, m.partition_id, m.msg_offset, *field)
                for field in flatten("", extra_fields)
            )


@expected
def topic_gap_redelivery(data):
    messages_by_partition = partitions(data)
    for topic, prefix in (
        ("raw_transactions", SALES_PREFIX),
        ("raw_customer_demographics", CRM_PREFIX),
    ):
        file_names = {
            row.object_path.rpartition("/")[2] for row in landed(data, f"{prefix}year=")
        }
        matches = (
            re.fullmatch(r"\d+-(\d+)-(\d+)-(\d+)-.*\.jsonl", name)
            for name in file_names
        )
        offset_ranges = sorted(
            offset_range
            for match in matches
            if match
            and (offset_range := [*map(int, match.groups())])[1] <= offset_range[2]
        )
        for partition, partition_ranges in group_by(
            offset_ranges, lambda offset_range: offset_range[0]
        ).items():
            max_offset = partition_ranges[0][2]
            for _, first_offset, last_offset in partition_ranges:
                if first_offset > max_offset + 1:
                    gap_payloads = [
                        m.msg_value
                        for m in messages_by_partition[topic, partition]
                        if max_offset < m.msg_offset < first_offset
                    ]
                    sizes = [
                        len(value) + 1 for value in gap_payloads if is_one_line(value)
                    ]
                    counts = (
                        len(sizes),
                        sum(sizes),
                        len(gap_payloads) - len(sizes),
                        first_offset - max_offset - 1 - len(gap_payloads),
                    )
                    yield topic, partition, max_offset + 1, first_offset - 1, *counts
                max_offset = max(max_offset, last_offset)


@expected
def quarantine_reprocess(data):
    def repair_sale(payload):
        record = (
            plain.parse_record(
                plain.decode_utf8(payload) or (payload or b"").decode("latin-1")
            )
            or {}
        )
        if isinstance(record.get("unitprice"), str):
            record["unitprice"] = record["unitprice"].replace("£", "")
        record["quantity"] = plain.signed_integer(record.get("quantity"))
        if invoice_date := plain.parse_month_first_time(
            plain.string(record.get("invoicedate")) or ""
        ):
            record["invoicedate"] = invoice_date.isoformat()
        return {
            name: parse(record.get(name)) for name, parse in plain.SALE_READERS.items()
        }

    repaired_entries = [
        (repair_sale(m.msg_value), m) for m in messages(data, "raw_transactions")
    ]
    valid_entries = (
        entry
        for entry in repaired_entries
        if all(entry[0][name] is not None for name in plain.REQUIRED)
    )
    for versions in group_by(
        valid_entries, lambda entry: (entry[0]["invoiceno"], entry[0]["stockcode"])
    ).values():
        was_valid, (sale, m) = [
            bool(plain.parse_sale(m.msg_value)) for _, m in versions
        ], versions[-1]
        outcome = (
            "kept" if was_valid[-1] else "replaced" if any(was_valid) else "inserted"
        )
        yield *sale.values(), m.partition_id, m.msg_offset, outcome


@expected
def customer_erasure(data):
    def extract_customer_id(payload, field):
        value = (plain.parse_record(payload) or {}).get(field)
        return (
            str(value).strip(" ").removesuffix(".0")
            if type(value) in (str, int)
            else ""
        )

    crm_messages = messages(data, "raw_customer_demographics")
    is_deleted_by_id = {
        extract_customer_id(m.msg_key, "customer_id"): m.msg_value is None
        for m in crm_messages
    }
    erased_ids = {
        customer_id
        for customer_id, is_deleted in is_deleted_by_id.items()
        if customer_id and is_deleted
    }
    for path, lines in group_by(landed(data, ""), lambda row: row.object_path).items():
        n_removed = sum(
            path.startswith(CRM_PREFIX)
            and extract_customer_id(row.line, "customer_id") in erased_ids
            for row in lines
        )
        n_anonymized = sum(
            path.startswith(SALES_PREFIX)
            and extract_customer_id(row.line, "customerid") in erased_ids
            for row in lines
        )
        yield path, n_removed, n_anonymized, len(lines) - n_removed, sum(
            plain.parse_record(row.line) is None for row in lines
        )
