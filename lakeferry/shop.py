"""Dataset contracts and shared business logic for the online shop."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date, trunc, when

from lakeferry.contracts import Contract, Field, Watermark
from lakeferry.operators.latest import get_latest_records

SALES = Contract(
    entity="retail_transactions",
    source_type="rdbms",
    fields=(
        Field("invoiceno", "string", nullable=False),
        Field("stockcode", "string", nullable=False),
        Field("description", "string"),
        Field("quantity", "integer", nullable=False),
        Field("invoicedate", "timestamp", nullable=False),
        Field("unitprice", "decimal(10,4)", nullable=False),
        Field("customerid", "integer"),
        Field("country", "string"),
    ),
    primary_keys=("invoiceno", "stockcode"),
    topic="raw_transactions",
    prefix="bronze/shop/transactions/",
    watermark=Watermark("invoicedate", "timestamp", initial="2009-12-01 00:00:00"),
    flush_count=1_000,
    flush_seconds=30,
)

CUSTOMERS = Contract(
    entity="customer_demographics",
    source_type="flat_file",
    fields=(
        Field("customer_id", "string", nullable=False),
        Field("name", "string"),
        Field("age", "integer"),
        Field("city", "string"),
        Field("occupation", "string"),
        Field("email", "string"),
        Field("contact_number", "string"),
    ),
    primary_keys=("customer_id",),
    topic="raw_customer_demographics",
    prefix="bronze/crm/customer_demographics/",
    flush_count=50,
    flush_seconds=5,
)

POS_EXPORTS = replace(
    SALES,
    entity="till_exports",
    source_type="flat_file",
    topic="raw_till_exports",
    prefix="bronze/shop/till_exports/",
    watermark=None,
)

EVENTS = Contract(
    entity="events",
    source_type="rdbms",
    fields=(
        Field("event_id", "integer", nullable=False),
        Field("ts", "timestamp"),
        Field("user_id", "integer"),
        Field("event_type", "string"),
        Field("props", "string"),
    ),
    primary_keys=("event_id",),
    topic="raw_events",
    prefix="bronze/shop/events/",
    watermark=Watermark("event_id", "integer", initial="0"),
)

CUSTOMER_ATTRIBUTES = CUSTOMERS.columns[1:]
BUYER_ATTRIBUTES = ["age", "city", "occupation"]

# Contracts of the datasets published to the shop's broker, keyed by topic.
BROKER_DATASETS = {contract.topic: contract for contract in (SALES, CUSTOMERS)}

# Flush thresholds for topics without a contract.
DEFAULT_FLUSH_COUNT = 50
DEFAULT_FLUSH_SECONDS = 5

MONEY_TYPE = "decimal(38,4)"


def get_topic_contract(topic: str) -> Contract:
    """Return the topic's contract. Unknown topics get a schemaless default with a prefix based on the topic name."""
    name = f"topic_{quote(topic, safe='')}"
    return BROKER_DATASETS.get(topic) or Contract(
        entity=name,
        source_type="topic",
        fields=(),
        primary_keys=(),
        topic=topic,
        prefix=f"bronze/other/{name}/",
        flush_count=DEFAULT_FLUSH_COUNT,
        flush_seconds=DEFAULT_FLUSH_SECONDS,
    )


def topic_setting(name: str) -> Column:
    """Look up a contract setting, such as flush_count, for each row's `topic`."""
    topic_cases = (
        when(col("topic") == topic, getattr(contract, name))
        for topic, contract in BROKER_DATASETS.items()
    )
    return coalesce(*topic_cases, lit(getattr(get_topic_contract(""), name)))


def filter_by_topic(messages: DataFrame, contract: Contract) -> DataFrame:
    return messages.filter(col("topic") == contract.topic)


def filter_by_prefix(lines: DataFrame, contract: Contract) -> DataFrame:
    return lines.filter(col("object_path").startswith(contract.prefix))


def pos_delimiter() -> Column:
    """Infer a POS export's delimiter from its `file_name`. European exports use semicolons."""
    return when(col("file_name").endswith("_eu.csv"), ";").otherwise(",")


def line_amount() -> Column:
    """Compute a sales line's exact amount: negative for returns, null if quantity or price is missing."""
    return expr("quantity * unitprice")


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def period_start(unit: str, timestamp_column: str = "invoicedate") -> Column:
    """Truncate `timestamp_column` to the first day of its week, month or quarter."""
    return trunc(to_date(timestamp_column), unit)


def get_priced_lines(sales: DataFrame) -> DataFrame:
    """Return the sales lines that count towards revenue, with `sale_date` and `amount` added."""
    valid_sales = sales.filter(
        "invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL"
    )
    return valid_sales.withColumns(
        {"sale_date": to_date("invoicedate"), "amount": line_amount()}
    )


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep sales lines with a customer ID, an invoice date and a positive quantity."""
    return sales.filter(
        "customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0"
    )


def get_current_customers(crm: DataFrame, attributes: list[str]) -> DataFrame:
    """Return each customer ID with the given attributes from its latest CRM record."""
    order_columns = ["exported_at", "record_no"]
    records = crm.filter("customer_id IS NOT NULL").select(
        "customer_id", *order_columns, *attributes
    )
    return get_latest_records(records, ["customer_id"], order_columns).drop(
        *order_columns
    )
