"""Tests that check column expressions against the pure Python reference. All malformed inputs are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, replace

from lakeferry.functions import json_values, paths, text
from lakeferry.functions.encoding import encode_messages
from lakeferry.sources.literals import create_local_dataframe, is_on_days
from tests import plain
from tests.compare import assert_same_rows, rows
from tests.odd_shop import NON_OBJECT_PAYLOADS, EDGE_CASE_JSON_VALUES

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_lines_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "line string")


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.datetimes(),
            st.none()
            | st.decimals(-999999, 999999, places=4).map(lambda number: number + 0),
            st.none() | st.binary(),
        ),
        min_size=40,
        max_size=60,
    )
)
def test_encoded_messages_round_trip(spark, values):
    df = create_local_dataframe(
        spark, values, "name string, at timestamp_ntz, price decimal(10,4), blob binary"
    )
    for (name, timestamp, price, blob), (key, value) in zip(
        values, rows(encode_messages(df, ["name", "absent"]))
    ):
        assert "\n" not in value and "\r" not in value
        assert json.loads(key) == {"name": name, "absent": None}
        assert list(json.loads(value).items()) == [
            ("name", name),
            ("at", timestamp and timestamp.isoformat()),
            ("price", None if price is None else f"{price:.4f}"),
            (
                "blob",
                (
                    blob.hex()
                    if blob and plain.decode_utf8(blob) is None
                    else plain.decode_utf8(blob)
                ),
            ),
        ]


def test_nested_values_and_dates_are_encoded_like_top_level_values(spark):
    df = spark.sql(
        """SELECT DATE'2024-02-29' AS `the.day`, array(TIMESTAMP_NTZ'2024-01-01 10:00:00.5') AS times,
                  named_struct('tiny', CAST(0 AS decimal(10,8))) AS nested, map('k', X'FF00') AS blobs"""
    )
    assert rows(encode_messages(df, []))[0][1] == (
        '{"the.day":"2024-02-29","times":["2024-01-01T10:00:00.500000"],'
        '"nested":{"tiny":"0.00000000"},"blobs":{"k":"ff00"}}'
    )


def test_json_parsing_requires_exactly_one_strictly_valid_value(spark):
    candidates = (
        NON_OBJECT_PAYLOADS
        + EDGE_CASE_JSON_VALUES
        + ["1,2", "1 2", "\ufeff{}", "{}\x00", "\r\n{}\t", "Infinity", "+1", None]
    )
    parsed_df = json_values.with_parsed_json(
        create_lines_df(spark, candidates), "value", col("line")
    )
    assert_same_rows(
        parsed_df.select("line", json_values.json_kind(col("value"))),
        [
            (
                line,
                (
                    None
                    if plain.parse(line) is plain.INVALID
                    else plain.kind(plain.parse(line))
                ),
            )
            for line in candidates
        ],
    )


def test_json_fields_are_cast_only_from_compatible_types(spark):
    lines = [
        f'{{"A": 1, "a": "shadowed", "a": {value}}}' for value in EDGE_CASE_JSON_VALUES
    ]
    value = json_values.get_json_field("a")
    typed_df = json_values.with_json_fields(
        create_lines_df(spark, lines), col("line"), ["a"]
    ).select(
        "line",
        *(
            json_values.json_typed(value, data_type)
            for data_type in ("string", "int", "timestamp_ntz", "decimal(10,4)")
        ),
        json_values.json_integer_or_digits(value, signed=True),
    )
    parsers = (
        plain.string,
        plain.integer,
        plain.time,
        plain.price,
        plain.signed_integer,
    )
    assert_same_rows(
        typed_df,
        [
            (line, *(parser(plain.parse_record(line)["a"]) for parser in parsers))
            for line in lines
        ],
    )


def test_month_first_timestamps_handle_12_am_and_12_pm(spark):
    times = [
        f"{hour}:{suffix}"
        for hour in (0, 1, 11, 12, 13)
        for suffix in ("09 AM", "09 PM", "60 AM", "60 PM")
    ]
    lines = [
        f"{day} {time}"
        for day in ("1/1/2023", "02/29/2024", "2/29/2023", "13/1/2023")
        for time in times
    ]
    parsed_df = create_lines_df(spark, lines).select(
        "line", text.month_first_to_time(col("line"))
    )
    assert_same_rows(
        parsed_df, [(line, plain.parse_month_first_time(line)) for line in lines]
    )


def test_long_decimals_are_rounded_once(spark):
    lines = ["0.00004" + "9" * 60, "0" * 60 + "1.5", "9" * 60]
    parsed_df = create_lines_df(spark, lines).select(
        text.to_decimal(col("line"), "decimal(10,4)")
    )
    assert rows(parsed_df) == [(Decimal("0"),), (Decimal("1.5"),), (None,)]


def test_offset_ranges_round_trip_through_object_names(spark):
    last_event_time = datetime(2023, 7, 25, 10, 1)
    batch_df = create_local_dataframe(
        spark,
        [(last_event_time, 0, 100, 2**40)],
        "t timestamp_ntz, p long, a long, b long",
    )
    paths_df = batch_df.select(paths.object_name("t", "p", "a", "b").alias("path"))
    assert rows(paths_df) == [
        (f"year=2023/month=07/day=25/20230725100100-0-100-{2**40}.jsonl",)
    ]
    landed_df = paths_df.select(
        replace("path", lit(".jsonl"), lit("-1-2.jsonl")).alias("path")
    )
    parsed_df = landed_df.select(
        paths.relative_folder("path", "year=2023/"),
        *paths.parse_offset_range("path").values(),
    )
    assert rows(parsed_df) == [("month=07/day=25/", 0, 100, 2**40)]


def test_date_filter_matches_only_timestamps_on_given_days(spark):
    timestamps = [
        datetime(2024, 1, day, *time_parts)
        for day in range(1, 7)
        for time_parts in ((0,), (23, 59, 59, 999_999))
    ]
    df = create_local_dataframe(
        spark, [(None,), *((ts,) for ts in timestamps)], "at timestamp_ntz"
    )
    days = [date(2024, 1, day) for day in (5, 2, 3)]
    assert rows(df.filter(is_on_days("at", days))) == [
        (ts,) for ts in timestamps if ts.date() in days
    ]
    assert rows(df.filter(is_on_days("at", []))) == []
