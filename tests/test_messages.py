"""Tests for decoding, encoding, rejecting and cleaning tick messages. The malformed messages are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest

from tests.compare import assert_same_table, column
from tests.rows import (
    INF,
    NAN,
    START,
    at,
    make_messages_df,
    collect_records,
    make_tick,
    make_ticks_df,
)
from tickloom.operators import cleaning
from tickloom.operators.messages import encode_ticks, parse_ticks, rejected_messages
from tickloom.schemas import METRICS, TICK_FIELDS

MALFORMED = [
    "ping",
    "[]",
    '[{"coin": "alpha", "price": 1}]',
    "null",
    "7",
    " ",
    '{"coin": "alpha", "price": 1',
    '{"coin": "alpha", "price": "x", "sentiment": 1',
    '{"coin": "alpha", "price": 1,}',
    '{"coin": "alpha", "price": 1} trailing',
    '{"coin": "alpha", "price": 1}}',
    '{"coin": "alpha", "price": 1}{"coin": "beta"}',
    '{"coin": "alpha", "price": 1},"x":1',
    '{"coin": "alpha", "price": 1},"x":null',
    '{"coin": "alpha", "price": 1},"document":{"price": 2}',
    '{"coin": "alpha", "price": 1},"x":null}}',
    '{"coin": "alpha", "price": 1}},"x":{"y":1',
    "{'coin': 'alpha', 'price': 1}",
    b'{"coin": "al\xc3(pha", "price": 1}',
]


def test_malformed_message_parses_to_all_nulls(spark):
    decoded = collect_records(
        parse_ticks(make_messages_df(spark, [None, "", *MALFORMED])).select(
            *TICK_FIELDS
        )
    )
    assert decoded == [dict.fromkeys(TICK_FIELDS)] * (2 + len(MALFORMED))


def test_numeric_type_mismatch_preserves_other_fields(spark):
    invalid_values = [
        '"12.5"',
        '"NaN"',
        '"Infinity"',
        '""',
        "true",
        "null",
        "[1]",
        '{"price": 1}',
    ]
    payloads = [
        f'{{"price": {value}, "extra": {{"coin": "x"}}, "coin": " Alpha", "vol_24h": 3}}'
        for value in invalid_values
    ]
    decoded_df = parse_ticks(make_messages_df(spark, payloads)).select(
        "coin", "price", "vol_24h"
    )
    assert collect_records(decoded_df) == [
        {"coin": " Alpha", "price": None, "vol_24h": 3.0}
    ] * len(invalid_values)


def test_unquoted_nan_and_infinity_are_numeric_and_keys_are_case_sensitive(spark):
    (row,) = collect_records(
        parse_ticks(
            make_messages_df(
                spark, ['{"price": NaN, "market_cap": -Infinity, "Coin": "alpha"}']
            )
        )
    )
    assert (
        math.isnan(row["price"]) and row["market_cap"] == -INF and row["coin"] is None
    )


def test_unquoted_nan_is_unaffected_by_quoted_values_in_other_fields(spark):
    payload = '{"extra": {"price": "1"}, "price": NaN, "coin": "NaN", "vol_24h": 1e999, "sentiment": "\\u004eaN"}'
    (row,) = collect_records(parse_ticks(make_messages_df(spark, [payload])))
    assert math.isnan(row["price"]) and (
        row["coin"],
        row["vol_24h"],
        row["sentiment"],
    ) == ("NaN", INF, None)


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    expected = {
        "2025-08-14T23:30:00-02:00": datetime(2025, 8, 15, 1, 30, tzinfo=UTC),
        "2025-08-14T23:30:00.123456789Z": datetime(
            2025, 8, 14, 23, 30, 0, 123456, tzinfo=UTC
        ),
        "2025-08-14T23:30:00+0530": datetime(2025, 8, 14, 18, tzinfo=UTC),
        "2025-08-14T23:30+01": datetime(2025, 8, 14, 22, 30, tzinfo=UTC),
        "2025-08-14 23:30:00.5": datetime(2025, 8, 14, 23, 30, 0, 500000, tzinfo=UTC),
        "2025-08-14T23:30": datetime(2025, 8, 14, 23, 30, tzinfo=UTC),
        "2025-08-14": datetime(2025, 8, 14, tzinfo=UTC),
        **dict.fromkeys(
            [
                "",
                "2025",
                "12:00",
                "now",
                "14/08/2025 12:00",
                "2025-02-30T00:00:00Z",
                1755214200,
            ]
        ),
    }
    decoded_df = parse_ticks(
        make_messages_df(
            spark,
            [json.dumps({"timestamp": raw_timestamp}) for raw_timestamp in expected],
        )
    )
    assert [row["timestamp"] for row in collect_records(decoded_df, "seq")] == list(
        expected.values()
    )


def test_encoding_preserves_nulls_and_microseconds(spark):
    ticks_df = make_ticks_df(
        spark,
        [
            make_tick(1e-5, at(microseconds=1), 'a"/é\n'),
            make_tick(None, None, None, sentiment=None),
        ],
    )
    first, second = (
        json.loads(row["value"])
        for row in encode_ticks(ticks_df.orderBy("seq")).collect()
    )
    assert first["timestamp"] == "2024-03-09T00:00:00.000001+00:00"
    assert tuple(second) == TICK_FIELDS and second["price"] is None
    assert_same_table(
        parse_ticks(encode_ticks(ticks_df)), ticks_df.select(*TICK_FIELDS)
    )


def test_rejected_message_reports_first_matching_reason(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        *[(payload, "malformed") for payload in MALFORMED],
        ("{}", "missing_price"),
        ('{"price": "NaN"}', "missing_price"),
        *[
            (make_tick(price, None, None), "invalid_price")
            for price in (NAN, INF, 0.0, -1.0)
        ],
        (make_tick(1.0, None, ""), "missing_coin"),
        (make_tick(1.0, None), "missing_timestamp"),
    ]
    messages_df = make_messages_df(
        spark, [value for value, _ in cases] + [make_tick(1.0, market_cap=NAN)]
    )
    rejected_df = rejected_messages(messages_df)
    assert column(rejected_df, "reason") == [reason for _, reason in cases]
    assert column(rejected_df, "value") == column(messages_df, "value")[:-1]


@pytest.fixture
def dirty(spark):
    invalid_price_ticks = [
        make_tick(price) for price in (None, -1.0, 0.0, NAN, INF, -INF)
    ]
    invalid_metrics_tick = make_tick(
        1.0,
        at(hours=23.99),
        market_cap=None,
        vol_24h=NAN,
        change_24h=-INF,
        sentiment=INF,
    )
    return make_ticks_df(
        spark,
        [
            invalid_metrics_tick,
            make_tick(2.0, None),
            make_tick(3.0, START, ""),
            make_tick(4.0, START, None),
            *invalid_price_ticks,
            invalid_metrics_tick,
        ],
    )


def test_cleaning_keeps_duplicates_and_ticks_missing_coin_or_timestamp(dirty):
    cleaned = collect_records(cleaning.clean_ticks(dirty), "seq")
    assert [row["price"] for row in cleaned] == [1, 2, 3, 4, 1]
    assert [row["coin"] for row in cleaned] == ["alpha", "alpha", None, None, "alpha"]
    assert [cleaned[0][metric] for metric in METRICS] == [0, 0, 0, 0]
    assert [row["date"] for row in cleaned[:2]] == [date(2024, 3, 9), None]
    assert column(cleaning.usable_ticks(dirty), "price") == [1, 1]


def test_cleaning_is_idempotent(dirty):
    cleaned_df = cleaning.clean_ticks(dirty)
    assert_same_table(cleaning.clean_ticks(cleaned_df), cleaned_df)


def test_merge_feeds_unions_by_name_with_null_safe_deduplication(spark):
    live_df = make_ticks_df(
        spark, [make_tick(1.0, None, None), make_tick(1.0, None, None), make_tick(2.0)]
    )
    history_df = make_ticks_df(
        spark, [make_tick(1.0, None, None), make_tick(3.0)]
    ).select(*reversed(TICK_FIELDS))
    assert column(cleaning.merge_feeds(live_df, history_df), "price", "price") == [
        1,
        1,
        1,
        2,
        3,
    ]
    assert column(
        cleaning.merge_feeds(live_df, history_df, dedupe=True), "price", "price"
    ) == [1, 2, 3]
    copy_counts = collect_records(
        cleaning.count_feed_copies(live_df, history_df), "price"
    )
    assert [(row["live_copies"], row["history_copies"]) for row in copy_counts] == [
        (2, 1),
        (1, 0),
        (0, 1),
    ]
