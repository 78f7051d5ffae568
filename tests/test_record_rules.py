"""Tests for parsing JSON, timestamps and fees. All malformed inputs are synthetic."""

import calendar
import json
import random
from collections import Counter
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    as_text,
    assert_rows_equal,
    make_notification,
    format_timestamp,
)
from topupflow.functions import checks, money, stamps
from topupflow.operators.records import (
    FIELD_COLUMNS,
    FIELDS,
    validate_records,
    parse_notifications,
    parse_records,
)
from topupflow.operators.reuse import create_local_dataframe
from topupflow.reports.quality import profile_log_schema


def evaluate(spark, column_fn, texts):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select("text", column_fn(F.col("text")))
    return dict(df.collect())


def parse(spark, texts):
    rows = parse_records(
        create_local_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
    ).collect()
    return {row.text: row for row in rows}


def test_input_other_than_single_json_object_is_malformed_with_null_fields(spark):
    valid_json = '{"requestId":"1"}'
    texts = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "[]",
            f"[{valid_json}]",
            valid_json[:-1],
            "plain text",
        ),
        *(
            valid_json + suffix
            for suffix in ("x", valid_json, f",{valid_json}", "]", ",null]", ",", "}")
        ),
        *(
            "{'requestId':'1'}",
            '{"chargefee":NaN}',
            '{"chargefee":01.5}',
            '{"chargefee":1.}',
            '{"requestId":"1",}',
        ),
        *(
            '{"other":{"a":1,},"requestId":"1"}',
            '{"other":"\\x","requestId":"1"}',
            '{"requestId":"a\tb"}',
        ),
    ]
    for row in parse(spark, texts).values():
        assert row.malformed and all(
            row[column] is None for column in FIELD_COLUMNS
        ), row


def generate_mutated_json(count: int) -> list[str]:
    """Generate JSON strings with one or two characters inserted, replaced or removed. Some remain valid."""
    rng, texts = random.Random(1), set()
    seed_texts = [
        '{"a":{"b":[1,2],"c":"x:"},"chargefee":1.50,"z":"q\\"}"}',
        '{"requestId":"1","chargefee":"2"}',
    ]
    while len(texts) < count:
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \t1x.e-'])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def reference_parse_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_malformed_flag_matches_python_parser_on_mutated_json(spark):
    texts = generate_mutated_json(10_000)
    parsed = parse(spark, texts)
    assert [
        text
        for text in texts
        if parsed[text].malformed != (reference_parse_object(text) is None)
    ] == []


def test_schema_profile_matches_python_parser_on_mutated_json(spark):
    texts = generate_mutated_json(10_000)
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        dict: "object",
        list: "array",
    }
    expected_counts = Counter(
        (key, json_types[type(value)])
        for text in texts
        for key, value in (reference_parse_object(text) or {}).items()
    )
    lines_df = create_local_dataframe(
        spark,
        [(text, datetime(2024, 3, 1)) for text in texts],
        "line string, landed_at timestamp_ntz",
    )
    profile_df = profile_log_schema(lines_df).select("json_key", "json_type", "records")
    assert_rows_equal(
        profile_df,
        [(*key_and_type, count) for key_and_type, count in expected_counts.items()],
    )


def test_long_values_are_not_truncated(spark):
    value = 'x"}\\' * 100_000
    [row] = parse(
        spark, [json.dumps({"note": value, "chargefee": 1.5, "requestId": value})]
    ).values()
    assert (row.request_id, row.chargefee) == (value, "1.5")


def test_notification_service_name_matches_regardless_of_case_or_unicode_escapes(spark):
    services = [
        "reChargeNotifyReq",
        "RECHARGENOTIFYREQ",
        "reCharge\\u004eotifyReq",
        "sendRechargeReq",
    ]
    df = create_local_dataframe(
        spark,
        [(f'{{"serviceName":"{service}"}}',) for service in services],
        "text string",
    )
    assert parse_notifications(df, "text").count() == 3


def test_parser_uses_last_case_sensitive_top_level_key(spark):
    expected_fees = {
        ' \r\n{ "chargefee" : "1" }\t': "1",
        '{"chargefee":"1","chargefee":"2"}': "2",
        '{"chargefee":"1","chargefee":null}': None,
        '{"chargeFee":"1","basis":{"chargefee":"2"}}': None,
        '{"\\u0063hargefee":"\\u00a5\\"5"}': '¥"5',
        "{}": None,
    }
    parsed = parse(spark, expected_fees)
    assert {text: row.chargefee for text, row in parsed.items()} == expected_fees
    assert not any(row.malformed for row in parsed.values())


def test_non_string_values_are_preserved_verbatim(spark):
    values = [
        "50",
        "50.00",
        "1.0E2",
        "-0",
        "1e999",
        "123456789012345678901234567890",
        "true",
        '{"a":[1,2]}',
    ]
    parsed = parse(
        spark, [f'{{"note":"x: 1.50","chargefee": {value}}}' for value in values]
    )
    assert [row.chargefee for row in parsed.values()] == values


_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from([*FIELDS, "other"]), _scalars),
        min_size=10,
        max_size=40,
    )
)
def test_arbitrary_json_objects_round_trip(spark, objects):
    parsed = parse(spark, map(json.dumps, objects))
    for fields in objects:
        values = [fields.get(key) for key in FIELDS]
        expected = [
            value if value is None or isinstance(value, str) else json.dumps(value)
            for value in values
        ]
        assert [
            parsed[json.dumps(fields)][column] for column in FIELD_COLUMNS
        ] == expected


def test_timestamp_pattern_accepts_only_valid_dates_and_times(spark):
    dates = [(year, 2, 29) for year in range(10_000)]
    dates += [
        (year, month, day)
        for year in (0, 1, 1582, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    expected = {
        f"{year:04}{month:02}{day:02}235959999": (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )
        for year, month, day in dates
    }
    invalid = [
        "20240101240000000",
        "20240101006000000",
        "20240101000060000",
        "2024010100000000",
        "202401010000000000",
    ]
    invalid += [
        "20240101000000000\n",
        " 20240101000000000",
        "２0240101000000000",
        "+0240101000000000",
        "",
    ]
    expected |= dict.fromkeys(invalid, False)
    assert evaluate(spark, stamps.is_stamp, expected) == expected


def test_timestamps_round_trip_through_epoch_millis(spark):
    timestamps = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
    ]
    timestamps += [
        datetime(2024, 3, 10, 2, 30, 0, 10_000),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
    ]
    expected = {
        format_timestamp(ts): (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        for ts in timestamps
    }
    assert evaluate(spark, stamps.stamp_millis, expected) == expected
    formatted = evaluate(
        spark, lambda col: stamps.format_millis(stamps.stamp_millis(col)), expected
    )
    assert list(formatted.values()) == list(expected)


def test_duration_units_truncate_toward_zero(spark):
    expected = {"3599": 0, "3600": 1, "-3599": 0, "-3601": -1}
    assert (
        evaluate(spark, lambda col: stamps.duration_units(col.cast("bigint")), expected)
        == expected
    )


def test_fee_validation_accepts_only_decimal_numbers_in_range(spark):
    valid_fees = {
        "50": 50.0,
        " 50 ": 50.0,
        "+20": 20.0,
        "-1.9": -1.9,
        "1.0E2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid_fees = [
        "",
        " ",
        ".",
        "abc",
        "NaN",
        "Infinity",
        "50,00",
        "５０",
        "12d",
        "0x10",
        "1e",
        "\t5",
        "5\n",
    ]
    invalid_fees += ["1e12", "-1e999"]
    parsed = evaluate(
        spark,
        lambda col: F.when(money.is_valid_fee(col), money.parse_fee(col)),
        [*valid_fees, *invalid_fees],
    )
    assert parsed == valid_fees | dict.fromkeys(invalid_fees)


def test_money_sum_is_exact_across_partitionings_and_preserves_sub_cent_precision(
    spark,
):
    cents = random.Random(0).choices(range(-5000, 50_000), k=20_000)
    fees_df = create_local_dataframe(
        spark, [(value / 100,) for value in cents], "fee double"
    )
    for num_partitions in (1, 7):
        assert (
            fees_df.repartition(num_partitions).agg(money.money_sum("fee")).first()[0]
            == sum(cents) / 100
        )
    assert_rows_equal(
        create_local_dataframe(spark, [(0.001,), (1.0000001,)], "fee double").agg(
            money.money_sum("fee")
        ),
        [(1.0010001,)],
    )


def test_validation_rules_return_first_matching_reject_reason(spark):
    cases = [
        (make_notification(serviceName="RECHARGENOTIFYREQ"), None, None, None),
        ("{", "malformed", "malformed", "malformed"),
        (make_notification(serviceName=None), "no_service", "no_service", None),
        (
            make_notification(serviceName="reChargeNotifyReq ", chargefee="abc"),
            None,
            None,
            "bad_fee",
        ),
        (
            make_notification(requestId="20240305120", chargefee="abc"),
            "bad_start",
            None,
            "short_request_id",
        ),
        (make_notification(requestId="202403051200"), "bad_start", None, None),
        (
            make_notification(requestId="\U0001f600" * 11),
            "bad_start",
            None,
            "short_request_id",
        ),
        (
            make_notification(receiveNotifyTime="", chargefee=None),
            "bad_end",
            None,
            "bad_fee",
        ),
        (
            make_notification(chargefee="NaN", bussinessRst=None),
            "bad_fee",
            "no_result",
            "bad_fee",
        ),
        (make_notification(bussinessRst=None), "no_result", "no_result", "no_result"),
        (make_notification(bussinessRst=""), None, None, None),
    ]
    df = create_local_dataframe(
        spark, [(as_text(case[0]),) for case in cases], "text string"
    )
    for index, rule in enumerate(
        (checks.notification_fault, checks.outcome_fault, checks.countable_fault), 1
    ):
        assert [
            row.reason for row in validate_records(df, "text", rule()).collect()
        ] == [case[index] for case in cases]


def test_schema_profile_distinguishes_types_and_uses_last_duplicate_key(spark):
    lines = [
        '{"a":"1","a":1e999,"b":"{","c":{"x":1,"x":2},"":null,"q\\"\\u00e9":[]}',
        '{"a":false}',
        "{}",
        '{"a":1} x',
    ]
    df = create_local_dataframe(
        spark,
        [(line, datetime(2024, 3, 1)) for line in lines],
        "line string, landed_at timestamp_ntz",
    )
    expected_types = [
        ("a", "number"),
        ("a", "boolean"),
        ("b", "string"),
        ("c", "object"),
        ("", "null"),
        ('q"é', "array"),
    ]
    assert_rows_equal(
        profile_log_schema(df),
        [
            (*key_and_type, 1, 1 / 3, "20240301", "20240301")
            for key_and_type in expected_types
        ],
    )
