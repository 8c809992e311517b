"""Test JSON parsing rules against Python's json module. All payloads are synthetic, many deliberately malformed."""

import json
import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.support import rows
from windowaudit.operators.parse import (
    coerce_events,
    key_by_field,
    parse_events,
    with_event_time,
)

FIELD_VALUES = [
    *"0 -0 7 -7 07 +7 7.0 7.5 7e0 1e999 true null NaN [] [7] {} 999999999999999999".split(),
    *map(str, (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**1200)),
    *(
        f'"{text}"'
        for text in (
            "6",
            "+06",
            "-6",
            " 6",
            "6 ",
            "6\\n",
            "",
            "+",
            "6.0",
            "٦",
            "\\u0036",
            "0" * 30,
            2**63,
        )
    ),
    '{"time":1,"userId":2}',
    "'6'",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    " ",
    "null",
    "42",
    '"text"',
    "{}",
    '{"time":5,"userId":1}\n',
    '{"time":5,"userId":1} x',
    '{"time":5,"userId":1}}',
    '{"time":5,"userId":1}]',
    '{"time":5,"userId":1}]}',
    '{"time":5,"userId":1},{"time":5}',
    '{"time":5,"userId":1}{"time":5,"userId":1}',
    '{"time":5,"userId":1}],"items":[{"time":6,"userId":1}',
    '],"items":[{"time":6,"userId":1}',
    '{"time":5,"userId":1,}',
    '{"time":5,"userId":1,"x":[1',
    '{"time":5,"userId":1,"x":"a\tb"}',
    '{"time":5,"userId":1,"x":"a\\qb"}',
    '{"time":5,"userId":1,"x":{"a":1,"a":2}}',
    '{"time":5,"userId":1,"malformed":"x","items":3,"#seal":[{}]}',
    '{"time":5,/* note */"userId":1}',
    '{time:5,"userId":1}',
    '{"Time":5,"userId":1}',
    '{"t\\u0069me":5,"userId":1}',
    '﻿{"time":5,"userId":1}',
    '[{"time":5,"userId":1}]',
    '{"trace":"' + "ぬ" * 100_000 + '","time":5,"userId":1}',
    '{"trace":"' + '\\"' * 100_000 + '","time":5,"userId":1}',
    '{"time":5,"userId":1,"trace":"' + '\\"' * 100_000,
    '{"time":{"a":1,"a":2},"time":5,"userId":1}',
    '{"time":{"a":1,"a":2},"userId":1}',
    '{"time":5,"userId":1,"deep":' + "[" * 1100 + "]" * 1100 + "}",
    *(
        '{"' + "n" * 60_000 + suffix + '" :[1],"time":5,"userId":1}'
        for suffix in ("", "\\n\\u00e9", "\\q", "\t")
    ),
    '{"time":5,"userId":"' + "0" * 4200 + '7"}',
    '{"stime":5,"suserId":1}',
    '{"time":5,"userId":1},{"#seal":"set"}',
]


def _generate_payloads() -> list[str | None]:
    rng = random.Random(3)
    base_payloads = [
        f'{{"time":{a},"userId":{b}}}'
        for value in FIELD_VALUES
        for a, b in ((value, 1), (1, value))
    ]
    duplicate_keys = [
        f'{{"time":{rng.choice(FIELD_VALUES)},"userId":1,"time":{rng.choice(FIELD_VALUES)}}}'
        for _ in range(200)
    ]
    extra_fields = [
        f'{{"userId": 1, "a":{value},"time":2,"b:,}}":"time"}}'
        for value in FIELD_VALUES
    ]
    mutated = []
    for text in rng.choices(base_payloads + duplicate_keys + extra_fields * 5, k=8000):
        pos = rng.randrange(len(text) + 1)
        mutated.append(
            text[:pos]
            + rng.choice(["", *'{}[]",: 0-\\\n'])
            + text[pos + rng.choice([0, 1, 2]) :]
        )
    return EDGE_CASE_PAYLOADS + base_payloads + duplicate_keys + extra_fields + mutated


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def _parse_integer(value, lenient=False):
    if lenient and isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _reference_parse_strict(text):
    document = _parse_json_object(text)
    if document is None:
        return None, None, "not_object" if (text or "").strip(" \t\r\n") else "empty"
    values = [document.get("userId"), document.get("time")]
    if any(value is None for value in values):
        return None, None, "missing_field"
    return (
        (None, None, "wrong_type")
        if None in map(_parse_integer, values)
        else (*values, None)
    )


def _reference_parse_lenient(text):
    document = _parse_json_object(text) or {}
    values = [
        _parse_integer(document.get(name), lenient=True) for name in ("userId", "time")
    ]
    if None in values:
        return None, None, "invalid"
    return *values, "coerced" if _reference_parse_strict(text)[2] else "clean"


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(
        [(text,) for text in _generate_payloads()], "payload string"
    )


def test_strict_parsing_matches_reference_parser(texts):
    actual = (
        parse_events(texts).select("payload", "user_id", "time_ms", "error").collect()
    )
    assert [
        row for row in actual if row[1:] != _reference_parse_strict(row.payload)
    ] == []


def test_lenient_parsing_matches_reference_parser(texts):
    actual = (
        coerce_events(texts, "payload")
        .select("payload", "user_id", "time_ms", "status")
        .collect()
    )
    assert [
        row for row in actual if row[1:] != _reference_parse_lenient(row.payload)
    ] == []


@pytest.mark.parametrize("parse", [parse_events, coerce_events])
def test_fail_mode_raises_on_malformed_payload_despite_column_pruning(spark, parse):
    valid_row = ('{"time":1,"userId":2}',)
    malformed_row = ("ping",)
    assert (
        parse(spark.createDataFrame([valid_row], "text string"), "text", "fail").count()
        == 1
    )
    with pytest.raises(PySparkException, match="ping"):
        parse(
            spark.createDataFrame([valid_row, malformed_row], "text string"),
            "text",
            "fail",
        ).count()


def test_rejects_unknown_error_mode(texts):
    with pytest.raises(ValueError, match="mode"):
        parse_events(texts, on_error="skip")


def test_key_by_field_preserves_json_type(spark):
    payloads = [
        '{"k":7}',
        '{"k":"7"}',
        '{"k":7.0}',
        '{"k":null}',
        '{"K":7}',
        '{"k":1,"k":" é"}',
        "[7]",
    ]
    keyed_df = key_by_field(
        spark.createDataFrame(list(enumerate(payloads)), "id int, text string"),
        "text",
        "k",
    )
    assert [key and tuple(key) for _, key in rows(keyed_df, "id", "key")] == [
        ("integer", 7, None),
        ("string", None, "7"),
        ("other", None, None),
        ("none", None, None),
        ("none", None, None),
        ("string", None, " é"),
        None,
    ]


def test_buckets_truncate_while_windows_floor(spark):
    times = [
        None,
        -(2**63),
        -62135596800001,
        -62135596800000,
        -60001,
        -1,
        0,
        59999,
        60000,
        253402300800000,
        2**63 - 1,
    ]
    result_df = with_event_time(
        spark.createDataFrame([(time_ms,) for time_ms in times], "time_ms bigint")
    )
    unusable = (False, None, None)
    assert [
        row[1:]
        for row in rows(result_df, "time_ms", "usable", "bucket", "window_start_ms")
    ] == [
        *[unusable] * 3,
        (True, -1035593280, -62135596800000),
        (True, -1, -120000),
        (True, 0, -60000),
        (True, 0, 0),
        (True, 0, 0),
        (True, 1, 60000),
        *[unusable] * 2,
    ]
