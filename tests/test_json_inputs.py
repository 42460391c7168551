"""Tests for parsing event lines and request payloads. All malformed JSON here is synthetic."""

import json

import pytest

from lapsewatch.operators.json_fields import parse_schemaless_json, profile_fields
from lapsewatch.operators.payloads import align_features, validate_payloads
from lapsewatch.schema import LINE_SCHEMA
from lapsewatch.session import create_small_df
from lapsewatch.sources.event_log import (
    accepted_events,
    parse_event_lines,
    get_rejected_lines,
)
from tests.support import index_rows_by

INVALID_OBJECT_LINES = [
    '{"ts": 5',
    '{"ts": 5} trailing',
    '{"ts": 5}{"ts": 6}',
    '{"ts": 5},{"ts": 6}',
    '{"ts": 5},{"_seal": 0}]} forged',
    '{}],"items":[{"userId":"forged","ts":5}',
    '{}],"items":[{},{"userId":"forged","ts":5}',
    '{"ts": 5.}',
    '{"ts": nullx}',
    '{"ts": 1 2}',
    '[{"ts": 5}]',
    "{'ts': 5}",
    '{"ts": 5,}',
    '{"ts": 05}',
    '{"x": NaN}',
    '{"x": {"y": }}',
    '{"page": "a\\q,"ts": 4}',
    "null",
    "404",
    '"text"',
    "\t",
]
ACCEPTED_LINES = {
    "{}": (None, None),
    '{"_seal": [], "items": 1, "error": 2}': (None, None),
    '  {"userId": 17, "ts": -1}  ': ("17", -1),
    '{"ts": "first", "ts": 5, "userId": "a", "userId": null}': (None, 5),
    '{"userid": "a", "TS": "x", "nested": {"userId": "b", "ts": 1}}': (None, None),
    '{"userId": "\\u00e9\\ud83d\\ude00 ", "ts": null}': ("é😀 ", None),
    '{"userId": true, "ts": 9223372036854775807}': ("true", 2**63 - 1),
    '{"userId": [1, {"a": 2}]}': ('[1,{"a":2}]', None),
    '{"userId": {"a": 2.50, "b": "\'", "c": null}}': (
        '{"a":2.50,"b":"\'","c":null}',
        None,
    ),
    '{"userId":"a","ts":{"k":1,"k":2},"ts":5}': ("a", 5),
    '{"userId": 17.50}': ("17.50", None),
    '{"userId": 1e2}': ("1e2", None),
    '{"x": ["a", ": 1", "\\"", ":"], "\\u0074s" : 7, "userId": "null\'"}': ("null'", 7),
    '{"userId": "' + '\\":' * 50_000 + '"}': ('":' * 50_000, None),
}
INVALID_INTEGER_VALUES = [
    '"5"',
    "5.0",
    "5e0",
    "true",
    '""',
    "[5]",
    "9223372036854775808",
]


def parse_lines(spark, lines):
    lines_df = create_small_df(spark, [(line, line) for line in lines], LINE_SCHEMA)
    return index_rows_by(parse_event_lines(lines_df), "file_name")


def requests(spark, payloads):
    return create_small_df(
        spark, enumerate(payloads), "request_id bigint, payload string"
    )


def test_accepted_lines_parse_to_typed_values(spark):
    parsed = parse_lines(spark, ACCEPTED_LINES)
    assert {
        line: (row.user_id, row.ts) for line, row in parsed.items()
    } == ACCEPTED_LINES
    assert {(row.status, row.raw_line) for row in parsed.values()} == {
        ("accepted", None)
    }


def test_invalid_json_objects_are_rejected_with_raw_line(spark):
    for line, row in parse_lines(spark, INVALID_OBJECT_LINES).items():
        assert (row.status, row.reason, row.raw_line) == (
            "rejected",
            "not one JSON object",
            line,
        )


@pytest.mark.parametrize("key", ["ts", "sessionId"])
def test_integer_fields_reject_invalid_values(spark, key):
    parsed = parse_lines(
        spark, [f'{{"{key}": {value}}}' for value in INVALID_INTEGER_VALUES]
    )
    assert {row.reason for row in parsed.values()} == {f"{key} is not an integer"}


def test_blank_lines_are_skipped(spark):
    assert {row.status for row in parse_lines(spark, ["", "   "]).values()} == {
        "skipped"
    }


def test_validation_accepts_only_values_coercible_to_finite_numbers(spark):
    valid_values = {
        "-3": -3,
        "0.1": 0.1,
        "1e2": 100,
        "true": 1,
        "false": 0,
        '" +.5 "': 0.5,
        '"7."': 7,
    }
    invalid_values = [
        "null",
        "[1]",
        "{}",
        "1e999",
        '"true"',
        '""',
        '"1d"',
        '"NaN"',
        '"1e999"',
        '"1\\n"',
    ]
    values = [*valid_values, *invalid_values, '{"a":1,"a":2}']
    validated_df = validate_payloads(
        requests(spark, [f'{{"x": {value}}}' for value in values]), ["x"]
    )
    by_value = {
        values[row.request_id]: (row.x, row.is_valid) for row in validated_df.collect()
    }
    assert by_value == {
        value: (valid_values.get(value), value in valid_values) for value in values
    }


def test_validation_lists_invalid_fields_in_order(spark):
    payloads = [
        '{"b": 1,\n "a": "x", "a": 2, "c": null}',
        '{"B": 1}',
        None,
        "",
        *INVALID_OBJECT_LINES,
    ]
    validated_df = validate_payloads(requests(spark, payloads), ["b", "a"]).orderBy(
        "request_id"
    )
    results = [(row.reason, row.bad_fields) for row in validated_df.collect()]
    assert results[:2] == [("ok", ""), ("bad_fields", "b,a")]
    assert set(results[2:]) == {("malformed", None)}


def test_alignment_fills_only_missing_features(spark):
    payloads = [
        {"b": None, "extra": 1},
        {"a": 1, "user_features": {"b": "2"}},
        {"a": 1, "user_features": json.dumps({"a": 9})},
    ]
    json_payloads = [
        *map(json.dumps, payloads),
        '{"a": {"k": 1, "k": 2}, "b": 3}',
        *INVALID_OBJECT_LINES,
    ]
    aligned_df = align_features(requests(spark, json_payloads), ["a", "b"])
    assert sorted(map(tuple, aligned_df.collect())) == [
        (0, 1, "a", 0.0, True),
        (0, 2, "b", None, False),
        (1, 1, "a", 0.0, True),
        (1, 2, "b", 2.0, False),
        (2, 1, "a", 1.0, False),
        (2, 2, "b", 0.0, True),
        (3, 1, "a", None, False),
        (3, 2, "b", 3.0, False),
    ]


def test_unknown_fields_are_preserved_and_profiled(spark):
    lines = [
        '{"a": "x", "a": 1, "A": null, "\\u0062": {"c": 1, "c": 2}}',
        '{"a": 4.0, "b": "7", "_seal": true}',
        '{"a": 1e999, "b": "{"}',
        "{}",
        " ",
        "[1]",
    ]
    parsed_df = parse_schemaless_json(
        create_small_df(spark, [("f", line) for line in lines], LINE_SCHEMA)
    )
    assert get_rejected_lines(parsed_df).collect() == [
        ("f", "[1]", "not one JSON object")
    ]
    assert sorted(profile_fields(accepted_events(parsed_df)).collect()) == [
        ("A", 0, 0, 0, 0, 4, *[None] * 7),
        ("_seal", 0, 0, 1, 0, 3, *[None] * 7),
        ("a", 3, 0, 0, 0, 1, 2.5, pytest.approx(4.5**0.5), 1, 1.75, 2.5, 3.25, 4),
        ("b", 0, 2, 0, 1, 1, *[None] * 7),
    ]
