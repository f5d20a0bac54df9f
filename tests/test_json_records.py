"""Tests for JSON record parsing and key profiling. All malformed records are synthetic."""

import json
from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import local
from tunemart.sources.feeds import LOGS
from tunemart.sources.inference import profile_json_keys
from tunemart.sources.json_records import parse_records, reject_long_texts

NON_OBJECT_LINES = [
    '{"song": "cut',
    '{"song": "a"',
    '{"song": "a"} trailing',
    '{"song": "a"}{"song": "b"}',
    '{"song": "a"},{"song": "b"}',
    '{"song": "a"}]}',
    '{"song": "a",}',
    "{'song': 'a'}",
    '{"length": NaN}',
    '{"ts": 01}',
    '{"song": "raw\ttab"}',
    '[{"song": "a"}]',
    "null",
    "503",
    '"ping"',
    "plain text",
    "\N{NO-BREAK SPACE}",
]
TYPE_MISMATCH_LINES = [
    '{"ts": "1"}',
    '{"ts": 1.0}',
    '{"ts": 1e3}',
    '{"ts": 9223372036854775808}',
    '{"status": 2147483648}',
    '{"status": true}',
    '{"status": ""}',
    '{"length": "218.5"}',
    '{"length": "NaN"}',
    '{"length": [1]}',
    '{"length": {"a": 1, "a": 2}}',
    '{"ts": 1, "ts": "late"}',
]
VALID_CASES = [
    ("{}", "song", None),
    (' \t{"song": "a"} ', "song", "a"),
    ('{"song": ""}', "song", ""),
    (json.dumps({"song": 'é"\n\N{MUSICAL NOTE}'}), "song", 'é"\n\N{MUSICAL NOTE}'),
    ('{"Song": "a", "extra": {"song": "b"}}', "song", None),
    ('{"song": "a", "song": "b"}', "song", "b"),
    ('{"song": "a", "checksum": 1, "damage": "x", "items": []}', "song", "a"),
    ('{"song": 1999}', "song", "1999"),
    ('{"song": true}', "song", "true"),
    ('{"song": {"a":[1,null]}}', "song", '{"a":[1,null]}'),
    ('{"ts": "early", "ts": 9223372036854775807}', "ts", 2**63 - 1),
    ('{"ts": 1, "ts": null}', "ts", None),
    ('{"status": -2147483648}', "status", -(2**31)),
    ('{"length": 218}', "length", 218.0),
    ('{"length": 2.185E2}', "length", 218.5),
    ('{"length": 0.30000000000000004}', "length", 0.1 + 0.2),
    ('{"length": 100000000000000000000}', "length", 1e20),
    ('{"userId": "007"}', "userid", 7),
    ('{"userId": 7}', "userid", 7),
    ('{"userId": 7.0}', "userid", None),
    ('{"userId": "guest"}', "userid", None),
]


def texts(spark, lines):
    rows = [(n, line, datetime(2018, 11, 1, 0, n)) for n, line in enumerate(lines)]
    return local(spark, "line_no raw_text arrived_at", rows)


def parse_lines(spark, lines):
    return (
        reject_long_texts(parse_records(texts(spark, lines), LOGS), LOGS)
        .orderBy("line_no")
        .collect()
    )


@pytest.mark.parametrize(
    ("lines", "reason"),
    [(NON_OBJECT_LINES, "not_object"), (TYPE_MISMATCH_LINES, "wrong_type")],
)
def test_invalid_records_retain_raw_text_and_rejection_reason(spark, lines, reason):
    assert [(row.raw_text, row.reason) for row in parse_lines(spark, lines)] == [
        (line, reason) for line in lines
    ]


def test_valid_records_are_parsed_into_fields(spark):
    records = parse_lines(spark, [line for line, _, _ in VALID_CASES])
    for record, (line, field, expected) in zip(records, VALID_CASES, strict=True):
        assert (record.reason, record[field]) == (None, expected), line


def test_blank_lines_are_skipped(spark):
    assert parse_lines(spark, ["", " ", "\t \t"]) == []


def test_field_length_is_measured_in_decoded_bytes(spark):
    max_length_text = json.dumps("é" * 128).strip('"')
    lines = [
        f'{{"song": "{max_length_text}"}}',
        f'{{"song": "{max_length_text}!"}}',
        f'{{"userId": "{max_length_text}!", "other": "{max_length_text}!"}}',
    ]
    lines.append(f'{{"song": "{max_length_text}!", "ts": "soon"}}')
    assert [row.reason for row in parse_lines(spark, lines)] == [
        None,
        "too_long",
        None,
        "wrong_type",
    ]


def test_key_profile_infers_narrowest_type(spark):
    escapes = r"\"\\" * 5000
    lines = [
        '{"int": 1, "mixed": 1, "wide": 1, "quoted": "12", "none": null, "flag": true, "twice": "x", "twice": 2}',
        '{"int": -0, "mixed": "1", "wide": 1.0, "Int": [], "huge": 99999999999999999999, "flag": null, "exp": 1e3}',
        '{"nested": {"a": 1, "a": 2}, "looks": "{}", "": "true", "long": "'
        + escapes
        + '"}',
        '{"int": "cut',
    ]
    profile_df = profile_json_keys(texts(spark, lines))
    assert collect_sorted_rows(
        profile_df, "json_key", "objects", "null_values", "inferred_type"
    ) == [
        ("", 1, 0, "string"),
        ("Int", 1, 0, "array"),
        ("exp", 1, 0, "double"),
        ("flag", 2, 1, "boolean"),
        ("huge", 1, 0, "double"),
        ("int", 2, 0, "bigint"),
        ("long", 1, 0, "string"),
        ("looks", 1, 0, "string"),
        ("mixed", 2, 0, "string"),
        ("nested", 1, 0, "struct"),
        ("none", 1, 1, "string"),
        ("quoted", 1, 0, "string"),
        ("twice", 1, 0, "bigint"),
        ("wide", 2, 0, "double"),
    ]
