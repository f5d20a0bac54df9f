"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from tests.llm.corpus import documents, sha256, read_table_rows
from tunemart.llm.pii import find_personal_data, redact_personal_data
from tunemart.llm.queries import BASE_KINDS, personal_data_spans


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, *texts):
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    return [row.spans for row in sorted(spans_df.collect())]


def test_query_matches_reference_recognizers(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_dir).collect()
    }
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            *counts,
            sha256(serialized_spans),
            serialized_spans,
        )


def test_dense_and_adjacent_spans_match_reference_recognizers(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.2",
        "1.2.3.",
        "0255",
        "256",
        "4111 1111",
        "11111111",
        *"@._+- (😀\n9",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    actual = [
        [tuple(span)[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in collect_spans(spark, *texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_detects_additional_pii_kinds_using_validators_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my SSN: 123-45-6789": ["ssn"],
        "my SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": ["local_phone"],
        "at 2001:db8::8a2e:370 since 12:30:45": ["ipv6"],
        "1990-02-03 is my birthday": ["birth_date"],
        "due 1990-02-03": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, *expected)
    ] == list(expected.values())


def test_context_words_adjust_score(spark):
    scores = [
        spans[0].score
        for spans in collect_spans(
            spark, "version 1.2.3.4", "at 1.2.3.4", "client 1.2.3.4"
        )
    ]
    assert scores == [0.55, 0.8, 1.0]


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "a@b.c " * 20_000,
        None,
        "",
    ]
    assert [len(spans) for spans in collect_spans(spark, *texts)] == [
        0,
        0,
        0,
        1,
        20_000,
        0,
        0,
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    rows = [
        (1, "😀 a@b.org, 10.0.0.1@x.org or +1 212 555 0100!"),
        (2, None),
        (None, "clean"),
        (None, "clean"),
    ]
    input_df = documents(spark, rows)
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.columns == input_df.columns
    expected_texts = ["😀 [EMAIL], [EMAIL] or [PHONE]!", None, "clean", "clean"]
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (text, "own") for text in expected_texts
    ]
    assert redact_personal_data(input_df.limit(0)).collect() == []
