"""Edge-case tests for column expressions."""

import hashlib
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit

from tests.compare import settings
from tests.samples import at, local
from tunemart.functions import clock, numbers, text
from tunemart.functions.keys import fingerprint, play_id


def apply_to_values(spark, column_fn, values):
    df = local(spark, "place value", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(
            df.select("place", column_fn("value")).collect(), key=lambda row: row[0]
        )
    ]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    dst_gap_ms = at("2019-03-10 02:30:00.999")
    assert apply_to_values(spark, clock.utc_time, [dst_gap_ms, None, 2**62]) == [
        datetime(2019, 3, 10, 2, 30, 0, 999_000),
        None,
        None,
    ]
    assert apply_to_values(
        spark, lambda ms: clock.epoch_ms(clock.utc_time(ms)), [dst_gap_ms, -1]
    ) == [dst_gap_ms, -1]


def test_utc_date_rolls_over_at_midnight_before_and_after_epoch(spark):
    values = [
        -1,
        0,
        at("2018-12-31 23:59:59.999"),
        at("9999-12-31 23:59:59.999"),
        2**62,
        None,
    ]
    expected = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2018, 12, 31),
        date.max,
        None,
        None,
    ]
    assert apply_to_values(spark, clock.utc_date, values) == expected


def test_utc_second_truncates_toward_zero(spark):
    seconds = apply_to_values(spark, clock.utc_second, [1999, -1500])
    assert seconds == [
        datetime(1970, 1, 1, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]


@pytest.mark.parametrize("sunday", [0, 1])
def test_calendar_fields_use_calendar_year_at_year_end(spark, sunday):
    fields = apply_to_values(
        spark,
        lambda ms: array(*clock.calendar_fields(clock.utc_time(ms), sunday)),
        [at("2018-12-30 23:00"), at("2018-12-31 00:00")],
    )
    assert fields == [[23, 30, 52, 12, 2018, sunday], [0, 31, 1, 12, 2018, sunday + 1]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_truncated_toward_zero(spark, ansi):
    values = [218.9, -3.9, -0.7, 9.9e17, 1e18, -1e300, None]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, numbers.whole_number, values) == [
            218,
            -3,
            0,
            99 * 10**16,
            None,
            None,
            None,
        ]
        assert apply_to_values(spark, numbers.drop_fraction, values) == [
            218,
            -3,
            0,
            9.9e17,
            1e18,
            -1e300,
            None,
        ]


def test_id_parsing_accepts_only_ascii_digits(spark):
    values = ["007", "9" * 18, "1" * 19, "", "-1", "1.0", " 1", "1\n", "١", None]
    assert apply_to_values(spark, numbers.digits_as_id, values) == [
        7,
        10**18 - 1,
        *[None] * 8,
    ]


def test_play_id_is_md5_of_session_id_and_start_time(spark):
    start_time = clock.utc_second(lit(at("2019-03-10 02:30:00.5")))
    ids = apply_to_values(
        spark, lambda session_id: play_id(session_id, start_time), [42, None]
    )
    assert ids == [hashlib.md5(b"422019-03-10 02:30:00").hexdigest(), None]


def test_fingerprint_distinguishes_null_positions_but_not_signed_zeros(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("", "a", -0.0),
    ]
    assert (
        local(spark, "x y z", rows)
        .select(*fingerprint(["x", "y", "z"]))
        .distinct()
        .count()
        == 4
    )


def test_nfc_matches_unicodedata_normalize(spark):
    composed = ["Café", "\N{HANGUL SYLLABLE HAN}", "\N{KATAKANA LETTER GA}"]
    values = [
        "",
        "plain",
        "\N{ANGSTROM SIGN}",
        "\N{LATIN SMALL LIGATURE FI}",
        *composed,
    ]
    values += [unicodedata.normalize("NFD", value) for value in composed]
    assert apply_to_values(spark, text.nfc, [*values, None]) == [
        *(unicodedata.normalize("NFC", v) for v in values),
        None,
    ]


def test_match_form_normalizes_case_and_whitespace_but_preserves_accents(spark):
    values = ["\t CAFE\N{COMBINING ACUTE ACCENT} \t Noir ", "a\N{NO-BREAK SPACE}b"]
    assert apply_to_values(spark, text.match_form, values) == ["café noir", values[1]]


def test_client_platform_extracts_first_item_in_first_parentheses(spark):
    user_agents = [
        '"App ( Car TV ; rev 2) (x)"',
        "App (Phone)",
        "App (; rev 2)",
        "App (open",
        "App",
        None,
    ]
    assert apply_to_values(spark, text.client_platform, user_agents) == [
        "Car TV",
        "Phone",
        *["unknown"] * 4,
    ]
