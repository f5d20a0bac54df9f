"""Detect and redact personal data (PII) without a shuffle, using only built-in functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower their score. Offsets are zero-based code point positions, and ends are exclusive.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tunemart.functions.arrays import let, prefix_scan
from tunemart.llm.expressions import null_to_empty

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25
# Words that suggest a nearby number is a false positive.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is the base score of a valid match with no context words nearby.

    ``needs`` is a prefilter regex that the digits and @ + : characters of any match satisfy. Texts that fail it are skipped.
    """

    kind: str
    needs: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] = isnotnull


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(digits).between(12, 19) & (checksum % 10 == 0)


def is_iban(match: Column) -> Column:
    """Check the IBAN length and checksum: 1 modulo 97, with the first four characters moved last and letters as 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ipv4(match: Column) -> Column:
    """Check that no octet exceeds 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_ipv6(match: Column) -> Column:
    """Check that the match has eight groups, or three to seven groups and a single ``::``."""
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("(?=::)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the number is outside the ranges that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
# The first four kinds meet the default threshold regardless of context; the last three need a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "e-mail", "email", "mailto"),
    ),
    Recognizer(
        "ip",
        "[0-9]{4}",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        ("address", "client", "host", "ip"),
        is_ipv4,
    ),
    Recognizer(
        "card",
        "[0-9]{12}",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("amex", "card", "mastercard", "visa"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]{9}",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        ("call", "fax", "mobile", "phone", "tel"),
        is_phone_number,
    ),
    Recognizer(
        "iban",
        "[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        ("account", "bank", "iban", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ipv6",
        ":[0-9]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        ("address", "client", "host", "ip", "ipv6"),
        is_ipv6,
    ),
    Recognizer(
        "ssn",
        "[0-9]{9}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        "[0-9]{10}",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "birth_date",
        "[0-9]{6}",
        r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        0.2,
        ("birthday", "date of birth", "dob"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the (``kind``, ``start``, ``end``, ``score``) of each match that meets the threshold.

    Spans are sorted by start, then by recognizer order. Spans of the same kind never overlap, and a match
    that fails validation is not searched for a shorter one. Rows are processed independently, regardless
    of length or duplicates; null text has no spans. Other columns pass through.
    """
    return documents.withColumn(
        "spans", _find_spans(null_to_empty("text"), recognizers, threshold)
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``. Overlapping spans use the first span's kind.

    Text without PII, null text and all other columns are unchanged.
    """
    text = col("text")
    spans = _find_spans(null_to_empty(text), recognizers, threshold)
    redacted = let(
        spans,
        lambda detected: when(
            size(detected) > 0, _redact_spans(text, detected)
        ).otherwise(text),
    )
    return documents.withColumn("text", redacted)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    def run_recognizers(prefilter_text: Column) -> Column:
        return concat(
            *(
                _find_recognizer_spans(text, prefilter_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    candidates = let(regexp_replace(text, "[^0-9@+:]+", ""), run_recognizers)
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= threshold))
    return transform(
        accepted,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def _find_recognizer_spans(
    text: Column, prefilter_text: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return a span per match, with a null score if invalid. Offsets and context come from the gaps between matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                "\n", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                when(
                    recognizer.confirms(matches[i]), _score_match(recognizer, context)
                ).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def to_spans(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(text, recognizer.pattern))
        return let(gaps_expr, lambda gaps: locate_matches(matches, gaps))

    search_text = when(prefilter_text.rlike(recognizer.needs), text).otherwise("")
    return let(regexp_extract_all(search_text, lit(recognizer.pattern), 0), to_spans)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.context)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Mask spans by slicing a character array: a slice costs only its own length, whereas each substring rescans the text."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(
                lit("["),
                translate(span["kind"], ascii_lowercase, ascii_uppercase),
                lit("]"),
            )
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    max_ends_expr = prefix_scan(spans["end"], greatest)
    return let(
        split(text, ""),
        lambda chars: let(
            max_ends_expr, lambda max_ends: rebuild_text(chars, max_ends)
        ),
    )
