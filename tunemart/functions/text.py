"""Normalization and parsing of names, titles and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    length,
    lit,
    nullif,
    octet_length,
    reflect,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tunemart.functions.numbers import ColumnOrName, as_column


def nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC using the ICU library bundled with Spark. The call is skipped for ASCII text."""
    text = as_column(text)
    composed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), composed).otherwise(text)


def lower(text: ColumnOrName) -> Column:
    """Lowercase using locale-independent Unicode rules. Spark's built-in ``lower`` depends on the JVM locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_name(text: ColumnOrName, blanks: str = " ") -> Column:
    """Lowercase the text, collapse each run of ``blanks`` characters to a single space, and trim."""
    return trim(regexp_replace(lower(text), f"[{blanks}]+", " "))


def match_form(text: ColumnOrName) -> Column:
    """Normalize the case, spacing and Unicode form of a title or artist for matching. Accents are preserved."""
    return normalize_name(nfc(text), blanks=" \t")


def client_platform(user_agent: ColumnOrName) -> Column:
    """Extract the first item in a user agent's parentheses, as in ``App/1.0 (Platform; rev 2)``, or 'unknown'."""
    platform = trim(regexp_extract(user_agent, r"\A[^(]*\(([^;)]*)[;)]", 1))
    return coalesce(nullif(platform, lit("")), lit("unknown"))
