"""Numeric conversions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, try_subtract, when

from tunemart.schemas import WHOLE_DECIMAL

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def drop_fraction(value: ColumnOrName) -> Column:
    """Truncate a number of any magnitude toward zero: 218.9 becomes 218 and -0.7 becomes 0."""
    value = as_column(value)
    return value - value % 1


def whole_number(value: ColumnOrName) -> Column:
    """Truncate a number toward zero and cast it to ``decimal(18,0)``, returning null on overflow."""
    value = as_column(value)
    return when(
        F.abs(value) < 10**WHOLE_DECIMAL.precision, value.cast("bigint")
    ).cast(WHOLE_DECIMAL)


def digits_as_id(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other string."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(value)
    return try_subtract(value, pmod(value, lit(step)))


def positive_sum(value: ColumnOrName) -> Column:
    """Sum the positive values in a group, returning 0 if there are none."""
    return F.sum(greatest(as_column(value), lit(0.0)))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that meet the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
