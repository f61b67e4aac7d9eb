"""Column expressions for parsing and normalizing raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def flag(text: Column) -> Column:
    """Parse a boolean string: 1.0 for ``True`` or ``true``, 0.0 for ``False`` or ``false``, otherwise null."""
    return F.when(text.isin("True", "true"), 1.0).when(text.isin("False", "false"), 0.0)


def finite(number: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def power_of_two_floor(count: Column) -> Column:
    """Round a positive count down to the nearest power of two."""
    return F.pow(F.lit(2), F.length(F.bin(count)) - 1).cast("long")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
