"""Value conversions, all as built-in column expressions (no Python UDFs).

* ``int_text``: integers served as text, trimmed, sign allowed, nothing else.
* ``nan_to_null``: NaN is a missing reading; infinities are kept.
* ``micros_to_seconds``: elapsed microseconds as fractional seconds.
* ``iso_text`` / ``header_date_text``: timestamps as text with a fraction
  only when it is not zero (``T`` separator for samples, a space for the
  session header date).
* ``normalise``: one projection generated from a schema that applies the
  above by column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DayTimeIntervalType, DoubleType, FloatType,
                               TimestampNTZType, TimestampType)

# Optional sign and ASCII digits, with white space around them.
_INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def int_digits(text: Column) -> Column:
    """The sign-and-digits part of ``text``; '' when it is not an integer."""
    return F.regexp_extract(text, _INT_PATTERN, 1)


def int_text(text: Column, type_name: str = "bigint") -> Column:
    """Integer value of served text, or null when it is not an integer.

    ``'07'`` and ``' 7 '`` give 7; ``'7.0'``, ``'7a'``, ``''`` and values
    out of range give null. Null gives null.
    """
    digits = int_digits(text)
    return F.when(digits != "", digits.try_cast(type_name))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, infinities included, are unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def micros_to_seconds(c: Column) -> Column:
    """Microseconds as seconds: the double nearest the exact quotient.

    Both operands are exact doubles below 2**53 microseconds (285 years),
    and IEEE division rounds the exact quotient once.
    """
    return c.cast("double") / F.lit(1_000_000.0)


def interval_seconds(c: Column) -> Column:
    """A day-time interval as fractional seconds."""
    return c.cast("decimal(38,6)").cast("double")


def _with_fraction(c: Column, pattern: str) -> Column:
    frac = F.date_format(c, "SSSSSS")
    base = F.date_format(c, pattern)
    return F.when(c.isNotNull(),
                  F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac)))


def iso_text(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when micros are not zero."""
    return _with_fraction(c, "yyyy-MM-dd'T'HH:mm:ss")


def header_date_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` only when micros are not zero."""
    return _with_fraction(c, "yyyy-MM-dd HH:mm:ss")


def normalise(df: DataFrame, keep: tuple[str, ...] = (),
              micros: dict[str, str] | None = None) -> DataFrame:
    """Convert every column by type in one projection.

    Doubles and floats: NaN to null. Day-time intervals: seconds. Timestamps:
    ISO text. Columns named in ``micros`` hold durations in microseconds and
    become seconds under the new name. Columns in ``keep`` and all other types
    pass through unchanged.
    """
    micros = micros or {}
    cols = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        c = F.col(f"`{name}`")
        if name in keep:
            cols.append(c)
        elif name in micros:
            cols.append(micros_to_seconds(c).alias(micros[name]))
        elif isinstance(dtype, (DoubleType, FloatType)):
            cols.append(nan_to_null(c).alias(name))
        elif isinstance(dtype, DayTimeIntervalType):
            cols.append(interval_seconds(c).alias(name))
        elif isinstance(dtype, (TimestampType, TimestampNTZType)):
            cols.append(iso_text(c).alias(name))
        else:
            cols.append(c)
    return df.select(*cols)
