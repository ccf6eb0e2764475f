"""Column expressions that read the feed's text into instants and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date and a time of day; Spark would also read shorter text, such as a year alone.
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}"

# A plain decimal or exponent number, or an infinity, after trimming spaces.
# Spark would also accept '1d' or '2f' as doubles, so the text is checked first.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


def parse_instant(text: Column | str) -> Column:
    """Reading-time text as a UTC instant; unreadable text gives null.

    All ISO 8601 layouts with a full date are read, with or without seconds
    and fractions. Text with an offset is that instant, 'Z' is UTC and naive
    text is read in the session zone, which the library keeps at UTC.
    Impossible dates give null rather than an error.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DATE_TIME_PATTERN), F.try_to_timestamp(t))


def to_double(text: Column | str) -> Column:
    """Measurement text as a double: null for text that is not a number.

    '3', '3.0', ' 4 ', '1e3' and 'inf' are read; empty text, 'nan', 'null',
    '-', '12,5', '1d' and words give null. NaN never comes out.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return (F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
            .when(t.rlike(INFINITY_PATTERN), t.try_cast("double")))


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by null; other values pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """Keep finite values; NaN and infinities become null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clip_lower(c: Column | str, lower: float = 0.0) -> Column:
    """Raise values below ``lower`` to ``lower``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < lower, F.lit(lower)).otherwise(c)


def whole_int(c: Column | str, name: str) -> Column:
    """A numeric column as int; a fractional value raises an error."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return (F.when(d.isNull(), F.lit(None).cast("int"))
            .when(d == F.floor(d), d.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not whole: "),
                                              d.cast("string"))).cast("int")))


def local_wall_time(instant: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of a UTC instant in a display zone, zone-free."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    zone = F.col(zone) if isinstance(zone, str) else zone
    # In a UTC session the zone-free cast is the UTC wall time.
    return F.convert_timezone(F.lit("UTC"), zone, instant.cast("timestamp_ntz"))
