"""Lenient typing of text values: bad input becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(38,6)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_decimal(col, type_name: str = MEASURE_TYPE) -> Column:
    """Trimmed text read as a signed decimal (exponent allowed), rounded to the type's scale.

    Blank, 'N/A', '-' and other text give NULL.
    """
    return _try_cast(F.trim(_c(col)), type_name)


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def lenient_whole_number(col) -> Column:
    """Text read as a number and rounded half away from zero to a bigint.

    Parsing goes through ``decimal(38,0)``: '12.0' gives 12, '12.5' gives 13,
    '000123' gives 123 and '12x' gives NULL.
    """
    return _try_cast(_try_cast(F.trim(_c(col)), "decimal(38,0)"), "bigint")


def strict_date(col, pattern: str = "yyyyMMdd") -> Column:
    """Text read strictly with ``pattern``; other layouts and impossible dates give NULL."""
    return F.try_to_date(_c(col), pattern)


def strict_timestamp_ntz(col, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text read strictly as a zone-less timestamp; anything else gives NULL."""
    parsed = F.try_to_timestamp(_c(col), F.lit(pattern))
    return parsed.try_cast("timestamp_ntz")


def clean_code(col) -> Column:
    """Trimmed, upper-cased code; empty text gives NULL."""
    return F.nullif(F.upper(F.trim(_c(col))), F.lit(""))


def blank_to_null(col) -> Column:
    """'' becomes NULL; every other text is kept unchanged."""
    return F.nullif(_c(col), F.lit(""))


def pct(numerator, denominator, places: int = 6) -> Column:
    """round(100 * a / b, places); NULL when b is 0 or NULL."""
    return F.round(F.try_divide(_c(numerator) * F.lit(100.0), _c(denominator)), places)
