"""Coerce numbers typed as text at a till.

Spaces and tabs at both ends are ignored. Integers are an optional sign and
digits (leading zeros allowed) that fit the target width; prices are finite
decimal numbers with an optional sign, fraction and exponent. Anything else -
``2.0`` as a quantity, ``NaN``, ``n/a``, a decimal comma, a line break, an
empty string -
becomes null. Built from regular expressions and ``try_cast`` so the work stays
inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted for whole numbers and for prices.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_blanks(text: Column) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def _whole(text: Column, type_name: str) -> Column:
    stripped = strip_blanks(text)
    return F.when(
        stripped.rlike(INTEGER_PATTERN), stripped.try_cast(type_name)
    )


def coerce_int(text: Column) -> Column:
    """Text to a 32-bit integer, null when it is not one."""
    return _whole(text, "int")


def coerce_bigint(text: Column) -> Column:
    """Text to a 64-bit integer, null when it is not one."""
    return _whole(text, "bigint")


def coerce_price(text: Column) -> Column:
    """Text to a finite double, null when it is not a decimal number."""
    stripped = strip_blanks(text)
    number = stripped.try_cast("double")
    return F.when(
        stripped.rlike(DECIMAL_PATTERN) & ~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))),
        number,
    )
