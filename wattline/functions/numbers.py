"""Numeric reading values: comma removal and a strict decimal check before the cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading parses when, with every comma removed, it is an optional sign and digits with an
# optional fraction and exponent, or inf/infinity in any letter case. Spark's own cast would also
# take forms such as 1d or 0x1p3, so the pattern guards it.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"


def strip_commas(c: Column) -> Column:
    """Remove every comma wherever it stands, so 1,5 reads as 15."""
    return F.replace(c, F.lit(","), F.lit(""))


def is_number(stripped: Column, number: Column) -> Column:
    """Whether text without commas matches NUMBER_PATTERN; ``number`` is the text cast to a double.

    Patterns are slow, so only unusual texts are matched. A text that casts is a plain decimal when
    it begins and ends like one and has no x, as hexadecimal numbers do.
    """
    plain = ((stripped >= "+") & (stripped < ":") & F.substring(stripped, -1, 1).between("0", "9")
             & ~stripped.contains("x") & ~stripped.contains("X"))
    return (plain & number.isNotNull()) | stripped.rlike(NUMBER_PATTERN)


def parses_as_number(c: Column) -> Column:
    """True when the non-null text is a number after comma removal; null for null text."""
    return strip_commas(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column) -> Column:
    """The text as a double after comma removal, or null when it does not parse."""
    stripped = strip_commas(c)
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def is_bad_number(c: Column) -> Column:
    """True for non-null text that is not a number (null tokens must already be null)."""
    return c.isNotNull() & ~parses_as_number(c)
