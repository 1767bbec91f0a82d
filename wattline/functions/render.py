"""Text of exported cells: numbers in %.10g style and CSV fields quoted on every side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_number(c: Column) -> Column:
    """A double in C's %.10g style: ten significant digits, trailing zeros removed.

    Java's %g uses the same switch to exponent form (exponent below -4 or at least 10) but keeps
    trailing zeros, so they are stripped from the mantissa. Exact ties at the tenth digit round
    half up. Infinities give inf and -inf; null stays null.

    Formatting is slow and most values are short: one whose own text has no exponent and at most ten
    digits is that text, without a fraction of zero.
    """
    own = c.cast("string")
    raw = F.format_string("%.10g", c)
    no_zeros = F.regexp_replace(raw, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    no_point = F.regexp_replace(no_zeros, r"\.(e|$)", "$1")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when((F.length(own) <= 11) & ~own.contains("E"),
              F.when(own.endswith(".0"), F.substring(own, F.lit(1), F.length(own) - 2)).otherwise(own))
        .otherwise(no_point)
    )


def quote_field(c: Column) -> Column:
    """A CSV field in double quotes with inner quotes doubled; null becomes an empty field."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
