"""File and folder names of export bundles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_name(c: Column) -> Column:
    """Percent-encode '%', '/' and '\\' so that an identifier cannot leave the output folder."""
    return F.replace(F.replace(F.replace(c, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")),
                     F.lit("\\"), F.lit("%5C"))


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, or '' when there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))


SUPPORTED_FORMATS = ("csv", "xlsx", "xls")


def is_supported(path: Column) -> Column:
    """True for csv, xlsx and xls files in any letter case."""
    return extension(path).isin(*SUPPORTED_FORMATS)
