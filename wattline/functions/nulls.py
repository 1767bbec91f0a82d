"""Missing-value tokens of the telemetry readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text cells that the CSV and workbook readers treat as missing: the empty string and the
# default missing-value spellings of common spreadsheet and dataframe tools.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Text columns of a readings table that carry data (lineage columns are never tokens).
TEXT_COLUMNS: tuple[str, ...] = ("building", "device", "timestamp", "pointName", "value", "note")


def is_token(c: Column) -> Column:
    """True when the text equals one of the missing-value tokens exactly (no trimming)."""
    return c.isin(*NULL_TOKENS)


def null_if_token(c: Column) -> Column:
    """The text itself, or null when it is null or a missing-value token."""
    return F.when(~is_token(c), c)


def normalize_nulls(df: DataFrame, cols: tuple[str, ...] | list[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace missing-value tokens by null in the given columns that exist in ``df``."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: null_if_token(F.col(c)) for c in present})
