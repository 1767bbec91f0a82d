"""Cleaning and validation: null tokens, numeric values, required columns and null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.nulls import TEXT_COLUMNS, is_token, normalize_nulls
from wattline.functions.numbers import parse_number, parses_as_number
from wattline.operators.cells import REQUIRED_COLUMNS, typed_readings
from wattline.operators.status import (accepted_files, missing_columns, restrict_to,
                                       supported_listing)


def normalize_null_tokens(readings: DataFrame) -> DataFrame:
    """Every readings row with missing-value tokens turned into null in its text columns."""
    cols = ["source_file", "line_no", *[c for c in TEXT_COLUMNS if c in readings.columns]]
    return normalize_nulls(readings.select(*cols))


def numeric_status(readings: DataFrame) -> DataFrame:
    """Per file: ok, or 'non_numeric_value' when a present value is not a number."""
    bad = F.coalesce(F.bool_or("value_bad"), F.lit(False))
    return (typed_readings(readings).groupBy("source_file").agg(bad.alias("bad"))
            .select("source_file", (~F.col("bad")).alias("ok"),
                    F.when(F.col("bad"), F.lit("non_numeric_value")).alias("reason")))


def coerce_numeric_values(readings: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """value_num for every row of files whose present values all parse; other files are absent.

    ``files`` is the :func:`numeric_status` of the readings, best stored beforehand. It has one
    row per file and is joined back by a size-checked broadcast, so no file's rows are gathered
    in one task.
    """
    files = files if files is not None else numeric_status(readings)
    return restrict_to(typed_readings(readings), accepted_files(files)).select("source_file", "line_no", "value_num")


def drop_null_series_keys(readings: DataFrame) -> DataFrame:
    """Per file, rows kept (building and device present) and dropped."""
    clean = normalize_nulls(readings.select("source_file", "building", "device"))
    keyed = F.col("building").isNotNull() & F.col("device").isNotNull()
    return clean.groupBy("source_file").agg(F.count_if(keyed).alias("kept"),
                                            F.count_if(~keyed).alias("dropped"))


def validate_required_columns(listing: DataFrame, readings: DataFrame) -> DataFrame:
    """Per listed supported file with a header: missing required columns and data presence."""
    files = supported_listing(listing).filter(F.col("header").isNotNull())
    with_rows = readings.select("source_file").distinct().withColumn("has_rows", F.lit(True))
    missing = missing_columns(F.col("header"))
    return (files.join(with_rows, "source_file", "left")
            .select("source_file",
                    F.when(F.size(missing) > 0, F.array_join(missing, ", ")).alias("missing"),
                    F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"))
            .withColumn("valid", F.col("missing").isNull() & F.col("has_rows")))


def null_token_profile(readings: DataFrame) -> DataFrame:
    """Per file and required column: lines, true nulls, tokens, comma values, bad numbers.

    One aggregation per file computes all columns at once; the small result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in REQUIRED_COLUMNS:
        col = F.col(c) if c in readings.columns else F.lit(None).cast("string")
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(is_token(col)).alias(f"{c}__tokens"),
            F.count_if(col.contains(",")).alias(f"{c}__with_commas"),
            (F.count_if(col.isNotNull() & ~is_token(col) & ~parses_as_number(col))
             if c == "value" else F.lit(0).cast("bigint")).alias(f"{c}__bad_numbers"),
        ]
    per_file = readings.groupBy("source_file").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__tokens").alias("tokens"),
                 F.col(f"{c}__with_commas").alias("with_commas"),
                 F.col(f"{c}__bad_numbers").cast("bigint").alias("bad_numbers"))
        for c in REQUIRED_COLUMNS]))
    return (per_file.select("source_file", "rows", stacked.alias("s"))
            .select("source_file", "s.column", "rows", "s.nulls", "s.tokens", "s.with_commas",
                    "s.bad_numbers"))


def prune_empty_cells(readings: DataFrame) -> DataFrame:
    """Per series, raw time text and point: cells holding at least one present number."""
    clean = normalize_nulls(readings.select("source_file", "building", "device", "timestamp",
                                            "pointName", "value"))
    keyed = clean.filter(F.col("building").isNotNull() & F.col("device").isNotNull()
                         & F.col("timestamp").isNotNull() & F.col("pointName").isNotNull())
    return (keyed.groupBy("source_file", "building", "device", "timestamp", "pointName")
            .agg(F.count(parse_number(F.col("value"))).alias("readings"))
            .filter(F.col("readings") > 0))
