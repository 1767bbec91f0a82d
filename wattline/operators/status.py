"""File manifest and per-file status: every listed file is accepted or rejected for one reason.

Failures are isolated per file: a bad file becomes a status row and never aborts the job or
changes another file's output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import checked_broadcast
from wattline.functions.names import extension, is_supported
from wattline.operators.cells import REQUIRED_COLUMNS, SERIES_KEY, has_series_key

# Reasons in the order they are tested; the first that applies is reported.
REASONS = ("unsupported_format", "unreadable", "missing_columns", "empty", "non_numeric_value",
           "bad_timestamp", "nonexistent_time", "no_valid_timestamp")


def distinct_listing(listing: DataFrame) -> DataFrame:
    """One row per listed path: format, size, header and first listing time."""
    return listing.groupBy("source_file").agg(
        F.min_by("size_bytes", "listed_at").alias("size_bytes"),
        F.min_by("header", "listed_at").alias("header"),
        F.min("listed_at").alias("first_listed_at"),
    ).withColumn("format", extension(F.col("source_file")))


def supported_listing(listing: DataFrame) -> DataFrame:
    """Distinct listed paths with a csv, xlsx or xls extension in any letter case."""
    return distinct_listing(listing).filter(is_supported(F.col("source_file")))


def missing_columns(header: F.Column) -> F.Column:
    """Required columns absent from a header, in required order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_except(required, F.coalesce(header, F.array().cast("array<string>")))


def file_facts(facts: DataFrame) -> DataFrame:
    """Per source_file: its lines, whether a value is no number, and whether a kept time of a series
    is bad or in the spring gap, or a series has no valid time at all.

    ``facts`` come from :func:`wattline.operators.cells.point_facts`.
    """
    keyed = has_series_key()
    return (facts.groupBy(*SERIES_KEY).agg(
                F.sum("rows").alias("lines"), F.sum("bad_values").alias("bad_values"),
                F.bool_or("bad_timestamp").alias("bad_timestamp"), F.bool_or("gap").alias("gap"),
                F.sum("valid_times").alias("valid_times"))
            .groupBy("source_file").agg(
                F.sum("lines").alias("lines"), (F.sum("bad_values") > 0).alias("non_numeric"),
                F.bool_or(keyed & F.col("bad_timestamp")).alias("bad_timestamp"),
                F.bool_or(keyed & F.col("gap")).alias("gap"),
                F.bool_or(keyed & (F.col("valid_times") == 0)).alias("invalid_series")))


def file_status(manifest: DataFrame, facts: DataFrame) -> DataFrame:
    """Status of every manifest file: source_file, ok, reason, detail.

    ``manifest`` holds source_file, size_bytes and header (see :func:`supported_listing`);
    ``facts`` are those of the readings' points (see :func:`wattline.operators.cells.point_facts`).
    """
    missing = missing_columns(F.col("header"))
    joined = (manifest.select("source_file", "size_bytes", "header")
              .join(file_facts(facts), "source_file", "left"))
    reason = (
        F.when(~is_supported(F.col("source_file")), F.lit("unsupported_format"))
        .when(F.coalesce(F.col("size_bytes"), F.lit(0)) == 0, F.lit("unreadable"))
        .when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("non_numeric"), F.lit("non_numeric_value"))
        .when(F.col("bad_timestamp"), F.lit("bad_timestamp"))
        .when(F.col("gap"), F.lit("nonexistent_time"))
        .when(F.col("invalid_series"), F.lit("no_valid_timestamp"))
    )
    return (joined.withColumn("reason", reason)
            .select("source_file",
                    F.col("reason").isNull().alias("ok"),
                    "reason",
                    F.when(F.col("reason") == "missing_columns",
                           F.array_join(missing, ", ")).alias("detail")))


def accepted_files(status: DataFrame) -> DataFrame:
    """source_file of accepted files."""
    return status.filter(F.col("ok")).select("source_file")


# File lists up to this many paths are pushed into the scan as a literal IN filter.
PUSHED_PATHS_MAX = 256


def restrict_to(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``df`` whose source_file is in ``files``.

    A list of at most ``PUSHED_PATHS_MAX`` paths (such as one streaming batch or a single-file
    export) becomes a filter that reaches the Parquet scan, which then skips row groups by their
    statistics. Longer lists are joined, broadcast when their size allows.
    """
    # Kept, so that a list which takes a pass over the readings to find is found once.
    # Paths are short, so they need no more tasks than there are cores.
    paths = (files.select("source_file").filter(F.col("source_file").isNotNull()).distinct()
             .coalesce(df.sparkSession.sparkContext.defaultParallelism).persist())
    few = paths.limit(PUSHED_PATHS_MAX + 1).collect()
    if len(few) <= PUSHED_PATHS_MAX:
        paths.unpersist()
        return df.filter(F.col("source_file").isin([r.source_file for r in few]))
    return df.join(checked_broadcast(paths), "source_file", "left_semi")


def paths_frame(spark, paths: Iterable[str]) -> DataFrame:
    """A one-column DataFrame of distinct paths given by the caller."""
    return spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "source_file string")


# A landing folder is drop/p<digits>/; files directly inside one are taken by a run.
LANDING_FILE = r"^drop/p[0-9]+/[^/]+$"


def listing_manifest(listing: DataFrame) -> DataFrame:
    """One row per distinct listed path with format, size, header, taken and first listing."""
    taken = (F.col("format").isin("csv", "xlsx", "xls")
             & F.col("source_file").rlike(LANDING_FILE))
    return distinct_listing(listing).select("source_file", "format", "size_bytes", "header",
                                            taken.alias("taken"), "first_listed_at")


def header_variants(listing: DataFrame) -> DataFrame:
    """Per distinct header: file count, missing required columns and extra columns."""
    files = distinct_listing(listing).filter(F.col("header").isNotNull())
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    grouped = files.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    return grouped.select(
        "header", "files", F.array_except(required, F.col("header")).alias("missing"),
        F.filter("header", lambda c: ~F.array_contains(required, c)).alias("extra"))
