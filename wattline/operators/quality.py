"""Data-quality reports on delivered readings: re-reads, verbatim copies, overlaps, lateness,
completeness and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.nulls import normalize_nulls
from wattline.functions.timestamps import DEFAULT_ZONE, parse_wall, to_utc
from wattline.operators.cells import SERIES_KEY, mean_cells
from wattline.operators.reshape import numeric_mean_cells, present_cells
from wattline.operators.status import distinct_listing

POINT_KEY = (*SERIES_KEY, "pointName")


def duplicate_reading_conflicts(readings: DataFrame) -> DataFrame:
    """Cells read two or more times with values, and how far the values disagree."""
    repeated = mean_cells(readings).filter(F.col("n") >= 2)
    return repeated.select(
        *SERIES_KEY, "wall", "pointName", "n", F.col("vmin").alias("min_value"),
        F.col("vmax").alias("max_value"), (F.col("vmax") - F.col("vmin")).alias("spread"),
        ((F.col("vmax") - F.col("vmin")) > 0).alias("conflicting"))


def repeated_lines(readings: DataFrame) -> DataFrame:
    """Contents repeated verbatim on two or more lines of one file (raw text, null = null)."""
    content = ["building", "device", "timestamp", "pointName", "value", "note"]
    present = [c for c in content if c in readings.columns]
    grouped = readings.groupBy("source_file", *present).agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
    return grouped.filter(F.col("copies") >= 2).select(
        "source_file", "building", "device", "timestamp", "pointName", "value", "copies",
        "first_line")


def series_cross_file_overlap(readings: DataFrame) -> DataFrame:
    """Pairs of files delivering the same device whose time ranges intersect.

    Each (building, device, file) range is spread over the calendar days it covers and pairs
    are joined on (building, device, day); a pair is emitted only on the day its overlap
    starts, so every pair appears once and only overlapping ranges are ever paired.
    """
    clean = normalize_nulls(readings.select("source_file", "building", "device", "timestamp"))
    timed = (clean.filter(F.col("building").isNotNull() & F.col("device").isNotNull())
             .withColumn("wall", parse_wall(F.col("timestamp")))
             .filter(F.col("wall").isNotNull()))
    ranges = timed.groupBy("building", "device", "source_file").agg(
        F.min("wall").alias("first"), F.max("wall").alias("last"))
    days = ranges.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))))
    a = days.alias("a")
    b = days.alias("b")
    pairs = a.join(b, (F.col("a.building") == F.col("b.building"))
                   & (F.col("a.device") == F.col("b.device"))
                   & (F.col("a.day") == F.col("b.day"))
                   & (F.col("a.source_file") < F.col("b.source_file")))
    start = F.greatest(F.col("a.first"), F.col("b.first"))
    end = F.least(F.col("a.last"), F.col("b.last"))
    return (pairs.filter((start <= end) & (F.to_date(start) == F.col("a.day")))
            .select(F.col("a.building").alias("building"), F.col("a.device").alias("device"),
                    F.col("a.source_file").alias("file_a"),
                    F.col("b.source_file").alias("file_b"),
                    start.alias("overlap_start"), end.alias("overlap_end"),
                    ((F.col("a.first") == F.col("b.first"))
                     & (F.col("a.last") == F.col("b.last"))).alias("same_range")))


def late_arrival_lag(readings: DataFrame, listing: DataFrame,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per file: latest reading time, first listing time and the hours between them."""
    text = normalize_nulls(readings.select("source_file", "timestamp"))
    latest = (text.withColumn("wall", parse_wall(F.col("timestamp")))
              .groupBy("source_file").agg(F.max("wall").alias("last_wall"))
              .filter(F.col("last_wall").isNotNull()))
    first = distinct_listing(listing).select(
        "source_file", F.col("first_listed_at").alias("first_listed_at"))
    joined = latest.join(first, "source_file")
    instant = to_utc(F.col("last_wall"), zone)
    lag = F.timestamp_diff("MICROSECOND", instant, F.col("first_listed_at")) / 3.6e9
    return joined.select("source_file", "last_wall", "first_listed_at",
                         lag.alias("lag_hours")).withColumn("late", F.col("lag_hours") > 24)


def series_completeness(readings: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Share of grid slots between a point's first and last reading that hold a value.

    Cells are on the grid of the first one when they are as far into an interval as it is.
    """
    step = interval_minutes * 60 * 1_000_000
    into = F.pmod(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("wall")), F.lit(step))
    grids = (present_cells(numeric_mean_cells(readings)).groupBy(*POINT_KEY, into.alias("into"))
             .agg(F.min("wall").alias("first"), F.max("wall").alias("last"), F.count(F.lit(1)).alias("cells")))
    spans = grids.groupBy(*POINT_KEY).agg(F.min("first").alias("first_wall"), F.max("last").alias("last_wall"),
                                          F.min(F.struct("first", "cells"))["cells"].alias("present"))
    expected = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_wall"),
                                        F.col("last_wall")) / step) + 1
    return spans.select(*POINT_KEY, "first_wall", "last_wall",
                        expected.cast("bigint").alias("expected"), "present",
                        (F.col("present") / expected).alias("completeness"))


def reading_gaps(readings: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Consecutive readings of a point further apart than the threshold.

    The window is partitioned by series and point and holds one row per distinct wall time, so
    its size is bounded by the time span of a file, not by the data volume.
    """
    cells = present_cells(numeric_mean_cells(readings, by=POINT_KEY)).select(*POINT_KEY, "wall")
    order = Window.partitionBy(*POINT_KEY).orderBy("wall")
    paired = cells.withColumn("gap_start", F.lag("wall").over(order))
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("wall"))
    return (paired.filter(micros > threshold_minutes * 60 * 1_000_000)
            .select(*POINT_KEY, "gap_start", F.col("wall").alias("gap_end"),
                    F.floor(micros / 60_000_000).cast("bigint").alias("minutes")))
