"""Wall-time parsing, daylight-saving checks, the corrected time and series date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.nulls import null_if_token
from wattline.functions.timestamps import (DEFAULT_SHIFT_MINUTES, DEFAULT_ZONE, dst_status,
                                           local_date, parse_wall, shift, to_utc, wall_status)
from wattline.operators.calendar import with_corrected_time
from wattline.operators.cells import SERIES_KEY, has_series_key, mean_cells, point_facts
from wattline.operators.reshape import WIDE_KEY, numeric_mean_cells, present_cells, to_point_map
from wattline.operators.status import file_facts, restrict_to


def parse_wall_timestamps(readings: DataFrame) -> DataFrame:
    """Per row with a time text: the parsed wall time and 'ok', 'offset' or 'bad'."""
    text = null_if_token(F.col("timestamp"))
    return (readings.select("source_file", "line_no", text.alias("timestamp"))
            .filter(F.col("timestamp").isNotNull())
            .select("source_file", "line_no",
                    parse_wall(F.col("timestamp")).alias("wall"),
                    wall_status(F.col("timestamp")).alias("status")))


def classify_daylight_saving(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per distinct parsed wall time: 'ok', 'ambiguous' or 'gap' in ``zone``, and its instant."""
    walls = (parse_wall_timestamps(readings).filter(F.col("status") == "ok")
             .select("wall").distinct())
    status = dst_status(F.col("wall"), zone)
    return walls.select("wall", status.alias("status"),
                        F.when(status == "ok", to_utc(F.col("wall"), zone)).alias("utc"))


def wide_rows(cells: DataFrame, zone: str = DEFAULT_ZONE,
              minutes: int = DEFAULT_SHIFT_MINUTES, local: bool = False) -> DataFrame:
    """Distinct (series, wall) of present mean cells with month, dst status and corrected ts_utc
    (and, with ``local``, the corrected local time and its text)."""
    return with_corrected_time(present_cells(cells).select(*WIDE_KEY, "month").distinct(), "wall",
                               zone, minutes, local)


def gap_free_cells(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean cells of files whose present values all parse and have no time in the spring gap."""
    facts = file_facts(point_facts(readings, zone))
    files = facts.filter(~F.col("non_numeric") & ~F.coalesce("gap", F.lit(False)))
    return mean_cells(restrict_to(readings, files))


def shift_timestamps(readings: DataFrame, zone: str = DEFAULT_ZONE,
                     minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Corrected time of each wide row, as a UTC instant and as local text with offset."""
    return wide_rows(gap_free_cells(readings, zone), zone, minutes, local=True).select(*WIDE_KEY, "ts_utc", "ts_local")


def with_dates(series: DataFrame, zone: str = DEFAULT_ZONE, minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """start_date and end_date in place of first_utc and last_utc: the local dates of these instants once shifted.

    The dates are null when a series has no instant.
    """
    return series.withColumns({"start_date": local_date(shift(F.col("first_utc"), minutes), zone),
                               "end_date": local_date(shift(F.col("last_utc"), minutes), zone)}).drop("first_utc", "last_utc")


def series_date_range(readings: DataFrame, zone: str = DEFAULT_ZONE,
                      minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """First and last local date of each series after localizing and shifting.

    The point facts tell both the times of a series and whether its file is valid, so the readings
    are read once and never shuffled. The window sees one row per series of a file.
    """
    of_file = Window.partitionBy("source_file")
    series = point_facts(readings, zone).groupBy(*SERIES_KEY).agg(
        F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"),
        F.sum("bad_values").alias("bad_values"), F.bool_or(has_series_key() & F.col("gap")).alias("gap"))
    valid = series.withColumn("invalid", F.max((F.col("bad_values") > 0) | F.coalesce("gap", F.lit(False))).over(of_file)).filter(
        ~F.col("invalid") & F.col("source_file").isNotNull() & has_series_key() & F.col("first_utc").isNotNull())
    return with_dates(valid, zone, minutes).select(*SERIES_KEY, "start_date", "end_date")


def dst_affected_rows(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per file with affected wide rows: ambiguous and gap counts and the first affected wall."""
    rows = wide_rows(numeric_mean_cells(readings), zone)
    affected = rows.filter(F.col("dst").isin("ambiguous", "gap"))
    return affected.groupBy("source_file").agg(
        F.count_if(F.col("dst") == "ambiguous").alias("ambiguous"),
        F.count_if(F.col("dst") == "gap").alias("gap"),
        F.min("wall").alias("first_affected"))


def corrected_point_map(readings: DataFrame, zone: str = DEFAULT_ZONE,
                        minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Per series and wall: the point map with the corrected time, as UTC and as local text."""
    maps = to_point_map(gap_free_cells(readings, zone))
    return with_corrected_time(maps, "wall", zone, minutes, local=True).select(*WIDE_KEY, "ts_utc", "ts_local", "points")
