"""Series, means, pivots and the column order of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.nulls import normalize_nulls
from wattline.operators.cells import DEVICE_MONTH, SERIES_KEY, mean_cells, numeric_files
from wattline.operators.status import restrict_to

WIDE_KEY = (*SERIES_KEY, "wall")


def numeric_mean_cells(readings: DataFrame, by: tuple[str, ...] = DEVICE_MONTH) -> DataFrame:
    """Mean cells of the files whose present values all parse, dealt to tasks by ``by``."""
    return mean_cells(restrict_to(readings, numeric_files(readings)), by)


def mean_readings(readings: DataFrame) -> DataFrame:
    """One row per series, wall time and point: the mean of present values and their count."""
    return numeric_mean_cells(readings).select(*WIDE_KEY, "pointName", "mean", "n")


def present_cells(cells: DataFrame) -> DataFrame:
    """Mean cells whose mean is not null: the cells that the wide form keeps."""
    return cells.filter(F.col("mean").isNotNull())


def to_point_map(cells: DataFrame) -> DataFrame:
    """Wide map rows from present mean cells: one row per series and wall time.

    Each row gathers one value per point of that wall time, so a row's size is bounded by the
    number of point names, not by the data volume.
    """
    return (present_cells(cells).groupBy(*WIDE_KEY, "month")
            .agg(F.map_from_entries(F.collect_list(F.struct("pointName", "mean"))).alias("points")).drop("month"))


def to_point_entries(cells: DataFrame, value: str) -> DataFrame:
    """The wide rows of :func:`to_point_map` with ``entries`` in place of the map: structs of pointName
    and ``value``, a column of the cells, by point name."""
    return (present_cells(cells).groupBy(*WIDE_KEY, "month")
            .agg(F.sort_array(F.collect_list(F.struct("pointName", value))).alias("entries")).drop("month"))


def pivot_points_map(readings: DataFrame) -> DataFrame:
    """Wide form for export: series, wall and a map from point name to mean."""
    return to_point_map(numeric_mean_cells(readings))


def pivot_points_wide(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columnar wide form: one double column per catalog point, named exactly as the point.

    The column list comes from the catalog (a fixed, small table), so the pivot needs no extra
    pass over the data to find its values. Rows are the wide rows of the map form.
    """
    points = sorted(r.pointName for r in catalog.select("pointName").distinct().collect())
    reserved = {c.lower() for c in (*WIDE_KEY,)}
    lowered = [p.lower() for p in points]
    if len(set(lowered)) != len(lowered) or reserved & set(lowered):
        raise ValueError("catalog point names collide with each other or with key columns")
    wide = to_point_map(numeric_mean_cells(readings))
    return wide.select(*WIDE_KEY, *(F.col("points")[F.lit(p)].alias(p) for p in points))


def unpivot_wide_rows(readings: DataFrame) -> DataFrame:
    """Map rows back to long cells: one row per map entry."""
    wide = pivot_points_map(readings)
    return wide.select(*WIDE_KEY, F.explode("points").alias("pointName", "value"))


def series_rows(readings: DataFrame) -> DataFrame:
    """Readings with null tokens removed and rows without building or device dropped."""
    clean = normalize_nulls(readings.select(*SERIES_KEY, "line_no", "pointName"))
    return clean.filter(F.col("building").isNotNull() & F.col("device").isNotNull())


def split_series(readings: DataFrame) -> DataFrame:
    """One row per series: rows, distinct points and first line."""
    per_point = series_rows(readings).groupBy(*SERIES_KEY, "pointName").agg(
        F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line"))
    return per_point.groupBy(*SERIES_KEY).agg(
        F.sum("rows").alias("rows"),
        F.count("pointName").alias("points"),
        F.min("first_line").alias("first_line"))


def ordered_points(first_seen: DataFrame, key=SERIES_KEY, name: str = "points") -> DataFrame:
    """Per key, the array of point names ordered by first line (first_line, pointName)."""
    return first_seen.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_line", "pointName"))),
                    lambda s: s["pointName"]).alias(name))


def distinct_points_first_seen(readings: DataFrame) -> DataFrame:
    """Per series, distinct point names in order of first appearance, before pruning."""
    first = (series_rows(readings).filter(F.col("pointName").isNotNull())
             .groupBy(*SERIES_KEY, "pointName").agg(F.min("line_no").alias("first_line")))
    return ordered_points(first)


def series_columns(cells: DataFrame) -> DataFrame:
    """Per series: point columns by code point, first and last wall and wide row count."""
    months = (present_cells(cells).groupBy(*WIDE_KEY, "month").agg(F.array_sort(F.collect_set("pointName")).alias("points"))
              .groupBy(*SERIES_KEY, "month", "points").agg(
                  F.min("wall").alias("first_wall"), F.max("wall").alias("last_wall"), F.count(F.lit(1)).alias("rows")))
    return months.groupBy(*SERIES_KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("points")))).alias("columns"),
        F.min("first_wall").alias("first_wall"), F.max("last_wall").alias("last_wall"), F.sum("rows").alias("rows"))


def order_series_export(readings: DataFrame) -> DataFrame:
    """Column order and wall span of each series' data file."""
    return series_columns(numeric_mean_cells(readings))
