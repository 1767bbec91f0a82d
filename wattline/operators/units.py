"""Engineering units: the catalog, unit lookup and the points the catalog does not know.

The catalog is a small fixed table; every lookup is a left or anti join that broadcasts it after
checking its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.joins import checked_broadcast
from wattline.functions.nulls import normalize_nulls
from wattline.operators.cells import SERIES_KEY
from wattline.operators.numbering import number_lines
from wattline.operators.reshape import ordered_points


# The default point-to-unit catalog of the export format, as pairs of exact point name and unit
# label. Units are labels only; values are never converted. kWh_rec is labelled kilowatts.
DEFAULT_UNITS: tuple[tuple[str, str], ...] = (
    ("Current", "amperes"), ("Current_A", "amperes"), ("Current_B", "amperes"),
    ("Current_C", "amperes"), ("Frequency", "hertz"), ("PF", "no-units"), ("PF_A", "no-units"),
    ("PF_B", "no-units"), ("PF_C", "no-units"), ("Volts_AB", "volts"), ("Volts_AN", "volts"),
    ("Volts_BC", "volts"), ("Volts_BN", "volts"), ("Volts_CA", "volts"), ("Volts_CN", "volts"),
    ("Volts_LL", "volts"), ("Volts_LN", "volts"), ("kVAR_Demand", "kilovolt-amperes-reactive"),
    ("kVA_Demand", "kilovolt-amperes"), ("kVAR", "kilovolt-amperes-reactive"),
    ("kVA", "kilovolt-amperes"), ("kW", "kilowatts"), ("kW_A", "kilowatts"),
    ("kW_B", "kilowatts"), ("kW_C", "kilowatts"), ("kWh", "kilowatt-hours"),
    ("Temperature", "degrees-fahrenheit"), ("GasFlowRate_Unscaled", "cubic-feet-per-hour"),
    ("GasFlowTotal_Unscaled", "cubic-feet"), ("WaterFlowTotal", "us-gallons"),
    ("WaterFlowRate", "us-gallons-per-minute"), ("kWh_rec", "kilowatts"),
    ("water_volume_accumulator", "us-gallons"),
)


def default_catalog(spark: SparkSession) -> DataFrame:
    """The built-in catalog of :data:`DEFAULT_UNITS` as a DataFrame."""
    return spark.createDataFrame(list(DEFAULT_UNITS), "pointName string, Units string")


def unit_catalog(catalog: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """The catalog with caller overrides replacing units of the same exact name or adding names."""
    base = catalog.select("pointName", "Units")
    if overrides is None:
        return base
    extra = overrides.select("pointName", "Units").dropDuplicates(["pointName"])
    return base.join(extra, "pointName", "left_anti").unionByName(extra)


def overrides_frame(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Overrides given as (pointName, Units) pairs."""
    return spark.createDataFrame(list(pairs), "pointName string, Units string")


def _points(readings: DataFrame) -> DataFrame:
    return normalize_nulls(readings.select(*SERIES_KEY, "line_no", "pointName"))


def attach_units(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct point name with its unit (null when unknown) and its row count."""
    names = (_points(readings).filter(F.col("pointName").isNotNull())
             .groupBy("pointName").agg(F.count(F.lit(1)).alias("rows")))
    units = checked_broadcast(catalog.select("pointName", "Units"))
    return names.join(units, "pointName", "left").select("pointName", "Units", "rows")


def unknown_points(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Point names absent from the catalog, with row and series counts (null keys included)."""
    named = _points(readings).filter(F.col("pointName").isNotNull())
    unknown = named.join(checked_broadcast(catalog.select("pointName")), "pointName", "left_anti")
    per_series = unknown.groupBy("pointName", *SERIES_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_series.groupBy("pointName").agg(F.sum("rows").alias("rows"),
                                               F.count(F.lit(1)).alias("series"))


def unknown_point_warnings(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """One warning per series: its unknown point names by first line, joined by ', '.

    ``points`` has one row per series and point name, with its first line.
    """
    unknown = points.filter(F.col("pointName").isNotNull()).join(
        checked_broadcast(catalog.select("pointName")), "pointName", "left_anti")
    ordered = ordered_points(unknown, name="names")
    return ordered.select(*SERIES_KEY, F.array_join("names", ", ").alias("points"),
                          F.size("names").cast("bigint").alias("count"))


def building_point_inventory(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per building and point: distinct devices and files, and the catalog unit."""
    rows = normalize_nulls(readings.select("building", "device", "source_file", "pointName"))
    rows = rows.filter(F.col("building").isNotNull() & F.col("device").isNotNull()
                       & F.col("pointName").isNotNull())
    per_pair = rows.groupBy("building", "pointName").agg(
        F.count_distinct("device").alias("devices"),
        F.count_distinct("source_file").alias("files"))
    units = checked_broadcast(catalog.select("pointName", "Units"))
    return per_pair.join(units, "pointName", "left").select(
        "building", "pointName", "devices", "files", "Units")


def normalized_name(c: F.Column) -> F.Column:
    """Point name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def point_name_variants(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalized names with two or more exact spellings, and the one the catalog knows."""
    names = (_points(readings).filter(F.col("pointName").isNotNull())
             .groupBy("pointName").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("norm", normalized_name(F.col("pointName"))))
    known = checked_broadcast(catalog.select(F.col("pointName").alias("known")))
    matched = names.join(known, names.pointName == known.known, "left")
    grouped = matched.groupBy("norm").agg(
        F.array_sort(F.collect_list("pointName")).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.min("known").alias("catalog_match"))
    return grouped.filter(F.size("spellings") >= 2)


def unknown_point_fleet_summary(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unknown names ranked by buildings, then rows, then name."""
    named = _points(readings).filter(F.col("pointName").isNotNull())
    unknown = named.join(checked_broadcast(catalog.select("pointName")), "pointName", "left_anti")
    per_series = unknown.groupBy("pointName", *SERIES_KEY).agg(F.count(F.lit(1)).alias("rows"))
    summary = per_series.groupBy("pointName").agg(
        F.count_distinct("building").alias("buildings"),
        F.count(F.lit(1)).alias("series"),
        F.sum("rows").alias("rows"))
    order = F.struct(-F.col("buildings"), -F.col("rows"), F.col("pointName"))
    ranked = number_lines(summary.withColumn("_order", order), (), "_order")
    return ranked.select(*summary.columns, F.col("line").cast("int").alias("rank"))
