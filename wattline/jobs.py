"""Entry points over a folder of landing tables: each takes (spark, folder) and returns a
DataFrame. They load readings, input_files and point_units from ``folder`` and call the
operators with the default zone, shift and catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import analytics, cleaning, history, quality, reshape, status, timefix, units
from wattline.operators.cells import DEVICE_MONTH, mean_cells, point_facts
from wattline.plans import bundles, export
from wattline.plans.storage import (checkpoint_root, new_run_id, reliable_checkpoint,
                                    report_files)
from wattline.sources import csv_text, delivered, tables, workbook


#: What the exports of listed files report.
FILE_REPORT = ("source_file", "ok", "reason", "series")


def _export_dir(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/exports/{new_run_id()}"


def accepted_readings(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """The readings of the files that the file checks accept."""
    manifest = status.supported_listing(listing)
    facts = point_facts(status.restrict_to(readings, manifest))
    return status.restrict_to(readings, status.accepted_files(status.file_status(manifest, facts)))


# Cleaning and validation

def normalize_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_null_tokens(tables.readings(spark, folder))


def coerce_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric values of clean files; the file status is stored as a report."""
    readings = tables.readings(spark, folder)
    files = report_files(spark, "coerce_numeric_values", cleaning.numeric_status(readings))
    return cleaning.coerce_numeric_values(readings, files)


def drop_null_series_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_null_series_keys(tables.readings(spark, folder))


def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_required_columns(tables.input_files(spark, folder),
                                              tables.readings(spark, folder))


def null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_token_profile(tables.readings(spark, folder))


def prune_empty_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.prune_empty_cells(tables.readings(spark, folder))


# Series, means and pivots

def mean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.mean_readings(tables.readings(spark, folder))


def pivot_points_map(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.pivot_points_map(tables.readings(spark, folder))


def pivot_points_wide(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.pivot_points_wide(tables.readings(spark, folder),
                                     tables.point_units(spark, folder))


def unpivot_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.unpivot_wide_rows(tables.readings(spark, folder))


def split_series(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.split_series(tables.readings(spark, folder))


def distinct_points_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.distinct_points_first_seen(tables.readings(spark, folder))


def order_series_export(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.order_series_export(tables.readings(spark, folder))


# Time

def parse_wall_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.parse_wall_timestamps(tables.readings(spark, folder))


def classify_daylight_saving(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.classify_daylight_saving(tables.readings(spark, folder))


def shift_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.shift_timestamps(tables.readings(spark, folder))


def corrected_point_map(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.corrected_point_map(tables.readings(spark, folder))


def series_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.series_date_range(tables.readings(spark, folder))


def dst_affected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return timefix.dst_affected_rows(tables.readings(spark, folder))


# Units

def unit_catalog_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_catalog(tables.point_units(spark, folder))


def attach_units(spark: SparkSession, folder: str) -> DataFrame:
    return units.attach_units(tables.readings(spark, folder), tables.point_units(spark, folder))


def unknown_points(spark: SparkSession, folder: str) -> DataFrame:
    return units.unknown_points(tables.readings(spark, folder), tables.point_units(spark, folder))


def unknown_point_warnings(spark: SparkSession, folder: str) -> DataFrame:
    readings = accepted_readings(tables.readings(spark, folder), tables.input_files(spark, folder))
    return units.unknown_point_warnings(export.series_points(point_facts(readings)), tables.point_units(spark, folder))


def building_point_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return units.building_point_inventory(tables.readings(spark, folder),
                                          tables.point_units(spark, folder))


def point_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return units.point_name_variants(tables.readings(spark, folder),
                                     tables.point_units(spark, folder))


def unknown_point_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return units.unknown_point_fleet_summary(tables.readings(spark, folder),
                                             tables.point_units(spark, folder))


# File status and export

def file_status_report(spark: SparkSession, folder: str) -> DataFrame:
    readings = tables.readings(spark, folder)
    manifest = status.supported_listing(tables.input_files(spark, folder))
    return status.file_status(manifest, point_facts(status.restrict_to(readings, manifest)))


def bundle_names(spark: SparkSession, folder: str) -> DataFrame:
    dates = timefix.series_date_range(tables.readings(spark, folder))
    return export.bundle_columns(dates).select("source_file", "building", "device", "folder",
                                               "data_file", "units_file")


def superseded_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Series that share a bundle folder: the names of all series tell, without their wide rows."""
    manifest = status.supported_listing(tables.input_files(spark, folder))
    settings = export.ExportSettings()
    _, points = export.judge_files(tables.readings(spark, folder), manifest, settings,
                                   lambda df: reliable_checkpoint(spark, df))
    return export.superseded_groups(export.named_series(points, tables.point_units(spark, folder), settings))


def export_bundles(spark: SparkSession, folder: str) -> DataFrame:
    manifest = status.supported_listing(tables.input_files(spark, folder))
    audit = export.run_export(spark, tables.readings(spark, folder), manifest,
                              tables.point_units(spark, folder), _export_dir(spark))
    return audit.select(*export.AUDIT_COLUMNS)


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    manifest = status.supported_listing(tables.input_files(spark, folder))
    audit = export.run_export(spark, tables.readings(spark, folder), manifest,
                              tables.point_units(spark, folder), _export_dir(spark))
    return audit.select("source_file", "building", "device", "action", "data_path",
                        "units_path", "start_date", "end_date", "unknown_points",
                        "null_point_rows", "superseded")


# Analytics and data quality

def accepted_mean_cells(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """Mean cells of the accepted files."""
    return mean_cells(accepted_readings(readings, listing))


def _accepted_cells(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_mean_cells(tables.readings(spark, folder), tables.input_files(spark, folder))


def _numeric_cells(spark: SparkSession, folder: str, by: tuple[str, ...] = DEVICE_MONTH) -> DataFrame:
    return reshape.numeric_mean_cells(tables.readings(spark, folder), by)


def hourly_building_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_building_demand(_accepted_cells(spark, folder))


def daily_point_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_point_stats(_accepted_cells(spark, folder))


def device_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.device_hour_profile(_accepted_cells(spark, folder))


def monthly_meter_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_meter_consumption(_numeric_cells(spark, folder))


def cumulative_meter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_meter_resets(_numeric_cells(spark, folder))


def top_series_by_readings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_series_by_readings(tables.readings(spark, folder))


def value_outliers_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.value_outliers_zscore(_numeric_cells(spark, folder))


def readings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readings_rollup(tables.readings(spark, folder))


def approx_point_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_point_quantiles(_numeric_cells(spark, folder))


def approx_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_devices(tables.readings(spark, folder))


def approx_heavy_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_heavy_buildings(tables.readings(spark, folder))


def sample_series_for_review(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sample_series_for_review(tables.readings(spark, folder))


def sigma_clip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sigma_clip_outliers(_numeric_cells(spark, folder))


def fill_gaps_linear(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fill_gaps_linear(_numeric_cells(spark, folder, analytics.POINT_KEY))


def duplicate_reading_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_reading_conflicts(tables.readings(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_lines(tables.readings(spark, folder))


def series_cross_file_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_cross_file_overlap(tables.readings(spark, folder))


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_lag(tables.readings(spark, folder),
                                    tables.input_files(spark, folder))


def series_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_completeness(tables.readings(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reading_gaps(tables.readings(spark, folder))


def device_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current history of every device and point, stored as a table under ``out_dir``."""
    merged = history.device_history(_accepted_cells(spark, folder), tables.input_files(spark, folder),
                                    tables.point_units(spark, folder))
    return history.replace_history(merged, out_dir or _export_dir(spark))


def missing_device_days(spark: SparkSession, folder: str) -> DataFrame:
    """The days that each device still lacks after all deliveries."""
    return history.missing_device_days(_accepted_cells(spark, folder))


# Export entry points

def _export(spark: SparkSession, folder: str, manifest: DataFrame,
            out_dir: str | None = None) -> export.ExportResult:
    return export.execute_export(spark, tables.readings(spark, folder), manifest,
                                 tables.point_units(spark, folder), out_dir or _export_dir(spark))


def render_export_cells(spark: SparkSession, folder: str) -> DataFrame:
    from wattline.functions.render import render_number
    cells = reshape.present_cells(reshape.numeric_mean_cells(tables.readings(spark, folder)))
    return cells.select("source_file", "building", "device", "wall", "pointName",
                        render_number(F.col("mean")).alias("text"))


def _written_lines(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    """The lines of an export's data or units files, read back from storage."""
    out_dir = _export_dir(spark)
    _export(spark, folder, status.supported_listing(tables.input_files(spark, folder)), out_dir)
    files = bundles.bundle_files(spark, out_dir).filter(F.col("kind") == kind)
    return bundles.bundle_lines(files).select("folder", F.col("file").alias(name), "line", "text")


def write_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' data file written, and its lines as they are on storage."""
    return _written_lines(spark, folder, "data", "data_file")


def write_units_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' units file written, and its lines as they are on storage."""
    return _written_lines(spark, folder, "units", "units_file")


def first_delivered_file(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest listed supported file that has readings (source_file, first_listed_at):
    the default target of a single-file export. Ties on the listing time go to the least path."""
    listing = status.supported_listing(tables.input_files(spark, folder))
    with_rows = tables.readings(spark, folder).select("source_file").distinct()
    return (listing.join(with_rows, "source_file", "left_semi")
            .select("source_file", "first_listed_at")
            .orderBy(F.col("first_listed_at").asc_nulls_last(), "source_file").limit(1))


def export_single_file(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or first_delivered_file(spark, folder).first().source_file
    manifest = export.manifest_for_paths(tables.input_files(spark, folder),
                                         status.paths_frame(spark, [path]))
    return export.status_with_series(_export(spark, folder, manifest), manifest).select(*FILE_REPORT)


def export_directory(spark: SparkSession, folder: str, directory: str = "drop/p00/") -> DataFrame:
    manifest = export.directory_manifest(tables.input_files(spark, folder), directory)
    return export.status_with_series(_export(spark, folder, manifest), manifest).select(*FILE_REPORT)


def export_file_list(spark: SparkSession, folder: str,
                     paths: list[str] | None = None) -> DataFrame:
    listing = tables.input_files(spark, folder)
    names = (status.paths_frame(spark, paths) if paths is not None
             else listing.select("source_file").distinct())
    manifest = export.manifest_for_paths(listing, names)
    return export.status_with_series(_export(spark, folder, manifest), manifest).select(*FILE_REPORT)


def export_paths(spark: SparkSession, paths: list[str], out_dir: str,
                 catalog: DataFrame | None = None,
                 settings: export.ExportSettings = export.ExportSettings()) -> DataFrame:
    """Writes the bundles of CSV files and workbooks on storage under ``out_dir``.

    ``paths`` are files or folders; ``catalog`` (pointName, Units) is the default one if absent.
    Returns for every file source_file, ok, reason, the number of bundles written, their folders
    and the lines below the header in their data files.
    """
    manifest, readings = delivered.read_delivered(spark, paths)
    catalog = catalog if catalog is not None else units.default_catalog(spark)
    result = export.execute_export(spark, readings, manifest, catalog, out_dir, settings)
    return export.status_with_series(result, manifest)


def load_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """The values of an output folder, read back from its data and units files alone."""
    out_dir = _export_dir(spark)
    _export(spark, folder, status.supported_listing(tables.input_files(spark, folder)), out_dir)
    return bundles.load_bundles(spark, out_dir, f"{checkpoint_root(spark)}/tables/{new_run_id()}")


def bundle_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and line counts of an output folder's bundle files, held against its audit."""
    out_dir = _export_dir(spark)
    result = _export(spark, folder, status.supported_listing(tables.input_files(spark, folder)), out_dir)
    return bundles.file_inventory(bundles.bundle_files(spark, out_dir), result.audit)


def export_incremental(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    listing = tables.input_files(spark, folder)
    manifest = status.supported_listing(listing)
    if cutoff is None:
        cutoff = manifest.select(F.percentile_approx("first_listed_at", 0.5)).first()[0]
    out_dir = _export_dir(spark)
    early = manifest.filter(F.col("first_listed_at") <= F.lit(cutoff))
    late = manifest.filter(F.col("first_listed_at") > F.lit(cutoff))
    _export(spark, folder, early, out_dir)
    return _export(spark, folder, late, out_dir).audit.select(*export.AUDIT_COLUMNS)


# Manifest and headers

def scan_listing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return status.listing_manifest(tables.input_files(spark, folder))


def csv_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    return status.header_variants(tables.input_files(spark, folder))


# Raw file readers

def scan_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of raw CSV texts; the file status is stored as a report."""
    files = reliable_checkpoint(spark, csv_text.judged_texts(
        tables.read_table(spark, folder, "csv_texts")))
    report_files(spark, "scan_csv_texts", csv_text.csv_file_status(files))
    return csv_text.csv_readings(files)


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_text.csv_malformed_records(tables.read_table(spark, folder, "csv_texts"))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of workbooks; the file status is stored as a report."""
    workbooks = tables.read_table(spark, folder, "workbooks")
    decoded = reliable_checkpoint(spark, workbook.decoded_workbooks(workbooks))
    report_files(spark, "scan_workbooks", workbook.workbook_status(workbooks, decoded))
    return workbook.workbook_readings(decoded)


def forecast_building_load(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.forecast_building_load(_accepted_cells(spark, folder))


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.learned_anomaly_scores(_numeric_cells(spark, folder, analytics.DEVICE_POINT))
