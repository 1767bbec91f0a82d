"""Laws of the export: written files equal the returned lines, incremental runs equal one run,
and a rejected file writes nothing."""

import os

from landing_rows import make_listing, make_readings
from wattline import jobs
from wattline.operators.status import supported_listing
from wattline.operators.units import default_catalog
from wattline.plans import export
from wattline.sources import tables

AUDIT = list(export.AUDIT_COLUMNS)


def test_written_files_equal_returned_lines(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    manifest = supported_listing(tables.input_files(spark, folder))
    result = export.execute_export(spark, tables.readings(spark, folder), manifest,
                                   tables.point_units(spark, folder), out_dir)
    lines = {}
    for r in result.lines.collect():
        lines.setdefault(r.rel_path, []).append((r.line, r.text))
    assert lines
    for rel_path, numbered in lines.items():
        with open(os.path.join(out_dir, rel_path), encoding="utf-8") as f:
            on_disk = f.read().split("\n")
        assert on_disk[-1] == ""
        assert on_disk[:-1] == [t for _, t in sorted(numbered)]
    winners = result.audit.filter("NOT superseded").count()
    bundles = [d for d in os.listdir(out_dir) if not d.startswith("_")]
    assert len(bundles) == winners


def test_incremental_equals_one_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = sorted(tuple(r) for r in jobs.export_bundles(spark, folder).select(*AUDIT).collect())
    merged = sorted(tuple(r) for r in jobs.export_incremental(spark, folder).collect())
    assert merged == whole


def test_rejected_file_writes_nothing(spark, out_dir):
    # Made-up files: one good, one with a non-numeric value, one with a spring-gap time.
    readings = make_readings(spark, {
        "in/good.csv": [("B1", "m", "2025-01-15T00:00:00", "kW", "1")],
        "in/bad.csv": [("B2", "m", "2025-01-15T00:00:00", "kW", "oops")],
        "in/gap.csv": [("B3", "m", "2025-03-09T02:30:00", "kW", "1")],
        "in/amb.csv": [("B4", "m", "2025-11-02T01:30:00", "kW", "1")],
    })
    listing = make_listing(spark, ["in/good.csv", "in/bad.csv", "in/gap.csv", "in/amb.csv",
                                   "in/notes.txt"])
    result = export.execute_export(spark, readings, supported_listing(listing),
                                   default_catalog(spark), out_dir)
    status = {r.source_file: r.reason for r in result.status.collect()}
    assert status == {"in/good.csv": None, "in/bad.csv": "non_numeric_value",
                      "in/gap.csv": "nonexistent_time", "in/amb.csv": "no_valid_timestamp"}
    assert [d for d in os.listdir(out_dir) if not d.startswith("_")] == [
        "B1_m_2025-01-15_2025-01-15"]
