"""Byte-level checks of exported bundles on small hand-made inputs."""

import os

from landing_rows import make_listing, make_readings
from wattline.operators.status import supported_listing
from wattline.operators.units import default_catalog
from wattline.plans.export import run_export


def read(path):
    with open(path, encoding="utf-8") as f:
        return f.read()


def test_basic_bundle(spark, out_dir):
    readings = make_readings(spark, {"in/x1.csv": [
        ("B1", "main", "2025-01-15T00:00:00", "kW", "125.5"),
        ("B1", "main", "2025-01-15T00:00:00", "Temperature", "72.3"),
        ("B1", "main", "2025-01-15T00:15:00", "kW", "130.2"),
    ]})
    listing = make_listing(spark, ["in/x1.csv"])
    audit = run_export(spark, readings, supported_listing(listing), default_catalog(spark), out_dir)
    folder = os.path.join(out_dir, "B1_main_2025-01-15_2025-01-15")
    assert read(os.path.join(folder, "B1_main.csv")) == (
        '"timestamp","Temperature","kW"\n'
        '"2025-01-15 00:15:00-08:00","72.3","125.5"\n'
        '"2025-01-15 00:30:00-08:00","","130.2"\n')
    assert read(os.path.join(folder, "B1_main_units.csv")) == (
        '"Device Id","Field Name","Units"\n'
        '"main","kW","kilowatts"\n'
        '"main","Temperature","degrees-fahrenheit"\n')
    row = audit.collect()[0]
    assert row.folder == "B1_main_2025-01-15_2025-01-15"
    assert row.data_rows == 2 and row.points == 2 and row.unknown_points is None


def test_dirty_bundle(spark, out_dir):
    # Separators, duplicates, null tokens, an all-null point, a null key, case variants and an
    # extra column.
    readings = make_readings(spark, {"in/x2.csv": [
        ("B1", "m1", "2025-01-15T23:30:00", "kW", "1,000", "x"),
        ("B1", "m1", "2025-01-15T23:30:00", "kW", "2,001", "x"),
        ("B1", "m1", "2025-01-15T23:30:00", "kW", "N/A", "x"),
        ("B1", "m1", "2025-01-15T23:45:00", "Mystery", "7", "x"),
        ("B1", "m1", "2025-01-15T23:45:00", "KW", "8", "x"),
        ("B1", "m1", "2025-01-15T23:45:00", "PF", "", "x"),
        ("B1", "m1", "2025-01-17T00:00:00", "kW", "", "x"),
        ("", "m1", "2025-01-15T23:30:00", "kW", "9", "x"),
        ("B2", "m1", "2025-07-01T12:00:00", "kWh", "12345678901", "x"),
    ]})
    header = {"in/x2.csv": ["building", "device", "timestamp", "pointName", "value", "note"]}
    listing = make_listing(spark, ["in/x2.csv"], headers=header)
    audit = run_export(spark, readings, supported_listing(listing), default_catalog(spark), out_dir)
    f1 = os.path.join(out_dir, "B1_m1_2025-01-15_2025-01-16")
    assert read(os.path.join(f1, "B1_m1.csv")) == (
        '"timestamp","KW","Mystery","kW"\n'
        '"2025-01-15 23:45:00-08:00","","","1500.5"\n'
        '"2025-01-16 00:00:00-08:00","8","7",""\n')
    assert read(os.path.join(f1, "B1_m1_units.csv")) == (
        '"Device Id","Field Name","Units"\n'
        '"m1","kW","kilowatts"\n'
        '"m1","Mystery",""\n'
        '"m1","KW",""\n'
        '"m1","PF","no-units"\n')
    f2 = os.path.join(out_dir, "B2_m1_2025-07-01_2025-07-01")
    assert read(os.path.join(f2, "B2_m1.csv")) == (
        '"timestamp","kWh"\n"2025-07-01 12:15:00-07:00","1.23456789e+10"\n')
    assert read(os.path.join(f2, "B2_m1_units.csv")) == (
        '"Device Id","Field Name","Units"\n"m1","kWh","kilowatt-hours"\n')
    rows = {r.building: r for r in audit.collect()}
    assert rows["B1"].unknown_points == "Mystery, KW"
    assert sorted(os.listdir(out_dir)) == ["B1_m1_2025-01-15_2025-01-16",
                                           "B2_m1_2025-07-01_2025-07-01", "_wattline"]
