"""Offsets from the transitions table against Spark's own conversion, in several zones."""

import re

import pytest
from pyspark.sql import functions as F

from wattline import jobs
from wattline.functions.timestamps import dst_status, render_local, shifted_instant
from wattline.operators.calendar import with_corrected_time


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Europe/Berlin", "Africa/Casablanca", "Australia/Lord_Howe", "UTC"])
def test_times_equal_converted_ones(spark, zone):
    near = spark.range(-200, 400).select(F.explode(F.array(*(
        F.expr(f"TIMESTAMP_NTZ'{day} 00:07:30' + make_dt_interval(0, 0, id * 13)") for day in (
            "2025-03-09", "2025-11-02", "2025-03-30", "2025-10-26", "2025-04-06", "2025-10-05", "1987-04-05", "2087-03-30",
            "1999-12-31", "1965-06-01", "2230-11-03")))).alias("wall"))
    walls = near.unionByName(spark.createDataFrame([(None,)], "wall timestamp_ntz")).distinct()
    found = with_corrected_time(walls, zone=zone, local=True)
    utc = shifted_instant(F.col("wall"), zone)
    expected = walls.select("wall", dst_status(F.col("wall"), zone).alias("dst"), utc.alias("ts_utc"),
                            render_local(utc, zone).alias("ts_local"))
    differing = found.select("wall", "dst", "ts_utc", "ts_local").exceptAll(expected)
    assert differing.collect() == []


def test_transitions(spark):
    cases = {  # wall time: status and corrected local text
        "2025-01-15 23:45:00": ("ok", "2025-01-16 00:00:00-08:00"), "2025-03-09 01:45:00": ("ok", "2025-03-09 03:00:00-07:00"),
        "2025-03-09 02:00:00": ("gap", None), "2025-03-09 03:00:00": ("ok", "2025-03-09 03:15:00-07:00"),
        "2025-11-02 00:45:00": ("ok", "2025-11-02 01:00:00-07:00"), "2025-11-02 01:00:00": ("ambiguous", None),
        "2025-11-02 01:59:59": ("ambiguous", None), "2025-11-02 02:00:00": ("ok", "2025-11-02 02:15:00-08:00")}
    walls = spark.createDataFrame([(t,) for t in cases], "t string").withColumn("wall", F.col("t").cast("timestamp_ntz"))
    found = with_corrected_time(walls, local=True)
    assert {r.t: (r.dst, r.ts_local) for r in found.collect()} == cases
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [jobs.file_status_report, jobs.device_hour_profile, jobs.daily_point_stats])
def test_generated_methods_are_short_enough_to_be_compiled(spark, data_dir, job, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        job(spark, f"{data_dir}/sf0.01").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
