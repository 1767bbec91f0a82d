"""The steps that build on mean cells find their rows together: readings are shuffled once."""

import re

import pytest

from landing_rows import make_readings
from wattline.operators import analytics, cells, reshape

#: Made up for the test.
FILES = {"drop/p00/a.csv": [("B1", "D1", "2025-01-15 00:00:00", "kW", "1"), ("B1", "D1", "2025-01-15 00:00:00", "kVA", "3"),
                            ("B1", "D1", "2025-01-15 00:15:00", "kW", "2")]}


def plan_of(found):
    return found._jdf.queryExecution().executedPlan().toString()


def test_texts_are_parsed_once(spark):
    parsed = [line for line in plan_of(cells.mean_cells(make_readings(spark, FILES))).split("\n") if "timestamp_ntz" in line]
    assert len(parsed) == 1


def test_gaps_are_filled_in_one_pass(spark):
    found = analytics.fill_gaps_linear(reshape.numeric_mean_cells(make_readings(spark, FILES), analytics.POINT_KEY))
    assert "Union" not in plan_of(found)
    assert {(r.pointName, r.slot.minute, r.value, r.filled) for r in found.collect()} == {
        ("kW", 0, 1.0, False), ("kW", 15, 2.0, False), ("kVA", 0, 3.0, False)}


def test_clipped_statistics_need_no_pass_over_the_cells_at_the_end(spark):
    found = analytics.sigma_clip_outliers(reshape.numeric_mean_cells(make_readings(spark, FILES)))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.pointName, r.mu, r.kept, r.dropped, r.rounds) for r in found.collect()} == {
        ("kW", 1.5, 2, 0, 0), ("kVA", 3.0, 1, 0, 0)}


def test_more_readings_are_averaged_by_more_tasks(spark, monkeypatch):
    files = {"drop/p00/a.csv": [("B1", f"D{i}", "2025-01-15 00:00:00", "kW", str(i)) for i in range(100)]}
    monkeypatch.setattr(cells, "TASK_READINGS", 10)
    found = cells.mean_cells(make_readings(spark, files))
    assert found.rdd.getNumPartitions() == 10
    assert sorted(r.mean for r in found.collect()) == list(range(100))
