"""The dates of series come from one pass over the readings, which are not shuffled."""

from wattline.operators import timefix
from wattline.operators.calendar import with_corrected_time
from wattline.operators.cells import typed_readings

SCHEMA = "source_file string, line_no long, building string, device string, timestamp string, pointName string, value string"


def _readings(spark):
    # Readings made up for the test: one file is valid, one has a time in the spring gap, one a bad number.
    rows = [("a.csv", 1, "B", "D", "2025-01-15T23:50:00", "kW", "1"), ("a.csv", 2, "B", "D", "2025-01-13T10:00:00", "kW", "2"),
            ("a.csv", 3, "B", "D", "2025-01-20T10:00:00", "kW", None), ("a.csv", 4, None, "D", "2025-01-20T10:00:00", "kW", "2"),
            ("a.csv", 5, "B", "E", "2025-11-02T01:30:00", "kW", "2"), ("b.csv", 1, "B", "D", "2025-03-09T02:30:00", "kW", "1"),
            ("b.csv", 2, "B", "E", "2025-03-10T02:30:00", "kW", "1"), ("c.csv", 1, "B", "D", "2025-01-15T10:00:00", "kW", "x1"),
            ("c.csv", 2, "B", "E", "2025-01-15T10:00:00", "kW", "1")]
    return spark.createDataFrame(rows, SCHEMA)


def test_dates_of_valid_files_without_a_shuffle_of_readings(spark):
    found = timefix.series_date_range(_readings(spark))
    assert [(r.source_file, r.building, r.device, str(r.start_date), str(r.end_date)) for r in found.collect()] == [
        ("a.csv", "B", "D", "2025-01-13", "2025-01-16")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and plan.count("LogicalRDD") == 1


def test_usual_texts_match_no_pattern_but_odd_ones_do(spark):
    # Odd values and times, made up for the test.
    odd = {"12.5": 12.5, "1,200.": 1200.0, "0x1p3": None, "5d": None, " 5": None, "1e3": 1000.0, "Inf": float("inf"), "nAn": None}
    rows = [("a.csv", i, "B", "D", "2025-01-15T00:00:00", "kW", v) for i, v in enumerate(odd)]
    assert [r.value_num for r in typed_readings(spark.createDataFrame(rows, SCHEMA)).orderBy("line_no").collect()] == list(odd.values())
    times = {"2025-01-15T00:00:00": True, "2025-01-15 00:00:5Z": False, "2025-1-1T00:00:00.0": False, "2025-01-15T00:00:61": False}
    rows = [("a.csv", i, "B", "D", t, "kW", "1") for i, t in enumerate(times)]
    typed = with_corrected_time(typed_readings(spark.createDataFrame(rows, SCHEMA)))
    assert [r.ts_utc is not None for r in typed.orderBy("line_no").collect()] == list(times.values())
