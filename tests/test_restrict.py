"""Restricting rows to a file list gives the same rows whether the list is pushed or joined."""

from landing_rows import make_readings
from wattline.operators import status


def test_pushed_and_joined_lists_agree(spark, monkeypatch):
    # Made-up rows over three files; the list names two of them, a missing one and a null.
    readings = make_readings(spark, {
        "in/a.csv": [("B1", "m", "2025-01-15T00:00:00", "kW", "1")] * 2,
        "in/b.csv": [("B2", "m", "2025-01-15T00:00:00", "kW", "2")],
        "in/c.csv": [("B3", "m", "2025-01-15T00:00:00", "kW", "3")],
    })
    files = spark.createDataFrame([("in/a.csv",), ("in/c.csv",), ("in/zz.csv",), (None,),
                                   ("in/a.csv",)], "source_file string")

    def rows():
        return sorted((r.source_file, r.line_no)
                      for r in status.restrict_to(readings, files).collect())

    pushed = rows()
    monkeypatch.setattr(status, "PUSHED_PATHS_MAX", 1)
    joined = rows()
    assert pushed == joined == [("in/a.csv", 1), ("in/a.csv", 2), ("in/c.csv", 1)]
