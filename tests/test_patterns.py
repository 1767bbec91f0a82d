"""Texts that end in a line break are neither numbers nor times."""

from pyspark.sql import functions as F

from wattline.functions.numbers import is_bad_number, parse_number
from wattline.functions.timestamps import parse_wall, wall_status


def test_a_final_line_break_is_not_ignored(spark):
    values = spark.createDataFrame([("5",), ("5\n",), ("inf\n",), ("1,5",)], "v string")
    assert [tuple(r) for r in values.select(parse_number(F.col("v")), is_bad_number(F.col("v"))).collect()] == [
        (5.0, False), (None, True), (None, True), (15.0, False)]
    times = ["2025-01-15T00:00", "2025-01-15T00:00\n", "20250115T000000\n", "2025-01-15T00:00Z", "2025-01-15T00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in rows.select(wall_status(F.col("t"))).collect()] == ["ok", "bad", "bad", "offset", "bad"]
    assert rows.filter(parse_wall(F.col("t")).isNotNull()).count() == 1
