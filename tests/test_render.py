"""Numbers in data files are those of C's %.10g, whether short or long."""

from pyspark.sql import functions as F

from wattline.functions.render import quote_field, render_number


def test_numbers_read_as_in_c(spark):
    values = [0.0, -0.0, 100.0, 59.38, 0.0001, 0.00012345678912, 1 / 3, 163.33333333333334, 1e7, 12345678901.0, 1e-5, -2.50, 9999999999.5, 1e300]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i")
    assert [r[0] for r in rows.select(render_number(F.col("v"))).collect()] == ["%.10g" % v for v in values]


def test_quotes_are_doubled(spark):
    assert spark.range(1).select(quote_field(F.lit('a"b\\$1'))).first()[0] == '"a""b\\$1"'
