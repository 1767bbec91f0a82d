import pytest

from pyspark.sql import functions as F

from wattline.operators.numbering import number_lines


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_lines_count_up_over_partitions(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = spark.range(300_000).select((F.col("id") % 3).alias("file"), F.hash("id", F.lit(1)).alias("wall"), "id")
        found = number_lines(rows, ("file",), "wall").groupBy("file").agg(
            F.count("*").alias("n"), F.countDistinct("line").alias("lines"), F.min("line").alias("low"),
            F.max("line").alias("high")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 3
    assert all((r.n, r.lines, r.low, r.high) == (100_000, 100_000, 1, 100_000) for r in found)


def test_all_rows_are_ranked_without_a_key(spark):
    rows = spark.range(50_000).select(F.struct(-(F.col("id") % 7), "id").alias("order"))
    found = [r.order for r in number_lines(rows, (), "order").orderBy("line").collect()]
    assert found == sorted(found) and len(found) == 50_000
