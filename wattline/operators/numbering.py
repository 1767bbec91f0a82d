"""Consecutive numbers over sorted rows, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.plans.storage import reliable_checkpoint


def number_lines(df: DataFrame, key: tuple[str, ...], order: str) -> DataFrame:
    """Adds line = 1, 2, ... in ``order`` within each key, without one task per key.

    Rows are range-partitioned on (key, order), so a large key spans several partitions. They are
    stored with their partition, since evaluating the ranges again may cut them elsewhere. Each
    partition numbers its own rows; offsets come from per-partition counts, a table of at most
    partitions x keys rows.
    """
    ranged = reliable_checkpoint(
        df.sparkSession,
        df.repartitionByRange(*key, order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = Window.partitionBy("_part", *key).orderBy(order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets.select("_part", *key, "_offset"), ["_part", *key])
            .withColumn("line", (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
