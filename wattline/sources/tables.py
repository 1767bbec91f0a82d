"""Loading the landing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = ("source_file", "line_no", "building", "device", "timestamp", "pointName",
                    "value", "note")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table, ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def balanced(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when its scan yields fewer splits than cores.

    A small table stored in a few row groups is otherwise parsed by a few tasks. Large inputs
    already have many more splits than cores and are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flat readings: one row per data line of a delivered export file, all text."""
    return balanced(read_table(spark, folder, "readings"))


def input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the landing folders: path, extension, size, header and times."""
    return read_table(spark, folder, "input_files")


def point_units(spark: SparkSession, folder: str) -> DataFrame:
    """The default point-to-unit catalog."""
    return read_table(spark, folder, "point_units")
