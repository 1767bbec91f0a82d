"""Delivered files on storage, read as the manifest and readings that the jobs take."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.names import extension, is_supported
from wattline.operators.cells import REQUIRED_COLUMNS
from wattline.plans.storage import arrow_filesystem, locate, reliable_checkpoint
from wattline.sources import csv_files, workbook
from wattline.sources.workbook import ship_package

def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            fs, root = arrow_filesystem(folder)
            found = [f for f in fs.get_file_info(pafs.FileSelector(root)) if f.is_file]
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{f.base_name}" for f in found], pa.string()),
                                              pa.array([f.size for f in found], pa.int64())], names=["path", "length"])


def find_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """The files that ``paths`` name: path and length.

    A folder stands for the CSV files and workbooks directly inside it, whatever the letter case
    of their extensions; empty files and hidden names count too. A path that does not exist gives
    a row without length. Folders are listed by the tasks of a job, one folder each.
    """
    ship_package(spark)
    folders, files = [], []
    for path in dict.fromkeys(paths):
        kind, name, length = locate(spark, path)
        folders.append((name,)) if kind == "folder" else files.append((name, length))
    listed = (spark.createDataFrame(folders, "folder string").repartition(max(len(folders), 1), "folder")
              .mapInArrow(_list_folders, "path string, length long").filter(is_supported(F.col("path"))))
    return reliable_checkpoint(spark, spark.createDataFrame(files, "path string, length long").unionByName(listed)
                               .dropDuplicates(["path"]))


def read_delivered(spark: SparkSession, paths: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """The manifest (source_file, size_bytes, header) and the readings of files on storage.

    A file that cannot be read has no header in the manifest, so that the file checks report it.
    Each file is opened by the tasks that parse it.
    """
    files = find_files(spark, paths)
    kind = extension(F.col("path"))
    headers, readings = csv_files.read_csv_files(files.filter(kind == "csv"))
    books = files.filter(kind.isin("xls", "xlsx") & F.col("length").isNotNull())
    decoded = reliable_checkpoint(spark, workbook.decoded_files(books))

    required = F.array(*map(F.lit, REQUIRED_COLUMNS))
    present = F.array_except(required, F.split(F.coalesce("detail", F.lit("")), ", "))
    headers = headers.unionByName(workbook.workbook_status(books, decoded).select(
        "source_file", F.when(F.col("ok") | (F.col("reason") == "missing_columns"), present)
        .alias("header")))
    manifest = files.select(F.col("path").alias("source_file"), F.col("length").alias("size_bytes")).join(
        headers, "source_file", "left")
    return reliable_checkpoint(spark, manifest), readings.unionByName(workbook.workbook_readings(decoded))
