"""The record of an output folder: what every run judged, and which series holds each bundle folder.

A run appends its file status and audit as tables partitioned by run; it counts once its status is
written. Series that share a folder stay on record, and the files of those that do not hold it are
kept aside, so that they can be put back when the holder is withdrawn or moves elsewhere.

After ``RUNS_KEPT`` runs the current state is written to a new folder, which later runs read and
extend. What a run reads therefore follows the number of files and series, not that of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.cells import SERIES_KEY
from wattline.plans import storage

#: Runs recorded one by one before the current state is written anew.
RUNS_KEPT = 16

STATUS_SCHEMA = "source_file string, ok boolean, reason string, detail string, content long"
AUDIT_SCHEMA = ("source_file string, building string, device string, points long, null_point_rows long, "
                "unknown_points string, start_date date, end_date date, data_rows long, folder string, "
                "data_file string, units_file string, superseded boolean, action string, data_path string, "
                "units_path string, aside string")
_SCHEMAS = {"status": STATUS_SCHEMA, "audit": AUDIT_SCHEMA, "files": "rel_path string, bytes long",
            "touched": "folder string"}


def meta_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/{storage.RECORD}"


def mark_superseded(series: DataFrame) -> DataFrame:
    """superseded is true when another series with the same folder has a greater key.

    The window holds one row per series of one folder, so it is bounded by the number of
    series that collide on a name, not by the data.
    """
    key = F.struct(*SERIES_KEY)
    by_folder = Window.partitionBy("folder")
    return series.withColumn("superseded", F.max(key).over(by_folder) != key)


class Ledger:
    """The record under one output folder, as it stands when this object is made."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        meta = meta_dir(out_dir)
        finished = [e for e in storage.subfolders(spark, meta, "since-*") if storage.path_exists(spark, f"{e}/status")]
        self.folder = max(finished, default=f"{meta}/since-{0:020d}")

    def table(self, name: str) -> DataFrame:
        """A table of the record with its ``run``; empty if no run wrote it."""
        schema, path = f"{_SCHEMAS[name]}, run string", f"{self.folder}/{name}"
        if not storage.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, rows: DataFrame, run: str) -> None:
        columns = [c.split()[0] for c in _SCHEMAS[name].split(", ")]
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.folder}/{name}/run={run}")

    def status(self) -> DataFrame:
        """Each file's status from its latest run."""
        return self._latest(self.table("status"))

    def audit(self) -> DataFrame:
        """The series of each file's latest run, with superseded decided over all of them."""
        latest = self.status().select("source_file", "run")
        return mark_superseded(self.table("audit").join(latest, ["source_file", "run"], "left_semi"))

    def sizes(self) -> DataFrame:
        """The size last written of every bundle file."""
        return self.table("files").groupBy("rel_path").agg(F.max_by("bytes", "run").alias("bytes"))

    def unsettled(self) -> DataFrame:
        """Bundle folders that runs after the last finished one may have begun to change."""
        last = self.table("status").agg(F.max("run")).first()[0]
        begun = self.table("touched")
        return (begun.filter(F.col("run") > last) if last else begun).select("folder").distinct()

    @staticmethod
    def _latest(status: DataFrame) -> DataFrame:
        latest = status.groupBy("source_file").agg(F.max("run").alias("run"))
        return status.join(latest, ["source_file", "run"], "left_semi")

    def compact(self) -> None:
        """Begins a new record with the current state once this one holds ``RUNS_KEPT`` runs."""
        runs = storage.subfolders(self.spark, f"{self.folder}/status", "run=*")
        if len(runs) < RUNS_KEPT:
            return
        last = max(runs).rsplit("=", 1)[1]
        fresh = Ledger(self.spark, self.out_dir)
        fresh.folder = f"{meta_dir(self.out_dir)}/since-{last}"
        fresh.append("audit", self.audit(), last)
        fresh.append("files", self.sizes(), last)
        fresh.append("status", self.status(), last)  # last, since it makes the record count


def current_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current series of an output folder; see :meth:`Ledger.audit`."""
    return Ledger(spark, out_dir).audit().drop("run", "aside")


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current file status of an output folder."""
    return Ledger(spark, out_dir).status().drop("run", "content")


def stale_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bundle folders on storage that no series holds any more (folder); a run never deletes them."""
    there = storage.existing_files(spark, out_dir).select(F.split("rel_path", "/").alias("parts")).filter(
        F.size("parts") == 2).select(F.col("parts")[0].alias("folder")).distinct()
    return there.join(current_audit(spark, out_dir), "folder", "left_anti")
