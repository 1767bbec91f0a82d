"""Structured Streaming over the landing listing.

Each job reads the listing as a stream (one micro-batch per group of newly listed files) and
processes the batch's files with the batch operators, against the static readings of those
files, inside ``foreachBatch``. Every sink is a Parquet table partitioned by batch id and
written with dynamic partition overwrite, so a batch replayed after a restart replaces its own
output instead of adding to it; the stream checkpoint records which listing files were taken.
Files seen in an earlier batch are skipped, so a path listed twice is handled once.

:func:`stream_delivered_files` needs no readings: it opens the files that notices name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.functions.joins import checked_broadcast
from wattline.functions.names import is_supported
from wattline.functions.timestamps import DEFAULT_ZONE
from wattline.operators.cells import DEVICE_MONTH, dealt, has_series_key, point_facts, typed_readings
from wattline.operators.status import distinct_listing, file_status, restrict_to
from wattline.plans import export, storage
from wattline.sources import delivered


def listing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int = 1000) -> DataFrame:
    """The listing as a stream of Parquet files dropped into ``landing``, oldest first.

    Every batch goes over the readings once, so a backlog is taken in large batches.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _table_exists(spark: SparkSession, path: str) -> bool:
    return storage.path_exists(spark, path)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch-partitioned sink table; ``schema`` names its columns without ``batch``."""
    return spark.read.schema(f"{schema}, batch int").parquet(path)


SEEN_SCHEMA = "source_file string"
ALERT_SCHEMA = ("building string, pointName string, first_file string, "
                "first_listed_at timestamp_ntz")
STATUS_SCHEMA = ("source_file string, ok boolean, reason string, detail string, "
                 "first_listed_at timestamp_ntz")


def new_files(batch: DataFrame, seen_path: str, batch_id: int | None = None) -> DataFrame:
    """Distinct supported paths of a listing batch not handled by an earlier batch."""
    spark = batch.sparkSession
    listed = distinct_listing(batch).filter(is_supported(F.col("source_file")))
    if _table_exists(spark, seen_path):
        seen = read_batches(spark, seen_path, SEEN_SCHEMA)
        if batch_id is not None:
            seen = seen.filter(F.col("batch") != batch_id)
        listed = listed.join(seen.select("source_file"), "source_file", "left_anti")
    return listed


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_file_status(stream: DataFrame, readings: DataFrame, sink: str, checkpoint: str,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """File status of every arriving file, appended per batch; returns the final table."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = new_files(batch, sink, batch_id)
        facts = point_facts(restrict_to(readings, files), zone)
        status = file_status(files, facts).join(
            files.select("source_file", "first_listed_at"), "source_file")
        _append_batch(status.select("source_file", "ok", "reason", "detail", "first_listed_at"),
                      sink, batch_id)

    run_stream(stream, handle, checkpoint)
    return read_batches(spark, sink, STATUS_SCHEMA).drop("batch")


def stream_export_files(stream: DataFrame, readings: DataFrame, catalog: DataFrame,
                        out_dir: str, checkpoint: str,
                        settings: export.ExportSettings = export.ExportSettings()) -> DataFrame:
    """The export run once per batch of arriving files; returns the current audit.

    Each batch is one export run. A replayed batch judges its files again, which replaces their
    series. Bundles depend only on the batch's files; superseded marks consider all series seen.
    """
    spark = stream.sparkSession
    seen = f"{export.meta_dir(out_dir)}/arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = new_files(batch, seen, batch_id)
        export.execute_export(spark, readings, files, catalog, out_dir, settings)
        _append_batch(files.select("source_file"), seen, batch_id)

    run_stream(stream, handle, checkpoint)
    return export.current_audit(spark, out_dir)


NOTICE_SCHEMA = "source_file string, landed_at timestamp"


def notice_stream(spark: SparkSession, notices: str, files_per_batch: int = 1) -> DataFrame:
    """Notices of landed files (source_file, landed_at), as Parquet files dropped into a folder.

    A storage service sends such notices, so that no run has to list all that ever landed; empty
    files and hidden names, which Spark's own file stream skips, have theirs too.
    """
    return (spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(notices))


def stream_delivered_files(notices: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                           settings: export.ExportSettings = export.ExportSettings()) -> DataFrame:
    """Bundles of CSV files and workbooks on storage, written as notices of them arrive.

    Each batch reads the files it names and is one export run, so that a file that cannot be read
    gets its status and stops no other. A batch that was cut off runs again after a restart and
    replaces what it had written. Another notice of a path stands for a new delivery. Returns for
    every file landed_at, ok, reason, its bundle folders and the lines in their data files.
    """
    spark = notices.sparkSession
    landed = f"{export.meta_dir(out_dir)}/landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The paths of one batch: maxFilesPerTrigger bounds them.
        named = batch.filter("source_file is not null").groupBy("source_file").agg(F.max("landed_at")).collect()
        landings = [(storage.full_name(spark, path), at) for path, at in named]
        if landings:
            manifest, readings = delivered.read_delivered(spark, [path for path, _ in landings])
            export.execute_export(spark, readings, manifest, catalog, out_dir, settings, resume=True)
            _append_batch(spark.createDataFrame(landings, NOTICE_SCHEMA).coalesce(1), landed, batch_id)

    run_stream(notices, handle, checkpoint)
    if not _table_exists(spark, landed):
        return spark.createDataFrame([], "source_file string, landed_at timestamp, ok boolean, reason string, "
                                         "folders array<string>, data_rows bigint")
    times = read_batches(spark, landed, NOTICE_SCHEMA).groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    report = export.file_report(export.current_audit(spark, out_dir), export.current_status(spark, out_dir))
    return report.join(times, "source_file").select(
        "source_file", "landed_at", "ok", "reason", "folders", "data_rows")


def stream_unknown_point_alerts(stream: DataFrame, readings: DataFrame, catalog: DataFrame,
                                sink: str, checkpoint: str) -> DataFrame:
    """One alert per (building, unknown point), from the first file that reports it."""
    spark = stream.sparkSession
    seen = sink + "_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = new_files(batch, seen, batch_id)
        rows = typed_readings(restrict_to(readings, files)).filter(
            F.col("building").isNotNull() & F.col("pointName").isNotNull())
        unknown = rows.join(checked_broadcast(catalog.select("pointName")), "pointName",
                            "left_anti").select("building", "pointName", "source_file").distinct()
        arrival = files.select("source_file", "first_listed_at")
        first = (unknown.join(arrival, "source_file")
                 .groupBy("building", "pointName")
                 .agg(F.min(F.struct("first_listed_at", "source_file")).alias("f")))
        alerts = first.select("building", "pointName", F.col("f.source_file").alias("first_file"),
                              F.col("f.first_listed_at").alias("first_listed_at"))
        if _table_exists(spark, sink):
            earlier = read_batches(spark, sink, ALERT_SCHEMA).filter(F.col("batch") != batch_id)
            alerts = alerts.join(earlier.select("building", "pointName"),
                                 ["building", "pointName"], "left_anti")
        _append_batch(alerts, sink, batch_id)
        _append_batch(files.select("source_file"), seen, batch_id)

    run_stream(stream, handle, checkpoint)
    return read_batches(spark, sink, ALERT_SCHEMA).drop("batch")


def window_start(wall: F.Column, minutes: int = 15) -> F.Column:
    """Start of the ``minutes`` window of wall time that contains ``wall``."""
    return F.make_timestamp_ntz(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall),
                                F.floor(F.minute(wall) / minutes) * minutes, F.lit(0))


def stream_windowed_means(stream: DataFrame, readings: DataFrame, state: str, checkpoint: str,
                          lateness_minutes: int | None = None, minutes: int = 15) -> DataFrame:
    """15-minute means per device and point over the whole stream, with a late side output.

    Each batch appends partial sums per window; the result sums the partials. The watermark is
    the greatest wall time of earlier batches minus ``lateness_minutes``: rows whose window
    closed before it go to the late table instead. With no lateness bound nothing is late.
    """
    spark = stream.sparkSession
    partials, late, marks, seen = (f"{state}/partials", f"{state}/late", f"{state}/watermarks",
                                   f"{state}/files")
    key = ["building", "device", "pointName", "window_start"]
    partial_schema = ("building string, device string, pointName string, "
                      "window_start timestamp_ntz, vsum double, n bigint, max_wall timestamp_ntz")

    def by_window(rows: DataFrame, counted: DataFrame) -> GroupedData:
        # Few rows share a window, so they are dealt out first, as for mean cells.
        monthly = rows.withColumn("month", F.trunc(F.to_date("window_start"), "month"))
        return dealt(monthly, counted, DEVICE_MONTH).groupBy(*key, "month")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = new_files(batch, seen, batch_id)
        arrived = restrict_to(readings, files)
        rows = (typed_readings(arrived)
                .filter(has_series_key() & F.col("pointName").isNotNull()
                        & F.col("wall").isNotNull())
                .withColumn("window_start", window_start(F.col("wall"), minutes)))
        if lateness_minutes is not None and _table_exists(spark, marks):
            mark = (read_batches(spark, marks, "max_wall timestamp_ntz")
                    .filter(F.col("batch") < batch_id)
                    .agg(F.max("max_wall")).first()[0])
        else:
            mark = None
        if mark is not None:
            cutoff = F.lit(mark) - F.make_dt_interval(mins=F.lit(lateness_minutes))
            closes = F.col("window_start") + F.make_dt_interval(mins=F.lit(minutes))
            is_late = closes <= cutoff
            _append_batch(rows.filter(is_late).select("source_file", "line_no", *key,
                                                      "value_num"), late, batch_id)
            rows = rows.filter(~is_late)
        sums = by_window(rows.select(*key, "wall", "value_num"), arrived).agg(
            F.sum("value_num").alias("vsum"), F.count("value_num").alias("n"), F.max("wall").alias("max_wall"))
        _append_batch(sums.drop("month"), partials, batch_id)
        written = read_batches(spark, partials, partial_schema).filter(F.col("batch") == batch_id)
        _append_batch(written.agg(F.max("max_wall").alias("max_wall")), marks, batch_id)
        _append_batch(files.select("source_file"), seen, batch_id)

    run_stream(stream, handle, checkpoint)
    sums = read_batches(spark, partials, partial_schema).select(*key, "vsum", "n")
    totals = by_window(sums, sums).agg(F.sum("vsum").alias("vsum"), F.sum("n").alias("n"))
    return totals.filter(F.col("n") > 0).select(
        "building", "device", "pointName", "window_start",
        (F.col("vsum") / F.col("n")).alias("avg"), "n")
