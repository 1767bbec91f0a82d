"""The export job: per-series bundles (data CSV and units CSV), file status and audit.

All files and series run through one plan. File status is decided from a pass over the readings
before anything is written, so a rejected file writes nothing. The wide rows of accepted files are
computed once and stored; the audit, the hashes and the lines of the data files come from them. Each bundle file is rendered as text lines on the executors and
written through a staging folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.joins import checked_broadcast
from wattline.functions.names import escape_name
from wattline.functions.render import quote_field, render_number
from wattline.functions.timestamps import DEFAULT_SHIFT_MINUTES, DEFAULT_ZONE
from wattline.operators.calendar import with_corrected_time
from wattline.operators.cells import SERIES_KEY, has_series_key, mean_cells, point_facts
from wattline.operators.reshape import WIDE_KEY, to_point_entries
from wattline.operators.status import (accepted_files, distinct_listing, file_status,
                                       restrict_to, supported_listing)
from wattline.operators.timefix import with_dates
from wattline.plans import storage
from wattline.plans.bundles import bundle_files, bundle_lines
from wattline.plans.ledger import Ledger, current_audit, current_status, mark_superseded, meta_dir

ACTION = "pivot_and_time_format"
AUDIT_COLUMNS = ("source_file", "building", "device", "folder", "start_date", "end_date",
                 "data_rows", "points", "unknown_points", "superseded")


@dataclass(frozen=True)
class ExportSettings:
    """Time zone of the wall times and the elapsed shift added after localizing."""

    zone: str = DEFAULT_ZONE
    shift_minutes: int = DEFAULT_SHIFT_MINUTES


def bundle_columns(df: DataFrame) -> DataFrame:
    """Adds folder, data_file and units_file from building, device, start_date and end_date."""
    b = escape_name(F.col("building"))
    d = escape_name(F.col("device"))
    return df.withColumns({
        "folder": F.concat_ws("_", b, d, F.col("start_date").cast("string"),
                              F.col("end_date").cast("string")),
        "data_file": F.concat(b, F.lit("_"), d, F.lit(".csv")),
        "units_file": F.concat(b, F.lit("_"), d, F.lit("_units.csv")),
    })


def series_points(facts: DataFrame) -> DataFrame:
    """Per series and point (null included): rows, first line, values with a time and their first
    and last instant, from the point facts."""
    return facts.filter(has_series_key()).select(*SERIES_KEY, "pointName", "rows", "first_line", "timed_values",
                                                 "first_utc", "last_utc")


def series_summary(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series: distinct points, rows with a null point, unknown points by first line, first and last instant."""
    units = checked_broadcast(catalog.select("pointName", F.lit(True).alias("known")))
    labelled = points.join(units, "pointName", "left")
    unknown = F.when(F.col("pointName").isNotNull() & F.col("known").isNull(),
                     F.struct("first_line", "pointName"))
    names = F.transform(F.array_sort(F.collect_list(unknown)), lambda s: s["pointName"])
    return labelled.groupBy(*SERIES_KEY).agg(
        F.count("pointName").alias("points"),
        F.sum(F.when(F.col("pointName").isNull(), F.col("rows")).otherwise(0))
        .alias("null_point_rows"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("unknown_points"),
        F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"))


def named_series(points: DataFrame, catalog: DataFrame, settings: ExportSettings) -> DataFrame:
    """The series of ``points`` with their summary, dates and bundle names, and which are superseded."""
    return mark_superseded(bundle_columns(with_dates(series_summary(points, catalog), settings.zone, settings.shift_minutes)))


def small_table(df: DataFrame) -> DataFrame:
    """``df`` persisted and computed once; for per-file and per-series tables that several
    writes read, in one task per core. Lost blocks are recomputed from lineage."""
    from pyspark import StorageLevel
    kept = df.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


@dataclass
class Plan:
    """DataFrames of one export over accepted files; ``hashes`` has one of the wide rows of each series."""

    status: DataFrame
    wide: DataFrame
    points: DataFrame
    audit: DataFrame
    hashes: DataFrame


def judge_files(readings: DataFrame, manifest: DataFrame, settings: ExportSettings, materialize) -> tuple[DataFrame, DataFrame]:
    """The status of the manifest's files, and the points of the series of accepted ones (see :func:`series_points`)."""
    facts = materialize(point_facts(restrict_to(readings, manifest), settings.zone))
    status = small_table(file_status(manifest, facts))
    return status, series_points(restrict_to(facts, accepted_files(status)))


def plan_export(readings: DataFrame, manifest: DataFrame, catalog: DataFrame,
                settings: ExportSettings = ExportSettings(),
                materialize=None) -> Plan:
    """Builds the status, accepted cells and audit of an export without writing anything.

    ``materialize`` may cut the lineage of the point facts and the wide rows (for example a
    reliable checkpoint); by default the plan stays lazy.
    """
    materialize = materialize or (lambda df: df)
    status, points = judge_files(readings, manifest, settings, materialize)
    # Values are rendered while they are columns of their own: in arrays each would be interpreted.
    cells = mean_cells(restrict_to(readings, accepted_files(status))).withColumn("text", quote_field(render_number(F.col("mean"))))
    wide = materialize(to_point_entries(cells, "text"))
    # The wide rows of a series differ in their times, so no two of them cancel out.
    hashes = small_table(wide.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("data_rows"), F.bit_xor(F.xxhash64("building", "device", "wall", "entries")).alias("h")))
    audit = named_series(points, catalog, settings).join(hashes.drop("h"), list(SERIES_KEY), "left").withColumns({
        "action": F.lit(ACTION),
        "data_path": F.concat_ws("/", "folder", "data_file"),
        "units_path": F.concat_ws("/", "folder", "units_file"),
        "data_rows": F.coalesce(F.col("data_rows"), F.lit(0).cast("bigint")),
    })
    return Plan(status=status, wide=wide, points=points, audit=small_table(audit), hashes=hashes)


def data_text(wide: DataFrame, points: DataFrame, audit: DataFrame,
              settings: ExportSettings = ExportSettings()) -> DataFrame:
    """Unnumbered lines of every data file: folder, data_file, line, wall and text.

    The header has line 0 and a null wall; every wide row has line 1 and its wall, so sorting a
    file's lines by (line, wall) gives the written order without numbering them. The series' sorted
    point list (bounded by the number of point names) is joined to each wide row. A row with all
    points of its series has its fields in that order already; others leave fields empty.
    """
    columns = points.filter(F.col("pointName").isNotNull() & (F.col("timed_values") > 0)).groupBy(*SERIES_KEY).agg(
        F.array_sort(F.collect_set("pointName")).alias("columns"))
    targets = audit.select(*SERIES_KEY, "folder", "data_file")
    series = columns.join(targets, list(SERIES_KEY))
    header = series.select(
        "folder", "data_file", F.lit(0).cast("bigint").alias("line"),
        F.concat_ws(",", F.concat(F.array(F.lit('"timestamp"')),
                                  F.transform("columns", quote_field))).alias("text"))
    timed = with_corrected_time(wide.select(*WIDE_KEY, F.col("entries.pointName").alias("names"), F.col("entries.text").alias("texts")), "wall",
                                settings.zone, settings.shift_minutes, local=True)
    found = lambda c: F.get("texts", F.array_position("names", c).cast("int") - 1)
    values = F.when(F.size("names") == F.size("columns"), F.col("texts")).otherwise(
        F.transform("columns", lambda c: F.coalesce(found(c), F.lit('""'))))
    body = timed.join(series, list(SERIES_KEY)).select(
        "folder", "data_file", "wall", F.concat_ws(",", quote_field(F.col("ts_local")), values).alias("text"))
    return (header.withColumn("wall", F.lit(None).cast("timestamp_ntz"))
            .unionByName(body.withColumn("line", F.lit(1).cast("bigint"))))


def units_lines(points: DataFrame, audit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of every units file: header, then one line per point in first-line order."""
    units = checked_broadcast(catalog.select("pointName", "Units"))
    named = points.filter(F.col("pointName").isNotNull()).join(units, "pointName", "left")
    targets = audit.select(*SERIES_KEY, "folder", "units_file")
    per_point = named.join(targets, list(SERIES_KEY))
    order = Window.partitionBy(*SERIES_KEY).orderBy("first_line", "pointName")
    body = per_point.select(
        "folder", "units_file", F.row_number().over(order).cast("bigint").alias("line"),
        F.concat_ws(",", quote_field(F.col("device")), quote_field(F.col("pointName")),
                    quote_field(F.col("Units"))).alias("text"))
    header = targets.select("folder", "units_file", F.lit(0).cast("bigint").alias("line"),
                            F.lit('"Device Id","Field Name","Units"').alias("text"))
    return header.unionByName(body)


def plan_text(plan: Plan, series: DataFrame, catalog: DataFrame, settings: ExportSettings) -> DataFrame:
    """The bundle lines of ``series`` for writing, in their ``place``: rel_path, line, wall, text.

    A file's lines are in order when sorted by (line, wall); data lines carry no line numbers,
    so writing them needs no global numbering pass.
    """
    placed = series.withColumn("folder", F.col("place"))
    data = data_text(plan.wide, plan.points, placed, settings).select(
        F.concat_ws("/", "folder", "data_file").alias("rel_path"), "line", "wall", "text")
    units = units_lines(plan.points, placed, catalog).select(
        F.concat_ws("/", "folder", "units_file").alias("rel_path"), "line",
        F.lit(None).cast("timestamp_ntz").alias("wall"), "text")
    return data.unionByName(units)


def with_content(plan: Plan, catalog: DataFrame, settings: ExportSettings) -> DataFrame:
    """File status with ``content``: a hash of all that decides a file's bundles.

    The series and points of a file differ in their keys, so no two of them cancel out.
    """
    units = catalog.agg(F.coalesce(F.bit_xor(F.xxhash64("pointName", "Units")), F.lit(0))).first()[0]
    hashed = lambda df, *columns: df.select("source_file", F.xxhash64("building", "device", *columns).alias("h"))
    of_file = plan.hashes.select("source_file", "h").unionByName(hashed(plan.points, "pointName", "rows", "first_line")).groupBy(
        "source_file").agg(F.bit_xor("h").alias("_cells"))
    return plan.status.join(of_file, "source_file", "left").withColumn("content", F.xxhash64(
        "_cells", F.lit(settings.zone), F.lit(settings.shift_minutes), F.lit(units))).drop("_cells")


def settle(plan: Plan, status: DataFrame, ledger: Ledger, run: str, resume: bool) -> DataFrame:
    """All current series once this run has ended, each with the ``step`` that its files need.

    'write': this run renders them, into the bundle folder or, when superseded, aside.
    'put_aside': a series of another file loses its folder and its files move out of the way.
    'put_back': a series of another file gets its folder back. Null: the files are right already.
    ``judged`` marks the series of this run's files.
    """
    spark, key = ledger.spark, list(SERIES_KEY)
    before = ledger.audit().withColumnsRenamed({"superseded": "was_superseded", "aside": "was_aside"}).drop("run")
    unsettled = ledger.unsettled().withColumn("unsettled", F.lit(True))
    aside = F.concat(F.lit("_wattline/aside/"), F.sha2(F.to_json(F.array(F.lit(run), *key)), 256))
    judged = (plan.audit.drop("superseded").withColumns({"aside": aside, "judged": F.lit(True)})
              .join(before.select(*key, F.col("folder").alias("was_folder"), "was_superseded", "was_aside"), key, "left"))
    others = before.join(status.select("source_file"), "source_file", "left_anti").withColumns(
        {"aside": F.col("was_aside"), "judged": F.lit(False), "was_folder": F.col("folder")})
    series = mark_superseded(judged.unionByName(others.select(*judged.columns))).join(unsettled, "folder", "left")

    step = F.when(~F.col("was_superseded") & F.col("superseded"), "put_aside").when(
        (F.col("was_superseded") | F.col("unsettled")) & ~F.col("superseded"), "put_back")
    same = F.lit(False)
    if resume:
        old = ledger.status().filter("ok").select("source_file", F.col("content").alias("_old"))
        equal = status.join(old, "source_file").filter(F.col("content") == F.col("_old")).select(
            "source_file", F.lit(True).alias("equal"))
        whole = storage.existing_files(spark, ledger.out_dir).join(ledger.sizes(), ["rel_path", "bytes"])
        folders = whole.groupBy(F.substring_index("rel_path", "/", 1).alias("folder")).agg((F.count("*") >= 2).alias("whole"))
        series = series.join(equal, "source_file", "left").join(folders, "folder", "left")
        in_place = ~F.col("superseded") & ~F.col("was_superseded") & F.col("whole") & F.col("unsettled").isNull()
        same = F.coalesce(F.col("equal") & (F.col("folder") == F.col("was_folder"))
                          & (in_place | (F.col("superseded") & F.col("was_superseded"))), F.lit(False))
    return series.select(*plan.audit.columns, "judged",
                         F.when(F.col("judged") & same, F.col("was_aside")).otherwise(F.col("aside")).alias("aside"),
                         F.when(F.col("judged"), F.when(~same, "write")).otherwise(step).alias("step"))


def write_run(spark: SparkSession, plan: Plan, status: DataFrame, series: DataFrame, catalog: DataFrame,
              ledger: Ledger, run: str, settings: ExportSettings) -> None:
    """Bring the bundles to the state that ``series`` describes (see :func:`settle`) and record the run.

    Files that lose their folder are copied aside before anything is replaced, so a run that dies
    at any point leaves every series' files somewhere, and the next one settles the folders that
    it had begun to change. Status is written last: a run counts from then on.
    """
    out_dir = ledger.out_dir
    staging = f"{meta_dir(out_dir)}/staging-{storage.new_run_id()}"

    def files(step: str, source: str, target: str) -> DataFrame:
        return series.filter(F.col("step") == step).select(F.explode(F.array(*(
            F.struct(F.concat_ws("/", source, name).alias("source"), F.concat_ws("/", target, name).alias("target"))
            for name in ("data_file", "units_file")))).alias("f")).select("f.*")

    steps = {r.step for r in series.select("step").distinct().collect()}
    try:
        if "put_aside" in steps:
            storage.copy_files(spark, files("put_aside", "folder", "aside"), out_dir, staging, replace=False)
        changing = series.filter("not superseded and step is not null").select("folder").distinct()
        ledger.append("touched", changing, run)
        pending = series.filter("step = 'write'").withColumn(
            "place", F.when(F.col("superseded"), F.col("aside")).otherwise(F.col("folder")))
        written = storage.write_text_files(spark, plan_text(plan, pending, catalog, settings), out_dir, staging,
                                           order=("line", "wall"))
        if "put_back" in steps:
            written = written.unionByName(
                storage.copy_files(spark, files("put_back", "aside", "folder"), out_dir, staging, replace=True))
    finally:
        storage.remove_own_folder(spark, staging)
    ledger.append("files", written, run)
    ledger.append("audit", series.filter("judged"), run)
    ledger.append("status", status, run)
    ledger.compact()


@dataclass
class ExportResult:
    """Outcome of one export run: its plan, the current audit and file status, and the output folder."""

    plan: Plan
    audit: DataFrame
    status: DataFrame
    out_dir: str

    @property
    def lines(self) -> DataFrame:
        """The lines of every bundle file as they are on storage: rel_path, line (0 = header), text."""
        files = bundle_files(self.audit.sparkSession, self.out_dir)
        return bundle_lines(files).select(F.concat_ws("/", "folder", "file").alias("rel_path"), "line", "text")


def execute_export(spark: SparkSession, readings: DataFrame, manifest: DataFrame,
                   catalog: DataFrame, out_dir: str,
                   settings: ExportSettings = ExportSettings(), resume: bool = False,
                   run: str | None = None) -> ExportResult:
    """Run the export over the files of ``manifest`` under ``out_dir``.

    Earlier runs in ``out_dir`` count: a file processed again replaces its series, and of all
    series that share a folder the greatest key holds it. After any sequence of runs every current
    bundle folder has the files that one run over the latest deliveries would write; if a series
    gives up a folder, the next one gets it back without being delivered again. Folders that no
    series holds any more are left (see :func:`wattline.plans.ledger.stale_folders`).

    With ``resume``, files whose content is the same as before and whose bundles are whole are not
    written again.
    """
    run = run or storage.next_label()
    plan = plan_export(readings, manifest, catalog, settings,
                       materialize=lambda df: storage.reliable_checkpoint(spark, df))
    ledger = Ledger(spark, out_dir)
    status = storage.reliable_checkpoint(spark, with_content(plan, catalog, settings))
    series = storage.reliable_checkpoint(spark, settle(plan, status, ledger, run, resume))
    plan = replace(plan, audit=series.filter("judged").select(*plan.audit.columns))
    write_run(spark, plan, status, series, catalog, ledger, run, settings)
    return ExportResult(plan=plan, audit=series.select(*plan.audit.columns), status=current_status(spark, out_dir), out_dir=out_dir)


def run_export(spark: SparkSession, readings: DataFrame, manifest: DataFrame,
               catalog: DataFrame, out_dir: str,
               settings: ExportSettings = ExportSettings(), resume: bool = False,
               run: str | None = None) -> DataFrame:
    """Run the export (see :func:`execute_export`) and return the current audit."""
    return execute_export(spark, readings, manifest, catalog, out_dir, settings, resume,
                          run).audit


def superseded_groups(audit: DataFrame) -> DataFrame:
    """Folders shared by two or more series, with the winning (greatest) series key."""
    key = F.struct(*SERIES_KEY)
    grouped = audit.groupBy("folder").agg(
        F.count(F.lit(1)).alias("series"),
        F.max(key).alias("winner"),
        F.array_sort(F.collect_set("source_file")).alias("files"))
    return grouped.filter(F.col("series") >= 2).select(
        "folder", "series", F.col("winner.source_file").alias("winner_file"),
        F.col("winner.building").alias("winner_building"),
        F.col("winner.device").alias("winner_device"), "files")


def manifest_for_paths(listing: DataFrame, paths: DataFrame) -> DataFrame:
    """Manifest rows for caller-given paths; unlisted paths get no size and no header."""
    listed = distinct_listing(listing)
    return paths.select("source_file").distinct().join(listed, "source_file", "left")


def directory_manifest(listing: DataFrame, folder: str) -> DataFrame:
    """Supported listed files lying directly in ``folder`` (no subfolders)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    direct = (F.col("source_file").startswith(prefix)
              & ~F.expr(f"substring(source_file, {len(prefix) + 1})").contains("/"))
    return supported_listing(listing).filter(direct)


def file_report(audit: DataFrame, status: DataFrame) -> DataFrame:
    """Per file of ``status``: source_file, ok, reason, the bundles written (series), their folders
    and the lines below the header in their data files (data_rows)."""
    written = (audit.filter(~F.col("superseded")).groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("series"), F.array_sort(F.collect_set("folder")).alias("folders"),
                    F.sum("data_rows").alias("data_rows")))
    return (status.join(written, "source_file", "left")
            .select("source_file", "ok", "reason",
                    F.coalesce(F.col("series"), F.lit(0).cast("bigint")).alias("series"),
                    F.coalesce("folders", F.array().cast("array<string>")).alias("folders"),
                    F.coalesce(F.col("data_rows"), F.lit(0).cast("bigint")).alias("data_rows")))


def status_with_series(result: ExportResult, manifest: DataFrame) -> DataFrame:
    """The report (see :func:`file_report`) of the files of ``manifest``."""
    return file_report(result.audit, result.status.join(manifest.select("source_file"), "source_file", "left_semi"))
