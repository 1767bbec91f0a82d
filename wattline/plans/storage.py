"""Shared-storage helpers: the checkpoint folder, run folders and moving written files.

Files are written by Spark executors into a staging folder and then moved into place through
Arrow's file systems, which cover local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    The SparkContext checkpoint directory is set from it when not yet set, so that
    ``DataFrame.checkpoint`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder and read back.

    The lineage is cut as with ``DataFrame.checkpoint``, but the table is computed in a single
    job (an RDD checkpoint computes it once to count and again to save) and stored by column,
    so later reads prune columns and push filters into the scan. A lost executor re-reads it.
    """
    path = f"{checkpoint_root(spark)}/tables/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def report_files(spark: SparkSession, job: str, status: DataFrame) -> DataFrame:
    """Stores a job's file status under the checkpoint folder and reads it back.

    :func:`reported_files` finds the reports of a job.
    """
    path = f"{checkpoint_root(spark)}/file_status/{job}/{new_run_id()}"
    status.withColumn("reported_at", F.current_timestamp()).write.parquet(path)
    return spark.read.parquet(path)


def reported_files(spark: SparkSession, job: str) -> DataFrame:
    """Every file status that runs of a job have stored, with the time of the report."""
    return spark.read.parquet(f"{checkpoint_root(spark)}/file_status/{job}/*")


def new_run_id() -> str:
    return uuid.uuid4().hex


def next_label() -> str:
    """A run label that sorts after every earlier one."""
    return f"{time.time_ns():020d}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_for(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_for(spark, path)
    return bool(fs.exists(hpath))


def full_name(spark: SparkSession, path: str) -> str:
    """A path with its file system, as the readers of delivered files report it."""
    fs, hpath = _fs_for(spark, path)
    return fs.makeQualified(hpath).toString()


def locate(spark: SparkSession, path: str) -> tuple[str, str, int | None]:
    """Whether a path is a 'folder', a 'file' or 'missing', its full name and a file's length."""
    fs, hpath = _fs_for(spark, path)
    name = fs.makeQualified(hpath).toString()
    if not fs.exists(hpath):
        return "missing", name, None
    found = fs.getFileStatus(hpath)
    return ("folder", name, None) if found.isDirectory() else ("file", name, found.getLen())


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """The folders directly in ``path`` whose names match a glob pattern."""
    fs, hpath = _fs_for(spark, path)
    found = fs.globStatus(_jvm(spark).org.apache.hadoop.fs.Path(hpath, pattern)) or []
    return [f"{path}/{f.getPath().getName()}" for f in found if f.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run created."""
    fs, hpath = _fs_for(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def arrow_filesystem(uri: str):
    """The Arrow file system of a file or folder and its path in it.

    Names are Spark's, in which no character is escaped. The schemes ``s3a`` and ``s3n`` are
    ``s3`` here.
    """
    import re
    from urllib.parse import quote

    import pyarrow.fs as pafs
    if not re.match("[a-z][a-z0-9+.-]+:", uri) or uri.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pafs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@?=&"))


#: The folder of an output folder that holds its record.
RECORD = "_wattline"
#: Folders that a task lists, about.
TASK_FOLDERS = 10_000
#: Bytes of files that a task opens, about.
TASK_BYTES = 32 << 20


def spread(files: DataFrame, size: Column) -> DataFrame:
    """Rows that each name a file or part of one, dealt to tasks by the bytes they stand for.

    The rows are small, so Spark would put them all into one task otherwise.
    """
    found = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(found.n, max(cores, found.bytes // TASK_BYTES))))


def _file_writer(out_dir: str, staging: str):
    """A mapInArrow function writing contiguous (rel_path, text) rows as one file per path."""

    def write(batches):
        import uuid

        import pyarrow as pa
        fs, root = arrow_filesystem(out_dir)
        _, stage = arrow_filesystem(staging)
        fs.create_dir(stage, recursive=True)
        state = {"path": None, "stream": None, "tmp": None, "bytes": 0}
        written = []

        def finish():
            if state["stream"] is None:
                return
            state["stream"].close()
            target = f"{root.rstrip('/')}/{state['path']}"
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            fs.move(state["tmp"], target)
            written.append((state["path"], state["bytes"]))
            state["stream"] = None

        for batch in batches:
            for path, text in zip(batch.column("rel_path").to_pylist(),
                                  batch.column("text").to_pylist()):
                if path != state["path"]:
                    finish()
                    state["path"] = path
                    state["tmp"] = f"{stage}/{uuid.uuid4().hex}"
                    state["stream"] = fs.open_output_stream(state["tmp"])
                    state["bytes"] = 0
                data = (text + "\n").encode("utf-8")
                state["stream"].write(data)
                state["bytes"] += len(data)
        finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array([path for path, _ in written], pa.string()),
             pa.array([size for _, size in written], pa.int64())], ["rel_path", "bytes"])

    return write


def write_text_files(spark: SparkSession, lines: DataFrame, out_dir: str, staging: str,
                     order: tuple[str, ...] = ("line",)) -> DataFrame:
    """Write ``lines`` (rel_path, text and the ``order`` columns) as one text file per rel_path.

    Lines are hash-partitioned by file and sorted by ``order`` within each task, so every file is
    written by exactly one task, which streams it into this run's staging folder and then moves
    it into place, replacing any earlier file of that name. Files are spread over all tasks.
    Returns the path and size of every file written (rel_path, bytes).
    """
    from wattline.sources.workbook import ship_package
    ship_package(spark)
    ordered = (lines.repartition("rel_path").sortWithinPartitions("rel_path", *order)
               .select("rel_path", "text"))
    return reliable_checkpoint(spark, ordered.mapInArrow(_file_writer(out_dir, staging), "rel_path string, bytes long"))


def copy_files(spark: SparkSession, pairs: DataFrame, out_dir: str, staging: str, replace: bool) -> DataFrame:
    """Copy files (source, target) within ``out_dir``; returns target and size as rel_path and bytes.

    Each copy is made in the staging folder and then moved into place. A source that is missing is
    passed over, and so is a target that exists, unless ``replace`` is set.
    """
    from wattline.sources.workbook import ship_package
    ship_package(spark)

    def copy(batches):
        import uuid

        import pyarrow as pa
        fs, root = arrow_filesystem(out_dir)
        _, stage = arrow_filesystem(staging)
        there = lambda path: fs.get_file_info(path).is_file
        for batch in batches:
            done = []
            for source, target in zip(*(batch.column(n).to_pylist() for n in ("source", "target")), strict=True):
                old, new = f"{root.rstrip('/')}/{source}", f"{root.rstrip('/')}/{target}"
                if there(old) and (replace or not there(new)):
                    fs.create_dir(stage, recursive=True)
                    fs.create_dir(new.rsplit("/", 1)[0], recursive=True)
                    made = f"{stage}/{uuid.uuid4().hex}"
                    fs.copy_file(old, made)
                    fs.move(made, new)
                    done.append((target, fs.get_file_info(new).size))
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                              pa.array([n for _, n in done], pa.int64())], ["rel_path", "bytes"])

    return reliable_checkpoint(spark, pairs.mapInArrow(copy, "rel_path string, bytes long"))


def existing_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """rel_path and size of every file under ``out_dir``, except its record, listed once.

    One task lists ``out_dir`` itself, and many list the folders in it.
    """
    from wattline.sources.workbook import ship_package
    ship_package(spark)

    def lister(recursive: bool):
        def found(batches):
            import pyarrow as pa
            import pyarrow.fs as pafs
            fs, root = arrow_filesystem(out_dir)
            root = root.rstrip("/")
            for batch in batches:
                for folder in batch.column("folder").to_pylist():
                    selector = pafs.FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True, recursive=recursive)
                    infos = fs.get_file_info(selector)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i.path[len(root) + 1:] for i in infos], pa.string()),
                         pa.array([i.size if i.is_file else None for i in infos], pa.int64())], ["rel_path", "bytes"])
        return found

    top = reliable_checkpoint(spark, spark.range(0, 1, 1, 1).select(F.lit("").alias("folder")).mapInArrow(
        lister(False), "rel_path string, bytes long").filter(F.col("rel_path") != RECORD))
    folders = top.filter("bytes is null").select(F.col("rel_path").alias("folder"))
    tasks = max(spark.sparkContext.defaultParallelism, folders.count() // TASK_FOLDERS)
    inside = folders.repartition(tasks, "folder").mapInArrow(lister(True), "rel_path string, bytes long")
    return reliable_checkpoint(spark, top.unionByName(inside).filter("bytes is not null"))
