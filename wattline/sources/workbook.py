"""Decoding spreadsheet workbooks (Office Open XML) into long readings rows on the executors.

Spark has no workbook source, so each workbook's bytes (a binary file row) are decoded inside
``mapInArrow`` with the standard zipfile and XML modules. Only the first sheet's cell values
are read: shared and inline strings, numbers, date-formatted numbers (1900 or 1904 date system)
and the cached values of formulas; error cells are null.
"""

from __future__ import annotations

import datetime
import io
import os
import re
import tempfile
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.joins import checked_broadcast
from wattline.plans.storage import arrow_filesystem, spread

REQUIRED = ("building", "device", "timestamp", "pointName", "value")
ROW_SCHEMA = ("source_file string, line_no bigint, building string, device string, "
              "timestamp string, pointName string, value string, problem string, detail string")

# Rows handed to Spark at once.
_CHUNK_ROWS = 10_000

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(node, name):
    return [c for c in node if _local(c.tag) == name]


def _text_of(node) -> str:
    """Text of a string item: its own t element or the t elements of its runs."""
    parts = []
    for child in node:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(t.text or "" for t in _children(child, "t"))
    return "".join(parts)


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|General', "", code, flags=re.IGNORECASE)
    return re.search(r"[ydhs]", stripped, flags=re.IGNORECASE) is not None


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+", ref).group(0).upper()
    index = 0
    for ch in letters:
        index = index * 26 + ord(ch) - 64
    return index - 1


def _serial_to_text(serial: float, date1904: bool) -> str:
    if date1904:
        base = datetime.datetime(1904, 1, 1)
    elif serial < 60:
        base = datetime.datetime(1899, 12, 31)
    else:
        base = datetime.datetime(1899, 12, 30)
    moment = base + datetime.timedelta(seconds=round(serial * 86400))
    return moment.strftime("%Y-%m-%dT%H:%M:%S")


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, bool]:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    date1904 = any(c.get("date1904") in ("1", "true") for c in book.iter()
                   if _local(c.tag) == "workbookPr")
    sheets = [c for c in book.iter() if _local(c.tag) == "sheet"]
    rid = next(v for k, v in sheets[0].attrib.items() if _local(k) == "id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter() if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path, date1904


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in styles.iter()
              if _local(n.tag) == "numFmt"}
    dates = set()
    for xfs in (n for n in styles.iter() if _local(n.tag) == "cellXfs"):
        for i, xf in enumerate(_children(xfs, "xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                dates.add(i)
    return dates


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as content:
        return [_text_of(node) for node in _elements(content, "si")]


def _elements(content: BinaryIO, name: str) -> Iterator[ElementTree.Element]:
    """The elements of a name, each dropped with all before it once the next one is asked for."""
    opened = []
    for event, node in ElementTree.iterparse(content, ("start", "end")):
        if event == "start":
            opened.append(node)
            continue
        opened.pop()
        if _local(node.tag) == name:
            yield node
            if opened:
                opened[-1].clear()


def sheet_rows(file: BinaryIO) -> Iterator[list[str | None]]:
    """Cell values of the first sheet, one list per sheet row element, as text.

    Rows are parsed as they are asked for, so memory holds one row and the shared strings.
    """
    z = zipfile.ZipFile(file)
    path, date1904 = _first_sheet_path(z)
    shared, dates = _shared_strings(z), _date_styles(z)
    with z.open(path) as content:
        for node in _elements(content, "row"):
            cells: dict[int, str | None] = {}
            for position, c in enumerate(_children(node, "c")):
                ref = c.get("r")
                index = _column_index(ref) if ref else position
                cells[index] = _cell_text(c, shared, dates, date1904)
            yield [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _cell_text(c: ElementTree.Element, shared: list[str], dates: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text_of(i) for i in _children(c, "is"))
    v = next((x.text for x in _children(c, "v")), None)
    if v is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(v)]
    if kind in ("str", "d"):
        return v
    if kind == "b":
        return "TRUE" if v == "1" else "FALSE"
    return _serial_to_text(float(v), date1904) if int(c.get("s", "0")) in dates else _number_text(v)


def decode_workbook(path: str, file: BinaryIO) -> Iterator[dict]:
    """Long rows of one workbook, or a row naming the problem.

    Damage may show only after some rows; the row that names it then follows them. Whatever the
    parsers make of damaged bytes is such a problem, but errors of the storage are not.
    """
    try:
        yield from _sheet_readings(path, sheet_rows(file))
    except Exception as error:
        if isinstance(error, OSError) and error.errno:
            raise
        yield {"source_file": path, "problem": "unreadable"}


def _sheet_readings(path: str, rows: Iterator[list[str | None]]) -> Iterator[dict]:
    header = next(rows, None)
    if header is None:
        yield {"source_file": path, "problem": "unreadable"}
        return
    header = ["" if h is None else str(h) for h in header]
    if missing := [c for c in REQUIRED if c not in header]:
        yield {"source_file": path, "problem": "missing_columns", "detail": ", ".join(missing)}
        return
    positions = {c: header.index(c) for c in REQUIRED}
    line_no = 0
    for row in rows:
        if all(v is None for v in row):
            continue
        line_no += 1
        out = {"source_file": path, "line_no": line_no, "problem": None}
        for c, i in positions.items():
            out[c] = row[i] if i < len(row) else None
        yield out


_ARROW_SCHEMA = pa.schema([(c.split(" ")[0], pa.int64() if c.endswith("bigint") else pa.string())
                           for c in ROW_SCHEMA.split(", ")])


def _row_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _CHUNK_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array([row.get(f.name) for row in chunk], type=f.type)
                                          for f in _ARROW_SCHEMA], schema=_ARROW_SCHEMA)


def _decode_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield from _row_batches(decode_workbook(path.as_py(), io.BytesIO(content.as_py() or b"")))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, name = arrow_filesystem(path)
            with fs.open_input_file(name) as file:
                yield from _row_batches(decode_workbook(path, file))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context)."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="wattline-"), "wattline.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def decoded_workbooks(workbooks: DataFrame) -> DataFrame:
    """Every workbook decoded: data rows, plus one row with ``problem`` per failed file.

    ``workbooks`` has the shape of a binary file listing (path, content). Workbooks are decoded
    one at a time and their rows handed on in chunks. ``detail`` names missing columns.
    """
    ship_package(workbooks.sparkSession)
    return workbooks.select("path", "content").mapInArrow(_decode_contents, ROW_SCHEMA)


def decoded_files(files: DataFrame) -> DataFrame:
    """As :func:`decoded_workbooks`, for workbooks on storage (path, length), opened where they are decoded."""
    ship_package(files.sparkSession)
    return spread(files.select("path", "length"), F.col("length")).mapInArrow(_decode_files, ROW_SCHEMA)


def workbook_readings(decoded: DataFrame) -> DataFrame:
    """The data rows of the decoded workbooks that have no problem."""
    failed = decoded.filter(F.col("problem").isNotNull()).select("source_file").distinct()
    return decoded.join(checked_broadcast(failed), "source_file", "left_anti").drop("problem", "detail")


def scan_workbooks(workbooks: DataFrame) -> DataFrame:
    """Long readings rows of the first sheet of every readable workbook."""
    return workbook_readings(decoded_workbooks(workbooks))


def workbook_status(workbooks: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per workbook: ok, 'unreadable' for bytes that are not a workbook, or 'missing_columns'."""
    problems = (decoded.filter(F.col("problem").isNotNull()).groupBy("source_file")
                .agg(F.max("problem").alias("reason"), F.max("detail").alias("detail")))
    return (workbooks.select(F.col("path").alias("source_file")).distinct()
            .join(problems, "source_file", "left")
            .select("source_file", F.col("reason").isNull().alias("ok"), "reason", "detail"))
