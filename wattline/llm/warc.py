"""WARC archives of web pages, with an index that later reads go by.

Writing: each task streams gzip-compressed records into files of its own and returns an index
row per record: file, offset, length, URL and digest. Reading: the index rows of the wanted
records are sorted by place, neighbours are joined into one byte range, and each range is
fetched with a single read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import text_bytes
from wattline.plans.storage import arrow_filesystem, checkpoint_root, new_run_id, reliable_checkpoint
from wattline.sources.workbook import ship_package

#: Shorter payloads are stored again, since a reference would save nothing.
LEAST_REVISIT = 1000
#: A file is closed once it is this large.
FILE_BYTES = 256 << 20
#: Ranges no further apart than GAP are read at once, up to RANGE bytes.
GAP, RANGE = 64 << 10, 8 << 20

INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, "
         "offset long, length long")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    name = urn[len("<urn:page:"):-1] if urn else "none"
    return None if name == "none" else int(name)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record, a gzip member of its own. A revisit has the HTTP head only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id),
            "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if url is not None:  # quoting keeps line ends and other controls out of the head
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if revisit:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile":
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """The head of a record, its payload's length by the HTTP head, and the payload it holds."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [int(v) for k, v in (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])
             if k == "Content-Length"]
    return fields, sizes[0], payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``; return the stored index.

    Of equal payloads with LEAST_REVISIT bytes or more, the one with the largest page_id is a
    response and the others revisit it; rows that repeat that id are responses too. A null html
    is an empty payload. A task that is run again writes new files, and the index names only
    those of the run that counted.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        text_bytes(F.col("html")).alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    shared = reliable_checkpoint(spark, (
        rows.filter(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1 and original is not null").drop("n")))
    linked = rows.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_filesystem(folder)
        store.create_dir(root, recursive=True)
        name, stream, offset = "", None, 0
        for batch in batches:
            index = []
            for row in (r for k in range(0, batch.num_rows, 64) for r in batch.slice(k, 64).to_pylist()):
                if stream is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                member = record(**row, date=date)
                stream.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["page_id"], row["url"], row["digest"], kind, name, offset,
                              len(member)))
                offset += len(member)
                if offset >= FILE_BYTES:
                    stream.close()
                    stream = None
            columns = zip(*index, strict=True) if index else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)
        if stream is not None:
            stream.close()

    fields = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string())
                        for f in INDEX.split(", ")])
    records = linked.select("page_id", "url", "payload", F.col("payload_digest").alias("digest"),
                            "refers_to")
    return reliable_checkpoint(spark, records.mapInArrow(write, INDEX))


def _fetch(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[dict, bytes]]:
    """Index rows, sorted by place, with their bytes; neighbours come from one read."""
    store, root = arrow_filesystem(folder)
    name, source, held = "", None, []

    def read() -> Iterator[tuple[dict, bytes]]:
        start = held[0]["offset"]
        source.seek(start)
        data = source.read(held[-1]["offset"] + held[-1]["length"] - start)
        for row in held:
            yield row, data[row["offset"] - start:row["offset"] - start + row["length"]]
        held.clear()

    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["file"] != name or row["offset"] + row["length"] - held[0]["offset"] > RANGE
                         or row["offset"] - held[-1]["offset"] - held[-1]["length"] > GAP):
                yield from read()
            if row["file"] != name:
                if source is not None:
                    source.close()
                name, source = row["file"], store.open_input_file(f"{root}/{row['file']}")
            held.append(row)
    if held:
        yield from read()


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the ``selected`` index rows: ids, url, html and what their heads say.

    A revisit has a null html; its payload is that of the page it refers to. A payload that
    does not match its digest fails the read.
    """
    ship_package(selected.sparkSession)
    # Stretches of a file are dealt out by themselves, so that a large file has many readers.
    stretch = F.floor(F.col("offset") / RANGE)
    ordered = (selected.select("file", "offset", "length", stretch.alias("stretch"))
               .repartition("file", "stretch").sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for _, member in _fetch(batches, folder):
            head, length, payload = parse(member)
            digest = base64.b32decode(head["WARC-Payload-Digest"][len("sha1:"):]).hex()
            revisit = head["WARC-Type"] == "revisit"
            if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            url = head.get("WARC-Target-URI")
            out.append((_page(head["WARC-Record-ID"]), url and unquote(url), length, digest,
                        head["WARC-Type"], _page(head.get("WARC-Refers-To")),
                        None if revisit else payload.decode("utf-8", "replace")))
            size += len(payload)
            if size > RANGE or len(out) >= 4096:
                yield batch(out)
                out, size = [], 0
        if out:
            yield batch(out)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
            names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])

    return ordered.select("file", "offset", "length").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, html string")


def new_archive_folder(pages: DataFrame) -> str:
    """A folder of its own for one set of archives, in the cluster's shared folder."""
    return f"{checkpoint_root(pages.sparkSession)}/archives/{new_run_id()}"
