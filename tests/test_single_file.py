"""The single-file export targets the earliest delivered file and exports only that file."""

import os

import pyarrow.parquet as pq

from wattline import jobs

SUPPORTED = ("csv", "xlsx", "xls")


def brute_force_first(folder):
    listing = pq.read_table(os.path.join(folder, "input_files.parquet"),
                            columns=["source_file", "listed_at"]).to_pylist()
    with_rows = set(pq.read_table(os.path.join(folder, "readings.parquet"),
                                  columns=["source_file"]).column("source_file").to_pylist())
    first = {}
    for r in listing:
        path, at = r["source_file"], r["listed_at"]
        ext = path.rsplit("/", 1)[-1].rsplit(".", 1)[-1].lower() if "." in path else ""
        if ext in SUPPORTED and path in with_rows and at is not None:
            first[path] = min(first.get(path, at), at)
    return min(first.items(), key=lambda kv: (kv[1], kv[0]))[0]


def test_first_delivered_file_matches_brute_force(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_dir, sf)
        rows = jobs.first_delivered_file(spark, folder).collect()
        assert [r.source_file for r in rows] == [brute_force_first(folder)]


def test_single_file_export_covers_only_that_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    target = brute_force_first(folder)
    rows = jobs.export_single_file(spark, folder).collect()
    assert [r.source_file for r in rows] == [target]
    assert rows[0].series >= 0
    assert (rows[0].series > 0) == bool(rows[0].ok)
