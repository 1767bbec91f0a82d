"""Readings and listing rows made up for tests."""

import datetime

READINGS_SCHEMA = ("source_file string, line_no bigint, building string, device string, "
                   "timestamp string, pointName string, value string, note string")
LISTING_SCHEMA = ("source_file string, file_format string, size_bytes bigint, "
                  "header array<string>, modified_at timestamp, listed_at timestamp")


def make_readings(spark, files):
    """Readings rows from {path: [(building, device, timestamp, pointName, value), ...]}."""
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            b, d, t, p, v = line[:5]
            note = line[5] if len(line) > 5 else None
            rows.append((path, i, b, d, t, p, v, note))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def make_listing(spark, files, headers=None, sizes=None):
    """Listing rows of ``files``, landed a minute apart in this order."""
    headers = headers or {}
    sizes = sizes or {}
    base = datetime.datetime(2025, 6, 1)
    rows = []
    for i, path in enumerate(files):
        header = headers.get(path, ["building", "device", "timestamp", "pointName", "value"])
        rows.append((path, path.rsplit(".", 1)[-1], sizes.get(path, 100), header,
                     base, base + datetime.timedelta(minutes=i)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
