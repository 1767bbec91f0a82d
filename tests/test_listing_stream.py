"""Streams over the landing listing take a backlog at once and end as the batch jobs do."""

import pytest

from landing_rows import make_listing, make_readings
from wattline.operators.cells import point_facts
from wattline.operators.status import file_status, supported_listing
from wattline.streaming import landing

#: Made up for the test.
FILES = {f"drop/p00/{i}.csv": [("B1", "D1", f"2025-01-15 00:0{i}:00", "kW", str(i)), ("B1", f"D{i}", "2025-01-15 01:00", "kW", "x" if i == 3 else "7")]
         for i in range(5)}


@pytest.fixture()
def backlog(spark, tmp_path):
    """The readings, the listing and a landing folder with one listing file per delivery."""
    listing = make_listing(spark, FILES)
    for path in FILES:
        listing.filter(listing.source_file == path).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    return make_readings(spark, FILES), listing, str(tmp_path)


def test_status_of_a_backlog(spark, backlog):
    readings, listing, base = backlog
    schema = landing.STATUS_SCHEMA.replace("timestamp_ntz", "timestamp")
    stream = landing.listing_stream(spark, f"{base}/landing", listing.schema)
    found = landing.stream_file_status(stream, readings, f"{base}/out", f"{base}/progress")
    assert landing.read_batches(spark, f"{base}/out", schema).select("batch").distinct().count() == 1
    expected = file_status(supported_listing(listing), point_facts(readings))
    assert sorted(map(str, found.drop("first_listed_at").collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("files_per_batch", [2, 1000])
def test_windowed_means_do_not_depend_on_the_batches(spark, backlog, files_per_batch):
    readings, listing, base = backlog
    stream = landing.listing_stream(spark, f"{base}/landing", listing.schema, files_per_batch)
    found = landing.stream_windowed_means(stream, readings, f"{base}/state", f"{base}/progress")
    first = [(r.device, r.avg, r.n) for r in found.collect() if r.window_start.hour == 0]
    assert first == [("D1", 2.0, 5)]
    assert found.count() == 5  # D3's only value at one o'clock is no number
