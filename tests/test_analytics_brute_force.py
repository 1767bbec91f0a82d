"""Analytics against brute-force computations on small made-up cells."""

import datetime
import math

import numpy as np

from wattline.operators.analytics import (fill_gaps_linear, sample_series_for_review,
                                          sigma_clip_outliers)

T0 = datetime.datetime(2025, 1, 1)
CELLS = "source_file string, building string, device string, wall timestamp_ntz, " \
        "pointName string, mean double"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_fill_gaps_linear(spark):
    minutes = [0, 15, 50, 60, 120, 600, 615]
    values = [0.0, 1.0, 2.0, 3.0, 9.0, 10.0, 11.0]
    rows = [("f", "b", "d", T0 + datetime.timedelta(minutes=m), "kW", v)
            for m, v in zip(minutes, values)]
    got = {(r.slot, round(r.value, 9), r.filled)
           for r in fill_gaps_linear(cells(spark, rows)).collect()}
    expected = set()
    for k in range(0, 616 // 15 + 1):
        slot = k * 15
        if slot in minutes:
            expected.add((T0 + datetime.timedelta(minutes=slot), values[minutes.index(slot)],
                          False))
            continue
        before = max(m for m in minutes if m < slot)
        after = min((m for m in minutes if m > slot), default=None)
        if after is None or after - before > 360:
            continue
        v0, v1 = values[minutes.index(before)], values[minutes.index(after)]
        v = v0 + (v1 - v0) * (slot - before) / (after - before)
        expected.add((T0 + datetime.timedelta(minutes=slot), round(v, 9), True))
    assert got == expected


def test_sigma_clip_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(10, 1, 200)) + [60.0, 45.0, -30.0]
    rows = [("f", "b", "d", T0 + datetime.timedelta(minutes=i), "kW", float(v))
            for i, v in enumerate(values)]
    got = sigma_clip_outliers(cells(spark, rows)).collect()[0]
    kept = np.array(values)
    rounds = 0
    while True:
        mu, sigma = kept.mean(), kept.std()
        keep = np.abs(kept - mu) <= 3 * sigma
        if keep.all():
            break
        kept = kept[keep]
        rounds += 1
    assert got.kept == len(kept) and got.dropped == len(values) - len(kept)
    assert got.rounds == rounds
    assert math.isclose(got.mu, kept.mean()) and math.isclose(got.sigma, kept.std())


def test_sample_is_reproducible_and_partition_free(spark):
    rows = [("f%03d" % (i % 37), "b%d" % i, "d", "2025-01-01T00:00:00", "kW", "1", None)
            for i in range(5000)]
    readings = spark.createDataFrame(
        [(r[0], n, *r[1:]) for n, r in enumerate(rows)],
        "source_file string, line_no bigint, building string, device string, "
        "timestamp string, pointName string, value string, note string")
    a = {tuple(r) for r in sample_series_for_review(readings, 0.01, 3).collect()}
    b = {tuple(r) for r in sample_series_for_review(readings.repartition(7), 0.01, 3).collect()}
    assert a == b
    assert abs(len(a) - 50) <= 3 * math.sqrt(5000 * 0.01 * 0.99)


def test_heavy_buildings_match_exact_shares(spark, data_dir):
    import collections
    import os

    import pyarrow.parquet as pq

    from wattline.functions.nulls import NULL_TOKENS
    from wattline.operators.analytics import approx_heavy_buildings
    from wattline.sources import tables

    folder = os.path.join(data_dir, "sf0.01")
    names = pq.read_table(os.path.join(folder, "readings.parquet"),
                          columns=["building"]).column("building").to_pylist()
    counts = collections.Counter(b for b in names if b is not None and b not in NULL_TOKENS)
    total = sum(counts.values())
    expected = {b: n for b, n in counts.items() if n / total >= 0.01}
    got = approx_heavy_buildings(tables.readings(spark, folder), 0.01).collect()
    assert {r.building: r.est_rows for r in got} == expected
    assert all(math.isclose(r.share, r.est_rows / total) for r in got)


def test_heavy_buildings_on_odd_rows(spark):
    from landing_rows import make_readings

    from wattline.operators.analytics import approx_heavy_buildings

    # Made-up rows: a hot building with most rows, null-token buildings that do not count,
    # and two small buildings each holding exactly a quarter of the counted rows.
    rows = ([("HOT", "m", "2025-01-01T00:00", "kW", "1")] * 10
            + [("NA", "m", "2025-01-01T00:00", "kW", "1")] * 50
            + [(None, "m", "2025-01-01T00:00", "kW", "1")] * 5
            + [("A", "m", "2025-01-01T00:00", "kW", "1")] * 5
            + [("B", "m", "2025-01-01T00:00", "kW", "1")] * 5)
    got = approx_heavy_buildings(make_readings(spark, {"in/f.csv": rows}), 0.25).collect()
    assert {r.building: (r.est_rows, r.share) for r in got} == {"HOT": (10, 0.5),
                                                              "A": (5, 0.25), "B": (5, 0.25)}
