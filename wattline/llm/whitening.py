"""Whitening of embeddings: principal components scaled to unit variance.

Entries become integers, so that every sum is exact whatever the order of the rows. The
covariances follow by polarisation: the squares of all centred dimensions and of the sums of all
pairs of them are added up, and (a + b)^2 - a^2 - b^2 = 2ab gives each product. Only these sums,
one per pair of dimensions, reach the driver, where the components are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import arrow_map, lists
from wattline.plans.storage import reliable_checkpoint
from wattline.sources.workbook import ship_package

#: An entry c becomes the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Scaled entries beyond this cannot be summed exactly and count as not finite.
LARGEST = 2.0 ** 45
#: Components kept.
COMPONENTS = 8
_SUM = pa.decimal128(38, 0)


def _vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors in a column: the rows of the usable ones, and their integers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for width in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == width)
        scaled = values[starts[rows][:, None] + np.arange(width)] * SCALE
        good = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for NaN too
        if good.any():
            yield rows[good], np.floor(scaled[good]).astype(np.int64) + OFFSET


def _exact(centred: np.ndarray, factor: int) -> np.ndarray:
    """Integers whose products with ``factor`` and squares can be summed over ``centred``'s shape."""
    peak = 2 * int(np.abs(centred).max(initial=0)) + 1
    return centred if peak * max(peak, factor) * centred.size < 2 ** 62 else centred.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the sum of every dimension, by the length of vectors."""
    counts, totals = {}, {}
    for batch in batches:
        for _, x in _vectors(batch.column(0)):
            width = x.shape[1]
            counts[width] = counts.get(width, 0) + len(x)
            totals[width] = totals.get(width, 0) + x.sum(axis=0).astype(object)
    for width, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([width] * width, pa.int32()), pa.array(range(width), pa.int32()),
             pa.array([counts[width]] * width, pa.int64()), pa.array(map(Decimal, total), _SUM)],
            names=["width", "i", "n", "total"])


def _squares(centre: np.ndarray):
    """The squares of all centred dimensions (i = j) and of the sums of all pairs of them."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(width - i, dtype=object) for i in range(width)]
        for batch in batches:
            for _, x in _vectors(batch.column(0)):
                if x.shape[1] != width:
                    continue
                y = np.ascontiguousarray(_exact(x - centre, 1).T)
                for i in range(width):
                    pairs = y[i:] + y[i]
                    pairs[0] = y[i]
                    total[i] += (pairs * pairs).sum(axis=1).astype(object)
        for i in range(width):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * (width - i), pa.int32()), pa.array(range(i, width), pa.int32()),
                 pa.array(map(Decimal, total[i]), _SUM)], names=["i", "j", "total"])
    return run


@dataclass
class Whitening:
    """What whitens vectors: their number n, exact sums, and components with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], dtype=np.int64)


def fit_whitening(embeddings: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The ``most`` components of greatest variance, over all usable vectors; None without any.

    Usable vectors are those of :func:`whiten`. A component without variance is left out.
    """
    ship_package(embeddings.sparkSession)
    vectors = embeddings.select(F.col("embedding").cast("array<double>"))
    summed = vectors.mapInArrow(_sums, "width int, i int, n long, total decimal(38,0)").groupBy("width", "i").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    chosen = summed.groupBy("n", "width").agg(F.array_sort(F.collect_list(F.struct("i", "total"))).alias("totals")
                                              ).orderBy(F.desc("n"), F.desc("width")).first()
    if chosen is None:
        return None
    n, sums, width = chosen.n, [int(t.total) for t in chosen.totals], chosen.width
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]  # what the integer centre leaves of the sums
    squares = vectors.mapInArrow(_squares(centre), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").cast("decimal(38,0)").alias("total"))
    total = {(r.i, r.j): int(r.total) for r in squares.toLocalIterator()}
    covariance = np.empty((width, width))
    for (i, j), both in total.items():
        product = both if i == j else (both - total[i, i] - total[j, j]) // 2
        covariance[i, j] = covariance[j, i] = (n * product - rest[i] * rest[j]) / (n * n)
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:most]
    trace = float(np.trace(covariance))
    order = order[variances[order] > trace * width * np.finfo(float).eps]
    return Whitening(n, sums, components[:, order], variances[order], variances[order] / (trace or 1.0))


def whiten(embeddings: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one entry per component) of every usable vector.

    A vector is usable if it is not null, has the most common length (of equally common ones the
    greatest) and holds no null, NaN, infinity or entry beyond ``LARGEST``. Others give no row.
    ``deviation`` is the exact sum of (n * x - S)^2 over the dimensions, null beyond 38 digits.
    Repeated ids and rows stay, null ids too. Other columns are ignored.
    """
    n, centre = fitted.n, fitted.centre
    rest = np.array([s % n for s in fitted.sums], dtype=np.int64)
    constant = sum(int(r) ** 2 for r in rest)
    scaled = fitted.components / np.sqrt(fitted.variances)

    def work(batch: pa.RecordBatch) -> dict:
        rows, deviations, whitened = [], [], []
        for at, x in _vectors(batch.column("embedding")):
            if x.shape[1] != len(centre):
                continue
            y = x - centre
            exact = _exact(y, n)
            for a, b in zip((exact * exact).sum(axis=1).tolist(), (exact * rest).sum(axis=1).tolist(), strict=True):
                value = n * n * a - 2 * n * b + constant
                deviations.append(Decimal(value) if value < 10 ** 38 else None)
            rows.append(at)
            whitened.append((y - rest / n) @ scaled)
        rows = np.concatenate([np.empty(0, np.int64), *rows])
        flat = np.concatenate([np.empty((0, scaled.shape[1])), *whitened])
        return {"vec_id": batch.column("vec_id").take(pa.array(rows)), "deviation": pa.array(deviations, _SUM),
                "whitened": lists(flat.ravel(), [scaled.shape[1]] * len(rows))}

    return arrow_map(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), work,
                     "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, count: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    of = lambda i: F.col("whitened")[i]
    row = whitened.select(F.struct(*(F.avg(of(i)) for i in range(count))).alias("m"),
                          F.struct(*(F.avg(of(i) * of(j)) for i in range(count) for j in range(i, count))).alias("p")
                          ).first()
    products = iter(row.p)
    return max(abs(next(products) - row.m[i] * row.m[j] - (i == j)) for i in range(count) for j in range(i, count))


def whitened_components(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component, numbered from 1 by falling variance: vec_id, component, n,
    deviation, whitened, explained (the component's share of all variance) and identity_error.

    Without usable vectors, or if all are equal, there is no component and no row.
    """
    spark = embeddings.sparkSession
    fitted = fit_whitening(embeddings, most)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    rows = reliable_checkpoint(spark, whiten(embeddings, fitted))
    error = identity_error(rows, len(fitted.variances))
    shares = F.array(*(F.lit(float(e)) for e in fitted.explained))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
