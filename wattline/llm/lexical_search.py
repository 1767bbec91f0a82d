"""Ranked search of words: for every item of a query set, the documents that score highest.

One pass over the texts notes each document's length and how often it holds the terms that are
sought. From this table the document frequencies are counted. A second pass scores it in blocks of
documents, term at a time: the rarest terms of an item come first and open an accumulator for each
document that holds them. Once the terms left could not lift a new document past the least score
among the best so far, no more accumulators are opened, and the later, frequent terms only update
the open ones. Best documents of earlier blocks count as best so far, so later blocks open few.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wattline.llm.text import arrow_map, lists, text_bytes
from wattline.plans.storage import reliable_checkpoint
from wattline.sources.workbook import ship_package

#: Documents returned for each item.
MOST = 10
#: Bytes of item texts sought at once; a larger query set is searched in several blocks.
ITEM_BYTES = 16 << 20
#: Occurrences of sought terms that a block of documents holds, about.
BLOCK = 4_000_000

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z become a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight: rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What occurrences of a term add to a score before its weight; more in short documents."""
    norm = 25 + 75 * lengths * documents // total
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


class Best:
    """The highest-scoring documents of one item so far; of equal scores the least ids."""

    def __init__(self, most: int):
        self.most = most
        self.scores = self.docs = np.empty(0, dtype=np.int64)

    def threshold(self, partial: np.ndarray) -> int:
        """The score that ``most`` documents reach already, those with partial scores included."""
        both = np.concatenate([self.scores, partial])
        return int(np.partition(both, -self.most)[-self.most]) if len(both) >= self.most else 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        least = self.threshold(scores)
        use = (scores > 0) & (scores >= least)
        docs, scores = np.concatenate([self.docs, docs[use]]), np.concatenate([self.scores, scores[use]])
        order = np.lexsort((docs, -scores))[:self.most]
        self.docs, self.scores = docs[order], scores[order]


class Block:
    """Inverted lists of the sought terms over some documents."""

    def __init__(self, docs: np.ndarray, owners: np.ndarray, held: np.ndarray, gains: np.ndarray):
        order = np.argsort(held, kind="stable")
        self.docs, self.owners, self.gains = docs, owners[order], gains[order]
        self.held, starts = np.unique(held[order], return_index=True)
        self.starts = np.append(starts, len(held))
        self.peaks = np.maximum.reduceat(self.gains, starts) if len(starts) else starts
        self.place = {int(t): i for i, t in enumerate(self.held)}

    def search(self, sought: list[tuple[int, int]], best: Best) -> int:
        """Adds the block's documents to ``best``; ``sought`` are (term, weight), rarest first.

        Returns the number of accumulators it opened.
        """
        lists_ = [(self.place[t], w) for t, w in sought if t in self.place]
        left = sum(w * int(self.peaks[i]) for i, w in lists_)
        scores = np.zeros(len(self.docs), dtype=np.int64)
        opened = None  # the documents with an accumulator, once no more are opened
        for i, w in lists_:
            owners, gains = self.owners[self.starts[i]:self.starts[i + 1]], self.gains[self.starts[i]:self.starts[i + 1]]
            if opened is None and left < best.threshold(scores[scores > 0]):
                opened = np.flatnonzero(scores)
            left -= w * int(self.peaks[i])
            if opened is None:
                scores[owners] += w * gains
            elif len(opened):
                at = np.minimum(np.searchsorted(owners, opened), len(owners) - 1)
                hit = owners[at] == opened
                scores[opened[hit]] += w * gains[at[hit]]
        found = np.flatnonzero(scores) if opened is None else opened
        best.add(self.docs[found], scores[found])
        return len(found)


def _counted(documents: DataFrame, numbers) -> DataFrame:
    """Per document its length in terms, and which sought terms it holds how often."""
    def work(batch: pa.RecordBatch) -> dict:
        number, lengths, held, counts, sizes = numbers.value.get, [], [], [], []
        for text in batch.column("bytes").to_pylist():
            found = terms(text)
            own = Counter(filter(None, map(number, found)))
            lengths.append(len(found))
            held.extend(own)
            counts.extend(own.values())
            sizes.append(len(own))
        return {"doc_id": batch.column("doc_id"), "n": pa.array(lengths, pa.int64()),
                "held": lists(np.array(held, dtype=np.int32), sizes), "counts": lists(np.array(counts, dtype=np.int32), sizes)}

    return arrow_map(documents.select(F.col("doc_id").cast("long"), text_bytes(F.col("text")).alias("bytes")), work,
                     "doc_id long, n long, held array<int>, counts array<int>")


def _searcher(plan, documents: int, total: int, most: int):
    """Scores batches of counted documents; gives the best of the task for every item."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        parts, size = [], 0
        for batch in batches:
            held, counts = batch.column("held"), batch.column("counts").flatten().to_numpy()
            sizes = held.value_lengths().to_numpy()
            gains = impacts(counts.astype(np.int64), np.repeat(batch.column("n").to_numpy(), sizes), documents, total)
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            parts.append((ids, sizes, held.flatten().to_numpy(), gains))
            size += len(gains)
            if size >= BLOCK:
                yield joined(parts)
                parts, size = [], 0
        if parts:
            yield joined(parts)

    def joined(parts: list[tuple]) -> Block:
        ids, sizes, held, gains = (np.concatenate(p) for p in zip(*parts, strict=True))
        return Block(ids, np.repeat(np.arange(len(ids)), sizes), held, gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = plan.value
        best = [Best(most) for _ in items]
        for block in blocks(batches):
            for sought, own in zip(items, best, strict=True):
                block.search(sought, own)
        for start in range(0, len(best), 1000):
            some = best[start:start + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(start, start + len(some)), [len(b.docs) for b in some]), pa.int64()),
                 pa.array(np.concatenate([b.docs for b in some])), pa.array(np.concatenate([b.scores for b in some]))],
                names=["item", "doc_id", "score"])
    return run


def _search_items(documents: DataFrame, items: list[Row], most: int) -> DataFrame:
    """The best documents of a bounded list of items."""
    spark = documents.sparkSession
    wanted = [Counter(terms(bytes(r.bytes))) for r in items]
    numbers = {t: i for i, t in enumerate({t for own in wanted for t in own}, 1)}
    counted = reliable_checkpoint(spark, _counted(documents, spark.sparkContext.broadcast(numbers)))
    size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    held = dict(counted.select(F.explode("held").alias("term")).groupBy("term").count().collect())
    weights = {t: weight(size.documents, n) for t, n in held.items()}
    plan = [sorted(((numbers[t], n * weights[numbers[t]]) for t, n in own.items() if weights.get(numbers[t])),
                   key=lambda p: (held[p[0]], p[0])) for own in wanted]
    search = _searcher(spark.sparkContext.broadcast(plan), size.documents, max(size.total, 1), most)
    found = counted.filter("n > 0").mapInArrow(search, "item long, doc_id long, score long")
    # Every task gives up to ``most`` rows an item; they are cut in two steps, so that no task
    # gets those of all others for an item.
    order = [F.desc("score"), F.asc("doc_id")]
    spread = found.withColumn("part", F.spark_partition_id() % 64)
    some = spread.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).filter(
        F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(
        F.col("rank") <= most)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item long, item_id long")
    missing = F.lit(np.iinfo(np.int64).max)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", missing).alias("doc_id"), "score")


def search(documents: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` documents (doc_id, text) that score highest for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0. Equal scores rank by
    doc_id, null last. Null and empty texts have no terms: such documents are never found and do
    not count, and such items have no rows. Repeated documents are found each; a repeated item
    counts once, and items that share only their id are searched each. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    wanted = items.select(F.col("item_id").cast("long"), text_bytes(F.col("text")).alias("bytes")).distinct()
    total = wanted.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    blocks = 1 + total // ITEM_BYTES
    block = F.pmod(F.xxhash64("item_id", "bytes"), F.lit(blocks))
    found = None
    for i in range(blocks):
        part = _search_items(documents, wanted.filter(block == i).collect(), most)
        found = part if found is None else found.unionByName(part)
    return found
