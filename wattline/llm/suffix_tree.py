"""A probabilistic suffix tree over words, and the probability that it gives to texts.

A state of the tree is a context of zero to DEPTH preceding words. A context is considered if it
occurs CONTEXT times, and kept if the words after it are distributed unlike those after its next
shorter kept context. A text is scored by the longest kept context before each word. A context
spreads what its listed followers leave over all other words as its parent does, so every state
has a full distribution. Words never seen in training share the probability that the words seen
once suggest.

The tree grows with the text and is a stored table: a value for each run of words, such that the
values of all runs in a text add up to its score. A run adds what it changes as a follower of its
first words, and as the context of the next word. Runs are known by 64-bit hashes. Only those that
make up SHARE of all tokens are broadcast, no more than 1 / SHARE for each length; the others are
looked up by shuffled joins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.text import WordHashes, lists, text_bytes, windows
from wattline.plans.storage import reliable_checkpoint
from wattline.sources.workbook import ship_package

#: Longest context, in words.
DEPTH = 2
#: Least occurrences of a context, and of a word after it that is listed.
CONTEXT, FOLLOWER = 10, 2
#: Least share of all tokens of the words and runs that every task knows.
SHARE = 1e-6
#: Least divergence, in nats, between a context's followers and its parent's.
DIVERGENCE = 0.01
#: Taken off every listed follower's count for the words that are not listed.
DISCOUNT = 0.5
#: The token that ends every text; it cannot be a word.
END = b"\n"
#: Distinct words, and runs of words, that a task counts before it passes the counts on.
HELD_WORDS, HELD_RUNS = 400_000, 4_000_000
#: A run's hash turns that of its last words by so many bits for each word.
TURN = 5
#: A filter of keys has 64 times two to this power bits, however many keys there are.
FILTER = 21


@dataclass
class Model:
    """What every task needs: frequent words and runs, and a filter of the runs to look up."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    unseen: float
    keys: np.ndarray | None = None
    values: np.ndarray | None = None
    rare: np.ndarray | None = None

    def known(self) -> dict[bytes, int]:
        """Numbers by word, made once in each worker."""
        if "_known" not in self.__dict__:
            self._known = {w: i for i, w in enumerate(self.words)}
        return self._known

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_known"}

    def first_order(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of words without context, by count."""
        return np.log10(np.maximum(count, 1) / self.total) + math.log10(1 - self.unseen)

    def base(self, count: np.ndarray) -> np.ndarray:
        """Log10 of the add-0.1 estimate of words without context."""
        return np.log10((count + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


def stored(spark: SparkSession, table: DataFrame) -> DataFrame:
    """``table`` stored and read back; the files of its shuffles go once it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        return reliable_checkpoint(spark, table)
    finally:
        spark.conf.set(name, before)


def run_hashes(flat: np.ndarray) -> list[np.ndarray]:
    """For each length up to DEPTH + 1, a hash of every run of so many words.

    It follows from the hashes of the run without its last and without its first word.
    """
    found = [windows(flat, 1)]
    for length in range(2, DEPTH + 2):
        first, last, turn = found[-1][:-1], found[-1][1:], np.uint64(TURN * length)
        found.append(first ^ (last << turn | last >> (np.uint64(64) - turn)))
    return found


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for every hash in column ``key``; bits of other hashes are rarely set."""
    found = keys.groupBy(F.shiftrightunsigned("key", 64 - FILTER).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER, dtype=np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` may be among those of the filter."""
    return (bits[keys >> np.uint64(64 - FILTER)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def tokens(texts: list[bytes], hashes: WordHashes) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The texts' tokens, the hashes of all, and the place of each in its text."""
    words = [[*t.lower().split(), END] for t in texts]
    flat = hashes.of([w for ws in words for w in ws])
    place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(ws)) for ws in words)])
    return words, flat, place


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words = list(counts)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(windows(WordHashes().of(words), 1).view(np.int64)),
             pa.array(list(counts.values()), pa.int64())], ["word", "key", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column("bytes"):
            counts.update(text.as_py().lower().split())
            counts[END] += 1
            if len(counts) > HELD_WORDS:
                yield flush()
    yield flush()


def _run_counts(length: int, filters: Broadcast):
    """A task counting runs of ``length`` words whose first and last words pass the filters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, suffixes = filters.value
        hashes, held, size = WordHashes(), [(np.empty(0, np.uint64),) * 3], 0

        def flush() -> pa.RecordBatch:
            keys, first, second = (np.concatenate(x) for x in zip(*held, strict=True))
            del held[1:]
            _, at, counts = np.unique(keys, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)),
                 pa.array(counts, pa.int64())], ["context", "suffix", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                _, flat, place = tokens(batch.slice(start, 512).column("bytes").to_pylist(), hashes)
                shorter, runs = run_hashes(flat)[length - 2:length]
                use = place[length - 1:] >= length - 1
                use &= passes(contexts, shorter[:-1]) & passes(suffixes, shorter[1:])
                held.append((runs[use], shorter[:-1][use], shorter[1:][use]))
                size += len(held[-1][0])
                if size > HELD_RUNS:
                    yield flush()
                    size = 0
        yield flush()

    return count


def _level(training: DataFrame, shorter: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs of ``length`` words, and the kept contexts before their last words.

    ``shorter`` has the runs with one word less: key, n, and score, the log10 probability of the
    last word after the others. The runs returned have these columns too, and ``value``.
    """
    spark = training.sparkSession
    contexts = shorter.filter(F.col("n") >= CONTEXT).select(F.col("key").alias("context"), F.col("n").alias("size"))
    suffixes = shorter.filter(F.col("n") >= FOLLOWER).select(F.col("key").alias("suffix"), F.col("score").alias("parent"))
    filters = spark.sparkContext.broadcast((key_filter(contexts.select(F.col("context").alias("key"))),
                                            key_filter(suffixes.select(F.col("suffix").alias("key")))))
    counted = (training.mapInArrow(_run_counts(length, filters), "context long, suffix long, n long")
               .groupBy("context", "suffix").agg(F.sum("n").alias("n")).filter(F.col("n") >= FOLLOWER))
    turned = F.shiftleft("suffix", TURN * length).bitwiseOR(F.shiftrightunsigned("suffix", 64 - TURN * length))
    runs = stored(spark, counted.join(contexts, "context").join(suffixes, "suffix").select(
        F.col("context").bitwiseXOR(turned).alias("key"), "context", "n", "size", "parent", F.log10((F.col("n") - DISCOUNT) / F.col("size")).alias("own")))
    share, parent = F.pow(F.lit(10.0), "own"), F.pow(F.lit(10.0), "parent")
    rest, parent_rest = F.greatest(1 - F.col("listed"), F.lit(1e-9)), F.greatest(1 - F.col("parents"), F.lit(1e-9))
    # Chance alone gives about half a nat for each listed follower, over all of a context's words.
    chance = (F.col("followers") + 3 * F.sqrt(2 * F.col("followers"))) / (2 * F.col("size"))
    kept = stored(spark, runs.groupBy("context").agg(
        F.first("size").alias("size"), F.count("*").alias("followers"), F.sum(share).alias("listed"),
        F.sum(parent).alias("parents"), F.sum(share * (F.col("own") - F.col("parent")) * math.log(10)).alias("gain"))
        .filter(F.col("gain") + rest * F.log(rest / parent_rest) >= F.greatest(F.lit(DIVERGENCE), chance))
        .select("context", "size", F.log10(rest / parent_rest).alias("weight")))
    inside = F.col("weight").isNotNull()
    return stored(spark, runs.join(kept.drop("size"), "context", "left").select(
        "key", "n", F.when(inside, F.col("own")).otherwise(F.col("parent")).alias("score"),
        F.when(inside, F.col("own") - F.col("parent") - F.col("weight")).otherwise(0.0).alias("value"))), kept


def learn(training: DataFrame, vocabulary: DataFrame) -> tuple[Model, DataFrame]:
    """The model for ``training`` (column ``bytes``), whose word counts ``vocabulary`` holds.

    With it comes the table of runs that are too rare for the model: key and value.
    """
    spark = training.sparkSession
    total, distinct, once = vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total = total or 0
    frequent = vocabulary.filter(F.col("n") >= SHARE * total).select("word", "n").toArrow()
    model = Model(frequent["word"].to_pylist(), frequent["n"].to_numpy(), max(total, 1), distinct,
                  min(0.5, max(once, 1) / max(total, 2)))
    level = vocabulary.select("key", "n", (F.log10(F.col("n") / model.total) + math.log10(1 - model.unseen)).alias("score"))
    parts = []
    for length in range(2, DEPTH + 2):
        level, kept = _level(training, level, length)
        parts += [level.filter("value != 0").select("key", "n", "value"),
                  kept.select(F.col("context").alias("key"), F.col("size").alias("n"), F.col("weight").alias("value"))]
    values = stored(spark, reduce(DataFrame.unionAll, parts).groupBy("key").agg(
        F.max("n").alias("n"), F.sum("value").alias("value")))
    often = values.filter(F.col("n") >= SHARE * total).select("key", "value").toArrow()
    keys = often["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model.keys, model.values = keys[order], often["value"].to_numpy()[order]
    rare = values.filter(F.col("n") < SHARE * total).select("key", "value")
    model.rare = key_filter(rare)
    return model, rare


def _score(shared: Broadcast):
    """A task scoring texts; words and runs that are not frequent are listed to be looked up."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes = shared.value, WordHashes()
        known, counts = model.known(), np.append(model.counts, 0)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                words, flat, place = tokens(part.column("bytes").to_pylist(), hashes)
                number = np.fromiter((known.get(w, -1) for ws in words for w in ws), np.int64, len(flat))
                frequent, count = number >= 0, counts[number]
                values = np.where(frequent, model.first_order(count), 0.0)
                hashed = run_hashes(flat)
                owner, rare = np.cumsum(place == 0) - 1, []
                for length in range(1, DEPTH + 2):
                    ends = np.flatnonzero(place >= length - 1)
                    keys = hashed[length - 1][ends - length + 1]
                    if len(model.keys):
                        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
                        found = model.keys[at] == keys
                        values[ends[found]] += model.values[at[found]]
                        ends, keys = ends[~found], keys[~found]
                    use = passes(model.rare, keys)
                    rare.append((owner[ends[use]], keys[use]))
                owners, keys = (np.concatenate(x) for x in zip(*rare, strict=True))
                runs = lists(keys[np.argsort(owners, kind="stable")].view(np.int64),
                             np.bincount(owners, minlength=len(words)))
                starts = np.flatnonzero(place == 0)
                sums = [np.add.reduceat(x, starts) for x in
                        (values, np.where(frequent, model.base(count), 0.0), frequent.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), part.column("row"),
                     pa.array([len(ws) for ws in words], pa.int64()), *map(pa.array, sums),
                     pa.array([[w for w in ws if w not in known] for ws in words], pa.list_(pa.binary())), runs],
                    ["doc_id", "held_out", "row", "n_tokens", "score", "base_score", "n_known", "rare", "runs"])

    return score


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``held_out`` is a condition on the columns of ``documents``; rows that meet it are scored
    but not learnt from, and null counts as not meeting it. Scores are log10 probabilities of a
    whole text with its end, from the tree and from single words. A null text is empty. Repeated
    rows count, and are scored, one by one. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.monotonically_increasing_id().alias("row"), text_bytes(F.col("text")).alias("bytes"))
    training = rows.filter(~F.col("held_out")).select("bytes")
    vocabulary = stored(spark, training.mapInArrow(_word_counts, "word binary, key long, n long")
                                     .groupBy("word", "key").agg(F.sum("n").alias("n")))
    model, runs = learn(training, vocabulary)
    # Stored, so that the row numbers are the same in both uses.
    scored = stored(spark, rows.mapInArrow(
        _score(spark.sparkContext.broadcast(model)),
        "doc_id long, held_out boolean, row long, n_tokens long, score double, base_score double, "
        "n_known long, rare array<binary>, runs array<long>"))
    rare = scored.select("row", F.explode("rare").alias("word"))
    count = F.coalesce(F.col("n"), F.lit(0))
    seen = count > 0
    log_total = math.log10(model.total + 0.1 * (model.distinct + 1))
    single = F.when(seen, F.log10(count / F.lit(model.total)) + math.log10(1 - model.unseen)
                    ).otherwise(math.log10(model.unseen))
    looked_up = stored(spark, rare.join(vocabulary.filter(F.col("n") < SHARE * model.total), "word", "left")
                 .groupBy(F.col("row").alias("_row"))
                 .agg(F.sum(single).alias("_score"), F.sum(F.log10(count + 0.1) - log_total).alias("_base"),
                      F.count_if(seen).alias("_known")))

    in_context = stored(spark, scored.select("row", F.explode("runs").alias("key")).join(runs, "key")
                  .groupBy(F.col("row").alias("_of")).agg(F.sum("value").alias("_context")))

    def with_rare(name: str, extra: str):
        return (F.col(name) + F.coalesce(F.col(extra), F.lit(0))).alias(name)

    return scored.drop("rare", "runs").join(looked_up, F.col("row") == F.col("_row"), "left").join(
        in_context, F.col("row") == F.col("_of"), "left").select(
        "doc_id", "held_out", "n_tokens", with_rare("n_known", "_known"),
        F.lit(model.total if model.distinct else 0).cast("long").alias("train_tokens"),
        with_rare("base_score", "_base"),
        (F.col("score") + F.coalesce("_score", F.lit(0)) + F.coalesce("_context", F.lit(0))).alias("score"))
