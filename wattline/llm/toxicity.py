"""Toxicity scores from weak supervision.

Cues are words and word beginnings that labelled toxic documents hold far more often than
clean ones. They are dealt out to many voters: lexicon voters look for words, pattern voters for
beginnings. A generative model with a hidden class estimates from the votes alone how often each
voter fires on toxic and on clean documents, and how far voters agree beyond what the class
explains. Its posterior labels train a linear classifier over the cues, which scores every
document. The given labels find the cues, tell how many documents are toxic, and
set the scale of the scores.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import arrow_map, lists, text_bytes, windows, word_hashes
from wattline.plans.storage import reliable_checkpoint
from wattline.sources.workbook import ship_package

#: At most so many labelled documents are learnt from, those with the smallest hashes of ids.
SAMPLE_ROWS = 12_000
#: In how many toxic documents a cue must occur.
LEAST_TOXIC = 3
#: How many times more frequent a cue must be in toxic documents, and the least G statistic. A
#: million words are tried, so that evidence of one in a million is found by chance.
LEAST_RATIO, LEAST_EVIDENCE = 6.0, 24.0
#: Lengths of the word beginnings that pattern voters know.
BEGINNINGS = (4, 5, 6)
VOTERS = 8
#: The label model is trusted no further than this.
MOST_CERTAIN = 0.99


_MARKS = string.punctuation.encode()


def word_cues(word: bytes) -> list[bytes]:
    """The cues of one word: itself and its beginnings, marked by a star."""
    word = word.strip(_MARKS)
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) > n)] if len(word) > 2 else []


class CuesOfWords(dict):
    """The numbers of the known cues by word, each found once while it stays in this cache."""

    LIMIT = 500_000

    def __init__(self, cues: dict[bytes, int]):
        super().__init__()
        self.cues = cues

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = tuple(self.cues[c] for c in word_cues(word) if c in self.cues)
        return found

    def of(self, text: bytes) -> Counter[int]:
        """How often each known cue occurs in a text; one more number stands for any cue at all."""
        found = Counter(i for found in map(self.__getitem__, text.lower().split()) if found for i in found)
        if found:
            found[len(self.cues)] = 1
        return found


@dataclass
class Classifier:
    """Weights of the cues, and of having any, for the logarithm of their counts; and the bias."""

    cues: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def finder(self) -> CuesOfWords:
        if "_finder" not in self.__dict__:
            self._finder = CuesOfWords(self.cues)
        return self._finder

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_finder"}

    def score(self, text: bytes) -> float:
        found = self.finder().of(text)
        sum_ = self.bias + sum(self.weights[i] * np.log1p(n) for i, n in found.items())
        return float(1 / (1 + np.exp(-np.clip(sum_, -40, 40))))


def _likeness(batch: pa.RecordBatch) -> dict:
    """The smallest hash of three neighbouring words, which near copies mostly share."""
    hashes = [windows(word_hashes().of(t.lower().split()), 3) for t in batch.column("bytes").to_pylist()]
    least = np.array([h.min() if len(h) else 0 for h in hashes], dtype=np.uint64).view(np.int64)
    return {n: batch.column(n) for n in ("_id", "toxic", "bytes")} | {"likeness": least}


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("bytes"), batch.column("toxic").to_pylist(), strict=True):
            cues = {c for w in set(text.as_py().lower().split()) for c in word_cues(w)}
            (toxic if label else clean).update(cues)
    cues = list(toxic | clean)
    yield pa.RecordBatch.from_arrays(
        [pa.array(cues, pa.binary()), pa.array([toxic[c] for c in cues], pa.int64()),
         pa.array([clean[c] for c in cues], pa.int64())], ["cue", "toxic", "clean"])


def _with_share(odds: np.ndarray, share: float) -> np.ndarray:
    """Probabilities from log odds, all shifted alike so that their mean is ``share``."""
    low, high = -60.0, 60.0
    for _ in range(40):
        shift = (low + high) / 2
        found = 1 / (1 + np.exp(-np.clip(odds + shift, -30, 30)))
        low, high = (shift, high) if found.mean() < share else (low, shift)
    return found


def voter_posteriors(votes: np.ndarray, share: float, rounds: int = 200) -> np.ndarray:
    """Each document's probability of being toxic under the generative label model.

    ``votes`` has a row per document and a column per voter, 1 where the voter fires; ``share``
    is how many documents are toxic. EM estimates each voter's rates under both classes, from a
    start where more votes mean toxic. Voters whose residuals correlate share their weight, so
    that agreement for a common reason counts once.
    """
    posterior = np.clip(votes.mean(axis=1) * 4, 0.02, 0.98)
    for _ in range(rounds):
        on = np.array([posterior, 1 - posterior])
        rates = np.clip((on @ votes + 0.5) / (on.sum(axis=1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        residual = votes - on.T @ rates
        residual /= residual.std(axis=0) + 1e-9
        agreement = np.maximum(residual.T @ residual / len(votes), 0)
        weight = 1 / np.maximum(agreement.sum(axis=1), 1)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        updated = _with_share(votes @ (weight * fires) + (1 - votes) @ (weight * silent), share)
        if np.abs(updated - posterior).max() < 1e-6:
            break
        posterior = updated
    return posterior


def scale_to_labels(scores: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """The factor and the shift that make log odds fit the labels best; the factor stays near 1."""
    found = np.array([1.0, 0.0])
    inputs = np.column_stack([scores, np.ones(len(scores))])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (chance - labels) + found - (1, 0)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2)
        found = found - np.linalg.solve(curve, slope)
    return found[0], found[1]


def fit_linear(row: np.ndarray, cue: np.ndarray, value: np.ndarray, target: np.ndarray,
               cues: int, rounds: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by accelerated gradient steps with a small penalty."""
    n = len(target)
    weights, bias, speed, bias_speed = np.zeros(cues), -2.0, np.zeros(cues), 0.0
    # The curvature along a cue is at most a quarter of its summed squares; steps follow it.
    norms = np.bincount(row, value ** 2, n)
    scale = 0.25 * np.bincount(cue, value ** 2 * np.sqrt(norms[row] + 1), cues) + 0.05
    for _ in range(rounds):
        score = np.bincount(row, weights[cue] * value, n) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        speed = 0.9 * speed - 0.3 * (np.bincount(cue, error[row] * value, cues) + 0.02 * weights) / scale
        bias_speed = 0.9 * bias_speed - 0.3 * error.sum() / (0.25 * n + 1)
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def learn(documents: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from ``labels`` (doc_id, toxic) of ``documents``; rows with null do not count."""
    spark = documents.sparkSession
    ship_package(spark)
    # SAMPLE_ROWS ids bound what is broadcast.
    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").cast("long").alias("_id"), (F.col("toxic") == 1).alias("toxic"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS))
    sample = documents.select(F.col("doc_id").cast("long").alias("_id"),
                              text_bytes(F.col("text")).alias("bytes")).join(F.broadcast(chosen), "_id")
    # Copies of one text would make cues of all its words, so that each kind of text counts once.
    sample = reliable_checkpoint(spark, arrow_map(
        sample.select("_id", "toxic", "bytes"), _likeness,
        "_id long, toxic boolean, bytes binary, likeness long").dropDuplicates(["toxic", "likeness"]))
    toxic, rows = sample.agg(F.count_if("toxic"), F.count("*")).first()
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (rows - toxic + 1))
    both, share = F.col("toxic") + F.col("clean"), toxic / max(rows, 1)
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(
                        F.col("clean") / (both * (1 - share)))).otherwise(0.0))
    found = (sample.select("bytes", "toxic").mapInArrow(_count_cues, "cue binary, toxic long, clean long")
             .groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= LEAST_TOXIC) & (ratio >= LEAST_RATIO))
             .filter(evidence >= LEAST_EVIDENCE).orderBy(F.desc(evidence), "cue").toArrow())
    names = found["cue"].to_pylist()
    cues = {c: i for i, c in enumerate(names)}
    if not cues:  # nothing tells toxic documents apart
        return Classifier({}, np.zeros(1), -4.0)

    finder = spark.sparkContext.broadcast(Classifier(cues, np.zeros(len(cues) + 1), 0.0))

    def features(batch: pa.RecordBatch) -> dict:
        counts = [finder.value.finder().of(t) for t in batch.column("bytes").to_pylist()]
        sizes = [len(c) for c in counts]
        return {"toxic": batch.column("toxic"),
                "cue": lists(np.array([i for c in counts for i in c], dtype=np.int32), sizes),
                "n": lists(np.array([n for c in counts for n in c.values()], dtype=np.int32), sizes)}

    table = arrow_map(sample.orderBy("_id"), features, "toxic boolean, cue array<int>, n array<int>").toArrow()
    given = table["toxic"].to_numpy().astype(bool)
    per_row = table["cue"].to_pylist()
    row = np.repeat(np.arange(len(given)), [len(x) for x in per_row])
    cue = np.array([i for x in per_row for i in x], dtype=np.int64)
    value = np.log1p(np.array([n for x in table["n"].to_pylist() for n in x], dtype=np.float64))
    # Strong and weak cues are dealt out evenly, words and beginnings to voters of their own.
    voter = np.array([i % VOTERS + (VOTERS if c.endswith(b"*") else 0) for i, c in enumerate(names)])
    votes = np.zeros((len(given), 2 * VOTERS))
    single = cue < len(cues)
    votes[row[single], voter[cue[single]]] = 1
    target = np.clip(voter_posteriors(votes, given.mean()), 1 - MOST_CERTAIN, MOST_CERTAIN)
    weights, bias = fit_linear(row, cue, value, target, len(cues) + 1)
    factor, shift = scale_to_labels(np.bincount(row, weights[cue] * value, len(given)) + bias, given)
    return Classifier(cues, factor * weights, factor * bias + shift)


def _score(model: Broadcast):
    def score(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "score": np.array([model.value.score(t) for t in batch.column("bytes").to_pylist()],
                                  dtype=np.float64)}
    return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: Column,
                    threshold: float = 0.7) -> DataFrame:
    """Per row: doc_id, held_out, score (0 to 1) and predicted, 1 from ``threshold`` on.

    Labels of ids that meet ``held_out``, a condition on doc_id, are never learnt from; null
    counts as not meeting it. Only the text enters a score. A null or empty text has no cues and
    gets the lowest score. Rows are scored one by one; other columns are ignored. Without toxic
    labels every document is taken for clean.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = learn(documents, labels.filter(~held_out))
    rows = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"),
                            text_bytes(F.col("text")).alias("bytes"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return arrow_map(rows, _score(shared), "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
