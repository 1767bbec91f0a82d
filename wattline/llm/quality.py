"""Quality rules whose cutoffs follow the documents of each language and source.

Each rule compares a ratio of a document (marks, capitals, repeated words or lines) with a
fence above a quantile of the ratio in the document's group. The quantiles come from sketches:
counts of documents in bins that are 2 % wide, relative to the value. Adding counts merges
sketches, which gives the fences of whole languages and of all documents. A group's fence leans
on that of its language as if PRIOR documents came from there, and the language's on that of all
documents. Documents that fail the fixed base rules are not counted.
"""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattline.llm.text import arrow_map, packed, text_bytes, windows, word_hashes
from wattline.plans.storage import reliable_checkpoint

#: Width of a sketch's bins.
GROWTH = math.log(1.02)
#: For each ratio: a low and a high quantile, how many times their distance the fence lies above
#: the high one, and an allowance for groups whose documents are all alike. Every text has marks
#: and capitals, so quartiles tell what is usual; most have no repeats, so a high quantile must.
RULES = {"marks_per_byte": (0.25, 0.75, 6.0, 0.02), "capitals_per_byte": (0.25, 0.75, 6.0, 0.02),
         "repeated_words": (0.5, 0.99, 1.0, 0.1), "repeated_lines": (0.5, 0.99, 1.0, 0.2)}
#: The weight, in documents, of the larger group's fence in a group's own.
PRIOR = 20
REPEAT_WIDTH = 8

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, n_lines long, n_capitals long, n_marks long, n_bytes long")

_SIGNS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_MARKS = np.isin(np.arange(256), list(string.punctuation.encode()))
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_STARTS = (np.arange(256) & 0xC0) != 0x80


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WIDTH) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more."""
    runs = windows(hashes, width)
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    again = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of METRICS for one text."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(counts[_STARTS & ~_WHITE].sum()), int(counts[_SIGNS].sum()),
            len(lines) - len(set(lines)), repeated_words(word_hashes().of(words)), len(lines),
            int(counts[_CAPITALS].sum()), int(counts[_MARKS].sum()), int(counts[~_WHITE].sum()))


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` with the counts of METRICS, in a struct ``_metrics``, in place of ``_bytes``."""
    kept = [f for f in rows.schema if f.name != "_bytes"]
    names = [field.split()[0] for field in METRICS.split(", ")]

    def work(batch):
        values = np.array([measure(t) for t in batch.column("_bytes").to_pylist()], dtype=np.int64)
        return ({f.name: batch.column(f.name) for f in kept}
                | dict(zip(names, values.reshape(-1, len(names)).T.copy(), strict=True)))

    schema = StructType([*kept, *(StructField(n, LongType()) for n in names)])
    return arrow_map(rows.select(*(f.name for f in kept), "_bytes"), work, schema).select(
        *(f.name for f in kept), F.struct(*names).alias("_metrics"))


def _ratio(name: str):
    m, per = "_metrics.", {"marks_per_byte": ("n_marks", "n_bytes"),
                           "capitals_per_byte": ("n_capitals", "n_bytes"),
                           "repeated_words": ("n_repeat_words", "n_words"),
                           "repeated_lines": ("n_dup_lines", "n_lines")}[name]
    return F.col(m + per[0]) / F.greatest(F.col(m + per[1]), F.lit(1))


def fails_base():
    """Whether a document is too short or mostly repeats itself, in any group."""
    m = F.col("_metrics")
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def sketches(metrics: DataFrame) -> DataFrame:
    """Rows (lang, source, rule, value, n): the documents of a group in each bin of a ratio."""
    ratios = F.create_map(*(x for name in RULES for x in (F.lit(name), _ratio(name))))
    rows = metrics.filter(~fails_base()).select("lang", "source", F.explode(ratios).alias("rule", "ratio"))
    bin_ = F.when(F.col("ratio") > 0, F.ceil(F.log("ratio") / GROWTH))
    value = F.coalesce(F.exp(bin_ * GROWTH), F.lit(0.0))
    return rows.groupBy("lang", "source", "rule", value.alias("value")).agg(F.count("*").alias("n"))


def _fences(bins: DataFrame, keys: list[str]) -> DataFrame:
    """The fence of each rule for the groups of ``keys``, from their merged sketches."""
    merged = bins.groupBy(*keys, "rule", "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "rule")
    upto = merged.withColumns({"upto": F.sum("n").over(group.orderBy("value")),
                               "all": F.sum("n").over(group)})
    setting = F.create_map(*(x for rule, values in RULES.items()
                             for x in (F.lit(rule), F.array(*map(F.lit, values)))))[F.col("rule")]
    found = upto.withColumn("_set", setting)
    low, high = (F.min(F.when(F.col("upto") >= F.col("_set")[i] * F.col("all"), F.col("value")))
                 for i in (0, 1))
    return (found.groupBy(*keys, "rule", "_set")
            .agg(low.alias("low"), high.alias("high"), F.first("all").alias("documents"))
            .select(*keys, "rule", "documents",
                    (F.col("high") + F.col("_set")[2] * (F.col("high") - F.col("low")) + F.col("_set")[3])
                    .alias("fence")))


def _leaning(fence: str, documents: str, larger):
    """A group's fence drawn towards that of a larger group, less so the more documents it has."""
    return (F.col(fence) * F.col(documents) + larger * PRIOR) / (F.col(documents) + PRIOR)


def cutoffs(metrics: DataFrame) -> DataFrame:
    """One row (lang, source, fences) per group, ``fences`` being a map from rule to cutoff."""
    bins = reliable_checkpoint(metrics.sparkSession, sketches(metrics))
    own = _fences(bins, ["lang", "source"])
    by_lang = _fences(bins, ["lang"]).select(F.col("lang").alias("_lang"), F.col("rule").alias("_rule"),
                                             F.col("documents").alias("_documents"),
                                             F.col("fence").alias("_fence"))
    overall = _fences(bins, []).select(F.col("rule").alias("_all_rule"), F.col("fence").alias("_all"))
    fence = _leaning("fence", "documents", _leaning("_fence", "_documents", F.col("_all")))
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))
                     & (F.col("rule") == F.col("_rule")))
            .join(F.broadcast(overall), F.col("rule") == F.col("_all_rule"))  # a row for each rule
            .groupBy("lang", "source")
            .agg(F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias("fences")))


def judged(metrics: DataFrame, fences: DataFrame) -> DataFrame:
    """``metrics`` with ``_base_failed`` and ``_kept``, each row held against its group's fences."""
    groups = fences.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "fences")
    base = fails_base()
    within = [_ratio(name) <= F.col("fences")[name] for name in RULES]
    verdict = within[0]
    for rule in within[1:]:
        verdict &= rule
    return (metrics.join(groups, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumns({"_base_failed": base, "_kept": ~base & verdict})
            .drop("_lang", "_source", "fences"))


def quality_report(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, the counts behind the rules, base_failed and kept.

    A document fails the base rules with fewer than 20 words or with more than 30 % of its
    words in repeated runs. A null text has no words and fails. Null languages and sources are
    groups of their own; repeated rows are judged one by one; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "lang", "source",
                            text_bytes(F.col("text")).alias("_bytes"))
    metrics = reliable_checkpoint(documents.sparkSession, measured(rows))
    return judged(metrics, cutoffs(metrics)).select(
        "doc_id", "_metrics.n_words", "_metrics.word_chars", "_metrics.n_symbols",
        "_metrics.n_dup_lines", "_metrics.n_repeat_words",
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns.

    A first pass gathers the sketches; a second measures again and filters in place, so that no
    text is shuffled.
    """
    rows = packed(documents, lang=F.col("lang"), source=F.col("source"), _bytes=text_bytes(F.col("text")))
    groups = reliable_checkpoint(documents.sparkSession, cutoffs(measured(rows.drop("_doc"))))
    return judged(measured(rows), groups).filter("_kept").select("_doc.*")
