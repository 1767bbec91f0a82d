"""Removal of passages that occur in earlier documents, sentence by sentence.

Every run of RUN neighbouring sentences gets a hash; where sentences are short, as in lists and
verse, a run takes more of them. A join over all documents finds the first place of each run; the
sentences of any later place are removed. A passage that many documents share is therefore kept
once, whatever surrounds it.
"""

from __future__ import annotations

import re
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import arrow_map, text_bytes
from wattline.plans.storage import reliable_checkpoint

#: Least sentences in a run.
RUN = 3
#: Least words in a run; fewer say too little to be called repeated, unless they are a whole text.
LEAST_WORDS = 12
#: A sentence with more words counts as several, none of them longer than this.
LONGEST = 16

#: Where a sentence ends: closing marks before white space, wide closing marks, line ends.
_END = re.compile(rb"[.!?]+[\x20\x09-\x0D]+|(?:\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)+|[\r\n]+")


def cuts(words: list[bytes]) -> list[int]:
    """Where a long sentence is cut: word indexes, chosen by the words around them alone.

    Of any LONGEST - 1 neighbouring places, the one whose two words have the least hash is a cut.
    Equal passages are thus cut alike, whatever precedes them.
    """
    hashes = list(map(crc32, words[1:], map(crc32, words)))
    reach, found, at = LONGEST - 1, [], -1
    while True:
        ahead = hashes[at + 1:at + 1 + reach]
        lower = next((i for i, h in enumerate(ahead) if h < hashes[at]), None) if at >= 0 else None
        if lower is None:
            if len(ahead) < reach:
                return found
            lower = reach - 1 - ahead[::-1].index(min(ahead))
        at += 1 + lower
        if at:
            found.append(at)


def sentences(text: bytes) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, words) of the sentences of a text; together they cover it."""
    found, start = [], 0
    ends = [m.end() for m in _END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    for end in ends:
        words = text[start:end].split()
        if len(words) > LONGEST:
            done = 0
            for cut in cuts(words):
                at = start
                for word in words[done:cut]:
                    at = text.index(word, at) + len(word)
                at = text.index(words[cut], at)
                found.append((start, at, words[done:cut]))
                start, done = at, cut
            words = words[done:]
        if words or end == len(text) and not found:
            found.append((start, end, words))
        elif found:
            found[-1] = (found[-1][0], end, found[-1][2])  # white space joins what precedes it
        else:
            continue  # or, at the start of a text, what follows
        start = end
    return found


def runs(text: bytes) -> list[tuple[int, int, bytes]]:
    """(index of the first sentence, number of sentences, hash) of every run.

    From each sentence on, and back from each, a run takes as many sentences as it needs to have
    RUN of them and LEAST_WORDS words. So runs cover every sentence of any passage that holds
    one. A text too short for a run is one by itself.
    """
    parts = [words for _, _, words in sentences(text)]
    upto = [0, *accumulate(map(len, parts))]
    if not upto[-1]:
        return []
    spans, end, start = set(), 0, 0
    for i in range(len(parts)):
        while end <= len(parts) and (end < i + RUN or upto[end] - upto[i] < LEAST_WORDS):
            end += 1
        if end > len(parts):
            break
        spans.add((i, end))
    for end in range(RUN, len(parts) + 1):
        while start + 1 <= end - RUN and upto[end] - upto[start + 1] >= LEAST_WORDS:
            start += 1
        if upto[end] - upto[start] >= LEAST_WORDS:
            spans.add((start, end))
    joined = [b" ".join(words) for words in parts]
    return [(i, end - i, xxhash.xxh3_128_digest(b" ".join(joined[i:end])))
            for i, end in sorted(spans or {(0, len(parts))})]


def without(text: bytes, places: list[dict]) -> tuple[bytes, int]:
    """``text`` less the sentences of the runs at ``places``, and their number."""
    gone = {i for p in places for i in range(p["at"], p["at"] + p["size"])}
    kept = [text[a:b] for i, (a, b, _) in enumerate(sentences(text)) if i not in gone]
    return b"".join(kept), len(gone)


def _extract(batch: pa.RecordBatch) -> dict:
    found = [runs(t) for t in batch.column("bytes").to_pylist()]
    sizes = [len(x) for x in found]
    halves = np.frombuffer(b"".join(h for x in found for _, _, h in x), dtype=np.int64)
    owner = np.repeat(np.arange(len(found)), sizes)
    return {"doc_id": batch.column("doc_id").take(pa.array(owner)),
            "row": batch.column("row").take(pa.array(owner)),
            "at": np.array([i for x in found for i, _, _ in x], dtype=np.int32),
            "size": np.array([n for x in found for _, n, _ in x], dtype=np.int32),
            "high": halves[::2], "low": halves[1::2]}


def _cut(batch: pa.RecordBatch) -> dict:
    cut = [without(t, places) if places else (t, 0) for t, places in
           zip(batch.column("bytes").to_pylist(), batch.column("places").to_pylist(), strict=True)]
    return {"doc_id": batch.column("doc_id"),
            "text": pa.array([t.decode("utf-8", "replace") for t, _ in cut], pa.string()),
            "removed_sentences": np.array([n for _, n in cut], dtype=np.int32)}


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, ``text`` without repeated passages, and removed_sentences.

    The first place of a run is the one with the smallest doc_id, then the earliest in the
    text; a null id comes first. Later places count in the same document too. Rows that repeat
    both id and text are one document: what stays in one stays in all. A null text becomes
    empty, and so does a text whose runs all occur earlier. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"),
                            text_bytes(F.col("text")).alias("bytes"))
    places = reliable_checkpoint(spark, arrow_map(
        rows, _extract, "doc_id long, row long, at int, size int, high long, low long"))
    place = F.struct("doc_id", "row", "at")
    repeated = reliable_checkpoint(spark, places.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last").drop("last"))
    later = (places.join(repeated, ["high", "low"]).filter(place != F.col("first"))
             .groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row"))
             .agg(F.collect_list(F.struct("at", "size")).alias("places")))
    marked = rows.join(later, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("row") == F.col("_row")), "left")
    return arrow_map(marked.select("doc_id", "bytes", "places"), _cut,
                     "doc_id long, text string, removed_sentences int")
