"""Token counts of texts under a byte-level BPE vocabulary, without making the tokens.

Each piece of a text starts as a linked list of bytes. A heap yields the adjacent pair with the
lowest rank, which is merged, until no pair can be merged. The count is the number of bytes
minus the number of merges.
"""

from __future__ import annotations

import heapq
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.pretokens import Vocabulary, pieces, share_vocabulary, vocabulary
from wattline.llm.text import arrow_map


def merged_length(piece: bytes, vocab: Vocabulary) -> int:
    """The number of tokens of one piece."""
    ids = [vocab.byte_ids[b] for b in piece]
    size = count = len(ids)
    pairs = vocab.pairs
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [pairs[key][0] << 32 | i for i in range(size - 1)
            if (key := ids[i] << 32 | ids[i + 1]) in pairs]
    heapq.heapify(heap)
    while heap:
        rank, at = divmod(heapq.heappop(heap), 1 << 32)
        gone = after[at]
        if gone >= size or ids[at] < 0:
            continue
        merge = pairs.get(ids[at] << 32 | ids[gone])
        if merge is None or merge[0] != rank:
            continue  # an earlier merge has changed this pair
        ids[at], ids[gone] = merge[1], -1
        count -= 1
        follower = after[at] = after[gone]
        if follower < size:
            before[follower] = at
            if (found := pairs.get(ids[at] << 32 | ids[follower])):
                heapq.heappush(heap, found[0] << 32 | at)
        previous = before[at]
        if previous >= 0 and (found := pairs.get(ids[previous] << 32 | ids[at])):
            heapq.heappush(heap, found[0] << 32 | previous)
    return count


class PieceLengths(dict):
    """Token counts by piece, each computed once while it stays in this bounded cache."""

    LIMIT = 500_000

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab

    def __missing__(self, piece: str) -> int:
        count = merged_length(piece.encode("utf-8"), self.vocab)
        if len(piece) <= 64:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = count
        return count


@cache
def _lengths(content: str) -> PieceLengths:
    return PieceLengths(vocabulary(content))


def text_length(text: str, lengths: PieceLengths) -> int:
    """The number of tokens of a whole text; special strings count as one token each."""
    stretches, specials = lengths.vocab.segments(text)
    return len(specials) + sum(sum(map(lengths.__getitem__, pieces(s))) for s in stretches)


def token_counts(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and whether n_tokens is over ``limit``.

    Rows are independent: repeated rows and null ids stay as they are, and other columns are
    ignored. A null or empty text has no bytes and no tokens.
    """
    shared = share_vocabulary(documents.sparkSession, vocabulary_path)

    def count(batch):
        lengths = _lengths(shared.value)
        texts = batch.column("text").to_pylist()
        return {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": [text_length(t, lengths) for t in texts]}

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"),
                            F.octet_length(text).cast("long").alias("n_bytes"))
    counted = arrow_map(rows, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
