"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is what BPE gives for its bytes exactly when BPE keeps every two
neighbours apart. So each prefix of a piece has one possible last token: the one that ends
there and is compatible with the last token of the prefix before it. An automaton over the
vocabulary finds the tokens that end at each byte, longest first. Following the last tokens
back from the end gives the encoding.
"""

from __future__ import annotations

from array import array
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.pretokens import Vocabulary, pieces, share_vocabulary, vocabulary
from wattline.llm.text import arrow_map, lists

FOREVER = 1 << 31


class Encoder(dict):
    """Token ids (32-bit, as bytes) by piece, each encoded once while in this bounded cache."""

    LIMIT = 500_000

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab
        self.parts = {}
        for pair, (rank, token) in vocab.pairs.items():
            self.parts.setdefault(token, (rank, pair >> 32, pair & 0xFFFFFFFF))
        self.matches = ahocorasick.Automaton()
        for token in {*self.parts, *vocab.byte_ids}:
            text = vocab.tokens[token]
            self.matches.add_word(text.decode("latin-1"), (len(text), token))
        self.matches.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one end of a token while BPE builds it, with the rank that ends each.

        ``side`` is 1 for the left end and 2 for the right end. The token itself never ends.
        """
        found = self.edges.get((token, side))
        if found is None:
            found, at, until = [], token, FOREVER
            while True:
                found.append((at, until))
                if at not in self.parts:
                    break
                until, at = self.parts[at][0], self.parts[at][side]
            self.edges[token, side] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens apart when their bytes stand side by side.

        It would join a symbol of each if their merge came before both symbols are used up
        inside their own tokens. Among merges of one rank the leftmost comes first.
        """
        pairs = self.vocab.pairs
        answer = not any((merge := pairs.get(a << 32 | b)) and merge[0] < a_end and merge[0] <= b_end
                         for a, a_end in self.edge(left, 2) for b, b_end in self.edge(right, 1))
        if len(self.apart) >= 2 * self.LIMIT:
            self.apart.clear()
        self.apart[left << 32 | right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> bytes:
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 1)
        known = self.apart.get
        for end, match in self.matches.iter(piece.decode("latin-1")):
            if last[end + 1] is None:
                length, token = match
                if length <= end:
                    before = last[end + 1 - length][1]
                    apart = known(before << 32 | token)
                    if not (self.compatible(before, token) if apart is None else apart):
                        continue
                last[end + 1] = match
        ids, at = [], len(piece)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return array("i", reversed(ids)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode("utf-8"))
        if len(piece) <= 64:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> array:
        """The ids of a whole text; special strings in it become their own tokens."""
        stretches, specials = self.vocab.segments(text)
        ids = array("i")
        for k, stretch in enumerate(stretches):
            if k:
                ids.append(specials[k - 1])
            ids.frombytes(b"".join(map(self.__getitem__, pieces(stretch))))
        return ids


@cache
def encoder(content: str) -> Encoder:
    return Encoder(vocabulary(content))


@cache
def token_bytes(content: str) -> pa.LargeBinaryArray:
    """The bytes of every token, by id."""
    tokens = vocabulary(content).tokens
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def decode_lists(ids: pa.ListArray, tokens: pa.LargeBinaryArray) -> list[str]:
    """The text of every list of ids; a null list gives an empty text."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    if not len(ends) or not ends[-1]:
        return [""] * len(ends)
    # The tokens of all lists lie end to end in one buffer, so that a text is one slice of it.
    _, offsets, data = tokens.take(ids.flatten()).buffers()
    cuts = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], ends])].tolist()
    data = memoryview(data)
    return [str(data[a:b], "utf-8", "replace") for a, b in pairwise(cuts)]


def encode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row: doc_id and ``ids``, the token ids of the whole text.

    Rows are independent: repeated rows and null ids stay as they are, and other columns are
    ignored. A null or empty text has no ids.
    """
    shared = share_vocabulary(documents.sparkSession, vocabulary_path)

    def work(batch):
        coder = encoder(shared.value)
        found = [coder.encode(t) for t in batch.column("text").to_pylist()]
        values = np.frombuffer(b"".join(found), dtype=np.int32)
        return {"doc_id": batch.column("doc_id"), "ids": lists(values, [len(x) for x in found])}

    rows = documents.select(F.col("doc_id").cast("long"),
                            F.coalesce("text", F.lit("")).alias("text"))
    return arrow_map(rows, work, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``text``, the decoded text, in place of its column ``ids``.

    Null ids decode to an empty text. Bytes that are not UTF-8 become U+FFFD.
    """
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)
    kept = [f for f in encoded.schema if f.name != "ids"]

    def work(batch):
        texts = decode_lists(batch.column("ids"), token_bytes(shared.value))
        return {f.name: batch.column(f.name) for f in kept} | {"text": pa.array(texts, pa.string())}

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "text string"])
    return arrow_map(encoded.select(*(f.name for f in kept), "ids"), work, schema)
