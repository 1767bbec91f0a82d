"""Words, Arrow batches and hashes that the corpus operators share.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Python's
``bytes.split`` cuts at exactly those bytes and ``bytes.lower`` changes A-Z only, so texts
travel to Python as UTF-8 bytes and are never decoded there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.sources.workbook import ship_package

#: The white space that separates words, as Java and Python patterns write it.
SPACE = r"[\x20\x09-\x0D]"
#: Rows handled at once in a task, so that its memory follows the texts at hand.
CHUNK_ROWS = 512


def text_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def packed(documents: DataFrame, **columns: Column) -> DataFrame:
    """``documents`` as one struct ``_doc`` beside new ``columns``, so that no names can clash.

    ``select("_doc.*")`` gives the table back.
    """
    return documents.select(F.struct("*").alias("_doc"), *(c.alias(n) for n, c in columns.items()))


def arrow_map(rows: DataFrame, work: Callable[[pa.RecordBatch], dict],
              schema: str | StructType) -> DataFrame:
    """``work`` applied to batches of at most CHUNK_ROWS rows; it returns columns by name."""
    ship_package(rows.sparkSession)
    names = schema.names if isinstance(schema, StructType) else [f.split()[0] for f in _fields(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                out = work(batch.slice(start, CHUNK_ROWS))
                yield pa.RecordBatch.from_arrays([_array(out[n]) for n in names], names=names)

    return rows.mapInArrow(run, schema)


def _fields(schema: str) -> list[str]:
    """The top-level fields of a schema text; commas inside <...> or (...) belong to a type."""
    fields, depth = [""], 0
    for c in schema:
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth:
            fields.append("")
        else:
            fields[-1] += c
    return fields


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    """One list per size, cut from ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values))


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it stays in this bounded cache."""

    LIMIT = 150_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


@cache
def word_hashes() -> WordHashes:
    """The hashes that all operators in one Python worker share, so that frequent words are held once."""
    return WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a finalizer with two multiplications)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words; empty if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        out = mix(out + hashes[k:k + count] + np.uint64(k + 1))
    return out
