"""Token ids stored as Parquet files that can be read selectively.

Documents are sorted by id into shards, each a file. A row holds the document's ids, their number
and the position of the first one in its shard. The ids are dictionary-encoded, since a vocabulary
is far smaller than a row group; the sorted and counting columns are delta-encoded. Row groups and
pages are small and have page indexes, so a reader of few documents fetches few pages, and one of
metadata fetches no ids.

The vocabularies this is made for (word BPE) drop white space and encode the pieces of a text one by
one, so each piece is encoded once per worker and its ids are kept for later texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm.text import arrow_map, lists, text_bytes
from wattline.sources.workbook import ship_package

#: The id that ends every document.
END = 1
#: Bytes of a row group and of a page, and the most documents in a page.
ROW_GROUP, PAGE, PAGE_ROWS = 32 << 20, 128 << 10, 500
#: Texts encoded at once; fewer than Spark sends, as their ids take more room than the texts.
BATCH = 256

_LAYOUT = {
    "compression": "zstd", "parquet.block.size": ROW_GROUP, "parquet.page.size": PAGE,
    "parquet.page.row.count.limit": PAGE_ROWS, "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20,
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


# Texts of white space and of ASCII and Latin letters, digits and signs whose composed form is
# their own. The tokenizer splits them into these pieces, which it encodes one by one.
_PLAIN = re.compile("[\t-\r -~¡-¬®-±´-¸º»¿-įı-ɏ]*")
_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class PieceIds(dict):
    """Little-endian 32-bit ids of pieces, each encoded once while it stays in this bounded cache.

    The new pieces of many texts are encoded in one call, and their ids told apart by the mark that
    ends a piece. Words with other characters, or with special tokens, are encoded whole; they are
    kept as bytes, so that no piece is taken for one.
    """

    LIMIT = 500_000
    LONGEST = 64

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        names = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or "(?!)")
        self.ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        for token, i in tokenizer.get_vocab().items():
            self.ends[i] = token.endswith(tokenizer.model.end_of_word_suffix)

    def cut(self, text: bytes) -> list[str | bytes]:
        """The pieces and whole words of a text, in order."""
        plain = lambda part: _PLAIN.fullmatch(part) and not self.special.search(part)
        if plain(whole := text.decode()):
            return _PIECE.findall(whole.lower())
        parts = []
        for word in text.split():
            parts += _PIECE.findall(part.lower()) if plain(part := word.decode()) else [word]
        return parts

    def _add(self, new: set[str | bytes]) -> None:
        pieces = [p for p in new if isinstance(p, str)]
        ids = np.array(self.tokenizer.encode(" ".join(pieces), add_special_tokens=False).ids, dtype="<u4")
        cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
        content = ids.tobytes()
        self.update(zip(pieces, (content[a:b] for a, b in zip([0, *cuts], cuts)), strict=True))
        words = [w for w in new if isinstance(w, bytes)]
        encoded = self.tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
        self.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(words, encoded, strict=True))

    def of(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text."""
        if len(self) > self.LIMIT:
            self.clear()
        cut = [self.cut(t) for t in texts]
        new = {p for own in cut for p in own if p not in self}
        self._add(new)
        found = [b"".join(map(self.__getitem__, own)) for own in cut]
        for p in new:
            if len(p) > self.LONGEST:
                del self[p]
        return found


@cache
def _piece_ids(vocabulary: str) -> PieceIds:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceIds(tokenizer)


def _encoder(vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = _piece_ids(vocabulary.value), 0
        end = np.array([END], dtype="<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                ids = [found + end for found in known.of(batch.column("bytes").to_pylist())]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                starts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("shard"), pa.array(starts), pa.array(sizes),
                     lists(np.frombuffer(b"".join(ids), dtype="<i4"), sizes)],
                    names=["doc_id", "shard", "first", "n_tokens", "ids"])
    return encode


def write_tokens(documents: DataFrame, vocabulary_path: str, folder: str) -> None:
    """Encodes every text and writes the ids, each document ended by ``END``, under ``folder``.

    The vocabulary must drop white space and never join what it separates. A null text is empty.
    A null id sorts first; documents that share an id sort by a hash of their text, then by the
    text. Repeated rows stay. Other columns are ignored. ``folder`` must not exist.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    # Ranges over (id, hash) deal a frequent id, such as null, to several shards.
    order = ("doc_id", "tie", "bytes")
    ranged = (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"),
                               text_bytes(F.col("text")).alias("bytes"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions(*order)
              .select("doc_id", F.spark_partition_id().alias("shard"), "bytes"))
    encoded = ranged.mapInArrow(_encoder(vocabulary), "doc_id long, shard int, first long, n_tokens long, ids array<int>")
    encoded.write.options(**_LAYOUT).parquet(folder)


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, shard, start and n_tokens of every stored document; the ids are not read.

    ``start`` counts the ids of all documents before it.
    """
    return _placed(spark, folder).drop("ids")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with their ids; filters on doc_id skip row groups and pages."""
    return _placed(spark, folder)


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(folder)
    # One row per shard, so one window holds them all.
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(shards), "shard").select(
        "doc_id", "shard", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""
    def work(batch: pa.RecordBatch) -> dict:
        column = batch.column("ids")
        values = memoryview(np.ascontiguousarray(column.values.to_numpy(), dtype="<i4")).cast("B")
        ends = column.offsets.to_numpy() * 4
        return {n: batch.column(n) for n in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())}

    return arrow_map(tokens.select("doc_id", "start", "n_tokens", "ids"), work,
                     "doc_id long, start long, n_tokens long, ids_crc32 long")
