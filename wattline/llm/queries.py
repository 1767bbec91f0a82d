"""Entry points of the corpus operators over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (bpe_codec, exact_dedup, lexical_search, mixing, near_copies, quality,
                          span_dedup, suffix_tree, token_counts, token_store, toxicity, warc, whitening)
from wattline.plans.storage import checkpoint_root, new_run_id

#: The vocabularies that the queries use, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def id_bucket(buckets: int) -> Column:
    """A document's bucket by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary_path())


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, exact copies sharing one."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules and the verdict for every document."""
    return quality.quality_report(table(spark, folder, "documents"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    encoded = bpe_codec.encode(table(spark, folder, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), "ids")
    return bpe_codec.decode(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written as a WARC record and read back through the index."""
    pages = table(spark, folder, "pages")
    archives = warc.new_archive_folder(pages)
    return warc.read_records(warc.write_archives(pages, archives), archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return span_dedup.remove_repeated_passages(table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; one in ten is not learnt from."""
    return suffix_tree.score_texts(table(spark, folder, "documents"), id_bucket(10) == 0)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of one in three are not learnt from."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"),
                                    table(spark, folder, "labels"), id_bucket(3) == 1)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding."""
    rows = whitening.whitened_components(table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from their files."""
    store = f"{checkpoint_root(spark)}/tokens/{new_run_id()}"
    token_store.write_tokens(table(spark, folder, "documents"), vocabulary_path(WORD_VOCABULARY), store)
    return token_store.with_checksums(token_store.read_tokens(spark, store))
