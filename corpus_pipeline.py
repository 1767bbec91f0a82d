"""The corpus pipeline: from raw documents to token ids, one stage after another.

Every stage reads what the one before it has written as Parquet, so a run that loses executors
rereads finished stages instead of computing them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe_codec, exact_dedup, mixing, near_copies, quality
from wattline.llm.queries import table, vocabulary_path
from wattline.plans.storage import reliable_checkpoint

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words, or more."""
    return near_copies.drop_near_copies(docs, width=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text decoded from them."""
    encoded = bpe_codec.encode(docs, vocabulary_path())
    decoded = bpe_codec.decode(encoded.withColumn("token_ids", F.col("ids")), vocabulary_path())
    return decoded.withColumnRenamed("token_ids", "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("similar_texts", similar_texts),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(spark, stage(spark, docs, folder))
    return docs
