"""Exact duplicates of texts, white space aside, with frequent texts handled apart.

A pass over the texts leaves one small row per document. Misra-Gries counters (Spark's
``freqItems``) then name every digest that holds more than HEAVY_SHARE of the rows. There are
at most a few thousand of them, so their exact winners are broadcast and their rows resolved
where they lie. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.text import packed
from wattline.plans.storage import reliable_checkpoint

#: A digest with more than this share of all rows is heavy; at most 1 / HEAVY_SHARE can be.
HEAVY_SHARE = 0.001
WHITE = " \t\n\u000b\f\r"


def normalised_digest(text: Column) -> Column:
    """SHA-256 of a text without ASCII white space, in hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE, "").cast("binary"), 256)


def exact_groups(documents: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most code points stays, then the one with the smallest
    doc_id; a null id comes last. If that row occurs several times, one copy stays and the
    others count as dropped. Other columns are ignored.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    rank = F.struct((-length).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                    F.col("doc_id").cast("long").alias("doc_id"),
                    F.monotonically_increasing_id().alias("row"))
    rows = documents.select(F.unhex(normalised_digest(F.col("text"))).alias("digest"),
                            rank.alias("rank"))
    rows = reliable_checkpoint(documents.sparkSession, rows)
    best, size = F.min("rank").alias("best"), F.count("*").alias("group_size")

    candidates = (rows.stat.freqItems(["digest"], heavy_share)
                  .select(F.explode("digest_freqItems").alias("digest")))
    heavy = (rows.join(F.broadcast(candidates), "digest", "left_semi")
             .groupBy("digest").agg(best, size))
    heavy = reliable_checkpoint(documents.sparkSession, heavy)
    resolved = rows.join(F.broadcast(heavy), "digest")
    # Tasks find the best of their own rows first, and a join can split what one digest holds.
    light = rows.join(F.broadcast(heavy), "digest", "left_anti")
    others = light.join(light.groupBy("digest").agg(best, size), "digest")
    return resolved.unionByName(others).select(
        F.col("rank.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns.

    The few columns of a decision are joined back, never the texts. Rows that repeat an id
    together with its text are told apart by nothing but their other columns; one of them stays.
    """
    spark, groups = documents.sparkSession, exact_groups(documents)
    dropped = groups.filter(~F.col("kept"))
    # A dropped row that shares id and digest with the row that stays cannot be dropped by key.
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    gone = reliable_checkpoint(spark, dropped.filter(~same_id).select("doc_id", "text_sha256").distinct())
    twice = reliable_checkpoint(spark, dropped.filter(same_id).select("doc_id", "text_sha256").distinct())
    keyed = packed(documents, _id=F.col("doc_id").cast("long"), _digest=normalised_digest(F.col("text")),
                   _length=F.coalesce(F.length("text"), F.lit(0)))

    def match(side: DataFrame) -> Column:
        return (keyed["_id"].eqNullSafe(side["doc_id"])) & (keyed["_digest"] == side["text_sha256"])

    once = keyed.join(gone, match(gone), "left_anti").join(twice, match(twice), "left_anti")
    copies = Window.partitionBy("_id", "_digest").orderBy(F.desc("_length"))
    one_each = (keyed.join(twice, match(twice), "left_semi")
                .withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1"))
    return once.select("_doc").unionByName(one_each.select("_doc")).select("_doc.*")
