"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot i belongs to the source in whose
stretch of the cumulative target weights the point frac(i * golden ratio) falls, so that every
run of slots is close to the weights. The documents of a source, in random order, form blocks
of a slot's size; the source's n-th slot takes its block n modulo the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.text import packed
from wattline.plans.storage import reliable_checkpoint

GOLDEN = 0.6180339887498949
#: No document is taken more often than this.
MOST_REPEATS = 3
#: Rows in one window of a running sum or rank, about; larger sources are cut into such groups.
GROUP_ROWS = 2_000


def word_count(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words that the mix takes of each.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total of all
    sizes. A target stops at MOST_REPEATS times its source's size, and what is over goes to
    the others by weight. A source is full when its capacity per weight is at most the words
    per weight that are left once all sources with less capacity per weight are full; sorted
    by that ratio, running sums find them without repeated rounds.
    """
    # One row per source from here on; ranks over sources need one order of all of them.
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double")
    capacity = F.col("source_size") * float(MOST_REPEATS)
    ranked = sources.withColumns({"weight": weight, "capacity": capacity})
    before = everything.orderBy(F.col("capacity") / F.col("weight"), F.col("source").isNull(),
                                F.col("source").cast("binary")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(before),
                                                              F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before),
                                                                F.lit(0.0))
    share = ranked.withColumn("level", left / weight_left)
    full = F.col("capacity") <= F.col("level") * F.col("weight")
    # Beyond the full ones the level stays what it was at the first source that is not full.
    level = F.min(F.when(~full, F.struct(F.col("capacity") / F.col("weight"),
                                         F.col("level").alias("level")))).over(everything)["level"]
    return (share.withColumns({"full": full, "final": level})
            .withColumn("target", F.when(F.col("full"), F.col("capacity"))
                        .otherwise(F.col("final") * F.col("weight")))
            .select("source", "source_size", "target"))


def _running(rows: DataFrame, keys: list[str], group: str, order: list[str], value: Column,
             name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows before, within ``keys``.

    ``group`` must rise with ``order``. Sums run inside each group, and each group starts from
    the sum of the groups before it, so one hot key is spread over its groups.
    """
    sums = rows.groupBy(*keys, group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(k).alias(f"_{k}") for k in [*keys, group]),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, group]]
    inside = Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (within.join(starts, same)
            .withColumn(name, F.col("_within") + F.col("_start"))
            .drop("_within", "_start", *(f"_{k}" for k in [*keys, group])))


def schedule(targets: DataFrame, slots: int, block: int) -> DataFrame:
    """The mix as rows (slot, source, nth): every slot with its source and its rank there.

    Each source covers a stretch of [0, 1) as long as its share of the targets. A grid over
    [0, 1) turns the search for a point's source into an equality join.
    """
    spark = targets.sparkSession
    everything = Window.partitionBy(F.lit(0))
    running = everything.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    total = F.sum("target").over(everything)
    cells = 4 * targets.count() + 1
    stretches = (targets.filter("target > 0")
                 .withColumns({"high": F.sum("target").over(running) / total,
                               "low": (F.sum("target").over(running) - F.col("target")) / total})
                 .withColumn("cell", F.explode(F.sequence(
                     F.floor(F.col("low") * cells).cast("long"),
                     F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)).cast("long")))))
    # The high end of the last stretch may round to just below 1.
    last = F.col("high") >= 1 - 1e-12
    points = spark.range(slots).select(
        F.col("id").alias("slot"), ((F.col("id") + 1) * F.lit(GOLDEN) % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells).cast("long"))
    placed = (points.join(stretches, "cell")
              .filter((F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | last))
              .select("slot", "source", F.floor(F.col("slot") / GROUP_ROWS).alias("part")))
    return _running(placed, ["source"], "part", ["slot"], F.lit(1), "nth").drop("part")


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per row: doc_id, size, source_size, target and taken, the words that the mix takes.

    Where a block ends inside a document, the block takes the document's words up to there.
    Repeated rows count and are taken one by one; null ids are allowed; a document without
    words is never taken. Equal input gives equal output, whatever its partitions. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    sized = reliable_checkpoint(spark, documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("shuffled")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    targets = reliable_checkpoint(spark, source_targets(sources, weights))
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, words // max(1, 4 * rows))
    slots = round(words / block)

    parts = max(1, rows // GROUP_ROWS)
    # The top bits of the hash, so that groups follow its order.
    part = F.floor((F.shiftright("shuffled", 32) + (1 << 31)) * parts / (1 << 32))
    placed = _running(sized.withColumn("part", part), ["source"], "part",
                      ["shuffled", "doc_id", "size"], F.col("size"), "start")
    sizes = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = placed.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    blocks = F.ceil(F.col("source_size") / block)
    times = (schedule(targets, slots, block)
             .join(sizes, F.col("source").eqNullSafe(F.col("_source")))
             .groupBy("source", (F.col("nth") % blocks).alias("block")).count()
             .select(F.col("source").alias("_source"), F.col("block").alias("_block"),
                     F.least("count", F.lit(MOST_REPEATS)).alias("times")))
    end = F.col("start") + F.col("size")
    covered = placed.filter("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    overlap = (F.least(end, (F.col("block") + 1) * block)
               - F.greatest(F.col("start"), F.col("block") * block))
    taken = (covered.join(times, F.col("source").eqNullSafe(F.col("_source"))
                          & (F.col("block") == F.col("_block")), "left")
             .groupBy("doc_id", "shuffled", "source", "start", "size", "source_size", "target")
             .agg(F.coalesce(F.sum(overlap * F.col("times")), F.lit(0)).alias("taken")))
    empty = placed.filter("size = 0").withColumn("taken", F.lit(0))
    return taken.unionByName(empty, allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long"), "source", "shuffled")


def repeat_by_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, with all their columns.

    Only whole documents are taken: as often as their words are on average, rounded.
    """
    taken = mix(documents, weights).filter("taken > 0").groupBy(
        F.col("doc_id").alias("_id"), F.col("shuffled").alias("_key")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
    taken = reliable_checkpoint(documents.sparkSession, taken.filter("_times > 0"))
    keyed = packed(documents, _own=F.col("doc_id").cast("long"), _hash=F.xxhash64("doc_id", "text"))
    return (keyed.join(taken, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_key")))
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*"))
