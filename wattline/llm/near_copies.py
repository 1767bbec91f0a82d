"""Documents whose sets of word shingles have a high Jaccard similarity: 0.9 or more by default.

1. Documents with equal sets become one node.
2. Under any fixed order of all shingles, similar sets share one of their first few: their
   prefixes. The order puts the rarest shingles first, so that a passage which many texts hold
   is in few prefixes. Nodes whose prefixes meet form a block.
3. In each block a T-occurrence search finds the links: a similar set must occur in T of the
   inverted lists of a node's shingles. DivideSkip merges the short lists through a heap and
   probes the long ones by binary search. The block's hub, the node whose prefix is shared
   most, is looked up first. Nodes linked with it need no search of their own, since every link
   that leads out of its component is found from the other end.

A large block is cut into slices, and its hub is looked up in each. The nodes still apart from
the hub are then looked up in all slices. They are sliced as well, so that each search is bounded.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import components
from wattline.llm.text import arrow_map, lists, mix, packed, text_bytes, windows, word_hashes
from wattline.plans.storage import reliable_checkpoint
from wattline.sources.workbook import ship_package

#: Words in a shingle, unless a caller says otherwise.
WIDTH = 3
#: Similar means 100 * intersection >= percent * union; the percentage unless a caller gives one.
PERCENT = 90
#: Shingles among which a prefix is chosen, in prefix lengths. More of them leave more room to
#: avoid frequent ones, and more to be shuffled.
ROOM = 2.5
#: Shingles held by one search, about.
SLICE = 200_000
#: Up to so many nodes are broadcast to pick their texts; more are joined by a shuffle.
BROADCAST_NODES = 200_000
#: How much more a long list's probe costs than a step of the heap (the factor mu of DivideSkip).
PROBE = 0.0085


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = word_hashes().of(text.lower().split())
    return np.unique(windows(words, min(width, len(words)))) if len(words) else words


def needed(a: int, b: int, percent: int = PERCENT) -> int:
    """The least intersection of similar sets of these sizes."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_choice(values: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """The shingles among which a set's prefix is chosen, and how many of them to leave out.

    Small hashes come before large ones in the order of all shingles, and are ordered by
    frequency among themselves, so only they need to be counted. A set with too few small hashes
    for its prefix goes on with the next larger ones.
    """
    size = len(values)
    if percent * (size + 1) > 100 * size:
        return values[:0], 0  # too small to be similar without being equal
    length = size + 1 - -(-percent * size // 100)
    small = int(np.searchsorted(values, np.uint64(min(1, ROOM * (100 - percent) / 100) * (2 ** 64 - 2 ** 11))))
    return values[:max(small, length)], max(small - length, 0)


def _describe(batch: pa.RecordBatch, width: int, percent: int) -> dict:
    sets = [shingles(t, width) for t in batch.column("bytes").to_pylist()]
    choices = [prefix_choice(s, percent) for s in sets]
    digest = np.array([(s.sum(dtype=np.uint64), mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64)) for s in sets],
                      dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return {n: batch.column(n) for n in ("doc_id", "row", "text_key")} | {
        "size": np.array([len(s) for s in sets], dtype=np.int64), "high": digest[:, 0].copy(),
        "low": digest[:, 1].copy(), "spare": np.array([n for _, n in choices], dtype=np.int64),
        "keys": lists(np.concatenate([np.empty(0, np.uint64), *(k for k, _ in choices)]).view(np.int64),
                      [len(k) for k, _ in choices])}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, node, spare), sorted by key, with the number of rows of their key.

    Keys with one row are left out. The first and the last key of a task may go on in its
    neighbours; their rows have no number. Ranges bound the rows that one key has in a task.
    """
    def ready(parts: list[pa.RecordBatch], first: bool, last: bool) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        key = rows["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        lengths = np.diff(np.append(starts, len(key)))
        at_edge = np.zeros(len(starts), dtype=bool)
        at_edge[0] |= first
        at_edge[-1] |= last
        n, at_edge = np.repeat(lengths, lengths), np.repeat(at_edge, lengths)
        rows = rows.append_column("n", pa.array(n, pa.int64(), mask=at_edge))
        return rows.filter(pa.array((n > 1) | at_edge)).combine_chunks()

    held, first = [], True
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if held and (cut or held[0].column("key")[0].as_py() != key[0]):
            yield from ready([*held, batch.slice(0, cut)], first, False).to_batches()
            held, first = [], False
        elif cut:
            yield from ready([batch.slice(0, cut)], first, False).to_batches()
            first = False
        held.append(batch.slice(cut))
    if held:
        yield from ready(held, first, True).to_batches()


def _prefixes(groups: DataFrame) -> DataFrame:
    """(key, node) for the shingles in the prefixes of ``groups`` that other nodes hold too."""
    # Ranges over (key, node) deal a frequent shingle to several tasks.
    keyed = (groups.select(F.explode("keys").alias("key"), "node", "spare")
             .repartitionByRange("key", "node").sortWithinPartitions("key"))
    counted = reliable_checkpoint(groups.sparkSession, keyed.mapInArrow(_counted, "key long, node long, spare long, n long"))
    # At most two keys per task.
    edges = counted.filter("n is null").groupBy("key").agg(F.count("*").alias("total"))
    counted = (counted.join(F.broadcast(edges), "key", "left")
               .withColumn("n", F.coalesce("n", "total")).filter("n > 1"))
    # Shingles that no other node holds come first in the order, so all to be left out are here.
    chosen = counted.groupBy("node").agg(
        F.first("spare").alias("spare"), F.sort_array(F.collect_list(F.struct("n", "key")), asc=False).alias("keys"))
    rest = F.expr("slice(keys, cast(spare as int) + 1, greatest(size(keys) - cast(spare as int), 0))")
    return chosen.select(F.explode(rest).alias("_key"), "node").select("_key.key", "node")


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the first one with its key, over rows sorted by key.

    The first and the last key of a task may go on in its neighbours; a row with that key says so.
    """
    held_key, held_root, alone, first = None, None, True, True

    def rows(node: list, root: list, key: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, root, key)],
                                          names=["node", "root", "key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        roots = node[starts].copy()
        goes_on = held_key is not None and key[0] == held_key
        if goes_on:
            roots[0] = held_root
        lengths = np.diff(np.append(starts, len(key)))
        several = lengths > 1
        several[0] |= goes_on
        use = np.repeat(several, lengths)
        linked, to = node[use], np.repeat(roots, lengths)[use]
        if goes_on and alone:  # its first node came in an earlier batch and was not written
            linked, to = np.append(linked, held_root), np.append(to, held_root)
        yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(to), pa.nulls(len(linked), pa.int64())],
                                         names=["node", "root", "key"])
        if first:
            yield rows([roots[0]], [roots[0]], [key[0]])
            first = False
        held_key, held_root, alone = key[-1], roots[-1], not several[-1]
    if held_key is not None:
        yield rows([held_root], [held_root], [held_key])


class Joined(dict):
    """Disjoint sets of numbers."""

    def root(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            self[x] = x = self.get(up, up)
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)


class InvertedLists:
    """For every shingle, the sorted positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self.percent = percent
        self.sizes = [len(s) for s in sets]
        flat = np.concatenate([np.empty(0, np.int64), *sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.owners = owner[order]
        self.values, starts = np.unique(flat[order], return_index=True)
        self.starts = np.append(starts, len(flat))

    def similar(self, values: np.ndarray, skip=lambda position: False) -> Iterator[int]:
        """Positions of the sets similar to ``values``, except those that ``skip`` names."""
        size = len(values)
        if not size or not len(self.values):
            return
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        at = at[self.values[at] == values]
        threshold = -(-self.percent * size // 100)  # what any similar set shares at least
        if len(at) < threshold:
            return
        at = at[np.argsort(self.starts[at + 1] - self.starts[at], kind="stable")]
        found = [self.owners[self.starts[i]:self.starts[i + 1]].tolist() for i in at]
        longest = len(found[-1])
        long = min(threshold - 1, int(threshold / (PROBE * math.log2(longest + 1) + 1)))
        short, probed = found[:len(found) - long], found[len(found) - long:]
        merged = heapq.merge(*short)
        position, count = next(merged, None), 1
        while position is not None:
            follower = next(merged, None)
            if follower == position:
                count += 1
                continue
            other = self.sizes[position]
            wanted = needed(size, other, self.percent)
            # The probes that may fail before too few lists are left.
            misses = count + long - wanted
            if count >= threshold - long and misses >= 0 and not skip(position):
                for entries in probed:
                    k = bisect_left(entries, position)
                    if k == len(entries) or entries[k] != position:
                        misses -= 1
                        if misses < 0:
                            break
                if misses >= 0:
                    yield position
            position, count = follower, 1


def _search(table: pa.Table, percent: int) -> pa.Table:
    """The links of one search, as (a, b) from each node to the least node it is joined to.

    ``apart`` marks nodes that are not joined to their hub here.
    """
    nodes, hubs = table["node"].to_pylist(), table["hub"].to_pylist()
    like_hub, indexed, sought = (table[n].to_pylist() for n in ("like_hub", "indexed", "sought"))
    column = table["shingles"].combine_chunks()
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    joined = Joined()
    for node, hub, like in zip(nodes, hubs, like_hub, strict=True):
        if like:
            joined.join(node, hub)
    inside = [i for i, x in enumerate(indexed) if x]
    queries = sorted((i for i, x in enumerate(sought) if x), key=lambda i: nodes[i] != hubs[i])
    index = InvertedLists([sets[i] for i in inside], percent) if queries else None
    for i in queries:
        if nodes[i] != hubs[i] and joined.root(nodes[i]) == joined.root(hubs[i]):
            continue
        known = lambda p, i=i: joined.root(nodes[inside[p]]) == joined.root(nodes[i])
        for p in index.similar(sets[i], known):
            joined.join(nodes[i], nodes[inside[p]])
    found = [(n, joined.root(n), joined.root(n) != joined.root(hub))
             for n, hub in sorted(dict(zip(nodes, hubs, strict=True)).items())]
    found = [x for x in found if x[0] != x[1] or x[2]]
    return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64()),
                     "apart": pa.array([x[2] for x in found], pa.bool_())})


def _blocks(groups: DataFrame) -> DataFrame:
    """(node, block, hub) for the nodes whose prefixes meet that of another one."""
    spark = groups.sparkSession
    keyed = _prefixes(groups).repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    chained = keyed.mapInArrow(_chains, "node long, root long, key long")
    chained = reliable_checkpoint(spark, chained.groupBy("node", "root", "key").agg(F.count("*").alias("n")))
    ends = chained.filter("key is not null")
    across = (ends.groupBy("key").agg(F.min("root").alias("b"), F.max("root").alias("last"))
              .filter("b != last").select("key", "b"))
    links = (chained.filter("key is null").select(F.col("node").alias("a"), F.col("root").alias("b"))
             .unionByName(ends.join(across, "key").select(F.col("root").alias("a"), "b")))
    blocks = components(links)
    shared = chained.groupBy("node").agg(F.sum("n").alias("n"))
    placed = reliable_checkpoint(spark, blocks.join(shared, "node"))
    hubs = placed.groupBy("root").agg(F.max_by("node", F.struct("n", -F.col("node"))).alias("hub"))
    return placed.join(hubs, "root").select("node", F.col("root").alias("block"), "hub")


def _sets(spark, texts: DataFrame, nodes: DataFrame, names: list[str], width: int) -> DataFrame:
    """``nodes`` (with text_key and ``names``) and the shingles of their texts."""
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name in names]
    small = nodes.count() <= BROADCAST_NODES
    picked = texts.join(F.broadcast(nodes) if small else nodes, "text_key").select(*names, "bytes")

    def work(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, width) for t in batch.column("bytes").to_pylist()]
        return {n: batch.column(n) for n in names} | {
            "shingles": lists(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64),
                              [len(s) for s in sets])}

    return arrow_map(picked, work, ", ".join([*kept, "shingles array<bigint>"]))


def _dealt_with_hub(sets: DataFrame, bins: int) -> DataFrame:
    """The nodes of each first search: those of a slice, and their hub. Small blocks share a search."""
    home = F.pmod(F.xxhash64("node"), F.col("slices"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    at = F.explode(F.when(F.col("node") == F.col("hub"), everywhere).otherwise(F.array(home)))
    group = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("block"), F.lit(bins))
                   ).otherwise(F.xxhash64("block", "at"))
    return sets.withColumn("at", at).select(
        group.alias("part"), "node", "hub", F.lit(False).alias("like_hub"), (F.col("at") == home).alias("indexed"),
        F.lit(True).alias("sought"), "shingles")


def _dealt(judged: DataFrame) -> DataFrame:
    """The nodes of each further search: those of a slice, and those to be looked up in it.

    A node is indexed in one slice of its block, for each slice of the nodes that need a search.
    One apart from the hub is looked up in all slices.
    """
    home, own = F.pmod(F.xxhash64("node"), F.col("slices")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("searches"))
    upto = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    pair = lambda i, j: F.struct(i.alias("search"), j.alias("slice"))
    indexed = F.transform(upto(F.col("searches")), lambda i: pair(i, home))
    sought = F.transform(upto(F.col("slices")), lambda j: pair(own, j))
    return (judged.withColumn("at", F.explode(F.when(F.col("like_hub"), indexed).otherwise(F.array_union(indexed, sought))))
            .select(F.xxhash64("block", "at.search", "at.slice").alias("part"), "node", "hub", "like_hub",
                    (F.col("at.slice") == home).alias("indexed"),
                    (~F.col("like_hub") & (F.col("at.search") == own)).alias("sought"), "shingles"))


def _links(sets: DataFrame, bins: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar nodes of each block."""
    spark = sets.sparkSession
    search = lambda dealt: reliable_checkpoint(spark, dealt.groupBy("part").applyInArrow(
        lambda rows: _search(rows, percent), "a long, b long, apart boolean"))
    first = search(_dealt_with_hub(sets, bins))
    sliced = sets.filter("slices > 1").join(first.filter("apart").select(F.col("a").alias("node"), "apart"), "node", "left")
    sliced = reliable_checkpoint(spark, sliced.select("node", "block", "hub", "slices", "shingles",
                                                      F.col("apart").isNull().alias("like_hub")))
    searches = (sliced.filter(~F.col("like_hub")).groupBy("block")
                .agg(F.ceil(F.sum(F.size("shingles")) / SLICE).alias("searches")))
    further = search(_dealt(sliced.join(searches, "block")))
    return first.unionByName(further).filter("a != b").select("a", "b")


def near_copies(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id, text_key and kept.

    Similar documents share ``percent`` of their distinct shingles of ``width`` words or more. A
    component holds all documents that a chain of similar pairs connects; its id is the least
    doc_id in it. Words are compared without regard to the case of A-Z. A text without words, or
    null, has no shingles and is alone. A null id is never the least, unless all are null.
    ``kept`` marks one document of each component, the one with the least id; text_key, a hash of
    id and text, tells apart rows that share an id. Rows that repeat both are one document. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("text_key"),
                             text_bytes(F.col("text")).alias("bytes"))
    described = reliable_checkpoint(spark, arrow_map(
        texts.withColumn("row", F.monotonically_increasing_id()),
        lambda batch: _describe(batch, width, percent),
        "doc_id long, row long, text_key long, size long, high long, low long, spare long, keys array<bigint>"))
    groups = (described.filter("size > 0").groupBy("high", "low")
              .agg(F.min("row").alias("node"), F.min_by("text_key", "row").alias("text_key"),
                   F.first("spare").alias("spare"), F.first("keys").alias("keys")))
    blocks = reliable_checkpoint(spark, _blocks(groups))
    slim = reliable_checkpoint(spark, described.filter("size > 0").groupBy("high", "low").agg(
        F.min("row").alias("node"), F.min_by("text_key", "row").alias("text_key"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("least"),
        F.first("size").alias("size")))
    members = reliable_checkpoint(spark, blocks.join(slim.select("node", "text_key", "size"), "node"))

    held = members.groupBy("block").agg(F.ceil(F.sum("size") / SLICE).alias("slices"))
    sets = reliable_checkpoint(spark, _sets(spark, texts, members.join(held, "block").select(
        "text_key", "node", "block", "hub", "slices"), ["node", "block", "hub", "slices"], width))
    total = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bins = max(spark.sparkContext.defaultParallelism, total // SLICE)
    connected = components(_links(sets, bins, percent))

    named = slim.join(connected, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = reliable_checkpoint(spark, named.select("high", "low", "root", "least"))
    least = named.groupBy("root").agg(F.min("least").alias("least"))
    classes = reliable_checkpoint(spark, named.drop("least").join(least, "root").select(
        "high", "low", F.col("least.doc_id").alias("least_id"), F.col("least.text_key").alias("least_key")))
    alone = F.col("size") == 0
    return (described.select("doc_id", "text_key", "size", "high", "low")
            .join(classes, ["high", "low"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id"), "text_key",
                    (alone | (F.col("text_key") == F.col("least_key"))).alias("kept")))


def drop_near_copies(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of each component, with all its columns."""
    gone = reliable_checkpoint(documents.sparkSession, near_copies(documents, width, percent).filter(~F.col("kept"))
                               .select("text_key").distinct())
    keyed = packed(documents, text_key=F.xxhash64("doc_id", "text"))
    return keyed.join(gone, "text_key", "left_anti").select("_doc.*")
