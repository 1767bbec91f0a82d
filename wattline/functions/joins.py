"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides at or below this many rows are broadcast; larger ones are joined by shuffle, where
# adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df`` itself.

    The side is persisted before it is counted so that the count and the join share one
    computation; lost blocks are recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    return kept
