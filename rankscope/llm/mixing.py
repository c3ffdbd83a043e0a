"""Interleave the documents of several sources so that every stretch has the target mix.

Each source is cut into blocks. Block i of a source with share w is released
at time (i - 1) / w and due by i / w, in block lengths; at each time the
released block that is due first comes next. All deadlines are met, so no
source is ever a whole block ahead of its share or behind it, however many
blocks there are. When a source has run out, the others share its part and
start anew. The order of the blocks is worked out here, a few bytes for each,
and Spark looks up the place of each block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension

from .tables import packed, read, unpacked

#: Share of a source without a weight; documents of a block.
LEAST_SHARE, BLOCK_ROWS = 0.001, 100
#: Exponent on the sizes of sources that makes the default weights: 1 keeps the mix, 0 levels it.
POWER = 0.7


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> tuple[list[str], np.ndarray]:
    """Sources, and for each slot the index of the one whose next block it holds: earliest deadline first."""
    names = sorted(s for s, n in blocks.items() if n > 0)
    least = LEAST_SHARE * sum(weights.values()) or 1.0
    weight = [weights.get(s) or least for s in names]
    left = [blocks[s] for s in names]
    order, at = np.empty(sum(left), np.int32), 0
    while active := [k for k in range(len(names)) if left[k]]:
        if len(active) == 1:
            order[at:] = active[0]
            break
        total = sum(weight[k] for k in active)
        length = {k: total / weight[k] for k in active}
        done = dict.fromkeys(active, 0)
        waiting, due = [(0, k) for k in active], []
        time = 0
        while True:
            while waiting and (waiting[0][0] <= time or not due):
                k = heapq.heappop(waiting)[1]
                heapq.heappush(due, (math.ceil((done[k] + 1) * length[k]), k))
            k = heapq.heappop(due)[1]
            order[at] = k
            at, time = at + 1, time + 1
            done[k] += 1
            left[k] -= 1
            if not left[k]:
                break
            heapq.heappush(waiting, (math.floor(done[k] * length[k]), k))
    return names, order


def target_weights(docs: DataFrame, power: float = POWER) -> dict[str, float]:
    """Weights from the number of documents of each source; there must be few sources."""
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()
    return {r.source: float(r["count"]) ** power for r in counts}


def mix(docs: DataFrame, weights: Mapping[str, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Documents with ``slot`` and ``place``: read by them, the sources have their target weights.

    ``docs`` needs ``doc_id`` and ``source``. All documents stay. Once a source
    has run out, the others go on in their proportions. Within a source the
    order is that of a hash of ``doc_id``. A null source is the source ''; a
    source without a weight gets LEAST_SHARE. Rows with the same ``doc_id`` and
    source, or without a ``doc_id``, follow one another.
    """
    df = packed(docs, source=F.coalesce(F.col("source"), F.lit("")), order=F.xxhash64("doc_id"))
    df = df.withColumn("part", F.shiftrightunsigned("order", 52).cast("int"))
    sizes = df.groupBy("source", "part").count()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("source", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("source", "part").orderBy("order", F.col("row.doc_id"))
    df = (df.withColumn("rank", F.row_number().over(own) - 1).join(sizes, ["source", "part"])
          .withColumn("rank", F.col("rank") + F.col("before")))
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()
    names, order = schedule(weights, {r.source: -(-r["count"] // block_rows) for r in counts})
    slots = np.argsort(order, kind="stable")
    owner = order[slots]
    block = np.arange(len(order)) - np.searchsorted(owner, owner)
    places = docs.sparkSession.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()).take(pa.array(owner)), "block": pa.array(block, pa.int64()),
        "slot": pa.array(slots, pa.int64())}))
    df = (df.withColumn("block", F.floor(F.col("rank") / block_rows))
          .join(small_dimension(places), ["source", "block"]))
    return unpacked(df, docs.columns, slot=F.col("slot"), place=F.pmod("rank", F.lit(block_rows)).cast("long"))


def in_order(mixed: DataFrame) -> DataFrame:
    """Rows of ``mix`` dealt and sorted so that files written from them follow the schedule."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place", "source", "doc_id")


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and place of every document in a mix that evens out the sources."""
    docs = read(spark, folder, "documents").select("doc_id", "source")
    return mix(docs, target_weights(docs))
