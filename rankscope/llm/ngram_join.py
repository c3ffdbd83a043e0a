"""Link documents whose word n-gram sets have a Jaccard similarity over a threshold.

All n-grams stand in one global order: by hash, the most common ones last.

1. Texts with the same set are one vertex, whatever their number.
2. Two linked sets share one of the first few n-grams of each (how few follows
   from the threshold), so only those are exchanged. No pair is missed.
3. Vertices that share such an n-gram are first compared with a few of them
   only, each with the likeliest; where many share one and are not yet
   connected, with a few others. Afterwards pairs are formed between vertices
   not yet known to be connected, and of those between two groups the
   likeliest comes first. A large group of near copies so costs a few pairs
   per member.
4. A pair goes on if its sizes, a parity bitmap of both sets and, for long
   texts, the number of n-grams in many small ranges of hashes leave room for
   the threshold; no such test can reject a linked pair.
5. The order is cut into fragments. The overlap of each remaining pair is
   counted in each fragment separately and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension
from rankscope.session import work_dir

from .components import components, settled
from .tables import in_small_batches, join_spread, read
from .words import SLICE, mix, shingle_sets, text_bytes

#: Ranges that the global order is cut into, a power of two.
FRAGMENTS = 16
#: 64-bit words of a set's parity bitmap.
BITMAP = 8
#: Ranges in which the n-grams of sets over LONG are counted, a power of two.
CELLS, LONG = 1024, 1000
#: N-grams that come last in the order, at most: those among the first of many texts. Every task has a copy, of 8 MB.
COMMON, MANY = 1 << 20, 50
#: Counters that n-grams share to find the common ones; more than twice COMMON, so few others get as high.
COUNTERS = 1 << 22
#: Members of each n-gram's group that the others are compared with first.
LEADERS = 3
BITS = [f"bits{k}" for k in range(BITMAP)]


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``2 * SLICE`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 2 * SLICE)))
            yield batch.slice(at, to - at)
            at = to


def _lists(each: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(each).view(np.int64)))


def _first(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The n-grams of which a set at the threshold must share one."""
    last = np.zeros(len(grams), bool)
    if len(common):
        last = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
    return np.concatenate([grams[~last], grams[last]])[: len(grams) - -(-percent * len(grams) // 100) + 1]


def _describe(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of each text's n-gram set: size, digest, first n-grams, parity bitmap and, if long, counts by range."""
    for batch in _parts(batches, 1):
        size, digest, digest2, first, bits, cells = [], [], [], [], [], []
        for grams in shingle_sets(batch.column(1), n):
            size.append(len(grams))
            digest.append(grams.sum(dtype=np.uint64))
            digest2.append(np.bitwise_xor.reduce(mix(grams + np.uint64(1))) if len(grams) else np.uint64(0))
            first.append(_first(grams, percent, grams[:0]))
            odd = np.bincount((grams & np.uint64(64 * BITMAP - 1)).astype(np.int64), minlength=64 * BITMAP) & 1
            bits.append(np.packbits(odd.astype(np.uint8)).view(np.uint64))
            cells.append(np.bincount((grams // np.uint64((1 << 64) // CELLS)).astype(np.int64), minlength=CELLS)
                         if len(grams) > LONG else None)
        bits = np.array(bits).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(size, pa.int64()), pa.array(np.array(digest).view(np.int64)),
             pa.array(np.array(digest2).view(np.int64)), _lists(first), pa.array(cells, pa.list_(pa.int32())),
             *[pa.array(bits[:, k].copy()) for k in range(BITMAP)]],
            ["doc_id", "text_hash", "size", "digest", "digest2", "first", "cells", *BITS])


def _reordered(batches: Iterator[pa.RecordBatch], n: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first n-grams of each text, now that the common ones are known."""
    for batch in _parts(batches, 1):
        first = [_first(grams, percent, common) for grams in shingle_sets(batch.column(1), n)]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(first)], ["vertex", "first"])


def _fragments(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The n-gram set of each text, cut at fixed places of the global order."""
    edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
    for batch in _parts(batches, 1):
        vertex, fragment, parts = [], [], []
        for v, grams in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), n)):
            for k, part in enumerate(np.split(grams, np.searchsorted(grams, edges))):
                if len(part):
                    vertex.append(v)
                    fragment.append(k)
                    parts.append(part)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(vertex, pa.int64()), pa.array(fragment, pa.int32()), _lists(parts)],
                                             ["vertex", "fragment", "grams"])


def _differing(a: str, b: str) -> Column:
    """Bits that differ between two bitmaps."""
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in BITS), start=F.lit(0))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for the threshold.

    Sets of sizes x and y at or over it differ in at most
    (x + y) (100 - percent) / (100 + percent) n-grams, and bitmaps never differ in more bits.
    """
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & (_differing(a, b) * (100 + percent) <= (x + y) * (100 - percent)))


def _texts(some: DataFrame, vertices: DataFrame, docs: DataFrame) -> DataFrame:
    """``vertex`` and ``text`` of some vertices, read from the documents again."""
    wanted = small_dimension(vertices.join(some, "vertex").select("vertex", F.col("doc_id").alias("id"), "text_hash"))
    same = docs["doc_id"].eqNullSafe(wanted["id"]) & (docs["text_hash"] == wanted["text_hash"])
    return docs.join(wanted, same).select("vertex", "text")


def _linked(pairs: DataFrame, vertices: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold, by overlaps counted per fragment and summed."""
    # n-grams in common are at most the lesser of both counts in each range
    x = vertices.where(F.col("cells").isNotNull()).select(F.col("vertex").alias("a"), F.col("cells").alias("cells_a"))
    y = vertices.where(F.col("cells").isNotNull()).select(F.col("vertex").alias("b"), F.col("cells").alias("cells_b"))
    most = F.aggregate(F.zip_with("cells_a", "cells_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    pairs = settled(pairs.join(x, "a", "left").join(y, "b", "left")
                    .where(F.coalesce(most * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")), F.lit(True)))
                    .select("a", "b", "size_a", "size_b"))
    ends = pairs.select(F.col("a").alias("vertex")).unionAll(pairs.select("b")).distinct()
    sets = (_texts(ends, vertices, docs)
            .mapInArrow(partial(_fragments, n=n), "vertex long, fragment int, grams array<long>")
            .dropDuplicates(["vertex", "fragment"]))
    # Pairs are spread over the fragments first, so both joins find the sets as they lie, dealt by vertex and fragment.
    x = sets.select(F.col("vertex").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    y = sets.select(F.col("vertex").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    spread = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    common = (spread.join(x, ["a", "fragment"]).join(y, ["b", "fragment"])
              .groupBy("a", "b", "size_a", "size_b")
              .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common")))
    return common.where(F.col("common") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _to_leaders(members: DataFrame, info: DataFrame, percent: int, k: int) -> DataFrame:
    """Each vertex with the likeliest of the leaders of its n-grams outside its own group; every ``k`` has other leaders."""
    leaders = members.groupBy("gram").agg(*[
        F.min(F.struct(F.xxhash64("gram", "vertex", F.lit(i)).alias("order"), F.struct(F.col("vertex").alias("leader"), "root").alias("of")))["of"]
        .alias(f"leader{i}") for i in range(k * LEADERS, (k + 1) * LEADERS)])
    leader = F.explode(F.array(*[c for c in leaders.columns if c != "gram"])).alias("of")
    to_leader = (join_spread(members, leaders, ["gram"], "vertex").select("vertex", "root", leader)
                 .where(F.col("of.root") != F.col("root")).select("vertex", "of.leader").distinct())
    likeliest = F.min(F.struct(_differing("x", "y").alias("bits"), F.col("leader").alias("b"), F.col("y.size").alias("size_b")))
    return (to_leader.join(info.alias("x"), "vertex")
            .join(info.withColumnRenamed("vertex", "leader").alias("y"), "leader").where(_possible("x", "y", percent))
            .groupBy(F.col("vertex").alias("a"), F.col("x.size").alias("size_a")).agg(likeliest.alias("to"))
            .select("a", "to.b", "size_a", "to.size_b"))


def _undecided(shared: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """``gram``, ``vertex`` and ``root`` of n-grams that more than ``least`` vertices share, not all of one known group."""
    members = (shared.select("gram", "vertex").join(known, "vertex", "left")
               .withColumn("root", F.coalesce("root", "vertex")))
    mixed = (members.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("count"))
             .where((F.col("low") != F.col("high")) & (F.col("count") > least)).select("gram"))
    return join_spread(members, mixed, ["gram"], "vertex")


def linked_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts are linked when their sets of ``n``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; a component is all that links
    connect, named by its smallest ``doc_id``. A text of fewer than ``n`` words
    has one shingle, the whole of it. Null texts and texts without words are
    linked with nothing and stand alone. Repeated rows are copies of each
    other. A row without a ``doc_id`` takes part but gives no name: its
    component is null if no other row has one.
    """
    spark = docs.sparkSession
    docs = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    path = work_dir(spark, "ngram-sets")
    bits = ", ".join(f"{b} long" for b in BITS)
    (docs.select(F.col("doc_id").cast("long"), "text", "text_hash")
     .mapInArrow(partial(_describe, n=n, percent=percent),
                 f"doc_id long, text_hash long, size long, digest long, digest2 long, first array<long>, cells array<int>, {bits}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    same = ["size", "digest", "digest2"]
    classes = settled(rows.where(F.col("size") > 0).groupBy(*same)
                      .agg(F.min("row").alias("vertex"), F.min("doc_id").alias("name")))
    copies = settled(rows.select("row").join(classes.select(F.col("vertex").alias("row")), "row", "left_anti"))
    own = rows.join(small_dimension(copies), "row", "left_anti").withColumnRenamed("row", "vertex")
    vertices = own.select("vertex", "doc_id", "text_hash", "size", "cells", *BITS).checkpoint()
    info = vertices.select("vertex", "size", *BITS)
    first = own.select("vertex", "first")
    grams = first.select("vertex", F.explode("first").alias("gram"))

    # the most common n-grams, of which there can be no more than COMMON, go to the end of the order
    many = max(MANY, (rows.agg(F.sum(F.size("first"))).first()[0] or 0) // COMMON)
    cell = grams.withColumn("cell", F.pmod("gram", F.lit(COUNTERS)))
    crowded = cell.groupBy("cell").count().where(F.col("count") > many).select("cell")  # no more than COMMON either
    common = settled(cell.join(F.broadcast(crowded), "cell").groupBy("gram").count()
                     .where(F.col("count") > many).select("gram"))
    hot = np.sort(np.array([r.gram for r in common.collect()], np.int64).view(np.uint64))
    touched = settled(grams.join(F.broadcast(common), "gram").select("vertex").distinct())
    again = _texts(touched, vertices, docs).mapInArrow(
        partial(_reordered, n=n, percent=percent, common=hot), "vertex long, first array<long>").checkpoint()
    grams = (first.join(small_dimension(touched), "vertex", "left_anti").unionAll(again)
             .select("vertex", F.explode("first").alias("gram")))

    # those that stand among the first of two vertices or more, and a few vertices to compare the others with
    several = grams.groupBy("gram").count().where(F.col("count") > 1).select("gram")
    shared = join_spread(grams, several, ["gram"], "vertex").checkpoint()
    pairs = _to_leaders(shared.withColumn("root", F.col("vertex")), info, percent, 0)
    links = settled(_linked(pairs, vertices, docs, n, percent))
    # Near copies that missed each other form several groups, whose pairs would be as many as their sizes multiplied.
    # Where that is more than the pairs with other leaders, those come first.
    crowds = _undecided(shared, components(links), 2 * LEADERS)
    links = settled(links.unionAll(_linked(_to_leaders(crowds, info, percent, 1), vertices, docs, n, percent)))

    members = _undecided(shared, components(links), 1).join(info, "vertex")
    across = settled(members.alias("x").join(members.alias("y"), (F.col("x.gram") == F.col("y.gram"))
                                      & (F.col("x.root") < F.col("y.root")) & _possible("x", "y", percent))
              .select(F.col("x.vertex").alias("a"), F.col("y.vertex").alias("b"), F.col("x.size").alias("size_a"),
                      F.col("y.size").alias("size_b"), F.col("x.root").alias("low"), F.col("y.root").alias("high"),
                      _differing("x", "y").alias("bits")).distinct())
    pair = ["a", "b", "size_a", "size_b"]
    best = across.groupBy("low", "high").agg(F.min(F.struct("bits", *pair)).alias("best")).select("best.*").select(pair)
    links = settled(links.unionAll(_linked(best, vertices, docs, n, percent)))
    known = components(links)
    root = lambda end: known.select(F.col("vertex").alias(end), F.col("root").alias(f"root_{end}"))
    apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
    rest = across.join(root("a"), "a", "left").join(root("b"), "b", "left").where(apart).select(pair)
    links = links.unionAll(_linked(rest, vertices, docs, n, percent))

    named = (classes.join(components(links), "vertex", "left")
             .withColumn("root", F.coalesce("root", "vertex")))
    names = named.groupBy("root").agg(F.min("name").alias("component_id"))
    groups = named.join(names, "root").select(*same, "component_id")
    return (join_spread(rows.select("doc_id", "row", *same), groups, same, "row", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles, directly or through others."""
    return linked_groups(read(spark, folder, "documents"), n=4, percent=85)


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat an id and its text one stays. Rows without an id or
    without words stay.
    """
    columns = [f"`{c}`" for c in docs.columns]
    groups = linked_groups(docs, n, percent).where(F.col("doc_id").isNotNull()).checkpoint()
    copies = small_dimension(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    repeated = small_dimension(groups.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").select(columns)
    return (kept.join(repeated, "doc_id", "left_anti").select(columns)
            .unionAll(kept.join(repeated, "doc_id", "left_semi").select(columns).dropDuplicates(["doc_id", "text"])))
