"""Connected components of a table of links, as joins that Spark distributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.session import checkpoint_dir

#: Rows of a few numbers each that one task takes with ease.
ROWS_PER_TASK = 1 << 18


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and hold it in no more partitions than its rows need.

    Steps that follow then don't deal a short table over hundreds of tasks,
    each with files of its own. Partitions grow with the rows.
    """
    df = df.checkpoint()
    return df.coalesce(tasks(df))


def tasks(df: DataFrame) -> int:
    """Partitions that the rows of a narrow table need."""
    return 1 + df.count() // ROWS_PER_TASK


def _to_least(edges: DataFrame, upward: bool, parts: int) -> DataFrame:
    """Link the neighbours of each ``a`` to the least of them and itself instead.

    ``upward`` takes the neighbours above ``a``, or else those below and ``a``.
    """
    edges = edges.coalesce(parts)
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = edges.join(least, "a")
    if upward:
        return near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (near.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b"))).where(F.col("a") != F.col("b")))


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``root``, the least vertex that it reaches, of all linked vertices but the roots.

    ``links`` has two columns of numbers; order and repeats don't matter. Each
    round brings every vertex to the least one near it (alternately over its
    larger and its smaller neighbours), so rounds grow with the logarithm of
    the longest chain. Each round's links are checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    parts, seen = tasks(edges), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = _to_least(both, upward=True, parts=parts).distinct()
        edges = _to_least(above, upward=False, parts=parts).coalesce(parts).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = state
